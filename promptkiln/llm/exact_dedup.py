"""Find documents whose texts are equal up to white space, with an extendible-hash index on shared files.

1. Tasks read documents in batches.  Equal texts of a batch become one *entry*,
   headed by its best document, so a text with very many copies reaches the next
   step about once a batch.  All rows go to the index's files in the shared folder.
2. A directory maps the leading bits of a text's SHA-256 to buckets.  It starts with
   one bucket; a bucket holding more text than one task should is split by the next
   bit, which doubles the directory where needed.
3. Each bucket, a range of keys, has one owner task.  It walks its entries in key
   order, keeps a chain of the different texts of a key, and compares bytes.

Of equal texts the row with the most characters stays, then the smallest
``doc_id`` (null last), then the row read first.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptkiln.llm.storage import corpus_table, parallelism, stored

SPACES = b" \t\n\x0b\x0c\r"
#: Text in one bucket at most, unless one key alone has more.
BUCKET_BYTES = 64 << 20
#: Leading bits of a key that the directory can tell apart.
MOST_BITS = 16


def digest(body: bytes) -> str:
    return hashlib.sha256(body).hexdigest()


def bodies(texts: pa.Array) -> list[bytes]:
    """Texts as UTF-8 without any white space; null is empty."""
    return [t.translate(None, SPACES) for t in pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()]


def index_entries(docs: DataFrame, key=digest) -> DataFrame:
    """Write every document with its key and entry to the shared folder.

    Returns ``doc`` (the row as given), ``row``, ``key``, ``points`` (code points
    of the text), ``entry`` (the ``row`` of the entry's head) and ``members`` (of
    an entry, on its head).
    """
    def combine(batches):
        at = TaskContext.get().partitionId() << 36
        for batch in batches:
            doc = batch.column("doc")
            texts = doc.field("text")
            points = pc.fill_null(pc.utf8_length(texts), 0)
            numbers = np.arange(at, at + batch.num_rows)
            at += batch.num_rows
            order = pc.sort_indices(pa.table({"p": points, "d": doc.field("doc_id")}),
                                    [("p", "descending"), ("d", "ascending")]).to_pylist()
            texts = bodies(texts)
            keys = [key(t) for t in texts]
            heads: dict[tuple[str, bytes], int] = {}  # equal only if the bytes are
            entry = np.zeros(len(texts), dtype=np.int64)
            for i in order:
                entry[i] = heads.setdefault((keys[i], texts[i]), i)
            members = np.bincount(entry, minlength=len(texts))
            yield pa.RecordBatch.from_pydict({
                "doc": doc, "row": numbers, "key": keys, "points": points.cast(pa.int32()),
                "entry": numbers[entry], "members": members})

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    schema = T.StructType([*rows.schema.fields, *T.StructType.fromDDL(
        "row long, key string, points int, entry long, members long").fields])
    return stored(rows.mapInArrow(combine, schema), "text-index")


def directory(weights: np.ndarray, capacity: float) -> np.ndarray:
    """Bucket of every prefix, for the weight under each of a power of two prefixes.

    A bucket over ``capacity`` is split into the two halves of its prefixes, until
    it holds a single one.
    """
    bucket_of = np.zeros(len(weights), dtype=np.int32)
    buckets, waiting = 0, [(0, len(weights))]
    while waiting:
        begin, end = waiting.pop()
        if end - begin > 1 and weights[begin:end].sum() > capacity:
            middle = (begin + end) // 2
            waiting += [(middle, end), (begin, middle)]
        else:
            bucket_of[begin:end] = buckets
            buckets += 1
    return bucket_of


def resolve_entries(index: DataFrame, with_docs: bool) -> DataFrame:
    """Compare the entries of each bucket and name the row that stays for each.

    Returns ``entry``, ``keep_row``, ``keep_id``, ``group_size`` and, if
    ``with_docs``, ``doc`` on the entries that stay (null on others).
    """
    spark = index.sparkSession
    heads = index.where("row = entry").withColumn(
        "prefix", F.conv(F.substring("key", 1, MOST_BITS // 4), 16, 10).cast("int"))
    weights = np.zeros(1 << MOST_BITS)
    size = F.sum(F.coalesce(F.octet_length("doc.text"), F.lit(0)) + 64).alias("bytes")
    for r in heads.groupBy("prefix").agg(size).collect():  # at most 2 ** MOST_BITS rows
        weights[r["prefix"]] = r["bytes"]
    capacity = min(BUCKET_BYTES, weights.sum() / (2 * parallelism(spark)))
    bucket_of = directory(weights, capacity)
    places = spark.createDataFrame(pa.table({"prefix": np.arange(len(bucket_of), dtype=np.int32), "bucket": bucket_of}))
    id_type = index.schema["doc"].dataType["doc_id"].dataType

    def chain(batches):
        key, chains = None, []  # of one key: [text, keep_row, keep_id, entries, members, doc]

        def result(chains):
            rows = [(entry, c[1], c[2], c[4]) for c in chains for entry in c[3]]
            columns = dict(zip(("entry", "keep_row", "keep_id", "group_size"), map(list, zip(*rows))))
            if with_docs:
                columns["doc"] = [c[5] if entry == c[1] else None for c in chains for entry in c[3]]
            return pa.RecordBatch.from_pydict(columns, schema=out) if rows else None

        for batch in batches:
            doc = batch.column("doc")
            out = pa.schema([("entry", pa.int64()), ("keep_row", pa.int64()), ("keep_id", doc.type.field("doc_id").type),
                             ("group_size", pa.int64())] + [("doc", doc.type)] * with_docs)
            done = []
            rows = zip(*[batch.column(c).to_pylist() for c in ("key", "row", "members")],
                       doc.field("doc_id").to_pylist(), bodies(doc.field("text")))
            for i, (k, row, members, doc_id, text) in enumerate(rows):
                if k != key:
                    done += chains
                    key, chains = k, []
                same = next((c for c in chains if c[0] == text), None)
                if same:
                    same[3].append(row)
                    same[4] += members
                else:
                    chains.append([text, row, doc_id, [row], members, doc[i].as_py() if with_docs else None])
            if done:
                yield result(done)
        if chains:
            yield result(chains)

    schema = T.StructType([*T.StructType.fromDDL("entry long, keep_row long").fields, T.StructField("keep_id", id_type),
                           T.StructField("group_size", T.LongType())]
                          + [T.StructField("doc", index.schema["doc"].dataType)] * with_docs)
    owned = heads.join(F.broadcast(places), "prefix") \
        .repartitionById(int(bucket_of.max()) + 1, F.col("bucket")) \
        .sortWithinPartitions("key", F.desc("points"), F.col("doc.doc_id").asc_nulls_last(), "row")
    doc = F.col("doc") if with_docs else F.struct("doc.doc_id", "doc.text").alias("doc")
    return owned.select("key", "row", "members", doc).mapInArrow(chain, schema)


def drop_exact_copies(docs: DataFrame, key=digest) -> DataFrame:
    """``docs`` with one row of each group of equal texts; columns as given.

    Null and empty texts and texts of white space are all equal.
    """
    return resolve_entries(index_entries(docs, key), True).where("entry = keep_row").select("doc.*")


def exact_groups(docs: DataFrame, key=digest) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows with equal or null ``doc_id`` are separate rows, of which one at most is kept.
    """
    index = index_entries(docs.select("doc_id", "text"), key)
    found = resolve_entries(index, False)
    members = index.select("doc.doc_id", "row", "entry", F.col("key").alias("text_sha256"))
    return members.join(found, "entry").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def exact_copies(spark, sf_dir: str) -> DataFrame:
    """Group, surviving document and text digest of every document, compared without white space."""
    return exact_groups(corpus_table(spark, sf_dir, "documents"))
