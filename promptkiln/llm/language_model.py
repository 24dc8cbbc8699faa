"""Score texts with an n-gram language model by deleted interpolation.

The chance of a word after its context mixes maximum-likelihood estimates of all
orders.  A context seen often says more than a rare one, so weights belong to
buckets of context frequency.  They are learnt by expectation-maximisation on
counts of documents held back from the estimates; the final estimates use both.

Documents travel as *pages*, a few megabytes of text packed into one row.  Each
page asks for its distinct n-grams once, in buckets by hash; a bucket adds up the
counts of all pages and answers each.  A frequent n-gram thus is one entry a page,
and no task or executor ever holds the model.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptkiln.llm.storage import corpus_table, parallelism, stored
from promptkiln.llm.words import encode_words, split_words, text_slices

PAGE_BYTES = 8 << 20
#: Text whose n-grams fill a bucket.
BUCKET_BYTES = 16 << 20
#: Bits of an n-gram's hash beyond those that number the corpus's bytes: about one in five thousand shares its hash.
SPARE_BITS = 10
#: Steps of the ratio between two estimates, for each doubling.
STEPS = 16
#: The step of a token that never follows its context.
RULED_OUT = -(1 << 20)
END_HASH = xxhash.xxh64_intdigest(b"end of text", seed=1)
#: What a document's tokens are for.
SCORED, LEARNT, WEIGHED = 0, 1, 2


def packed(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte of their places, so that small ones take little room."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes(), 6)


def unpacked(body: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(body), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(raw.T).view(kind).ravel()


def packed_counts(counts: np.ndarray) -> list[bytes]:
    """Compress counts that recur: their distinct values, most frequent first, and the place of each there."""
    distinct, back, times = np.unique(counts, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    return [packed(distinct[order]), packed(place[back])]


def unpacked_counts(bodies: list[bytes]) -> np.ndarray:
    return unpacked(bodies[0], np.uint64)[unpacked(bodies[1], np.uint32)].astype(float)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, and each text's number of tokens.

    A token is a word with A to Z in lower case, or the end of a text.
    """
    words, starts = split_words(pc.ascii_lower(texts))
    codes, distinct = encode_words(words)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in distinct.to_pylist()), np.uint64, len(distinct))
    return np.insert(hashes[codes], starts[1:], np.uint64(END_HASH)), np.diff(starts) + 1


def gram_keys(hashes: np.ndarray, lengths: np.ndarray, order: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where an n-gram of ``order`` tokens ends, and its hash.

    The end of the text before counts as the start of a text; n-grams don't reach further back.
    """
    if order == 1:
        return np.arange(len(hashes)), hashes
    within = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = np.flatnonzero(within >= order - 2)
    before = np.append(np.uint64(END_HASH), hashes)
    total = np.zeros(len(at), dtype=np.uint64)
    for back in range(order):
        # Odd multipliers, one for each place.
        total += before[at + 1 - back] * np.uint64(xxhash.xxh64_intdigest(bytes([back, order])) | 1)
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    total ^= total >> np.uint64(32)
    return at, total >> np.uint64(64 - bits) << np.uint64(64 - bits)


def add_up(table: pa.Table) -> pa.Table:
    """Answer the pages of a bucket: how often each n-gram occurs in all of them.

    ``learnt`` alone is told only of n-grams in texts that teach the weights.
    """
    def whole(name: str, kind: type) -> list[np.ndarray]:
        return [unpacked(body, kind) for body in table[name].to_pylist()]

    keys = [np.cumsum(k, dtype=np.uint64) for k in whole("keys", np.uint64)]
    learnt, weighed = np.concatenate(whole("learnt", np.uint32)), np.concatenate(whole("weighed", np.uint32))
    ends = np.cumsum([len(k) for k in keys])[:-1]
    distinct, back = np.unique(np.concatenate(keys), return_inverse=True)
    some = np.bincount(back, weights=learnt, minlength=len(distinct))  # exact up to 2 ** 53
    both = some + np.bincount(back, weights=weighed, minlength=len(distinct))
    return pa.table({
        "page": table["page"], "order": table["order"], "bucket": table["bucket"],
        "both": [packed(c) for c in np.split(both[back].astype(np.uint64), ends)],
        "learnt": [packed(c[w > 0]) for c, w in zip(np.split(some[back].astype(np.uint64), ends), np.split(weighed, ends))],
        # How many known n-grams there are is told to one page only.
        "known": pa.array([int((both > 0).sum())] + [0] * (len(keys) - 1), pa.int64())})


def learn_weight(seen: dict[float, int], unseen: int, rounds: int = 200) -> float:
    """Weight of the longer context by expectation-maximisation.

    ``seen`` counts held-back tokens by how many times likelier the longer context
    makes them, ``unseen`` those that it rules out.  One unseen token is added, so that
    the weight stays below 1 and no token becomes impossible.
    """
    ratio = np.array([1.0, *seen])
    times = np.array([1.0, *seen.values()])
    weight = 0.5
    for _ in range(rounds):
        weight = float((times * weight * ratio / (weight * ratio + 1 - weight)).sum() / (times.sum() + unseen + 1))
    return weight


class Model:
    """Chances of tokens from counts of the n-grams that end with them."""

    def __init__(self, tokens: float, words: float, texts: float):
        self.tokens, self.words, self.texts = tokens, words, texts
        #: For each context length, the weight of its estimate by bucket of context frequency.
        self.weights: list[np.ndarray] = []

    def own(self, counts: list[np.ndarray], lengths: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray]:
        """Bucket of each token's context of this length, and how often the token follows it."""
        before = np.append(self.texts if context == 1 else 0.0, counts[context - 1][:-1])
        first = np.cumsum(lengths) - lengths
        # The start of a text is the end of another one, and has no context itself.
        before[first] = self.texts if context == 1 else 0
        return np.frexp(before)[1], counts[context] / np.maximum(before, 1)

    def chances(self, counts: list[np.ndarray], lengths: np.ndarray, contexts: int | None = None) -> np.ndarray:
        """Chance of every token, mixed up to the given context length, or the longest with weights."""
        chance = (counts[0] + 0.5) / (self.tokens + 0.5 * (self.words + 1))
        for context, weight in enumerate(self.weights[:contexts], 1):
            bucket, own = self.own(counts, lengths, context)
            chance = weight[bucket] * own + (1 - weight[bucket]) * chance
        return chance


def score_texts(docs: DataFrame, learn: Column, weigh: Column, orders: int = 3) -> DataFrame:
    """Log-probability of every whole text of ``docs`` (``doc_id``, ``text``).

    Rows where ``learn`` holds are learnt from; those where ``weigh`` holds too teach
    the weights.  Null counts as false.  Tokens are words between ASCII white space,
    A to Z in lower case, and one end for each text; a null text has only its end.
    Repeated rows count and are scored each time.

    Returns ``doc_id``, ``learnt``, ``n_tokens``, ``n_known`` (tokens that occur in
    what was learnt), ``train_tokens``, ``base_score`` (log10 without any context)
    and ``score`` (log10 with up to ``orders - 1`` tokens of context).
    """
    spark = docs.sparkSession
    role = F.when(learn & weigh, WEIGHED).when(learn, LEARNT).otherwise(SCORED)

    def pack(batches):
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=12))
        for batch in text_slices(batches, "text", PAGE_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                out.write_batch(batch)
            yield pa.RecordBatch.from_pydict({"body": [sink.getvalue().to_pybytes()], "bytes": [batch.column("text").nbytes]})

    key = docs.schema["doc_id"].dataType.simpleString()
    pages = stored(docs.select("doc_id", "text", role.cast("byte").alias("role")).mapInArrow(pack, "body binary, bytes long")
                   .withColumn("page", F.monotonically_increasing_id()), "text-pages")
    size = pages.agg(F.sum("bytes")).first()[0] or 0
    bits = min(64, math.ceil(math.log2(size + 2)) + SPARE_BITS)
    split = max(1, math.ceil(math.log2(max(size / BUCKET_BYTES, parallelism(spark)))))

    def opened(body: bytes):
        """A page's documents, its tokens' hashes and which of them teach the weights, and each text's length."""
        docs = pa.ipc.open_stream(body).read_next_batch()
        hashes, lengths = tokens_of(docs.column("text"))
        return docs, hashes, np.repeat(docs.column("role").to_numpy(), lengths), lengths

    def ask(batches):
        for batch in batches:
            for page, body in zip(*[batch.column(c).to_pylist() for c in ("page", "body")]):
                _, hashes, role, lengths = opened(body)
                for order in range(1, orders + 1):
                    at, keys = gram_keys(hashes, lengths, order, bits)
                    distinct, back = np.unique(keys, return_inverse=True)
                    counts = {name: np.bincount(back, weights=role[at] == kind, minlength=len(distinct)).astype(np.uint32)
                              for name, kind in (("learnt", LEARNT), ("weighed", WEIGHED))}
                    bucket = (distinct >> np.uint64(64 - split)).astype(np.int64)
                    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                    for begin, end in zip(cuts, np.append(cuts[1:], len(bucket))):
                        yield pa.RecordBatch.from_pydict({
                            "page": [page], "order": pa.array([order], pa.int32()), "bucket": pa.array([bucket[begin]], pa.int32()),
                            "keys": [packed(np.diff(distinct[begin:end], prepend=np.uint64(0)))],
                            **{name: [packed(c[begin:end])] for name, c in counts.items()}})

    answers = pages.mapInArrow(ask, "page long, order int, bucket int, keys binary, learnt binary, weighed binary") \
        .groupBy("order", "bucket").applyInArrow(
            add_up, "page long, order int, bucket int, both binary, learnt binary, known long") \
        .groupBy("page").agg(F.array_sort(F.collect_list(F.struct("order", "bucket", "both", "learnt"))).alias("answers"),
                             F.sum(F.when(F.col("order") == 1, F.col("known")).otherwise(0)).alias("known"))

    def place(batches):
        """Give each token the counts of the n-grams that end with it."""
        for batch in batches:
            for body, found, known in zip(*[batch.column(c).to_pylist() for c in ("body", "answers", "known")]):
                docs, hashes, role, lengths = opened(body)
                both, learnt = [], []
                for order in range(1, orders + 1):
                    at, keys = gram_keys(hashes, lengths, order, bits)
                    distinct, back = np.unique(keys, return_inverse=True)

                    def told(name: str) -> np.ndarray:
                        return np.concatenate([np.zeros(0, np.uint64), *[unpacked(a[name], np.uint64) for a in found if a["order"] == order]])

                    every, some = np.zeros(len(hashes), np.uint64), np.zeros(len(distinct), np.uint64)
                    every[at] = told("both")[back]
                    both.append(packed_counts(every))
                    some[np.bincount(back, weights=role[at] == WEIGHED, minlength=len(distinct)) > 0] = told("learnt")
                    every[at] = some[back]
                    learnt.append(packed_counts(every[role == WEIGHED]))
                one = pa.array([0, len(lengths)], pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.ListArray.from_arrays(one, docs.column("doc_id")), "roles": pa.ListArray.from_arrays(one, docs.column("role")),
                    "lengths": [lengths], "known": [known], "both": [both], "learnt": [learnt]})

    counted = stored(pages.join(answers, "page").select("body", "answers", "known").mapInArrow(
        place, f"ids array<{key}>, roles array<byte>, lengths array<long>, known long, both array<array<binary>>, "
               "learnt array<array<binary>>"), "counted-tokens")

    texts = counted.select(F.explode(F.arrays_zip("roles", "lengths")).alias("text")).groupBy("text.roles") \
        .agg(F.sum("text.lengths").alias("tokens"), F.count("*").alias("texts")).collect()  # at most three rows
    tokens, count = [{r["roles"]: r[name] for r in texts} for name in ("tokens", "texts")]
    words = counted.agg(F.sum("known")).first()[0] or 0
    part = Model(tokens.get(LEARNT, 0), words, count.get(LEARNT, 0))
    model = Model(part.tokens + tokens.get(WEIGHED, 0), words, part.texts + count.get(WEIGHED, 0))
    for context in range(1, orders):
        def compare(batches):
            """Count held-back tokens by context frequency and by the ratio of the two estimates."""
            for batch in batches:
                for row in batch.to_pylist():
                    lengths = np.array(row["lengths"], np.int64)[np.array(row["roles"]) == WEIGHED]
                    if not len(lengths):
                        continue
                    counts = [unpacked_counts(c) for c in row["learnt"]]
                    bucket, own = part.own(counts, lengths, context)
                    with np.errstate(divide="ignore"):
                        step = np.rint(np.log2(own / part.chances(counts, lengths)) * STEPS)
                    step = np.where(np.isfinite(step), step, RULED_OUT).astype(np.int64)
                    both, n = np.unique(np.stack([bucket, step])[:, bucket > 0], axis=1, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"bucket": both[0].astype(np.int32), "step": both[1], "n": n})

        rows = counted.select("roles", "lengths", "learnt").mapInArrow(compare, "bucket int, step long, n long") \
            .groupBy("bucket", "step").agg(F.sum("n").alias("n")).collect()  # one row for each step of either number
        weight = np.zeros(1100)
        for bucket in {r["bucket"] for r in rows}:
            own = {r["step"]: r["n"] for r in rows if r["bucket"] == bucket}
            unseen = own.pop(RULED_OUT, 0)
            weight[bucket] = learn_weight({2.0 ** (s / STEPS): n for s, n in own.items()}, unseen)
        # More frequent contexts than any held back take the weight of the most frequent one there.
        last = int(np.flatnonzero(weight).max(initial=0))
        weight[last:] = weight[last]
        part.weights = model.weights = [*part.weights, weight]

    def score(batches):
        for batch in batches:
            for at, row in enumerate(batch.to_pylist()):
                lengths = np.array(row["lengths"], np.int64)
                counts = [unpacked_counts(c) for c in row["both"]]
                first = np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("ids").slice(at, 1).flatten(), "learnt": np.array(row["roles"]) != SCORED,
                    "n_tokens": lengths, "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), first),
                    "train_tokens": np.full(len(first), int(model.tokens)),
                    "base_score": np.add.reduceat(np.log10(model.chances(counts, lengths, 0)), first),
                    "score": np.add.reduceat(np.log10(model.chances(counts, lengths)), first)})

    return counted.select("ids", "roles", "lengths", "both").mapInArrow(
        score, f"doc_id {key}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_probabilities(spark, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them, beside that of its words alone."""
    docs = corpus_table(spark, sf_dir, "documents")
    number = F.crc32(F.col("doc_id").cast("string"))
    return score_texts(docs, number % 5 != 1, F.floor(number / 5) % 10 == 0).select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
