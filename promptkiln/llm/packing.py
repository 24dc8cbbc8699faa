"""Pack pieces of documents into as few fixed-length sequences as possible, by best fit.

Best fit puts each piece, longest first, into the open sequence with the
smallest gap that still takes it.  Pieces of one length are interchangeable, and
so are gaps of one size, so both are sorted by size and matched in bulk: a sweep
step finds the smallest gap for the next length, fills as many such gaps as there
are pieces, gives the k-th piece of that length the k-th place, and puts the
smaller gaps back in order for the next step.  The result is exactly that of
placing the pieces one by one.

The sweep sees only how many pieces there are of each length, at most one number
per token of a sequence.  Counting, ranking and placing the pieces is spread over
the cluster.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptkiln.llm.storage import corpus_table, stored
from promptkiln.llm.tokens import token_pieces
from promptkiln.llm.words import offsets_of

#: Pieces of one length are ranked in this many parts, so a frequent length spreads over tasks.
RANK_PARTS = 64


def best_fit_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length in sequences of ``capacity``.

    A row places the pieces of one ``length`` from rank ``first`` on: ``each`` of
    them side by side in every sequence from ``sequence`` on, the first at
    ``offset``.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap size: runs of (first sequence, how many)
    sizes: list[int] = []  # gap sizes that have sequences, ascending
    opened = 0

    def put_back(gap: int, sequence: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((sequence, many))

    for length in sorted(counts, reverse=True):
        left, first = counts[length], 0
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                gap = capacity
                sequence, many = opened, -(-left // (capacity // length))
                opened += many
            else:
                gap = sizes[at]
                sequence, many = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            each = gap // length
            full = min(many, left // each)
            if full:
                rows.append((length, first, sequence, capacity - gap, each))
                put_back(gap - each * length, sequence, full)
                first, left = first + full * each, left - full * each
            elif left:
                rows.append((length, first, sequence, capacity - gap, left))
                put_back(gap - left * length, sequence, 1)
                full, left = 1, 0
            put_back(gap, sequence + full, many - full) if gap < capacity else None
            if gap == capacity and full < many:  # the last sequence just opened takes the remainder
                rows.append((length, first, sequence + full, 0, left))
                put_back(capacity - left * length, sequence + full, 1)
                left = 0
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset", "each"]) \
        .sort_values(["length", "first"], ignore_index=True)


def ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, as ``rank``.

    Each part of a length is numbered by itself and starts after the parts before it.
    """
    keys = ["doc_id", "piece", "start", "ids_crc32"]
    parted = pieces.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(RANK_PARTS)).cast("int"))
    sizes = parted.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(*keys)) - 1
    # At most one row per length and part, whatever the number of pieces.
    return parted.withColumn("within", within).join(F.broadcast(starts), ["length", "part"]) \
        .withColumn("rank", F.col("within") + F.col("before")).drop("part", "within", "before")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps from offset 0.
    ``pieces`` is read twice and so should come from storage.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit_plan(counts, capacity)
    spark = pieces.sparkSession
    sent = spark.sparkContext.broadcast({c: plan[c].to_numpy(np.int64) for c in plan})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        p = sent.value
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        # Rows are sorted by length, then rank; one number orders both.
        span = int(max(p["first"].max(), rank.max())) + 1
        row = np.searchsorted(p["length"] * span + p["first"], length * span + rank, side="right") - 1
        nth = rank - p["first"][row]
        return pd.DataFrame({
            "sequence_id": p["sequence"][row] + nth // p["each"][row],
            "offset": p["offset"][row] + nth % p["each"][row] * length,
        })

    return ranked(pieces).withColumn("place", place("length", "rank")) \
        .select(*pieces.columns, "place.sequence_id", "place.offset")


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def opened_ids(bodies: pa.Array) -> pa.Array:
    """Token ids of pieces that travelled compressed."""
    ids = [np.frombuffer(zstandard.decompress(b), "<i4") for b in bodies.to_pylist()]
    return pa.ListArray.from_arrays(pa.array(offsets_of(np.array([len(i) for i in ids], np.int64)), pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, "<i4"), *ids])))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   with_ids: bool = True) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and pack them into sequences of ``capacity`` ids.

    Only documents longer than a sequence are cut.  Null and empty texts are
    documents of one id; an empty table gives no rows.  Returns the columns of
    :func:`~promptkiln.llm.tokens.token_pieces`, ``sequence_id`` and ``offset``; ids are an array.
    """
    placed = place_pieces(stored(token_pieces(docs, tokenizer_file, capacity, end_id, with_ids), "pieces"), capacity)
    return placed.withColumn("ids", opened_ids("ids")) if with_ids else placed


def packed_sequences(spark, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens, with a checksum of its ids."""
    return pack_documents(corpus_table(spark, sf_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=False)
