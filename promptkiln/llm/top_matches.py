"""Exact top matches by inner product, with an index of distances to pivots.

Vectors are taken as whole numbers, ``floor(scale * x)``.  With one more
component that lifts all of them to the same length, the largest inner products
are the smallest distances.  Each vector is keyed by its nearest pivot and its
distance from it; blocks of vectors that follow each other in that order are
annuli around a pivot.  By the triangle inequality, a query is at least as far
from an annulus as its own distance from the pivot lies outside the annulus.

A query first looks into the annulus with the smallest such bound.  Its worst match
there then limits the search: annuli whose bound is above it are left out.
Queries and vectors are compared in blocks, and only the best of each block go on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptkiln.llm.storage import corpus_table, stored

BLOCK_ROWS = 4096
#: Rounding that distances may suffer, relative to the squared length of the vectors.
SLACK = 1e-9


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id`` and ``v``, the components as whole numbers; rows that can't be compared are left out.

    These are rows whose vector is null, or holds a null or a number that isn't finite.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))) \
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, pivots: int = 32) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row that ``is_query`` chooses.

    ``vectors`` has ``vec_id`` and ``embedding``.  A row is no match of itself, ties
    go to the smaller ``vec_id``, and shorter vectors count as ending in zeros.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors, scale), "whole-vectors")
    squared = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    count, width, longest = whole.agg(F.count("*"), F.max(F.size("v")), F.max(squared)).first()
    width, longest = max(width or 1, 1), longest or 0.0
    # Sums of products stay below the squared length, so doubles hold them exactly up to 2 ** 53.
    number = np.float64 if longest < 2 ** 53 else np.int64
    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()

    def matrix(column: pa.Array) -> np.ndarray:
        lengths = np.diff(column.offsets.to_numpy())
        out = np.zeros((len(column), width))
        row = np.repeat(np.arange(len(column)), lengths)
        out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy()
        return out

    centres = matrix(pa.array([r["v"] for r in chosen], pa.list_(pa.float64())))

    def from_pivots(rows: np.ndarray, lifted: bool) -> np.ndarray:
        """Distance from every pivot, with the lifting component for vectors and without it for queries."""
        own = np.einsum("ij,ij->i", rows, rows)
        lift = np.sqrt(np.maximum(longest - own, 0))[:, None] if lifted else 0.0
        lifts = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", centres, centres), 0))
        flat = own[:, None] + np.einsum("ij,ij->i", centres, centres) - 2 * rows @ centres.T
        return np.sqrt(np.maximum(flat + (lift - lifts) ** 2, 0))

    def nearest(lifted):
        def run(batches):
            for batch in batches:
                distance = from_pivots(matrix(batch.column("v")), lifted)
                pivot = distance.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(pivot, pa.int32()), pa.array(distance[np.arange(len(pivot)), pivot])],
                    names=[*batch.schema.names, "pivot", "distance"])
        return run

    def blocks(batches):
        """Rows of one pivot in a row, in order of distance, as one block."""
        for batch in batches:
            pivot = batch.column("pivot").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(pivot)) + 1).tolist(), len(pivot)]
            for begin, end in zip(cuts, cuts[1:]):
                for at in range(begin, end, BLOCK_ROWS):
                    some = batch.slice(at, min(BLOCK_ROWS, end - at))
                    yield pa.RecordBatch.from_pydict({
                        "pivot": some.column("pivot").slice(0, 1),
                        "low": some.column("distance").slice(0, 1),
                        "high": some.column("distance").slice(some.num_rows - 1, 1),
                        "ids": pa.array([some.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                        "data": pa.array([matrix(some.column("v")).astype(number).tobytes()], pa.binary())})

    def blocked(rows: DataFrame, lifted: bool, name: str) -> DataFrame:
        """Deal rows out evenly in order of pivot and distance; equal vectors are told apart by id."""
        parts = max(1, -(-count // BLOCK_ROWS))
        return stored(
            rows.mapInArrow(nearest(lifted), "vec_id long, v array<double>, pivot int, distance double")
            .repartitionByRange(parts, "pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
            .mapInArrow(blocks, "pivot int, low double, high double, ids array<long>, data binary")
            .withColumn(name, F.monotonically_increasing_id()), name)

    index, queries = blocked(whole, True, "annulus"), blocked(whole.where(is_query), False, "queries")
    # One short row for each annulus, a few thousandths of the vectors' own size.
    rings = np.array([tuple(r) for r in index.select("annulus", "pivot", "low", "high").orderBy("annulus").collect()]).reshape(-1, 4)
    sent = spark.sparkContext.broadcast(rings)

    def closest_scores(rows: np.ndarray) -> np.ndarray:
        """The most that the inner product of each query with anything in each annulus can be."""
        rings = sent.value
        distance = from_pivots(rows.astype(np.float64), False)[:, rings[:, 1].astype(int)]
        gap = np.maximum(np.maximum(distance - rings[:, 3], rings[:, 2] - distance), 0)
        own = np.einsum("ij,ij->i", rows.astype(np.float64), rows.astype(np.float64))
        return (own[:, None] + longest - gap ** 2) / 2 + SLACK * (longest + 1)

    def visits(first: bool):
        """Annuli that a block of queries has to look into: the most promising ones, or all others within the limits."""
        def run(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    most = closest_scores(np.frombuffer(row["data"], number).reshape(-1, width))
                    best = np.zeros_like(most, dtype=bool)
                    best[np.arange(len(most)), most.argmax(axis=1)] = True
                    at = best.any(axis=0)
                    if not first:
                        at = ~at & (most >= np.array(row["limits"])[:, None]).any(axis=0)
                    ids = sent.value[at, 0].astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"queries": np.full(len(ids), row["queries"]), "annulus": ids})
        return run

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, others = np.array(row["ids"]), np.array(row["other_ids"])
                scores = (np.frombuffer(row["data"], number).reshape(-1, width)
                          @ np.frombuffer(row["other_data"], number).reshape(-1, width).T).astype(np.int64)
                lowest = np.iinfo(np.int64).min
                by_id = np.argsort(others, kind="stable")
                others, scores = others[by_id], scores[:, by_id]
                limits = np.array(row["limits"]) if row["limits"] else np.full(len(ids), float(lowest))
                query, other, score = [], [], []
                for i, own in enumerate(scores):
                    usable = np.flatnonzero((own >= limits[i]) & (others != ids[i]))
                    if len(usable) > k:  # everything above the k-th score, and the first of those equal to it
                        least = np.partition(own[usable], len(usable) - k)[len(usable) - k]
                        above, equal = usable[own[usable] > least], usable[own[usable] == least]
                        usable = np.concatenate([above, equal[:k - len(above)]])
                    query.append(np.full(len(usable), ids[i]))
                    other.append(others[usable])
                    score.append(own[usable])
                yield pa.RecordBatch.from_pydict({"query_id": np.concatenate(query), "vec_id": np.concatenate(other),
                                                  "score": np.concatenate(score)})

    def found(asked: DataFrame, first: bool) -> DataFrame:
        pairs = asked.select("queries", "data", "limits").mapInArrow(visits(first), "queries long, annulus long")
        others = index.select("annulus", F.col("ids").alias("other_ids"), F.col("data").alias("other_data"))
        return pairs.join(asked.select("queries", "ids", "data", "limits"), "queries").join(others, "annulus") \
            .select("ids", "data", "limits", "other_ids", "other_data") \
            .mapInArrow(compare, "query_id long, vec_id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    unlimited = queries.withColumn("limits", F.lit(None).cast("array<double>"))
    early = stored(found(unlimited, True).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "early-matches")
    worst = early.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("limit"))
    limits = queries.select("queries", F.posexplode("ids").alias("at", "query_id")).join(worst, "query_id", "left") \
        .groupBy("queries").agg(F.transform(F.array_sort(F.collect_list(F.struct(
            "at", F.coalesce("limit", F.lit(float("-inf"))).alias("limit")))), lambda x: x["limit"]).alias("limits"))
    rest = found(queries.join(limits, "queries"), False)
    return early.drop("rank").unionByName(rest).withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, sf_dir: str) -> DataFrame:
    """The 20 best matches, by inner product of whole-number vectors, of every twentieth vector."""
    return top_matches(corpus_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
