"""Compress vectors to short codes: one byte, or index, for each part of a vector.

Every part position has a codebook, learnt by Lloyd's rounds: assign each part to
its nearest entry, then move entries to the mean of their parts.  Both sides stand in
trees, and a *pair* of nodes is compared by the boxes around them.  Entries that
are farther from all parts of a node than some other entry at its farthest are out.
Once a node has one entry left, all of it is assigned through the sum kept with the
node; only leaves with several entries left are compared part by part.

Components are whole numbers, so all sums, bounds and ties are exact and don't depend
on how rows are spread over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptkiln.llm.storage import corpus_table, stored

LEAF = 8
#: Pairs of nodes that are compared at once, so that memory stays bounded.
PAIRS = 1 << 14


class Tree:
    """Boxes around points, halved level by level along their widest side.

    ``order`` has the points of each leaf in a row.  Points are repeated to fill the
    tree; those repeats have no weight.
    """

    def __init__(self, points: np.ndarray, leaf: int, order: np.ndarray | None = None):
        self.levels = max(0, math.ceil(math.log2(len(points) / leaf)))
        if order is None:
            order = self.halved(points, leaf << self.levels)
        self.order = order
        self.points = points[np.minimum(order, len(points) - 1)]
        self.weight = (order < len(points)).astype(np.int64)
        self.low, self.high, self.total, self.count = [], [], [], []
        for level in range(self.levels + 1):
            nodes = self.points.reshape(1 << level, -1, points.shape[1])
            self.low.append(nodes.min(axis=1))
            self.high.append(nodes.max(axis=1))
            weight = self.weight.reshape(1 << level, -1)
            self.total.append((nodes * weight[:, :, None]).sum(axis=1))
            self.count.append(weight.sum(axis=1))

    def halved(self, points: np.ndarray, size: int) -> np.ndarray:
        order = np.arange(size)
        for level in range(self.levels):
            rows = order.reshape(1 << level, -1)
            nodes = points[np.minimum(rows, len(points) - 1)]
            side = (nodes.max(axis=1) - nodes.min(axis=1)).argmax(axis=1)
            along = np.take_along_axis(nodes, side[:, None, None], axis=2)[:, :, 0]
            order = np.take_along_axis(rows, np.argsort(along, axis=1, kind="stable"), axis=1).ravel()
        return order


def nearest_entries(parts: Tree, entries: Tree) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
    """Nearest entry of every part in tree order, and which nodes were assigned as a whole.

    Equally near entries go to the lower index.  Nodes come as level, nodes and entries.
    """
    found = np.full(len(parts.order), -1, dtype=np.int64)
    whole = []
    node, other = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for level in range(max(parts.levels, entries.levels) + 1):
        mine, theirs = min(level, parts.levels), min(level, entries.levels)
        low, high = parts.low[mine], parts.high[mine]
        least, most = np.empty(len(node), np.int64), np.empty(len(node), np.int64)
        for at in range(0, len(node), PAIRS):
            a, b = node[at:at + PAIRS], other[at:at + PAIRS]
            over, under = low[a] - entries.high[theirs][b], entries.low[theirs][b] - high[a]
            gap = np.maximum(np.maximum(over, under), 0)
            reach = np.maximum(high[a] - entries.low[theirs][b], entries.high[theirs][b] - low[a])
            least[at:at + PAIRS], most[at:at + PAIRS] = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
        first = np.flatnonzero(np.diff(node, prepend=-1))
        times = np.diff(np.append(first, len(node)))
        near = least <= np.repeat(np.minimum.reduceat(most, first), times)
        node, other = node[near], other[near]
        first = np.flatnonzero(np.diff(node, prepend=-1))
        times = np.diff(np.append(first, len(node)))
        if theirs == entries.levels:
            sure = first[times == 1]
            whole.append((mine, node[sure], entries.order[other[sure]]))
            width = len(found) >> mine
            found.reshape(-1, width)[node[sure]] = entries.order[other[sure]][:, None]
            open_ = np.repeat(times > 1, times)
            node, other = node[open_], other[open_]
        if not len(node):
            break
        if level < max(parts.levels, entries.levels):
            down, across = 1 + (level < parts.levels), 1 + (level < entries.levels)
            # Children of one node stay together, each with the children of all its entries.
            child = (node[:, None] * down + np.arange(down))[:, :, None] + np.zeros(across, np.int64)
            near = np.zeros((len(node), down, 1), np.int64) + (other[:, None, None] * across + np.arange(across))
            order = np.argsort(child.ravel(), kind="stable")
            node, other = child.ravel()[order], near.ravel()[order]
    if len(node):
        compare_leaves(parts, entries, node, other, found)
    return found, whole


def compare_leaves(parts: Tree, entries: Tree, node: np.ndarray, other: np.ndarray, found: np.ndarray) -> None:
    """Fill in the nearest entry of each part of the leaves ``node``, among the entries ``other`` paired with them."""
    leaves = parts.points.reshape(1 << parts.levels, -1, parts.points.shape[1])
    index = entries.order[other]
    order = np.lexsort((index, node))
    node, other, index = node[order], other[order], index[order]
    first = np.flatnonzero(np.diff(node, prepend=-1))
    result = found.reshape(1 << parts.levels, -1)
    at = 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(first, first[at] + PAIRS)))
        some = slice(first[at], first[to] if to < len(first) else len(node))
        away = leaves[node[some]] - entries.points[other[some]][:, None, :]
        distance = np.einsum("ijk,ijk->ij", away, away)
        starts = first[at:to] - first[at]
        times = np.diff(np.append(starts, len(distance)))
        nearest = np.repeat(np.minimum.reduceat(distance, starts), times, axis=0)
        tied = np.where(distance == nearest, index[some][:, None], np.iinfo(np.int64).max)
        result[node[first[at:to]]] = np.minimum.reduceat(tied, starts)
        at = to


def whole_parts(vectors: DataFrame, scale: float, limit: int) -> DataFrame:
    """Rows with a usable vector, and its components as whole numbers in ``v``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).withColumn(
        "v", F.transform("embedding", lambda x: F.least(F.greatest(
            F.floor(x.cast("double") * scale), F.lit(-limit)), F.lit(limit)).cast("int"))).drop("embedding")


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: float = 1024.0) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` (``vec_id``, ``embedding`` and any other columns), and the codebook of each part.

    A component ``x`` counts as ``floor(scale * x)``.  Vectors are cut into equal
    ``parts``; shorter ones count as ending in zeros.  Codebooks start as the parts of
    the vectors with the ``entries`` smallest ids.  In each round an entry becomes the
    rounded-down mean of its parts; entries without parts stay.  Rows whose vector is
    null or holds a null or a number that isn't finite are left out.  Components are
    held within what exact 64-bit distances allow, 2 ** 27 for 64 of them.

    Returns the other columns with ``code``, an entry index for each part, and
    ``error``, the squared distance between the vector and its code's entries.
    """
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("embedding"))).first()[0]
    size = -(-max(width or 1, 1) // parts)
    limit = min(math.isqrt((1 << 61) // (size * parts)), (1 << 31) - 1)
    whole = whole_parts(vectors, scale, limit)

    def matrix(column: pa.Array) -> np.ndarray:
        lengths = np.diff(column.offsets.to_numpy())
        out = np.zeros((len(column), size * parts), np.int64)
        row = np.repeat(np.arange(len(column)), lengths)
        out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy()
        return out.reshape(len(column), parts, size)

    others = [c for c in whole.columns if c != "v"]
    kept = whole.select(*others).schema

    def plant(batches):
        """Sort the parts of a block of vectors into trees."""
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch.column("v"))
                rows = pa.StructArray.from_arrays([batch.column(c) for c in others], others)
                yield pa.RecordBatch.from_pydict({
                    "rows": pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), rows),
                    "points": [points.astype(np.int32).tobytes()],
                    "orders": [[Tree(points[:, p], LEAF).order.astype(np.int32).tobytes() for p in range(parts)]]})

    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in kept)
    blocks = stored(whole.mapInArrow(plant, f"rows array<struct<{fields}>>, points binary, orders array<binary>"), "vector-blocks")
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "v").select("v").limit(entries).collect()
    start = matrix(pa.array([r["v"] for r in first], pa.list_(pa.int32())))
    books = [start[:, p].copy() for p in range(parts)]

    def assigned(row: dict, books: list[np.ndarray]):
        points = np.frombuffer(row["points"], np.int32).reshape(-1, parts, size).astype(np.int64)
        for p, book in enumerate(books):
            tree = Tree(points[:, p], LEAF, np.frombuffer(row["orders"][p], np.int32))
            yield p, points[:, p], tree, *nearest_entries(tree, Tree(book, 1))

    def summed(books: list[np.ndarray]):
        def run(batches):
            """Add up the parts of each entry over all blocks of a task."""
            total = np.zeros((parts, len(books[0]), size + 1), np.int64)
            for batch in batches:
                for row in batch.select(["points", "orders"]).to_pylist():
                    for p, _, tree, found, nodes in assigned(row, books):
                        single = np.ones(len(found), dtype=bool)
                        for level, node, entry in nodes:
                            np.add.at(total[p, :, 1:], entry, tree.total[level][node])
                            np.add.at(total[p, :, 0], entry, tree.count[level][node])
                            single.reshape(1 << level, -1)[node] = False
                        single &= tree.weight > 0
                        np.add.at(total[p, :, 1:], found[single], tree.points[single])
                        np.add.at(total[p, :, 0], found[single], 1)
            p, entry = np.nonzero(total[:, :, 0])
            yield pa.RecordBatch.from_pydict({
                "part": p, "entry": entry, "sums": pa.array(total[p, entry].tolist(), pa.list_(pa.int64()))})
        return run

    for _ in range(rounds if first else 0):
        sums = blocks.select("points", "orders").mapInArrow(summed(books), "part long, entry long, sums array<long>") \
            .groupBy("part", "entry").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size + 1)]).alias("sums"))
        books = [b.copy() for b in books]
        for r in sums.collect():  # one row for each entry at most
            books[r["part"]][r["entry"]] = np.array(r["sums"][1:], np.int64) // r["sums"][0]

    def encode(batches):
        for batch in batches:
            for at, row in enumerate(batch.select(["points", "orders"]).to_pylist()):
                rows = batch.column("rows").slice(at, 1).flatten()
                code, error = np.zeros((len(rows), parts), np.int32), np.zeros(len(rows), np.int64)
                for p, points, tree, found, _ in assigned(row, books):
                    real = tree.weight > 0
                    code[tree.order[real], p] = found[real]
                    error += ((points - books[p][code[:, p]]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*rows.flatten(), pa.array(code.tolist(), pa.list_(pa.int32())), pa.array(error)], names=[*others, "code", "error"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return blocks.mapInArrow(encode, f"{columns}, code array<int>, error long"), books


def hexadecimal(code: Column) -> Column:
    """Two hexadecimal digits for each index of a code, in order."""
    return F.lower(F.array_join(F.transform(code, lambda i: F.lpad(F.hex(i), 2, "0")), ""))


def vector_codes(spark, sf_dir: str) -> DataFrame:
    """Four-byte code and error of every vector, with the error of all vectors of its label."""
    import hashlib

    codes, books = compress_vectors(corpus_table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    codes = stored(codes, "vector-codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same")), "left").select(
        "vec_id", hexadecimal(F.col("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
