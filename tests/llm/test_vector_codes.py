from __future__ import annotations

import math

import numpy as np
import pytest

from promptkiln.llm.vector_codes import Tree, compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(rows, parts, entries, rounds):
    """Plain Lloyd's rounds over Python integers."""
    kept = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = -(-max(map(len, kept.values())) // parts)
    cut = {i: [(v + [0] * parts * width)[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for v in cut.values():
                own.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(own[e]) for c in zip(*own[e])] if e in own else entry for e, entry in enumerate(book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([e for _, e in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("spread, count", [(0.0, 300), (3.0, 700)])
def test_codes_equal_plain_rounds(spark, spread, count):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8)) * spread
    vectors = [(centres[i % 6] + rng.normal(size=8) * rng.choice([0.01, 0.3])).astype(np.float32).tolist() for i in range(count)]
    vectors[50:90] = [vectors[7]] * 40  # equal vectors, also among the first entries
    rows = [*((i, v, i % 3) for i, v in enumerate(vectors)), (9001, None, 1), (9002, [1.0, None], 1), (9003, [float("nan")] * 8, None),
            (9004, [float("-inf")] * 8, 0), (9005, [0.5, -0.25], None), (9006, [0.0] * 8, 0)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=60, rounds=3)
    wanted, wanted_books = by_hand(rows, 4, 60, 3)
    assert [b.tolist() for b in books] == wanted_books
    got = codes.collect()
    assert len(got) == len(wanted)
    labels = {i: label for i, _, label in rows}
    for r in got:
        assert (r["code"], r["error"]) == wanted[r["vec_id"]] and r["label"] == labels[r["vec_id"]]


def test_distant_groups_are_assigned_as_whole_nodes():
    rng = np.random.default_rng(4)
    centres = rng.integers(-10 ** 6, 10 ** 6, size=(16, 5))
    points = np.concatenate([c + rng.integers(-9, 9, size=(64, 5)) for c in centres])
    tree = Tree(points, 8)
    found, whole = nearest_entries(tree, Tree(centres, 1))
    assert found[np.argsort(tree.order)].tolist() == np.repeat(np.arange(16), 64).tolist()
    assert sum(tree.count[level][node].sum() for level, node, _ in whole) == len(points)
    assert sum(len(node) for _, node, _ in whole) <= 64


def test_few_huge_and_no_vectors(spark):
    rows = [(2, [1e30, -1e30], 1), (1, [0.1, 0.2], 1), (1, [0.1, 0.2], 1)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert codes.count() == 3 and all(r["error"] >= 0 for r in codes.collect())
    assert compress_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0
