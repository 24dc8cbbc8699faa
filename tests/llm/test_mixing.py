from __future__ import annotations

import pytest

from promptkiln.llm.mixing import mix_documents, plan_mix, source_targets, text_size
from tests.llm.helpers import DOC_SCHEMA, documents, odd_documents


def filled_by_hand(sizes, weights, share, most):
    """Share the budget by weight; fix sources that overflow at their limit; share the rest again."""
    budget, fixed = share * sum(sizes.values()), {}
    while True:
        rest = {s for s in sizes if s not in fixed}
        left, weight = budget - sum(fixed.values()), sum(weights[s] for s in rest)
        over = {s for s in rest if left * weights[s] / weight > most * sizes[s]}
        if not over:
            return {**fixed, **{s: left * weights[s] / weight for s in rest}}
        fixed.update({s: most * sizes[s] for s in over})


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1000, "c": 5, "d": 400, "e": 0}, {"a": 10}, {"a": 7, "b": 9000}])
def test_targets_match_resharing_by_hand(spark, sizes):
    weights = {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(sorted(sizes))}
    rows = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in source_targets(rows, 1.5, 2.0).collect()}
    assert got == pytest.approx(filled_by_hand(sizes, weights, 1.5, 2.0))


def test_copies_come_near_their_targets_and_reruns_agree(spark):
    docs = documents(spark, [(i, "w " * (i % 7 + 1), None, ["x", None, "y"][i % 3]) for i in range(6000)])
    sized = docs.select("doc_id", "source", text_size(docs["text"]).alias("size"))
    first, second = (sorted(plan_mix(sized, "doc_id").collect()) for _ in range(2))
    assert first == second
    for source in ("x", "y", None):
        rows = [r for r in first if r["source"] == source]
        taken = sum(r["size"] * r["copies"] for r in rows)
        assert taken == pytest.approx(rows[0]["target"], rel=0.06)
        assert max(r["copies"] for r in rows) <= 2


def test_small_sources_come_near_their_targets(spark):
    docs = documents(spark, [(i, "w " * (1 + i * 37 % 200), None, f"s{i % 20:02}") for i in range(1000)])
    rows = plan_mix(docs.select("doc_id", "source", text_size(docs["text"]).alias("size")), "doc_id") \
        .selectExpr("source", "target", "size * copies AS taken").groupBy("source", "target").sum("taken").collect()
    assert len(rows) == 20
    assert all(taken == pytest.approx(target, rel=0.05) for _, target, taken in rows)


def test_mixed_documents_keep_their_columns(spark):
    docs = odd_documents(spark).selectExpr("*", "1 AS size", "2 AS copies", "3 AS row")
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert 0 < mixed.count() <= 2 * docs.count()
    assert mixed.exceptAll(docs.unionAll(docs)).count() == 0
    assert mix_documents(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
