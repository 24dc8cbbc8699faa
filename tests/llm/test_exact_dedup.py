from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np

from promptkiln.llm.exact_dedup import directory, drop_exact_copies, exact_groups
from tests.llm.helpers import DOC_SCHEMA, documents, odd_documents


def body(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def by_hand(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[body(r["text"])].append(r)
    best = lambda r: (-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"] or 0)
    return {text: (min(group, key=best), len(group)) for text, group in groups.items()}


def weak_key(text):
    """A key that many texts share, so that chains of different texts form."""
    return f"{len(text) % 3:x}" * 64


def check(docs, key=None):
    extra = {} if key is None else {"key": key}
    rows = docs.collect()
    wanted = by_hand(rows)
    got = exact_groups(docs, **extra).collect()
    assert len(got) == len(rows)
    sizes = sorted((r["keep_id"] is None, r["keep_id"] or 0, r["group_size"]) for r in got if r["kept"])
    assert sizes == sorted((w["doc_id"] is None, w["doc_id"] or 0, n) for w, n in wanted.values())
    if key is None:
        by_digest = {hashlib.sha256(t.encode()).hexdigest(): v for t, v in wanted.items()}
        for r in got:
            best, size = by_digest[r["text_sha256"]]
            assert (r["keep_id"], r["group_size"]) == (best["doc_id"], size)
    left = drop_exact_copies(docs, **extra)
    assert left.columns == docs.columns
    assert sorted(map(repr, left.collect())) == sorted(repr(w) for w, _ in wanted.values())


def test_groups_match_a_plain_grouping(spark):
    check(odd_documents(spark).selectExpr("*", "7 AS row", "'x' AS key"))


def test_different_texts_under_one_key_stay_apart(spark):
    check(odd_documents(spark), weak_key)


def test_large_group_of_copies(spark):
    check(documents(spark, [(i, "same  text" if i % 3 else f"text {i}") for i in range(900)], parts=7))


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], DOC_SCHEMA)).count() == 0


def test_directory_splits_only_overfull_buckets():
    weights = np.array([9, 1, 1, 1, 1, 1, 1, 1])
    assert directory(weights, 4).tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert directory(weights, 100).tolist() == [0] * 8
