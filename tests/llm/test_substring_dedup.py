from __future__ import annotations

import re

import numpy as np

from promptkiln.llm.substring_dedup import ANCHOR, COVER, PERIOD, WINDOW, remove_repeats
from tests.llm.helpers import DOC_SCHEMA, documents, odd_documents


def by_hand(rows):
    order = lambda r: float("inf") if r["doc_id"] is None else r["doc_id"]
    words = [re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "") for r in rows]
    first = {}
    for r, w in zip(rows, words):
        for i in range(len(w) - WINDOW + 1):
            key = tuple(w[i:i + WINDOW])
            first[key] = min(first.get(key, float("inf")), order(r))
    out = []
    for r, w in zip(rows, words):
        gone = {j for i in range(len(w) - WINDOW + 1) if first[tuple(w[i:i + WINDOW])] < order(r) for j in range(i, i + WINDOW)}
        out.append((r["doc_id"], len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=repr)


def check(docs):
    assert sorted((tuple(r) for r in remove_repeats(docs).collect()), key=repr) == by_hand(docs.collect())


def test_every_pair_of_places_has_a_common_anchor():
    for a in range(PERIOD):
        for b in range(PERIOD):
            assert any((a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER and d + ANCHOR <= WINDOW
                       for d in range(PERIOD))


def test_random_texts_with_shared_passages(spark):
    rng = np.random.default_rng(8)
    passages = [[f"p{k}w{j}" for j in range(int(rng.integers(8, 40)))] for k in range(12)]
    rows = []
    for i in range(250):
        text = []
        for _ in range(int(rng.integers(0, 5))):
            text += [f"d{i}x{j}" for j in range(int(rng.integers(0, 20)))]
            passage = passages[int(rng.integers(len(passages)))]
            text += passage[int(rng.integers(0, 6)):]
        rows.append((int(rng.permutation(250)[0]) if i % 9 == 0 else 1000 - i, " ".join(text)))
    check(documents(spark, rows, parts=9))


def test_odd_rows(spark):
    check(odd_documents(spark))
    check(documents(spark, [(2, "a " * 30), (1, "a " * 13), (3, "A " * 30), (None, "a " * 12)]))
    assert remove_repeats(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
