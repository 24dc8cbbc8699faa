from __future__ import annotations

import re

import numpy as np
import pytest

from promptkiln.llm.repetition import find_runs, runs_of
from tests.llm.helpers import DOC_SCHEMA, documents, odd_documents


def by_hand(words, least=0):
    """Every run by trying all periods, shortest first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_those_found_by_trying_all_periods(letters):
    rng = np.random.default_rng(letters)
    for length in [*range(12), *rng.integers(12, 90, size=120)]:
        words = rng.integers(letters, size=length)
        if length > 30:  # repeat a block within repeats
            words[10:30] = np.resize(words[10:10 + int(rng.integers(1, 9))], 20)
        assert sorted(runs_of(words)) == by_hand(words.tolist())


def repetitive_texts():
    rng = np.random.default_rng(5)
    for i in range(60):
        words = [f"w{n}" for n in rng.integers(4 + i, size=int(rng.integers(5, 200)))]
        for _ in range(int(rng.integers(4))):
            block = words[:int(rng.integers(1, 12))]
            at = int(rng.integers(len(words)))
            words[at:at] = (block * int(rng.integers(2, 9)))[:int(rng.integers(4, 70))]
        yield " ".join(words)


def test_texts_with_repeats(spark):
    odd = [(i + 1000, t) for i, t in enumerate([None, "", " \n", "a " * 11, "a " * 12, "A a " * 9, "x\ty\x0b" * 30000])]
    rows = [*enumerate(repetitive_texts()), *odd]
    got = find_runs(documents(spark, rows, 4)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        words = re.findall("[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        runs = [(0, len(words), 2)] if r["doc_id"] == 1006 else by_hand(words, 12)
        assert [tuple(x) for x in r["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r["n_words"] == len(words)
    assert sum(len(r["runs"]) for r in got) > 40


def test_texts_without_any_repeated_passage(spark):
    text = " ".join(f"w{n}" for n in range(40))
    row, = find_runs(documents(spark, [(1, text)], 1)).collect()
    assert (row["n_words"], row["runs"], row["collapsed"]) == (40, [], text)


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert find_runs(docs).count() == docs.count()
    assert find_runs(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
