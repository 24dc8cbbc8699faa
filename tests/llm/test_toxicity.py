from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from promptkiln.llm.toxicity import CLOSE, CopyIndex, ExampleIndex, drop_toxic, fit_toxicity, text_stems
from tests.llm.helpers import DOC_SCHEMA, ODD_TEXTS, documents


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented words; texts that hold enough words starting with "gromp" are labelled toxic."""
    rng = np.random.default_rng(2)
    words = [a + b for a in ("bal", "mer", "tis", "fon", "gan") for b in ("do", "ra", "lim", "tok", "sut", "ve")]
    rows, labels = [], []
    for i in range(900):
        text = list(rng.choice(words, size=int(rng.integers(5, 80))))
        toxic = int(i % 6 == 0)
        for at in range(len(text) // 25 + 1 if toxic else 0):
            text[at * 25 % len(text)] = "Gromp" + str(rng.choice(["el,", "in", "as!"]))
        rows.append((i, " ".join(text)))
        labels.append((i, toxic))
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_texts_are_told_apart(spark, labelled):
    docs, labels = labelled
    left = drop_toxic(docs, labels.where("doc_id < 600"))
    assert left.columns == docs.columns
    kept = {r["doc_id"] for r in left.collect()}
    held_out = {r["doc_id"]: r["toxic"] for r in labels.where("doc_id >= 600").collect()}
    assert np.mean([i in kept for i, t in held_out.items() if not t]) > 0.98
    assert np.mean([i not in kept for i, t in held_out.items() if t]) > 0.9


def test_odd_texts_and_tables(spark, labelled):
    docs, labels = labelled
    odd = documents(spark, [(2000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "balra")])
    some_null = labels.unionAll(spark.createDataFrame([(None, 1), (3, None)], labels.schema))
    left = drop_toxic(docs.unionAll(odd), some_null)
    assert left.where("doc_id >= 2000 OR doc_id IS NULL").count() == len(ODD_TEXTS) + 1
    assert drop_toxic(docs, labels.where("false")).count() == docs.count()
    empty = spark.createDataFrame([], DOC_SCHEMA)
    assert drop_toxic(empty, labels).count() == 0


def test_search_equals_a_full_comparison():
    rng = np.random.default_rng(4)
    weights = rng.uniform(0.5, 3, size=30)
    vectors = {}
    for i in range(1200):
        stems = np.sort(rng.choice(30, size=int(rng.integers(1, 6)), replace=False))
        vectors[tuple(stems.tolist()), tuple(rng.integers(1, 5, size=len(stems)).tolist())] = [1, i % 2, i]
    index = ExampleIndex(vectors, weights, 0.1, nearest=7)
    full = np.zeros((len(vectors), 30))
    for row, (stems, counts) in enumerate(sorted(vectors)):
        full[row, list(stems)] = index.unit(np.array(stems), np.array(counts))
    for _ in range(60):
        stems = np.sort(rng.choice(30, size=int(rng.integers(1, 6)), replace=False))
        counts = rng.integers(1, 5, size=len(stems))
        query = np.zeros(30)
        query[stems] = index.unit(stems, counts)
        cosine = (full @ query).round(9)
        wanted = [i for i in np.argsort(-cosine, kind="stable")[:7] if cosine[i] > 0]
        got = index.search(stems, counts)
        assert [c for c, _ in got] == pytest.approx([cosine[i] for i in wanted], abs=2e-9)


def test_stems_of_texts():
    text, stem, count, words = text_stems(pa.array(["Idiots, idiot!", None, "a idle"]), pa.array(["idio", "idle", "idiots", "a"]))
    assert list(zip(text.tolist(), stem.tolist(), count.tolist())) == [(0, 0, 2), (0, 2, 1), (2, 1, 1), (2, 3, 1)]
    assert words.tolist() == [2, 0, 2]


def test_copies_of_toxic_texts_without_telling_words(spark, labelled):
    """Two labelled texts share no word that tells toxic texts apart; copies of the toxic one are still found."""
    docs, labels = labelled
    rng = np.random.default_rng(8)
    toxic, clean = (["".join(rng.choice(list("aeioklmnrst"), size=7)) for _ in range(60)] for _ in range(2))
    near = toxic[:30] + ["balra"] + toxic[31:]
    rows = [(1000, toxic), (1001, clean), (1002, toxic), (1003, clean), (1004, near), (1005, toxic[:20] + clean[:40])]
    more = documents(spark, [(i, " ".join(words)) for i, words in rows])
    some = labels.unionAll(spark.createDataFrame([(1000, 1), (1001, 0)], labels.schema))
    left = {r["doc_id"] for r in drop_toxic(docs.unionAll(more), some).where("doc_id >= 1000").collect()}
    assert left == {1001, 1003, 1005}


def test_examples_that_are_read_in_several_slices(spark, labelled):
    docs, labels = labelled
    long = documents(spark, [(3000 + i, f"{'dora' * 100_000} {i} " * 3) for i in range(12)])
    some = labels.unionAll(spark.createDataFrame([(3000 + i, int(i == 5)) for i in range(12)], labels.schema))
    assert drop_toxic(docs.unionAll(long).coalesce(1), some).where("doc_id >= 3000").count() >= 11


def test_close_texts_equal_a_full_comparison():
    rng = np.random.default_rng(6)
    weights = np.append(np.sort(rng.uniform(0.5, 5, size=40))[::-1], 5.0)
    rows = rng.poisson(0.4, size=(80, 40))
    rows[:, 0] += rows.sum(axis=1) == 0
    queries = np.hstack([rows[rng.integers(0, 80, size=50)] + rng.poisson(0.05, size=(50, 40)), rng.poisson(0.1, size=(50, 5))])
    vectors = lambda table: (*np.nonzero(table), table[np.nonzero(table)])
    index = CopyIndex(*vectors(rows), weights, len(rows))
    full = rows * weights[:40]
    asked = queries * np.append(weights[:40], np.full(5, 5.0))
    cosine = (asked[:, :40] @ full.T) / np.linalg.norm(asked, axis=1)[:, None] / np.linalg.norm(full, axis=1)
    found = {(t, r): c for t, r, c in index.search(*vectors(queries), len(queries))}
    assert found == {(int(t), int(r)): pytest.approx(cosine[t, r]) for t, r in zip(*np.nonzero(cosine >= CLOSE))}
    assert len(found) >= 30
