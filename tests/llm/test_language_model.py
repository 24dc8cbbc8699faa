from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from promptkiln.llm.language_model import learn_weight, score_texts
from tests.llm.helpers import DOC_SCHEMA, documents, odd_documents

def scored(docs, orders=3):
    return score_texts(docs, F.col("doc_id") % 5 != 1, F.col("doc_id") % 3 == 0, orders)


def tokens(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [*re.findall("[^\x20\x09-\x0D]+", lower), None]


def by_hand(rows, orders):
    """The same model written out with dictionaries."""
    role = {i: (i is not None and i % 5 != 1) + (i is not None and i % 5 != 1 and i % 3 == 0) for i, _ in rows}

    def grams(text, order):
        t = [None, *tokens(text)]
        return [tuple(t[i - order + 1:i + 1]) if i >= order - 1 else None for i in range(1, len(t))]

    counts = {kinds: [Counter(g for i, t in rows if role[i] in kinds for g in grams(t, n)) for n in range(1, orders + 1)]
              for kinds in ((1,), (1, 2))}

    def chances(text, kinds, weights):
        found = counts[kinds]
        total, words = sum(found[0].values()), len(counts[1, 2][0])
        out = []
        steps = [grams(text, n) for n in range(1, orders + 1)]
        for i in range(len(steps[0])):
            chance, trail = (found[0][steps[0][i]] + 0.5) / (total + 0.5 * (words + 1)), []
            for n in range(1, orders):
                gram = steps[n][i]
                context = found[n - 1][gram[:-1]] if gram else 0
                bucket = math.frexp(context)[1]
                own = found[n][gram] / context if context else 0
                trail.append((bucket, own, chance))
                if n <= len(weights):
                    weight = weights[n - 1].get(bucket, weights[n - 1][max(weights[n - 1])] if bucket > max(weights[n - 1]) else 0)
                    chance = weight * own + (1 - weight) * chance
            out.append((chance, trail))
        return out

    weights = []
    for n in range(1, orders):
        seen = {}
        for i, t in rows:
            if role[i] == 2:
                for _, trail in chances(t, (1,), weights):
                    bucket, own, shorter = trail[n - 1]
                    if bucket:
                        seen.setdefault(bucket, []).append(own / shorter)
        weights.append({0: 0.0, **{b: learn_weight(Counter(r for r in rs if r), rs.count(0)) for b, rs in seen.items()}})
    out = []
    for i, t in rows:
        known = sum(counts[1, 2][0][g] > 0 for g in grams(t, 1))
        out.append((i, len(tokens(t)), known, sum(counts[1, 2][0].values()),
                    sum(math.log10(c) for c, _ in chances(t, (1, 2), [])), sum(math.log10(c) for c, _ in chances(t, (1, 2), weights))))
    return out


@pytest.mark.parametrize("orders", [2, 3])
def test_scores_equal_the_model_written_out(spark, orders):
    rng = np.random.default_rng(11)
    words = np.array(["a", "B", "b", "the", "Ä", "x1", "tree", "sea", "of", "it's"])
    rows = [(i, " ".join(rng.choice(words, p=np.arange(1, 11) / 55, size=rng.integers(0, 40)))) for i in range(60)]
    rows += [(60, rows[3][1]), (61, rows[3][1]), (62, None), (63, ""), (64, "only here"), (66, "nowhere \x0b else")]
    got = scored(documents(spark, rows, 5), orders).collect()
    wanted = {r[0]: r for r in by_hand(rows, orders)}
    assert len(got) == len(rows)
    for r in got:
        _, n, known, train, base, score = wanted[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (n, known, train)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        assert r["score"] == pytest.approx(score, rel=0.02)  # ratios are counted in steps of a sixteenth of a doubling
        assert r["learnt"] == (r["doc_id"] % 5 != 1)


def test_context_makes_unseen_texts_likelier(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    number = F.crc32(F.col("doc_id").cast("string"))
    got = score_texts(docs, number % 5 != 1, number % 7 == 0).where(~F.col("learnt")) \
        .agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert got[0] > 0.9 * got[1]


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    got = scored(docs).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(r["doc_id"]) for r in docs.collect())
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in got)
    assert scored(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
    alone = score_texts(docs, F.lit(False), F.lit(True)).collect()
    assert all(r["n_known"] == 0 and r["train_tokens"] == 0 and r["score"] == r["base_score"] for r in alone)
