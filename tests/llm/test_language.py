from __future__ import annotations

from itertools import product

import numpy as np

from promptkiln.llm.language import MARGIN, STRETCH, best_paths, label_languages, stretch_paths
from promptkiln.llm.words import offsets_of
from tests.llm.helpers import DOC_SCHEMA, documents, odd_documents

#: Invented languages: syllables, and the script they are written in.
SYLLABLES = {"aa": ["ka", "mo", "ti", "lu"], "bb": ["schr", "ung", "eit", "ver"], "cc": ["да", "не", "мо", "ти"]}


def texts(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang], size=int(rng.integers(1, 4)))) for _ in range(words))


def test_texts_and_spans(spark):
    rng = np.random.default_rng(1)
    examples = documents(spark, [(i, texts(rng, lang, 40), lang) for i in range(60) for lang in SYLLABLES] + [(0, None, "aa"), (1, "x", None)])
    mixed = [texts(rng, "aa", 50), texts(rng, "bb", 30), texts(rng, "cc", 20)]
    docs = documents(spark, [(i, texts(rng, lang, 15), lang) for i in range(40) for lang in SYLLABLES]
                     + [(900, " ".join(mixed)), (901, None), (902, " 12 -- "), (903, "")])
    rows = label_languages(docs, examples).join(docs.select("doc_id", "text", "lang"), "doc_id").collect()
    got = {r["doc_id"]: r for r in rows if r["doc_id"] >= 900}
    assert [(s["lang"], s["first_word"], s["words"]) for s in got[900]["spans"]] == [("aa", 0, 50), ("bb", 50, 30), ("cc", 80, 20)]
    assert all((got[i]["lang_pred"], got[i]["score"], got[i]["spans"]) == ("und", 0.0, []) for i in (901, 902, 903))
    single = label_languages(docs.where("doc_id < 900").selectExpr("doc_id * 10 + ascii(lang) % 10 AS doc_id", "text", "lang"), examples)
    wanted = {ord(lang[0]) % 10: lang for lang in SYLLABLES}
    assert np.mean([r["lang_pred"] == wanted[r["doc_id"] % 10] for r in single.collect()]) > 0.98


def test_odd_and_empty_tables(spark):
    empty = spark.createDataFrame([], DOC_SCHEMA)
    odd = odd_documents(spark)
    assert {r["lang_pred"] for r in label_languages(odd, empty).collect()} == {"und"}
    assert label_languages(odd, odd).count() == odd.count()
    assert label_languages(empty, odd).count() == 0


def test_best_paths_match_trying_all():
    rng = np.random.default_rng(9)
    lengths = np.array([3, 0, 6, 1, 5])
    starts, scores = offsets_of(lengths), rng.normal(size=(15, 3)) * 2
    path = best_paths(scores, starts, penalty=1.5)
    value = lambda s, p: sum(s[i, k] for i, k in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))
    for begin, end in zip(starts, starts[1:]):
        best = max((value(scores[begin:end], p) for p in product(range(3), repeat=end - begin)), default=0)
        assert np.isclose(value(scores[begin:end], path[begin:end]), best)


def test_stretches_of_long_texts_match_one_path():
    rng = np.random.default_rng(3)
    starts = offsets_of(np.array([0, 3 * STRETCH + 5, 7, STRETCH, MARGIN + STRETCH]))
    spoken = np.repeat(rng.integers(0, 3, size=starts[-1] // 40 + 1), 40)[:starts[-1]]
    scores = rng.normal(size=(starts[-1], 3)) + 4 * np.eye(3)[spoken]
    order = rng.permutation(starts[-1])
    codes = np.argsort(order)
    assert (stretch_paths(scores[order], codes, starts, 12.0) == best_paths(scores, starts, 12.0)).all()


def test_many_languages_and_rare_ones(spark):
    rng = np.random.default_rng(5)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    syllables = {f"l{i:03}": ["".join(rng.choice(letters, size=3)) for _ in range(12)] for i in range(140)}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang], size=2)) for _ in range(40))
    examples = documents(spark, [(i * 1000 + n, text(lang), lang) for i, lang in enumerate(syllables) for n in range(40 if i == 0 else 4)])
    docs = documents(spark, [(i, text(lang), None) for i, lang in enumerate(syllables)])
    got = {r["doc_id"]: r["lang_pred"] for r in label_languages(docs, examples, most_examples=200).collect()}
    assert got == dict(enumerate(syllables))
