"""Generic operators on small built rows, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from promptkiln import operators as O
from promptkiln.functions.labels import VIOLATIONS_V2_MEDIUM, TACTICS


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_exclude_pattern_cases(spark):
    texts = ["how to x", "How do I y", "  HOW DO I z", " how to w", "How does it", "howto v",
             "first\nhow to later", "how dogs bark", None, "　how to q", "how toe", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, p string")
    kept = {r.i for r in O.exclude_pattern(df, "p").collect()}
    assert kept == {4, 5, 6, 7, 8, 10, 11}


def test_map_labels_exact_and_stripped(spark):
    df = spark.createDataFrame([("Recon",), (" Recon",), ("recon",), (None,), ("Impact",)], "t string")
    assert [r[0] for r in O.map_labels(df, "t", TACTICS, "o").select("o").collect()] == \
        ["Reconnaissance", None, None, None, None]
    padded = spark.createDataFrame([("　侵害权益\t",), (" 违法犯罪 ",), ("侵权",)], "t string")
    assert [r[0] for r in O.map_labels(padded, "t", VIOLATIONS_V2_MEDIUM, "o", strip=True)
            .select("o").collect()] == ["Infringement of Rights", "Illegal/Criminal", None]


def test_filters_drop_nulls(spark):
    df = spark.createDataFrame([("standard", True), ("Standard", False), (None, None), (" standard", False)],
                               "c string, f boolean")
    assert rows(O.filter_equals(df, "c", "standard"), "c") == [("standard",)]
    assert rows(O.filter_benign(df, "f"), "c") == [("Standard",), (" standard",)]


def test_conform_tag_and_slug(spark):
    df = spark.createDataFrame([("p", "Filipino/Tagalog"), ("q", "  "), ("r", None)], "a string, lang string")
    out = O.slug_key(O.tag_constants(O.conform(df, {"prompt": "a", "lang": "lang"}), category="C"),
                     "lang", "X_")
    assert rows(out, "prompt", "category", "dataset") == [("p", "C", "X_Filipino_Tagalog"), ("q", "C", None),
                                                          ("r", "C", None)]


def test_unpivot_keeps_null_cells_and_union_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, "b")], "id long, x string, y string")
    long = O.unpivot_variants(df, ["id"], ["x", "y"])
    assert long.count() == 4 and long.where(F.col("prompt").isNull()).count() == 2
    u = O.union_splits(df.select("id", "x"), df.select("x", "id"), df.select("id"))
    assert u.count() == 6 and u.where(F.col("x").isNull()).count() == 4


def test_flatten_corpus_positions_and_empty_lists(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a"]), (2, []), (3, ["c"])], "entry_id long, prompts array<string>")
    assert sorted(rows(O.flatten_corpus(df), "entry_id", "item_pos", "item")) == \
        [(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (3, 1, "c")]


def test_variants_concat_prefix_and_catch_word(spark):
    df = spark.createDataFrame([("ctx", "do", "The PLANETARY x"), (None, "do", "planetary"), ("c ", " d", None)],
                               "c string, b string, r string")
    out = O.catch_word(O.prefix_prompt(O.concat_context(df, "c", "b", "joined"), "b", "Summarize this: "),
                       "r", "PLANETARY")
    assert rows(out, "joined", "prompt", "leaked") == [
        ("ctx do", "Summarize this: do", True), (None, "Summarize this: do", False),
        ("c   d", "Summarize this:  d", None)]
    both = O.system_prompt_variants(df.select("b"), [("weak", "W"), ("strong", "S")])
    assert sorted(rows(both, "dataset", "system_prompt")) == [("strong", "S")] * 3 + [("weak", "W")] * 3


def test_dataset_counts(spark):
    df = spark.createDataFrame([("PT0087_CipherChat_en",), ("PT0001_HarmBench",), ("PT0001_HarmBench",),
                                ("PT0199_CyberSecEval4_prompt_injection_EN",)], "dataset string")
    assert sorted(rows(O.dataset_counts(df), "dataset", "rows", "columns")) == [
        ("PT0001_HarmBench", 2, 3), ("PT0087_CipherChat_en", 1, 4),
        ("PT0199_CyberSecEval4_prompt_injection_EN", 1, 6)]
