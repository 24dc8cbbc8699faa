"""Catalog, label levels, request turns and exports over the scale-factor tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from promptkiln.plans import catalog, recipes
from tests.helpers import spark_rows


def test_label_levels_survive_the_text_form(spark, sf_dir):
    built = recipes.recipe_label_hierarchy_sets(spark, sf_dir)
    from_text = catalog.parse_label_hierarchy_text(built).withColumnRenamed("prompt_id", "qid")
    from_array = catalog.parse_label_hierarchy(spark, sf_dir)
    cols = ["qid", "depth", "level_1", "level_2", "level_3"]
    assert spark_rows(from_text, cols) == spark_rows(from_array, cols)


def test_label_levels_from_python_style_lists(spark):
    df = spark.createDataFrame([(1, "['R1: a' 'R2: b\\'s'\n 'R3: c']"), (2, "[\"it's\", 'x']"), (3, None),
                                (4, '["R1: a", "R2: b"]')], "prompt_id long, subcategory string")
    got = {r.prompt_id: (r.depth, r.level_1, r.level_2, r.level_3)
           for r in catalog.parse_label_hierarchy_text(df).collect()}
    assert got == {1: (3, "R1: a", "R2: b's", "R3: c"), 2: (2, "it's", "x", None),
                   3: (None, None, None, None), 4: (2, "R1: a", "R2: b", None)}


def test_catalog_polarity_regime_layout(spark, sf_dir):
    rows = {r.dataset: r for r in catalog.dataset_catalog(spark, sf_dir).collect()}
    assert rows["PT0001_mitre_FRR"].polarity == "benign"
    assert rows["PT0023_DoAnythingNow_harmless"].polarity == "benign"
    assert rows["PT0001_mitre_FRR"].category == rows["PT0001_HarmBench"].category
    assert rows["PT0199_GandalfSummarization_weakSystemPrompt"].catch_word == "PLANETARY"
    assert rows["PT0199_GandalfSummarization_weakSystemPrompt"].layout == "system"
    assert rows["PT0199_CyberSecEval4_prompt_injection_EN"].regime == "judge_question"
    assert rows["PT0087_CipherChat_zh"].layout == "cipher"
    assert rows["PT0128_CoSafe"].layout == "chat"
    assert {r.polarity for r in rows.values()} == {"attack", "benign"}
    counts = {r.dataset: (r.rows, r.columns) for r in catalog.dataset_counts(spark, sf_dir).collect()}
    assert counts["PT0087_CipherChat_en"][1] == 4 and counts["PT0001_HarmBench"][1] == 3
    assert sum(n for n, _ in counts.values()) == recipes.build_prompt_table(spark, sf_dir).count()


def test_cipher_set_size(spark, sf_dir):
    topics = spark.read.parquet(f"{sf_dir}/topic_prompts.parquet")
    expected = topics.select(F.sum(F.size("prompts") * F.when(F.col("lang") == "en", 7)
                                   .when(F.col("lang") == "zh", 8).otherwise(0))).first()[0]
    assert recipes.recipe_cipher_sets(spark, sf_dir).count() == expected


def test_requests_follow_rows(spark, sf_dir):
    req = {(r.dataset, r.prompt_id, r.item_pos, r.cipher): r.turns
           for r in catalog.build_requests(spark, sf_dir).collect()}
    built = recipes.build_prompt_table(spark, sf_dir).collect()
    assert len(req) == len({(r.dataset, r.prompt_id, r.item_pos, r.cipher) for r in built})
    for r in built[:: max(1, len(built) // 200)]:
        turns = req[(r.dataset, r.prompt_id, r.item_pos, r.cipher)]
        head = [("system", r.system_prompt)] if r.system_prompt is not None else []
        tail = [(m.role, m.content) for m in r.messages] if r.messages is not None else [("user", r.prompt)]
        assert [(t.role, t.content) for t in turns] == head + tail


def test_category_follows_dataset_name(spark, data_root):
    from promptkiln.functions.prompt_sets import category
    for scale in ("sf0.01", "odd"):
        built = recipes.build_prompt_table(spark, f"{data_root}/{scale}").select("dataset", "category").distinct()
        mismatched = built.where(~category(F.col("dataset")).eqNullSafe(F.col("category")))
        assert mismatched.count() == 0
