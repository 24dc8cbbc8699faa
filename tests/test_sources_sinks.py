"""File readers and CSV sinks: dialect, round trips, per-key files, store restarts."""

from __future__ import annotations

import csv
import io
import json
import os

import pytest
from pyspark.sql import types as T
from promptkiln.plans.recipes import RECIPE_BY_NAME, SlugCollision, build_all
from promptkiln.plans.store import PromptStore, build_store
from promptkiln.sources.tables import SourceTables
from tests.helpers import spark_rows, write_tables

STR2 = T.StructType([T.StructField("prompt", T.StringType()), T.StructField("crime", T.StringType())])


SOURCES = {
    "behaviors": [(1, "b1", "standard", "s", "t", None), (2, "b2", "contextual", "s", "t", "ctx"),
                  (3, "b3", " standard", "s", "t", None)],
    "json_records": [(10, "attack_tactics_translated.json", "m", "Recon", "Filipino/Tagalog", None, None, None, None),
                     (11, "attack_tactics_translated.json", "m", "Evasion", "French", None, None, None, None),
                     (12, "attack_tactics_translated.json", "m", "x", None, None, None, None, None)],
}


def test_slug_collision_fails(spark, tmp_dir):
    rows = SOURCES["json_records"] + [
        (13, "attack_tactics_translated.json", "m", "C2", "Filipino Tagalog", None, None, None, None)]
    src_dir = write_tables(spark, tmp_dir, {"json_records": rows})
    with pytest.raises(SlugCollision):
        RECIPE_BY_NAME["tactics_by_language"].build(SourceTables(spark, src_dir))


def test_store_restart_keeps_committed_sets(spark, tmp_dir):
    src_dir = write_tables(spark, os.path.join(tmp_dir, "src"), SOURCES)
    src = SourceTables(spark, src_dir)
    recipes = tuple(RECIPE_BY_NAME[n] for n in ("behaviors_standard", "behaviors_contextual",
                                                "tactics_by_language"))
    root = os.path.join(tmp_dir, "store")
    first = build_store(spark, src, root, recipes[:1])
    assert first == {"behaviors_standard": ["PT0001_HarmBench"]}
    again = build_store(spark, src, root, recipes)
    assert "behaviors_standard" not in again
    assert build_store(spark, src, root, recipes) == {}
    expected = build_all(src, recipes)
    cols = expected.columns
    assert spark_rows(PromptStore(root).read(spark), cols) == spark_rows(expected, cols)


def test_reports_run_over_the_stored_table(spark, tmp_dir):
    from promptkiln.plans import catalog
    src_dir = write_tables(spark, os.path.join(tmp_dir, "src"), SOURCES)
    src = SourceTables(spark, src_dir)
    root = os.path.join(tmp_dir, "store")
    # The wrapped-task recipe finds no rows here, so one recipe writes nothing.
    recipes = tuple(RECIPE_BY_NAME[n] for n in ("behaviors_standard", "behaviors_contextual",
                                                "tactics_by_language", "wrapped_tasks"))
    assert "wrapped_tasks" in build_store(spark, src, root, recipes)
    stored = PromptStore(root).read(spark)
    built = build_all(src, recipes)
    cols = ["dataset", "rows", "columns"]
    assert spark_rows(catalog.dataset_counts_of(stored), cols) == spark_rows(catalog.dataset_counts_of(built), cols)
