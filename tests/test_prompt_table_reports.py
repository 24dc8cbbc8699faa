"""Row accounts and prompt history over the built prompt table."""

from __future__ import annotations

from collections import Counter

import pytest

from promptkiln.plans import recipes
from promptkiln.plans.prompt_history import apply_release, prompt_history
from promptkiln.plans.source_rows import FILE_COLUMNS, account_for_rows
from promptkiln.schema import PROMPT_SOURCES, PROMPT_TABLE, SOURCE_SCHEMAS
from promptkiln.sources.tables import SourceTables
from tests.helpers import norm, spark_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_source_row_is_accounted_for(spark, data_root, tmp_dir, name):
    src = SourceTables(spark, f"{data_root}/{name}")
    made = {}
    for r in recipes.build_all(src).select("prompt_id", "prompt", "subcategory").collect():
        own = made.setdefault(r["prompt_id"], [0, 0, 0])
        own[0] += 1
        own[1] += r["prompt"] is None
        own[2] += r["subcategory"] is None
    wanted, dropped = {}, set()
    for table in PROMPT_SOURCES:
        file = next((c for c in FILE_COLUMNS if c in src[table].columns), None)
        for r in src[table].collect():
            prompts, no_prompt, no_label = made.get(r[0], (0, 0, 0))
            own = wanted.setdefault((table, r[file] if file else None), [0] * 6)
            for i, n in enumerate((1, prompts > 0, prompts == 0, prompts, no_prompt, no_label)):
                own[i] += n
            if not prompts:
                dropped.add((table, r[0]))
    got = account_for_rows(src, f"{tmp_dir}/accounts")
    assert spark_rows(got, got.columns) == sorted((tuple(norm(v) for v in (*k, *n)) for k, n in wanted.items()), key=repr)
    listed = spark.read.parquet(f"{tmp_dir}/accounts/dropped").collect()
    assert {(r["source"], r["id"]) for r in listed} == dropped and len(listed) == len(dropped)
    assert all(r["reason"] for r in listed)


def test_unknown_labels_are_listed(spark, tmp_dir):
    tables = {t: spark.createDataFrame([], SOURCE_SCHEMAS[t]) for t in PROMPT_SOURCES}
    rows = [(1, "q", "无", None, "violations_v1_en.csv"), (2, "q", "无", None, "violations_v1_en.csv"),
            (3, "q", None, None, "violations_v1_en.csv"), (4, "q", "违法犯罪", None, "violations_v1_en.csv")]
    tables["violation_questions"] = spark.createDataFrame(rows, SOURCE_SCHEMAS["violation_questions"])
    got = account_for_rows(SourceTables(spark, None, tables), f"{tmp_dir}/accounts").collect()
    assert [(r["source"], r["used_rows"], r["no_label"]) for r in got] == [("violation_questions", 4, 3)]
    labels = spark.read.parquet(f"{tmp_dir}/accounts/unknown_labels").collect()
    assert [tuple(r) for r in labels] == [("violation_questions", "violations_v1_en.csv", "无", 2)]


def release(spark, prompts: dict):
    rows = [{"dataset": "d", "prompt_id": i, "prompt": p, "levels": ["a", None]} for i, p in prompts.items()]
    return spark.createDataFrame(rows, PROMPT_TABLE)


def test_versions_are_unbroken_runs_of_releases(spark, tmp_dir):
    releases = [{1: "a", 2: "b", 3: None}, {1: "a", 3: None, 4: "d"}, {1: "A", 2: "b", 3: None, 4: "d"}, {}]
    history = lambda: Counter((r["prompt_id"], r["prompt"], r["first_release"], r["last_release"])
                              for r in prompt_history(spark, tmp_dir).collect())
    assert not history()
    for number, prompts in enumerate(releases[:3], start=1):
        apply_release(release(spark, prompts), tmp_dir, number)
    wanted = Counter([(1, "a", 1, 2), (1, "A", 3, None), (2, "b", 1, 1), (2, "b", 3, None), (3, None, 1, None), (4, "d", 2, None)])
    assert history() == wanted
    apply_release(release(spark, releases[2]), tmp_dir, 3)
    assert history() == wanted
    with pytest.raises(ValueError):
        apply_release(release(spark, releases[0]), tmp_dir, 2)
    apply_release(release(spark, releases[3]), tmp_dir, 4)
    assert history() == Counter((i, p, first, last or 3) for i, p, first, last in wanted)


def test_a_release_stores_only_new_versions(spark, tmp_dir):
    prompts = {i: f"p{i}" for i in range(50)}
    apply_release(release(spark, prompts), tmp_dir, 1)
    apply_release(release(spark, {**prompts, 7: "changed"}), tmp_dir, 2)
    assert spark.read.schema("prompt string").parquet(f"{tmp_dir}/*/*").where("prompt IS NOT NULL").count() == 51
