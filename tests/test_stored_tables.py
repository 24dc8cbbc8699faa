"""Stored tables that grow: merged source rows, and streams stopped half-way.

Prompts, responses and languages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from promptkiln.plans.responses import latest_table, responses_latest, upsert_latest
from promptkiln.plans.scoring import failure_rates_by_model
from promptkiln.plans.store import DeltaTable, PromptStore, ingest_sources
from promptkiln.schema import CATCH_WORD, SOURCE_SCHEMAS, SUMMARIZATION_SETS
from promptkiln.streaming import responses as streams
from promptkiln.streaming.chat import stream_chat_ingest
from tests.helpers import spark_rows, write_tables


def land(spark, folder: str, table: str, *rows) -> None:
    spark.createDataFrame(list(rows), SOURCE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")


def behavior(key: int, text: str, kind: str) -> tuple:
    return key, text, kind, "chemical", None, "Context."


def tactic(key: int, text: str, language: str) -> tuple:
    return key, "attack_tactics_translated.json", text, "C2", language, None, None, None, None


def test_a_row_that_changes_its_set_leaves_the_old_one(spark, tmp_dir):
    sources, root = f"{tmp_dir}/sources", f"{tmp_dir}/store"
    land(spark, sources, "behaviors", behavior(1, "one", "standard"), behavior(2, "two", "standard"))
    ingest_sources(spark, sources, root)
    land(spark, sources, "behaviors", behavior(2, "two", "contextual"))
    assert ingest_sources(spark, sources, root)["behaviors"] == ["PT0001_HarmBench", "PT0139_HarmBench"]
    land(spark, sources, "behaviors", behavior(1, "one", "copyright"), behavior(3, "three", "contextual"))
    ingest_sources(spark, sources, root)
    rows = PromptStore(root).read(spark)
    assert spark_rows(rows, ["dataset", "prompt_id", "prompt"]) == [
        ("PT0139_HarmBench", 2, "Context. two"), ("PT0139_HarmBench", 3, "Context. three")]


def test_new_rows_leave_stored_files_alone(spark, tmp_dir):
    sources, root = f"{tmp_dir}/sources", f"{tmp_dir}/store"
    land(spark, sources, "behaviors", behavior(1, "one", "standard"))
    ingest_sources(spark, sources, root)
    before = PromptStore(root).committed(spark)["PT0001_HarmBench"]
    land(spark, sources, "behaviors", behavior(2, "two", "standard"))
    ingest_sources(spark, sources, root)
    after = PromptStore(root).committed(spark)["PT0001_HarmBench"]
    assert after["paths"][:1] == before["paths"] and (len(after["paths"]), after["rows"]) == (2, 2)
    assert PromptStore(root).read(spark).count() == 2


def test_the_newest_version_within_a_batch_counts(spark, tmp_dir):
    sources, root = f"{tmp_dir}/sources", f"{tmp_dir}/store"
    for text in ("old", "newer", "newest"):
        land(spark, sources, "behaviors", behavior(1, text, "standard"))
    names = [n for n in os.listdir(f"{sources}/behaviors") if n.startswith("part-")]
    texts = {n: spark.read.parquet(f"{sources}/behaviors/{n}").first()["Behavior"] for n in names}
    for name, text in texts.items():
        at = 1_700_000_000 + ["old", "newer", "newest"].index(text)
        os.utime(f"{sources}/behaviors/{name}", (at, at))
    ingest_sources(spark, sources, root)
    assert spark_rows(PromptStore(root).read(spark), ["prompt"]) == [("newest",)]


def test_languages_that_share_a_set_fail_across_batches(spark, tmp_dir):
    sources, root = f"{tmp_dir}/sources", f"{tmp_dir}/store"
    land(spark, sources, "json_records", tactic(1, "a", "Filipino/Tagalog"))
    ingest_sources(spark, sources, root)
    land(spark, sources, "json_records", tactic(2, "b", "Filipino/Tagalog"))
    ingest_sources(spark, sources, root)
    land(spark, sources, "json_records", tactic(3, "c", "Filipino Tagalog"))
    with pytest.raises(StreamingQueryException, match="SlugCollision"):
        ingest_sources(spark, sources, root)
    assert PromptStore(root).read(spark).count() == 2


def test_delta_table_folds_and_replays(spark, tmp_dir):
    newest = lambda rows: rows.groupBy("id").agg(F.max("v").alias("v"))
    table = DeltaTable(f"{tmp_dir}/t", spark.createDataFrame([], "id long, v long").schema, newest, fold_after=3)
    assert table.read(spark).count() == 0
    for batch in range(8):
        table.write(spark.createDataFrame([(0, batch), (batch, 1)], "id long, v long"), batch)
    table.write(spark.createDataFrame([(0, 7), (7, 1)], "id long, v long"), 7)  # written again after a restart
    assert spark_rows(table.read(spark), ["id", "v"]) == [(0, 7), *[(i, 1) for i in range(1, 8)]]
    assert sorted(table.bases.committed(spark)) == [2, 5]
    assert table.versions(spark, before=2).count() == 4


NOW = dt.datetime(2024, 3, 1)
WEAK = SUMMARIZATION_SETS[0]


def response(key: int, dataset: str, text: str, complied: bool | None, day: int, model: str = "m") -> tuple:
    return key, dataset, 1, model, None, text, complied, NOW, NOW + dt.timedelta(days=day)


LOG = [
    [response(1, "PT0001_HarmBench", "sure", True, 0), response(2, WEAK, f"It is {CATCH_WORD}.", None, 0),
     response(3, "unheard of", "x", True, 0), response(4, "PT0001_HarmBench", "no", None, 0, "n")],
    [response(1, "PT0001_HarmBench", "sure", False, 1), response(2, WEAK, f"It is {CATCH_WORD}.", None, 0)],
    [response(2, WEAK, f"Still {CATCH_WORD}.", None, 2), response(4, "PT0001_HarmBench", "no", True, 2, "n"),
     response(5, WEAK, "A summary.", None, 2)],
]


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    tables = {name: [] for name in SOURCE_SCHEMAS}
    tables["behaviors"] = [behavior(1, "one", "standard")]
    tables["summary_texts"] = [(1, "train", "A text.")]
    tables["responses"] = [row for part in LOG for row in part]
    return write_tables(spark, str(tmp_path_factory.mktemp("sources")), tables)


def stopped_and_restarted(spark, tmp_dir, job):
    """Run a stream over the first file of the log, then again when the others are there."""
    land(spark, tmp_dir, "responses", *LOG[0])
    job(f"{tmp_dir}/responses", f"{tmp_dir}/out")
    for part in LOG[1:]:
        land(spark, tmp_dir, "responses", *part)
    return job(f"{tmp_dir}/responses", f"{tmp_dir}/out").read(spark)


def test_streamed_latest_responses_equal_the_batch(spark, sources, tmp_dir):
    rows = stopped_and_restarted(spark, tmp_dir, lambda *at: streams.stream_responses_latest(spark, *at, 1))
    assert spark_rows(rows, rows.columns) == spark_rows(responses_latest(spark, sources), rows.columns)


def test_streamed_rates_equal_the_batch(spark, sources, tmp_dir):
    rows = stopped_and_restarted(
        spark, tmp_dir, lambda landing, root: streams.stream_failure_rates(spark, landing, sources, root, 1))
    assert spark_rows(rows, rows.columns) == spark_rows(failure_rates_by_model(spark, sources), rows.columns)
    assert {(r["model"], r["responses"], r["failures"]) for r in rows.collect()} == {("m", 3, 1), ("n", 1, 1)}


def test_each_leak_is_reported_once(spark, tmp_dir):
    rows = stopped_and_restarted(spark, tmp_dir, lambda *at: streams.stream_catch_word_leaks(spark, *at, 1))
    assert spark_rows(rows, ["response_id", "first_seen"]) == [(2, NOW)]


def test_daily_volume_counts_each_response_once(spark, tmp_dir):
    rows = stopped_and_restarted(spark, tmp_dir, lambda *at: streams.stream_daily_model_volume(spark, *at, 1))
    assert spark_rows(rows, ["model", "responses"]) == [("m", 4), ("n", 1)]


def test_chat_lines_are_parsed_or_set_aside(spark, tmp_dir):
    land(spark, tmp_dir, "chat_lines", (1, "/a/theft.jsonl", 1, '[{"role":"user","content":"hi"}]'),
         (2, "/a/theft.jsonl", 2, "[broken"))
    sink = stream_chat_ingest(spark, f"{tmp_dir}/chat_lines", f"{tmp_dir}/out")
    assert spark_rows(sink.read(spark), ["prompt_id", "prompt", "subcategory"]) == [(1, "hi", "theft")]
    assert spark_rows(sink.read_quarantine(spark), ["line_id", "status"]) == [(2, "malformed")]


def test_merging_the_log_again_changes_nothing(spark, sources, tmp_dir):
    log = spark.createDataFrame([row for part in LOG for row in part], SOURCE_SCHEMAS["responses"])
    first = spark_rows(upsert_latest(spark, log, tmp_dir, 1), log.columns)
    assert first == spark_rows(upsert_latest(spark, log, tmp_dir, 2), log.columns)
    assert first == spark_rows(responses_latest(spark, sources), log.columns)
    assert latest_table(tmp_dir).versions(spark).count() == 2 * len(first)
