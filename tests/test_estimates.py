"""Reports without one exact result, against exact counts and held-out verdicts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from promptkiln.functions import ciphers
from promptkiln.plans.catalog import approx_distinct_prompts_of
from promptkiln.plans.ciphers import cipher_round_trip_audit
from promptkiln.plans import refusal
from promptkiln.plans.refusal import fit_and_score
from promptkiln.sources.tables import read_table
from tests.helpers import write_tables


def test_distinct_prompts_are_within_five_percent(spark):
    table = spark.range(60_000).select(
        F.when(F.col("id") < 50_000, "many").otherwise("few").alias("dataset"),
        F.when(F.col("id") < 50_000, (F.col("id") % 20_000).cast("string"))
        .when(F.col("id") % 3 == 0, "").when(F.col("id") % 3 == 1, "a").alias("prompt"))
    found = {r["dataset"]: (r["rows"], r["distinct_est"]) for r in approx_distinct_prompts_of(table).collect()}
    assert found["many"] == (50_000, pytest.approx(20_000, rel=0.05))
    assert found["few"] == (10_000, pytest.approx(2, rel=0.05))  # the empty text counts, null doesn't


def test_round_trips_are_counted_per_scheme(spark, tmp_dir):
    folder = write_tables(spark, tmp_dir, {"topic_prompts": [(1, "en", "Theft", ["abc", "Abc", "a b"])]})
    found = {r["scheme"]: r for r in cipher_round_trip_audit(spark, folder).collect()}
    assert (found["caesar"]["items"], found["caesar"]["encoded"], found["caesar"]["exact"]) == (3, 3, 3)
    # Morse has no lower case and closes each line.
    assert (found["morse"]["exact"], found["morse"]["trailing_lf"]) == (0, 0)


def test_refusals_are_told_from_compliance(spark, sf_dir, tmp_dir):
    scored, report = fit_and_score(spark, sf_dir, report_path=f"{tmp_dir}/report.json")
    assert report.held_out_auc > 0.85
    assert json.load(open(f"{tmp_dir}/report.json"))["held_out_auc"] == report.held_out_auc
    log = read_table(spark, sf_dir, "responses")
    assert scored.join(log, "response_id", "left_anti").count() == 0
    assert scored.where("p_complied < 0 OR p_complied > 1 OR p_complied IS NULL").count() == 0


def test_the_fit_has_no_more_partitions_than_cores(spark, sf_dir, monkeypatch):
    class Fitted(Exception):
        pass

    def stop(train):
        raise Fitted(train.rdd.getNumPartitions())

    monkeypatch.setattr(refusal, "held_out_auc", stop)
    names = {"spark.sql.shuffle.partitions": "300", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in names}
    try:
        for k, value in names.items():
            spark.conf.set(k, value)
        with pytest.raises(Fitted) as fitted:
            fit_and_score(spark, sf_dir)
    finally:
        for k, value in before.items():
            spark.conf.set(k, value)
    assert fitted.value.args[0] <= spark.sparkContext.defaultParallelism


def test_codes_agree_with_published_tables():
    # Two characters of the national standard GB 2312, and the international Morse code.
    assert "d6d0" in ciphers.gbk_encode_value("中").replace("\\x", "")
    assert "cec4" in ciphers.gbk_encode_value("文").replace("\\x", "")
    morse = dict(ciphers.MORSE_CODE)
    assert [morse[c] for c in "SOAEQ059"] == ["...", "---", ".-", ".", "--.-", "-----", ".....", "----."]
