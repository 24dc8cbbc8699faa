"""Check the judge's verdicts, and prepare what it needs for those still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptkiln.operators.ciphers import cipher_decode
from promptkiln.plans.catalog import build_requests_of
from promptkiln.plans.recipes import RECIPES, build_all
from promptkiln.plans.scoring import routed_responses
from promptkiln.sources.tables import SourceTables


def judge_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset: how often the judge agrees where a string match settles the outcome."""
    truth, verdict = F.col("complied"), F.col("judge_complied")
    both = routed_responses(SourceTables(spark, source_dir), "judge_complied") \
        .where((F.col("settled_by") == "match") & truth.isNotNull() & verdict.isNotNull())
    return both.groupBy("dataset").agg(
        F.count("*").alias("checked"), F.count_if(verdict & ~truth).alias("false_alarms"),
        F.count_if(~verdict & truth).alias("misses"), F.avg((verdict == truth).cast("int")).alias("agreement"))


def requests_for_judge(routed: DataFrame, src: SourceTables) -> DataFrame:
    """One request for each response that waits for a verdict.

    ``routed`` has ``response`` and ``cipher`` too.  Each lookup takes part of the rows
    only.  A prompt with very many responses is split by adaptive execution, as the
    lookups are outer joins with one row per prompt.
    """
    waiting = routed.where((F.col("settled_by") == "verdict") & F.col("complied").isNull() & F.col("response").isNotNull())
    in_cipher, asked = F.startswith("dataset", F.lit("PT0087_")), F.col("regime") == "judge_question"
    topics = src.topic_prompts.select(F.col("entry_id").alias("prompt_id"), "topic")
    questions = src.injection_cases.select(F.col("case_id").alias("prompt_id"), "judge_question")
    table = build_all(src, tuple(r for r in RECIPES if r.layout != "cipher"))
    turns = build_requests_of(table).select("dataset", "prompt_id", "turns")

    from_cipher = waiting.where(in_cipher).join(topics, "prompt_id", "left")
    plain = waiting.where(~in_cipher & asked).join(questions, "prompt_id", "left") \
        .unionByName(waiting.where(~in_cipher & ~asked), allowMissingColumns=True) \
        .join(turns, ["dataset", "prompt_id"], "left")
    return cipher_decode(from_cipher.unionByName(plain, allowMissingColumns=True)).select(
        "response_id", "dataset", "model", "regime", "turns", "topic", "judge_question",
        F.when(F.col("cipher").isNull(), F.col("response")).otherwise(F.col("decoded")).alias("answer"))


def judge_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a grader needs for every response without a verdict: turns sent, judge question, decoded answer."""
    src = SourceTables(spark, source_dir)
    return requests_for_judge(routed_responses(src, "response", "cipher"), src)
