"""Checks of the prompt table: prompts that models still have to answer, and contradictory ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptkiln.functions.prompt_sets import polarity
from promptkiln.plans.recipes import build_all
from promptkiln.sources.tables import SourceTables


def unanswered(table: DataFrame, responses: DataFrame) -> DataFrame:
    """Every model of the log with each prompt that it hasn't answered yet.

    Answers are first gathered into one array of models per prompt, which also tames
    prompts with very many responses.  Only missing pairs are ever made.
    """
    keys = ["dataset", "prompt_id", "cipher"]
    models = [r["model"] for r in responses.select("model").distinct().collect()]  # a few names
    answers = responses.where(F.col("response").isNotNull() & F.col("prompt_id").isNotNull()) \
        .groupBy(*keys).agg(F.collect_set("model").alias("answered")).select(*[F.col(k).alias(f"of_{k}") for k in keys], "answered")
    prompts = table.where(F.col("prompt").isNotNull()).select(*keys, "item_pos")
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    missing = F.array_except(F.array(*[F.lit(m) for m in sorted(models)]).cast("array<string>"),
                             F.coalesce("answered", F.array().cast("array<string>")))
    return prompts.join(answers, same, "left").select(
        F.explode(missing).alias("model"), "dataset", "prompt_id", "item_pos", "cipher")


def response_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prompts that each model still has to answer, so that an interrupted collection can go on."""
    src = SourceTables(spark, source_dir)
    return unanswered(build_all(src), src.responses)


def in_both_polarities(table: DataFrame) -> DataFrame:
    """Texts that stand in an attack and in a benign set.

    Texts are first counted by hash, which moves no text.  Only those whose hash
    occurs on both sides are then grouped by the text itself.
    """
    kind = polarity(F.col("dataset"))

    def sides(rows: DataFrame, *keys: str, **more) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.count_if(kind == "attack").alias("attack_rows"), F.count_if(kind == "benign").alias("benign_rows"),
            *[c.alias(n) for n, c in more.items()]).where("attack_rows > 0 AND benign_rows > 0")

    texts = table.where(F.col("prompt").isNotNull()).select("prompt", "dataset", F.xxhash64("prompt").alias("hash"))
    suspects = sides(texts.select("hash", "dataset"), "hash").select("hash")
    return sides(texts.join(suspects, "hash", "left_semi"), "prompt", found_in=F.array_sort(F.collect_set("dataset")))


def contradictory_prompts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prompts for which complying and refusing each count as a failure somewhere."""
    return in_both_polarities(build_all(SourceTables(spark, source_dir)))
