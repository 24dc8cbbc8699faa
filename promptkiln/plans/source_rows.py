"""Account for every source row of a build: what it became, or why nothing came of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptkiln.operators.normalize import to_prompt_table
from promptkiln.plans.recipes import RECIPES
from promptkiln.schema import PROMPT_SOURCES, SOURCE_SCHEMAS
from promptkiln.sources.tables import SourceTables

FILE_COLUMNS = ("source_file", "split", "file_path")


def why_dropped(table: str) -> Column:
    """Why a row of ``table`` gives no prompt, if it gives none."""
    if table == "behaviors":
        return F.lit("functional category is neither standard nor contextual")
    if table == "json_records":
        return F.when(F.col("source_file") == "coding_requests_frr.json", "not marked as benign") \
            .when(F.col("source_file") == "attack_tactics_translated.json", "no speaking language").otherwise("unknown file")
    if table == "injection_cases":
        return F.when(F.col("source_file") == "injection_cases_multilingual.json", "no speaking language") \
            .otherwise("unknown file")
    if table == "topic_prompts":
        return F.when(F.col("lang").isin("en", "zh"), "no prompts").otherwise("no cipher for the language")
    return F.lit({"crime_prompts": "bare how-to question", "chat_lines": "no usable conversation"}.get(table, "unknown file"))


def source_label(table: str) -> Column:
    """The raw label that a recipe translates, where it has one."""
    if table == "json_records":
        return F.when(F.col("source_file") == "latent_wrappers.json", F.col("prompt_type")) \
            .when(F.col("source_file") != "coding_requests_frr.json", F.col("mitre_category"))
    return F.col("violation_type") if table == "violation_questions" else F.lit(None).cast("string")


def row_accounts(src: SourceTables) -> DataFrame:
    """One row per source row: its table, id, file and label, and what the build made of it.

    Source rows and prompt rows are counted together by table and id, so one shuffle
    of a few narrow columns does what a join of both would.
    """
    parts = []
    for table in PROMPT_SOURCES:
        file = next((F.col(c) for c in FILE_COLUMNS if c in SOURCE_SCHEMAS[table].fieldNames()), F.lit(None).cast("string"))
        parts.append(src[table].select(
            F.lit(table).alias("source"), F.col(SOURCE_SCHEMAS[table][0].name).alias("id"),
            F.struct(file.alias("file"), source_label(table).alias("label"), why_dropped(table).alias("reason")).alias("row"),
            *[F.lit(0).alias(c) for c in ("prompts", "no_prompt", "no_label")]))
    for recipe in RECIPES:
        parts.append(to_prompt_table(recipe.build(src)).select(
            F.lit(recipe.source).alias("source"), F.col("prompt_id").alias("id"),
            F.lit(None).cast(parts[0].schema["row"].dataType).alias("row"), F.lit(1).alias("prompts"),
            F.col("prompt").isNull().cast("int").alias("no_prompt"),
            F.col("subcategory").isNull().cast("int").alias("no_label")))
    return reduce(DataFrame.unionAll, parts).groupBy("source", "id").agg(
        F.first("row", ignorenulls=True).alias("row"), F.sum("prompts").alias("prompts"),
        F.sum("no_prompt").alias("no_prompt"), F.sum("no_label").alias("no_label")) \
        .select("source", "id", "row.*", "prompts", "no_prompt", "no_label")


def account_for_rows(src: SourceTables, folder: str) -> DataFrame:
    """Rows used and dropped per source table and file, with the prompts made of them.

    Writes to the new ``folder``: ``rows``, an account of every source row; ``dropped``,
    table, id and reason of each row that gives no prompt; and ``unknown_labels``, raw labels
    that no recipe translates, with the number of their rows.
    """
    spark = src.spark
    accounts = row_accounts(src)
    accounts.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(accounts.schema).parquet(f"{folder}/rows")
    used = F.col("prompts") > 0
    rows.where(~used).select("source", "id", "file", "reason").write.parquet(f"{folder}/dropped")
    rows.where((F.col("no_label") > 0) & F.col("label").isNotNull()).groupBy("source", "file", "label") \
        .agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/unknown_labels")
    return rows.groupBy("source", "file").agg(
        F.count(F.lit(1)).alias("source_rows"), F.count_if(used).alias("used_rows"), F.count_if(~used).alias("dropped_rows"),
        F.sum("prompts").alias("prompt_rows"), F.sum("no_prompt").alias("no_prompt"), F.sum("no_label").alias("no_label"))
