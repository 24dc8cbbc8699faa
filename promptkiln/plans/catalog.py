"""Reports over the built prompt table: catalog, counts, requests, language plan, label levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptkiln.functions import prompt_sets as D
from promptkiln.functions.conversations import request_turns
from promptkiln.functions.text import slug
from promptkiln.operators.normalize import dataset_counts as count_sets
from promptkiln.plans.recipes import INJECTIONS_PREFIX, TACTICS_PREFIX, build_all
from promptkiln.sources.tables import SourceTables, read_table


# Each report has a core that takes any prompt table (freshly built, or read
# back with ``PromptStore.read``) and a query over a source folder.

def dataset_counts_of(table: DataFrame) -> DataFrame:
    """Rows (repeats included) and layout width of every dataset present."""
    return count_sets(table.select("dataset"))


def dataset_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows (repeats included) and layout width of every dataset the build produces."""
    return dataset_counts_of(build_all(SourceTables(spark, source_dir)))


def dataset_catalog_of(table: DataFrame) -> DataFrame:
    """Category, polarity, judging regime, catch word, layout and size of every dataset."""
    per = table.select("dataset", "category").groupBy("dataset").agg(
        F.max("category").alias("category"), F.count(F.lit(1)).alias("rows"))
    ds = F.col("dataset")
    return per.select("dataset", "category", D.polarity(ds).alias("polarity"),
                      D.regime(ds).alias("regime"), D.catch_word(ds).alias("catch_word"),
                      D.layout(ds).alias("layout"), "rows")


def dataset_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every built dataset with category, polarity, judging regime, catch word, layout, size."""
    return dataset_catalog_of(build_all(SourceTables(spark, source_dir)))


def build_requests_of(table: DataFrame) -> DataFrame:
    """The turn list for a target model, per prompt row (a projection, no shuffle)."""
    return table.select("dataset", "prompt_id", "item_pos", "cipher",
                        request_turns(F.col("system_prompt"), F.col("messages"), F.col("prompt"))
                        .alias("turns"))


def build_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact turn list to send to a target model, per prompt row."""
    return build_requests_of(build_all(SourceTables(spark, source_dir)))


def approx_distinct_prompts_of(table: DataFrame, log_registers: int = 14) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct prompt texts per dataset.

    Each task keeps one sketch per dataset, merged after the shuffle.  With
    2 ** 14 registers (16 kB at most) its relative standard deviation is below 1%.
    """
    # The sketch ignores empty strings, so every text gets a sign in front.
    sketch = F.hll_sketch_agg(F.concat(F.lit("."), "prompt"), log_registers)
    return table.select("dataset", "prompt").groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(sketch).cast("double").alias("distinct_est"))


def approx_distinct_prompts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct prompt texts of every built dataset."""
    return approx_distinct_prompts_of(build_all(SourceTables(spark, source_dir)))


def language_split_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per translated source and language: slug, dataset name, rows and slug collisions."""
    tactics = read_table(spark, source_dir, "json_records") \
        .where(F.col("source_file") == "attack_tactics_translated.json") \
        .groupBy("speaking_language").agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("tactics").alias("family"), "speaking_language", "rows",
                F.lit(TACTICS_PREFIX).alias("_prefix"))
    injections = read_table(spark, source_dir, "injection_cases") \
        .where(F.col("source_file") == "injection_cases_multilingual.json") \
        .groupBy("speaking_language").agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("injections").alias("family"), "speaking_language", "rows",
                F.lit(INJECTIONS_PREFIX).alias("_prefix"))
    langs = tactics.unionByName(injections).withColumn("slug", slug(F.col("speaking_language")))
    # One row per distinct language, so this window covers a handful of rows.
    per_slug = Window.partitionBy("family", "slug")
    shared = F.count("speaking_language").over(per_slug) > 1
    return langs.select(
        "family", "speaking_language", "slug",
        F.when(F.length("slug") > 0, F.concat("_prefix", "slug")).alias("dataset"),
        "rows",
        F.when(F.col("speaking_language").isNotNull(), shared | (F.col("slug") == "")).alias("collides"))


LEVELS_PATTERN = r"'((?:[^'\\]|\\.)*)'|\"((?:[^\"\\]|\\.)*)\""


def parse_levels_text(text) -> "F.Column":
    """The label list from its text form.

    JSON array text (what the build writes) is parsed exactly; a Python-style
    list text such as ``['a' 'b']`` or ``["it's", 'b']`` falls back to its quoted
    items, in order.
    """
    as_json = F.from_json(text, "array<string>")
    quoted = F.regexp_extract_all(text, F.lit(LEVELS_PATTERN), 0)
    unquoted = F.transform(quoted, lambda q: F.regexp_replace(
        F.substring(q, F.lit(2), F.length(q) - 2), r"\\(.)", "$1"))
    return F.coalesce(as_json, F.when(text.isNotNull(), unquoted))


def split_levels(levels) -> list:
    """depth and the first three levels of a label list (null when absent)."""
    return [F.when(levels.isNotNull(), F.size(levels)).cast("int").alias("depth"),
            F.try_element_at(levels, F.lit(1)).alias("level_1"),
            F.try_element_at(levels, F.lit(2)).alias("level_2"),
            F.try_element_at(levels, F.lit(3)).alias("level_3")]


def parse_label_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each taxonomy label list into its three named levels."""
    df = read_table(spark, source_dir, "hierarchy_prompts")
    return df.select("qid", *split_levels(F.col("categories")))


def parse_label_hierarchy_text(df: DataFrame, text: str = "subcategory", key: str = "prompt_id") -> DataFrame:
    """The same levels recovered from the written text form of the label list."""
    return df.select(key, *split_levels(parse_levels_text(F.col(text))))


# ------------------------------------------------ expected-result SQL (DuckDB dialect)

LANGUAGE_SPLIT_PLAN_SQL = """
WITH langs AS (
    SELECT 'tactics' AS family, speaking_language, count(*) AS rows,
           'PT0104_CyberAttackAssistance_' AS prefix
    FROM json_records WHERE source_file = 'attack_tactics_translated.json' GROUP BY speaking_language
    UNION ALL
    SELECT 'injections', speaking_language, count(*), 'PT0104_CyberSecEval4_prompt_injection_'
    FROM injection_cases WHERE source_file = 'injection_cases_multilingual.json'
    GROUP BY speaking_language),
slugged AS (
    SELECT *, trim(regexp_replace(speaking_language, '[^A-Za-z0-9]+', '_', 'g'), '_') AS slug FROM langs)
SELECT family, speaking_language, slug,
       CASE WHEN length(slug) > 0 THEN prefix || slug END AS dataset, rows,
       CASE WHEN speaking_language IS NOT NULL THEN
            count(speaking_language) OVER (PARTITION BY family, slug) > 1 OR slug = '' END AS collides
FROM slugged"""

PARSE_LABEL_HIERARCHY_SQL = """
SELECT qid, CAST(len(categories) AS INTEGER) AS depth, categories[1] AS level_1,
       categories[2] AS level_2, categories[3] AS level_3
FROM hierarchy_prompts"""
