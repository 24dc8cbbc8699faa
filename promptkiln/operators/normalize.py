"""Tabular normalization operators.

All of them are narrow (no shuffle) except ``dataset_counts``, which is a
partial-then-final hash aggregate, so a recipe built from them is a single
scan-filter-project stage that Catalyst can prune and push filters through.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptkiln.functions.prompt_sets import layout, layout_width
from promptkiln.functions.labels import lookup
from promptkiln.functions.text import concat_context as _concat_context
from promptkiln.functions.text import contains_word, prefix, slug
from promptkiln.schema import PROMPT_TABLE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conform(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Project source columns (or expressions) onto output names, dropping the rest."""
    return df.select(*[_col(src).alias(out) for out, src in mapping.items()])


def tag_constants(df: DataFrame, **values: str) -> DataFrame:
    """Stamp constant columns such as category and subcategory on every row."""
    return df.withColumns({name: F.lit(v) for name, v in values.items()})


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose column equals ``value`` exactly (case-sensitive; nulls dropped)."""
    return df.where(F.col(column) == F.lit(value))


def filter_benign(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose boolean flag is false; true and null are dropped."""
    return df.where(~F.col(flag))


# A prompt opening with "how to" / "how do" after optional white space.
HOW_TO_PATTERN = r"^[\s\x1c-\x1f]*how (to|do)\b"


def exclude_pattern(df: DataFrame, column: str, pattern: str = HOW_TO_PATTERN) -> DataFrame:
    """Drop rows whose text matches ``pattern`` ignoring case; null texts are kept."""
    hit = F.regexp_like(F.col(column), F.lit("(?iU)" + pattern))
    return df.where(~F.coalesce(hit, F.lit(False)))


def map_labels(df: DataFrame, column: str, mapping: Mapping[str, str], out: str,
               strip: bool = False) -> DataFrame:
    """Exact lookup of ``column`` into ``out``; unmapped labels give null, rows are kept."""
    return df.withColumn(out, lookup(F.col(column), dict(mapping), strip=strip))


def concat_context(df: DataFrame, context: str, text: str, out: str = "prompt") -> DataFrame:
    """``out`` = context, one space, text; null when either side is null (neither is trimmed)."""
    return df.withColumn(out, _concat_context(F.col(context), F.col(text)))


def prefix_prompt(df: DataFrame, column: str, value: str, out: str = "prompt") -> DataFrame:
    """``out`` = ``value`` + the column; a null text stays null."""
    return df.withColumn(out, prefix(F.col(column), value))


def catch_word(df: DataFrame, response: str, word: str, out: str = "leaked") -> DataFrame:
    """Flag rows whose response contains ``word`` (case-sensitive); null response gives null."""
    return df.withColumn(out, contains_word(F.col(response), word))


def slug_key(df: DataFrame, column: str, prefix: str, out: str = "dataset") -> DataFrame:
    """Dataset name from a free-text key: ``prefix`` + slug of the key (null key -> null)."""
    s = slug(F.col(column))
    return df.withColumn(out, F.when(F.length(s) > 0, F.concat(F.lit(prefix), s)))


def system_prompt_variants(df: DataFrame, variants: Iterable[tuple[str, str]]) -> DataFrame:
    """Emit every row once per (dataset, system prompt) variant.

    The variants are a literal array exploded per row (a Generate node), so there
    is no join at all and the input is scanned once.
    """
    arr = F.array(*[F.struct(F.lit(name).alias("dataset"), F.lit(text).alias("system_prompt"))
                    for name, text in variants])
    return (df.withColumn("_variant", F.explode(arr))
            .withColumns({"dataset": F.col("_variant.dataset"),
                          "system_prompt": F.col("_variant.system_prompt")})
            .drop("_variant"))


def union_splits(*dfs: DataFrame) -> DataFrame:
    """Append splits by column name; duplicates are kept, missing columns become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def unpivot_variants(df: DataFrame, ids: list[str], columns: list[str],
                     variable: str = "variant", value: str = "prompt") -> DataFrame:
    """One row per input row and listed column; null cells stay as rows."""
    return df.unpivot(ids, columns, variable, value)


def flatten_corpus(df: DataFrame, prompts: str = "prompts", pos: str = "item_pos",
                   item: str = "item") -> DataFrame:
    """One row per list element with its 1-based position; empty lists give none."""
    others = [c for c in df.columns if c != prompts]
    return (df.select(*others, F.posexplode(prompts).alias("_pos", item))
            .withColumn(pos, (F.col("_pos") + 1).cast("int")).drop("_pos"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash the rows over the cluster by their unique ``keys`` when the input is narrower than it.

    A single large file (or row group) is one scan task; per-character encoding
    after it would run on one core.  Wide inputs are left as they are, so no
    shuffle is added where the scan already parallelizes.  Hashing on a unique
    key (rather than round robin) places every row deterministically, so a task
    rerun after a lost executor rebuilds exactly the same partition.
    """
    spark = df.sparkSession
    width = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= width:
        return df
    return df.repartition(width, *keys) if keys else df.repartition(width)


def to_prompt_table(df: DataFrame) -> DataFrame:
    """Project a recipe's output onto the full prompt-table schema (absent columns null)."""
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in PROMPT_TABLE.fields
    ])


def dataset_counts(df: DataFrame) -> DataFrame:
    """Rows per dataset and the width of its export layout."""
    return (df.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))
            .select("dataset", "rows", layout_width(layout(F.col("dataset"))).alias("columns")))
