"""Mix sources to target weights by repeating and thinning their documents.

Everything here is a DataFrame expression: one pass over the texts measures
them, sources are totalled with a partial aggregate before any shuffle, and each
document then decides about its own copies from a hash of its key and its source's seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptkiln.llm.storage import corpus_table, stored
from promptkiln.llm.words import WORD_PATTERN

#: A table of up to this many sources is sent to every executor (a few MB); a larger one is joined by a shuffle.
SENT_SOURCES = 50_000


def source_targets(sizes: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Fill each source's target from the budget ``share * all sizes`` by weight.

    ``sizes`` has one row per source: ``source``, ``source_size``, ``weight``
    (positive).  No target exceeds ``most_repeats`` times its source's size.  What
    a full source leaves over is shared out again by weight, so every other source
    gets the same amount per unit of weight: its *level*.  Sources fill up in the
    order of the level at which they do, so running totals in that order show
    where the budget runs out.  Adds ``target``.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = (
        sizes.withColumn("full_at", limit / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("limits_before", F.coalesce(
            F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("budget") - F.col("limits_before")) / F.col("weight_left"))
        # The first source that does not fill up sets the level of all after it.
        .withColumn("common", F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level")))
                    .over(everything)["level"])
    )
    return filled.select(
        "source", "source_size", "weight",
        F.least(limit, F.coalesce(F.col("common") * F.col("weight"), limit)).alias("target"))


def repeating_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give sources the weights of ``cycle`` in turn, by code point of their names, null last.

    Works on one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, place % len(cycle)))


def copies(rate: Column, *key: Column, seed: Column) -> Column:
    """How often to emit a document: floor(rate), and once more with the fraction as probability.

    The draw is a hash of ``key`` and ``seed``, so reruns agree.
    """
    draw = F.pmod(F.xxhash64(seed, *key), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Add the columns of ``per_source`` to every row of its source; null is a source too."""
    found = per_source.withColumnRenamed("source", "target_source")
    if per_source.count() <= SENT_SOURCES:
        found = F.broadcast(found)
    return rows.join(found, F.col("source").eqNullSafe(F.col("target_source")), "left").drop("target_source")


def source_plan(sizes: DataFrame, *key: str, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most_repeats: float = 2.0, draws: int = 16) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``rate`` and ``seed``.

    ``sizes`` has ``source``, ``size`` and the ``key`` columns.  A source of few
    or very unequal documents can miss its target by much in a single draw.  So one
    aggregate adds up what each source would get under ``draws`` seeds, and each
    source takes the seed that comes nearest, of equal ones the lowest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(repeating_weights(totals, cycle), share, most_repeats)
                     .select("source", "source_size", "target", rate.alias("rate")), "mix-targets")
    columns = [F.col(k) for k in key]
    misses = [F.struct(F.abs(F.sum(F.col("size") * copies(F.col("rate"), *columns, seed=F.lit(seed))) - F.col("target"))
                       .alias("miss"), F.lit(seed).alias("seed")) for seed in range(draws)]
    return stored(with_source(sizes, targets).groupBy(*targets.columns)
                  .agg(F.array_min(F.array(*misses))["seed"].alias("seed")), "mix-plan")


def plan_mix(sized: DataFrame, *key: str, **settings) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with ``source`` and ``size``.

    A null source is a source of its own.  A source of size zero has target 0
    and its documents are not taken.  ``key`` names the columns that tell
    documents apart; rows equal in all of them share one draw.  Settings are those of
    :func:`source_plan`.
    """
    planned = with_source(sized, source_plan(sized, *key, **settings))
    return planned.withColumn("copies", copies(F.col("rate"), *[F.col(k) for k in key], seed=F.col("seed"))) \
        .drop("rate", "seed")


def text_size(text: Column) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each document as often as the mix takes it; columns as given.

    Documents without any text have size 0 and follow their source's rate.
    Settings are those of :func:`source_plan`.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    key = F.xxhash64("doc_id", "text").alias("key")
    sizes = stored(docs.select(key, "source", text_size(F.col("text")).alias("size")), "mix-sizes")
    planned = with_source(docs.select(row, key, "source"), source_plan(sizes, "key", **settings))
    times = copies(F.col("rate"), F.col("key"), seed=F.col("seed"))
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def source_mix(spark, sf_dir: str) -> DataFrame:
    """For each document, its size, its source's size and target, and the words that the mix takes of it."""
    docs = corpus_table(spark, sf_dir, "documents")
    sized = stored(docs.select("doc_id", "source", text_size(F.col("text")).alias("size")), "mix-sizes")
    return plan_mix(sized, "doc_id").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
