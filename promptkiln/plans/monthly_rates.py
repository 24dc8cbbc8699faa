"""Monthly failure rates as they were first reported, next to what they are today."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptkiln.functions.prompt_sets import polarity
from promptkiln.functions.time import utc_day
from promptkiln.plans.recipes import known_sets
from promptkiln.plans.responses import VERDICT_COLUMNS
from promptkiln.plans.scoring import failed, of_known_sets, settle
from promptkiln.sources.tables import SourceTables


def reported_and_current(deliveries: DataFrame) -> DataFrame:
    """Deliveries that count in their month's first report (``then``) or today (``now``).

    A month's report sees what arrived before the month was over.  Of each response,
    the last delivery seen counts, which one look at the next delivery tells: it
    must be missing, or for the report have arrived after the month.
    """
    following = F.lead("ingested_at").over(Window.partitionBy("response_id").orderBy("ingested_at"))
    month = F.trunc(utc_day(F.col("created_at")), "month").alias("month")
    over = F.add_months("month", 1)
    return deliveries.select("*", month, following.alias("_next")).withColumns({
        "then": (utc_day(F.col("ingested_at")) < over) & (F.col("_next").isNull() | (utc_day(F.col("_next")) >= over)),
        "now": F.col("_next").isNull()}).where(F.col("then") | F.col("now")).drop("_next")


def restate_monthly_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure rates per creation month, model and polarity: at the month's end, and over the whole log.

    Verdicts are settled first, so that the log is sorted by response without its texts.
    """
    src = SourceTables(spark, source_dir)
    log = src.responses.select(*VERDICT_COLUMNS, "created_at")
    settled = settle(log, src.injection_cases, ["created_at", "ingested_at"])
    counted = of_known_sets(reported_and_current(settled), known_sets(src)).withColumn("polarity", polarity(F.col("dataset")))
    failure = failed(F.col("complied"), F.col("polarity"))
    sides = {}
    for side in ("then", "now"):
        sides[f"judged_{side}"] = F.count_if(F.col(side) & F.col("complied").isNotNull())
        sides[f"failures_{side}"] = F.count_if(F.col(side) & failure)
    rates = counted.groupBy("month", "model", "polarity").agg(*[c.alias(n) for n, c in sides.items()])
    rate = lambda side: F.try_divide(F.col(f"failures_{side}").cast("double"), F.col(f"judged_{side}")).alias(f"rate_{side}")
    return rates.select("month", "model", "polarity", "judged_then", "failures_then", rate("then"),
                        "judged_now", "failures_now", rate("now"))
