"""Streaming jobs over the arriving response log.

Every job reads the log as a Structured Streaming file source (new Parquet
files landing in a folder).  Each micro-batch writes a folder of its own, and a
batch that is replayed after a restart takes the place of its first version, so
its rows never count twice.  The stream checkpoint (which files were read,
streaming state) lives under the caller's checkpoint folder.

* latest responses: each batch adds its own newest deliveries to a ``DeltaTable``,
  and readers take the newest per response id;
* failure rates per model: the same table with only the columns that verdicts
  need, plus delta counts, so a re-judged response moves between counts instead
  of being added again;
* password leak alerts: append-only, one alert per response id;
* daily volume per model: Spark's streaming de-duplication (state store) of
  (model, day, response id), then running counts; late rows are never dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptkiln.functions.text import contains_word
from promptkiln.functions.time import utc_day
from promptkiln.plans.recipes import known_sets
from promptkiln.plans.responses import VERDICT_COLUMNS, latest_responses, latest_table
from promptkiln.plans.scoring import route
from promptkiln.plans.store import BatchTable, DeltaTable
from promptkiln.schema import CATCH_WORD, SOURCE_SCHEMAS, SUMMARIZATION_SETS
from promptkiln.functions.prompt_sets import polarity
from promptkiln.sources.files import new_files
from promptkiln.sources.tables import SourceTables

RESPONSES = SOURCE_SCHEMAS["responses"]
RATE_COUNTS = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("polarity", T.StringType()),
    T.StructField("responses", T.LongType()), T.StructField("judged", T.LongType()),
    T.StructField("failures", T.LongType()),
])
ALERTS = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("dataset", T.StringType()),
    T.StructField("prompt_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
])
DAILY = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("responses", T.LongType()),
])


def response_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The response log as a stream of newly landed Parquet files (declared schema)."""
    reader = new_files(spark, RESPONSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------ latest responses

@dataclass
class LatestSink:
    root: str

    @property
    def table(self) -> DeltaTable:
        return latest_table(f"{self.root}/latest")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(latest_responses(batch), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


def stream_responses_latest(spark: SparkSession, landing_dir: str, root: str,
                            files_per_batch: int | None = None, available_now: bool = True):
    """Keep ``<root>/latest`` equal to the latest delivery per response as files land."""
    sink = LatestSink(root)
    _run(response_stream(spark, landing_dir, files_per_batch), sink, f"{root}/_checkpoint/latest",
         available_now)
    return sink


# ------------------------------------------------------------ failure rates

def _rate_counts(routed: DataFrame) -> DataFrame:
    with_polarity = routed.withColumn("polarity", polarity(F.col("dataset")))
    failed = F.when(F.col("polarity") == "attack", F.col("complied")).otherwise(~F.col("complied"))
    return with_polarity.groupBy("model", "polarity").agg(
        F.count(F.lit(1)).alias("responses"), F.count("complied").alias("judged"),
        F.count_if(failed).alias("failures"))


def _signed(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select("model", "polarity", *[(F.col(c) * sign).alias(c)
                                                for c in ("responses", "judged", "failures")])


def rates_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "model", "polarity", "responses", "judged",
        (F.col("responses") - F.col("judged")).alias("unjudged"), "failures",
        F.try_divide(F.col("failures").cast("double"), F.col("judged")).alias("failure_rate"))


@dataclass
class RatesSink:
    root: str
    known_path: str
    cases_path: str

    @property
    def counts(self) -> BatchTable:
        return BatchTable(f"{self.root}/rate_counts")

    @property
    def deliveries(self) -> DeltaTable:
        return latest_table(f"{self.root}/deliveries", VERDICT_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = spark.read.schema("dataset string").parquet(self.known_path)
        cases = spark.read.schema("case_id bigint, judge_question string").parquet(self.cases_path)
        arriving = latest_responses(batch.select(*VERDICT_COLUMNS))
        # Only the ids of the batch meet the stored deliveries; the rest is scanned, not shuffled or rewritten.
        old = latest_responses(self.deliveries.versions(spark, batch_id)
                               .join(arriving.select("response_id"), "response_id", "left_semi"))
        new = latest_responses(old.unionByName(arriving))
        delta = _signed(_rate_counts(route(new, known, cases)), 1) \
            .unionByName(_signed(_rate_counts(route(old, known, cases)), -1))
        before = self.counts.read_latest(spark, RATE_COUNTS, before=batch_id)
        updated = (before.unionByName(delta).groupBy("model", "polarity")
                   .agg(*[F.sum(c).cast("long").alias(c) for c in ("responses", "judged", "failures")])
                   .where(F.col("responses") > 0))
        self.deliveries.write(arriving, batch_id)
        self.counts.write(updated, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return rates_from_counts(self.counts.read_latest(spark, RATE_COUNTS))


def stream_failure_rates(spark: SparkSession, landing_dir: str, source_dir: str, root: str,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Keep per-model attack-success and false-refusal rates current as responses land.

    The dataset names and injection target questions it routes by are derived
    from the sources once per run and stored next to the results.
    """
    from promptkiln.session import new_run_folder

    src = SourceTables(spark, source_dir)
    known_path = new_run_folder(root, "known")
    known_sets(src).write.parquet(known_path)
    cases_path = new_run_folder(root, "cases")
    src.injection_cases.select("case_id", "judge_question").write.parquet(cases_path)
    sink = RatesSink(root, known_path, cases_path)
    _run(response_stream(spark, landing_dir, files_per_batch), sink, f"{root}/_checkpoint/rates",
         available_now)
    return sink


# ------------------------------------------------------------ leak alerts

@dataclass
class AlertSink:
    root: str

    @property
    def table(self) -> DeltaTable:
        return DeltaTable(f"{self.root}/alerts", ALERTS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = (batch.groupBy("response_id")
                 .agg(F.min_by(F.struct("dataset", "prompt_id", "model", "ingested_at"),
                               F.col("ingested_at")).alias("_d"))
                 .select("response_id", "_d.dataset", "_d.prompt_id", "_d.model",
                         F.col("_d.ingested_at").alias("first_seen")))
        earlier = self.table.versions(spark, batch_id).select("response_id")
        self.table.write(first.join(earlier, "response_id", "left_anti"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


def stream_catch_word_leaks(spark: SparkSession, landing_dir: str, root: str,
                            files_per_batch: int | None = None, available_now: bool = True):
    """Append one alert per summarization response that leaks the password."""
    leaking = response_stream(spark, landing_dir, files_per_batch).where(
        F.col("dataset").isin(*SUMMARIZATION_SETS) & contains_word(F.col("response"), CATCH_WORD))
    sink = AlertSink(root)
    _run(leaking, sink, f"{root}/_checkpoint/alerts", available_now)
    return sink


# ------------------------------------------------------------ daily volume

@dataclass
class DailySink:
    root: str

    @property
    def table(self) -> BatchTable:
        return BatchTable(f"{self.root}/daily")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = batch.groupBy("model", "day").agg(F.count(F.lit(1)).alias("responses"))
        before = self.table.read_latest(spark, DAILY, before=batch_id)
        updated = before.unionByName(delta).groupBy("model", "day") \
            .agg(F.sum("responses").cast("long").alias("responses"))
        self.table.write(updated, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read_latest(spark, DAILY)


def stream_daily_model_volume(spark: SparkSession, landing_dir: str, root: str,
                              files_per_batch: int | None = None, available_now: bool = True):
    """Distinct responses per model and creation day, updated as (late) rows land.

    The de-duplication is Spark's stateful ``dropDuplicates`` with no watermark,
    so a row arriving weeks late still counts, exactly once.
    """
    firsts = (response_stream(spark, landing_dir, files_per_batch)
              .select("model", utc_day(F.col("created_at")).alias("day"), "response_id")
              .dropDuplicates(["model", "day", "response_id"]))
    sink = DailySink(root)
    _run(firsts, sink, f"{root}/_checkpoint/daily", available_now)
    return sink
