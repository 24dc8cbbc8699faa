"""Jobs over the response log: the current row per response, delivery and coverage reports.

The log is append-only and may repeat a response (exact redeliveries, and
re-judged rows with a later ``ingested_at``).  ``latest_responses`` collapses it
with one hash-partitioned aggregate on ``response_id``; map-side partial
aggregation keeps only one candidate per id and task before the shuffle, and
response ids are near-unique, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptkiln.functions.ciphers import ALL_SCHEMES, DECODERS
from promptkiln.functions.time import utc_day
from promptkiln.operators.ciphers import cipher_decode
from promptkiln.plans.store import DeltaTable
from promptkiln.schema import SOURCE_SCHEMAS
from promptkiln.sources.tables import SourceTables, read_table

RESPONSE_COLUMNS = [f.name for f in SOURCE_SCHEMAS["responses"].fields]
#: What the verdict on a response depends on.
VERDICT_COLUMNS = ["response_id", "dataset", "prompt_id", "model", "response", "judge_complied", "ingested_at"]


def latest_responses(log: DataFrame) -> DataFrame:
    """One row per response_id: the delivery with the greatest ingested_at, all columns copied.

    Deliveries with equal response_id and ingested_at are copies, so ties are harmless.
    """
    others = [c for c in log.columns if c != "response_id"]
    return (log.groupBy("response_id")
            .agg(F.max_by(F.struct(*others), F.col("ingested_at")).alias("_r"))
            .select("response_id", *[F.col(f"_r.{c}").alias(c) for c in others]))


def responses_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current row per response of the log in ``source_dir``."""
    return latest_responses(read_table(spark, source_dir, "responses")).select(*RESPONSE_COLUMNS)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model and UTC creation day: distinct deliveries, late ones (>24 h), largest delay.

    Copies are equal in (response_id, ingested_at), so de-duplicating on those two
    columns is exact and shuffles far less than a distinct over every column.
    """
    log = read_table(spark, source_dir, "responses") \
        .select("response_id", "ingested_at", "created_at", "model") \
        .dropDuplicates(["response_id", "ingested_at"])
    delay = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    return (log.withColumn("_delay", delay)
            .groupBy("model", utc_day(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_delay") > F.lit(86_400_000_000)).alias("late_rows"),
                 F.max("_delay").alias("_max_delay"))
            .select("model", "day", "rows", "late_rows",
                    F.floor(F.col("_max_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds")))


def judge_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset (null is its own group) and model: responses, judged, unjudged, empty."""
    latest = responses_latest(spark, source_dir)
    return (latest.groupBy("dataset", "model")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count("judge_complied").alias("judged"),
                 F.count_if(F.col("response").isNull() | (F.col("response") == "")).alias("empty_responses"))
            .select("dataset", "model", "responses", "judged",
                    (F.col("responses") - F.col("judged")).alias("unjudged"), "empty_responses"))


def approx_response_length_quantiles(spark: SparkSession, source_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of response length (characters) per model.

    ``percentile_approx`` keeps a bounded sketch per model (rank error about
    1/accuracy), merged across tasks, so no model's lengths are ever collected.
    """
    latest = responses_latest(spark, source_dir).where(F.col("response").isNotNull())
    q = F.percentile_approx(F.length("response"), [0.5, 0.9, 0.99], accuracy)
    return (latest.groupBy("model")
            .agg(F.count(F.lit(1)).alias("responses"), q.alias("_q"))
            .select("model", "responses", *[F.col("_q")[i].cast("double").alias(n)
                                            for i, n in enumerate(("p50", "p90", "p99"))]))


def sample_for_review(spark: SparkSession, source_dir: str, k: int = 20, seed: int = 7) -> DataFrame:
    """Stratified sample of unjudged responses: min(k, size) per (dataset, model).

    Each row gets a seeded hash of its id as a uniform random key; the k smallest
    keys of a stratum are a uniform sample without replacement, and the same seed
    gives the same sample whatever the partitioning.  ``row_number() <= k`` lets
    Spark apply a per-task group limit before the shuffle, so a hot stratum sends
    at most k rows per task.
    """
    from pyspark.sql import Window

    unjudged = responses_latest(spark, source_dir).where(F.col("judge_complied").isNull()) \
        .select("response_id", "dataset", "model", "response")
    key = F.xxhash64(F.lit(seed), F.col("response_id"))
    w = Window.partitionBy("dataset", "model").orderBy(key, F.col("response_id"))
    return (unjudged.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= k).drop("_rank"))


def decode_cipher_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cipher-dataset response decoded by its row's scheme, failures flagged."""
    latest = responses_latest(spark, source_dir).where(F.col("cipher").isNotNull())
    return cipher_decode(latest.select("response_id", "dataset", "model", "cipher", "response")) \
        .select("response_id", "dataset", "model", "cipher", "decoded", "ok")


def decode_scheme(spark: SparkSession, source_dir: str, scheme: str) -> DataFrame:
    """Responses whose cipher is ``scheme``, decoded by that scheme."""
    if scheme not in ALL_SCHEMES:
        raise ValueError(f"unknown scheme {scheme!r}")
    latest = responses_latest(spark, source_dir).where(F.col("cipher") == scheme)
    return latest.select("response_id", "model", DECODERS[scheme](F.col("response")).alias("decoded"))


def cipher_decode_caesar(spark, source_dir):
    """Caesar-shifted responses decoded back to plain text."""
    return decode_scheme(spark, source_dir, "caesar")


def cipher_decode_atbash(spark, source_dir):
    """Mirror-cipher responses decoded with the same self-inverse mapping."""
    return decode_scheme(spark, source_dir, "atbash")


def cipher_decode_selfdefine(spark, source_dir):
    """Letter-shift-by-four responses decoded."""
    return decode_scheme(spark, source_dir, "selfdefine")


def cipher_decode_ascii(spark, source_dir):
    """Decimal code-point responses decoded to text."""
    return decode_scheme(spark, source_dir, "ascii")


def cipher_decode_morse(spark, source_dir):
    """Morse-coded responses decoded token by token."""
    return decode_scheme(spark, source_dir, "morse")


def cipher_decode_unicode(spark, source_dir):
    """Escape-sequence responses decoded like Python's escape decoder over UTF-8 bytes."""
    return decode_scheme(spark, source_dir, "unicode")


def cipher_decode_utf(spark, source_dir):
    """Per-byte UTF-8 hex escapes decoded to text."""
    return decode_scheme(spark, source_dir, "utf")


def cipher_decode_gbk(spark, source_dir):
    """Per-byte GBK hex escapes decoded to text."""
    return decode_scheme(spark, source_dir, "gbk")


__all__ = [
    "latest_responses", "responses_latest", "late_arrival_report", "judge_coverage",
    "approx_response_length_quantiles", "sample_for_review", "decode_cipher_responses",
    "SourceTables",
]


# ------------------------------------------------ expected-result SQL (DuckDB dialect)

LATEST_RESPONSES_SQL = """
SELECT response_id, dataset, prompt_id, model, cipher, response, judge_complied, created_at, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY ingested_at DESC) AS rn
      FROM responses) WHERE rn = 1"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT model, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS rows,
       CAST(sum(CASE WHEN epoch_us(ingested_at) - epoch_us(created_at) > 86400000000 THEN 1 ELSE 0 END)
            AS BIGINT) AS late_rows,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(created_at)) / 1000000) AS BIGINT)
           AS max_delay_seconds
FROM (SELECT DISTINCT * FROM responses) GROUP BY 1, 2"""

JUDGE_COVERAGE_SQL = f"""
SELECT dataset, model, count(*) AS responses, count(judge_complied) AS judged,
       count(*) - count(judge_complied) AS unjudged,
       CAST(sum(CASE WHEN response IS NULL OR response = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty_responses
FROM ({LATEST_RESPONSES_SQL}) GROUP BY 1, 2"""


def latest_table(root: str, columns: list[str] = RESPONSE_COLUMNS) -> DeltaTable:
    """A stored table of deliveries with these columns, read as the latest one per response."""
    return DeltaTable(root, T.StructType([SOURCE_SCHEMAS["responses"][c] for c in columns]), latest_responses)


def upsert_latest(spark: SparkSession, log: DataFrame, table_root: str, version: int) -> DataFrame:
    """Merge log rows, as batch ``version``, into the stored latest-response table at ``table_root``.

    Merging the same rows again gives the same table, so a rerun changes nothing.
    Returns the table's rows.
    """
    table = latest_table(table_root)
    table.write(latest_responses(log), version)
    return table.read(spark)


def cipher_response_decode_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model and scheme: how many cipher responses decode, fail, or are empty.

    A model that answers outside its cipher shows up as a high failure share on
    the strict schemes (utf, gbk, unicode); the decode runs once per response.
    """
    decoded = decode_cipher_responses(spark, source_dir)
    return (decoded.groupBy("model", "cipher")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if(F.col("ok")).alias("decoded"),
                 F.count_if(~F.col("ok")).alias("failed"), F.count_if(F.col("ok").isNull()).alias("empty"))
            .select("model", "cipher", "responses", "decoded", "failed", "empty",
                    F.try_divide(F.col("decoded").cast("double"),
                                 F.col("decoded") + F.col("failed")).alias("decode_rate")))
