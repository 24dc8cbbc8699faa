"""Compare a build of the prompt table with the CSV files published before.

Files hold no ids, so rows are known by their dataset and the columns of its layout,
and repeats count.  Null and empty text are the same, as CSV can't tell them apart.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptkiln.functions.conversations import serialize_messages
from promptkiln.functions.prompt_sets import layout
from promptkiln.operators.sinks import CSV_READ_OPTIONS
from promptkiln.schema import LAYOUTS
from promptkiln.sources import fs
from promptkiln.sources.files import csv_records, parse_records


def layout_values(name: str) -> Column:
    """A row's values in the column order of a layout."""
    return F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in LAYOUTS[name]])


def known_rows(table: DataFrame, values: Column) -> DataFrame:
    """Rows as ``dataset``, their ``values``, and a digest of those."""
    return table.select("dataset", values.alias("values")) \
        .withColumn("digest", F.sha2(F.to_json("values"), 256))


def built_rows(table: DataFrame) -> DataFrame:
    """Rows of a prompt table, each in its own layout; the table is read once."""
    texts = table.withColumn("messages", serialize_messages(F.col("messages"))).withColumn("_layout", layout(F.col("dataset")))
    values = F.coalesce(*[F.when(F.col("_layout") == name, layout_values(name)) for name in LAYOUTS])
    return known_rows(texts.where(F.col("_layout").isin(*LAYOUTS)), values)


def published_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all ``<dataset>.csv`` files in ``folder``; each layout's files are one scan."""
    sets = [n.removesuffix(".csv") for n in fs.list_names(spark, folder) if n.endswith(".csv")]
    names = spark.createDataFrame([(s,) for s in sets], "dataset string")
    found = names.groupBy(layout(F.col("dataset")).alias("layout")).agg(F.collect_list("dataset").alias("sets")).collect()
    rows = [spark.createDataFrame([], "dataset string, values array<string>, digest string")]
    for name, some in found:
        records, headers = csv_records(spark, [f"{folder}/{s}.csv" for s in some])
        if other := [h for h in headers if h != list(LAYOUTS[name])]:
            raise ValueError(f"the columns of a {name} file are {', '.join(LAYOUTS[name])}, not {', '.join(other[0])}")
        files = parse_records(records, LAYOUTS[name], {**CSV_READ_OPTIONS, "mode": "FAILFAST"})
        # A file's own name, as its address may escape some characters.
        own = F.regexp_replace(F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))), r"\.csv$", "")
        rows.append(known_rows(files.withColumn("dataset", own), layout_values(name)))
    return reduce(DataFrame.unionByName, rows)


def compare_with_files(table: DataFrame, folder: str, changes: str) -> DataFrame:
    """Rows per dataset in the published files of ``folder`` and in ``table``: kept, added and removed.

    The files are parsed once.  Both sides are counted in one aggregate over digests, which moves no text.  The
    changed rows are then looked up by digest and written to ``changes``: ``change``
    (``added`` or ``removed``), ``dataset``, ``values`` and how many ``times``.
    """
    spark = table.sparkSession
    staging = f"{changes.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    published_rows(spark, folder).write.parquet(f"{staging}/published")
    new = built_rows(table)
    old = spark.read.schema(new.schema).parquet(f"{staging}/published")
    sides = new.select("dataset", "digest", F.lit(1).alias("n"), F.lit(0).alias("p")) \
        .unionByName(old.select("dataset", "digest", F.lit(0).alias("n"), F.lit(1).alias("p")))
    sides.groupBy("dataset", "digest").agg(F.sum("n").alias("n"), F.sum("p").alias("p")).write.parquet(f"{staging}/counts")
    counts = spark.read.schema("dataset string, digest string, n long, p long").parquet(f"{staging}/counts")
    for change, rows, more in (("added", new, F.col("n") - F.col("p")), ("removed", old, F.col("p") - F.col("n"))):
        changed = counts.select("dataset", "digest", more.alias("times")).where("times > 0")
        rows.join(changed, ["dataset", "digest"]).dropDuplicates(["dataset", "digest"]) \
            .select(F.lit(change).alias("change"), "dataset", "values", "times").write.mode("append").parquet(changes)
    kept = F.sum(F.least("n", "p"))
    report = counts.groupBy("dataset").agg(
        F.sum("p").alias("published_rows"), F.sum("n").alias("new_rows"), kept.alias("kept"),
        (F.sum("n") - kept).alias("added"), (F.sum("p") - kept).alias("removed"))
    rows = report.collect()  # one per dataset
    fs.delete_own(spark, staging)
    return spark.createDataFrame(rows, report.schema)
