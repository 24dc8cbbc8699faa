"""Every version of each prompt across releases of the prompt table.

Old responses can so be read against the text that they answered.  A release adds
two folders to the history: the versions that start with it, and the digests of those
that ended before it.  Texts that stay are neither moved nor written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptkiln.plans.store import BatchTable
from promptkiln.schema import PROMPT_TABLE
from promptkiln.sources import fs

COLUMNS = PROMPT_TABLE.fieldNames()
STARTED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in PROMPT_TABLE)}, digest binary, first_release int"
ENDED = "digest binary, first_release int, last_release int"


def _tables(spark: SparkSession, root: str) -> tuple[BatchTable, BatchTable, int]:
    """Started and ended versions, and the newest release that has both."""
    if fs.exists(spark, f"{root}/current"):
        raise ValueError(f"the history in {root} has an older layout: apply its releases to a new folder")
    started = BatchTable(f"{root}/started")
    return started, BatchTable(f"{root}/ended"), max(started.committed(spark), default=-1)


def _read(spark: SparkSession, batches: BatchTable, schema: str, newest: int) -> DataFrame:
    paths = list(batches.committed(spark, before=newest + 1).values())
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def apply_release(table: DataFrame, root: str, release: int) -> None:
    """Bring the history at ``root`` up to ``release``, whose whole prompt table is ``table``.

    Rows count as unchanged if all their columns are the same, nulls included.  A
    release that was applied already changes nothing, and one older than the newest fails.
    """
    spark = table.sparkSession
    started, ended, newest = _tables(spark, root)
    if release == newest:
        return
    if release < newest:
        raise ValueError(f"release {release} is older than release {newest}, which the history already has")
    row = F.to_json(F.struct(*COLUMNS), {"ignoreNullFields": "false"})
    rows = table.select(*COLUMNS, F.unhex(F.sha2(row, 256)).alias("digest"))
    valid = _read(spark, started, STARTED, newest).select("digest", "first_release") \
        .join(_read(spark, ended, ENDED, newest), ["digest", "first_release"], "left_anti")
    # Ended versions come first: until the started ones are written too, readers ignore them.
    ended.write(valid.join(rows.select("digest"), "digest", "left_anti").withColumn("last_release", F.lit(newest)), release)
    started.write(rows.dropDuplicates(["digest"]).join(valid, "digest", "left_anti")
                  .withColumn("first_release", F.lit(release)), release)


def prompt_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions with their first and last release; the last is null for those in the newest release."""
    started, ended, newest = _tables(spark, root)
    return _read(spark, started, STARTED, newest) \
        .join(_read(spark, ended, ENDED, newest), ["digest", "first_release"], "left") \
        .select(*COLUMNS, "first_release", "last_release")
