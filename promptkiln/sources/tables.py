"""Reading the Parquet tables that hold the raw sources and the response log."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from promptkiln.schema import SOURCE_SCHEMAS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema.

    A declared schema means no inference pass over the files and a stable plan;
    filters and column pruning still reach the Parquet scan.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class SourceTables:
    """Lazy accessor for every source table of one source folder.

    ``overrides`` replaces a table by an already built DataFrame, which is how
    incremental jobs feed only newly arrived rows through the same recipes.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._overrides = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if self.source_dir is None:
            raise KeyError(f"no table {name!r} in this source set")
        return read_table(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self[name]
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(SOURCE_SCHEMAS)
