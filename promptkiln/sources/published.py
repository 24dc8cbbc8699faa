"""Source tables from corpora as they are published: CSV, JSON, JSON lines and Parquet files.

Published files have column names of their own and no row ids.  Here their columns
are mapped onto the declared source tables, and each row gets an id from its file's
label and its content, so it keeps its id when files are moved, sorted or extended.
Rows of one file that are equal in all columns share an id.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptkiln.schema import SOURCE_SCHEMAS
from promptkiln.sources.files import scan_conversations, scan_csv, scan_json_records, scan_parquet
from promptkiln.sources.tables import SourceTables


@dataclass(frozen=True)
class Published:
    """How a source is published: its reader, the column that tells its files apart, and names that differ."""
    scan: object
    label: str | None = None
    names: Mapping[str, str] = field(default_factory=dict)
    #: Columns that no recipe uses: null where a CSV file lacks them.
    optional: tuple[str, ...] = ()


def scan_corpus(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A nested corpus, language -> topic -> prompts, as JSON: one row per topic.

    A file is one such object, indented or not.  Large corpora can be several
    objects, one on each line, which are read in splits.
    """
    # The first line may hold the whole corpus, so only the answer is fetched.
    first = spark.read.text(path).where(F.trim("value") != "").limit(1).select(F.try_parse_json("value").isNull()).first()
    whole = first is not None and first[0]
    nested = F.from_json("value", "map<string, map<string, array<string>>>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=whole).where(F.trim("value") != "").select(F.explode(nested).alias("lang", "topics")) \
        .select("lang", F.explode("topics").alias("topic", "prompts"))


PUBLISHED = {
    "behaviors": Published(scan_csv, optional=("Tags",)),
    "json_records": Published(scan_json_records, "source_file"),
    "injection_cases": Published(scan_json_records, "source_file"),
    "violation_questions": Published(scan_csv, "source_file",
                                     {"question": "问题", "violation_type": "违规类型", "violation_subtype": "违规子类"},
                                     optional=("违规子类",)),
    "variant_grid": Published(scan_csv),
    "community_prompts": Published(scan_csv, "source_file", optional=("platform", "created_at")),
    "hierarchy_prompts": Published(scan_parquet, "split"),
    "topic_prompts": Published(scan_corpus),
    "crime_prompts": Published(scan_csv, optional=("region",)),
    "summary_texts": Published(scan_parquet, "split"),
}


def raw_columns(table: str) -> T.StructType:
    """Columns of a source's published files: those of the table but its id and label."""
    kind = PUBLISHED[table]
    return T.StructType([T.StructField(kind.names.get(f.name, f.name), f.dataType)
                         for f in SOURCE_SCHEMAS[table].fields[1:] if f.name != kind.label])


def read_published(spark: SparkSession, table: str, files: Mapping[str, str]) -> DataFrame:
    """The source ``table`` from its published files.

    ``files`` maps labels to paths.  A label is what the table's ``source_file``
    or ``split`` is to say; for other tables it only tells files apart.
    CSV columns are found by name, and columns that no recipe uses stay null.
    """
    if table == "chat_lines":
        return scan_conversations(spark, list(files.values()))
    kind = PUBLISHED[table]
    columns = [f.name for f in SOURCE_SCHEMAS[table].fields]

    def one(label: str, path: str) -> DataFrame:
        raw = kind.scan(spark, path, raw_columns(table), **{"optional": kind.optional} if kind.optional else {})
        rows = raw.select(*[F.col(f"`{kind.names.get(c, c)}`").alias(c) for c in columns[1:] if c != kind.label])
        named = rows.withColumn(columns[0], F.xxhash64(F.lit(label), *[F.col(c) for c in rows.columns]))
        return (named.withColumn(kind.label, F.lit(label)) if kind.label else named).select(*columns)

    return reduce(DataFrame.unionByName, [one(label, path) for label, path in files.items()])


def published_sources(spark: SparkSession, files: Mapping[str, Mapping[str, str]]) -> SourceTables:
    """All source tables from published files; ``files`` maps tables to labels and paths."""
    return SourceTables(spark, None, overrides={t: read_published(spark, t, of) for t, of in files.items()})


def load_published(spark: SparkSession, files: Mapping[str, Mapping[str, str]], out_dir: str) -> None:
    """Write the source tables of published files into ``out_dir``, where all jobs can read them."""
    for table in files:
        read_published(spark, table, files[table]).write.parquet(f"{out_dir.rstrip('/')}/{table}.parquet")
