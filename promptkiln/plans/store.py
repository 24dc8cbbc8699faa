"""Stored tables with atomic, restart-safe commits.

Two small storage patterns, both plain Parquet folders plus commit markers:

``PromptStore``
    The built prompt table, one folder per (run, recipe) written with
    ``partitionBy("dataset")``.  A dataset becomes visible only when a commit
    file (``_commits/<dataset>/<version>.json``, written by rename) names its folders, so
    a build stopped at any point leaves either the old committed version or the
    new one, never a partial dataset.  A restart skips recipes marked done,
    rewrites only sets that were never committed and keeps the rest.  Rows that
    arrive later are added as one more folder; a set is rewritten only where
    rows of it are replaced.

``BatchTable``
    Per-micro-batch outputs of streaming jobs.  Batch ``n`` is written to a new
    folder ``b=<n>-<token>``; Spark's ``_SUCCESS`` marker commits it.  A replayed
    batch writes another folder for the same ``n`` and readers take one committed
    folder per batch id, so a replay never doubles rows.  Small snapshots (counts)
    read the newest committed batch below the current one.

``DeltaTable``
    A growing table kept as a base and the batches after it, merged on reading.

Old versions are left in place; nothing here deletes data written by an
earlier run.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptkiln.operators.normalize import to_prompt_table
from promptkiln.plans.recipes import RECIPES, Recipe
from promptkiln.schema import PROMPT_SOURCES, PROMPT_TABLE, SOURCE_SCHEMAS
from promptkiln.sources import fs
from promptkiln.sources.files import new_files
from promptkiln.sources.tables import SourceTables


def _token() -> str:
    return uuid.uuid4().hex[:12]


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


#: Folders of one set before they are rewritten as one.
MOST_FOLDERS = 32


@dataclass
class PromptStore:
    root: str

    @property
    def commits(self) -> str:
        return f"{self.root}/_commits"

    @property
    def recipes_done(self) -> str:
        return f"{self.root}/_recipes"

    def committed(self, spark: SparkSession) -> dict[str, dict]:
        """Committed sets -> the record of their newest committed version.

        Each commit is a new, never-overwritten file ``_commits/<dataset>/<version>.json``
        (versions sort by time), so readers never see a file being replaced.
        """
        out = {}
        for ds in fs.list_names(spark, self.commits):
            if ds.startswith((".", "_")):
                continue
            versions = [n for n in fs.list_names(spark, f"{self.commits}/{ds}")
                        if n.endswith(".json") and not n.startswith(".")]
            if versions:
                out[ds] = json.loads(fs.read_text(spark, f"{self.commits}/{ds}/{max(versions)}"))
        return out

    def done_recipes(self, spark: SparkSession) -> set[str]:
        return {n[:-5] for n in fs.list_names(spark, self.recipes_done)
                if n.endswith(".json") and not n.startswith(".")}

    def read(self, spark: SparkSession, sets: list[str] | None = None) -> DataFrame:
        """The stored prompt table: every committed dataset (or those listed), one version each."""
        commits = self.committed(spark)
        paths = [p for d, c in sorted(commits.items()) if sets is None or d in sets for p in c["paths"]]
        if not paths:
            return _empty(spark, PROMPT_TABLE)
        df = spark.read.schema(T.StructType([f for f in PROMPT_TABLE.fields if f.name != "dataset"])) \
            .parquet(*paths)
        return df.withColumn("dataset", F.regexp_extract(F.col("_metadata.file_path"),
                                                         r"/dataset=([^/]+)/", 1)) \
            .select(*[f.name for f in PROMPT_TABLE.fields])

    def write_rows(self, spark: SparkSession, rows: DataFrame, recipe: str) -> dict[str, tuple[str, int]]:
        """Write rows (prompt-table schema) without committing them: set -> its folder and number of rows."""
        folder = f"{self.root}/data/run={_token()}/recipe={recipe}"
        # Every task writes its own files per dataset: no shuffle, and a large
        # dataset is written by as many tasks as produce it.
        rows.write.mode("errorifexists").partitionBy("dataset").parquet(folder)
        # Declared schema: a recipe with no rows leaves a folder with no files.
        written = spark.read.schema(PROMPT_TABLE).parquet(folder).groupBy("dataset").count().collect()
        return {r["dataset"]: (f"{folder}/dataset={r['dataset']}", r["count"]) for r in written}

    def commit(self, spark: SparkSession, dataset: str, paths: list[str], rows: int, recipe: str,
               language: str | None) -> None:
        """Make the folders ``paths``, with ``rows`` rows in all, the new version of a set."""
        record = {"dataset": dataset, "paths": paths, "rows": rows, "recipe": recipe, "language": language}
        fs.mkdirs(spark, f"{self.commits}/{dataset}")
        fs.write_text(spark, f"{self.commits}/{dataset}/{time.time_ns():020d}-{_token()}.json", json.dumps(record))

    def write_sets(self, spark: SparkSession, rows: DataFrame, recipe: str,
                   languages: dict[str, str] | None = None) -> dict[str, int]:
        """Write rows (prompt-table schema) as new versions of their sets and commit each.

        Returns rows written per dataset.
        """
        written = self.write_rows(spark, rows, recipe)
        for dataset, (path, n) in sorted(written.items()):
            self.commit(spark, dataset, [path], n, recipe, (languages or {}).get(dataset))
        return {dataset: n for dataset, (_, n) in written.items()}

    def mark_done(self, spark: SparkSession, recipe: str, sets: list[str]) -> None:
        fs.mkdirs(spark, self.recipes_done)
        fs.write_text(spark, f"{self.recipes_done}/{recipe}.json", json.dumps(sorted(sets)))


def build_store(spark: SparkSession, src: SourceTables, root: str,
                recipes: tuple[Recipe, ...] = RECIPES) -> dict[str, list[str]]:
    """Build (or finish building) the stored prompt table at ``root``.

    Safe to rerun after a stop at any point: recipes already marked done are
    skipped, sets already committed are kept and only the missing sets
    of an unfinished recipe are written.  Returns the sets written per recipe.
    """
    store = PromptStore(root)
    done = store.done_recipes(spark)
    committed = store.committed(spark)
    report: dict[str, list[str]] = {}
    for recipe in recipes:
        if recipe.name in done:
            continue
        rows = to_prompt_table(recipe.build(src))
        if committed:
            rows = rows.where(~F.col("dataset").isin(*sorted(committed)))
        counts = store.write_sets(spark, rows, recipe.name, recipe.set_languages(src, {}))
        committed.update({d: {"recipe": recipe.name} for d in counts})
        mine = sorted(d for d, c in committed.items() if c.get("recipe") == recipe.name)
        store.mark_done(spark, recipe.name, mine)
        report[recipe.name] = sorted(counts)
    return report


def newest_versions(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the greatest ``order`` for each ``key``, without the ``order`` column."""
    others = [c for c in rows.columns if c not in (key, order)]
    return rows.groupBy(key).agg(F.max_by(F.struct(*others), order).alias("_row")).select(key, "_row.*")


def upsert_store(spark: SparkSession, root: str, recipe: Recipe, arrivals: SourceTables) -> list[str]:
    """Normalize newly arrived source rows with ``recipe`` and merge them into its stored sets.

    A source row that arrives again replaces everything it fed before, also in
    sets that it no longer belongs to.  New rows are added to a set as one more
    folder; only sets with replaced rows, or very many folders, are rewritten.
    ``arrivals`` has one row per source key and is read more than once.  Fails
    before writing when a language would share its set with another one.
    Returns the sets that changed.
    """
    store = PromptStore(root)
    commits = {d: c for d, c in store.committed(spark).items() if c["recipe"] == recipe.name}
    languages = {d: c["language"] for d, c in commits.items() if c["language"]}
    languages |= recipe.set_languages(arrivals, languages)
    added = store.write_rows(spark, to_prompt_table(recipe.build(arrivals)), recipe.name)
    replaced: set[str] = set()
    rewritten: set[str] = set()
    kept: dict[str, tuple[str, int]] = {}
    if commits:
        source = arrivals[recipe.source]
        ids = source.select(F.col(source.columns[0]).alias("prompt_id"))
        old = store.read(spark, list(commits)).select("dataset", "prompt_id")
        replaced = {r["dataset"] for r in old.join(ids, "prompt_id", "left_semi").select("dataset").distinct().collect()}
        rewritten = replaced | {d for d in added if d in commits and len(commits[d]["paths"]) >= MOST_FOLDERS}
        if rewritten:
            rest = store.read(spark, sorted(rewritten)).join(ids, "prompt_id", "left_anti")
            kept = store.write_rows(spark, rest, recipe.name)
    changed = sorted(replaced | set(added))
    for d in changed:
        paths, rows = [], 0
        if d in kept:
            paths, rows = [kept[d][0]], kept[d][1]
        elif d in commits and d not in rewritten:
            paths, rows = commits[d]["paths"], commits[d]["rows"]
        if d in added:
            paths, rows = [*paths, added[d][0]], rows + added[d][1]
        store.commit(spark, d, paths, rows, recipe.name, languages.get(d))
    return changed


@dataclass
class BatchTable:
    """Append-only per-batch folders with replay-safe commits (see module doc)."""
    root: str

    def committed(self, spark: SparkSession, after: int = -1, before: int | None = None) -> dict[int, str]:
        """Batch -> folder, for the committed batches between ``after`` and ``before`` (both exclusive)."""
        out: dict[int, str] = {}
        for name in fs.list_names(spark, self.root):
            if not name.startswith("b="):
                continue
            batch = int(name[2:].split("-")[0])
            path = f"{self.root}/{name}"
            if after < batch and (before is None or batch < before) and batch not in out \
                    and fs.exists(spark, f"{path}/_SUCCESS"):
                out[batch] = path
        return out

    def write(self, df: DataFrame, batch_id: int) -> str:
        path = f"{self.root}/b={batch_id:012d}-{_token()}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read_latest(self, spark: SparkSession, schema: T.StructType, before: int | None = None) -> DataFrame:
        batches = self.committed(spark, before=before)
        if not batches:
            return _empty(spark, schema)
        return spark.read.schema(schema).parquet(batches[max(batches)])


@dataclass
class DeltaTable:
    """A table that grows batch by batch, kept as a base and the batches after it.

    A batch writes only its own rows, by as many tasks as produce them.  Readers
    apply ``merge`` (say, the newest version of each key) to the base and the
    batches after it.  Every ``fold_after`` batches, the merged rows become the new
    base, so readers open a bounded number of folders.  A batch written again
    after a restart takes the place of its first version.
    """
    root: str
    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame] = field(default=lambda rows: rows)
    fold_after: int = 32

    @property
    def batches(self) -> BatchTable:
        return BatchTable(f"{self.root}/batches")

    @property
    def bases(self) -> BatchTable:
        return BatchTable(f"{self.root}/bases")

    def versions(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows below a batch, not merged yet."""
        bases = self.bases.committed(spark, before=before)
        start = max(bases, default=-1)
        paths = [bases[start]] if bases else []
        paths += [p for _, p in sorted(self.batches.committed(spark, start, before).items())]
        return spark.read.schema(self.schema).parquet(*paths) if paths else _empty(spark, self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.merge(self.versions(spark)).select(*self.schema.fieldNames())

    def write(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        self.batches.write(rows.select(*self.schema.fieldNames()), batch_id)
        start = max(self.bases.committed(spark, before=batch_id), default=-1)
        if len(self.batches.committed(spark, start, batch_id + 1)) >= self.fold_after:
            merged = self.merge(self.versions(spark, batch_id + 1)).select(*self.schema.fieldNames())
            self.bases.write(merged, batch_id)


def ingest_sources(spark: SparkSession, source_root: str, store_root: str,
                   tables: tuple[str, ...] | None = None) -> dict[str, list[str]]:
    """Normalize every source file not seen before and upsert it into the store.

    Each source is a folder ``<source_root>/<table>`` of Parquet files that only
    grows.  A Structured Streaming file source per table (trigger ``availableNow``)
    tracks in its checkpoint which files were already normalized, so a rerun
    reads only new arrivals.  Of several versions of a row in one micro-batch the
    one in the newest file counts, and in one file the last.  Returns the sets
    changed per table.
    """
    started = []
    for table in tables or PROMPT_SOURCES:
        if not fs.exists(spark, f"{source_root}/{table}"):
            continue
        recipes = [r for r in RECIPES if r.source == table]
        touched: list[str] = []

        def upsert(batch: DataFrame, batch_id: int, recipes=recipes, table=table, touched=touched):
            schema = SOURCE_SCHEMAS[table]
            staged = f"{store_root}/_arrivals/{table}-{_token()}"
            newest_versions(batch, schema[0].name, "_arrived").write.parquet(staged)
            arrivals = SourceTables(spark, None, overrides={table: spark.read.schema(schema).parquet(staged)})
            for recipe in recipes:
                touched.extend(upsert_store(spark, store_root, recipe, arrivals))
            fs.delete_own(spark, staged)

        query = (new_files(spark, SOURCE_SCHEMAS[table]).parquet(f"{source_root}/{table}")
                 .select("*", F.struct("_metadata.file_modification_time", "_metadata.file_name",
                                       "_metadata.row_index").alias("_arrived"))
                 .writeStream.foreachBatch(upsert)
                 .option("checkpointLocation", f"{store_root}/_sources/{table}")
                 .trigger(availableNow=True).start())
        started.append((table, query, touched))
    # The sources feed disjoint sets, so their streams run side by side.
    report: dict[str, list[str]] = {}
    for table, query, touched in started:
        query.awaitTermination()
        report[table] = sorted(set(touched))
    return report
