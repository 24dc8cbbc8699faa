"""Comparison helpers: rows as sorted, hashable tuples."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(sf_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, f)}')")
    return con


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write small synthetic tables under their declared schemas as ``<folder>/<name>.parquet``."""
    from promptkiln.schema import SOURCE_SCHEMAS

    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def counted(df, seen):
    """``df``, with each of its rows added to the accumulator ``seen`` whenever it is computed."""
    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)
