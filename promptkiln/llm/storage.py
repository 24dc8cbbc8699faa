"""Reading the corpus tables, and cutting lineage in the cluster's shared folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from promptkiln.session import checkpoint_root, new_run_folder


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, below the folder that ``spark.checkpoint.dir`` names.

    Where that is unset, a local session gets a temporary folder of its own; a
    cluster session fails, since its executors share no local folder.
    """
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="promptkiln-"))
        root = checkpoint_root(spark)
    return new_run_folder(root, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back.

    Later steps then start from files: a lost executor costs no recomputation,
    and values drawn while writing (row numbers, batch numbers) stay as they are.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    """Tasks that a shuffle of the session is dealt over."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
