"""Turn a raw document table into packed training sequences.

``run(spark, sf_dir)`` applies the stages to ``<sf_dir>/documents.parquet`` in order:
toxic documents go, then exact copies, then near copies; sources are mixed to
their target weights; and what is left is packed into sequences.  Each stage is
written to the shared folder and read again, so a lost executor costs no earlier
stage.  All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptkiln.llm.exact_dedup import drop_exact_copies
from promptkiln.llm.mixing import mix_documents
from promptkiln.llm.packing import pack_documents
from promptkiln.llm.simhash import drop_near_copies
from promptkiln.llm.storage import corpus_table, stored
from promptkiln.llm.toxicity import drop_toxic, in_training


#: Text that travels at once between Spark and a Python worker; both sides hold it several times.
BATCH_BYTES = "4m"


def small_batches(spark: SparkSession) -> None:
    """Have the session send long texts to Python workers in small batches, so that memory per task stays low."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.7 or more, judged by the labelled documents of the corpus."""
    small_batches(spark)
    return drop_toxic(docs, corpus_table(spark, sf_dir, "labels").where(in_training(F.col("doc_id"))))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that are equal without white space."""
    small_batches(spark)
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts whose three-word SimHashes are linked at up to three bits."""
    small_batches(spark)
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that sources reach their target weights."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, with their places in sequences of 4096."""
    small_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("source_mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the whole corpus."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
