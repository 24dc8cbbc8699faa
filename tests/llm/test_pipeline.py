from __future__ import annotations

import os
import struct
import zlib

import corpus_pipeline
from tests.llm.helpers import DOC_SCHEMA, odd_documents


def test_stages_keep_the_columns_and_pack_what_is_left(spark, tmp_dir, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_dir}/{name}")
        after = spark.read.parquet(f"{tmp_dir}/{name}")
        if name != "packing":
            assert after.columns == docs.columns
        docs = after
        counts.append(docs.count())
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] > 0
    assert corpus_pipeline.run(spark, folder).count() == counts[-1]


def test_sequences_hold_their_token_ids(spark):
    rows = corpus_pipeline.packed(spark, odd_documents(spark), "").collect()
    assert rows
    for r in rows:
        assert len(r["ids"]) == r["length"]
        assert zlib.crc32(struct.pack(f"<{r['length']}I", *r["ids"])) == r["ids_crc32"]


def test_odd_and_empty_documents(spark, tmp_dir):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    for name, docs in (("odd", odd_documents(spark)), ("none", spark.createDataFrame([], DOC_SCHEMA))):
        docs.write.parquet(f"{tmp_dir}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_dir}/{name}/labels.parquet")
        assert (corpus_pipeline.run(spark, f"{tmp_dir}/{name}").count() > 0) == (name == "odd")
