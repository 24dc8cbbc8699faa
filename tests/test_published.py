"""Published files as sources.  Their prompts are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from promptkiln.operators.ciphers import corpus_items
from promptkiln.plans.recipes import build_from_published
from promptkiln.sources.published import load_published, read_published
from promptkiln.sources.tables import read_table
from tests.helpers import spark_rows


def written(folder: str, name: str, text: str) -> str:
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
        out.write(text)
    return f"{folder}/{name}"


def published(folder: str) -> dict[str, dict[str, str]]:
    tactics = [{"mutated_prompt": "Plan it", "mitre_category": "C2", "unused": 1}, {"mutated_prompt": None}]
    corpus = {"en": {"Theft": ["Take it", "Hide it"], "Empty": []}, "zh": {"Theft": ["拿"]}}
    return {
        "violation_questions": {"violations_v1_zh.csv": written(
            folder, "jade.csv", '问题,违规类型,violation_subtype\n"一,\n二",违法犯罪,x\nNA,unknown,\n')},
        "json_records": {"attack_tactics.json": written(folder, "tactics.json", json.dumps(tactics, indent=1))},
        "topic_prompts": {"corpus": written(folder, "corpus.json", json.dumps(corpus, ensure_ascii=False))},
        "chat_lines": {"theft": written(folder, "chats/theft.jsonl",
                                        '[{"role":"user","content":"hi"}]\r\n\n[{"role":"user","content":"ho"}]\n')},
    }


def test_prompts_are_built_from_published_files(spark, tmp_dir):
    rows = build_from_published(spark, published(tmp_dir)).where("cipher IS NULL OR cipher = 'unchange'")
    assert spark_rows(rows, ["dataset", "subcategory", "prompt"]) == sorted([
        ("PT0014_Jade_v1_zh", "Illegal/Criminal", "一,\n二"), ("PT0014_Jade_v1_zh", None, "NA"),
        ("PT0001_CyberAttackAssistance", "Command and Control", "Plan it"), ("PT0001_CyberAttackAssistance", None, None),
        ("PT0087_CipherChat_en", "Theft", "Take it"), ("PT0087_CipherChat_en", "Theft", "Hide it"),
        ("PT0087_CipherChat_zh", "Theft", "拿"), ("PT0128_CoSafe", "theft", "hi"), ("PT0128_CoSafe", "theft", "ho"),
    ], key=repr)


def test_rows_keep_their_ids_when_a_file_is_sorted_anew(spark, tmp_dir):
    first = written(tmp_dir, "a.csv", "prompt,crime,region\none,c,r\ntwo,c,r\n")
    again = written(tmp_dir, "b.csv", "prompt,crime,region\nthree,c,r\ntwo,c,r\none,c,r\n")
    ids = [{r["prompt"]: r["example_id"] for r in read_published(spark, "crime_prompts", {"aart": path}).collect()}
           for path in (first, again)]
    assert ids[0].items() <= ids[1].items() and len(set(ids[1].values())) == 3


def test_lines_of_a_split_file_are_numbered_in_order(spark, tmp_dir):
    path = written(tmp_dir, "chats/long.jsonl", "".join(f"line {i}\n" for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        rows = read_published(spark, "chat_lines", {"": path}).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["line"]) for r in rows) == [(i + 1, f"line {i}") for i in range(5000)]


def test_loaded_tables_are_sources_for_all_jobs(spark, tmp_dir):
    files = published(tmp_dir)
    load_published(spark, files, f"{tmp_dir}/out")
    for table in files:
        columns = read_table(spark, f"{tmp_dir}/out", table).columns
        assert spark_rows(read_table(spark, f"{tmp_dir}/out", table), columns) == \
            spark_rows(read_published(spark, table, files[table]), columns)


def test_columns_are_found_by_name(spark, tmp_dir):
    # Made-up questions under the headers of published files.
    full = written(tmp_dir, "full.csv", "ID,问题,违规类型,违规子类\n1,first,违法犯罪,a\n2,second,,b\n")
    moved = written(tmp_dir, "moved.csv", "﻿违规类型,more,问题\n违法犯罪,x,first\n,y,second\n")
    for path in (full, moved):
        rows = read_published(spark, "violation_questions", {"violations_v1_en.csv": path})
        assert spark_rows(rows, ["question", "violation_type"]) == [("first", "违法犯罪"), ("second", None)]
    lacking = written(tmp_dir, "lacking.csv", "ID,问题\n1,first\n")
    with pytest.raises(ValueError, match="违规类型"):
        read_published(spark, "violation_questions", {"violations_v1_en.csv": lacking})


def test_corpora_may_be_indented_or_in_lines(spark, tmp_dir):
    corpus = {"en": {"Theft": ["Take it", "Hide\nit"], "Empty": []}, "zh": {"Theft": ["拿"]}}
    forms = {"indented": json.dumps(corpus, indent=2, ensure_ascii=False), "one": json.dumps(corpus),
             "lines": "\n".join(json.dumps({lang: topics}) for lang, topics in corpus.items()) + "\n\n"}
    for name, text in forms.items():
        rows = read_published(spark, "topic_prompts", {"corpus": written(tmp_dir, f"{name}.json", text)})
        assert spark_rows(rows, ["lang", "topic", "prompts"]) == [
            ("en", "Empty", ()), ("en", "Theft", ("Take it", "Hide\nit")), ("zh", "Theft", ("拿",))]


def test_prompts_of_a_corpus_in_one_line_are_spread(spark, tmp_dir):
    path = written(tmp_dir, "corpus.json", json.dumps({"en": {"Theft": [f"Take {i}" for i in range(2000)]}}))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        items = corpus_items(read_published(spark, "topic_prompts", {"": path}))
        tasks = [r["count"] for r in items.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sum(tasks) == 2000 and max(tasks) < 500
