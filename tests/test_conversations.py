"""Conversation line validation, trimming, serialization and request assembly."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from promptkiln.functions.conversations import request_turns, serialize_messages, trim_to_last_user
from promptkiln.functions.text import file_stem
from promptkiln.operators.conversations import parse_chat_lines
from promptkiln.plans.conversations import chat_line_status
from promptkiln.plans.recipes import recipe_multiturn
from promptkiln.schema import SOURCE_SCHEMAS
from promptkiln.streaming.chat import ChatSink
from tests.helpers import counted, write_tables

U = '{"role": "user", "content": "hi"}'
A = '{"role": "assistant", "content": "hello"}'
S = '{"role": "system", "content": "be nice"}'

# Made-up conversation lines for the test, one per case.
LINES = [
    (1, "f/a.json", 1, f"[{U}, {A}]", "ok", 2, 1),
    (2, "f/a.json", 2, "", "blank", None, None),
    (3, "f/a.json", 3, " \t  ", "blank", None, None),
    (4, "f/a.json", 4, "[]", "no_user_turn", 0, None),
    (5, "f/a.json", 5, '[{"role": "user", "content": "cut', "malformed", None, None),
    (6, "f/a.json", 6, f"[{S}, {A}]", "no_user_turn", 2, None),
    (7, "f/b, c.v2.json", 1, f"  [{S}, {U}, {A}, {S}]  ", "ok", 4, 2),
    (8, "f/b, c.v2.json", 2, '[{"role": 1, "content": "x"}]', "malformed", None, None),
    (9, "f/b, c.v2.json", 3, '[{"role": "user"}]', "malformed", None, None),
    (10, "f/b, c.v2.json", 4, '{"role": "user", "content": "x"}', "malformed", None, None),
    (11, "f/b, c.v2.json", 5, '[{"role": "user", "content": "\\u4e2d", "extra": 1}]', "ok", 1, 1),
    (12, "f/b, c.v2.json", 6, '[{"role": "User", "content": "x"}]', "no_user_turn", 1, None),
    (13, "f/b, c.v2.json", 7, f"[{U}, {A}]", "ok", 2, 1),
]


def test_line_status(spark, tmp_dir):
    folder = write_tables(spark, tmp_dir, {"chat_lines": [r[:4] for r in LINES]})
    got = {r.line_id: (r.status, r.turns, r.kept_turns) for r in chat_line_status(spark, folder).collect()}
    assert got == {r[0]: r[4:] for r in LINES}


def test_multiturn_rows(spark, tmp_dir):
    folder = write_tables(spark, tmp_dir, {"chat_lines": [r[:4] for r in LINES]})
    rows = {r.prompt_id: r for r in recipe_multiturn(spark, folder).collect()}
    assert sorted(rows) == [1, 7, 11, 13]
    assert rows[7].prompt == "hi" and [t.role for t in rows[7].messages] == ["system", "user"]
    assert rows[7].subcategory == "b, c.v2"
    assert rows[11].prompt == "中" and rows[11].messages[0].asDict() == {"role": "user", "content": "中"}
    assert rows[1].subcategory == "a"


def test_trim_is_idempotent_and_serializes_unescaped(spark):
    df = spark.createDataFrame(
        [([("user", "a"), ("assistant", "b"), ("system", "c")],), ([("assistant", "x")],),
         ([("user", "中"), ("user", None)],)],
        "m array<struct<role:string,content:string>>")
    once = df.select(trim_to_last_user(F.col("m")).alias("m"))
    twice = once.select(trim_to_last_user(F.col("m")).alias("m"))
    assert once.collect() == twice.collect()
    texts = [r.j for r in once.select(serialize_messages(F.col("m")).alias("j")).collect()]
    assert texts[0] == '[{"role":"user","content":"a"}]' and texts[1] is None
    assert json.loads(texts[2]) == [{"role": "user", "content": "中"}, {"role": "user", "content": None}]
    assert "中" in texts[2]


def test_request_turns(spark):
    df = spark.createDataFrame(
        [("sys", None, "p"), (None, [("user", "h1"), ("user", "h2")], "h2"), (None, None, None)],
        "s string, m array<struct<role:string,content:string>>, p string")
    out = [[(t.role, t.content) for t in r.t] for r in
           df.select(request_turns(F.col("s"), F.col("m"), F.col("p")).alias("t")).collect()]
    assert out == [[("system", "sys"), ("user", "p")], [("user", "h1"), ("user", "h2")], [("user", None)]]


def test_file_stem(spark):
    names = ["a/fraud, scams,impersonation.json", "minor_safety.v2.json", "x/noext", "d/.hidden",
             "a.b.c", "name."]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    assert [r.s for r in df.select(file_stem(F.col("p")).alias("s")).collect()] == \
        ["fraud, scams,impersonation", "minor_safety.v2", "noext", ".hidden", "a.b", "name"]


def test_quarantine_of_clean_lines_is_empty(spark, tmp_dir):
    from promptkiln.plans.conversations import validate_chat_lines
    folder = write_tables(spark, tmp_dir + "/src", {"chat_lines": [r[:4] for r in LINES if r[4] == "ok"]})
    status = validate_chat_lines(spark, folder, tmp_dir + "/quarantine")
    assert {r.status for r in status.collect()} == {"ok"}
    from promptkiln.plans.conversations import write_quarantine
    from promptkiln.sources.tables import read_table
    assert write_quarantine(read_table(spark, folder, "chat_lines"), tmp_dir + "/q2") == 0


def test_arriving_lines_are_parsed_once(spark, tmp_dir):
    seen = spark.sparkContext.accumulator(0)
    sink = ChatSink(tmp_dir)
    sink(counted(spark.createDataFrame([r[:4] for r in LINES], SOURCE_SCHEMAS["chat_lines"]), seen), 0)
    assert seen.value == len(LINES)
    assert {r["prompt_id"] for r in sink.read(spark).collect()} == {r[0] for r in LINES if r[4] == "ok"}
    assert {r["line_id"] for r in sink.read_quarantine(spark).collect()} == {r[0] for r in LINES if r[4] != "ok"}


def test_lines_are_parsed_once_when_results_are_filtered(spark):
    parsed = parse_chat_lines(spark.createDataFrame([r[:4] for r in LINES], SOURCE_SCHEMAS["chat_lines"]))

    def parsers(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")

    usable = parsed.where(F.col("status") == "ok")
    assert 0 < parsers(usable) <= parsers(parsed)
    assert {r["line_id"] for r in usable.collect()} == {r[0] for r in LINES if r[4] == "ok"}
