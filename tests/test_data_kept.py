"""Rows that used to get lost or stop a job: old files, split exports, odd escapes, broken chat lines.

All texts are made up for the tests; some are broken on purpose.
"""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from promptkiln.functions.ciphers import unicode_decode_value
from promptkiln.functions.conversations import parse_chat_line
from promptkiln.operators.conversations import parse_chat_lines
from promptkiln.streaming.responses import stream_responses_latest


BACKSLASH, MARK = chr(92), chr(0xFEFF)


@pytest.mark.parametrize("text, wanted", [
    (BACKSLASH + "ud800", None), (BACKSLASH + "ud83d" + BACKSLASH + "ude00", None),
    (BACKSLASH + "u00e9a", chr(0xE9) + "a"), (BACKSLASH, None)])
def test_escapes_that_are_no_text_give_null(text, wanted):
    assert unicode_decode_value(text) == wanted


TURN = '{"role":"user","content":"hi"}'


@pytest.mark.parametrize("line, status", [
    (f"[{TURN}]", "ok"), (f"  [{TURN}]\t", "ok"), (f"[{TURN}] junk", "malformed"), (f"[{TURN}][{TURN}]", "malformed"),
    (f"[{TURN}]]", "malformed"), (f"[{TURN}],[{TURN}]", "malformed"), (f"[{TURN}", "malformed"), (TURN, "malformed"),
    ("[]", "no_user_turn"), ("", "blank")])
def test_only_whole_arrays_are_chat_lines(spark, line, status):
    row = spark.createDataFrame([(line,)], "line string").select(parse_chat_line(F.col("line")).alias("p")).first()
    assert row["p"]["status"] == status


def test_repeated_keys_keep_the_last_value(spark):
    line = '[{"role":"system","role":"user","content":"hi"}]'
    row = parse_chat_lines(spark.createDataFrame([(1, line)], "line_id long, line string")).first()
    assert (row["status"], row["messages"][0]["role"]) == ("ok", "user")
