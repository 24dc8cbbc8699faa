"""Conversation operators over raw JSONL lines (one conversation per line)."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptkiln.functions.conversations import chat_items, chat_line_parts_named, is_blank
from promptkiln.operators.normalize import spread


#: Valid JSON objects may repeat a key; the last value counts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def repeated_keys(spark: SparkSession):
    """Accept repeated keys in the JSON parsers of columns added meanwhile."""
    before = spark.conf.get(REPEATED_KEYS, None)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REPEATED_KEYS)
        else:
            spark.conf.set(REPEATED_KEYS, before)


def parse_chat_lines(lines: DataFrame, line: str = "line", key: str = "line_id", wide: bool = False) -> DataFrame:
    """Add the parse result columns: status, turns, kept_turns, messages.

    Each line is parsed once into its own column (JSON parsing is the costly
    step), then classified; narrow inputs are spread over the cluster first, unless
    ``wide`` says that they are to be read as they lie.  The result is exploded from
    a list of one: a filter on it would otherwise be moved before the parser, as a
    copy that parses every line several times more.
    """
    with repeated_keys(lines.sparkSession):
        rows = lines if wide else spread(lines, key)
        items = rows.withColumns({"_items": chat_items(F.col(line)), "_blank": is_blank(F.col(line))})
        items.schema  # resolves the parser while the setting holds
    parts = items.withColumn("_parsed", chat_line_parts_named("_items", "_blank"))
    parsed = parts.select(*lines.columns, F.explode(F.array("_parsed")).alias("_parsed"))
    return parsed.select(*lines.columns, "_parsed.*")
