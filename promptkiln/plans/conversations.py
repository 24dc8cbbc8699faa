"""Validation of raw conversation lines, with a quarantine table for unusable ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptkiln.operators.conversations import parse_chat_lines
from promptkiln.sources.files import numbered_lines
from promptkiln.sources.tables import read_table


def line_status(lines: DataFrame) -> DataFrame:
    """Classify every line: blank, malformed, no_user_turn or ok, with turn counts."""
    return parse_chat_lines(lines).select("line_id", "file_path", "line_no", "status",
                                          "turns", "kept_turns")


def chat_line_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of every raw conversation line in ``source_dir``."""
    return line_status(read_table(spark, source_dir, "chat_lines"))


def read_chat_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Number and status of every line of raw conversation files, with the line as written."""
    return parse_chat_lines(numbered_lines(spark, paths), wide=True).select("file_path", "line_no", "line", "status")


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that give no prompt row, with where they came from and why."""
    return (parse_chat_lines(lines).where(F.col("status") != "ok")
            .select("line_id", "file_path", "line_no", "status", "line"))


def write_quarantine(lines: DataFrame, path: str) -> int:
    """Write the non-ok lines as a Parquet quarantine table at ``path``; returns its row count."""
    bad = quarantine(lines)
    bad.write.mode("overwrite").parquet(path)
    # Declared schema: when every line is usable the table has no files.
    return lines.sparkSession.read.schema(bad.schema).parquet(path).count()


def validate_chat_lines(spark: SparkSession, source_dir: str, quarantine_path: str) -> DataFrame:
    """Classify every raw line and write the unusable ones to ``quarantine_path``.

    Returns the status of every line, read from the same parse as the quarantine.
    """
    lines = read_table(spark, source_dir, "chat_lines")
    write_quarantine(lines, quarantine_path)
    return line_status(lines)
