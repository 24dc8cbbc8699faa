"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, parts=3):
    """Rows of (doc_id, text[, lang[, source]]) as a documents table over several partitions."""
    full = [(*r, *[None] * (4 - len(r)), len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOC_SCHEMA).repartition(parts)


ODD_TEXTS = [None, "", "   \t\n", "one", "one two", "one two", "\x0b one\ttwo \r\n", "long " * 9000,
             "Ünï códe 日本語 текст", "it's <|endoftext|> DON'T a.b 'stuff", "é İ ΣΑΣ  x y"]


def odd_documents(spark):
    """Odd texts twice under other ids, a repeated row, and rows without an id."""
    rows = [(i, t, "en", "a" if i % 3 else None) for i, t in enumerate(ODD_TEXTS * 2)]
    return documents(spark, rows + [(4, "one two", "en", "a"), (None, "no id", None, None), (None, None, None, None)])
