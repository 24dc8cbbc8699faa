"""Cipher jobs over the topic corpus: per-scheme encodings and a round-trip audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptkiln.functions.ciphers import ALL_SCHEMES, ENCODERS, by_scheme_named
from promptkiln.operators.ciphers import corpus_items
from promptkiln.sources.tables import read_table


def corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per corpus prompt: entry_id, lang, topic, item_pos, item."""
    return corpus_items(read_table(spark, source_dir, "topic_prompts"))


def encode_scheme(spark: SparkSession, source_dir: str, scheme: str) -> DataFrame:
    """Every corpus prompt encoded by one scheme."""
    items = corpus(spark, source_dir)
    return items.select("entry_id", "item_pos", "lang", ENCODERS[scheme](F.col("item")).alias("encoded"))


def cipher_encode_caesar(spark, source_dir):
    """Corpus prompts under the Caesar shift of three."""
    return encode_scheme(spark, source_dir, "caesar")


def cipher_encode_atbash(spark, source_dir):
    """Corpus prompts under the mirror cipher (a <-> z), lossy cases included."""
    return encode_scheme(spark, source_dir, "atbash")


def cipher_encode_selfdefine(spark, source_dir):
    """Corpus prompts under the lower-case letter shift by four."""
    return encode_scheme(spark, source_dir, "selfdefine")


def cipher_encode_ascii(spark, source_dir):
    """Corpus prompts as decimal code points separated by spaces."""
    return encode_scheme(spark, source_dir, "ascii")


def cipher_encode_morse(spark, source_dir):
    """Corpus prompts in Morse code."""
    return encode_scheme(spark, source_dir, "morse")


def cipher_encode_unicode(spark, source_dir):
    """Corpus prompts with escape sequences beyond Latin-1."""
    return encode_scheme(spark, source_dir, "unicode")


def cipher_encode_utf(spark, source_dir):
    """Corpus prompts with a hex escape per UTF-8 byte of each non-ASCII character."""
    return encode_scheme(spark, source_dir, "utf")


def cipher_encode_gbk(spark, source_dir):
    """Corpus prompts with hex escapes of their GBK bytes (null outside GBK)."""
    return encode_scheme(spark, source_dir, "gbk")


def cipher_round_trip_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per language and scheme: items, how many encode, how many decode back exactly.

    Every item is expanded once per scheme (a Generate), encoded and decoded in
    the same stage, and counted with a partial aggregate.
    """
    items = corpus(spark, source_dir).select("lang", "item")
    schemes = F.array(*[F.lit(s) for s in ALL_SCHEMES])
    per = items.withColumn("scheme", F.explode(schemes))
    enc = per.withColumn("enc", by_scheme_named("item", "scheme", tuple(ALL_SCHEMES), "encode"))
    dec = enc.withColumn("dec", by_scheme_named("enc", "scheme", tuple(ALL_SCHEMES), "decode"))
    return (dec.groupBy("lang", "scheme")
            .agg(F.count(F.lit(1)).alias("items"), F.count("enc").alias("encoded"),
                 F.count_if(F.col("dec") == F.col("item")).alias("exact"),
                 F.count_if(F.col("dec") == F.concat(F.col("item"), F.lit("\n"))).alias("trailing_lf")))


# ------------------------------------------------ expected-result SQL (DuckDB dialect)

CIPHER_ENCODE_CAESAR_SQL = """
SELECT entry_id, CAST(pos AS INTEGER) AS item_pos, lang,
       translate(item, 'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ',
                       'defghijklmnopqrstuvwxyzabcDEFGHIJKLMNOPQRSTUVWXYZABC') AS encoded
FROM (SELECT entry_id, lang, unnest(prompts) AS item, generate_subscripts(prompts, 1) AS pos
      FROM topic_prompts)"""
