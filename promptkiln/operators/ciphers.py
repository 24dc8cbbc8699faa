"""Cipher expansion of a prompt corpus and scheme-wise decoding of responses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptkiln.functions.ciphers import ALL_SCHEMES, IDENTITY_SCHEMES, SCHEMES_BY_LANG, by_scheme_named
from promptkiln.operators.normalize import flatten_corpus


def corpus_items(topic_prompts: DataFrame) -> DataFrame:
    """Flatten the language -> topic -> prompts corpus: one row per list element.

    Output columns: entry_id, lang, topic, item_pos (1-based), item.  The items
    are spread over the cluster first, since every item is then encoded character by
    character.  That holds for wide scans too: a file may hold the whole corpus in one
    line, which one task reads while those of the file's other splits find nothing.
    """
    items = flatten_corpus(topic_prompts.select("entry_id", "lang", "topic", "prompts"))
    width = max(items.rdd.getNumPartitions(), items.sparkSession.sparkContext.defaultParallelism)
    return items.repartition(width, "entry_id", "item_pos")


def cipher_expand(items: DataFrame, text: str = "item",
                  schemes_by_lang: Mapping[str, Sequence[str]] = SCHEMES_BY_LANG,
                  lang: str = "lang", out: str = "prompt") -> DataFrame:
    """One row per item and scheme of its language, with the encoded text.

    The scheme list is a literal map from language to schemes, exploded per row;
    items of other languages give no rows.  The encoding is one CASE over the
    scheme column, so only the chosen codec runs per row.
    """
    table = F.create_map(*[x for k, v in schemes_by_lang.items()
                           for x in (F.lit(k), F.array(*[F.lit(s) for s in v]))])
    schemes = tuple(sorted({s for v in schemes_by_lang.values() for s in v}))
    expanded = items.withColumn("cipher", F.explode(F.try_element_at(table, F.col(lang))))
    return expanded.withColumn(out, by_scheme_named(text, "cipher", schemes, "encode"))


def cipher_decode(df: DataFrame, text: str = "response", cipher: str = "cipher",
                  out: str = "decoded", ok: str = "ok") -> DataFrame:
    """Decode each row by the scheme named in its ``cipher`` column.

    Identity schemes pass through, an unknown scheme gives null.  ``ok`` is false
    when a non-null text failed to decode, true when it decoded, null for a null
    text, so bad rows are kept and flagged instead of failing the job.
    """
    schemes = (*IDENTITY_SCHEMES, *ALL_SCHEMES)
    decoded = by_scheme_named(text, cipher, schemes, "decode")
    return (df.withColumn(out, decoded)
            .withColumn(ok, F.when(F.col(out).isNotNull(), F.lit(True))
                        .when(F.col(text).isNotNull(), F.lit(False))))
