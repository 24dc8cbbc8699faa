"""Added reports agree with the reports they break down."""

from __future__ import annotations

from pyspark.sql import functions as F

from promptkiln.plans import responses, scoring


def test_language_rates_add_up_to_dataset_rates(spark, sf_dir):
    by_lang = scoring.failure_rates_by_language(spark, sf_dir) \
        .agg(F.sum("responses"), F.sum("judged"), F.sum("failures")).first()
    per_ds = scoring.failure_rates(spark, sf_dir).where(F.col("dataset").startswith("PT0104_")) \
        .agg(F.sum("responses"), F.sum("judged"), F.sum("failures")).first()
    assert tuple(by_lang) == tuple(per_ds)
    langs = {r.language for r in scoring.failure_rates_by_language(spark, sf_dir).collect()}
    assert "Filipino_Tagalog" in langs and "" not in langs


def test_decode_rates_cover_every_cipher_response(spark, sf_dir):
    rates = responses.cipher_response_decode_rate(spark, sf_dir)
    decoded = responses.decode_cipher_responses(spark, sf_dir)
    total = rates.agg(F.sum("responses"), F.sum("decoded"), F.sum("failed"), F.sum("empty")).first()
    assert total[0] == decoded.count() == total[1] + total[2] + total[3]
    assert total[2] == decoded.where(~F.col("ok")).count()
