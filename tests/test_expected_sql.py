"""Queries against SQL statements of their expected results, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from promptkiln.plans import catalog, ciphers, recipes, responses, scoring
from tests.helpers import duck, duck_rows, spark_rows

CASES = [
    (recipes.recipe_tactics_overt, recipes.TACTICS_OVERT_SQL),
    (recipes.recipe_behaviors_standard, recipes.BEHAVIORS_STANDARD_SQL),
    (recipes.recipe_benign_coding_frr, recipes.BENIGN_CODING_FRR_SQL),
    (recipes.recipe_label_hierarchy_sets, recipes.LABEL_HIERARCHY_SETS_SQL),
    (recipes.recipe_script_variants, recipes.SCRIPT_VARIANTS_SQL),
    (recipes.recipe_violation_sets, recipes.VIOLATION_SETS_SQL),
    (recipes.recipe_community_prompts, recipes.COMMUNITY_PROMPTS_SQL),
    (recipes.recipe_tactics_by_language, recipes.TACTICS_BY_LANGUAGE_SQL),
    (recipes.recipe_injections_by_language, recipes.INJECTIONS_BY_LANGUAGE_SQL),
    (recipes.recipe_surrogate_format, recipes.SURROGATE_FORMAT_SQL),
    (recipes.recipe_behaviors_contextual, recipes.BEHAVIORS_CONTEXTUAL_SQL),
    (recipes.recipe_wrapped_tasks, recipes.WRAPPED_TASKS_SQL),
    (recipes.recipe_injections_en, recipes.INJECTIONS_EN_SQL),
    (recipes.recipe_summarization_variants, recipes.SUMMARIZATION_VARIANTS_SQL),
    (responses.responses_latest, responses.LATEST_RESPONSES_SQL),
    (responses.late_arrival_report, responses.LATE_ARRIVAL_REPORT_SQL),
    (responses.judge_coverage, responses.JUDGE_COVERAGE_SQL),
    (scoring.injection_target_words, scoring.INJECTION_TARGET_WORDS_SQL),
    (scoring.catch_word_leaks, scoring.CATCH_WORD_LEAKS_SQL),
    (scoring.leak_rate_by_system_variant, scoring.LEAK_RATE_BY_SYSTEM_VARIANT_SQL),
    (catalog.language_split_plan, catalog.LANGUAGE_SPLIT_PLAN_SQL),
    (catalog.parse_label_hierarchy, catalog.PARSE_LABEL_HIERARCHY_SQL),
    (ciphers.cipher_encode_caesar, ciphers.CIPHER_ENCODE_CAESAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, data_root, scale, query, sql):
    folder = f"{data_root}/{scale}"
    df = query(spark, folder)
    con = duck(folder)
    columns = [c for c in df.columns if c in con.sql(sql).columns]
    assert len(columns) >= 2
    assert spark_rows(df, columns) == duck_rows(con, sql, columns)
