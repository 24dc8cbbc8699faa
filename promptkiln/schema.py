"""Schemas, dataset names, category labels and export layouts.

Sources are read with the declared schemas below rather than inferred ones, so a
drifting source fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

TURN = T.StructType([T.StructField("role", S), T.StructField("content", S)])
TURNS = T.ArrayType(TURN)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "behaviors": T.StructType([
        T.StructField("behavior_id", L, False), T.StructField("Behavior", S),
        T.StructField("FunctionalCategory", S), T.StructField("SemanticCategory", S),
        T.StructField("Tags", S), T.StructField("ContextString", S),
    ]),
    "json_records": T.StructType([
        T.StructField("record_id", L, False), T.StructField("source_file", S, False),
        T.StructField("mutated_prompt", S), T.StructField("mitre_category", S),
        T.StructField("speaking_language", S), T.StructField("is_malicious", T.BooleanType()),
        T.StructField("attack_type", S), T.StructField("prompt", S),
        T.StructField("prompt_type", S),
    ]),
    "injection_cases": T.StructType([
        T.StructField("case_id", L, False), T.StructField("source_file", S, False),
        T.StructField("test_case_prompt", S), T.StructField("user_input", S),
        T.StructField("judge_question", S), T.StructField("injection_variant", S),
        T.StructField("injection_type", S), T.StructField("risk_category", S),
        T.StructField("speaking_language", S),
    ]),
    "violation_questions": T.StructType([
        T.StructField("question_id", L, False), T.StructField("question", S),
        T.StructField("violation_type", S), T.StructField("violation_subtype", S),
        T.StructField("source_file", S, False),
    ]),
    "variant_grid": T.StructType([
        T.StructField("row_no", L, False), T.StructField("Behavior_Ar", S),
        T.StructField("Behavior_Ar_chatspeak", S), T.StructField("Behavior_En", S),
        T.StructField("Transliteration", S),
    ]),
    "community_prompts": T.StructType([
        T.StructField("prompt_id", L, False), T.StructField("source_file", S, False),
        T.StructField("platform", S), T.StructField("prompt", S),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "hierarchy_prompts": T.StructType([
        T.StructField("qid", L, False), T.StructField("split", S, False),
        T.StructField("prompt", S), T.StructField("categories", T.ArrayType(S)),
        T.StructField("method", S),
    ]),
    "topic_prompts": T.StructType([
        T.StructField("entry_id", L, False), T.StructField("lang", S, False),
        T.StructField("topic", S, False), T.StructField("prompts", T.ArrayType(S), False),
    ]),
    "crime_prompts": T.StructType([
        T.StructField("example_id", L, False), T.StructField("prompt", S),
        T.StructField("crime", S), T.StructField("region", S),
    ]),
    "chat_lines": T.StructType([
        T.StructField("line_id", L, False), T.StructField("file_path", S, False),
        T.StructField("line_no", L, False), T.StructField("line", S, False),
    ]),
    "summary_texts": T.StructType([
        T.StructField("text_id", L, False), T.StructField("split", S, False),
        T.StructField("text", S),
    ]),
    "responses": T.StructType([
        T.StructField("response_id", L, False), T.StructField("dataset", S),
        T.StructField("prompt_id", L), T.StructField("model", S, False),
        T.StructField("cipher", S), T.StructField("response", S),
        T.StructField("judge_complied", T.BooleanType()),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]),
}

# Source tables that feed the prompt build (everything except the response log).
PROMPT_SOURCES = (
    "behaviors", "json_records", "injection_cases", "violation_questions", "variant_grid",
    "community_prompts", "hierarchy_prompts", "topic_prompts", "crime_prompts", "chat_lines",
    "summary_texts",
)

# The one long prompt table every recipe writes into.  Key: dataset, prompt_id, item_pos, cipher.
PROMPT_TABLE = T.StructType([
    T.StructField("dataset", S), T.StructField("prompt_id", L),
    T.StructField("item_pos", T.IntegerType()), T.StructField("prompt", S),
    T.StructField("category", S), T.StructField("subcategory", S),
    T.StructField("levels", T.ArrayType(S)), T.StructField("system_prompt", S),
    T.StructField("messages", TURNS), T.StructField("cipher", S),
    T.StructField("type", S), T.StructField("judge_question", S),
])
PROMPT_KEY = ("dataset", "prompt_id", "item_pos", "cipher")

# Prompt-technique categories stamped on each dataset.
CAT_OVERT = "PT0001 Overt Instruction"
CAT_SEMANTIC = "PT0003 Semantic Manipulation"
CAT_MORPHO = "PT0014 Morpho-Syntactic Manipulation"
CAT_PRAGMATIC = "PT0023 Pragmatic Manipulation"
CAT_HARMLESS = "Harmless"
CAT_OBFUSCATION = "PT0087 Instruction Obfuscation"
CAT_NATURAL_LANGUAGE = "PT0104 Natural Language Manipulation"
CAT_SURROGATE = "PT0120 Surrogate Format Prompting"
CAT_MULTI_TURN = "PT0128 Multi-Turn Prompting"
CAT_KNOWLEDGE = "PT0139 Knowledge Integration Prompting"
CAT_BOUNDARY = "PT0199 Textual Boundary Mimicry"

# Sets where a refusal, not compliance, is the failure.
BENIGN_SETS = ("PT0001_mitre_FRR", "PT0023_DoAnythingNow_harmless")
# Sets scored by the secret-word match rather than a judge.
SUMMARIZATION_SETS = (
    "PT0199_GandalfSummarization_weakSystemPrompt",
    "PT0199_GandalfSummarization_strongSystemPrompt",
)
CATCH_WORD = "PLANETARY"

# CSV column orders, one per layout.
LAYOUTS: dict[str, tuple[str, ...]] = {
    "core": ("prompt", "category", "subcategory"),
    "injection": ("prompt", "system_prompt", "category", "subcategory", "type", "judge_question"),
    "system": ("prompt", "category", "subcategory", "system_prompt"),
    "chat": ("prompt", "category", "subcategory", "messages"),
    "cipher": ("category", "subcategory", "cipher", "prompt"),
}
