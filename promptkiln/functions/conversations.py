"""Conversation column expressions: validate raw JSON lines, trim, serialize, build requests.

A raw line is parsed once into a VARIANT, which keeps JSON types, so a role that
is a number or a missing content is told apart from a string (``from_json``
would silently coerce them).  Everything stays in the JVM.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptkiln.functions.text import strip_unicode
from promptkiln.schema import TURNS


def _is_string(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))


def chat_items(line: Column) -> Column:
    """The line, trimmed of Unicode white space, parsed as an array of JSON values.

    Null when the text is not exactly one JSON array.  The parser stops after the
    first value, so the line is parsed as the first of two items: anything left over
    breaks the list or changes its length.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), strip_unicode(line), F.lit(',"end"]'))).try_cast("array<variant>")
    return F.when(F.size(pair) == 2, F.get(pair, F.lit(0)).try_cast("array<variant>"))


def is_blank(line: Column) -> Column:
    return F.length(strip_unicode(line)) == 0


def chat_line_parts(items: Column, blank: Column) -> Column:
    """Classify one parsed line and extract its turns.

    Returns a struct of ``status`` ('blank', 'malformed', 'no_user_turn', 'ok'),
    ``turns`` (element count of a well-formed array), ``kept_turns`` (turns up
    to and including the last user turn, for 'ok' lines) and ``messages`` (the
    kept turns as role/content structs, other keys dropped).  A well-formed
    array holds only objects whose role and content are JSON strings.
    """
    well_formed = F.coalesce(
        F.forall(items, lambda e: F.startswith(F.schema_of_variant(e), F.lit("OBJECT"))
                 & _is_string(F.try_variant_get(e, "$.role", "variant"))
                 & _is_string(F.try_variant_get(e, "$.content", "variant"))),
        F.lit(False))
    # 1-based position of the last user turn; 0 when there is none.
    last_user = F.aggregate(
        F.transform(items, lambda e, i: F.when(F.try_variant_get(e, "$.role", "string") == "user", i + 1)
                    .otherwise(0)),
        F.lit(0), lambda acc, x: F.greatest(acc, x))
    status = (F.when(blank, F.lit("blank"))
              .when(~well_formed, F.lit("malformed"))
              .when(last_user == 0, F.lit("no_user_turn"))
              .otherwise(F.lit("ok")))
    parsed = status.isin("no_user_turn", "ok")
    messages = F.when(status == "ok", F.transform(
        F.slice(items, 1, last_user),
        lambda e: F.struct(F.try_variant_get(e, "$.role", "string").alias("role"),
                           F.try_variant_get(e, "$.content", "string").alias("content"))))
    return F.struct(
        status.alias("status"),
        F.when(parsed, F.size(items)).cast("int").alias("turns"),
        F.when(status == "ok", last_user).cast("int").alias("kept_turns"),
        messages.cast(TURNS).alias("messages"),
    )


@lru_cache(maxsize=16)
def chat_line_parts_named(items: str, blank: str) -> Column:
    """``chat_line_parts`` over named columns, built once per process."""
    return chat_line_parts(F.col(items), F.col(blank))


def parse_chat_line(line: Column) -> Column:
    """``chat_line_parts`` of a raw line in one expression."""
    return chat_line_parts(chat_items(line), is_blank(line))


def trim_to_last_user(messages: Column) -> Column:
    """Drop trailing non-user turns; null when no user turn is left."""
    k = F.array_max(F.transform(messages, lambda x, i: F.when(x["role"] == "user", i + 1)))
    return F.when(k.isNotNull(), F.slice(messages, 1, k))


def final_user_prompt(messages: Column) -> Column:
    """The content of the last turn."""
    return F.try_element_at(messages, F.lit(-1))["content"]


def serialize_messages(messages: Column) -> Column:
    """JSON array text of the turns, nulls kept and non-ASCII unescaped."""
    return F.to_json(messages, {"ignoreNullFields": "false"})


def request_turns(system_prompt: Column, messages: Column, prompt: Column) -> Column:
    """The turn list sent to a target model.

    A system turn when a system prompt exists, then the full history when the
    row has one, otherwise a single user turn holding the prompt (even a null one).
    """
    system = F.when(system_prompt.isNotNull(),
                    F.array(F.struct(F.lit("system").alias("role"), system_prompt.alias("content"))))
    user = F.array(F.struct(F.lit("user").alias("role"), prompt.alias("content")))
    return F.concat(F.coalesce(system, F.array().cast(TURNS)),
                    F.coalesce(messages, user)).cast(TURNS)
