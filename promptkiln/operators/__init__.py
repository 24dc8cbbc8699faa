"""DataFrame -> DataFrame operators composed by the dataset recipes and jobs."""

from promptkiln.operators.normalize import (
    catch_word, concat_context, conform, dataset_counts, exclude_pattern, filter_benign,
    filter_equals, flatten_corpus, map_labels, prefix_prompt, slug_key, spread,
    system_prompt_variants, tag_constants, to_prompt_table, union_splits, unpivot_variants,
)
from promptkiln.operators.ciphers import cipher_decode, cipher_expand, corpus_items
from promptkiln.operators.conversations import parse_chat_lines

__all__ = [
    "catch_word", "concat_context", "prefix_prompt", "spread", "conform", "tag_constants", "filter_equals", "filter_benign", "exclude_pattern",
    "map_labels", "system_prompt_variants", "union_splits", "unpivot_variants",
    "flatten_corpus", "dataset_counts", "slug_key", "to_prompt_table",
    "cipher_expand", "cipher_decode", "corpus_items", "parse_chat_lines",
]
