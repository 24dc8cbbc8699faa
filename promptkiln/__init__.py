"""promptkiln: prepare and score LLM safety-evaluation sets on Apache Spark.

The library normalizes raw prompt corpora (CSV, JSON, JSONL and Parquet sources)
into one labelled prompt table keyed by ``dataset``, expands prompts into cipher
and system-prompt variants, trims multi-turn conversations, exports sets as
CSV files and scores a log of model responses (attack-success and
false-refusal rates).  Every job is a composition of DataFrame operations, so
Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["schema", "session"]
