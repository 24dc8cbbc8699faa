"""Sources: declared-schema readers for the prompt corpora and the response log."""

from promptkiln.sources.tables import SourceTables, read_table

__all__ = [
    "SourceTables", "read_table",
    
]
