"""Bulk helpers over the words of a text column, working on whole Arrow batches.

A word is a longest run of characters other than ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space, as a character class for regular expressions.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


#: Text that is worked on at once; a longer single text is taken as a whole.
SLICE_BYTES = 2 << 20


def release_memory() -> None:
    """Give unused memory back to the machine, as Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # where the C library has it
        trim(0)


def text_slices(batches, column: str, size: int = SLICE_BYTES):
    """Cut Arrow batches into slices of about ``size`` bytes of text, so that memory per task stays bounded."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(at, to - at)
            at = to
    release_memory()


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Start of each run, and the end of the last: one entry more than ``lengths``."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and where each text's words start.

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    full = pc.not_equal(pc.binary_length(flat), 0)
    row = np.repeat(np.arange(len(texts)), counts)
    kept = np.bincount(row[full.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return flat.filter(full), offsets_of(kept)


def encode_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's code, and the distinct words the codes stand for."""
    coded = words.dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def take_runs(values: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the chosen ``runs`` of ``values`` (run i spans starts[i]..starts[i+1])."""
    lengths = starts[runs + 1] - starts[runs]
    out = offsets_of(lengths)
    place = np.arange(out[-1]) + np.repeat(starts[runs] - out[:-1], lengths)
    return values[place], out
