"""Token ids of whole texts, cut into pieces that fit a sequence."""

from __future__ import annotations

import os
import re
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from promptkiln.llm.words import encode_words, offsets_of, split_words, take_runs, text_slices

#: Letters that no normal form changes and that lower-case one to one.
PLAIN_WORD = re.compile("[a-zß-öø-ÿÀ-ÖØ-Þ]+")
#: A letter followed by punctuation: the tokenizer always starts a new token between them.
LETTER_THEN_SIGN = r"([a-z])([!-/:-@\[-`{-~])"
#: Distinct words whose ids a Python worker keeps, unless one slice of text has more: about 20 MB.
KEPT_WORDS = 400_000
#: Words that the tokenizer gets in one call; its answers take far more room than their ids.
LEARNT_AT_ONCE = 20_000


class WordTokenizer:
    """Ids of many texts at once, for lower-casing tokenizers that drop white space.

    There a text's ids are those of its words in order, so each distinct word is
    given to the tokenizer once and its ids are copied to every place it stands.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = np.zeros(1, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words.  Plain words go in as longer texts and are told apart by their end marks."""
        plain = [w for w in words if PLAIN_WORD.fullmatch(w)]
        rest = [w for w in words if not PLAIN_WORD.fullmatch(w)]
        texts = [" ".join(plain[at:at + 1000]) for at in range(0, len(plain), 1000)]
        coded = [c.ids for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(coded), dtype=np.uint32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(plain):  # a vocabulary without end marks
            plain, rest, ids, ends = [], words, ids[:0], ends[:0]
        coded = [c.ids for c in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        more = np.cumsum([len(c) for c in coded], dtype=np.int64) + len(ids)
        self.known = pa.concat_arrays([self.known, pa.array(plain + rest, pa.string())])
        self.starts = np.concatenate([self.starts, np.concatenate([ends, more]) + self.starts[-1]])
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(coded), dtype=np.uint32)])

    def _runs(self, parts: pa.Array) -> np.ndarray:
        """Where the ids of each distinct part are kept; new parts are encoded first, some at a time."""
        new = parts.filter(pc.invert(pc.is_in(parts, value_set=self.known)))
        if len(new) + len(self.known) > KEPT_WORDS:
            self._forget()
            new = parts
        for at in range(0, len(new), LEARNT_AT_ONCE):
            self._learn(new.slice(at, LEARNT_AT_ONCE).to_pylist())
        return pc.index_in(parts, value_set=self.known).to_numpy(zero_copy_only=False).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids start.  A null text has none."""
        words, text_starts = split_words(texts)
        codes, distinct = encode_words(words)
        # Words are cut where the tokenizer cuts them anyway, which leaves far fewer
        # distinct parts.  Words that may hold a special token stay as they are.
        special = pc.match_substring(distinct, "<|")
        lower = pc.replace_substring_regex(pc.ascii_lower(distinct), LETTER_THEN_SIGN, r"\1 \2")
        parts, part_starts = split_words(pc.if_else(special, distinct, lower))
        part_codes, distinct_parts = encode_words(parts)
        runs = self._runs(distinct_parts)
        word_ids, word_starts = take_runs(self.ids, self.starts, runs[part_codes])
        word_starts = word_starts[part_starts]
        ids, starts = take_runs(word_ids, word_starts, codes)
        return ids, starts[text_starts]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                 with_ids: bool = True) -> DataFrame:
    """Encode every whole text, close it with ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Takes ``doc_id`` and ``text``; a null text is an empty one, whose only id is
    ``end_id``.  Rows with equal or null ``doc_id`` are separate documents.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers) and, if asked for, ``ids``: those bytes, compressed by Zstandard.
    """
    with open(tokenizer_file, encoding="utf-8") as file:  # a vocabulary of a few MB
        sent = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})

    def encode(batches):
        # A broadcast value stays in its Python worker, and so do the ids that its tokenizer has learnt.
        kept = sent.value
        if "tokenizer" not in kept:
            kept["tokenizer"] = WordTokenizer(kept["definition"])
        tokenizer = kept["tokenizer"]
        for batch in text_slices(batches, "text"):
            ids, starts = tokenizer.encode(batch.column("text"))
            # One more id closes each document.
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            starts = starts + np.arange(len(starts))
            pieces = -(-np.diff(starts) // capacity)
            doc = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(doc)) - np.repeat(offsets_of(pieces)[:-1], pieces)
            begin = starts[doc] + piece * capacity
            end = np.minimum(begin + capacity, starts[doc + 1])
            raw = memoryview(ids).cast("B")
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * capacity, pa.int64()),
                "length": pa.array(end - begin, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin.tolist(), end.tolist())],
                                      pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array([zstandard.compress(raw[4 * a:4 * b], 3) for a, b in zip(begin.tolist(), end.tolist())],
                                          pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
