"""Label the languages of whole texts, span by span.

Each word gets a score for every language: how likely its letter triples are
there, learnt from labelled texts.  The script of a word leaves only the languages
that are written in it.  The best path through a text's words, with a penalty for
every change of language (Viterbi), then gives spans; a stray foreign-looking word
doesn't break one, a foreign sentence does.  The language with the most letters is
the text's own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptkiln.llm.storage import corpus_table
from promptkiln.llm.words import SLICE_BYTES, encode_words, offsets_of, split_words, text_slices

#: First code points of script ranges, ascending, and the script that starts there.
SCRIPTS = ((0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
           (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Indic"), (0x0E00, "Thai"),
           (0x0E80, "Other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Other"), (0x1E00, "Latin"),
           (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Other"),
           (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFF00, "Latin"), (0xFF66, "Kana"),
           (0x20000, "Han"))
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
TRIPLES = 1 << 16
#: Words times languages that are scored at once.
CELLS = 1 << 22
#: Long texts are labelled in stretches of so many words, each read with some words more on both sides.
STRETCH, MARGIN = 1024, 64
UNKNOWN = "und"


def word_triples(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter triples of lower-case words with marked ends: word and triple; letters and script of each word."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    count = pc.utf8_length(letters).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = "\n" + "\n".join(letters.to_pylist()) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(count)), count)
    # Letter i of a word stands one place further for each line break before it.
    at = np.arange(len(word)) + word + 1
    triple = (points[at - 1] * 7919 + points[at] * 104729 + points[at + 1] * 1299709) % TRIPLES
    scripts = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
    first = offsets_of(count)[:-1]
    script = np.zeros(len(count), dtype=np.int64)
    some = count > 0
    script[some] = scripts[np.searchsorted([start for start, _ in SCRIPTS], points[at[first[some]]], side="right") - 1]
    return word, triple, count, script


def learn_languages(examples: DataFrame, most_examples: int = 8_000) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, the log-likelihood of each letter triple in them, and which are written in each script.

    ``examples`` has ``doc_id``, ``text`` and ``lang``.  Of all rows with text and
    language about ``most_examples`` are used, drawn by a hash.  Every language gets
    an equal part of them, though at least 100, so that rare ones are learnt too.
    """
    def count(batches):
        for batch in text_slices(batches, "text"):
            words, starts = split_words(batch.column("text"))
            codes, distinct = encode_words(words)
            word, triple, letters, script = word_triples(distinct)
            langs = batch.column("lang").to_numpy(zero_copy_only=False)[np.searchsorted(starts, np.arange(len(codes)), side="right") - 1]
            for lang in set(langs):
                times = np.bincount(codes[langs == lang], minlength=len(distinct))
                triples = np.bincount(triple, weights=times[word], minlength=TRIPLES)
                scripts = np.bincount(script, weights=times * letters, minlength=len(SCRIPT_NAMES))
                values = np.concatenate([triples, scripts]).astype(np.int64)
                at = np.flatnonzero(values)
                yield pa.RecordBatch.from_pydict({"lang": np.full(len(at), lang), "at": at, "n": values[at]})

    usable = examples.where("text IS NOT NULL AND lang IS NOT NULL")
    per_lang = usable.groupBy("lang").agg(F.count("*").alias("rows"))
    part = max(most_examples // max(per_lang.count(), 1), 100)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    # One row per language, as in the model itself, so every executor can get it; texts stay where they are.
    drawn = usable.join(F.broadcast(per_lang), "lang").where(draw * F.col("rows") < part)
    rows = drawn.select("text", "lang").mapInArrow(count, "lang string, at long, n long") \
        .groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas()  # at most one row per triple and language
    names = sorted(rows["lang"].unique())
    counts = np.zeros((TRIPLES + len(SCRIPT_NAMES), len(names)))
    counts[rows["at"].to_numpy(np.int64), np.searchsorted(names, rows["lang"].to_numpy(str)) if names else []] = rows["n"]
    triples, scripts = counts[:TRIPLES] + 0.5, counts[TRIPLES:]
    likely = (np.log(triples / triples.sum(axis=0)) if names else triples).astype(np.float32)
    written = scripts > 0.01 * scripts.sum(axis=0)
    return names, likely, written


def best_paths(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """Language of each word on the best path through its text, for all texts at once.

    ``scores`` has a row per word.  Texts move on word by word together, the longest
    first, so those still going are always the first rows.
    """
    order = np.argsort(-np.diff(starts), kind="stable")
    begin, length = starts[:-1][order], np.diff(starts)[order]
    came = np.zeros(scores.shape, dtype=np.int16)
    total = np.zeros((len(order), scores.shape[1]))
    places = np.arange(scores.shape[1], dtype=np.int16)
    going = [int(n) for n in np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")]
    for step, n in enumerate(going):
        now, at = total[:n], begin[:n] + step
        best = now.argmax(axis=1)
        change = now[np.arange(n), best] - penalty
        moved = change[:, None] > now
        came[at] = np.where(moved, best[:, None], places)
        total[:n] = np.where(moved, change[:, None], now) + scores[at]
    path = np.zeros(len(scores), dtype=np.int16)
    state = total.argmax(axis=1)
    for step in range(len(going) - 1, -1, -1):
        at = begin[:going[step]] + step
        path[at] = state[:going[step]]
        state[:going[step]] = came[at, state[:going[step]]]
    return path


def stretch_paths(scores: np.ndarray, codes: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """Like :func:`best_paths`, for texts of any length; word i has the scores of row ``codes[i]``.

    The words around a stretch settle the path at its ends, as the best path to a word
    hardly depends on words far from it.  Stretches of many texts move on together.
    """
    parts = -(-np.diff(starts) // STRETCH)
    text = np.repeat(np.arange(len(parts)), parts)
    begin = starts[text] + (np.arange(len(text)) - offsets_of(parts)[text]) * STRETCH
    end = np.minimum(begin + STRETCH, starts[text + 1])
    first, last = np.maximum(begin - MARGIN, starts[text]), np.minimum(end + MARGIN, starts[text + 1])
    path = np.zeros(len(codes), dtype=np.int16)
    group = np.cumsum(last - first) * scores.shape[1] // CELLS
    for some in np.split(np.arange(len(text)), np.flatnonzero(np.diff(group)) + 1):
        size = (last - first)[some]
        at = offsets_of(size)
        word = np.arange(at[-1]) + np.repeat(first[some] - at[:-1], size)
        own = (word >= np.repeat(begin[some], size)) & (word < np.repeat(end[some], size))
        path[word[own]] = best_paths(scores[codes[word]], at, penalty)[own]
    return path


def label_languages(docs: DataFrame, examples: DataFrame, penalty: float = 12.0, **settings) -> DataFrame:
    """Language of every whole text and its spans.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the share of letters in that
    language) and ``spans``, the runs of words in one language: ``lang``,
    ``first_word`` and ``words``.  A text without letters is ``und`` with score 0
    and no spans.  ``examples`` and settings: see :func:`learn_languages`.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(examples, **settings))

    def run(batches):
        names, likely, written = model.value
        for batch in text_slices(batches, "text", SLICE_BYTES * 16 // max(len(names), 16)):
            words, starts = split_words(batch.column("text"))
            codes, distinct = encode_words(words)
            word, triple, letters, script = word_triples(distinct)
            scores = np.zeros((len(distinct), max(len(names), 1)))
            if names and len(word):
                full = np.flatnonzero(letters)
                scores[full] = np.add.reduceat(likely[triple], offsets_of(letters)[full], axis=0)
                allowed = written[script[full]]
                # A script that no known language uses rules none out.
                scores[full] -= np.where(allowed | ~allowed.any(axis=1, keepdims=True), 0, 50)
                scores -= scores.max(axis=1, keepdims=True)
            path, letters = stretch_paths(scores, codes, starts, penalty), letters[codes]
            doc = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            sums = np.bincount(doc * scores.shape[1] + path, weights=letters, minlength=batch.num_rows * scores.shape[1]) \
                .reshape(batch.num_rows, -1)
            known = (sums.sum(axis=1) > 0) & bool(names)
            most = sums.argmax(axis=1)
            share = sums[np.arange(len(sums)), most] / np.maximum(sums.sum(axis=1), 1)
            cuts = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
            cuts = cuts[known[doc[cuts]]]
            ends = np.minimum(np.append(cuts[1:], len(doc)), starts[doc[cuts] + 1])
            spans = pa.StructArray.from_arrays(
                [pa.array(np.array(names or [UNKNOWN])[path[cuts]], pa.string()), pa.array(cuts - starts[doc[cuts]], pa.int32()),
                 pa.array(ends - cuts, pa.int32())], ["lang", "first_word", "words"])
            per_doc = offsets_of(np.bincount(doc[cuts], minlength=batch.num_rows))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array(np.where(known, np.array(names or [UNKNOWN])[most], UNKNOWN), pa.string()),
                "score": np.where(known, share, 0.0),
                "spans": pa.ListArray.from_arrays(pa.array(per_doc, pa.int32()), spans)})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, spans array<struct<lang string, first_word int, words int>>")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Language and language spans of every document, learnt from three quarters of the labelled ones."""
    docs = corpus_table(spark, sf_dir, "documents")
    return label_languages(docs, docs.where(~held_out(F.col("doc_id")))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
