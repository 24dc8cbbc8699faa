"""Near-duplicate documents by SimHash, linked through the anchors of a covering code.

Fingerprints at most three bits apart differ by at most one bit in one of their
32-bit halves.  The anchors of a half are the words of a covering code: the
perfect (31, 26) Hamming code with one free bit more, so every half lies within
distance 1 (the covering radius) of an anchor, its *home*.  Of two halves one bit
apart, the second therefore lies within 2 (radius plus threshold) of the first
one's home.  So each fingerprint is copied to every anchor within 2 of its halves,
at most 34 in all, and fingerprints are compared per anchor only.

Copies share a fingerprint and are compared once.  A task reports the links of an
anchor as stars around one member of each connected group, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptkiln.llm.components import connected_components
from promptkiln.llm.storage import corpus_table, stored
from promptkiln.llm.words import split_words, text_slices

SEED = 42
#: Links of at most this many differing bits can be found; the code and the halves are made for it.
MOST_BITS_APART = 3


def text_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """64-bit SimHash of each text, 0 for a text without words.

    Texts are lower-cased in A-Z and split at ASCII white space.  Each run of
    ``shingle_words`` words, joined by spaces and with repeats, is hashed by XXH64; a
    bit is set if it is set in more than half of the hashes.  A text with fewer
    words is one shingle.
    """
    words, starts = split_words(pc.ascii_lower(texts))
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = " ".join(words.to_pylist()).encode()
    ends = np.cumsum(lengths + 1) - 1
    begins = ends - lengths
    counts = np.diff(starts)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)]).astype(np.int64)
    text = np.repeat(np.arange(len(counts)), shingles)
    at = np.arange(first[-1]) - first[text] + starts[text]
    last = np.minimum(at + shingle_words, starts[text + 1]) - 1
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(joined[a:b], SEED) for a, b in zip(begins[at].tolist(), ends[last].tolist())),
                         dtype=np.uint64, count=len(at))
    out = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), first[full])
            out[full] |= (2 * ones > shingles[full]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, key: str, shingle_words: int) -> DataFrame:
    """``key`` and ``fingerprint`` (as a signed long) of every whole ``text``."""
    def run(batches):
        for batch in text_slices(batches, "text"):
            found = text_fingerprints(batch.column("text"), shingle_words)
            yield pa.RecordBatch.from_pydict({key: batch.column(key), "fingerprint": found.view(np.int64)})

    schema = T.StructType([docs.schema[key], T.StructField("fingerprint", T.LongType())])
    return docs.select(key, "text").mapInArrow(run, schema)


def anchor_flips() -> list[list[int]]:
    """For each syndrome of the Hamming code, the bits to flip in a half to reach its anchors within 2.

    Bit j counts as position j + 1.  The syndrome is the exclusive or of the set
    positions; it names the bit to flip to reach the home anchor, which comes first.
    """
    free = 1 << 31
    lists = [[0, free]]
    for syndrome in range(1, 32):
        home = 1 << (syndrome - 1)
        pairs = [1 << (i - 1) | 1 << ((i ^ syndrome) - 1) for i in range(1, 32) if i < i ^ syndrome]
        lists.append([home, home | free, *pairs])
    return lists


def anchors(fingerprint: Column) -> Column:
    """Array of ``anchor`` (numbered apart for each half) and whether it is the fingerprint's home there."""
    flips = F.array(*[F.array(*[F.lit(m).cast("long") for m in row]) for row in anchor_flips()])

    def of_half(number: int) -> Column:
        half = F.shiftrightunsigned(fingerprint, 32 * number).bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
        parities = [F.bit_count(half.bitwiseAND(F.lit(sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1)).cast("long"))) % 2
                    for k in range(5)]
        syndrome = sum((bit * (1 << k) for k, bit in enumerate(parities)), F.lit(0)).cast("int")
        return F.transform(F.get(flips, syndrome), lambda m, i: F.struct(
            (half.bitwiseXOR(m) + F.lit(number << 32)).alias("anchor"), (i == 0).alias("home")))

    return F.concat(of_half(0), of_half(1))


def group_links(members: np.ndarray, most_apart: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that hold together the members of each connected group, as stars.

    Each visited member is compared with those not reached yet, so a dense group
    costs few comparisons.
    """
    roots, reached = [], []
    left = members
    while len(left) > 1:
        root, left = left[0], left[1:]
        waiting = [root]
        while waiting and len(left):
            # Of signed numbers, the bits of the absolute value would be counted.
            near = np.bitwise_count((left ^ waiting.pop()).view(np.uint64)) <= most_apart
            if near.any():
                found, left = left[near], left[~near]
                roots.append(np.full(len(found), root))
                reached.append(found)
                waiting.extend(found)
    return roots, reached


def fingerprint_links(distinct: DataFrame, most_apart: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``fingerprint`` values as all links within reach do."""
    if not 0 <= most_apart <= MOST_BITS_APART:
        raise ValueError(f"fingerprints can be linked at up to {MOST_BITS_APART} differing bits, not {most_apart}")

    def compare(batches):
        kept_anchor, kept = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def links(anchor, fingerprint):
            begins = np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1))
            ends = np.append(begins[1:], len(anchor))
            roots, reached = [], []
            for i in np.flatnonzero(ends - begins > 1):
                some = group_links(fingerprint[begins[i]:ends[i]], most_apart)
                roots += some[0]
                reached += some[1]
            if roots:
                yield pa.RecordBatch.from_pydict({"a": np.concatenate(roots), "b": np.concatenate(reached)})

        waiting = []
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            waiting.append((anchor, batch.column("fingerprint").to_numpy()))
            if anchor[-1] == waiting[0][0][0]:
                continue  # still the same anchor
            anchor = np.concatenate([w[0] for w in waiting])
            fingerprint = np.concatenate([w[1] for w in waiting])
            open_at = np.searchsorted(anchor, anchor[-1])
            yield from links(anchor[:open_at], fingerprint[:open_at])
            waiting = [(anchor[open_at:], fingerprint[open_at:])]
        if waiting:
            yield from links(np.concatenate([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting]))

    copied = distinct.select("fingerprint", F.inline(anchors(F.col("fingerprint"))))
    # An anchor that is nobody's home can't be needed for a link.
    homes = copied.where("home").select("anchor").distinct()
    return copied.select("anchor", "fingerprint").join(homes, "anchor", "left_semi") \
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def near_groups(printed: DataFrame, key: str, most_apart: int) -> DataFrame:
    """``fingerprint`` and ``component_id``, the smallest ``key`` of the documents it is linked with.

    Links reach through other documents.  ``printed`` has ``key`` and
    ``fingerprint`` and is read more than once.
    """
    distinct = printed.groupBy("fingerprint").agg(F.min(key).alias("smallest")).checkpoint()
    linked = connected_components(fingerprint_links(distinct, most_apart))
    groups = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")).checkpoint()
    smallest = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return groups.join(smallest, "component").select("fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, most_apart: int = 3) -> DataFrame:
    """``docs`` with the first row, by ``doc_id`` (null last), of each group of near copies; columns as given.

    Texts without words form one group.
    """
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                              F.monotonically_increasing_id().alias("row")), "near-copies")
    printed = fingerprints(rows.select(
        F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row").alias("key"), "doc.text"),
        "key", shingle_words).checkpoint()
    kept = near_groups(printed, "key", most_apart).select("component_id.row").distinct()
    return rows.join(kept, "row", "left_semi").select("doc.*")


def near_copies(spark, sf_dir: str) -> DataFrame:
    """Fingerprint of three-word shingles and group of near copies of every document."""
    printed = fingerprints(corpus_table(spark, sf_dir, "documents"), "doc_id", 3).checkpoint()
    return printed.join(near_groups(printed, "doc_id", 3), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
