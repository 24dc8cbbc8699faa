"""Remove passages that already stand in an earlier document, found through difference-cover anchors.

A *window* is 13 consecutive words.  Hashing and exchanging every window of a
corpus would be costly, and nearly all of them occur once.  So documents first hash
runs of 7 words at positions whose remainder by 7 is 1, 2 or 4 only.  These
remainders are a difference cover: wherever two equal windows stand, some run
inside both starts at such a position in each, at the same distance from the
window's start.  Equal windows thus always share an *anchor*.

Documents travel as *pages*, a few megabytes of text packed into one row:

1. each page sends its distinct anchors to buckets by hash, and buckets tell which
   anchors other pages hold too;
2. each page extends those anchors to the windows around them and sends these
   with their first document; buckets tell where an earlier document is elsewhere;
3. each page drops the words under windows that start in an earlier document.

A page sends each hash once, so a passage in very many documents makes no hot row.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptkiln.llm.storage import corpus_table, parallelism, stored
from promptkiln.llm.words import encode_words, split_words, text_slices

WINDOW = 13
PERIOD, COVER = 7, (1, 2, 4)
#: The last start of an anchor in a window is PERIOD - 1, so an anchor of this length still ends inside it.
ANCHOR = WINDOW - PERIOD + 1
#: Order of a document without an id: after all others.
LAST = np.iinfo(np.int64).max


def pages_of(docs: DataFrame) -> DataFrame:
    """Pack documents into compressed pages and store them: ``page``, ``body``."""
    def pack(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, "text"):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            yield pa.RecordBatch.from_pydict({"page": pa.array([number], pa.int64()),
                                              "body": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
            number += 1

    return stored(docs.select("doc_id", "text").mapInArrow(pack, "page long, body binary"), "pages")


class Page:
    """The words of a page's documents, and hashes of runs of them."""

    def __init__(self, body: bytes):
        self.docs = pa.ipc.open_stream(body).read_next_batch()
        self.words, self.starts = split_words(self.docs.column("text"))
        codes, distinct = encode_words(self.words)
        hashed = xxhash.xxh64_intdigest
        self.hashes = np.fromiter((hashed(w) for w in distinct.to_pylist()), np.uint64, len(distinct))[codes]
        self.doc = np.repeat(np.arange(self.docs.num_rows), np.diff(self.starts))
        self.order = pc.fill_null(self.docs.column("doc_id"), LAST).to_numpy(zero_copy_only=False)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a run of ``length`` words of one document starts, and the hashes of those runs."""
        count = max(len(self.hashes) - length + 1, 0)
        total = np.zeros(count, dtype=np.uint64)
        for i in range(length):
            # Odd multipliers, one for each place in a run.
            total += self.hashes[i:i + count] * np.uint64(xxhash.xxh64_intdigest(bytes([i, length])) | 1)
        total ^= total >> np.uint64(29)
        total *= np.uint64(0xBF58476D1CE4E5B9)
        total ^= total >> np.uint64(32)
        at = np.flatnonzero(self.doc[:count] == self.doc[length - 1:length - 1 + count])
        return at, total[at]

    def anchors(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Where anchors start, and their hashes cut to ``bits`` for the bucket and 32 more.

        Two anchors that fall together only lead to a few needless windows.
        """
        at, hashes = self.runs(ANCHOR)
        chosen = np.isin((at - self.starts[self.doc[at]]) % PERIOD, COVER)
        return at[chosen], hashes[chosen] >> np.uint64(32 - bits)


def dealt(page: int, bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with the values that belong there; ``bucket`` ascends."""
    bucket = bucket.astype(np.int64)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    offsets = pa.array(np.append(cuts, len(bucket)), pa.int32())
    lists = {name: pa.ListArray.from_arrays(offsets, pa.array(values)) for name, values in columns.items()}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[cuts], pa.int32()),
                                       "page": pa.array(np.full(len(cuts), page), pa.int64()), **lists})


def gathered(table: pa.Table, *names: str) -> tuple[np.ndarray, ...]:
    """Row of each value of a bucket's lists, and the values of the named lists end to end."""
    lengths = pc.list_value_length(table["hashes"]).to_numpy()
    return (np.repeat(np.arange(table.num_rows), lengths),
            *[pc.list_flatten(table[n]).to_numpy() for n in names])


def returned(table: pa.Table, row: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """The chosen hashes, as one row for each page they go back to."""
    order = np.argsort(row, kind="stable")
    row, hashes = row[order], hashes[order]
    cuts = np.flatnonzero(np.diff(row, prepend=-1))
    return pa.table({"page": table["page"].take(pa.array(row[cuts])),
                     "found": pa.ListArray.from_arrays(pa.array(np.append(cuts, len(row)), pa.int32()), pa.array(hashes))})


def held_by_several(table: pa.Table) -> pa.Table:
    """Anchors of a bucket that more than one page holds."""
    row, hashes = gathered(table, "hashes")
    _, back, count = np.unique(hashes, return_inverse=True, return_counts=True)
    many = count[back] > 1
    bucket = table["bucket"][0].as_py() << 32
    return returned(table, row[many], hashes[many].view(np.uint32).astype(np.int64) | bucket)


def earlier_elsewhere(table: pa.Table) -> pa.Table:
    """Windows of a bucket for which another page has an earlier document than the page's own first."""
    row, hashes, first = gathered(table, "hashes", "first")
    _, back = np.unique(hashes, return_inverse=True)
    least = np.full(int(back.max(initial=-1)) + 1, LAST)
    np.minimum.at(least, back, first)
    later = least[back] < first
    return returned(table, row[later], hashes[later])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each word under a window whose words also start in a document with a smaller ``doc_id``.

    Words are separated by ASCII white space and compared unchanged.  Windows are
    judged on the texts as given, not on what is left of them.  Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by single
    spaces.  Null texts have no words; a null ``doc_id`` comes after all others, and
    rows with equal ``doc_id`` don't repeat each other.
    """
    pages = pages_of(docs)
    size = pages.count()
    # A bucket holds about as many hashes as two pages; few pages still use every task.
    bits = max(1, math.ceil(math.log2(max(2 * parallelism(docs.sparkSession), size / 2))))

    def anchors(batches):
        for batch in batches:
            for page, body in zip(*[c.to_pylist() for c in batch.columns]):
                hashes = np.unique(Page(body).anchors(bits)[1])
                if len(hashes):
                    yield dealt(page, hashes >> np.uint64(32), hashes=hashes.astype(np.uint32).view(np.int32))

    def windows(batches):
        for batch in batches:
            for number, body, found in zip(*[c.to_pylist() for c in batch.columns]):
                page = Page(body)
                at, hashes = page.anchors(bits)
                at = at[np.isin(hashes.view(np.int64), np.array(found, np.int64))]
                near = np.zeros(len(page.hashes) + 1, dtype=np.int32)
                np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
                np.add.at(near, at + 1, -1)
                start, hashes = page.runs(WINDOW)
                near = np.cumsum(near)[start] > 0
                hashes, first = hashes[near], page.order[page.doc[start[near]]]
                order = np.lexsort((first, hashes))
                hashes, first = hashes[order], first[order]
                new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
                if len(new):
                    yield dealt(number, hashes[new] >> np.uint64(64 - bits), hashes=hashes[new].view(np.int64), first=first[new])

    def cut(batches):
        for batch in batches:
            for _, body, found in zip(*[c.to_pylist() for c in batch.columns]):
                page = Page(body)
                start, hashes = page.runs(WINDOW)
                own = page.order[page.doc[start]]
                order = np.lexsort((own, hashes))
                new = np.append(True, hashes[order][1:] != hashes[order][:-1])[:len(order)]
                first = np.empty_like(own)
                first[order] = own[order][new][np.cumsum(new) - 1]
                repeats = (first < own) | np.isin(hashes.view(np.int64), np.array(found or [], np.int64))
                cover = np.zeros(len(page.hashes) + 1, dtype=np.int32)
                cover[start[repeats]] += 1
                cover[start[repeats] + WINDOW] -= 1
                # A window that is no repeat may lie between; each start adds one until its end.
                kept = np.cumsum(cover)[:-1] == 0
                words = page.words.filter(pa.array(kept))
                left = np.concatenate([[0], np.cumsum(kept)])[page.starts]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": page.docs.column("doc_id"), "n_words": np.diff(page.starts),
                    "n_removed": np.diff(page.starts) - np.diff(left),
                    "kept_text": pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words), " ")})

    def back_to_pages(found: DataFrame) -> DataFrame:
        return found.groupBy("page").agg(F.flatten(F.collect_list("found")).alias("found"))

    shared = pages.mapInArrow(anchors, "bucket int, page long, hashes array<int>") \
        .groupBy("bucket").applyInArrow(held_by_several, "page long, found array<long>")
    earlier = pages.join(back_to_pages(shared), "page").select("page", "body", "found") \
        .mapInArrow(windows, "bucket int, page long, hashes array<long>, first array<long>") \
        .groupBy("bucket").applyInArrow(earlier_elsewhere, "page long, found array<long>")
    return pages.join(back_to_pages(earlier), "page", "left").select("page", "body", "found") \
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document, and a digest of the rest."""
    return remove_repeats(corpus_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
