from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from promptkiln.llm.packing import best_fit_plan, pack_documents
from tests.llm.helpers import DOC_SCHEMA, odd_documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def one_by_one(lengths, capacity):
    """Best fit, longest first, one piece at a time: how many sequences it takes."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
            gaps.append(min(fitting) - length)
        else:
            gaps.append(capacity - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(12))
def test_plan_equals_best_fit_one_by_one_and_never_overlaps(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(5, 60))
    lengths = rng.integers(1, capacity + 1, size=int(rng.integers(1, 200)))
    counts = {int(k): int(v) for k, v in zip(*np.unique(lengths, return_counts=True))}
    plan = best_fit_plan(counts, capacity)
    filled = defaultdict(list)
    for length, count in counts.items():
        rows = plan[plan.length == length].to_dict("records")
        for rank in range(count):
            r = max((x for x in rows if x["first"] <= rank), key=lambda x: x["first"])
            nth = rank - r["first"]
            filled[r["sequence"] + nth // r["each"]].append((r["offset"] + nth % r["each"] * length, length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(filled) == one_by_one(lengths.tolist(), capacity)


def test_pieces_hold_the_tokenizers_ids(spark, vocabulary):
    docs = odd_documents(spark)
    rows = pack_documents(docs, vocabulary, capacity=64).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    wanted = sorted((r["doc_id"] is None, r["doc_id"] or 0, tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1])
                    for r in docs.collect())
    pieces = defaultdict(list)
    for r in rows:
        assert r["length"] == len(r["ids"]) <= 64 and r["start"] == 64 * r["piece"]
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        pieces[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in pieces.values():
        assert sum(n for _, n in places) <= 64
        assert sorted(places)[0][0] == 0
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(places), sorted(places)[1:]))
    by_id = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["piece"]):
        by_id[r["doc_id"]] += r["ids"]
    single = [w for w in wanted if sum(x[:2] == w[:2] for x in wanted) == 1]
    assert len(single) > 15
    for _, doc_id, ids in single:
        assert by_id[doc_id] == ids
    assert sum(len(i) for *_, i in wanted) == sum(r["length"] for r in rows)


def test_empty_table(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], DOC_SCHEMA), vocabulary).count() == 0
