from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from promptkiln.llm.components import connected_components
from promptkiln.llm.simhash import anchors, drop_near_copies, fingerprint_links, fingerprints, group_links, near_groups
from tests.llm.helpers import DOC_SCHEMA, documents, odd_documents


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def components(values, apart=3):
    """Smallest value reachable from each, by following all links."""
    least = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for v in values:
            best = min(least[w] for w in values if (v ^ w).bit_count() <= apart)
            changed |= best != least[v]
            least[v] = best
    return least


def test_fingerprints_match_the_definition(spark):
    docs = odd_documents(spark)
    got = sorted((r["key"]["doc_id"] or -1, r["fingerprint"] % (1 << 64))
                 for r in fingerprints(docs.selectExpr("struct(doc_id) AS key", "text"), "key", 3).collect())
    assert got == sorted((r["doc_id"] or -1, simhash(r["text"])) if r["doc_id"] != 0 else (-1, simhash(r["text"]))
                         for r in docs.collect())


def test_every_near_pair_shares_an_anchor_where_one_is_at_home(spark):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(0, 1 << 63, size=60)]
    pairs = [(v, v ^ sum(1 << int(b) for b in rng.choice(64, size=3, replace=False))) for v in base]
    df = spark.createDataFrame([(signed(a), signed(b)) for a, b in pairs], "a long, b long")
    for r in df.select(anchors(df["a"]).alias("x"), anchors(df["b"]).alias("y")).collect():
        assert {p["anchor"] for p in r["x"] if p["home"]} & {p["anchor"] for p in r["y"]}
        assert len(r["x"]) <= 34


def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    values = [int(x) for x in rng.integers(0, 1 << 64, size=40, dtype=np.uint64)] + [0]
    for _ in range(400):  # walks of small steps, so that groups reach further than one link
        v = values[int(rng.integers(len(values)))]
        values.append(v ^ sum(1 << int(b) for b in rng.choice(64, size=int(rng.integers(1, 6)), replace=False)))
    rows = spark.createDataFrame([(i, signed(v)) for i, v in enumerate(values)], "doc_id long, fingerprint long").repartition(5)
    least = components(sorted(set(values)))
    first = {}
    for i, v in enumerate(values):
        first.setdefault(least[v], i)
    got = {r["fingerprint"] % (1 << 64): r["component_id"] for r in near_groups(rows, "doc_id", 3).collect()}
    assert got == {v: first[least[v]] for v in set(values)}


def test_links_count_the_sign_bit_like_any_other():
    base = 0x0123456789ABCDEF
    for bits, linked in [((63,), True), ((63, 5), True), ((63, 40, 2), True), ((60, 61, 62, 63), False)]:
        pair = np.array([signed(base), signed(base ^ sum(1 << b for b in bits))])
        assert bool(group_links(pair, 3)[1]) == linked


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (901, 900)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_only_near_copies_go(spark):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents(spark, [(5, text), (3, text + " more"), (9, text.replace("word0 ", "")), (None, text),
                             (7, " ".join(f"other{i}" for i in range(400))), (8, None), (10, " ")])
    left = drop_near_copies(docs.selectExpr("*", "1 AS row", "2 AS fingerprint"))
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 7, 8]
    assert drop_near_copies(spark.createDataFrame([], DOC_SCHEMA)).count() == 0


def test_too_wide_links_are_refused(spark):
    with pytest.raises(ValueError):
        fingerprint_links(spark.createDataFrame([(1,)], "fingerprint long"), 4)
