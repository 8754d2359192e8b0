"""SimHash groups against fingerprints and links computed pair by pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortscope.llm import components, simhash
from tests.llm.data import ODD_TEXTS, documents, prose


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    base = prose(rng, 400).split()
    texts = list(ODD_TEXTS) + [prose(rng, rng.randint(1, 40)) for _ in range(60)]
    for _ in range(60):  # near copies: a few words of one text changed
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "zz"
        texts.append(" ".join(words).upper())
    rng.shuffle(texts)
    docs = documents(spark, texts).withColumn("fingerprint", F.lit("clash"))
    rows = simhash.simhash_groups(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["fingerprint"] & (1 << 64) - 1 for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(prints, 3)
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["component_id"] for r in rows}


@pytest.mark.parametrize("max_bits", range(8))
def test_every_pair_within_reach_shares_a_home_anchor(max_bits):
    rng = random.Random(max_bits)
    for _ in range(40):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), max_bits):
            b ^= 1 << bit
        anchors, valid = simhash.anchors_of(np.array([a, b], np.uint64), max_bits)
        per_segment = simhash._segments(max_bits)[2] + 1
        assert set(anchors[0, ::per_segment]) & set(anchors[1][valid[1]])


def test_crowded_anchors_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)
    rng = random.Random(9)
    centre = rng.getrandbits(64)
    prints = set()
    while len(prints) < 400:
        value = centre
        for bit in rng.sample(range(64), rng.randint(0, 4)):
            value ^= 1 << bit
        prints.add(value)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in prints]
    frame = spark.createDataFrame(signed, "fingerprint long")
    found = components.connected_components(simhash.fingerprint_links(frame, 3)).collect()
    groups = plain_groups({v: v & (1 << 64) - 1 for (v,) in signed}, 3)
    assert groups == {v: v for v in groups} | {r["node"]: r["component"] for r in found}


def test_blocks_hold_every_row_once(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(components, "BLOCK_ROWS", 4)
    rng = random.Random(2)
    rows = []
    for cell in range(30):
        n = rng.choice([1, 2, 3, 90])
        own = rng.randint(0, min(n, 3))
        rows += [(cell, 0, k < own, cell * 1000 + k) for k in range(n)]
    table = pa.table(dict(zip(["anchor", "part", "home", "v"], map(list, zip(*rows)))))
    seen: dict[int, list[int]] = {}
    for homes, block in components.linked_blocks(iter(table.to_batches(max_chunksize=7)), ["anchor", "part"]):
        assert block.num_rows <= 4 and all(homes["home"].to_pylist())
        assert set(homes["anchor"].to_pylist()) == set(block["anchor"].to_pylist())
        seen.setdefault(block["anchor"][0].as_py(), []).extend(block["v"].to_pylist())
    for cell in range(30):
        own = [r for r in rows if r[0] == cell]
        if len(own) > 1 and own[0][2]:
            assert seen[cell] == [r[3] for r in own]
        else:
            assert cell not in seen


def test_components_of_odd_links(spark):
    links = [(1, 2), (2, 1), (3, 3), (4, None), (5, 2), (9, 8), (8, 7), (7, 6), (6, 9)] + [(100, i) for i in range(101, 140)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {1: 1, 2: 1, 5: 1, 6: 6, 7: 6, 8: 6, 9: 6, 100: 100} | {i: 100 for i in range(101, 140)}
    assert {r["node"]: r["component"] for r in rows} == expected
    assert len(rows) == len(expected)


def test_empty_table_and_null_ids(spark):
    assert simhash.simhash_groups(documents(spark, [])).count() == 0
    rows = simhash.simhash_groups(documents(spark, ["a b c", "a b c", "a b c"], [None, 4, 4])).collect()
    assert [r["component_id"] for r in rows] == [4, 4, 4]


def test_different_texts_without_or_with_shared_ids_stay(spark):
    rng = random.Random(45)
    texts = [prose(rng, 40) for _ in range(6)]
    docs = documents(spark, texts + texts[:5], [None, None, None, 7, 7, 8] + [None, None, 3, 7, 7])
    rows = simhash.without_near_copies(docs).collect()
    assert sorted(r["text"] for r in rows) == sorted(texts)
    assert {r["text"]: r["doc_id"] for r in rows}[texts[2]] == 3
