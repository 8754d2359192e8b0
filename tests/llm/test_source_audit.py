"""Differences between sources against a plain version over every term and pair."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortscope.llm import source_audit
from tests.llm.data import ODD_TEXTS, documents, prose

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_differences(rows: list[tuple], min_docs: int) -> set[tuple]:
    """``rows`` are ``(lang, source, text)``."""
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    rows = [tuple(v or "" for v in r) for r in rows]
    out = set()
    for lang in {r[0] for r in rows}:
        texts = [(s, Counter(TERM.findall(lower(t)))) for g, s, t in rows if g == lang]
        seen = Counter(term for _, c in texts for term in c)
        kept = [t for t, n in seen.items() if n >= min_docs]
        everything = sum((c for _, c in texts), Counter())
        per_source = {s: sum((c for x, c in texts if x == s), Counter()) for s, _ in texts}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole, by_source = shares(everything), {s: shares(c) for s, c in per_source.items()}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in by_source.items():
            pairs = [(x, sum(f(p[t], q[t]) for t in kept)) for x, q in by_source.items() if x != s]
            terms = [(t, f(p[t], whole[t])) for t in kept if per_source[s][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def made_up_rows(rng: random.Random, n: int, sources: int) -> list[tuple]:
    words = {s: prose(rng, 15).split() for s in range(sources)}
    common = prose(rng, 30).split()
    rows = [(None, "s1", t) for t in ODD_TEXTS] + [("xx", "only", "rare words"), ("yy", "a", "one"), ("yy", None, None)]
    for _ in range(n):
        s = min(int(rng.expovariate(0.2)), sources - 1)
        text = " ".join(rng.choices(common + words[s], k=rng.randint(0, 60))) + rng.choice(["", " Été", " ÉTÉ 漢字", " It's"])
        rows.append((rng.choice(["en", "fr"]), f"src{s}", text))
    return rows


@pytest.mark.parametrize("block, band", [(4096, 512), (16, 8)])
def test_equal_to_the_plain_version(spark, monkeypatch, block, band):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", block)
    monkeypatch.setattr(source_audit, "BAND_SOURCES", band)
    rows = made_up_rows(random.Random(6), 700, 21)
    docs = documents(spark, [r[2] for r in rows], langs=[r[0] for r in rows], sources=[r[1] for r in rows])
    got = source_audit.source_differences(docs, min_docs=10).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_differences(rows, 10)


def test_tree_prices_every_pair():
    rng = np.random.default_rng(3)
    for rows, columns, density in ((1, 1, 1.0), (5, 40, 0.0), (30, 300, 0.05), (17, 65, 0.6), (9, 0, 0.0)):
        empty = rng.integers(1, 1000, rows)
        filled = rng.random((rows, columns)) < density
        shares = np.where(filled, rng.integers(1, 10**9, (rows, columns)), empty[:, None])
        expected = source_audit.difference(shares[:, None, :], shares[None, :, :]).sum(axis=2)
        got = source_audit.pair_differences(shares, filled, empty, 1)
        upper = np.triu_indices(rows, 1)
        assert np.array_equal(got[upper], expected[upper])


def test_empty_table(spark):
    assert source_audit.source_differences(documents(spark, [])).count() == 0
