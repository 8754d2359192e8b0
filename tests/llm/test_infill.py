"""Fill-in-the-middle outputs against a plain version, and the way back."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cohortscope.llm import infill
from tests.llm.data import ODD_TEXTS, documents, prose


def plain_output(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_the_plain_version_and_go_back(spark):
    rng = random.Random(8)
    texts = ODD_TEXTS + ["has <S> inside", "ends with <", "<<P", "><M", "<P", "漢" * 9000 + "a" * 9000 + "👩" * 5000]
    texts += ["".join(rng.choices("ab é漢👩<>PSM\n", k=rng.randint(1, 300))) for _ in range(200)]
    docs = documents(spark, texts).withColumn("moved", F.lit(1)).withColumn("form", F.lit("clash"))
    made = infill.fill_in_middle(docs)
    assert sorted(made.columns) == sorted([*docs.columns, "n", "prefix_chars", "middle_chars", "output"])
    rows = made.withColumn("back", infill.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_output(r["doc_id"], text)
        assert r["back"] == (text or "")
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_index_finds_every_boundary():
    rng = np.random.default_rng(2)
    for sizes in ([1], [1, 2, 3, 4], [4, 1, 1, 1, 1, 1, 1, 1, 1]):
        steps = np.concatenate([np.full(3000, sizes[0]), rng.choice(sizes, 20_000), np.full(50, 4)])
        offsets = np.append(0, np.cumsum(steps))
        index = infill.BoundaryIndex(offsets)
        assert np.array_equal(index.offset(np.arange(len(offsets))), offsets)
        assert len(index.firsts) < 200


def test_texts_longer_than_a_block(monkeypatch):
    monkeypatch.setattr(infill, "BLOCK_BYTES", 50)
    rng = random.Random(3)
    texts = ["", *(prose(rng, n) + "é" for n in (1, 40, 2, 3, 90)), ""]
    h = np.array([rng.getrandbits(32) for _ in texts])
    counts, parts = infill.cut_texts(pa.array(["skipped", *texts]).slice(1), h, h // 7)
    assert [b"".join(p).decode() for p in parts] == texts
    assert [(len(p.decode()), len(m.decode())) for p, m, _ in parts] == [tuple(c) for c in counts.tolist()]


def test_empty_table(spark):
    assert infill.fill_in_middle(documents(spark, [])).count() == 0
