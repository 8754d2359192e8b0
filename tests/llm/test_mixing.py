"""Source mixes: targets, caps, exactness and stability."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.llm import mixing
from tests.llm.data import ODD_TEXTS, documents, prose


def test_targets_reshare_what_is_above_the_limit(spark):
    table = [("a", 100, 1.0), ("b", 10, 2.0), ("c", 50, 3.0), ("d", 0, 5.0), (None, 40, None)]
    frame = spark.createDataFrame(table, "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.source_targets(frame, 1.0, 3.0).collect()}
    # 200 in all: b stops at 30 and c at 150 once a's and c's shares have grown; a takes the rest.
    assert got == pytest.approx({"a": 42.5, "b": 30.0, "c": 127.5, "d": 0.0, None: 0.0})


def _documents(spark, seed=4):
    rng = random.Random(seed)
    texts = [prose(rng, rng.choice([3, 20, 60, 400])) for _ in range(900)] + ODD_TEXTS
    sources = [rng.choice(["big", "big", "big", "mid", None, "tiny" if i % 40 == 0 else "mid"]) for i in range(len(texts))]
    return documents(spark, texts, sources=sources)


def test_taken_words_meet_the_targets_and_reruns_agree(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 20)  # several levels of the reduction tree
    docs = _documents(spark).withColumn("target", F.lit("clash"))
    weights = mixing.cyclic_weights(docs)
    assert {r["source"]: r["weight"] for r in weights.collect()} == {"big": 1, "mid": 2, "tiny": 3, None: 1}
    rows = mixing.mix_copies(docs, weights).collect()
    assert len(rows) == docs.count()
    for source in ("big", "mid", "tiny", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 20
        assert all(0 <= r["copies"] <= 3 for r in own)
    again = mixing.mix_copies(docs.repartition(5), weights).collect()
    assert {r["doc_id"]: r["copies"] for r in rows} == {r["doc_id"]: r["copies"] for r in again}


def test_exchange_keeps_the_total_and_the_odds():
    sizes = np.array([5.0, 1.0, 30.0, 2.0, 2.0, 9.0, 4.0])
    odds = np.full(7, 0.3)
    mean = np.zeros(7)
    for seed in range(4000):
        rng = np.random.default_rng(seed)
        part = mixing.settle(sizes, odds, 3, rng)
        assert (part * sizes).sum() == pytest.approx((odds * sizes).sum())
        assert ((part > 0) & (part < 1)).sum() <= 3
        mean += mixing.settle_all(sizes, part, rng) / 4000
    assert np.abs(mean - odds).max() < 0.04


def test_mixed_documents_keep_their_columns(spark):
    docs = _documents(spark)
    weights = mixing.cyclic_weights(docs)
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix_copies(docs, weights).collect()}
    mixed = mixing.mix_documents(docs, weights)
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in copies.items() if n}


def test_empty_table_and_one_blank_document(spark):
    docs = documents(spark, [])
    assert mixing.mix_copies(docs, mixing.cyclic_weights(docs)).count() == 0
    blank = documents(spark, [None, ""])
    assert [r["copies"] for r in mixing.mix_copies(blank, mixing.cyclic_weights(blank)).collect()] == [0, 0]


def test_weights_follow_code_point_order_over_many_ranges(spark):
    names = [f"site-{i * 7919 % 1000:03d}.example" for i in range(500)] + ["", "Z", "é", "\U0001f600", "\uffee", None]
    docs = spark.createDataFrame([(n,) for n in names * 2], "source string").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few names share one range
    try:
        got = {r["source"]: r["weight"] for r in mixing.cyclic_weights(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ordered = [*sorted({n for n in names if n is not None}), None]
    assert got == {n: i % 3 + 1 for i, n in enumerate(ordered)}


def test_weights_of_no_documents(spark):
    assert mixing.cyclic_weights(spark.createDataFrame([], "source string")).collect() == []
