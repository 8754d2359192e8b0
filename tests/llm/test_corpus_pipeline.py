"""The whole pipeline over a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.data import ODD_TEXTS, documents, prose

RUDE = ["zugblat", "vexnork", "quorfish"]  # invented words stand for insults


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(51)
    texts, toxic = [], []
    for i in range(300):
        words = prose(rng, 80).split()
        if i % 4 == 0:
            words[::16] = rng.choices(RUDE, k=5)
        texts.append(" ".join(words) + (" mail me@mail.example.com" if i % 5 == 0 else ""))
        toxic.append(int(i % 4 == 0))
    texts += [texts[1]] * 20 + ODD_TEXTS
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, scratch)
        assert name == "bpe" or after.columns == docs.columns
        docs = after.cache()
        left[name] = docs.select("doc_id", "text").collect()
    assert {r["doc_id"] for r in left["toxicity"]} >= {i for i in range(300) if i % 4} - {0}
    assert sum(r["doc_id"] < 300 and r["doc_id"] % 4 == 0 for r in left["toxicity"]) <= 2
    assert sum(r["text"] == texts[1] for r in left["near_copies"]) == 1
    assert not any("@mail" in (r["text"] or "") for r in left["personal_data"])
    assert len(left["personal_data"]) == len(left["near_copies"])
    assert len(left["bpe"]) == len(left["source_mix"])

    result = corpus_pipeline.run(spark, scratch)
    assert sorted((r["doc_id"], r["n_tokens"]) for r in result.collect()) == sorted(
        (r["doc_id"], r["n_tokens"]) for r in docs.collect()
    )
