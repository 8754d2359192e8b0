"""Lattice and word scores against sums computed one segmentation and one word at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cohortscope.llm import lattice_score
from tests.llm.data import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def vocabulary():
    return lattice_score.read_pieces()


def test_word_probability_sums_all_segmentations(vocabulary):
    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    counts = np.random.default_rng(1).integers(0, 1000, pieces.get_piece_size())
    lattice = lattice_score.Lattice(pieces, counts)

    def total(text: str) -> float:
        if not text:
            return 1.0
        out = sum(math.exp(lattice.pieces[text[:n]]) * total(text[n:]) for n in range(1, len(text) + 1) if text[:n] in lattice.pieces)
        if text[0] not in lattice.pieces:
            out += math.exp(sum(lattice.bytes[b] for b in text[0].encode())) * total(text[1:])
        return out

    for word in ["a", "the", "nations", "x漢y", "🦆", "été"]:
        assert lattice.word(word) == pytest.approx(math.log(total("▁" + word)))
    assert -math.inf < lattice.word("ab" * 20_000) < -10_000


@pytest.mark.parametrize("frequent", [150_000, 20])
def test_scores_equal_the_plain_version(spark, monkeypatch, vocabulary, frequent):
    monkeypatch.setattr(lattice_score, "FREQUENT_WORDS", frequent)
    rng = random.Random(41)
    texts = [prose(rng, rng.randint(1, 60)).title() for _ in range(80)] + ODD_TEXTS
    ids = [i // 2 for i in range(len(texts))]  # repeated ids
    docs = documents(spark, texts, ids).withColumn("score", F.lit("clash")).withColumn("word", F.lit("clash"))
    rows = lattice_score.lattice_scores(docs, vocabulary, F.col("doc_id") % 3 != 0).collect()

    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(w for i, words in zip(ids, tokens) if i % 3 for w in words)
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted(
        (i, len(words), sum(counts[w] > 0 for w in words), total,
         round(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words), 6))
        for i, words in zip(ids, tokens)
    )
    got = sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in rows)
    assert got == expected
    assert all(r["score"] < 0 for r in rows)


def test_familiar_text_is_likelier(spark, vocabulary):
    rng = random.Random(42)
    texts = [prose(rng, 100) for _ in range(30)]
    shuffled = ["".join(rng.sample(w, len(w))) for w in texts[0].split()]
    docs = documents(spark, texts + [" ".join(shuffled)])
    rows = {r["doc_id"]: r["score"] for r in lattice_score.lattice_scores(docs, vocabulary, F.col("doc_id").between(1, 29)).collect()}
    assert rows[0] > rows[30]


def test_nothing_to_learn_from(spark, vocabulary):
    rows = lattice_score.lattice_scores(documents(spark, ["a b", None]), vocabulary, F.lit(False)).collect()
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in rows) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert lattice_score.lattice_scores(documents(spark, []), vocabulary, F.lit(True)).count() == 0
