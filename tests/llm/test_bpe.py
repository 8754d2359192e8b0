"""BPE encoding against the tokenizers library, and the decoded text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortscope.llm import bpe
from tests.llm.data import ODD_TEXTS, documents, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(PATH)


def test_ids_and_decoded_text_equal_the_library(spark, vocabulary):
    rng = random.Random(3)
    texts = ODD_TEXTS + [
        "one <|endoftext|> two<|startoftext|>", "<|endoftext", "İstanbul ǅ ß ﬁ", "a\u0085b c​d", "#" * 900,
        "".join(rng.choices("abcdeé漢 '\n\t.!1½", k=3000)), "".join(rng.choices("thean", k=2500)), prose(rng, 500),
    ]
    library = Tokenizer.from_file(PATH)
    docs = documents(spark, texts).withColumn("n_tokens", F.lit("clash"))
    encoded = bpe.encode_texts(docs, vocabulary)
    assert sorted(encoded.columns) == sorted([*docs.columns, "token_ids"])
    rows = encoded.withColumn("back", bpe.decoder(docs, vocabulary)(F.col("token_ids"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == expected, r["text"][:50]
        assert r["n_tokens"] == len(expected)
        assert r["back"] == library.decode(expected, skip_special_tokens=False)


def test_heap_and_scan_agree(vocabulary):
    vocab, rng = bpe.Vocabulary(vocabulary), random.Random(5)
    for _ in range(300):
        symbols = rng.choices("theanios", k=rng.randint(1, 60))
        symbols[-1] += "</w>"
        assert vocab._merge_short(symbols) == vocab._merge_long(symbols)


def test_empty_table(spark, vocabulary):
    assert bpe.encode_texts(documents(spark, []), vocabulary).count() == 0
