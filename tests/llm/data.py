"""Small document tables made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long, anchor string"
SYLLABLES = ["ka", "lo", "mi", "ren", "tus", "ba", "dor", "el", "fin", "gra", "hu", "jo"]

# Texts that operators tend to trip over.
ODD_TEXTS = [
    None, "", "   \n\t ", "a", "É", "word", "two words", "x" * 30_000, "  ", "naïve café́ Σας ΟΔΟΣ",
    "tab\tand\x0bvertical\x0cfeed\x1cfs", "don't we'll '  ' it's", "emoji 👩‍👩‍👧 and 漢字 mixed", "0123456789 42",
]


def prose(rng: random.Random, words: int) -> str:
    """Invented words of a few syllables."""
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts: list, ids: list | None = None, sources: list | None = None, langs: list | None = None):
    """A document table with two more columns, whose names operators might use themselves."""
    n = len(texts)
    ids = list(range(n)) if ids is None else ids
    sources = [f"s{i % 3}" for i in range(n)] if sources is None else sources
    langs = [None] * n if langs is None else langs
    rows = [(i, t, lang, s, len(t or ""), 7, "z") for i, t, lang, s in zip(ids, texts, langs, sources)]
    return spark.createDataFrame(rows, SCHEMA)
