"""Line cleaning: counts against a plain version, and the verdicts."""

from __future__ import annotations

import random
import re

from cohortscope.llm import line_quality
from tests.llm.data import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    passages = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, p in enumerate(passages) if passages.count(p) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_counts_equal_the_plain_version(spark):
    rng = random.Random(11)
    passage = prose(rng, 12)
    texts = ODD_TEXTS + [
        "a b c d e f g h", "a b c d e f g h a b c d e f g h", "a " * 40, f"{passage} x {passage}\n{passage}",
        "one\none\n\n\n two\n two\none", "\n".join([prose(rng, 9)] * 5 + [prose(rng, 20)]), "<a> | b & c $ # *",
        "漢字 é\n漢字 é\r\n漢字 é",
    ] + [" ".join(rng.choices("abc", k=rng.randint(1, 120))) for _ in range(40)]
    rows = line_quality.measure_lines(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        expected = plain_counts(texts[r["doc_id"]])
        assert got == expected, texts[r["doc_id"]]
        assert r["base_failed"] == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r["base_failed"] and r["kept"])


def test_verdicts(spark):
    rng = random.Random(12)
    clean = "\n".join(prose(rng, 30).capitalize() + "." for _ in range(6))
    menu = "\n".join(" | ".join(prose(rng, 1) for _ in range(12)) for _ in range(8))
    symbols = " ".join(w + "%%%" for w in prose(rng, 80).split())
    notice = clean + "\nLicensed under CC BY 4.0."
    rows = line_quality.measure_lines(documents(spark, [clean, menu, symbols, notice])).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True, False, False, True]
    assert rows[0]["clean_text"] == clean and rows[3]["clean_text"] == clean


def test_punctuation(spark):
    rng = random.Random(13)
    keywords = "\n".join(prose(rng, 4) for _ in range(12))
    one_line = ", ".join(prose(rng, 2) for _ in range(30))
    unfinished = "\n".join(prose(rng, 25) for _ in range(4))
    rows = line_quality.measure_lines(documents(spark, [keywords, one_line, unfinished])).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [False, False, True]
    assert rows[2]["clean_text"] == unfinished


def test_boilerplate_is_learned_from_its_surroundings(spark):
    rng = random.Random(14)
    notice = "Brought to you by the friends of the harbour museum."
    page = lambda: [prose(rng, 30) + "." for _ in range(3)]
    copied = "\n".join(page())
    texts = ["\n".join([*page(), notice, *page()]) for _ in range(40)] + [copied] * 200
    docs = documents(spark, texts)
    notices = line_quality.recurring_notices(docs)
    assert len(notices) == 1
    rows = line_quality.measure_lines(docs, notices=notices).collect()
    assert all(r["kept"] and notice not in r["clean_text"] for r in rows)
    assert all(r["clean_text"] == copied for r in rows if r["doc_id"] >= 40)


def test_empty_table(spark):
    assert line_quality.measure_lines(documents(spark, [])).count() == 0
    assert line_quality.recurring_notices(documents(spark, [])) == []
