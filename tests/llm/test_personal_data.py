"""Personal data spans against plain regular expressions, discovery by context, and masking.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cohortscope.llm import personal_data
from tests.llm.data import ODD_TEXTS, documents, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    out = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if ok:
                out.append((m.start(), number, m.end()))
    return sorted(out)


def test_base_spans_equal_plain_expressions(spark):
    rng = random.Random(21)
    texts = ODD_TEXTS + [
        "a@b.com.x@d.org a@b.com_x@d.org a@b x@y.z. @q.r é.m@n-o.pq", "1.2.3.4.5.6.7.8 256.1.1.1 0255.001.1.1 1.2.3",
        "4111 1111 1111 1111 and 4111-1111-1111-1111x 41111111111111112", "+1 (555) 010-9999, ++49 30 123456-78- +1", "漢👍 a@b.co 👍 10.0.0.1",
        "4111111111111111" * 3, "1." * 5000, "a@" * 5000, "9" * 20_000, "+1 " * 3000,
    ] + ["".join(rng.choices("12 34.@+-a5(x0)", k=rng.randint(5, 300))) for _ in range(300)]
    rows = personal_data.personal_spans(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r["base"]] == plain_spans(texts[r["doc_id"]] or ""), texts[r["doc_id"]]
        assert set(map(tuple, r["base"])) <= set(map(tuple, r["spans"]))


def test_contexts_discover_identifiers(spark):
    rng = random.Random(22)
    texts = [f"{prose(rng, 20)} reach me at user{i}1980@mail.example.com {prose(rng, 5)}" for i in range(12)]
    texts += [f"{prose(rng, 20)} reach me at member-{i}7345 {prose(rng, 5)}" for i in range(3)]
    texts += [f"{prose(rng, 20)} built in release-{i}20456 {prose(rng, 5)}" for i in range(9)]
    docs = documents(spark, texts).withColumn("spans", F.lit("clash"))
    rows = {r["doc_id"]: r for r in personal_data.personal_spans(docs).collect()}
    for i, text in enumerate(texts):
        found = [text[s["start"] : s["end"]] for s in rows[i]["spans"]]
        expected = re.findall(r"\S+@\S+|member-\S+", text)
        assert found == expected
    clean = personal_data.without_personal_data(docs)
    assert clean.columns == docs.columns
    masked = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert masked == {
        i: re.sub(r"member-\S+", "<IDENTIFIER>", re.sub(r"\S+@\S+", "<EMAIL>", t)) for i, t in enumerate(texts)
    }


def test_every_format_teaches_its_context(spark):
    rng = random.Random(23)
    known = {
        "write to": [f"{prose(rng, 1)}{c}@mail.example.com" for c in "abcdefgh"],
        "phone number": [f"+1 (017) 555-77{i}3" for i in range(10, 18)],
        "card number": ["4111 1111 1111 1111", "4242 4242 4242 4242", "5555 5555 5555 4444", "5105 1051 0510 5100",
                        "4012 8888 8888 1881", "4000 0566 5566 5556"],
        "host address": [f"10.0.0.{i}" for i in range(1, 8)],
    }
    texts = [f"{prose(rng, 9)} {words} {value} {prose(rng, 4)}" for words, values in known.items() for value in values]
    first = len(texts)
    texts += [f"{prose(rng, 9)} {words} member-{i}7345 {prose(rng, 4)}" for i, words in enumerate(known)]
    rows = {r["doc_id"]: r["spans"] for r in personal_data.personal_spans(documents(spark, texts)).collect()}
    for i, text in enumerate(texts[first:], first):
        assert [text[s["start"] : s["end"]] for s in rows[i]] == re.findall(r"member-\S+", text), text


def test_lists_and_records_keep_their_contexts(spark):
    rng = random.Random(24)
    cards = ["4111111111111111", "4242424242424242", "5555555555554444", "5105105105105100", "4012888888881881", "4000056655665556"]
    texts = [f"{prose(rng, 9)} card number {card} account user{i}1980@mail.example.com" for i, card in enumerate(cards)]
    texts += [f"Contact: user{i}1980@post.example.com {prose(rng, 9)}" for i in range(6)]
    first = len(texts)
    expected = {
        "the card number 99123456, 99234567, 99345678 and\n 99456789 lo 20240101": ["99123456", "99234567", "99345678", "99456789"],
        "a card number 4111111111111111 account 99887766 mi": ["4111111111111111", "99887766"],
        "card number" + " " * 90 + "99887755 ka": ["99887755"],
        "Contact: member-27345 ren": ["member-27345"],
        "built in 20240102, 20240103": [],
    }
    rows = {r["doc_id"]: r["spans"] for r in personal_data.personal_spans(documents(spark, texts + list(expected))).collect()}
    for i, (text, found) in enumerate(expected.items(), first):
        assert [text[s["start"] : s["end"]] for s in rows[i]] == found, text


def test_repeated_null_and_empty_rows(spark):
    docs = documents(spark, ["call +1 555 010 9999", "call +1 555 010 9999", None, ""], [1, 1, None, None])
    clean = personal_data.without_personal_data(docs).collect()
    assert sorted(str(r["text"]) for r in clean) == ["", "None", "call <PHONE>", "call <PHONE>"]
    assert personal_data.personal_spans(documents(spark, [])).count() == 0
