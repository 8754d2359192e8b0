"""Toxicity, language and URL models on held-out rows; all texts are made up for the tests."""

from __future__ import annotations

import copy
import random

import pytest
from pyspark.sql import functions as F

from cohortscope.llm import language_id, toxicity, url_filter
from tests.llm.data import ODD_TEXTS, documents, prose

# Invented words stand for insults.
RUDE = ["zugblat", "vexnork", "quorfish", "wugglemunk"]


def _with_insults(rng: random.Random) -> tuple[str, int]:
    words = prose(rng, rng.randint(40, 150)).split()
    toxic = rng.random() < 0.3
    if toxic:
        for _ in range(5):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
    return " ".join(words), int(toxic)


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(31)
    texts, labels = zip(*[_with_insults(rng) for _ in range(600)])
    docs = documents(spark, [*texts, *ODD_TEXTS]).withColumn("toxic", F.lit("clash"))
    known = [(i, y) for i, y in enumerate(labels) if i < 400] + [(9999, 1), (401, None)]
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(known, "doc_id long, toxic int"))
    rows = docs.select("doc_id", toxicity.toxicity_score(docs, model).alias("score")).collect()
    scores = {r["doc_id"]: r["score"] for r in rows}
    assert len(rows) == 600 + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == bool(labels[i]) for i in range(400, 600))
    assert right >= 196
    assert all(scores[600 + i] < 0.5 for i in range(len(ODD_TEXTS)))

    reader = copy.copy(model)  # a prepared model can no longer be sent to tasks
    reader.prepare()
    plain = "".join(prose(rng, 30).split())
    assert reader.text_evidence(plain) == 0
    for rude in RUDE:  # also within a run of letters without blanks
        assert reader.text_evidence(plain + rude + plain) >= reader.text_evidence(rude) > 0
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}


def test_toxicity_without_examples(spark):
    docs = documents(spark, ["a b c", None])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.without_toxic(docs, model).count() == 2


def test_best_threshold_parts_the_classes():
    assert toxicity.best_threshold([0, 1, 2, 8, 9], [0, 0, 0, 1, 1]) == 5
    assert toxicity.best_threshold([0, 0, 0], [0, 0, 1]) > 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(32)
    endings = {"aa": ["ung", "keit", "sch"], "bb": ["ción", "ñor", "lla"], "cc": ["eaux", "çois", "ère"]}
    langs = [rng.choice(list(endings)) for _ in range(300)]
    texts = [" ".join(prose(rng, 1) + rng.choice(endings[lang]) for _ in range(40)) for lang in langs]
    docs = documents(spark, texts + ODD_TEXTS, langs=langs + ["aa"] * 2 + [None] * (len(ODD_TEXTS) - 2))
    docs = docs.withColumn("score", F.lit("clash"))
    model = language_id.fit_languages(docs.where("doc_id < 200 or doc_id >= 300"))
    rows = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert all(rows[i]["lang_pred"] == langs[i] for i in range(200, 300))
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    unknown = {i for i, r in rows.items() if r["lang_pred"] == "und"}
    assert unknown == {300 + i for i, t in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in t or "")}
    assert all(rows[i]["rejected"] for i in unknown)


def test_language_without_examples(spark):
    docs = documents(spark, ["some text", None])
    assert language_id.fit_languages(docs) is None
    assert [r["lang_pred"] for r in language_id.identify(docs, None).collect()] == ["und", "und"]
    assert language_id.identify(documents(spark, []), None).count() == 0


RULES = [url_filter.parse_rule(r) for r in ("block bad.test/", "allow good.test/", "block good.test/ads/", "allow sub.good.test/ads/x/")]


@pytest.mark.parametrize(("url", "host", "path", "rule"), [
    ("HTTP://WWW.Good.TEST/A/b?x=/ads/#y", "www.good.test", "/A/b", "good.test/"),
    ("https://good.test/ads/1", "good.test", "/ads/1", "good.test/ads/"),
    ("https://a.sub.good.test/ads/x/1", "a.sub.good.test", "/ads/x/1", "sub.good.test/ads/x/"),
    ("https://verygood.test/1", "verygood.test", "/1", None),
    ("https://bad.test", "bad.test", "", None),
    ("https://bad.test/a://good.test/b", "bad.test", "/a://good.test/b", "bad.test/"),
    ("x://É.test\n/a\nb#c", "É.test\n", "/a\nb", None),
    ("good.test/a", "", "", None), ("", "", "", None), (None, "", "", None),
])
def test_url_parts_and_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url, "clash")], "page_id long, url string, host string")
    row = url_filter.judge_urls(pages, RULES).first()
    assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
    assert row["verdict"] == ("block" if rule in ("bad.test/", "good.test/ads/") else "allow")


def test_models_judge_other_urls(spark):
    rng = random.Random(33)
    name = lambda bad: rng.choice(["casino", "pills", "bets"] if bad else ["news", "garden", "school"]) + prose(rng, 1)
    urls = [f"http://{name(bad)}.{'bad' if bad else 'good'}.test/{name(bad)}" for bad in rng.choices([0, 1], k=300)]
    other = [(bad, f"http://{name(bad)}.other.test/{name(bad)}") for bad in rng.choices([0, 1], k=100)]
    rows = list(enumerate(urls + [u for _, u in other]))
    judged = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    right = sum(judged[300 + i] == ("block" if bad else "allow") for i, (bad, _) in enumerate(other))
    assert right >= 95
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_copies_of_one_url_do_not_crowd_out_others(spark, monkeypatch):
    learned = []
    learn = url_filter.UrlModel._learn
    monkeypatch.setattr(url_filter.UrlModel, "_learn", lambda self, good, bad: (learned.append(good), learn(self, good, bad))[1])
    urls = [f"http://good.test/{i}" for i in range(20)] * 30 + ["http://bad.test/1"]
    url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES, most_examples=25)
    assert len(learned[-1]) == len(set(learned[-1])) == 20


def test_models_see_the_whole_url(spark):
    rng = random.Random(34)
    topic = lambda bad: rng.choice(["casino", "pills", "bets"] if bad else ["news", "garden", "school"]) + prose(rng, 1)
    urls = [f"http://{'bad' if bad else 'good'}.test/page?topic={topic(bad)}" for bad in rng.choices([0, 1], k=300)]
    other = [(bad, f"{rng.choice(['http://', ''])}other.test/page?topic={topic(bad)}") for bad in rng.choices([0, 1], k=100)]
    rows = list(enumerate(urls + [u for _, u in other]))
    judged = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert sum(judged[300 + i] == ("block" if bad else "allow") for i, (bad, _) in enumerate(other)) >= 95
