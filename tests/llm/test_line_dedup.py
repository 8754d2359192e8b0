"""Shared lines against a plain version, also where one line fills several partitions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortscope.llm import line_dedup
from tests.llm.data import ODD_TEXTS, documents, prose

OUTER = re.compile(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z")


def plain_kept(texts: dict) -> dict:
    """``id -> (lines, dropped, text left)`` with everything in memory."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in OUTER.sub("", line))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.fixture()
def small_batches(spark):
    """Few rows per batch and many partitions, so that frequent lines cross the edges of both."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    for k, v in zip(old, ("7", "13", "false")):
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_dropped_lines_equal_the_plain_version(spark, small_batches):
    rng = random.Random(4)
    shared = [prose(rng, 9) for _ in range(12)] + ["é" * 19, "漢字" * 10, "Mixed Case Line Of Text"]
    everywhere = "this line stands in almost every document"
    texts = list(ODD_TEXTS)
    for _ in range(160):
        lines = [rng.choice(shared) for _ in range(rng.randint(0, 5))] + [prose(rng, 5), "short", ""]
        if rng.random() < 0.8:
            lines += [everywhere.upper() if rng.random() < 0.5 else f"\t{everywhere} \r"] * rng.randint(1, 4)
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    ids = rng.sample(range(-500, 500), len(texts))
    docs = documents(spark, texts, ids).withColumn("keep", F.lit("clash")).withColumn("_row", F.lit(1))
    found = line_dedup.shared_line_bitmaps(docs)
    assert sorted(found.columns) == sorted([*docs.columns, "n_lines", "n_dropped"])
    rows = found.withColumn("left", line_dedup.kept_text(F.col("text"), F.col("keep"))).collect()
    expected = plain_kept(dict(zip(ids, texts)))
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["left"] or "") for r in rows} == expected
    assert sum(r["n_dropped"] for r in rows) > 100 and len(rows) == len(texts)


def test_repeated_and_missing_ids(spark):
    line = "a line long enough to be compared"
    docs = documents(spark, [line, line + "\nb", line + "\nb", line + "\nc", line + "\nd"], [None, 1, 1, 1, 2])
    rows = line_dedup.shared_line_bitmaps(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in rows) == [(0, 1), (1, 1), (1, 1), (1, 1), (2, 0)]


def test_empty_table(spark):
    assert line_dedup.shared_line_bitmaps(documents(spark, [])).count() == 0
