"""Accepts or rejects URLs by rules, and the rest by two character language models.

Rules name a host and the start of a path.  The longest rule that fits decides.
URLs that no rule fits are compared with those that rules have decided: one
variable-order Markov model learns the accepted URLs, one the rejected ones.
Each predicts the next character from up to ``ORDER`` characters before it and
backs off to shorter contexts where it has seen little (Witten-Bell smoothing).
The difference of both log likelihoods, divided by the number of characters, is
compared with a threshold calibrated on decided URLs that neither has learned.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortscope.llm.common import ascii_lower

ORDER = 5
ALPHABET = 256  # size of the uniform distribution below the shortest context
MOST_EXAMPLES = 10_000  # decided URLs of each verdict that the models learn from
LONGEST_EXAMPLE = 2_000  # characters; longer URLs are judged, but not learned
START, END = "\x02", "\x03"

Rule = tuple[str, str, str]  # verdict, host, start of the path


def parse_rule(rule: str) -> Rule:
    """``"block example.com/de/"`` as verdict, host and start of the path."""
    verdict, _, place = rule.partition(" ")
    host, slash, path = place.partition("/")
    return verdict, host, slash + path


def url_host(url: Column) -> Column:
    """Lower-case host; empty where the URL is NULL or has no ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty where the URL is NULL or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as host and path, and its verdict; NULL where none fits."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        text = F.when(fits, F.lit(name + start)).otherwise(text)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return text, verdict


class MarkovModel:
    """Character probabilities given up to :data:`ORDER` characters before."""

    def __init__(self, texts: list[str]):
        counts: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        for text in texts:
            text = START + text + END
            for i in range(1, len(text)):
                for k in range(max(0, i - ORDER), i + 1):
                    counts[text[k:i]][text[i]] += 1
        self.totals = {context: (sum(c.values()), len(c)) for context, c in counts.items()}
        self.counts = {context + char: n for context, c in counts.items() for char, n in c.items()}

    def log_likelihood(self, text: str) -> float:
        text = START + text + END
        total = 0.0
        for i in range(1, len(text)):
            p = 1 / ALPHABET
            for k in range(i, max(0, i - ORDER) - 1, -1):
                seen = self.totals.get(text[k:i])
                if seen is None:
                    break  # longer contexts are unseen as well
                n, kinds = seen
                p = (self.counts.get(text[k : i + 1], 0) + kinds * p) / (n + kinds)
            total += math.log(p)
        return total


class UrlModel:
    """Both Markov models and the threshold between them."""

    def __init__(self, accepted: list[str], rejected: list[str]):
        self.threshold = 0.0
        # Four fifths train the models that calibrate, then everything trains the ones that judge.
        self._learn([u for i, u in enumerate(accepted) if i % 5], [u for i, u in enumerate(rejected) if i % 5])
        good = sorted(self.difference(u) for u in accepted[::5])
        bad = sorted(self.difference(u) for u in rejected[::5])
        if good and bad:
            cuts = np.unique(np.concatenate([good, bad]))
            middle = np.append(cuts[0] - 1e-9, (cuts[1:] + cuts[:-1]) / 2)
            wrong = np.searchsorted(good, middle) / len(good) + 1 - np.searchsorted(bad, middle) / len(bad)
            best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
            self.threshold = float(middle[best[len(best) // 2]])
        self._learn(accepted, rejected)

    def _learn(self, accepted: list[str], rejected: list[str]) -> None:
        self.accepted, self.rejected = MarkovModel(accepted), MarkovModel(rejected)

    def difference(self, text: str) -> float:
        """Log likelihood per character, accepted less rejected."""
        return (self.accepted.log_likelihood(text) - self.rejected.log_likelihood(text)) / (len(text) + 1)


def judge_urls(
    pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", most_examples: int = MOST_EXAMPLES
) -> DataFrame:
    """``(id, host, path, rule, verdict, score)`` for every row of ``pages``.

    ``rule`` is NULL and ``score`` set where the models decide; a score of 0
    and more means ``allow``.  The models learn from at most ``most_examples``
    different URLs of each verdict, chosen by a hash.  URLs that differ only in
    query or fragment take turns with those of other pages, so that no page
    crowds out the rest.  Rules see host and path, the models the whole URL.

    NULL, empty and malformed URLs have an empty host and path, fit no rule and
    are judged by the models like any other.  If the rules decide no URL of
    one kind, everything else is allowed.  Repeated rows get equal verdicts.
    """
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parsed = pages.select(
        F.col(id_col).alias("_id"), F.coalesce(F.col(url_col), F.lit("")).alias("_url"),
        url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
    ).select("_id", "_url", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
    decided = parsed.where(F.col("verdict").isNotNull() & (F.length("_url") <= LONGEST_EXAMPLE))
    order = [F.xxhash64("_url"), F.col("_url")]
    turn = F.row_number().over(Window.partitionBy("host", "path").orderBy(*order))
    examples = {
        kind: [
            r["_url"]
            for r in decided.where(F.col("verdict") == kind).select("host", "path", "_url").distinct()
            .withColumn("turn", turn).orderBy("turn", *order).limit(most_examples).collect()
        ]
        for kind in ("allow", "block")
    }
    if all(examples.values()):
        shared = pages.sparkSession.sparkContext.broadcast(UrlModel(examples["allow"], examples["block"]))

        @pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = shared.value
            for texts in batches:
                yield pd.Series([None if t is None else model.difference(t) - model.threshold for t in texts], dtype="float64")

        # Decided URLs reach the function as NULL and cost nothing there.
        judged = score(F.when(F.col("verdict").isNull(), F.col("_url")))
    else:
        judged = F.when(F.col("verdict").isNull(), F.lit(0.0))
    return parsed.withColumn("score", judged).select(
        F.col("_id").alias(id_col), "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("score") >= 0, "allow").otherwise("block")).alias("verdict"),
        F.when(F.col("verdict").isNull(), F.col("score")).alias("score"),
    )
