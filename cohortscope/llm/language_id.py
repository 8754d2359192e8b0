"""Names the language of a text by its nearest centroid.

A text becomes a vector of TF-IDF weights of its character n-grams, scaled to
length 1.  Training clusters the vectors of every language, since one language
may be written in several ways (prose, lists, capitals), and keeps the centre of
each cluster.  A text gets the language of the centroid with the highest cosine.
Texts that are far from every centroid, farther than nearly all examples were,
are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortscope.llm.common import stored


FEATURES = 1 << 12
GRAMS = (1, 2, 3)  # bytes of UTF-8 text; accented letters take two
MULTIPLIERS = (1, 257, 66_049)
CHUNK = 1 << 20  # bytes counted at a time
UNKNOWN = "und"
LETTER = r"\p{L}"
CLUSTERS = 4
CLUSTER_STEPS = 12
MOST_EXAMPLES = 200  # per language, about
MOST_BROADCAST_LANGUAGES = 10_000
FARTHEST_SHARE = 0.005  # of the examples lies beyond the rejection distance


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hashed n-gram of letters and blanks occurs in ``text``."""
    data = np.frombuffer(f" {text or ''} ".lower().encode(), np.uint8)
    letters = (data >= 97) & (data <= 122) | (data >= 128)
    data = np.where(letters, data, 32).astype(np.int64)
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]  # runs of other characters are one blank
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(data), CHUNK):
        some = data[at : at + CHUNK + max(GRAMS) - 1]
        for n in GRAMS:
            size = min(CHUNK, len(some) - n + 1)
            if size > 0:
                code = sum(some[k : k + size] * MULTIPLIERS[k] for k in range(n)) + n * 7919
                mixed = (code * 2_654_435_761 >> 15) % FEATURES
                counts += np.bincount(mixed, minlength=FEATURES)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Weights of the n-grams and the centroids of every language."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosine: float

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.weights)

    def nearest(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and its cosine for each text."""
        number, cosine = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for at in range(0, len(texts), 256):
            counts = np.stack([gram_counts(t) for t in texts[at : at + 256]])
            near = self.vectors(counts) @ self.centroids.T
            number[at : at + 256], cosine[at : at + 256] = near.argmax(axis=1), near.max(axis=1)
        return number, cosine


def cluster_centres(vectors: np.ndarray, most: int) -> np.ndarray:
    """Centres of at most ``most`` clusters by cosine, started from vectors far apart."""
    centres = [_unit(vectors.mean(axis=0))]
    while len(centres) < min(most, len(vectors)):
        centres.append(vectors[(vectors @ np.stack(centres).T).max(axis=1).argmin()])
    found = np.stack(centres)
    for _ in range(CLUSTER_STEPS):
        member = (vectors @ found.T).argmax(axis=1)
        found = np.stack([_unit(vectors[member == k].sum(axis=0)) for k in np.unique(member)])
    return found


def fit_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    most_examples: int = MOST_EXAMPLES, clusters: int = CLUSTERS,
) -> LanguageModel | None:
    """Learns every language of ``docs`` from about ``most_examples`` rows each.

    The rows are chosen by a hash of the id, all of them where there are fewer.  How rare an n-gram is, is counted
    over all rows with a language.  Rows without a language or a letter teach
    nothing; if no other are left, there is no model.
    """
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(LETTER)).select(
        F.xxhash64(id_col).alias("order"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )

    def documents_with_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += gram_counts(text) > 0
            rows += len(batch)
        yield pd.DataFrame({"gram": np.arange(-1, FEATURES), "n": np.append(rows, seen)})

    spread = usable.select("text").mapInPandas(documents_with_gram, "gram int, n long")
    totals = {r["gram"]: r["n"] for r in spread.groupBy("gram").agg(F.sum("n").alias("n")).collect()}
    if not totals.get(-1):
        return None
    seen = np.array([totals[g] for g in range(FEATURES)], float)
    weights = np.log((1 + totals[-1]) / (1 + seen)) + 1

    drawn = F.pmod("order", F.lit(1 << 30)) / float(1 << 30)
    shares = stored(usable.groupBy("lang").agg((F.lit(most_examples) / F.count(F.lit(1))).alias("share")), "languages")
    few = shares.count() <= MOST_BROADCAST_LANGUAGES  # then no text is shuffled
    sample = usable.join(F.broadcast(shares) if few else shares, "lang").where(drawn <= F.col("share"))

    @pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([np.minimum(gram_counts(t), 65_535).astype("<u2").tobytes() for t in texts], dtype=object)

    examples = sample.select("lang", counted("text").alias("counts")).collect()
    model = LanguageModel(weights, np.zeros((0, FEATURES)), [], -1.0)
    nearest = []
    for language in sorted({r["lang"] for r in examples}):
        own = model.vectors(np.stack([np.frombuffer(r["counts"], "<u2") for r in examples if r["lang"] == language]))
        centres = cluster_centres(own, clusters)
        nearest.append((own @ centres.T).max(axis=1))
        model.centroids = np.concatenate([model.centroids, centres])
        model.languages += [language] * len(centres)
    model.least_cosine = float(np.quantile(np.concatenate(nearest), FARTHEST_SHARE))
    return model


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score, rejected)`` for every row of ``docs``.

    ``score`` is the cosine to the nearest centroid, from 0 to 1.  ``rejected``
    marks texts beyond the rejection distance, whose language is a guess.
    NULL texts and texts without a letter are ``und`` with score 0 and rejected,
    as is everything if there is no model.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    readable = F.coalesce(F.col("_text").rlike(LETTER), F.lit(False))
    if model is None:
        return rows.select(F.col("_id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages = np.array(shared.value.languages, dtype=object)
        for texts in batches:
            number, cosine = shared.value.nearest(list(texts))
            yield pd.DataFrame({"lang": languages[number], "score": np.clip(cosine, 0.0, 1.0)})

    found = rows.select("_id", readable.alias("readable"), nearest("_text").alias("near"))
    score = F.when(F.col("readable"), F.col("near.score")).otherwise(0.0)
    return found.select(
        F.col("_id").alias(id_col), F.when(F.col("readable"), F.col("near.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        score.alias("score"), (~F.col("readable") | (score < model.least_cosine)).alias("rejected"),
    )
