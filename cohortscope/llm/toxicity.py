"""Marks toxic texts by how well two zstandard dictionaries compress their words.

One dictionary is trained on words typical of toxic examples, the other on the
words of ordinary ones.  A window of text that the first compresses better than
the second resembles toxic writing.  Insults are single words, so a window is
one word with the blanks around it; each of its bytes is written three times,
which lets a match save more than the one-byte resolution of a length.

Both lengths are compared with thresholds calibrated on the examples: for every
word length and pair of compressed lengths, how much more often such windows
occur in toxic text than in ordinary text.  A text's evidence is the sum over
its windows, and a last threshold turns it into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortscope.llm.common import stored

LETTERS = re.compile(r"[^\W\d_]+")
REPEAT = 3  # times every byte of a window is written
LEVEL = 3
SHORTEST = 3  # letters of the shortest word that counts
LONGEST = 40  # letters of a window; longer runs of letters are searched window by window
HIDDEN = 4  # bytes that the toxic dictionary must save for a closer look at such a window
TOXIC_BYTES, ORDINARY_BYTES = 16_384, 65_536
CACHED_WORDS = 300_000
SOFTNESS = 1.5  # evidence that moves a score from 0.5 to 0.73


def window(word: str) -> bytes:
    return b" " * REPEAT + np.repeat(np.frombuffer(word.encode(), np.uint8), REPEAT).tobytes() + b" " * REPEAT


def train_dictionary(words: list[tuple[str, int]], size: int) -> bytes:
    """A dictionary trained on ``words``, each as often as given."""
    windows = b"".join(window(w) for w, _ in words)
    if len(windows) <= size:  # training would only leave some of them out
        return windows
    try:
        return zstandard.train_dictionary(size, [window(w) for w, n in words for _ in range(n)]).as_bytes()
    except zstandard.ZstdError:  # too few examples to train on
        return windows[-size:]


@dataclass
class ToxicityModel:
    """Two dictionaries and the thresholds that belong to them."""

    toxic: bytes
    ordinary: bytes
    evidence: dict[tuple[int, int, int], float] = field(default_factory=dict)
    threshold: float = math.inf

    def prepare(self) -> None:
        """Loads the dictionaries; called once per task."""
        frame = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0
        )
        self._compress = []
        for content in (self.toxic, self.ordinary):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(compression_params=frame)
            self._compress.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=frame).compress)
        self._compress_alone = zstandard.ZstdCompressor(compression_params=frame).compress
        self._known: dict[str, float] = {}

    def lengths(self, word: str) -> tuple[int, int, int]:
        """Length of the word and of its window compressed with either dictionary."""
        text = window(word)
        return len(word), len(self._compress[0](text)), len(self._compress[1](text))

    def word_evidence(self, word: str) -> float:
        """Evidence of one run of letters.

        A run too long for a word may be several without blanks between them.
        It is read in overlapping windows, and where the toxic dictionary is of
        use, the part that resembles toxic writing most is looked for.
        """
        if len(word) < SHORTEST:
            return 0.0
        if len(word) <= LONGEST:
            return self.evidence.get(self.lengths(word), 0.0)
        total, start = 0.0, 0
        while start < len(word):
            piece = word[start : start + LONGEST]
            text, value, end = window(piece), 0.0, 0
            if len(self._compress_alone(text)) - len(self._compress[0](text)) >= HIDDEN:
                parts = ((a, b) for a in range(len(piece)) for b in range(a + SHORTEST, min(a + LONGEST // 2, len(piece)) + 1))
                value, end = max((self.evidence.get(self.lengths(piece[a:b]), 0.0), b) for a, b in parts)
            total += value
            start += end if value else LONGEST // 2
        return total

    def text_evidence(self, text: str | None) -> float:
        known, total = self._known, 0.0
        for word in LETTERS.findall((text or "").lower()):
            value = known.get(word)
            if value is None:
                value = self.word_evidence(word)
                if len(known) >= CACHED_WORDS:
                    known.clear()
                if len(word) <= LONGEST:
                    known[word] = value
            total += value
        return total


def _examples(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> DataFrame:
    """Text and label of a bounded sample: the first ``most`` labelled rows of each class by a hash of the id."""
    chosen = None
    for value, n in ((1, most), (0, 2 * most)):
        rows = labels.where(F.col(label_col) == value).select(F.col(id_col).alias("_id"), F.lit(value).alias("_toxic"))
        rows = rows.orderBy(F.xxhash64("_id"), "_id").limit(n)
        chosen = rows if chosen is None else chosen.union(rows)
    return stored(
        docs.join(F.broadcast(chosen), docs[id_col] == chosen["_id"]).select(
            docs[text_col].alias("text"), F.col("_toxic").alias("toxic")
        ).where(F.col("text").isNotNull()).distinct(),
        "toxicity-examples",
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    """``(word, toxic, ordinary)``: in how many different surroundings a word occurs in either class.

    A passage that many examples share counts once, however often it was copied.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    near = F.transform("words", lambda w, i: F.struct(
        w.alias("word"),
        F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("around"),
    ))
    return (
        examples.select("toxic", words.alias("words")).select("toxic", F.inline(near))
        .where(F.length("word") >= SHORTEST).distinct()
        .groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")
        )
    )


def _surprise(t: Column, o: Column, share: float) -> Column:
    """Log likelihood ratio of ``t`` toxic among ``t + o`` occurrences against the expected ``share``."""
    part = lambda x, s: F.when(x > 0, x * F.log(x / (t + o) / F.lit(s))).otherwise(0.0)
    return part(t, share) + part(o, 1 - share)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    most_examples: int = 4000, most_toxic_words: int = 2_000, most_ordinary_words: int = 20_000,
) -> ToxicityModel:
    """Trains on at most ``most_examples`` toxic and twice as many ordinary documents.

    The dictionaries are made from the ``most_toxic_words`` and
    ``most_ordinary_words`` that occur most in these examples, several times what
    they have room for; the thresholds are calibrated on all words.

    ``labels`` names the documents to learn from, with 1 for toxic and 0 for
    ordinary; other labels and ids without a document are ignored.  Without
    examples of both classes the model gives every text the score 0.
    """
    examples = _examples(docs, labels, id_col, text_col, label_col, most_examples)
    counts = stored(_word_counts(examples), "word-counts")
    totals = counts.agg(F.sum("toxic").alias("t"), F.sum("ordinary").alias("o"), F.count(F.lit(1)).alias("words")).first()
    if not totals["t"] or not totals["o"]:
        return ToxicityModel(b"", b"")
    share = totals["t"] / (totals["t"] + totals["o"])
    # Typical of toxic text: more frequent there than chance explains for any of that many words.
    rate = F.col("toxic") / (F.col("toxic") + F.col("ordinary"))
    typical = (
        counts.where((rate > min(2 * share, 0.9)) & (_surprise(F.col("toxic"), F.col("ordinary"), share) >= math.log(totals["words"])))
        .orderBy(F.desc("toxic"), "word").limit(most_toxic_words).collect()
    )
    usual = counts.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(most_ordinary_words).collect()
    if not typical:
        return ToxicityModel(b"", b"")
    model = ToxicityModel(
        train_dictionary([(r["word"], min(int(r["toxic"]), 10)) for r in typical], TOXIC_BYTES),
        train_dictionary([(r["word"], 1) for r in usual], ORDINARY_BYTES),
    )

    context = docs.sparkSession.sparkContext
    untuned = context.broadcast(model)

    @pandas_udf("length int, toxic_length int, ordinary_length int")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        untuned.value.prepare()
        for words in batches:
            found = [untuned.value.lengths(w) for w in words]
            yield pd.DataFrame(found, columns=["length", "toxic_length", "ordinary_length"])

    cells = (
        counts.where(F.length("word") <= LONGEST).select(lengths("word").alias("at"), "toxic", "ordinary").groupBy("at")
        .agg(F.sum("toxic").alias("t"), F.sum("ordinary").alias("o"))
        .where((F.col("t") > 0) & (_surprise(F.col("t"), F.col("o"), share) > 5)).collect()
    )
    for r in cells:
        weight = math.log((r["t"] + 0.5) / totals["t"]) - math.log((r["o"] + 0.5) / totals["o"])
        if weight > 1:
            model.evidence[tuple(r["at"])] = weight

    tuned = context.broadcast(model)
    seen = examples.select("toxic", _evidence(tuned)("text").alias("evidence")).collect()
    model.threshold = best_threshold([r["evidence"] for r in seen], [r["toxic"] for r in seen])
    return model


def best_threshold(values: list[float], labels: list[int]) -> float:
    """The middle of the range of cuts with the fewest examples on the wrong side, an ordinary one counting twice."""
    order = np.argsort(values, kind="stable")
    v, y = np.asarray(values, float)[order], np.asarray(labels)[order]
    cuts = np.append(v, v[-1] + 2 * SOFTNESS)
    wrong = np.append(0, np.cumsum(y == 1)) + 2 * np.append(np.cumsum((y == 0)[::-1])[::-1], 0)
    first = np.append(True, v[1:] > v[:-1])  # a cut cannot part equal values
    usable = np.append(first, True)
    wrong = np.where(usable, wrong, wrong.max() + 1)
    best = np.flatnonzero(wrong == wrong.min())
    low = v[best[0] - 1] if best[0] else v[0] - 2 * SOFTNESS
    return float((low + cuts[best[-1]]) / 2)


def _evidence(shared):
    @pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shared.value.prepare()
        for texts in batches:
            yield pd.Series([shared.value.text_evidence(t) for t in texts], dtype="float64")

    return evidence


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """A column with the score of each text, from 0 to 1; 0.5 and more means toxic.

    The score depends on the whole text and nothing else.  NULL, empty and
    blank texts get the score of a text without evidence.
    """
    if model.threshold == math.inf:
        return F.lit(0.0)
    evidence = _evidence(docs.sparkSession.sparkContext.broadcast(model))(F.col(text_col))
    return 1 / (1 + F.exp((F.lit(model.threshold) - evidence) / SOFTNESS))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is below 0.5; columns unchanged."""
    return docs.where(toxicity_score(docs, model, text_col) < 0.5)
