"""Scores texts by the probability of all their segmentations into subwords.

The pieces come from an existing subword vocabulary.  Their probabilities are
estimated from the training texts.  A word can be cut into pieces in many ways,
which form a lattice; a forward recursion in log space adds up the probability
of all paths.  A text's probability is the product over its words and the end.

Words, not texts, pass through the lattice: every distinct word of the corpus is
counted and scored once, in a table spread over the cluster.  The most frequent
words go to every task, which settles most of a text on the spot; the others
are joined to the table by shuffle.  Next to the lattice score stands a smoothed
word unigram score from the same table.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortscope.llm.common import stored

FREQUENT_WORDS = 150_000  # sent to every task
COUNTED_AT_ONCE = 300_000  # distinct words a task holds before it passes their counts on
WORD_START = "▁"


def read_pieces(path: str | None = None) -> bytes:
    """The content of a subword vocabulary; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def words_in(text: str | None) -> list[bytes]:
    """Words in UTF-8, A-Z in lower case; only ASCII white space separates them."""
    return (text or "").encode().lower().split()


class Lattice:
    """Natural log probabilities of the pieces, and of words over all segmentations."""

    def __init__(self, vocabulary: sentencepiece.SentencePieceProcessor, counts: np.ndarray):
        logs = np.log((counts + 1) / (counts.sum() + len(counts)))
        self.end = float(logs[vocabulary.eos_id()])
        self.pieces: dict[str, float] = {}
        self.bytes = [-math.inf] * 256
        for i in range(len(counts)):
            if vocabulary.is_byte(i):
                self.bytes[int(vocabulary.id_to_piece(i)[3:-1], 16)] = float(logs[i])
            elif not vocabulary.is_control(i) and not vocabulary.is_unknown(i):
                self.pieces[vocabulary.id_to_piece(i)] = float(logs[i])
        self.longest = max(map(len, self.pieces), default=1)

    def word(self, word: str) -> float:
        """Log of the summed probability of every way to cut ``word`` into pieces."""
        text = WORD_START + word
        piece, longest, exp = self.pieces.get, self.longest, math.exp
        reached = [0.0]
        for end in range(1, len(text) + 1):
            paths = []
            for start in range(max(0, end - longest), end):
                p = piece(text[start:end])
                if p is not None:
                    paths.append(reached[start] + p)
            if piece(text[end - 1]) is None:  # characters without a piece are spelled in bytes
                paths.append(reached[end - 1] + sum(self.bytes[b] for b in text[end - 1].encode()))
            top = max(paths)
            reached.append(top + math.log(sum([exp(p - top) for p in paths])) if len(paths) > 1 else top)
        return reached[-1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of every word, over all texts and over those to learn from."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())

    def out() -> pa.RecordBatch:
        words = list(seen[0] | seen[1])
        counts = [pa.array([c[w] for w in words], pa.int64()) for c in (seen[1], seen[0] + seen[1])]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *counts], names=["word", "n", "everywhere"])

    for batch in batches:
        for text, learn in zip(batch.column(0), batch.column(1).to_pylist()):
            seen[learn].update(words_in(text.as_py()))
            if len(seen[0]) + len(seen[1]) > COUNTED_AT_ONCE:
                yield out()
                seen[0].clear(), seen[1].clear()
    yield out()


def word_table(docs: DataFrame, text_col: str, learn: Column) -> DataFrame:
    """``(word, n, everywhere)``: how often each word occurs where ``learn`` holds, and in all texts."""
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    parts = texts.mapInArrow(_count_words, "word string, n long, everywhere long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("everywhere").alias("everywhere"))


def piece_counts(words: DataFrame, vocabulary: bytes, texts: int) -> np.ndarray:
    """How often each piece occurs in the training words, each cut as the vocabulary itself would; ends included."""
    shared = words.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        total = np.zeros(pieces.get_piece_size(), np.int64)
        for batch in batches:
            cut = pieces.encode(batch["word"].tolist(), num_threads=1)
            ids = np.fromiter((i for word in cut for i in word), np.int64)
            np.add.at(total, ids, np.repeat(batch["n"].to_numpy(), [len(word) for word in cut]))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"piece": used, "n": total[used]})

    rows = words.where("n > 0").select("word", "n").mapInPandas(count, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    counts = np.zeros(pieces.get_piece_size())
    for r in rows.collect():
        counts[r["piece"]] = r["n"]
    counts[pieces.eos_id()] += texts
    return counts


def _settle_frequent(shared):
    names = ["row", "id", "word", "n", "known", "base", "lattice"]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with the sums over its frequent words, and one per other word of the text."""
        base_of, lattice_of = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                place, words, counts, sums = [], [], [], []
                for k, text in enumerate(some.column(2)):
                    found = Counter(words_in(text.as_py()))
                    known, base, lattice, n = 0, 0.0, 0.0, 0
                    for word, times in found.items():
                        b = base_of.get(word)
                        if b is None:
                            place.append(k)
                            words.append(word)
                            counts.append(times)
                        else:
                            base += times * b
                            lattice += times * lattice_of[word]
                            known += times * (b > 0)
                        n += times
                    sums.append((n, known, base, lattice))
                n, known, base, lattice = map(list, zip(*sums)) if sums else ([], [], [], [])
                rows = pa.array([*range(some.num_rows), *place], pa.int64())
                rest = len(place)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0).take(rows), some.column(1).take(rows),
                        pa.array([None] * some.num_rows + words, pa.string()), pa.array(n + counts, pa.int64()),
                        pa.array(known + [0] * rest, pa.int64()), pa.array(base + [0.0] * rest, pa.float64()),
                        pa.array(lattice + [0.0] * rest, pa.float64()),
                    ],
                    names=names,
                )

    return settle


def lattice_scores(
    docs: DataFrame, vocabulary: bytes, learn: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Scores of every row of ``docs``, learned from the rows where ``learn`` holds.

    Columns: ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in the training texts), ``train_tokens``, ``base_score`` (log10
    probability by word counts with one added to each) and ``score`` (log10
    probability by the subword lattice).

    NULL, empty and blank texts consist of the end alone.  Repeated rows are
    scored, and learned from, one by one.  NULL in ``learn`` counts as false.
    If there is nothing to learn from, all pieces are equally likely.
    """
    words = stored(word_table(docs, text_col, learn), "words")
    texts = docs.where(learn).count()
    row = words.agg(F.sum("n").alias("n"), F.sum((F.col("n") > 0).cast("long")).alias("v")).first()
    tokens, kinds = (row["n"] or 0) + texts, (row["v"] or 0) + (texts > 0)
    norm = math.log10(tokens + kinds + 1)

    context = docs.sparkSession.sparkContext
    lattice = Lattice(sentencepiece.SentencePieceProcessor(model_proto=vocabulary), piece_counts(words, vocabulary, texts))
    shared_lattice = context.broadcast(lattice)

    @pandas_udf("double")
    def word_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = shared_lattice.value.word
        for batch in batches:
            yield pd.Series([score(w) / math.log(10) for w in batch], dtype="float64")

    scored = stored(
        words.select("word", "everywhere", F.log10(F.col("n") + 1).alias("word_base"), word_score("word").alias("word_lattice")),
        "scored-words",
    )
    top = scored.orderBy(F.desc("everywhere"), "word").limit(FREQUENT_WORDS).toPandas()
    keys = [w.encode() for w in top["word"]]
    frequent = context.broadcast((dict(zip(keys, top["word_base"].tolist())), dict(zip(keys, top["word_lattice"].tolist()))))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    parts = stored(
        rows.mapInArrow(
            _settle_frequent(frequent),
            f"row long, id {id_type}, word string, n long, known long, base double, lattice double",
        ),
        "text-parts",
    )
    whole = parts.where(F.col("word").isNull()).select("row", "id", "n", "known", "base", "lattice")
    times = F.col("n")
    rest = parts.where(F.col("word").isNotNull()).join(scored, "word").groupBy("row").agg(
        F.sum(F.when(F.col("word_base") > 0, times).otherwise(0)).alias("rest_known"),
        F.sum(times * F.col("word_base")).alias("rest_base"),
        F.sum(times * F.col("word_lattice")).alias("rest_lattice"),
    )
    add = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    n_tokens = F.col("n") + 1
    return whole.join(rest, "row", "left").select(
        F.col("id").alias(id_col), n_tokens.alias("n_tokens"), (add("known", "rest_known") + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (add("base", "rest_base") + math.log10(texts + 1) - n_tokens * norm).alias("base_score"),
        (add("lattice", "rest_lattice") + lattice.end / math.log(10)).alias("score"),
    )
