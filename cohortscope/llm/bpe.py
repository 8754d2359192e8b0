"""Encodes and decodes texts with an existing BPE vocabulary.

A word is merged on two short arrays: the boundaries of its parts and the rank
of the merge between each part and the next.  The lowest rank is looked up, its
boundary deleted, and the ranks of the neighbours refreshed, until no merge is
left.  Every distinct word is merged once per task.  Very long words, where
scanning would take quadratic time, use a heap over the same boundaries.

The vocabulary file has the format of the ``tokenizers`` library: lower-cased
text in NFC, words split by a pattern, bytes written as printable characters,
and a suffix on the last part of a word.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

LONG_WORD = 200  # characters from which a heap replaces the scan
CACHED_WORDS = 100_000  # in each of two tables
NO_MERGE = 1 << 60

# White space and words as the vocabulary's normalizer and splitter define them.
SPACES = regex.compile(r"\p{White_Space}+")
TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def printable_bytes() -> list[str]:
    """The character that stands for each byte: itself where printable, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Vocabulary:
    """Ids, merges and special tokens of a vocabulary file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks: dict[tuple[str, str], int] = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.bytes = printable_bytes()
        self.id_bytes: dict[str, bytes] = {text: i.to_bytes(4, "little") for text, i in self.ids.items()}
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """The parts of one word, given its characters with the suffix on the last."""
        return self._merge_long(symbols) if len(symbols) > LONG_WORD else self._merge_short(symbols)

    def _merge_short(self, symbols: list[str]) -> list[str]:
        rank_of = self.ranks.get
        word = "".join(symbols)
        bounds = [0, *accumulate(map(len, symbols))]
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(symbols, symbols[1:])]
        while ranks:
            low = min(ranks)
            if low == NO_MERGE:
                break
            k = ranks.index(low)
            del bounds[k + 1], ranks[k]
            start, end = bounds[k], bounds[k + 1]
            merged = word[start:end]
            if k:
                ranks[k - 1] = rank_of((word[bounds[k - 1] : start], merged), NO_MERGE)
            if k < len(ranks):
                ranks[k] = rank_of((merged, word[end : bounds[k + 2]]), NO_MERGE)
        return [word[start:end] for start, end in zip(bounds, bounds[1:])]

    def _merge_long(self, symbols: list[str]) -> list[str]:
        parts: list[str | None] = list(symbols)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        rank_of = self.ranks.get
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := rank_of((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue  # one of the two has been merged since
            parts[i], parts[j] = a + b, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and (r := rank_of((parts[left], parts[right]))) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return [p for p in parts if p is not None]

    def word(self, text: str) -> bytes:
        """Ids (little-endian unsigned 32-bit) of a piece of text without white space.

        When the table of known words is full, a new one is begun and the old one
        kept beside it.  Words still in use move over, so frequent ones stay known.
        """
        known = self.words.get(text) or self.older_words.get(text)
        if known is None:
            pieces = [text] if text.isalpha() else TOKENS.findall(text)
            if len(pieces) == 1:
                symbols = [self.bytes[b] for b in text.encode()]
                symbols[-1] += self.suffix
                known = b"".join([self.id_bytes[t] for t in self.merge(symbols)])
            else:
                known = b"".join(map(self.word, pieces))
        if len(text) <= LONG_WORD:
            if len(self.words) >= CACHED_WORDS:
                self.older_words, self.words = self.words, {}
            self.words[text] = known
        return known

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.  Special tokens written in the text keep their ids."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._encode_plain(text)
        ids = []
        for piece in self.special_pattern.split(text):
            special = self.special.get(piece)
            ids.append(self._encode_plain(piece) if special is None else special.to_bytes(4, "little"))
        return b"".join(ids)

    def _encode_plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        # Letter by letter where the whole text would get a final sigma.
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        word = self.word
        return b"".join([self.words.get(w) or word(w) for w in SPACES.split(text) if w])


class Decoder:
    """Token texts by id, from the content of a vocabulary file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        everything = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = np.full(max(everything.values(), default=-1) + 1, "", dtype=object)
        for text, i in everything.items():
            self.texts[i] = text

    def decode(self, ids: bytes) -> str:
        """The token texts joined by blanks; the vocabulary names no other way to join them."""
        return " ".join(self.texts[np.frombuffer(ids, "<u4")])


def read_vocabulary(path: str | None = None) -> str:
    """The content of a vocabulary file; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encoder(docs: DataFrame, vocabulary: str):
    """A function from a text column to a binary column of token ids.

    Ids are little-endian unsigned 32-bit integers, ready for
    ``numpy.frombuffer(ids, "<u4")``.  NULL counts as empty text, which has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = Vocabulary(shared.value)
        for texts in batches:
            yield pa.array([vocab.encode(t.as_py() or "") for t in texts], pa.binary())

    return encode


def decoder(docs: DataFrame, vocabulary: str):
    """A function from a binary column of token ids to a text column; NULL stays NULL."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = Decoder(shared.value)
        for ids in batches:
            yield pa.array([texts.decode(i.as_py()) if i.is_valid else None for i in ids], pa.string())

    return decode


def round_trip(docs: DataFrame, vocabulary: str):
    """A function from a text column to ``token_ids`` and the text ``decoded`` from them.

    One Python worker does both, which takes half the memory of two functions in a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("token_ids binary, decoded string")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab, decoder = Vocabulary(shared.value), Decoder(shared.value)
        for texts in batches:
            ids = [vocab.encode(t.as_py() or "") for t in texts]
            decoded = [decoder.decode(i) for i in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["token_ids", "decoded"])

    return code


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (see :func:`encoder`) and ``n_tokens``.

    Columns of ``docs`` that have these names are replaced.  Other columns,
    repeated rows and NULL values pass unchanged.
    """
    ids = encoder(docs, vocabulary)(F.col(text_col))
    return docs.withColumn("token_ids", ids).withColumn("n_tokens", token_count(F.col("token_ids")))


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
