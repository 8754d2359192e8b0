"""Reorders texts so that a model learns to fill in their middle.

A text is cut twice, between code points, and written as prefix, suffix and
middle, each after a marker.  UTF-8 characters vary in length, so a cut after
so many characters must be turned into a place among the bytes.  A learned index
does that for a whole batch of texts at once: straight lines follow the byte
offsets of all character boundaries closely, and one stored byte per boundary
corrects the prediction exactly.

The cuts depend on a seed and the document's id only, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cohortscope.llm.common import free_name

MARKERS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle
MOST_ERROR = 127  # of a predicted offset, in bytes: its correction fits into one
BLOCK_BYTES = 1 << 22  # text indexed at once; a longer text is a block of its own


class BoundaryIndex:
    """Byte offset of the n-th character boundary, from fitted lines and stored corrections."""

    def __init__(self, offsets: np.ndarray):
        firsts, slopes, corrections = [], [], []
        start, length = 0, len(offsets)
        while start < len(offsets):
            slope, error, length = self._longest_line(offsets, start, length)
            firsts.append(start)
            slopes.append(slope)
            corrections.append(error.astype(np.int8))
            start += length
            length *= 2
        self.firsts, self.slopes = np.array(firsts), np.array(slopes)
        self.origins = offsets[self.firsts]
        self.corrections = np.concatenate(corrections)

    @staticmethod
    def _longest_line(offsets: np.ndarray, start: int, length: int) -> tuple[float, np.ndarray, int]:
        """Slope, errors and length of a line from ``start`` that is off by at most :data:`MOST_ERROR`.

        Halves the length until a line fits; two boundaries always do.
        """
        length = min(length, len(offsets) - start)
        while True:
            part = offsets[start : start + length] - offsets[start]
            slope = part[-1] / max(length - 1, 1)
            error = part - np.rint(slope * np.arange(length)).astype(np.int64)
            if np.abs(error).max() <= MOST_ERROR:
                return slope, error, length
            length = (length + 1) // 2

    def offset(self, boundary: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.firsts, boundary, side="right") - 1
        predicted = np.rint(self.slopes[line] * (boundary - self.firsts[line])).astype(np.int64)
        return self.origins[line] + predicted + self.corrections[boundary]


def cut_texts(texts: pa.Array, h1: np.ndarray, h2: np.ndarray) -> tuple[np.ndarray, list[tuple[bytes, bytes, bytes]]]:
    """Character counts ``(prefix, middle)`` and the three parts of every text.

    A text of n characters is cut after ``h1 % (n + 1)`` and ``h2 % (n + 1)``
    characters, the smaller first.
    """
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    counts, parts = np.empty((len(texts), 2), np.int64), []
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, side="right")) - 1, first + 1)
        raw = content[ends[first] : ends[last]].to_pybytes() if content else b""
        at = ends[first : last + 1] - ends[first]
        starts = np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)  # all bytes but those that continue a character
        boundaries = np.append(starts, len(raw))
        index = BoundaryIndex(boundaries)
        before = np.searchsorted(boundaries, at)
        n = np.diff(before)
        cuts = np.sort([h1[first:last] % (n + 1), h2[first:last] % (n + 1)], axis=0)
        counts[first:last] = np.stack([cuts[0], cuts[1] - cuts[0]], axis=1)
        one, two = index.offset(before[:-1] + cuts)
        parts += [(raw[a:b], raw[b:c], raw[c:d]) for a, b, c, d in zip(at.tolist(), one.tolist(), two.tolist(), at[1:].tolist())]
        first = last
    return counts, parts


def _rearranged(markers: tuple[str, str, str]):
    p, s, m = (marker.encode() for marker in markers)

    @arrow_udf("prefix_chars long, middle_chars long, output string")
    def rearrange(texts: pa.Array, h1: pa.Array, h2: pa.Array, suffix_first: pa.Array) -> pa.Array:
        counts, parts = cut_texts(texts, h1.to_numpy(), h2.to_numpy())
        written = [
            s + suffix + p + prefix + m + middle if swap else p + prefix + s + suffix + m + middle
            for (prefix, middle, suffix), swap in zip(parts, suffix_first.to_pylist())
        ]
        return pa.StructArray.from_arrays(
            [pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array(written, pa.binary()).cast(pa.string())],
            ["prefix_chars", "middle_chars", "output"],
        )

    return rearrange


def fill_in_middle(
    docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20,
    markers: tuple[str, str, str] = MARKERS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Of all texts, ``percent`` in a hundred are rearranged, and of those
    ``suffix_first_percent`` have the form ``spm`` (suffix, prefix, middle), the
    others ``psm``.  The rest stay ``plain``, as do empty texts and texts that
    contain a marker; NULL counts as empty.  Rows with equal ids (NULL is an id
    too) are cut at the same shares of their length.  Columns of ``docs`` named
    like the new ones are replaced.
    """
    docs = docs.drop("n", "form", "prefix_chars", "middle_chars", "output")
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    number = lambda k: F.conv(F.substring(digest, 8 * k - 7, 8), 16, 10).cast("long")
    marked = F.contains(text, F.lit(markers[0])) | F.contains(text, F.lit(markers[1])) | F.contains(text, F.lit(markers[2]))
    form = (
        F.when((text == "") | marked | (number(3) % 100 >= percent), "plain")
        .when(number(4) % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    formed = docs.withColumn("form", form)
    cut = F.col("form") != "plain"
    moved = _rearranged(markers)(F.when(cut, text), number(1), number(2), F.col("form") == "spm")
    name = free_name(docs, "moved")
    done, part = formed.withColumn(name, moved), lambda field: F.when(cut, F.col(name)[field])
    return done.select(
        *docs.columns, F.length(text).cast("long").alias("n"), "form", part("prefix_chars").alias("prefix_chars"),
        part("middle_chars").alias("middle_chars"), F.coalesce(part("output"), text).alias("output"),
    )


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    between = "|".join(rf"\Q{marker}\E" for marker in markers)
    part = lambda k: F.get(F.split(output, between), F.lit(k))  # part 0 is empty, as outputs start with a marker
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )
