"""Near-duplicate texts by SimHash fingerprints compared at the anchors of a covering code.

A fingerprint holds the majority of every bit over the hashes of the text's
word shingles, so texts that share most shingles get fingerprints a few bits
apart.  To find all pairs within ``max_bits`` without comparing everything:

1. The 64 bits are cut into segments so that a pair within ``max_bits`` differs
   by at most one bit in one of them.
2. The anchors of a segment are the codewords of a perfect Hamming code.  Its
   covering radius is 1: every fingerprint lies at most one bit from exactly one
   anchor, its home.
3. A fingerprint is copied to every anchor within the covering radius plus one.
   By the triangle inequality the home anchor of each partner is among them.
4. Each anchor compares its homes with all fingerprints copied to it.

Distinct fingerprints are compared once however many texts share them, anchors
with many homes are split over tasks, and each task reports which fingerprints
it joined rather than every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortscope.llm.common import free_name, stored
from cohortscope.llm.components import (
    BLOCK_ROWS,
    connected_components,
    home_labels,
    linked_blocks,
    split_crowded,
)

SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned integer; a text without words has 0."""
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        upto = at + SHINGLES_AT_ONCE
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:upto], ends[at:upto])], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(majority.view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of ``text`` as a signed 64-bit integer."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return of(text)


def _segments(max_bits: int) -> tuple[int, int, int]:
    """Number of segments, bits of each, and bits of each that the Hamming code covers."""
    n = max_bits // 2 + 1
    width = 64 // n
    return n, width, (1 << ((width + 1).bit_length() - 1)) - 1


def anchors_of(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of every fingerprint, its home anchor of each segment in front.

    Returns a matrix with a row for each fingerprint and a mask of the entries
    that are anchors within reach; a codeword reaches no anchor but itself.
    """
    n_segments, width, covered = _segments(max_bits)
    positions = np.arange(1, covered + 1, dtype=np.int64)
    columns, valid = [], []
    for segment in range(n_segments):
        part = (prints >> np.uint64(segment * width)) & np.uint64((1 << covered) - 1)
        syndrome = np.zeros(len(prints), np.int64)
        for p in positions:
            syndrome ^= np.where((part >> np.uint64(p - 1)) & np.uint64(1), p, 0)
        flip = lambda p: np.where(p > 0, np.uint64(1) << np.maximum(p - 1, 0).astype(np.uint64), np.uint64(0))
        tag = np.uint64(segment) << np.uint64(58) if n_segments > 1 else np.uint64(0)
        columns.append((part ^ flip(syndrome)) | tag)
        valid.append(np.ones(len(prints), bool))
        for p in positions:
            other = syndrome ^ p  # flipping p and other together also gives a codeword
            columns.append((part ^ flip(np.full(len(prints), p)) ^ flip(other)) | tag)
            valid.append((syndrome > 0) & (other > p))
    return np.stack(columns, axis=1), np.stack(valid, axis=1)


def _spread(max_bits: int):
    per_segment = _segments(max_bits)[2] + 1

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                prints = batch.column(0).slice(at, 10_000).to_numpy(zero_copy_only=False).view(np.uint64)
                anchors, valid = anchors_of(prints, max_bits)
                row, column = np.nonzero(valid)
                yield pa.RecordBatch.from_arrays(
                    [anchors[row, column].view(np.int64), column % per_segment == 0, prints[row].view(np.int64)],
                    names=["anchor", "home", "fingerprint"],
                )

    return spread


def _compare(max_bits: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        waiting = 0
        for homes, rows in linked_blocks(batches, ["anchor", "part"]):
            own = homes["fingerprint"].to_numpy()
            near = rows["fingerprint"].to_numpy()
            for at in range(0, len(own), BLOCK_ROWS):
                some = own[at : at + BLOCK_ROWS]
                linked = np.bitwise_count((near[:, None] ^ some).view(np.uint64)) <= max_bits
                if np.count_nonzero(linked) <= len(some):
                    a, b = np.nonzero(linked)
                    pairs = np.stack([near[a], some[b]])
                else:
                    labels, of_rows = home_labels(linked)
                    hit = of_rows < len(some)
                    pairs = np.stack([np.append(near[hit], some), np.append(some[of_rows[hit]], some[labels])])
                pairs = pairs[:, pairs[0] != pairs[1]]
                if pairs.shape[1]:
                    found.append(pairs)
                    waiting += pairs.shape[1]
            if waiting > 50_000:
                yield pa.RecordBatch.from_arrays(list(np.concatenate(found, axis=1)), names=["a", "b"])
                found, waiting = [], 0
        if found:
            yield pa.RecordBatch.from_arrays(list(np.concatenate(found, axis=1)), names=["a", "b"])

    return compare


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``fingerprint`` at most ``max_bits`` apart.

    Fingerprints are connected exactly if a chain of pairs within ``max_bits``
    joins them; not every pair of a large group is listed.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    spread = prints.select("fingerprint").mapInArrow(_spread(max_bits), "anchor long, home boolean, fingerprint long")
    cells = split_crowded(spread, ["anchor"], F.xxhash64("fingerprint"))
    return (
        cells.repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", F.desc("home"))
        .mapInArrow(_compare(max_bits), "a long, b long")
    )


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int, *more: Column) -> DataFrame:
    """``(_id, fingerprint, *more, component, component_id)`` for every row; ``component`` tells groups apart whatever their ids."""
    prints = stored(
        docs.select(F.col(id_col).alias("_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"), *more),
        "fingerprints",
    )
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("_id").alias("first_id")), "distinct-fingerprints")
    links = fingerprint_links(distinct, max_bits)
    joined = distinct.join(
        connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.select("fingerprint", "component").join(firsts, "component")
    return prints.join(named, "fingerprint")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id among the texts reachable over pairs of
    fingerprints at most ``max_bits`` apart, the text itself included.

    NULL, empty and blank texts have fingerprint 0 and link like any other.
    Texts of fewer than ``shingle_words`` words are one shingle.  Repeated rows
    stay and share their group; a NULL id never names a group unless all ids of
    the group are NULL.  Other columns of ``docs`` are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits).select(F.col("_id").alias(id_col), "fingerprint", "component_id")


def without_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with the document of the smallest id of each group of near copies; columns unchanged.

    One row of every group stays, also where ids are NULL or shared by different
    texts.  A row without an id stays only if its whole group has none.
    """
    text_hash, name = F.xxhash64(text_col), free_name(docs, "_hash")
    kept = (
        _grouped(docs, id_col, text_col, shingle_words, max_bits, text_hash.alias("_hash"))
        .groupBy("component").agg(F.min(F.struct(F.col("_id").isNull().alias("unnamed"), "_id", "_hash")).alias("first"))
        .select(F.col("first._id").alias("_kept_id"), F.col("first._hash").alias("_kept_hash"))
    )
    hashed = docs.withColumn(name, text_hash)
    same = hashed[id_col].eqNullSafe(kept["_kept_id"]) & (hashed[name] == kept["_kept_hash"])
    return hashed.join(kept, same, "left_semi").dropDuplicates([id_col, name]).drop(name)
