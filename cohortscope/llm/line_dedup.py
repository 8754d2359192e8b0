"""Removes lines that many documents share, keeping them in one document each.

Every long line becomes a row of hashes.  The rows are range-partitioned by
hash and sorted by document and position within it, so a task streams over them
and sees the document that keeps a line first.  A line too frequent for one
partition is split between several; what its neighbours must know about it is
one row per partition edge.

No text is moved: the result is a compressed bitmap per document that says
which of its lines stay.  :func:`kept_text` applies it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from cohortscope.llm.common import ascii_lower, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_hashes(docs: DataFrame, min_chars: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, row, at, h, g)``: place and 96-bit hash of every line with at least ``min_chars`` characters.

    Lines are compared without outer white space and with A-Z in lower case.
    ``row`` is a hash of id and text, which tells documents with equal ids apart.
    """
    lines = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"),
        F.posexplode(F.split(ascii_lower(F.col(text_col)), "\n")).alias("at", "line"),
    )
    key = F.btrim("line", F.lit(WHITE_SPACE))
    return lines.select("id", "row", "at", key.alias("key")).where(F.length("key") >= min_chars).select(
        "id", "row", "at", F.xxhash64("key").alias("h"), F.hash("key").alias("g")
    )


def repeated_lines(min_documents: int):
    """A function over the sorted batches of one partition that yields the lines to drop.

    It yields three kinds of rows.  ``settled`` ones are dropped for certain.
    Lines of the partition's first and last hash may have more documents in
    another partition: they come unsettled, ``lead`` marking those of the
    first document here.  ``docs`` is filled only in one closing row for either
    hash, with its number of documents in this partition.
    """

    def rows(batch: pa.RecordBatch, chosen: np.ndarray, settled: bool, lead: np.ndarray | None = None) -> pa.RecordBatch:
        picked = batch.filter(pa.array(chosen))
        n = picked.num_rows
        lead = np.zeros(n, dtype=bool) if lead is None else lead[chosen]
        columns = [*picked.columns, pa.repeat(settled, n), pa.array(lead), pa.nulls(n, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "settled", "lead", "docs"])

    def edge(row: pa.RecordBatch, docs: int) -> pa.RecordBatch:
        columns = [*row.columns, pa.array([False]), pa.array([False]), pa.array([docs], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, [*row.schema.names, "settled", "lead", "docs"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None  # first and latest row of the partition
        first_docs = docs = 0  # documents seen with the hash of either
        waiting: list[pa.RecordBatch] = []  # lines of the current hash, dropped once enough documents have it
        for batch in batches:
            if not batch.num_rows:
                continue
            joined = batch if last is None else pa.Table.from_batches([last, batch]).combine_chunks()
            h, g, row = (joined[name].to_numpy() for name in ("h", "g", "row"))
            new_hash = (h[1:] != h[:-1]) | (g[1:] != g[:-1])
            new_doc = new_hash | (row[1:] != row[:-1])
            if last is None:
                first = batch.slice(0, 1)
                new_hash, new_doc = np.append(True, new_hash), np.append(True, new_doc)
            starts = np.flatnonzero(new_hash)
            run = np.cumsum(new_hash)  # 0 goes on from the batch before
            seen = np.cumsum(new_doc)
            place = seen - np.append(1 - docs, seen[starts])[run]  # documents with this hash before the row's own
            ends = np.append(starts, batch.num_rows) - 1
            run_docs = np.where(ends >= 0, place[ends] + 1, docs)
            enough = run_docs >= min_documents

            at_start = (batch["h"].to_numpy() == first["h"][0].as_py()) & (batch["g"].to_numpy() == first["g"][0].as_py())
            if at_start.any():
                first_docs = int(place[at_start][-1]) + 1
                yield rows(batch, at_start, settled=False, lead=place == 0)
            later = ~at_start & (place > 0)
            yield rows(batch, later & enough[run], settled=True)
            if enough[0]:
                yield from waiting
            if enough[0] or len(run_docs) > 1:
                waiting = []
            if not enough[-1]:
                waiting.append(rows(batch, later & (run == run[-1]), settled=True))
            docs, last = int(run_docs[-1]), batch.slice(batch.num_rows - 1)
        if first is None:
            return
        yield edge(first, first_docs)
        if (first["h"], first["g"]) != (last["h"], last["g"]):
            yield edge(last, docs)
            for batch in waiting:
                yield batch.set_column(batch.schema.get_field_index("settled"), "settled", pa.repeat(False, batch.num_rows))

    return stream


@arrow_udf(T.BinaryType())
def keep_bitmap(dropped: pa.Array) -> pa.Array:
    """One bit per line, 0 where dropped, compressed with zlib; lines after the last bit stay."""
    bitmaps = []
    for places in dropped:
        places = places.values.to_numpy()
        keep = np.ones((places.max() // 8 + 1) * 8, dtype=bool)
        keep[places] = False
        bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(bitmaps, pa.binary())


@arrow_udf(T.StringType())
def _apply_bitmap(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    kept = []
    for text, bitmap in zip(texts, bitmaps):
        if not text.is_valid:
            kept.append(None)
            continue
        lines = text.as_py().split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))
        dropped = set(np.flatnonzero(keep == 0).tolist())
        kept.append("\n".join([line for i, line in enumerate(lines) if i not in dropped]))
    return pa.array(kept, pa.string())


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that the bitmap ``keep`` leaves, joined by line ends; all where it is NULL."""
    return F.coalesce(_apply_bitmap(F.when(keep.isNotNull(), text), keep), text)


def shared_line_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and the bitmap ``keep`` (NULL where every line stays).

    A line is dropped if it has ``min_chars`` characters and occurs in
    ``min_documents`` documents, except in the one with the largest id, which
    keeps all its copies.  NULL ids count as smaller than all others; rows with
    equal ids but different texts are different documents, and full repeats of
    a row are treated alike.  NULL and empty texts are one empty line.  Columns
    of ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped", "keep")
    largest_first = F.col("id").desc_nulls_last()
    lines = stored(line_hashes(docs, min_chars, id_col, text_col), "line-hashes")
    by_hash = (
        lines.repartitionByRange("h", "g", largest_first, "row")
        .sortWithinPartitions("h", "g", largest_first, "row", "at")
        .withColumn("part", F.spark_partition_id())
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in by_hash.schema) + ", settled boolean, lead boolean, docs long"
    found = stored(by_hash.mapInArrow(repeated_lines(min_documents), schema), "repeated-lines")

    # At most two rows per partition, so the table is small enough to broadcast.
    edges = (
        found.where("docs IS NOT NULL").groupBy("h", "g")
        .agg(F.sum("docs").alias("all_docs"), F.min("part").alias("first_part")).where(F.col("all_docs") >= min_documents)
    )
    unsettled = found.where("docs IS NULL AND NOT settled").join(F.broadcast(edges), ["h", "g"])
    dropped = found.where("docs IS NULL AND settled").select("id", "row", "at").union(
        unsettled.where("NOT (lead AND part = first_part)").select("id", "row", "at")
    )
    bitmaps = dropped.groupBy(F.col("id").alias("_id"), F.col("row").alias("_row")).agg(F.collect_set("at").alias("_at")).select(
        "_id", "_row", F.size("_at").cast("long").alias("n_dropped"), keep_bitmap("_at").alias("keep")
    )
    same = docs[id_col].eqNullSafe(bitmaps["_id"]) & (F.xxhash64(docs[id_col], docs[text_col]) == bitmaps["_row"])
    n_lines = F.size(F.split(F.coalesce(docs[text_col], F.lit("")), "\n")).cast("long")
    return docs.join(bitmaps, same, "left").select(
        *[docs[c] for c in docs.columns], n_lines.alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "keep",
    )
