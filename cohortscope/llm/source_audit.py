"""Shows how far the sources of each language differ in the words they use.

Every source of a language has a share of each term.  Two sources differ by the
sum over all terms of (p - q)^2 / (p + q), which needs every cell of the matrix
of sources and terms.  Most cells are empty, so the matrix is stored as a
quadtree that splits each square in four and stops at empty ones.  Pairs of
sources walk down the tree together: where both are empty, all terms of the
square cost the same and are priced at once; only squares with counts are
compared cell by cell.

Spark deals the terms to blocks of columns.  A block is a task's work, and the
differences found in the blocks add up.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.common import stored

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")  # ASCII letters and all other scripts, as UTF-8
SCALE = 1_000_000_000  # what all shares of a source add up to, roughly
HELD_TERMS = 1_000_000  # different terms per document, summed up, before a task hands its counts on
BLOCK_TERMS = 4096  # columns that a task compares
BAND_SOURCES = 512  # rows; more sources are compared band by band
LEAF = 8  # side of the smallest square
LEAVES_AT_ONCE = 4096


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, source, term, count, docs)`` of the documents of a task, added up in parts.

    Every source also gets one row with an empty term, so that those without terms are known.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("count", pa.int64()), ("docs", pa.int64())])
    counts: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    held = 0

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, docs) in counts.items():
            n = len(occurrences) + 1
            columns = [
                pa.repeat(pa.scalar(lang, pa.string()), n), pa.repeat(pa.scalar(source, pa.string()), n),
                pa.array([b"", *occurrences], pa.binary()), pa.array([0, *occurrences.values()], pa.int64()),
                pa.array([0, *map(docs.__getitem__, occurrences)], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[name] for name in ("lang", "source", "text"))):
            terms = Counter(found[0] for found in TERM.finditer(text.as_py().lower()))
            occurrences, docs = counts[lang.as_py(), source.as_py()]
            occurrences.update(terms)
            docs.update(terms.keys())
            held += len(terms)
            if held >= HELD_TERMS:
                yield from hand_on()
                held = 0
    yield from hand_on()


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term, 1 and more, in parts of :data:`SCALE`; exact for counts of any size."""
    parts = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return (F.call_function("div", parts, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")) + 1).cast("long")


def difference(p, q):
    """(p - q)^2 / (p + q), rounded down, of whole-number arrays."""
    return (p - q) ** 2 // (p + q)


def pair_differences(shares: np.ndarray, filled: np.ndarray, empty: np.ndarray, bands: int) -> np.ndarray:
    """Sum over all columns of the difference between every two rows.

    ``shares`` is the matrix, ``filled`` says which cells have a count, and
    ``empty`` is the share of a row's other cells.  With two bands, rows of the
    first half are compared with those of the second only.
    """
    n_rows, n_columns = shares.shape
    side = LEAF
    while side * bands < n_rows:
        side *= 2
    width = -(-max(n_columns, 1) // side) * side
    rows = side * bands
    # Padding columns are equal in all rows and so add nothing.
    padded = np.ones((rows, width), np.int64)
    padded[:n_rows, :n_columns] = shares
    marks = np.zeros((rows, width), bool)
    # Columns with counts in the same rows stand together, which leaves large empty squares.
    order = np.lexsort(filled) if n_columns else np.arange(0)
    padded[:n_rows, :n_columns], marks[:n_rows, :n_columns] = shares[:, order], filled[:, order]

    levels = [marks.reshape(rows // LEAF, LEAF, width // LEAF, LEAF).any(axis=(1, 3))]
    while levels[-1].shape[0] > bands:
        r, c = levels[-1].shape
        levels.append(levels[-1].reshape(r // 2, 2, c // 2, 2).any(axis=(1, 3)))

    a = np.zeros(levels[-1].shape[1], np.int64)
    b, c = a + bands - 1, np.arange(len(a))
    empty_columns = np.zeros((1, 1), np.int64)
    halves = np.array(np.meshgrid([0, 1], [0, 1], [0, 1])).reshape(3, -1)
    for depth in range(len(levels) - 1, -1, -1):
        occupied, square = levels[depth], LEAF << depth
        both_empty = ~(occupied[a, c] | occupied[b, c])
        priced = np.zeros((len(occupied), len(occupied)), np.int64)
        real = np.clip(n_columns - c * square, 0, square)
        np.add.at(priced, (a[both_empty], b[both_empty]), real[both_empty])
        times = len(priced) // len(empty_columns)
        empty_columns = empty_columns.repeat(times, 0).repeat(times, 1) + priced
        a, b, c = a[~both_empty], b[~both_empty], c[~both_empty]
        if depth:
            a, b, c = ((2 * x[:, None] + half).ravel() for x, half in zip((a, b, c), halves))
            a, b, c = a[a <= b], b[a <= b], c[a <= b]

    squares = padded.reshape(rows // LEAF, LEAF, width // LEAF, LEAF).transpose(0, 2, 1, 3)
    compared = np.zeros((rows // LEAF, rows // LEAF, LEAF, LEAF), np.int64)
    for start in range(0, len(a), LEAVES_AT_ONCE):
        part = slice(start, start + LEAVES_AT_ONCE)
        p, q = squares[a[part], c[part]][:, :, None, :], squares[b[part], c[part]][:, None, :, :]
        np.add.at(compared, (a[part], b[part]), difference(p, q).sum(axis=3))
    total = compared.transpose(0, 2, 1, 3).reshape(rows, rows)
    total += empty_columns.repeat(LEAF, 0).repeat(LEAF, 1) * difference(*np.ix_(*[np.append(empty, np.ones(rows - n_rows, np.int64))] * 2))
    return total[:n_rows, :n_rows]


def compare_block(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Differences between the sources of one or two bands over one block of terms.

    A row with the column -1 carries the share of the terms that a source lacks, and the width of the block.
    """
    lang, _block, low, high = key
    heads = cells[cells["column"] < 0].sort_values("row")
    rows, empty = heads["row"].to_numpy(), heads["p"].to_numpy()
    counted = cells[cells["column"] >= 0]
    bands = 1 if low == high else 2
    place = np.arange(len(rows))
    if bands == 2:  # the second band starts in the middle
        second = heads["band"].to_numpy() == high
        half = LEAF
        while half < max(second.sum(), (~second).sum()):
            half *= 2
        place[second] = half + np.arange(second.sum())
        padding = np.ones(2 * half, np.int64)
        padding[place] = empty
        empty = padding
    at = place[np.searchsorted(rows, counted["row"].to_numpy())]
    shares = np.repeat(empty[:, None], heads["width"].max(), axis=1)
    filled = np.zeros(shares.shape, bool)
    shares[at, counted["column"]], filled[at, counted["column"]] = counted["p"], True
    values = pair_differences(shares, filled, empty, bands)
    i, j = np.triu_indices(len(rows), 1)
    if bands == 2:
        wanted = second[i] != second[j]
        i, j = i[wanted], j[wanted]
    return pd.DataFrame({"lang": lang, "a": rows[i], "b": rows[j], "value": values[place[i], place[j]]})


def source_differences(docs: DataFrame, min_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """Differences between sources, and the terms that mark a source.

    ``docs`` has the columns ``lang``, ``source`` and ``text``, others are
    ignored; NULL in any of them counts as empty text.  Terms are runs of
    letters with A-Z in lower case; a language keeps those in ``min_docs`` of
    its documents.  Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: each other source of the language and its difference, which
      is 0 in a language that keeps no term;
    * part ``term``: terms more frequent in the source than in its language, by
      their part in that difference, at most ``most_terms``.

    Rank 1 is the greatest value, equal ones by item.  Repeated documents count
    as often as they occur; an empty table gives an empty result.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    columns = docs.select(text("lang").alias("lang"), text("source").alias("source"), text("text").cast("binary").alias("text"))
    found = columns.mapInArrow(count_terms, "lang string, source string, term binary, count long, docs long")
    per_term = Window.partitionBy("lang", "term")
    is_term = F.octet_length("term") > 0
    counts = stored(
        found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .withColumn("lang_docs", F.sum("docs").over(per_term)).withColumn("lang_count", F.sum("count").over(per_term))
        .where((F.col("lang_docs") >= min_docs) | ~is_term).drop("docs", "lang_docs"),
        "term-counts",
    )
    kept = counts.where(is_term)
    langs = (
        kept.groupBy("lang", "term").agg(F.sum("count").alias("count"))
        .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("count").alias("lang_total"))
    )
    # One row per source, numbered within its language.
    sizes = stored(
        counts.groupBy("lang", "source").agg(F.sum("count").alias("total")).join(langs, "lang", "left")
        .withColumn("terms", F.coalesce("terms", F.lit(0)))
        .withColumn("row", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
        .withColumn("sources", F.count(F.lit(1)).over(Window.partitionBy("lang"))),
        "source-sizes",
    )
    shares = kept.join(sizes, ["lang", "source"]).withColumn("p", share(F.col("count"), F.col("total"), F.col("terms")))
    return _pairs(shares, sizes).unionByName(_marking_terms(shares, most_terms))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _marking_terms(shares: DataFrame, most: int) -> DataFrame:
    p, q = F.col("p"), share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    value = F.call_function("div", (p - F.col("q")) * (p - F.col("q")), p + F.col("q"))
    terms = shares.withColumn("q", q).where(p > F.col("q")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), value.alias("value")
    )
    return _ranked(terms).where(F.col("rank") <= most)


def _pairs(shares: DataFrame, sizes: DataFrame) -> DataFrame:
    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1)).cast("int")
    band = F.floor(F.col("row") / BAND_SOURCES)
    bands = F.ceil(F.col("sources") / BAND_SOURCES)
    block = F.pmod(F.xxhash64("term"), blocks).cast("int")
    cells = shares.withColumn("block", block).withColumn(
        "column", F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("term")) - 1
    )
    widths = cells.groupBy("lang", "block").agg((F.max("column") + 1).alias("width"))
    heads = sizes.join(widths, "lang", "left").select(
        "*", F.lit(-1).alias("column"), share(F.lit(0), F.col("total"), F.col("terms")).alias("p")
    ).fillna(0, ["block", "width"])
    cells = cells.withColumn("width", F.lit(0))
    columns = ["lang", "block", "width", "row", "column", "p", "sources"]
    placed = cells.select(columns).union(heads.select(columns)).select(
        "lang", "block", "width", "row", "column", "p", band.alias("band"), F.explode(F.sequence(F.lit(0).cast("long"), bands - 1)).alias("other")
    )
    values = (
        placed.groupBy("lang", "block", F.least("band", "other").alias("low"), F.greatest("band", "other").alias("high"))
        .applyInPandas(compare_block, "lang string, a int, b int, value long")
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    )
    both = values.select("lang", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("ab"), "value")
    names = sizes.select("lang", "row", "source")
    named = (
        both.select("lang", "ab.a", "ab.b", "value")
        .join(names.withColumnRenamed("row", "a"), ["lang", "a"])
        .join(names.select("lang", F.col("row").alias("b"), F.col("source").alias("item")), ["lang", "b"])
    )
    return _ranked(named.select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
