"""Connected components of a large link table, and links found block by block.

Two halves of every similarity join in this package:

* :func:`linked_blocks` walks sorted cells inside a task and hands out the
  cell's own rows ("homes") with a bounded block of the rows compared to them,
  so a cell may hold any number of rows.
* :func:`connected_components` joins the resulting links across the cluster by
  alternating star contraction; no link or component reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.common import stored

BLOCK_ROWS = 2048
# Largest table of crowded cells that is sent to every executor; beyond it, Spark joins by shuffle.
MOST_BROADCAST_CELLS = 100_000


def _directed(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction step over links ``(a, b)`` with ``a > b``; the result has the same form.

    The large step ties every greater neighbour of a node to the node's
    smallest neighbour, the small step ties the smaller ones.  The minimum is
    combined before the shuffle, stored and joined back: Spark splits a hub that
    holds much of the table only if no aggregation stands between the join and
    the shuffles before it.
    """
    pairs = _directed(links) if large else links
    lows = stored(pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "lowest-neighbours")
    tied = pairs.join(lows, "a")
    if large:
        out = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lows.select("a", F.col("low").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``links`` (columns ``a`` and ``b``) mention.

    ``component`` is the smallest node reachable.  Links with a NULL end, links
    of a node to itself and repeated links change nothing; an empty table gives
    an empty result.  Nodes may have any type Spark can order.
    """
    ordered = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    current = stored(ordered.distinct(), "links")
    seen = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        current = stored(_star(_star(current, large=True), large=False), "links")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def split_crowded(cells: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """Adds ``part`` so that no part of a cell has many more homes than one block.

    A cell with more homes than that is compared in several parts.  Each part
    has the homes that the hash ``order`` deals to it and all rows of the cell,
    among them, no longer as homes, those of the other parts.
    """
    crowded = stored(
        cells.where("home").groupBy(*keys).count().where(F.col("count") > BLOCK_ROWS)
        .select(*keys, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("_parts")),
        "crowded-cells",
    )
    few = crowded.limit(MOST_BROADCAST_CELLS + 1).count() <= MOST_BROADCAST_CELLS
    return (
        cells.join(F.broadcast(crowded) if few else crowded, keys, "left")
        .withColumn("_parts", F.coalesce("_parts", F.lit(1)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumn("home", F.col("home") & (F.col("part") == F.pmod(order, "_parts")))
        .drop("_parts")
    )


def home_labels(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins the homes that a block connects.

    ``linked`` is a boolean matrix, a row for each compared row and a column
    for each home.  Returns the label of every home (the index of the first
    home it is connected to) and of every compared row (the number of homes
    where it has no link).  Two homes linked to the same row share a label.
    """
    n = linked.shape[1]
    homes = np.arange(n)
    while True:
        rows = np.where(linked, homes, n).min(axis=1, initial=n)
        new = np.minimum(homes, np.where(linked, rows[:, None], n).min(axis=0, initial=n))
        new = new[new]
        if np.array_equal(new, homes):
            return homes, rows
        homes = new


def linked_blocks(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """``(homes, rows)`` blocks of every cell that has something to compare.

    The task's rows must be sorted by ``keys`` and, within a cell, homes first
    (column ``home``).  ``rows`` holds at most :data:`BLOCK_ROWS` rows of the
    cell, its homes among them; all rows of the cell appear in one of its
    blocks.  Only the homes stay in memory from block to block.
    """
    held: pa.Table | None = None  # rows of the cell that the last batch ended in
    homes: pa.Table | None = None  # its homes, once some of its rows have been handed out
    long_cell: list = []  # the key of that cell

    def blocks(cell: pa.Table, own: pa.Table) -> Iterator[tuple[pa.Table, pa.Table]]:
        if own.num_rows:
            for start in range(0, cell.num_rows, BLOCK_ROWS):
                yield own, cell.slice(start, BLOCK_ROWS)

    def own_rows(cell: pa.Table) -> pa.Table:
        return cell.slice(0, int(np.count_nonzero(cell["home"].to_numpy())))

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None and held.num_rows:
            table = pa.concat_tables([held, table])
        values = [table[k].to_numpy() for k in keys]
        if homes is not None and long_cell != [v[0] for v in values]:
            homes = None  # it ended with the last batch
        change = np.zeros(table.num_rows - 1, dtype=bool)
        for v in values:
            change |= v[1:] != v[:-1]
        starts = np.append(0, np.flatnonzero(change) + 1)
        ends = np.append(starts[1:], table.num_rows)
        if homes is not None and len(starts) > 1:
            yield from blocks(table.slice(0, ends[0]), homes)
        is_home = table["home"].to_numpy()
        worth = is_home[starts] & (ends - starts > 1)
        worth[-1] = False  # may go on in the next batch
        worth[0] &= homes is None
        for k in np.flatnonzero(worth):
            cell = table.slice(starts[k], ends[k] - starts[k])
            yield from blocks(cell, own_rows(cell))
        if len(starts) > 1:
            homes = None
        held = table.slice(starts[-1])
        if held.num_rows > 8 * BLOCK_ROWS and (homes is not None or not is_home[-1]):
            homes = own_rows(held) if homes is None else homes
            long_cell = [v[-1] for v in values]
            yield from blocks(held, homes)
            held = None
    if held is not None and held.num_rows and (homes is not None or held.num_rows > 1):
        yield from blocks(held, own_rows(held) if homes is None else homes)
