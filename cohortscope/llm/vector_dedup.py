"""Links near-equal vectors by an exact range join in a metric space.

Vectors are compared by cosine within their label.  On the unit sphere a cosine
of at least ``min_cosine`` is a distance of at most ``r``, so the triangle
inequality applies:

1. Pivots, a bounded sample of each label's vectors, partition the space: the
   home cell of a vector is that of its nearest pivot.
2. A vector is copied to another cell only if a partner could live there, which
   needs that pivot to be at most ``2 r`` farther away than its own.  The
   distance to the plane between both pivots gives a second, sharper bound.
3. A table too large for the pivots that one task can hold is partitioned again,
   every cell by pivots of its own, until cells are small.
4. Cells are compared independently, block by block.

The bounds only exclude pairs that cannot link, so the result does not depend
on the pivots.  Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.llm.common import stored
from cohortscope.llm.components import BLOCK_ROWS, connected_components, home_labels, linked_blocks, split_crowded

CELL_ROWS = 1000  # vectors of a cell to aim for
MOST_PIVOTS = 1024  # of one cell, or of the whole table at first; more vectors take more levels, not more pivots
PART_ROWS = 100_000  # rows of a cell that one task partitions again
PATH_BASE = 4096  # cells of a cell are numbered below this
SLACK = 1e-6  # keeps rounding from excluding a copy


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def separated(units: np.ndarray, radius: float) -> np.ndarray:
    """Those of ``units`` that make good pivots: no two are within twice the link distance.

    Pivots inside one dense group would all copy that group to their cells.
    """
    gap = min(2 * radius, 1)
    free = np.ones(len(units), bool)
    for at in range(len(units)):
        if free[at]:
            free[at + 1 :] &= units[at + 1 :] @ units[at] < 1 - gap * gap / 2
    return units[free]


def cells_of(units: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of every vector, and a mask of the cells it belongs to.

    A pair from two cells meets in the one with the lower number only.
    """
    squares = np.maximum(2 - 2 * units @ pivots.T, 0)
    home = squares.argmin(axis=1)
    nearest = squares[np.arange(len(units)), home][:, None]
    gaps = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))[home]
    reach = (np.sqrt(squares) - np.sqrt(nearest) <= 2 * radius + SLACK) & (
        (squares - nearest) / (2 * gaps) <= radius + SLACK
    )
    cells = np.arange(len(pivots))
    return home, (reach & (cells < home[:, None])) | (cells == home[:, None])


def _spread(pivots: dict[tuple, np.ndarray], radius: float):
    """Copies vectors to their cells; ``pivots`` are keyed by label and size, and without any there is one cell."""
    numbers, spaces = {key: n for n, key in enumerate(pivots)}, list(pivots.values())

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = zip(batch.column("label").to_pylist(), batch.column("size").to_pylist())
            space_of = np.array([numbers.get(kind, -1) for kind in kinds], np.int64)
            for space in np.unique(space_of):
                same = batch.filter(pa.array(space_of == space))
                for at in range(0, same.num_rows, 1000):
                    some = same.slice(at, 1000)
                    if space >= 0:
                        own_pivots = spaces[space]
                        home, member = cells_of(_unit(_matrix(some.column("vector"), own_pivots.shape[1])), own_pivots, radius)
                    else:
                        home, member = np.zeros(some.num_rows, np.int64), np.ones((some.num_rows, 1), bool)
                    row, cell = np.nonzero(member)
                    copies = some.take(pa.array(row))
                    own = pa.array(cell == home[row])
                    yield pa.RecordBatch.from_arrays(
                        [*copies.columns, pa.array(cell, pa.int64()), own, own, pa.array((cell != home[row]).astype(np.int64))],
                        names=[*copies.schema.names, "cell", "home", "native", "away"],
                    )

    return spread


def _spread_again(level: int, radius: float):
    """Copies the rows of every cell to the cells inside it; the cell's pivots must come before its rows."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_key, found, pivots = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("kind", "cell", "part", "pivot")])
            starts = np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)
            for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
                if cell_key != tuple(keys[:3, start]):
                    cell_key, found, pivots = tuple(keys[:3, start]), [], None
                size = batch.column("size")[int(start)].as_py()
                if keys[3, start]:
                    found.append(_unit(_matrix(batch.column("vector").slice(start, end - start), size)))
                    continue
                if pivots is None and found:
                    pivots = separated(np.concatenate(found), radius)
                for at in range(start, end, 1000):
                    some = batch.slice(at, min(1000, end - at))
                    if pivots is None:
                        home, member = np.zeros(some.num_rows, np.int64), np.ones((some.num_rows, 1), bool)
                    else:
                        home, member = cells_of(_unit(_matrix(some.column("vector"), size)), pivots, radius)
                    row, cell = np.nonzero(member)
                    copies = some.take(pa.array(row))
                    own = cell == home[row]
                    new = {
                        "cell": pa.array((copies.column("cell").to_numpy() + 1) * PATH_BASE + cell),
                        "home": pa.array(own), "native": pa.array(own),
                        "away": pa.array(copies.column("away").to_numpy() | np.where(own, 0, 1 << level)),
                    }
                    names = [n for n in copies.schema.names if n not in ("kind", "part", "pivot")]
                    yield pa.RecordBatch.from_arrays([new.get(n, copies.column(n)) for n in names], names=names)

    return spread


def _divide(cells: DataFrame, level: int, radius: float) -> DataFrame:
    """Partitions every cell again by pivots of its own, about one for :data:`CELL_ROWS` rows.

    The pivots are rows of the cell that a hash picks.  A large cell is shared
    out to several tasks, each of which gets all of its pivots.
    """
    keys = ["label", "size", "cell"]
    cells = stored(cells, "cells")
    sizes = stored(cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")), "cell-sizes")
    known = cells.join(sizes, keys).withColumn("kind", F.xxhash64("label", "size"))
    parts = F.ceil(F.col("_rows") / PART_ROWS).cast("int")
    chance = F.least(F.lit(MOST_PIVOTS), F.ceil(F.col("_rows") / CELL_ROWS)) / F.col("_rows")
    drawn = F.pmod(F.xxhash64("first_id", F.lit(level)), F.lit(1 << 40)) / F.lit(float(1 << 40)) < chance
    rows = known.withColumn("part", F.pmod(F.xxhash64("first_id"), parts).cast("int")).withColumn("pivot", F.lit(False))
    pivots = known.where(drawn).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn("pivot", F.lit(True))
    order = ["kind", "cell", "part"]
    return (
        rows.unionByName(pivots).drop("_rows").select(*cells.columns, *order[::2], "pivot")
        .repartition(*order).sortWithinPartitions(*order, F.desc("pivot"))
        .mapInArrow(_spread_again(level, radius), cells.schema)
    )


def _compare(min_cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for homes, rows in linked_blocks(batches, ["label", "size", "cell", "part"]):
            size = homes["size"][0].as_py()
            near = _unit(_matrix(rows["vector"], size))
            near_id, near_rows = rows["first_id"].combine_chunks(), rows["n_rows"].to_numpy()
            visitor = ~rows["native"].to_numpy()
            for at in range(0, homes.num_rows, BLOCK_ROWS):
                some = homes.slice(at, BLOCK_ROWS)
                own_id = some["first_id"].combine_chunks()
                linked = near @ _unit(_matrix(some["vector"], size)).T >= min_cosine
                ids = (near_id.to_numpy(zero_copy_only=False), own_id.to_numpy(zero_copy_only=False))
                linked &= ids[0][:, None] != ids[1]
                # Two visitors of a larger cell meet in another one.
                linked &= (rows["away"].to_numpy()[:, None] & some["away"].to_numpy()) == 0
                if not linked.any():
                    continue
                labels, of_rows = home_labels(linked)
                own = np.flatnonzero(linked.any(axis=0))
                hit = np.flatnonzero(of_rows < some.num_rows)
                # A pair inside a cell is seen from both sides; a visitor's side is seen here only.
                links = np.append(
                    near_rows @ linked[:, own], np.where(visitor[hit], linked[hit] @ some["n_rows"].to_numpy(), 0)
                )
                nodes = pa.concat_arrays([own_id.take(pa.array(own)), near_id.take(pa.array(hit))])
                peers = own_id.take(pa.array(np.append(labels[own], of_rows[hit])))
                yield pa.RecordBatch.from_arrays([nodes, pa.array(links, pa.int64()), peers], names=["node", "links", "peer"])

    return compare


def vector_links(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    min_cosine: float = 0.98,
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``n_links`` counts the other rows of the same label whose cosine, in double
    precision, is at least ``min_cosine``.  ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks the row that has it.

    Rows link with nothing if their label is NULL or their vector is NULL,
    empty, zero or has NULL or non-finite components.  Vectors of different
    lengths never link.  Repeated rows are separate vectors that link with each
    other.  Rows with a NULL id need a label of their own to be told apart.
    Other columns are ignored; an empty table gives an empty result.
    """
    if not 0.5 <= min_cosine < 1:
        raise ValueError("min_cosine must lie between 0.5 and 1")
    value = F.col("vector")
    usable = (
        F.col("label").isNotNull()
        & F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists(value, lambda x: x != 0)
    )
    rows = vectors.select(F.col(id_col).alias("_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    distinct = stored(
        rows.where(usable).groupBy("label", "vector")
        .agg(F.min("_id").alias("first_id"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("size", F.size("vector"))
        .where(F.col("first_id").isNotNull()),
        "distinct-vectors",
    )
    wanted = math.ceil(distinct.count() / CELL_ROWS)
    n_pivots = min(MOST_PIVOTS, wanted)
    sample = distinct.orderBy(F.xxhash64("first_id", "label")).select("label", "size", "vector").limit(n_pivots).collect()
    by_kind: dict[tuple, list] = {}
    for r in sample:
        by_kind.setdefault((r["label"], r["size"]), []).append(r["vector"])
    radius = math.sqrt(2 - 2 * min_cosine)
    pivots = {kind: separated(_unit(np.array(v, np.float64)), radius) for kind, v in by_kind.items()}
    schema = T.StructType(distinct.schema.fields + [
        T.StructField("cell", T.LongType()), T.StructField("home", T.BooleanType()), T.StructField("native", T.BooleanType()),
        T.StructField("away", T.LongType()),
    ])
    keys = ["label", "size", "cell"]
    cells, level = distinct.mapInArrow(_spread(pivots, radius), schema), 1
    while wanted > MOST_PIVOTS**level:
        cells, level = _divide(cells, level, radius), level + 1
    cells = split_crowded(cells, keys, F.xxhash64("first_id"))
    id_type = rows.schema["_id"].dataType
    found = stored(
        cells.repartition(*keys, "part").sortWithinPartitions(*keys, "part", F.desc("home"))
        .mapInArrow(_compare(min_cosine), T.StructType([
            T.StructField("node", id_type), T.StructField("links", T.LongType()), T.StructField("peer", id_type),
        ])),
        "vector-links",
    )
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    classes = (
        distinct.select("label", "vector", "first_id", "n_rows")
        .join(counts.withColumnRenamed("node", "first_id"), "first_id", "left")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            F.col("label").alias("_label"), F.col("vector").alias("_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("n_rows") - 1).alias("links"),
            F.coalesce("component", "first_id").alias("component"),
        )
    )
    linked = rows.where(usable).join(classes, (rows["label"] == classes["_label"]) & (rows["vector"] == classes["_vector"]), "left")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("_id", F.lit(0).alias("links"), F.col("_id").alias("component"))
    return (
        linked.select("_id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "_id").alias("component"))
        .union(alone)
        .select(
            F.col("_id").alias(id_col), F.col("links").cast("long").alias("n_links"),
            F.col("component").alias("component_id"), F.col("_id").eqNullSafe(F.col("component")).alias("kept"),
        )
    )
