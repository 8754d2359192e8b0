"""Mixes document sources to target weights by pivotal dependent rounding.

Every source gets a target size.  Where a source's target is ``r`` times its
size, each of its documents is expected ``r`` times in the mix: ``floor(r)``
copies for certain and one more with the fractional part as its probability.
Rounding those probabilities one by one would miss the target by chance.
Instead two documents at a time exchange probability mass, weighted by their
sizes, in a random direction until one of them has a whole number of copies.
Expected copies stay as they are, and so does the expected size of the mix.

The exchange runs as a reduction tree: small groups of documents settle all but
a few of their members, and those go on to the next level, where groups merge.
No group outgrows a few thousand rows, whatever a source holds.  The last group
of a source settles its largest documents first, against all others together,
so the final rounding error is that of a small document.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.common import free_name, stored, word_count

GROUP_ROWS = 2000  # documents of a group on the first level, on average
RESIDUAL_ROWS = 32  # documents that a group leaves open for the next level
MERGED_GROUPS = 32  # groups that merge into one of the next level
MOST_BROADCAST_SOURCES = 10_000


def source_targets(sources: DataFrame, share: float = 1.0, max_repeat: float = 3.0) -> DataFrame:
    """Adds ``target`` to a table of ``source_size`` and ``weight`` per source.

    The targets add up to ``share`` of all sizes, in proportion to the weights.
    None exceeds ``max_repeat`` times its source's size: what is above goes to
    the other sources by weight, again until none is above.  Sources of NULL or
    zero weight or size get 0.  If all sources are at their limit, the mix
    stays smaller than ``share``.
    """
    weight = F.coalesce(F.greatest("weight", F.lit(0)), F.lit(0)).cast("double")
    limit = F.coalesce("source_size", F.lit(0)) * F.lit(float(max_repeat))
    level = 0.0  # target per unit of weight of the sources below their limit
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = limit <= weight * F.lit(level)
        row = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)).alias("full"), F.sum(F.when(full, 0.0).otherwise(weight)).alias("open")
        ).first()
        if not row["open"]:
            break
        new = (total * share - row["full"]) / row["open"]
        if new <= level * (1 + 1e-12):
            break
        level = new
    return sources.withColumn("target", F.least(limit, weight * F.lit(level)))


def settle(sizes: np.ndarray, odds: np.ndarray, keep: int, rng: np.random.Generator) -> np.ndarray:
    """Exchanges mass between pairs of documents until at most ``keep`` odds lie strictly between 0 and 1.

    ``sum(sizes * odds)`` and the expectation of every entry stay the same.
    """
    odds = odds.copy()
    pending = [int(i) for i in np.flatnonzero((odds > 0) & (odds < 1))]
    left = len(pending)
    carried = pending.pop() if pending else -1
    while left > keep and pending:
        other = pending.pop()
        a, b = sizes[carried] * 1.0, sizes[other] * 1.0
        p, q = odds[carried], odds[other]
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if rng.random() * (up + down) < down:
            full, p, q = (1 - p) * a <= q * b, p + up / a, q - up / b
            p, q = (1.0, q) if full else (p, 0.0)
        else:
            full, p, q = p * a <= (1 - q) * b, p - down / a, q + down / b
            p, q = (0.0, q) if full else (p, 1.0)
        odds[carried], odds[other] = min(max(p, 0.0), 1.0), min(max(q, 0.0), 1.0)
        still = [i for i in (carried, other) if 0 < odds[i] < 1]
        left -= 2 - len(still)
        carried = still[0] if still else (pending.pop() if pending else -1)
        pending.extend(still[1:])
    return odds


def settle_all(sizes: np.ndarray, odds: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rounds every entry to 0 or 1: the largest open document exchanges mass with all smaller ones together."""
    odds = odds.copy()
    while True:
        odds[odds < 1e-9] = 0.0
        odds[odds > 1 - 1e-9] = 1.0
        left = np.flatnonzero((odds > 0) & (odds < 1))
        if len(left) < 2:
            break
        left = left[np.argsort(-sizes[left], kind="stable")]
        i, rest = left[0], left[1:]
        room = sizes[rest] * np.minimum(odds[rest], 1 - odds[rest])
        step = room / room.sum() / sizes[rest]  # change of each odd per unit of mass
        up = min((1 - odds[i]) * sizes[i], float(np.min(odds[rest] / step)))
        down = min(odds[i] * sizes[i], float(np.min((1 - odds[rest]) / step)))
        mass = up if rng.random() * (up + down) < down else -down
        odds[i] += mass / sizes[i]
        odds[rest] -= mass * step
    for i in left:
        odds[i] = float(rng.random() < odds[i])
    return odds


def _settle_group(seed: int):
    def settle_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_order", "size"], kind="stable").reset_index(drop=True)
        first = rows.iloc[0]
        key = f"{seed}:{first['_source']}:{first['_groups']}:{first['_group']}"
        rng = np.random.default_rng(zlib.crc32(key.encode()))
        sizes, odds = rows["size"].to_numpy(np.float64), rows["_odds"].to_numpy(np.float64)
        odds = settle(sizes, odds, RESIDUAL_ROWS, rng)
        rows["_odds"] = settle_all(sizes, odds, rng) if first["_groups"] == 1 else odds
        return rows

    return settle_group


def mix_copies(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    share: float = 1.0,
    max_repeat: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has one row per source: ``source`` and ``weight``; a source
    without one gets weight 0.  Returns ``id_col``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (both of the document's source) and ``copies``
    (0 to ``max_repeat``).  A source's taken words, copies times size, differ
    from its target by about one small document.

    NULL is a source like any other.  NULL, empty and blank texts have size 0;
    they are rounded on their own and add nothing.  Each repeated row counts as
    a document.  A rerun over the same rows gives the same result, however they
    are partitioned.  An empty table gives an empty result.
    """
    sized = docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    )
    sized = stored(sized, "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    named = weights.select(F.col("source").alias("_name"), "weight")
    sources = stored(totals.join(named, totals["source"].eqNullSafe(named["_name"]), "left").drop("_name"), "source-sizes")
    targets = stored(
        source_targets(sources, share, max_repeat)
        .withColumn("_source", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()))
        .withColumn(
            "_groups",
            F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("_rows") / GROUP_ROWS, F.lit(1.0))))).cast("long"),
        )
        .drop("weight", "_rows"),
        "targets",
    )
    facts = targets.agg(F.count(F.lit(1)).alias("n"), F.max("_groups").alias("groups")).first()
    near = F.broadcast(targets) if facts["n"] <= MOST_BROADCAST_SOURCES else targets
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    drawn = F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    odds = F.col("_ratio") - F.floor("_ratio")
    rows = (
        sized.join(near.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name")))
        .withColumn("_ratio", ratio)
        .withColumn("_floor", F.floor("_ratio").cast("int"))
        .withColumn("_odds", F.when(F.col("size") > 0, odds).otherwise((drawn < odds).cast("double")))
        .withColumn("_order", F.xxhash64("_id", F.lit(seed + 1)))
        .withColumn("_group", F.pmod("_order", "_groups"))
        .select("_id", "source", "size", "source_size", "target", "_source", "_floor", "_odds", "_order", "_groups", "_group")
    )
    is_open = (F.col("_odds") > 0) & (F.col("_odds") < 1)
    done = rows.where(~is_open)
    waiting, groups = rows.where(is_open), facts["groups"] or 0
    while groups:
        level = stored(
            waiting.groupBy("_source", "_groups", "_group").applyInPandas(_settle_group(seed), rows.schema), "settled"
        )
        done = done.union(level.where(~is_open))
        merged = F.greatest(F.floor(F.col("_groups") / MERGED_GROUPS), F.lit(1)).cast("long")
        waiting = level.where(is_open).withColumn("_groups", merged).withColumn("_group", F.pmod("_group", "_groups"))
        groups = max(groups // MERGED_GROUPS, 1) if groups > 1 else 0
    return done.select(
        F.col("_id").alias(id_col), "source", "size", "source_size", "target",
        (F.col("_floor") + F.round("_odds").cast("int")).alias("copies"),
    )


def cyclic_weights(docs: DataFrame, source_col: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, over the sources in code point order, NULL last.

    Sources are numbered in parallel, range by range, as there may be as many
    as web domains; only the sizes of the ranges are added up in one place.
    """
    order = F.col("source").asc_nulls_last()
    names = docs.select(F.col(source_col).alias("source")).distinct()
    ranges = stored(names.repartitionByRange(order).withColumn("_range", F.spark_partition_id()), "sources")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(order)) - 1
    return ranges.join(sizes.select("_range", before.alias("_before")), "_range").select(
        "source", (place % cycle + 1).cast("int").alias("weight")
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **options
) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; columns unchanged.

    Takes the options of :func:`mix_copies`.  Rows that share an id also share
    the number of copies of one of them; rows with a NULL id are treated alike.
    """
    times, copy = free_name(docs, "_copies"), free_name(docs, "_copy")
    copies = (
        mix_copies(docs, weights, id_col, source_col, text_col, **options)
        .where("copies > 0")
        .groupBy(F.col(id_col).alias("_taken_id"))
        .agg(F.max("copies").alias(times))
    )
    return (
        docs.join(copies, docs[id_col].eqNullSafe(copies["_taken_id"]))
        .withColumn(copy, F.explode(F.sequence(F.lit(1), times)))
        .select(*[docs[c] for c in docs.columns])
    )
