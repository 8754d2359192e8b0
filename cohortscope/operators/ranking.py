"""Exact ranks and order statistics without a single-partition window.

A global ``rank()`` window moves every row of a group into one task.  Instead,
distinct values are counted (a map-side-combined aggregation), range
partitioned so each partition holds a contiguous run of ``(group, value)``, and
each value gets ``1 + (rows of its group in earlier partitions) + (rows with
smaller values earlier in its partition)``.  Only one total per partition and
group reaches the driver.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.functions.frames import checkpointed


def value_ranks(df: DataFrame, value: str, by: tuple[str, ...] = (), rank_col: str = "rank") -> DataFrame:
    """Rank of every distinct ``value`` within its ``by`` group; ties share the smallest rank.

    Returns one row per distinct ``(by..., value)`` with ``rank_col`` (one plus
    the rows of the group with a strictly smaller value), ``rows`` (rows with
    this value) and ``group_rows`` (rows of the group).  NULL values are not
    ranked.  The range-partitioned histogram is checkpointed so its partition
    boundaries are fixed for both passes over it.
    """
    spark = df.sparkSession
    keys = [*by, value]
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    ranged = checkpointed(hist.repartitionByRange(*[F.col(k) for k in keys]).withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy(*by, "_pid").agg(F.sum("rows").alias("_t")).collect()
    per_group: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
    for r in totals:
        per_group[tuple(r[k] for k in by)].append((int(r["_pid"]), int(r["_t"])))
    offsets = []
    for group, parts in per_group.items():
        running, total = 0, sum(t for _, t in parts)
        for pid, t in sorted(parts):
            offsets.append((*group, pid, running, total))
            running += t
    by_fields = [f for f in ranged.schema.fields if f.name in by]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in by_fields]
        + [
            T.StructField("_pid", T.IntegerType()),
            T.StructField("_offset", T.LongType()),
            T.StructField("group_rows", T.LongType()),
        ]
    )
    offset_df = spark.createDataFrame(offsets, schema)
    before = F.sum("rows").over(
        Window.partitionBy("_pid", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    )
    join_keys = [ranged[k].eqNullSafe(offset_df[k]) for k in by] + [ranged["_pid"] == offset_df["_pid"]]
    joined = ranged.join(F.broadcast(offset_df), join_keys).select(
        *[ranged[k] for k in keys], ranged["rows"], ranged["_pid"], offset_df["_offset"], offset_df["group_rows"]
    )
    return joined.withColumn(rank_col, (F.lit(1) + F.col("_offset") + F.coalesce(before, F.lit(0))).cast("long")).select(
        *keys, rank_col, "rows", "group_rows"
    )


def lower_median(df: DataFrame, value: str, by: tuple[str, ...]) -> DataFrame:
    """Exact lower median (the ``ceil(n/2)``-th smallest value) of ``value`` per ``by`` group."""
    ranks = value_ranks(df, value, by, "_rank")
    k = F.ceil(F.col("group_rows") / F.lit(2))
    hit = (F.col("_rank") <= k) & (k <= F.col("_rank") + F.col("rows") - 1)
    return ranks.where(hit).select(*by, F.col(value).alias(f"median_{value}"))
