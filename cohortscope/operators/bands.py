"""How much each cohort's value curve could vary by chance.

The bootstrap draws every cohort's customers anew many times.  In each draw a
customer counts a Poisson number of times with mean 1, taken from a hash of the
customer and the draw.  Every row of a customer therefore gets the same numbers
wherever it is processed, all draws are made in one pass over the table, and a
rerun gives the same bands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.frames import checkpointed
from cohortscope.functions.numbers import ratio

DRAWS = 2000  # puts a 2.5 percent limit between 1 and 4 percent, with errors far rarer than one in a million
SLICES = 32  # tasks per cohort
ROWS_AT_ONCE = 512


def poisson_table() -> np.ndarray:
    """Poisson number with mean 1 for each of 65,536 equally likely values."""
    limits = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(limits, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def draw_weights(customers: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Times each customer (a 64-bit hash) counts in every draw."""
    with np.errstate(over="ignore"):
        # The finalizer of SplitMix64 over customer and draw; each hash serves four draws.
        steps = np.arange(1, DRAWS // 4 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        z = customers.view(np.uint64)[:, None] + steps
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z ^= z >> np.uint64(31)
    return table[z.view(np.uint16)]


def _weighted_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted revenue per cohort and age, and weighted customers per cohort (age -1), for every draw."""
    table = poisson_table()
    sums: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE).to_pandas()
            weights = draw_weights(rows["customer"].to_numpy(), table).astype(np.float64)
            revenue = rows["revenue"].to_numpy()
            for key, places in rows.groupby(["cohort_month", "age"]).indices.items():
                sums[key] = sums.get(key, 0) + revenue[places] @ weights[places]
            for cohort, places in rows[rows["is_new"]].groupby("cohort_month").groups.items():
                sums[cohort, -1] = sums.get((cohort, -1), 0) + weights[places].sum(axis=0)
    if sums:
        cohorts, ages = zip(*sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cohorts, pa.string()), pa.array(ages, pa.int64()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
            ["cohort_month", "age", "sums"],
        )


def _limits(parts: pd.DataFrame) -> pd.DataFrame:
    """2.5th and 97.5th percentile of the cumulative value at each age of one cohort."""
    sums = parts.groupby("age")["sums"].apply(lambda s: np.sum(np.stack(s), axis=0))
    customers = sums.pop(-1)
    drawn = customers > 0
    value = np.cumsum(np.stack(sums.sort_index())[:, drawn], axis=0) / customers[drawn]
    low, high = np.quantile(value, [0.025, 0.975], axis=1, method="inverted_cdf")
    return pd.DataFrame({
        "cohort_month": parts["cohort_month"].iloc[0], "months_since_cohort": np.sort(sums.index), "ltv_low": low, "ltv_high": high,
    })


def ltv_curve_bands(months: DataFrame) -> DataFrame:
    """Cumulative value per cohort and age with the 95 percent range that chance leaves it.

    ``months`` is the table of :func:`~cohortscope.operators.cohorts.customer_months`.
    A single customer can only be drawn as they are, so both limits equal the value.
    """
    known = checkpointed(
        months.where("customer_id IS NOT NULL AND cohort_month IS NOT NULL AND months_since_cohort IS NOT NULL").select(
            "cohort_month", F.col("months_since_cohort").alias("age"), F.xxhash64("customer_id").alias("customer"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(28,4)").alias("revenue"), (F.col("months_since_cohort") == 0).alias("is_new"),
        )
    )
    ages = known.groupBy("cohort_month", "age").agg(F.sum("revenue").alias("revenue"), F.count_if("is_new").alias("new"))
    cohort = Window.partitionBy("cohort_month")
    curve = ages.select(
        "cohort_month", F.col("age").alias("months_since_cohort"), F.sum("new").over(cohort).alias("customers"),
        F.sum("revenue").over(cohort.orderBy("age")).alias("total"),
    ).withColumn("ltv", ratio("total", "customers"))
    # Few cohorts and a fixed number of slices: what a cohort's slices add up to fits into one task.
    sliced = known.withColumn("revenue", F.col("revenue").cast("double")).repartition("cohort_month", F.pmod("customer", F.lit(SLICES)))
    sums = sliced.mapInArrow(_weighted_sums, "cohort_month string, age long, sums array<double>")
    limits = sums.groupBy("cohort_month").applyInPandas(
        _limits, "cohort_month string, months_since_cohort long, ltv_low double, ltv_high double"
    )
    return curve.join(limits, ["cohort_month", "months_since_cohort"]).select(
        "cohort_month", "months_since_cohort", "customers", "ltv", "ltv_low", "ltv_high"
    )
