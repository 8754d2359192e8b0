"""Months in which a channel's revenue level shifted."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_index


def steady_runs(values: list[Decimal]) -> list[int]:
    """Where to cut ``values`` into runs with a steady level: the start of every run.

    The best cuts minimize the squared distance of all values from the mean of
    their run plus a price per cut: twice the log of the length times the noise,
    which is half the mean squared step from one value to the next.  Ties go to
    fewer cuts, then to earlier ones.  Fractions keep equal totals equal.
    """
    n = len(values)
    exact = [Fraction(v) for v in values]
    steps = [(b - a) ** 2 for a, b in zip(exact, exact[1:])]
    price = Fraction(2 * math.log(n)) * sum(steps) / (2 * len(steps)) if steps else Fraction(0)
    total, squares = [Fraction(0)], [Fraction(0)]
    for v in exact:
        total.append(total[-1] + v)
        squares.append(squares[-1] + v * v)
    best: list[tuple[Fraction, int, tuple[int, ...]]] = [(-price, -1, ())]  # cost, cuts and starts up to each value
    for end in range(1, n + 1):
        best.append(min(
            (
                best[start][0] + price + squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start),
                best[start][1] + 1, (*best[start][2], start),
            )
            for start in range(end)
        ))
    return list(best[n][2])


def channel_revenue_breaks(history: DataFrame) -> DataFrame:
    """Runs of months in which each channel's revenue kept its level, and the change from run to run.

    Every channel's series covers all months from the first to the last order on
    any channel.  A series has one value per calendar month, so a channel fits
    into one task however many orders it has.
    """
    monthly = history.dropna(subset=["order_date", "channel"]).groupBy("channel", month_index("order_date").alias("month")).agg(
        F.sum(F.coalesce("revenue", F.lit(0))).alias("revenue")
    )
    first, last = monthly.agg(F.min("month"), F.max("month")).first()

    def runs(series: pd.DataFrame) -> pd.DataFrame:
        known = dict(zip(series["month"], series["revenue"]))
        values = [known.get(month, Decimal(0)) for month in range(first, last + 1)]
        starts = steady_runs(values)
        ends = [*starts[1:], len(values)]
        means = [float(sum(map(Fraction, values[a:b])) / (b - a)) for a, b in zip(starts, ends)]
        name = lambda i: f"{(first + i) // 12:04d}-{(first + i) % 12 + 1:02d}"
        return pd.DataFrame({
            "channel": series["channel"].iloc[0], "from_month": map(name, starts), "to_month": [name(b - 1) for b in ends],
            "months": [b - a for a, b in zip(starts, ends)], "mean_revenue": means,
            "change_share": [None, *(b / a - 1 if a > 0 else None for a, b in zip(means, means[1:]))],
        }).astype({"change_share": object})

    return monthly.groupBy("channel").applyInPandas(
        runs, "channel string, from_month string, to_month string, months long, mean_revenue double, change_share double"
    )
