"""Monthly revenue a year ahead, from customers already won and those still to be won.

Customers bring in revenue by the months since their first order.  That curve,
measured over all recent cohorts, is applied to every cohort there is and to the
new customers expected each month.  Accounts too large for an average, and
customers from before the recent cohorts, go on as in their last twelve months.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_text_index
from cohortscope.functions.frames import checkpointed

RECENT = 48  # months of cohorts that the curve is measured on
LARGE_SHARE = 0.01  # of all orders; accounts from here on are forecast by themselves
LARGE_ORDERS = 24  # at least, so that a short history has no large accounts by chance


def value_curve(new: pd.Series, revenue: pd.DataFrame, months: int) -> np.ndarray:
    """Revenue per customer and month since the first order, for the next 2 x ``months`` ages.

    ``new`` counts customers by months from their cohort to the forecast (1 and
    up) and ``revenue`` sums their revenue by that and age.  From the fourth month
    on, a value is averaged with its neighbours; ages not seen yet are worth what
    the oldest twelve are.
    """
    seen = int(new.index.max())
    totals = revenue.groupby("age")["revenue"].sum().reindex(range(seen), fill_value=0.0)
    customers = np.array([new[new.index > age].sum() for age in range(seen)])
    raw = totals.to_numpy() / customers
    smooth = [raw[age] if age < 3 else raw[max(3, age - 3) : age + 4].mean() for age in range(seen)]
    return np.append(smooth, np.full(max(2 * months + RECENT - seen, 0), raw[-12:].mean()))


def forecast_year(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Twelve months of one year from its cohort x age table.

    ``cohort`` counts months from a cohort to the year's start; rows without one
    carry the revenue per month of customers forecast by themselves.
    """
    year = int(key[0])
    steady = float(rows.loc[rows["cohort"].isna(), "revenue"].sum())
    cohorts = rows.dropna(subset=["cohort"]).astype({"cohort": int, "age": int})
    known, won = np.full(12, steady), np.zeros(12)
    if len(cohorts):
        new = cohorts[cohorts["age"] == 0].groupby("cohort")["customers"].sum()
        curve = value_curve(new, cohorts, 12)
        for months_ago, customers in new.items():
            known += customers * curve[months_ago : months_ago + 12]
        last, before = new[new.index <= 12].sum(), new[(new.index > 12) & (new.index <= 24)].sum()
        growth = min(max(last / before, 0.5), 2.0) if before else 1.0
        # Half a year lies between the middle of the last twelve months and the forecast's first.
        arrivals = last / 12 * growth ** ((np.arange(12) + 6.5) / 12)
        won = np.array([arrivals[: k + 1] @ curve[k::-1][: k + 1] for k in range(12)])
    return pd.DataFrame({
        "order_month": [f"{year:04d}-{m:02d}" for m in range(1, 13)], "revenue_known": known, "revenue_new": won,
        "revenue_forecast": known + won,
    })


def revenue_forecast(months: DataFrame, years: tuple[int, ...] = (2024, 2025)) -> DataFrame:
    """Revenue expected in each month of ``years``; each year uses only what came before it.

    ``months`` is the table of :func:`~cohortscope.operators.cohorts.customer_months`.
    ``revenue_known`` comes from customers with an order before the year,
    ``revenue_new`` from those won later.  A year without any history gets zeros.
    """
    month, cohort = month_text_index("order_month"), month_text_index("cohort_month")
    customer = Window.partitionBy("customer_id")
    orders_before = lambda year: F.sum(F.when(month < year * 12, F.col("orders"))).over(customer)
    # Small accounts are alike from here on; of the others, those of one size are.
    per_year = months.where("customer_id IS NOT NULL AND order_month IS NOT NULL").select(
        month.alias("month"), cohort.alias("cohort_index"), "months_since_cohort", "orders", "revenue",
        F.array(*[F.struct(F.lit(y).alias("year"), orders_before(y).alias("all_orders")) for y in years]).alias("years"),
    ).select("*", F.inline("years")).where(F.col("month") < F.col("year") * 12)
    sized = checkpointed(per_year.groupBy(
        "year", (F.col("year") * 12 - F.col("cohort_index")).alias("cohort"), F.col("months_since_cohort").alias("age"),
        F.when(F.col("all_orders") >= LARGE_ORDERS, F.col("all_orders")).alias("all_orders"),
    ).agg(
        F.sum("orders").alias("orders"), F.sum(F.coalesce("revenue", F.lit(0))).cast("double").alias("money"),
        F.count(F.lit(1)).alias("customers"),
    ))
    totals = sized.groupBy("year").agg(F.sum("orders").alias("total_orders"))  # one row per year
    large = F.coalesce(F.col("all_orders") >= F.col("total_orders") * LARGE_SHARE, F.lit(False)) | (F.col("cohort") > RECENT)
    cells = (
        sized.join(F.broadcast(totals), "year").withColumn("large", large).where(~F.col("large") | (F.col("age") >= F.col("cohort") - 12))
        .groupBy("year", F.when(~F.col("large"), F.col("cohort")).alias("cohort"), F.when(~F.col("large"), F.col("age")).alias("age"))
        .agg(F.sum(F.when(F.col("large"), F.col("money") / 12).otherwise(F.col("money"))).alias("revenue"), F.sum("customers").alias("customers"))
    )
    empty = months.sparkSession.createDataFrame([(y, None, None, 0.0, 0) for y in years], "year int, cohort long, age long, revenue double, customers long")
    return cells.unionByName(empty).groupBy("year").applyInPandas(
        forecast_year, "order_month string, revenue_known double, revenue_new double, revenue_forecast double"
    )
