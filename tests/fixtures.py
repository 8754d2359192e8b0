"""Small inputs that can be checked by hand.

``sample_*`` are ten orders and twenty spend rows of a toy shop, published sample
values whose summary is known.  ``edge_*`` are made up for the tests to hit one rule per row:
a later order listed first, an undated order, a same-day tie, a refund, a
duplicate row, a month without spend, a month with zero spend, an order
without a customer and an order with NULL revenue.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cohortscope.sources.tables import ORDER_SCHEMA, SPEND_SCHEMA


def _orders(spark: SparkSession, rows) -> DataFrame:
    data = [
        (oid, None if d is None else dt.datetime.fromisoformat(d), cust, ch, None if rev is None else Decimal(str(rev)))
        for cust, ch, oid, d, rev in rows
    ]
    return spark.createDataFrame(data, ORDER_SCHEMA)


def _spend(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([(m, c, Decimal(str(s))) for m, c, s in rows], SPEND_SCHEMA)


def sample_orders(spark: SparkSession) -> DataFrame:
    return _orders(
        spark,
        [
            ("C001", "paid_search", 1001, "2023-01-15", 59.99),
            ("C001", "paid_search", 1004, "2023-02-17", 19),
            ("C002", "organic", 1002, "2023-01-18", 39),
            ("C002", "organic", 1008, "2023-04-11", 20),
            ("C003", "paid_social", 1003, "2023-02-03", 89),
            ("C004", "email", 1005, "2023-03-02", 120),
            ("C005", "affiliate", 1006, "2023-03-21", 45),
            ("C006", "paid_search", 1007, "2023-04-01", 60),
            ("C007", "paid_social", 1009, "2023-04-20", 75),
            ("C008", "paid_search", 1010, "2023-05-05", 140),
        ],
    )


def sample_spend(spark: SparkSession) -> DataFrame:
    table = {
        "2023-01": (800, 500, 200, 100),
        "2023-02": (900, 600, 220, 120),
        "2023-03": (950, 650, 250, 120),
        "2023-04": (1000, 700, 260, 130),
        "2023-05": (1100, 720, 270, 130),
    }
    channels = ("paid_search", "paid_social", "affiliate", "email")
    return _spend(spark, [(m, c, v) for m, vals in table.items() for c, v in zip(channels, vals)])


def edge_orders(spark: SparkSession) -> DataFrame:
    return _orders(
        spark,
        [
            ("A", "email", 1, "2023-01-01", 5),
            ("A", "search", 2, "2022-12-31", 10),
            ("A", "social", 3, None, 2),
            ("B", "search", 4, "2022-12-05", 30),
            ("B", "search", 5, "2023-03-10", -4),
            ("C", "social", 6, "2023-02-07", 4),
            ("C", "social", 6, "2023-02-07", 4),
            ("D", "search", 8, "2023-03-01", 6),
            ("D", "email", 7, "2023-03-01", 12),
            (None, "search", 9, "2023-04-02", 99),
            ("E", "search", 10, "2023-05-09", None),
        ],
    )


def edge_spend(spark: SparkSession) -> DataFrame:
    return _spend(
        spark,
        [
            ("2022-12", "search", 100),
            ("2022-12", "email", 20),
            ("2023-01", "search", 70),
            ("2023-03", "email", 0),
            ("2023-04", "search", 50),
            ("2023-05", "search", 10),
        ],
    )
