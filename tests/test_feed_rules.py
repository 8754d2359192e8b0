"""Feed validation rules on single values, and de-duplication keyed by order id or delivery."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cohortscope.operators import feed
from cohortscope.sources.tables import FEED_SCHEMA

ARRIVED = dt.datetime(2023, 3, 1, 6)


def _check(spark, order_date="2023-01-05", revenue="1", order_id="1"):
    # A made-up export line carrying the value under test.
    line = (ARRIVED, "f.csv", 2, order_id, order_date, "C1", "email", revenue)
    row = feed.validate_feed(spark.createDataFrame([line], FEED_SCHEMA)).collect()[0]
    return row["order_date"], row["revenue"], row["order_id"], row["reason"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-01-05", dt.datetime(2023, 1, 5)),
        (" 2024-02-29 ", dt.datetime(2024, 2, 29)),
        ("2023-01-05T23:59:59", dt.datetime(2023, 1, 5, 23, 59, 59)),
        ("2023-01-05 07:08:09", dt.datetime(2023, 1, 5, 7, 8, 9)),
        ("2023-01-05 07:08:09\n", "bad_order_date"),
        ("2023-01-05 10:59:60", "bad_order_date"),
        ("2023-02-29", "bad_order_date"),
        ("2023-01-05 24:00:00", "bad_order_date"),
        ("2023-01-05 10:00", "bad_order_date"),
        ("2023-1-05", "bad_order_date"),
        ("2023-01-05 10:00:00.5", "bad_order_date"),
        ("2023-00-10", "bad_order_date"),
        ("NA", None),
    ],
)
def test_order_date_rule(spark, text, expected):
    parsed, _rev, _oid, reason = _check(spark, order_date=text)
    if isinstance(expected, str):
        assert parsed is None and reason == expected
    else:
        assert parsed == expected and reason is None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("-12.5", Decimal("-12.5000")),
        (" 7 ", Decimal("7.0000")),
        ("1.2345", Decimal("1.2345")),
        ("1.23456", "bad_revenue"),
        (".5", "bad_revenue"),
        ("+5", "bad_revenue"),
        ("$5", "bad_revenue"),
        ("5\n", "bad_revenue"),
        ("null", None),
    ],
)
def test_revenue_rule(spark, text, expected):
    _date, revenue, _oid, reason = _check(spark, revenue=text)
    if isinstance(expected, str):
        assert revenue is None and reason == expected
    else:
        assert revenue == expected and reason is None


def test_first_failing_field_names_the_reason(spark):
    assert _check(spark, order_id="x", order_date="bad", revenue="bad")[3] == "bad_order_id"
    assert _check(spark, order_date="bad", revenue="bad")[3] == "bad_order_date"


def test_dedupe_keys_by_order_id_or_delivery(spark):
    t = [dt.datetime(2023, 1, d) for d in (2, 3, 4)]
    # Made-up accepted lines: a re-delivered line, a later correction, a tie on arrival
    # time settled by file name, and two lines without an order id.
    rows = [
        (t[0], "a.csv", 2, 1, None, "C1", "email", Decimal("10")),
        (t[1], "a.csv", 2, 1, None, "C1", "email", Decimal("99")),
        (t[1], "b.csv", 2, 1, None, "C1", "email", Decimal("11")),
        (t[2], "c.csv", 5, 2, None, "C2", "paid", Decimal("5")),
        (t[2], "d.csv", 5, 2, None, "C2", "paid", Decimal("6")),
        (t[0], "a.csv", 3, None, None, "C3", "email", Decimal("1")),
        (t[0], "a.csv", 4, None, None, "C3", "email", Decimal("1")),
    ]
    schema = "ingested_at timestamp_ntz, file_name string, line_no long, order_id long, order_date timestamp_ntz, customer_id string, channel string, revenue decimal(18,4)"
    current = feed.dedupe_order_feed(spark.createDataFrame(rows, schema))
    got = sorted((r["file_name"], r["line_no"], r["order_id"], r["revenue"]) for r in current.collect())
    assert got == [
        ("a.csv", 3, None, Decimal("1")),
        ("a.csv", 4, None, Decimal("1")),
        ("b.csv", 2, 1, Decimal("11")),
        ("d.csv", 5, 2, Decimal("6")),
    ]
