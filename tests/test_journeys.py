"""Channel journeys, double orders, waits and revenue levels against plain versions on made-up orders."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from cohortscope.operators import breaks, doubles, waiting
from tests.rowcompare import diff_rows

SCHEMA = "order_id long, order_date timestamp_ntz, customer_id string, channel string, revenue decimal(18,4)"


def made_up_orders(seed: int, customers: int = 60) -> list[tuple]:
    """Orders with repeats of ids, ties in time, refunds, missing values and one large account."""
    rng = random.Random(seed)
    rows, start = [], dt.datetime(2023, 1, 1)
    for c in range(customers):
        for _ in range(150 if c == 0 else rng.choice([1, 1, 2, 3, 5, 9])):
            when = start + dt.timedelta(minutes=30 * rng.randrange(48 * 250))
            order, channel, amount = rng.randrange(10**6), rng.choice("aabbcd"), Decimal(rng.choice([10, 10, 25, 0, -5]))
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                row = (order, when, f"C{c}", channel, amount)
                rows.append(tuple(None if rng.random() < 0.03 else v for v in row))
                when += dt.timedelta(minutes=rng.choice([0, 30, 60, 61]))
                channel = rng.choice([channel, "b"])
                order = rng.choice([order, rng.randrange(10**6)])
    return rows


@pytest.fixture(scope="module")
def orders():
    return made_up_orders(1)


@pytest.fixture(scope="module")
def history(spark, orders):
    return spark.createDataFrame(orders, SCHEMA)


def plain_journeys(orders: list[tuple]) -> tuple[dict, Counter, Counter]:
    """Channels of every customer in order, and orders and revenue per channel."""
    groups = defaultdict(list)
    for i, (order, when, customer, channel, revenue) in enumerate(orders):
        if None not in (when, customer, channel):
            groups[customer, ("row", i) if order is None else order].append((when, channel, revenue or 0))
    places, count, revenue = defaultdict(list), Counter(), Counter()
    for (customer, order), rows in groups.items():
        when, channel, _ = min(rows)
        places[customer].append((when, isinstance(order, tuple), 0 if isinstance(order, tuple) else order, channel))
        count[channel] += 1
        revenue[channel] += sum(r[2] for r in rows)
    return {c: [p[3] for p in sorted(rows)] for c, rows in places.items()}, count, revenue


def test_next_order_curve(history, orders):
    days = defaultdict(set)
    for _, when, customer, _, _ in orders:
        if when and customer and when < dt.datetime(2023, 8, 1):
            days[customer].add(when.date())
    waits = defaultdict(list)
    for seen in days.values():
        seen = sorted(seen)
        for n, (a, b) in enumerate(itertools.zip_longest(seen, seen[1:]), 1):
            waits[n].append(((b or dt.date(2023, 7, 31)) - a, b is not None))
    expected = []
    for n, all_waits in waits.items():
        share = 1.0
        for d in sorted({w for w, ended in all_waits if ended}):
            risk, again = sum(w >= d for w, _ in all_waits), sum(w == d and ended for w, ended in all_waits)
            share *= 1 - again / risk
            expected.append((n, d.days, risk, again, share))
    assert not diff_rows(waiting.next_order_curve(history, until="2023-08-01").collect(), expected)


def test_probable_double_orders(history, orders):
    gaps = {}
    known = [o for o in orders if None not in (o[0], o[1], o[2], o[4]) and o[4] > 0]
    for a, b in itertools.product(known, known):
        apart = abs((b[1] - a[1]).total_seconds())
        if a[2] == b[2] and a[4] == b[4] and a[0] < b[0] and apart <= 3600:
            key = (a[2], a[4], a[0], b[0])
            gaps[key] = min(apart, gaps.get(key, apart))
    assert len(gaps) > 20
    assert not diff_rows(doubles.probable_double_orders(history).collect(), [(*k, v) for k, v in gaps.items()])


def test_cuts_are_the_cheapest():
    rng = random.Random(9)
    for _ in range(60):
        values = [Decimal(rng.choice([0, 1, 1, 10, 11]) + level) for level in rng.choices([0, 20], k=3) for _ in range(rng.randint(1, 3))]
        n = len(values)
        noise = sum((b - a) ** 2 for a, b in itertools.pairwise(values)) / Decimal(2 * max(n - 1, 1))

        def cost(starts: tuple) -> float:
            runs = [values[a:b] for a, b in zip(starts, (*starts[1:], n))]
            spread = sum(sum((v - sum(r) / len(r)) ** 2 for v in r) for r in runs)
            return round(float(spread) + 2 * math.log(n) * float(noise) * (len(starts) - 1), 9)

        every = [(0, *cuts) for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
        assert tuple(breaks.steady_runs(values)) == min(every, key=lambda s: (cost(s), len(s), s))


def test_channel_revenue_breaks(spark):
    month = lambda i, day=3: dt.datetime(2022 + i // 12, i % 12 + 1, day)
    rows = [(i, month(i), "C1", "a", Decimal(100 if i < 12 else 300) + i % 2) for i in range(24)]
    rows += [(99, month(5), None, "b", None), (98, month(5), "C1", "b", Decimal(-7)), (97, None, "C1", "a", Decimal(10**6))]
    found = breaks.channel_revenue_breaks(spark.createDataFrame(rows, SCHEMA)).orderBy("channel", "from_month").collect()
    assert [tuple(r) for r in found if r["channel"] == "a"] == [
        ("a", "2022-01", "2022-12", 12, 100.5, None), ("a", "2023-01", "2023-12", 12, 300.5, pytest.approx(300.5 / 100.5 - 1)),
    ]
    assert sum(r["months"] for r in found if r["channel"] == "b") == 24
