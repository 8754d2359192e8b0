"""The cohort change log against all known orders, recounted after every arrival month."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from cohortscope.plans.change_log import ChangeLog
from tests.rowcompare import diff_rows

HISTORY = "order_id long, order_date timestamp_ntz, customer_id string, channel string, revenue decimal(18,4)"
LINES = (
    "file_name string, line_no long, ingested_at timestamp_ntz, order_id long, order_date timestamp_ntz, "
    "customer_id string, channel string, revenue decimal(18,4)"
)


def made_up_lines(rng: random.Random) -> list[tuple]:
    """Accepted lines in order of arrival, with corrections, files delivered twice and orders that come late."""
    lines, when = [], dt.datetime(2023, 1, 1)
    for n in range(400):
        when += dt.timedelta(hours=rng.randint(1, 12))
        order = rng.choice([None, *range(120)])
        dated = None if rng.random() < 0.05 else when - dt.timedelta(days=rng.choice([0, 0, 1, 40, 300]))
        customer = rng.choice([None, "", *(f"C{i}" for i in range(25))])
        lines.append((f"f{n // 9}", n % 9, when, order, dated, customer, "a", rng.choice([None, Decimal(rng.randint(-5, 50))])))
        if rng.random() < 0.1:  # the same line again, a day later
            lines.append((*lines[-1][:2], when + dt.timedelta(days=1), *lines[-1][3:]))
    return sorted(lines, key=lambda r: r[2])


def plain_figures(orders: list[tuple]) -> dict[str, tuple[int, Decimal]]:
    """``cohort -> (new customers, revenue)`` of ``(order_date, customer_id, revenue)`` rows."""
    first, revenue = {}, Counter()
    for when, customer, amount in orders:
        if customer is not None:
            revenue[customer] += amount or 0
            if when:
                first[customer] = min(first.get(customer, when), when)
    cohorts = {c: when.strftime("%Y-%m") for c, when in first.items()}
    return {m: (sum(x == m for x in cohorts.values()), sum(revenue[c] for c, x in cohorts.items() if x == m)) for m in set(cohorts.values())}


def known_orders(lines: list[tuple]) -> list[tuple]:
    deliveries = {}
    for line in lines:
        deliveries.setdefault(line[:2], line)
    current = {}
    for line in deliveries.values():
        key = line[:2] if line[3] is None else line[3]
        if key not in current or (line[2], *line[:2]) > (current[key][2], *current[key][:2]):
            current[key] = line
    return [(r[4], r[5], r[7]) for r in current.values()]


@pytest.mark.parametrize("cuts", [(), (60, 61, 200, 330)])
def test_changes_equal_a_recount(spark, scratch, cuts):
    rng = random.Random(7)
    lines = made_up_lines(rng)
    history = [(1000 + i, dt.datetime(2022, rng.randint(1, 12), 3), f"C{rng.randrange(30)}", "a", Decimal(9)) for i in range(40)]
    log = ChangeLog(spark, f"{scratch}/log")
    log.start(spark.createDataFrame(history, HISTORY))
    log.start(spark.createDataFrame([], HISTORY))  # changes nothing
    for batch, (a, b) in enumerate(zip((0, *cuts), (*cuts, len(lines)))):
        spark.createDataFrame(lines[a:b], LINES).write.parquet(f"{scratch}/feed/accepted/batch_id={batch}")
        if batch == 1:  # a run that stops before it publishes leaves nothing behind
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(log, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
                with pytest.raises(KeyboardInterrupt):
                    log.update(f"{scratch}/feed")
        log.update(f"{scratch}/feed")
        log.update(f"{scratch}/feed")  # nothing new

    base = [(o[1], o[2], o[4]) for o in history]
    before, expected = plain_figures(base), []
    for month in sorted({r[2].strftime("%Y-%m") for r in lines}):
        now = plain_figures(base + known_orders([r for r in lines if r[2].strftime("%Y-%m") <= month]))
        for cohort in before.keys() | now.keys():
            (n0, r0), (n1, r1) = before.get(cohort, (0, 0)), now.get(cohort, (0, 0))
            if (n0, r0) != (n1, r1):
                expected.append((month, cohort, n1 - n0, Decimal(r1 - r0)))
        before = now
    assert not diff_rows(log.changes().collect(), expected)
    assert not diff_rows(log.figures().collect(), [(c, *v) for c, v in before.items()])
