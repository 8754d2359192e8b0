"""Queries without an exact SQL statement, checked against brute force over DuckDB results."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest

from cohortscope.plans import table_queries as q
from cohortscope.plans import table_queries_sql as s
from tests.conftest import data_dir
from tests.rowcompare import diff_rows

TABLES = "odd"


@pytest.fixture(scope="module")
def con():
    d = data_dir(TABLES)
    c = duckdb.connect()
    for t in ("shop_orders", "media_spend", "order_feed"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    yield c
    c.close()


def _index(year_month: str) -> int:
    return int(year_month[:4]) * 12 + int(year_month[5:7]) - 1


def test_chain_ladder_projection(spark, con):
    revenue = con.execute(s.COHORT_REVENUE_SQL).fetchall()
    counts = dict(con.execute(s.ACQUISITION_COUNTS_SQL).fetchall())
    latest = con.execute(
        "SELECT strftime(max(order_date), '%Y-%m') FROM shop_orders WHERE customer_id IS NOT NULL"
    ).fetchone()[0]
    cohorts = sorted(c for c, n in counts.items() if c is not None and n > 0)
    by_age = defaultdict(dict)
    for c, age, rev in revenue:
        if c in counts and age is not None and rev is not None:
            by_age[c][age] = rev
    observed = {c: _index(latest) - _index(c) for c in cohorts}

    def cum(c, k):
        return sum((v for a, v in by_age[c].items() if a <= k), start=0)

    factors = []
    for k in range(24):
        num = sum(cum(c, k + 1) for c in cohorts if observed[c] >= k + 1)
        den = sum(cum(c, k) for c in cohorts if observed[c] >= k + 1)
        factors.append(float(num) / float(den) if den != 0 else 1.0)
    expected = []
    for c in cohorts:
        a = observed[c]
        value = float(cum(c, min(a, 24))) / counts[c]
        growth = math.prod(factors[k] for k in range(a, 24)) if a < 24 else 1.0
        expected.append((c, a, value, value * growth))
    got = [tuple(r) for r in q.ltv_projection_chain_ladder(spark, data_dir(TABLES)).collect()]
    assert diff_rows(got, expected) == []


def test_revenue_quantiles_are_within_rank_tolerance(spark, con):
    rows = con.execute(
        f"SELECT cohort_month, revenue FROM ({s.COHORT_ORDERS_SQL}) WHERE cohort_month IS NOT NULL AND revenue IS NOT NULL"
    ).fetchall()
    values = defaultdict(list)
    for c, r in rows:
        values[c].append(r)
    got = {r["cohort_month"]: r for r in q.revenue_quantiles_by_cohort_approx(spark, data_dir(TABLES)).collect()}
    assert set(got) == set(values)
    for c, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[c]["orders"] == n
        for col, qq in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = max(1, math.ceil(qq * n) - math.ceil(0.01 * n))
            hi = min(n, math.ceil(qq * n) + math.ceil(0.01 * n))
            assert vs[lo - 1] <= got[c][col] <= vs[hi - 1], (c, col)


def test_new_customers_approx_is_close(spark, con):
    exact = dict(con.execute(s.ACQUISITION_COUNTS_SQL).fetchall())
    got = {r[0]: r[1] for r in q.new_customers_approx(spark, data_dir(TABLES)).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        if n == 0:
            assert got[c] == 0
        elif n < 40:
            assert abs(got[c] - n) <= 2
        else:
            assert abs(got[c] - n) <= 0.05 * n


def test_heavy_customers(spark, con):
    total = con.execute("SELECT count(*) FROM shop_orders").fetchone()[0]
    counts = dict(con.execute("SELECT customer_id, count(*) FROM shop_orders GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in q.heavy_customers_approx(spark, data_dir(TABLES)).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[c] >= 0.009 * total and abs(got[c] - counts[c]) <= 0.001 * total for c in got)


def test_length_profile_approx_within_rank_band(spark, con):
    exact = {r[0]: r for r in con.execute(s.COLUMN_LENGTH_PROFILE_SQL).fetchall()}
    got = {r["column_name"]: r for r in q.column_length_profile_approx(spark, data_dir(TABLES)).collect()}
    assert set(got) == set(exact)
    for name in ("file_name", "order_id", "order_date", "customer_id", "channel", "revenue"):
        lengths = [r[0] for r in con.execute(f"SELECT length({name}) FROM order_feed WHERE {name} IS NOT NULL").fetchall()]
        n, length = len(lengths), got[name]["p90_length"]
        assert sum(v <= length for v in lengths) >= 0.89 * n and sum(v < length for v in lengths) <= 0.91 * n


def test_observed_age_grid(spark, con):
    revenue = con.execute(s.COHORT_REVENUE_SQL).fetchall()
    counts = dict(con.execute(s.ACQUISITION_COUNTS_SQL).fetchall())
    ages = sorted({a for _, a, _ in revenue if a is not None})
    grid = q.ltv_cumulative_matrix_observed_ages(spark, data_dir(TABLES))
    assert grid.columns == ["cohort_month"] + [f"m{a}" for a in ages]
    rows = {r["cohort_month"]: r for r in grid.collect()}
    for c in {c for c, _, _ in revenue if c is not None}:
        for a in (ages[0], ages[len(ages) // 2], ages[-1]):
            total = sum((v for cc, aa, v in revenue if cc == c and aa is not None and aa <= a and v is not None), start=0)
            expected = float(total) / counts[c] if counts.get(c) else 0.0
            assert math.isclose(rows[c][f"m{a}"], expected, rel_tol=1e-9, abs_tol=1e-9)


def test_earliest_orders(spark, con):
    got = [tuple(r) for r in q.earliest_orders(spark, data_dir(TABLES)).collect()]
    expected = con.execute(f"SELECT * FROM ({s.COHORT_ORDERS_SQL}) ORDER BY order_date NULLS LAST, order_id LIMIT 10").fetchall()
    assert [(r[0], r[1]) for r in got] == [(r[0], r[1]) for r in expected]


def test_summary_restatement(spark):
    d = data_dir(TABLES)
    c = duckdb.connect()
    c.execute(f"CREATE VIEW base AS SELECT * FROM read_parquet('{d}/shop_orders.parquet')")
    c.execute(f"CREATE VIEW media_spend AS SELECT * FROM read_parquet('{d}/media_spend.parquet')")
    c.execute(f"CREATE VIEW order_feed AS SELECT * FROM read_parquet('{d}/order_feed.parquet')")
    c.execute(f"CREATE TABLE feed_current AS {s.DEDUPE_ORDER_FEED_SQL}")
    c.execute("CREATE VIEW shop_orders AS SELECT * FROM base")
    before = {r[0]: r for r in c.execute(s.SUMMARY_CUMULATIVE_SQL).fetchall()}
    c.execute(
        "CREATE OR REPLACE VIEW shop_orders AS SELECT order_id, order_date, customer_id, channel, revenue, cost FROM base "
        "UNION ALL SELECT order_id, order_date, customer_id, channel, revenue, NULL::DECIMAL(18,4) FROM feed_current"
    )
    after = {r[0]: r for r in c.execute(s.SUMMARY_CUMULATIVE_SQL).fetchall()}
    expected = []
    for m in set(before) | set(after):
        b, a = before.get(m, (m, None, None, None)), after.get(m, (m, None, None, None))
        expected.append((m, b[1], b[2], a[1], a[2], None))
    got = [tuple(r)[:5] + (None,) for r in q.summary_restatement(spark, d).collect()]
    assert diff_rows(got, expected) == []


def test_projection_backtest_uses_only_what_was_known(spark, con):
    revenue = con.execute(s.COHORT_REVENUE_SQL).fetchall()
    counts = {c: n for c, n in con.execute(s.ACQUISITION_COUNTS_SQL).fetchall() if c is not None and n > 0}
    by_age = defaultdict(dict)
    for c, age, rev in revenue:
        if c in counts and age is not None and rev is not None:
            by_age[c][age] = rev
    latest = max(_index(c) + age for c, age, _ in revenue if c in counts and age is not None)

    def cum(c, k):
        return float(sum((v for a, v in by_age[c].items() if a <= k), start=0))

    expected = []
    for c, n in counts.items():
        for a in range(12) if _index(c) + 12 <= latest else ():
            growth = 1.0
            for k in range(a, 12):
                known = [d for d in counts if _index(d) + k + 1 <= _index(c) + a]
                before = sum(cum(d, k) for d in known)
                growth *= sum(cum(d, k + 1) for d in known) / before if before else 1.0
            observed, actual = cum(c, a) / n, cum(c, 12) / n
            expected.append((c, a, observed, observed * growth, actual, observed * growth / actual - 1 if actual else None))
    got = [tuple(r) for r in q.ltv_projection_backtest(spark, data_dir(TABLES)).collect()]
    assert expected and diff_rows(got, expected) == []
