"""Held-out quality of the predictive models and optimality of the BG/NBD fit."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.operators import models
from cohortscope.sources.tables import read_orders
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def orders(spark):
    return read_orders(spark, data_dir("sf0.01"))


def _nelder_mead(f, x0, iters=4000, scale=0.5):
    """A plain Nelder-Mead maximizer, independent of the library's Newton search."""
    k = len(x0)
    pts = [np.array(x0, dtype=float)] + [np.array(x0, dtype=float) + scale * np.eye(k)[i] for i in range(k)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)[::-1]
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        centroid = np.mean(pts[:-1], axis=0)
        worst = pts[-1]
        refl = centroid + (centroid - worst)
        fr = f(refl)
        if fr > vals[0]:
            exp = centroid + 2 * (centroid - worst)
            fe = f(exp)
            pts[-1], vals[-1] = (exp, fe) if fe > fr else (refl, fr)
        elif fr > vals[-2]:
            pts[-1], vals[-1] = refl, fr
        else:
            con = centroid + 0.5 * (worst - centroid)
            fc = f(con)
            if fc > vals[-1]:
                pts[-1], vals[-1] = con, fc
            else:
                best = pts[0]
                pts = [best] + [best + 0.5 * (p - best) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
        if max(vals) - min(vals) < 1e-12 * max(1.0, abs(vals[0])):
            break
    i = int(np.argmax(vals))
    return pts[i], vals[i]


def test_bgnbd_fit_reaches_the_maximum(orders):
    summary = models.bgnbd_summary(orders).toPandas()
    fit = models.bgnbd_fit(orders).collect()[0]
    assert fit["customers"] == len(summary)
    x, t_x, T_ = (summary[c].to_numpy(dtype=float) for c in ("x", "t_x", "T"))
    n = np.ones(len(x))
    def ll(p):
        return models._bgnbd_loglik(np.asarray(p), x, t_x, T_, n)

    ours = np.log([fit["r"], fit["alpha"], fit["a"], fit["b"]])
    assert math.isclose(ll(ours), fit["log_likelihood"], rel_tol=1e-9)
    _, other = _nelder_mead(ll, ours + 0.3)
    assert fit["log_likelihood"] >= other - 1e-6 * abs(other)
    assert min(fit["r"], fit["alpha"], fit["a"], fit["b"]) > 0


def test_value_forecast_beats_the_training_mean(orders):
    data = models.early_behaviour(orders, 90, 365)
    train_mean = data.where(F.col("cohort_month").between("2021-01", "2022-12")).agg(F.avg("label_revenue")).collect()[0][0]
    pred = models.customer_value_forecast(orders)
    joined = pred.join(data.select("customer_id", "label_revenue"), "customer_id").toPandas()
    assert len(joined) == pred.count() > 0
    rmse = math.sqrt(((joined.predicted_value - joined.label_revenue) ** 2).mean())
    base = math.sqrt(((train_mean - joined.label_revenue) ** 2).mean())
    assert rmse <= base


def _auc(y, p):
    order = np.argsort(p, kind="mergesort")
    ranks = np.empty(len(p))
    sp = p[order]
    i = 0
    while i < len(sp):
        j = i
        while j + 1 < len(sp) and sp[j + 1] == sp[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = y == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_repeat_propensity_ranks_and_calibrates(orders):
    data = models.early_behaviour(orders, 30, 365)
    base = data.where(F.col("cohort_month").between("2021-01", "2022-12")).agg(F.avg("label_repeat")).collect()[0][0]
    pred = models.repeat_propensity(orders)
    joined = pred.join(data.select("customer_id", "label_repeat"), "customer_id").toPandas()
    y = joined.label_repeat.to_numpy()
    p = joined.propensity.to_numpy()
    assert ((p >= 0) & (p <= 1)).all()
    eps = 1e-15

    def logloss(q):
        q = np.clip(q, eps, 1 - eps)
        return -np.mean(y * np.log(q) + (1 - y) * np.log(1 - q))

    assert _auc(y, p) >= 0.55
    assert logloss(p) <= logloss(np.full_like(p, base))


@pytest.mark.parametrize("x", [0, 1, 4, 1200])
def test_expected_order_days_equal_a_fine_sum_over_the_drop_out_chance(x):
    fit = {"r": 0.7, "alpha": 60.0, "a": 1.3, "b": 4.0}
    t_x, age, days = (0.0 if x == 0 else 1380.0), 1400.0, 365.0
    active, expected = models.expected_order_days(fit, np.array([float(x)]), np.array([t_x]), np.array([age]), days)
    p = (np.arange(4_000_000) + 0.5) / 4_000_000
    log_density = (fit["a"] - 1) * np.log(p) + (fit["b"] + x - 1) * np.log1p(-p)
    density = np.exp(log_density - log_density.max())
    orders = (1 - (1 + p * days / (fit["alpha"] + age)) ** -(fit["r"] + x)) / p
    assert expected[0] == pytest.approx(active[0] * (density * orders).sum() / density.sum(), abs=1e-4)
    assert 0 < active[0] <= 1 and (x > 0 or active[0] == 1)


def test_expected_orders_cover_every_customer(orders):
    rows = models.customer_expected_orders(orders).toPandas()
    assert len(rows) == models.bgnbd_summary(orders).count()
    assert rows.p_active.between(0, 1).all() and (rows.expected_order_days >= 0).all()
