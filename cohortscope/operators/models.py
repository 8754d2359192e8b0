"""Customer-level predictive models: BG/NBD repeat-purchase fit, 9-month value
forecast and repeat propensity.

Features and labels are built with DataFrame aggregations over the
cohort-tagged orders.  Training uses Spark ML (distributed gradient-based
solvers).  The BG/NBD likelihood is summed over compressed customer summaries
with ``mapInPandas`` on every step of a damped Newton search, so customer
data never leaves the executors; only the four parameters, the likelihood and
its derivatives travel to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.functions.dates import MICROS_PER_DAY, micros_between
from cohortscope.functions.frames import checkpointed
from cohortscope.operators.cohorts import cohort_orders

# --- BG/NBD ------------------------------------------------------------------------------------


def bgnbd_summary(orders: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Per known customer with a dated order: repeat days ``x``, recency ``t_x`` and age ``T`` in days.

    Days are calendar days with an order; ``x`` counts those after the first,
    ``t_x`` is days from the first to the last order day and ``T`` from the
    first order day to ``as_of``.
    """
    days = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.col("order_date").cast("date").alias("day"))
        .distinct()
    )
    per = days.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("x"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    end = F.lit(as_of).cast("date")
    return per.select(
        "customer_id",
        F.col("x").cast("long").alias("x"),
        F.datediff("last", "first").cast("double").alias("t_x"),
        F.datediff(end, "first").cast("double").alias("T"),
    )


def _lgamma_shift(base: float, counts: np.ndarray, max_x: int) -> np.ndarray:
    """``lgamma(base + x) - lgamma(base)`` for integer ``x`` via a running sum of logs."""
    steps = np.log(base + np.arange(max_x, dtype=np.float64))
    table = np.concatenate([[0.0], np.cumsum(steps)])
    return table[counts]


def _bgnbd_loglik(params: np.ndarray, x: np.ndarray, t_x: np.ndarray, T_: np.ndarray, n: np.ndarray) -> float:
    r, alpha, a, b = np.exp(params)
    max_x = int(x.max()) if len(x) else 0
    xi = x.astype(np.int64)
    a1 = _lgamma_shift(r, xi, max_x) + r * math.log(alpha)
    # ln B(a, b + x) - ln B(a, b) = [lgamma(b+x) - lgamma(b)] - [lgamma(a+b+x) - lgamma(a+b)]
    a2 = _lgamma_shift(b, xi, max_x) - _lgamma_shift(a + b, xi, max_x)
    a3 = -(r + x) * np.log(alpha + T_)
    with np.errstate(divide="ignore", invalid="ignore"):
        a4 = np.where(
            x > 0,
            math.log(a) - np.log(np.maximum(b + x - 1, 1e-300)) - (r + x) * np.log(alpha + t_x),
            -np.inf,
        )
    ll = a1 + a2 + np.logaddexp(a3, a4)
    return float(np.sum(n * ll))


def _stencil(center: np.ndarray, h: float) -> list[np.ndarray]:
    """Points for a central-difference gradient and Hessian around ``center``."""
    k = len(center)
    pts = [center.copy()]
    eye = np.eye(k) * h
    for i in range(k):
        pts.append(center + eye[i])
        pts.append(center - eye[i])
    for i in range(k):
        for j in range(i + 1, k):
            pts.append(center + eye[i] + eye[j])
            pts.append(center - eye[i] - eye[j])
    return pts


def _derivatives(values: list[float], k: int, h: float) -> tuple[float, np.ndarray, np.ndarray]:
    f0 = values[0]
    plus = np.array([values[1 + 2 * i] for i in range(k)])
    minus = np.array([values[2 + 2 * i] for i in range(k)])
    grad = (plus - minus) / (2 * h)
    hess = np.zeros((k, k))
    for i in range(k):
        hess[i, i] = (plus[i] - 2 * f0 + minus[i]) / h**2
    idx = 1 + 2 * k
    for i in range(k):
        for j in range(i + 1, k):
            fpp, fmm = values[idx], values[idx + 1]
            idx += 2
            hess[i, j] = hess[j, i] = (fpp - plus[i] - plus[j] + 2 * f0 - minus[i] - minus[j] + fmm) / (2 * h**2)
    return f0, grad, hess


def _evaluate(compressed: DataFrame, points: list[np.ndarray]) -> list[float]:
    """Summed log-likelihood at each parameter point, evaluated where the data lives."""
    pts = [p.tolist() for p in points]
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("ll", T.DoubleType())])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        data = pd.concat(frames)
        if data.empty:
            return
        x, t_x, T_, n = (data[c].to_numpy(dtype=np.float64) for c in ("x", "t_x", "T", "n"))
        lls = [_bgnbd_loglik(np.array(p), x, t_x, T_, n) for p in pts]
        yield pd.DataFrame({"i": np.arange(len(pts), dtype=np.int32), "ll": lls})

    rows = compressed.mapInPandas(partial, schema).groupBy("i").agg(F.sum("ll").alias("ll")).collect()
    out = [0.0] * len(pts)
    for r in rows:
        out[r["i"]] = r["ll"]
    return out


def fit_bgnbd(summary_df: DataFrame, max_iter: int = 60, tol: float = 1e-10) -> dict[str, float]:
    """Maximum-likelihood BG/NBD parameters (Fader, Hardie and Lee, 2005) over customer summaries.

    Customers with equal ``(x, t_x, T)`` are merged with a weight, which bounds
    the data by the calendar span rather than the customer count.  The search
    runs on log-parameters with Levenberg-style damping; each step is one
    distributed evaluation of the likelihood on a small stencil.
    """
    # Checkpointed, then cached for the many evaluations: a lost executor costs a re-read
    # of the checkpoint, not a new pass over the orders.
    compressed = checkpointed(summary_df.groupBy("x", "t_x", "T").agg(F.count(F.lit(1)).alias("n"))).persist()
    try:
        totals = compressed.agg(F.sum("n").alias("n"), F.avg("T").alias("T")).collect()[0]
        customers = int(totals["n"] or 0)
        theta = np.array([0.0, math.log(max(float(totals["T"] or 1.0), 1.0)), 0.0, 0.0])
        h = 1e-4
        lam = 1e-3
        k = 4
        best = None
        for _ in range(max_iter):
            f0, grad, hess = _derivatives(_evaluate(compressed, _stencil(theta, h)), k, h)
            best = f0
            scales = [lam * f for f in (1.0, 10.0, 100.0, 1e3, 1e4, 1e5)]
            candidates = []
            for s in scales:
                try:
                    step = np.linalg.solve(-hess + s * np.diag(np.maximum(np.abs(np.diag(hess)), 1e-8)), grad)
                except np.linalg.LinAlgError:
                    continue
                candidates.append((s, theta + np.clip(step, -2.0, 2.0)))
            values = _evaluate(compressed, [c for _, c in candidates]) if candidates else []
            improved = [(v, s, c) for v, (s, c) in zip(values, candidates) if np.isfinite(v) and v > f0]
            if not improved:
                if np.max(np.abs(grad)) < 1e-6 * max(1.0, abs(f0)):
                    break
                lam *= 100.0
                if lam > 1e12:
                    break
                continue
            v, s, c = max(improved, key=lambda t: t[0])
            gain = v - f0
            theta = c
            best = v
            lam = max(s / 10.0, 1e-9)
            if gain <= tol * max(1.0, abs(v)):
                break
        r, alpha, a, b = (float(v) for v in np.exp(theta))
        return {"r": r, "alpha": alpha, "a": a, "b": b, "log_likelihood": float(best), "customers": customers}
    finally:
        compressed.unpersist()


def bgnbd_fit(orders: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """One-row DataFrame with the fitted BG/NBD parameters, log-likelihood and customer count."""
    fit = fit_bgnbd(bgnbd_summary(orders, as_of))
    schema = T.StructType(
        [T.StructField(c, T.DoubleType()) for c in ("r", "alpha", "a", "b", "log_likelihood")]
        + [T.StructField("customers", T.LongType())]
    )
    return orders.sparkSession.createDataFrame(
        [(fit["r"], fit["alpha"], fit["a"], fit["b"], fit["log_likelihood"], fit["customers"])], schema
    )


def _drop_out_nodes(a: float, b: float, size: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights of Gauss-Jacobi quadrature for the mean of a function over Beta(a, b)."""
    alpha, beta = b - 1, a - 1
    k = np.arange(1, size, dtype=np.float64)
    s = 2 * k + alpha + beta
    middle = np.append((beta - alpha) / (alpha + beta + 2), (beta**2 - alpha**2) / (s * (s + 2)))
    side = np.empty(size - 1)
    side[0] = 4 * a * b / ((a + b) ** 2 * (a + b + 1))
    k, s = k[1:], s[1:]
    side[1:] = 4 * k * (k + alpha) * (k + beta) * (k + alpha + beta) / (s**2 * (s + 1) * (s - 1))
    points, vectors = np.linalg.eigh(np.diag(middle) + np.diag(np.sqrt(side), 1) + np.diag(np.sqrt(side), -1))
    return np.clip((1 + points) / 2, 1e-300, 1.0), vectors[0] ** 2


def expected_order_days(
    fit: dict[str, float], x: np.ndarray, t_x: np.ndarray, T_: np.ndarray, days: float
) -> tuple[np.ndarray, np.ndarray]:
    """Chance that a customer is still active, and the order days to expect in the next ``days``.

    The conditional expectation of Fader, Hardie and Lee (2005), as the mean over
    the drop-out probability of an active customer.  Its closed form loses all
    digits for accounts with many orders; the mean does not.
    """
    r, alpha, a, b = (fit[c] for c in ("r", "alpha", "a", "b"))
    with np.errstate(over="ignore"):
        gone = a / np.where(x > 0, b + x - 1, 1.0) * np.exp((r + x) * np.log((alpha + T_) / (alpha + t_x)))
    active = np.where(x > 0, 1 / (1 + gone), 1.0)
    expected = np.zeros(len(x))
    for count in np.unique(x):
        same = x == count
        p, weight = _drop_out_nodes(a, b + count)
        growth = np.log1p(p * (days / (alpha + T_[same]))[:, None])
        expected[same] = (-np.expm1(-(r + count) * growth) / p) @ weight
    return active, active * expected


def customer_expected_orders(orders: DataFrame, as_of: str = "2025-01-01", days: int = 365) -> DataFrame:
    """Per known customer with a dated order: repeat days, chance of being active and order days expected next."""
    customers = checkpointed(bgnbd_summary(orders, as_of))
    fit = fit_bgnbd(customers)

    @F.pandas_udf("p_active double, expected_order_days double")
    def expect(x: pd.Series, t_x: pd.Series, T_: pd.Series) -> pd.DataFrame:
        active, expected = expected_order_days(fit, x.to_numpy(np.float64), t_x.to_numpy(), T_.to_numpy(), days)
        return pd.DataFrame({"p_active": active, "expected_order_days": expected})

    return customers.select("customer_id", F.col("x").alias("repeat_days"), expect("x", "t_x", "T").alias("e")).select(
        "customer_id", "repeat_days", "e.*"
    )


# --- early-behaviour features ------------------------------------------------------------------


def early_behaviour(orders: DataFrame, feature_days: int, label_days: int) -> DataFrame:
    """Per known customer with a dated first order: features from the first ``feature_days``, and labels.

    Features use only orders dated at most ``feature_days`` after the first
    order, plus cohort month and acquisition channel.  ``label_revenue`` is the
    revenue (NULL as 0) of orders after ``feature_days`` and up to
    ``label_days``; ``label_repeat`` is 1 when such an order exists.

    The tagged orders are stored before they are grouped: Spark splits the join
    of an account with many orders only if no grouping by customer follows it in
    the same job.  The result is stored too, as training reads it many times.
    """
    age = micros_between("first_order_date", "order_date")
    tagged = checkpointed(
        cohort_orders(orders, keep_first_date=True)
        .where(F.col("first_order_date").isNotNull() & (F.col("order_date").isNull() | (age <= F.lit(label_days * MICROS_PER_DAY))))
        .select("customer_id", "cohort_month", "acquisition_channel", "first_order_date", "order_date", "revenue")
    )
    early = F.col("order_date").isNotNull() & (age <= F.lit(feature_days * MICROS_PER_DAY))
    later = (age > F.lit(feature_days * MICROS_PER_DAY)) & (age <= F.lit(label_days * MICROS_PER_DAY))
    rev = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(18,4)"))
    first_day = F.col("order_date") == F.col("first_order_date")
    per = tagged.groupBy("customer_id", "cohort_month", "acquisition_channel").agg(
        F.count(F.when(early, True)).alias("early_orders"),
        F.sum(F.when(early, rev)).cast("double").alias("early_revenue"),
        F.sum(F.when(first_day, rev)).cast("double").alias("first_revenue"),
        F.countDistinct(F.when(early, F.col("order_date").cast("date"))).alias("early_days"),
        F.count(F.when(early & (age > 0), True)).alias("early_repeats"),
        F.sum(F.when(later, rev)).cast("double").alias("_label_revenue"),
        F.count(F.when(later, True)).alias("_label_orders"),
    )
    features = per.select(
        "customer_id",
        "cohort_month",
        F.coalesce("acquisition_channel", F.lit("(none)")).alias("channel_key"),
        F.col("early_orders").cast("double").alias("early_orders"),
        F.log1p(F.greatest(F.coalesce("early_revenue", F.lit(0.0)), F.lit(0.0))).alias("log_early_revenue"),
        F.log1p(F.greatest(F.coalesce("first_revenue", F.lit(0.0)), F.lit(0.0))).alias("log_first_revenue"),
        F.log1p(F.col("early_orders").cast("double")).alias("log_early_orders"),
        F.col("early_days").cast("double").alias("early_days"),
        (F.col("early_repeats") > 0).cast("double").alias("repeated_early"),
        F.substring("cohort_month", 6, 2).alias("cohort_calendar_month"),
        F.coalesce("_label_revenue", F.lit(0.0)).alias("label_revenue"),
        (F.col("_label_orders") > 0).cast("double").alias("label_repeat"),
    )
    return checkpointed(features)


_NUMERIC = ["log_early_revenue", "log_first_revenue", "log_early_orders", "early_days", "repeated_early"]


def _features() -> list:
    return [
        StringIndexer(inputCol="channel_key", outputCol="channel_idx", handleInvalid="keep"),
        StringIndexer(inputCol="cohort_calendar_month", outputCol="month_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_idx", "month_idx"], outputCols=["channel_vec", "month_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=_NUMERIC + ["channel_vec", "month_vec"], outputCol="features"),
    ]


def _split(data: DataFrame, train: tuple[str, str], score: tuple[str, str]) -> tuple[DataFrame, DataFrame]:
    c = F.col("cohort_month")
    return data.where(c.between(*train)), data.where(c.between(*score))


def customer_value_forecast(
    orders: DataFrame,
    train: tuple[str, str] = ("2021-01", "2022-12"),
    score: tuple[str, str] = ("2023-01", "2023-12"),
) -> DataFrame:
    """Predicted revenue in days 91-365 after the first order, from the first 90 days.

    A linear model with Huber loss on log-scaled early behaviour, channel and
    calendar month, trained on the ``train`` cohorts and applied to the
    ``score`` cohorts.  The Huber loss keeps a single wholesale account from
    setting the slope for everyone, but follows the typical customer.  A constant
    lifts predictions to the mean of the training customers, without accounts
    that bring in more than a hundredth of their revenue, so that totals are right.
    """
    data = early_behaviour(orders, 90, 365)
    training, scoring = _split(data, train, score)
    model = Pipeline(
        stages=_features()
        + [LinearRegression(featuresCol="features", labelCol="label_revenue", loss="huber", regParam=0.0, maxIter=200)]
    ).fit(training)
    total = training.agg(F.sum("label_revenue")).first()[0] or 0.0
    ordinary = model.transform(training).where(F.col("label_revenue") <= max(total, 0.0) / 100)
    missed = ordinary.agg(F.avg(F.col("label_revenue") - F.col("prediction"))).first()[0] or 0.0
    return model.transform(scoring).select(
        "customer_id", "cohort_month", F.greatest(F.col("prediction") + missed, F.lit(0.0)).alias("predicted_value")
    )


def repeat_propensity(
    orders: DataFrame,
    train: tuple[str, str] = ("2021-01", "2022-12"),
    score: tuple[str, str] = ("2023-01", "2023-12"),
) -> DataFrame:
    """Chance of another order between day 31 and day 365, from the first 30 days (logistic regression)."""
    data = early_behaviour(orders, 30, 365)
    training, scoring = _split(data, train, score)
    model = Pipeline(
        stages=_features()
        + [LogisticRegression(featuresCol="features", labelCol="label_repeat", regParam=1e-4, maxIter=200)]
    ).fit(training)
    scored = model.transform(scoring)
    return scored.select("customer_id", "cohort_month", vector_to_array("probability")[1].alias("propensity"))
