"""Lifetime value (LTV) per cohort and age.

``ltv(c, k)`` is the revenue of cohort ``c`` at age ``k`` over the cohort's
**original** size (not the customers active at that age).  Cumulative values
are exact decimal running sums divided once, so results do not depend on how
rows are partitioned.  The long forms keep only ages with orders; the matrices
are dense over a list of ages and carry young cohorts flat.

Everything here consumes cohort-level tables (one row per cohort and age), so
the windows are partitioned by cohort and the joins are against one row per
cohort month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_text_index
from cohortscope.functions.frames import checkpointed
from cohortscope.functions.numbers import ratio

DEFAULT_AGES = (0, 1, 2, 3, 6, 9, 12, 18, 24, 36)


def _running(order_col: str, *partition: str) -> Window:
    return (
        Window.partitionBy(*partition)
        .orderBy(F.asc_nulls_last(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _dated_cohorts(ages: DataFrame) -> DataFrame:
    return ages.where(F.col("cohort_month").isNotNull())


def ltv_by_cohort(ages: DataFrame) -> DataFrame:
    """Per-period LTV: ``cohort_month, months_since_cohort, ltv``.

    ``ages`` is :func:`~cohortscope.operators.cohorts.cohort_ages` (cohort
    revenue rows with the cohort's size).
    """
    return _dated_cohorts(ages).select(
        "cohort_month", "months_since_cohort", ratio("revenue", "new_customers").alias("ltv")
    )


def ltv_cumulative(ages: DataFrame) -> DataFrame:
    """Running LTV per cohort over its observed ages (NULL age last), long and sparse."""
    running = F.sum("revenue").over(_running("months_since_cohort", "cohort_month"))
    return _dated_cohorts(ages).select(
        "cohort_month",
        "months_since_cohort",
        ratio(running, "new_customers").alias("ltv_cumulative"),
    )


def _grid(ages: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row per non-NULL cohort with conditional revenue sums over the cohort size; 0 when empty."""
    sums = _dated_cohorts(ages).groupBy("cohort_month").agg(
        F.max("new_customers").alias("_size"), *[F.sum(cond).alias(f"_{name}") for name, cond in columns.items()]
    )
    return sums.select(
        "cohort_month",
        *[F.coalesce(ratio(f"_{name}", "_size"), F.lit(0.0)).alias(name) for name in columns],
    )


def _age_col(k: int) -> str:
    return f"m{k}"


def ltv_matrix(ages: DataFrame, ages_list: Sequence[int] = DEFAULT_AGES) -> DataFrame:
    """Cohort x age grid of per-period LTV (``m0, m1, ...``); gaps, NULL revenue and empty cohorts are 0."""
    age = F.col("months_since_cohort")
    return _grid(ages, {_age_col(k): F.when(age == k, F.col("revenue")) for k in sorted(set(ages_list))})


def ltv_cumulative_matrix(ages: DataFrame, ages_list: Sequence[int] = DEFAULT_AGES) -> DataFrame:
    """Cohort x age grid of cumulative LTV: ``mK`` sums every age from 0 to K, listed or not.

    Ages without orders add 0, so young cohorts are carried flat; NULL ages are ignored.
    """
    age = F.col("months_since_cohort")
    return _grid(ages, {_age_col(k): F.when(age <= k, F.col("revenue")) for k in sorted(set(ages_list))})


def observed_ages(ages: DataFrame) -> list[int]:
    """The distinct non-NULL ages present in any cohort (a short list: months of the calendar span)."""
    rows = ages.where(F.col("months_since_cohort").isNotNull()).select("months_since_cohort").distinct().collect()
    return sorted(int(r[0]) for r in rows)


def ltv_cumulative_matrix_observed(ages: DataFrame) -> DataFrame:
    """Cumulative LTV grid with one column per age observed in any cohort (the report's grid)."""
    return ltv_cumulative_matrix(ages, observed_ages(ages))


def ltv_at_age(ages: DataFrame, age: int, uplift: float = 0.10) -> DataFrame:
    """Cumulative LTV at ``age`` per cohort, a target ``uplift`` above it, and whether the cohort reached the age."""
    a = F.col("months_since_cohort")
    sums = _dated_cohorts(ages).groupBy("cohort_month").agg(
        F.max("new_customers").alias("_size"),
        F.sum(F.when(a <= age, F.col("revenue"))).alias("_revenue"),
        F.coalesce(F.max(a) >= age, F.lit(False)).alias("reached"),
    )
    value = F.coalesce(ratio("_revenue", "_size"), F.lit(0.0))
    return sums.select(
        "cohort_month",
        value.alias("ltv_at_age"),
        (value * F.lit(1.0 + uplift)).alias("target"),
        "reached",
    )


def channel_ages(months: DataFrame) -> DataFrame:
    """Per dated (cohort_month, acquisition_channel, months_since_cohort): running revenue and group size.

    ``months`` is :func:`~cohortscope.operators.cohorts.customer_months` with the
    acquisition channel; only known customers count.  Columns: the three keys,
    ``revenue_cumulative`` (exact, 0 when all NULL) and ``new_customers`` (the
    customers acquired in that cohort through that channel).  A customer's
    first month is age 0 of its cohort, so the size is counted in the same
    aggregation as the revenue and spread over the group's ages by a window:
    one read of the orders serves both.
    """
    known = months.where(
        F.col("customer_id").isNotNull() & F.col("cohort_month").isNotNull() & F.col("months_since_cohort").isNotNull()
    )
    keys = ["cohort_month", "acquisition_channel"]
    per_age = known.groupBy(*keys, "months_since_cohort").agg(
        F.sum("revenue").alias("_revenue"),
        F.count(F.when(F.col("order_month") == F.col("cohort_month"), True)).alias("_new"),
    )
    running = F.coalesce(
        F.sum("_revenue").over(_running("months_since_cohort", *keys)),
        F.lit(0).cast("decimal(28,4)"),
    )
    # Both windows span one group's ages: bounded by the calendar.
    size = F.sum("_new").over(Window.partitionBy(*keys)).cast("long")
    return per_age.select(*keys, "months_since_cohort", running.alias("revenue_cumulative"), size.alias("new_customers"))


def ltv_cumulative_by_channel(months: DataFrame) -> DataFrame:
    """Running LTV per (cohort_month, acquisition_channel, months_since_cohort).

    ``months`` is :func:`~cohortscope.operators.cohorts.customer_months` with the
    acquisition channel.  The divisor is the customers acquired in that cohort
    through that channel.
    """
    return channel_ages(months).select(
        "cohort_month",
        "acquisition_channel",
        "months_since_cohort",
        ratio("revenue_cumulative", "new_customers").alias("ltv_cumulative"),
    )


def contribution_ages(months: DataFrame) -> DataFrame:
    """Per dated cohort and age: known customers' contribution and the cohort's size.

    ``months`` is :func:`~cohortscope.operators.cohorts.customer_months` with
    ``with_contribution=True``.  Columns: ``cohort_month, months_since_cohort,
    contribution, new_customers``; only (cohort, age) pairs with a known
    customer are kept.  Size and contribution come from one aggregation and a
    window over each cohort's ages, so one read of the orders serves both.
    """
    known = F.col("customer_id").isNotNull()
    stats = (
        months.where(F.col("cohort_month").isNotNull())
        .groupBy("cohort_month", "months_since_cohort")
        .agg(
            F.sum(F.when(known, F.col("contribution"))).alias("contribution"),
            F.count(F.when(known, True)).alias("_known_rows"),
            F.count(F.when(F.col("order_month").eqNullSafe(F.col("cohort_month")), F.col("customer_id"))).alias("_new"),
        )
    )
    # The window spans one cohort's ages: bounded by the calendar.
    size = F.sum("_new").over(Window.partitionBy("cohort_month")).cast("long")
    return (
        stats.withColumn("new_customers", size)
        .where(F.col("_known_rows") > 0)
        .select("cohort_month", "months_since_cohort", "contribution", "new_customers")
    )


def contribution_ltv(months: DataFrame) -> DataFrame:
    """Running contribution value (revenue minus cost) per cohort and age over the original size.

    ``months`` is :func:`~cohortscope.operators.cohorts.customer_months` with
    ``with_contribution=True``; an order whose revenue or cost is NULL adds
    nothing.  Columns: ``cohort_month, months_since_cohort,
    contribution_cumulative, new_customers``.
    """
    running = F.sum("contribution").over(_running("months_since_cohort", "cohort_month"))
    return contribution_ages(months).select(
        "cohort_month",
        "months_since_cohort",
        ratio(running, "new_customers").alias("contribution_cumulative"),
        "new_customers",
    )


def ltv_projection_chain_ladder(ages: DataFrame, latest_month: str | None = None, horizon: int = 24) -> DataFrame:
    """Project each cohort's cumulative LTV to age ``horizon`` with chain-ladder development factors.

    ``latest_month`` (``yyyy-MM``) is the last month with orders; by default it
    is the latest month any dated cohort row reaches (cohort month plus age),
    which is the month of the latest dated order of a known customer.  A
    cohort's observed age is the month boundaries from its cohort month to it.
    ``R(c, k)`` is the exact revenue of ages ``0..k``; the factor
    ``f_k = sum R(c, k+1) / sum R(c, k)`` runs over cohorts observed to at least
    ``k + 1`` (1 when there are none or the sum is 0).  The projection
    multiplies the observed value by ``f_k`` for ``k`` from the observed age to
    ``horizon - 1``.

    Every table here is cohort x age sized and the factors are a table of at
    most ``horizon`` rows joined back by age; nothing reaches the driver.
    ``ages`` is checkpointed first because several branches read it, so the
    order history behind it is read once.
    """
    ages = checkpointed(ages)
    base = _dated_cohorts(ages).where(F.col("new_customers") > 0)
    if latest_month is None:
        # One window over the cohort x age rows (bounded by the calendar, not by orders).
        reached = month_text_index("cohort_month") + F.col("months_since_cohort")
        latest = F.max(reached).over(Window.partitionBy())
    else:
        latest = month_text_index(F.lit(latest_month))
    sized = (
        base.withColumn("_latest", latest)
        .groupBy("cohort_month", "new_customers")
        .agg(F.max("_latest").alias("_latest"))
        .select(
            "cohort_month",
            "new_customers",
            (F.col("_latest") - month_text_index("cohort_month")).cast("long").alias("observed_age"),
        )
    )
    dense = sized.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
    dated = ages.where(F.col("months_since_cohort").isNotNull()).select("cohort_month", "months_since_cohort", "revenue")
    cum = (
        dense.join(dated, "cohort_month", "left")
        .groupBy("cohort_month", "new_customers", "observed_age", "k")
        .agg(
            F.coalesce(
                F.sum(F.when(F.col("months_since_cohort") <= F.col("k"), F.col("revenue"))),
                F.lit(0).cast("decimal(28,4)"),
            ).alias("R")
        )
    )
    nxt = cum.select("cohort_month", (F.col("k") - 1).alias("k"), F.col("R").alias("R_next"))
    pairs = cum.join(nxt, ["cohort_month", "k"]).where((F.col("k") < horizon) & (F.col("observed_age") >= F.col("k") + 1))
    factors = pairs.groupBy("k").agg(ratio(F.sum("R_next"), F.sum("R")).alias("f"))
    # Ages from the observed one to horizon - 1, each with its factor (1 when none was found).
    steps = sized.select(
        "cohort_month", "observed_age", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("k")
    ).where(F.col("k") >= F.col("observed_age"))
    growth = (
        steps.join(F.broadcast(factors), "k", "left")
        .groupBy("cohort_month")
        .agg(F.product(F.coalesce(F.col("f"), F.lit(1.0))).alias("_growth"))
    )
    at_observed = cum.where(F.col("k") == F.least(F.col("observed_age"), F.lit(horizon)))
    ltv_observed = ratio("R", "new_customers")
    return at_observed.join(growth, "cohort_month", "left").select(
        "cohort_month",
        "observed_age",
        ltv_observed.alias("ltv_observed"),
        (ltv_observed * F.coalesce(F.col("_growth"), F.lit(1.0))).alias("ltv_projected_24"),
    )


def ltv_projection_backtest(ages: DataFrame, horizon: int = 12) -> DataFrame:
    """The chain-ladder projection as it stood at each earlier month, next to what cohorts reached.

    One row per cohort that has reached age ``horizon`` and observed age below
    it.  The projection made at cohort month plus observed age uses only
    development factors that were known by then.  All tables are cohort x age
    sized; ``ages`` is checkpointed because several branches read it.
    """
    ages = checkpointed(ages)
    month = month_text_index("cohort_month")
    age, zero = F.col("months_since_cohort"), F.lit(0).cast("decimal(28,4)")
    latest = F.max(F.max(month + age)).over(Window.partitionBy())
    cohorts = (
        _dated_cohorts(ages).where(F.col("new_customers") > 0).groupBy("cohort_month")
        .agg(
            F.max("new_customers").alias("size"),
            F.array(*[F.coalesce(F.sum(F.when(age <= k, F.col("revenue"))), zero) for k in range(horizon + 1)]).alias("reached"),
            latest.alias("latest"),
        )
        .withColumn("month", month)
    )
    development = cohorts.select("month", F.posexplode("reached").alias("k", "revenue"), "reached").select(
        "k", (F.col("month") + F.col("k") + 1).alias("known_from"), "revenue", F.get("reached", F.col("k") + 1).alias("next_revenue")
    )
    made = (
        cohorts.where(F.col("month") + horizon <= F.col("latest"))
        .withColumn("observed_age", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .withColumn("k", F.explode(F.sequence(F.col("observed_age"), F.lit(horizon - 1))))
        .withColumn("made_at", F.col("month") + F.col("observed_age"))
    )
    known = F.col("known_from") <= F.col("made_at")
    growth = (
        made.join(development, "k")
        .groupBy("cohort_month", "size", "reached", "observed_age", "k")
        .agg(ratio(F.sum(F.when(known, F.col("next_revenue"))), F.sum(F.when(known, F.col("revenue")))).alias("factor"))
        .groupBy("cohort_month", "size", "reached", "observed_age")
        .agg(F.product(F.coalesce("factor", F.lit(1.0))).alias("growth"))
    )
    observed = ratio(F.get("reached", F.col("observed_age")), "size")
    return growth.select(
        "cohort_month",
        F.col("observed_age").cast("long").alias("observed_age"),
        observed.alias("ltv_observed"),
        (observed * F.col("growth")).alias(f"ltv_projected_{horizon}"),
        ratio(F.get("reached", F.lit(horizon)), "size").alias(f"ltv_actual_{horizon}"),
    ).withColumn("error_share", ratio(f"ltv_projected_{horizon}", f"ltv_actual_{horizon}") - 1)


def ltv_change_drivers(months: DataFrame, age: int = 2) -> DataFrame:
    """Each cohort's change in LTV at ``age`` against the cohort before, split into channel mix and quality.

    ``months`` is :func:`~cohortscope.operators.cohorts.customer_months` with the
    acquisition channel.  The mix effect is the change of the channels' shares at
    their average value, the quality effect the change of their values at their
    average share.  A channel that one cohort lacks has share 0 there and the
    other's value.  Cohorts that have not reached ``age`` are left out.
    """
    month = month_text_index("cohort_month")
    young = F.col("months_since_cohort").between(0, age)
    per_cohort = Window.partitionBy("cohort_month")
    channels = checkpointed(
        months.where(F.col("customer_id").isNotNull() & F.col("cohort_month").isNotNull())
        .groupBy("cohort_month", "acquisition_channel")
        .agg(
            F.count(F.when(F.col("order_month") == F.col("cohort_month"), True)).alias("new"),
            F.coalesce(F.sum(F.when(young, F.col("revenue"))), F.lit(0)).alias("revenue"),
            F.max(month_text_index("order_month")).alias("last"),
        )
        .withColumn("latest", F.max("last").over(Window.partitionBy()))
        .where(month + age <= F.col("latest"))
        .select(
            "cohort_month", "acquisition_channel",
            ratio("new", F.sum("new").over(per_cohort)).alias("share"), ratio("revenue", "new").alias("value"),
        )
    )
    in_order = Window.orderBy("cohort_month")  # one row per cohort month
    cohorts = channels.select("cohort_month").distinct().select(
        "cohort_month", F.lead("cohort_month").over(in_order).alias("next_month")
    )
    nothing = F.lit(None).cast("double")
    current = channels.select(
        "cohort_month", "acquisition_channel", "share", "value", nothing.alias("prev_share"), nothing.alias("prev_value"),
        F.lit(None).cast("string").alias("prev_month"),
    )
    previous = channels.join(cohorts, "cohort_month").where(F.col("next_month").isNotNull()).select(
        F.col("next_month").alias("cohort_month"), "acquisition_channel", nothing.alias("share"), nothing.alias("value"),
        F.col("share").alias("prev_share"), F.col("value").alias("prev_value"), F.col("cohort_month").alias("prev_month"),
    )
    sides = ("share", "value", "prev_share", "prev_value", "prev_month")
    both = current.union(previous).groupBy("cohort_month", "acquisition_channel").agg(*[F.max(c).alias(c) for c in sides])
    s, s_prev = F.coalesce("share", F.lit(0.0)), F.coalesce("prev_share", F.lit(0.0))
    v, v_prev = F.coalesce("value", "prev_value"), F.coalesce("prev_value", "value")
    effects = both.groupBy("cohort_month").agg(
        F.max("prev_month").alias("prev_cohort_month"),
        F.sum(s * v).alias(f"ltv_at_{age}"),
        F.sum((s - s_prev) * (v + v_prev) / 2).alias("mix_effect"),
        F.sum((s + s_prev) / 2 * (v - v_prev)).alias("quality_effect"),
    )
    return effects.where(F.col("prev_cohort_month").isNotNull()).select(
        "cohort_month", "prev_cohort_month", f"ltv_at_{age}",
        (F.col("mix_effect") + F.col("quality_effect")).alias("ltv_change"), "mix_effect", "quality_effect",
    )
