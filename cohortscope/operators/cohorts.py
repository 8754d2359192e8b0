"""Orders to acquisition cohorts.

A customer's cohort is the calendar month of their earliest dated order; an
order's age is the number of month boundaries between that first order and the
order.  Customer ids are compared exactly (case and white space matter); the
empty string is a customer like any other.  Orders without a customer form one
group of their own in :func:`first_orders` but are never tagged or counted.

Shape at scale: the order history is the only large input and every metric
here reduces it with partial (map-side) aggregation before the first shuffle.
The per-order table (:func:`cohort_orders`) needs one join on ``customer_id``;
Spark's adaptive execution broadcasts the customer side only when its measured
size is below the broadcast threshold and splits a hot customer's partition
(skew join) otherwise, which is why the customer side is stored first.  Cohort metrics skip that join altogether: they roll
orders up to one row per customer and month first (:func:`customer_months`),
so even an account holding a large share of all orders becomes a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_boundaries, month_start, month_text, month_text_index
from cohortscope.functions.frames import checkpointed
from cohortscope.functions.numbers import ratio

COHORT_ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "order_month",
    "customer_id",
    "channel",
    "revenue",
    "cohort_month",
    "acquisition_channel",
    "months_since_cohort",
)


def _first_channel_key(orders_date: Column, order_id: Column, channel: Column) -> Column:
    """Ordering key of an order for picking the acquisition channel.

    Orders with a channel only; dated orders before undated ones, then by date,
    order id and channel text.  ``min`` over this struct picks the channel.
    """
    return F.when(
        channel.isNotNull(),
        F.struct(
            orders_date.isNull().alias("undated"),
            orders_date.alias("order_date"),
            order_id.alias("order_id"),
            channel.alias("channel"),
        ),
    )


def _money(value: Column | str, name: str | None = None) -> Column:
    """A revenue total in the type all metrics return; sums of sums widen it."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(28,4)").alias(name or value)


def fact_orders(orders: DataFrame) -> DataFrame:
    """The order fact table: the five order columns plus ``order_month``.

    Nothing is dropped or cleaned: repeated rows, refunds and NULLs pass through.
    """
    return orders.select(
        "order_id",
        "order_date",
        month_text("order_date").alias("order_month"),
        "customer_id",
        "channel",
        "revenue",
    )


def first_orders(orders: DataFrame) -> DataFrame:
    """One row per customer value (NULL included): first order time, cohort and acquisition channel.

    ``acquisition_channel`` is the channel of the customer's earliest order that
    has a channel (NULL dates last, ties by order id, then channel text), so it
    does not depend on row order or partitioning.
    """
    key = _first_channel_key(F.col("order_date"), F.col("order_id"), F.col("channel"))
    agg = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.min(key).alias("_first_key"),
    )
    return agg.select(
        "customer_id",
        "first_order_date",
        month_start("first_order_date").alias("cohort_month_date"),
        month_text("first_order_date").alias("cohort_month"),
        F.col("_first_key.channel").alias("acquisition_channel"),
    )


def cohort_orders(orders: DataFrame, firsts: DataFrame | None = None, keep_first_date: bool = False) -> DataFrame:
    """Tag each order of a known customer with cohort, acquisition channel and age.

    Orders without a customer are left out; repeated rows are kept.  With
    ``keep_first_date`` the customer's ``first_order_date`` is kept as well.

    Unless given, the first orders are computed and checkpointed here: adaptive
    execution splits a hot customer's partition only if both sides of the join
    come straight from their shuffle, with no aggregation in between.
    """
    firsts = checkpointed(first_orders(orders)) if firsts is None else firsts
    known = orders.where(F.col("customer_id").isNotNull())
    cust = firsts.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "first_order_date", "cohort_month", "acquisition_channel"
    )
    tagged = known.join(cust, "customer_id", "inner")
    cols = [
        F.col("order_id"),
        F.col("order_date"),
        month_text("order_date").alias("order_month"),
        F.col("customer_id"),
        F.col("channel"),
        F.col("revenue"),
        F.col("cohort_month"),
        F.col("acquisition_channel"),
        month_boundaries("first_order_date", "order_date").alias("months_since_cohort"),
    ]
    if keep_first_date:
        cols.append(F.col("first_order_date"))
    return tagged.select(*cols)


def customer_months(orders: DataFrame, with_channel: bool = False, with_contribution: bool = False) -> DataFrame:
    """Orders rolled up to one row per (customer_id, order month), tagged with the cohort.

    Columns: ``customer_id, order_month, month_first_date, month_last_date,
    orders, revenue, revenue_rows`` (+ ``contribution``), then the customer's
    ``first_order_date``, ``cohort_month``, ``months_since_cohort`` (+
    ``acquisition_channel``).  NULL customers and NULL months are groups of their
    own, so every metric keyed by cohort and age can be read from this table.

    The first aggregation is partially computed on the map side, so the shuffle
    carries at most one row per customer, month and input partition; the window
    that finds the cohort then sees one row per customer and month.
    ``with_channel`` adds the acquisition channel, whose ordering key is a
    struct and therefore aggregated by sorting instead of hashing.
    """
    aggs = [
        F.min("order_date").alias("month_first_date"),
        F.max("order_date").alias("month_last_date"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.count("revenue").alias("revenue_rows"),
    ]
    if with_contribution:
        aggs.append(F.sum(F.col("revenue") - F.col("cost")).alias("contribution"))
    if with_channel:
        aggs.append(F.min(_first_channel_key(F.col("order_date"), F.col("order_id"), F.col("channel"))).alias("_key"))
    monthly = orders.withColumn("order_month", month_text("order_date")).groupBy("customer_id", "order_month").agg(*aggs)
    per_customer = Window.partitionBy("customer_id")
    tagged = monthly.withColumn("first_order_date", F.min("month_first_date").over(per_customer))
    if with_channel:
        tagged = tagged.withColumn("acquisition_channel", F.min("_key").over(per_customer).getField("channel")).drop("_key")
    return tag_cohorts(tagged)


def tag_cohorts(monthly: DataFrame) -> DataFrame:
    """Add ``cohort_month`` and ``months_since_cohort`` to a (customer_id, order_month) table.

    The cohort is the customer's earliest non-NULL ``order_month`` (text order
    is chronological); the age counts month boundaries from it.  The window is
    partitioned by customer over a few rows per customer.
    """
    cohort = F.min("order_month").over(Window.partitionBy("customer_id"))
    return monthly.withColumn("cohort_month", cohort).withColumn(
        "months_since_cohort", (month_text_index("order_month") - month_text_index("cohort_month")).cast("long")
    )


def cohort_age_stats(months: DataFrame) -> DataFrame:
    """Per (cohort_month, months_since_cohort): known customers' revenue and rows, and cohort size.

    Columns: ``cohort_month, months_since_cohort, revenue, known_rows,
    new_at_age, new_customers``.  ``revenue`` sums orders of known customers
    (NULL when none or all NULL); ``known_rows`` counts their customer-months;
    ``new_at_age`` counts customers whose first month this is, and
    ``new_customers`` is the cohort's size on every row.  One aggregation and a
    window over cohort x age rows: every cohort metric reads this single branch,
    so the order history is scanned once per query.
    """
    known = F.col("customer_id").isNotNull()
    stats = months.groupBy("cohort_month", "months_since_cohort").agg(
        F.sum(F.when(known, F.col("revenue"))).alias("revenue"),
        F.count(F.when(known, True)).alias("known_rows"),
        F.count(F.when(F.col("order_month").eqNullSafe(F.col("cohort_month")), F.col("customer_id"))).alias("new_at_age"),
    )
    # The window spans one cohort's ages: bounded by the calendar.
    return stats.withColumn("new_customers", F.sum("new_at_age").over(Window.partitionBy("cohort_month")).cast("long"))


def cohort_ages(orders: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Rows of :func:`cohort_revenue` with the cohort's ``new_customers`` attached.

    The input of every LTV and summary metric: ``cohort_month,
    months_since_cohort, revenue, new_customers``.
    """
    months = customer_months(orders) if months is None else months
    stats = cohort_age_stats(months)
    return stats.where(F.col("known_rows") > 0).select("cohort_month", "months_since_cohort", "revenue", "new_customers")


def cohort_revenue(orders: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Revenue per (cohort_month, months_since_cohort); ages without orders have no row.

    Exact decimal sums over orders of known customers; NULL revenue is ignored
    and a group whose revenue is all NULL is NULL.  NULL cohort and NULL age
    (undated orders) form their own groups.
    """
    return cohort_ages(orders, months).select("cohort_month", "months_since_cohort", _money("revenue"))


def acquisition_counts(orders: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Exact new customers per cohort month (NULL cohort included).

    Each customer is counted in the month of its first dated order.  A cohort
    month reached only by orders without a customer shows 0.
    """
    months = customer_months(orders) if months is None else months
    first_rows = months.where(F.col("order_month").eqNullSafe(F.col("cohort_month")))
    return first_rows.groupBy("cohort_month").agg(F.count("customer_id").alias("new_customers"))


def cohort_calendar_revenue(orders: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Revenue and order count per (cohort_month, order_month): the layered revenue view."""
    months = customer_months(orders) if months is None else months
    return (
        months.where(F.col("customer_id").isNotNull())
        .groupBy("cohort_month", "order_month")
        .agg(_money(F.sum("revenue"), "revenue"), F.sum("orders").alias("orders"))
    )


def cohort_active_customers(orders: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Customers of each cohort who order at each age, and their share of the cohort."""
    months = customer_months(orders) if months is None else months
    known = months.where(
        F.col("customer_id").isNotNull() & F.col("cohort_month").isNotNull() & F.col("months_since_cohort").isNotNull()
    )
    active = known.groupBy("cohort_month", "months_since_cohort").agg(F.count(F.lit(1)).alias("active_customers"))
    counts = acquisition_counts(orders, months)
    # One row per cohort month: bounded by the calendar, not by the data.
    return active.join(F.broadcast(counts), "cohort_month", "left").select(
        "cohort_month",
        "months_since_cohort",
        "active_customers",
        ratio("active_customers", "new_customers").alias("retention"),
    )


def acquisition_channel_mix(orders: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """New customers per (cohort_month, acquisition_channel) and each channel's share of the cohort."""
    firsts = first_orders(orders) if firsts is None else firsts
    mix = (
        firsts.where(F.col("customer_id").isNotNull())
        .groupBy("cohort_month", "acquisition_channel")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    per_cohort = Window.partitionBy("cohort_month")
    return mix.withColumn("share", ratio(F.col("new_customers"), F.sum("new_customers").over(per_cohort)))


def customer_value(orders: DataFrame) -> DataFrame:
    """Per known customer: cohort, acquisition channel, order count, revenue and last order time."""
    key = _first_channel_key(F.col("order_date"), F.col("order_id"), F.col("channel"))
    agg = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.min(key).alias("_key"),
        )
    )
    return agg.select(
        "customer_id",
        month_text("first_order_date").alias("cohort_month"),
        F.col("_key.channel").alias("acquisition_channel"),
        "orders",
        "revenue",
        "last_order_date",
    )


def top_customers_by_revenue(orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest total revenue, ranked 1..k (ties by customer id)."""
    values = customer_value(orders).where(F.col("revenue").isNotNull())
    top = values.orderBy(F.desc("revenue"), F.asc("customer_id")).limit(k)
    # The window runs over the k rows that survive the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("customer_id"))))
    return ranked.select(F.col("rank").cast("long").alias("rank"), "customer_id", "revenue", "orders", "cohort_month")


def revenue_by_channel_month(orders: DataFrame) -> DataFrame:
    """Orders, revenue and distinct buying customers per (order_month, order channel).

    Distinct customers are counted by first grouping on the customer as well,
    which keeps both steps hash aggregations with map-side combining.
    """
    per_customer = (
        fact_orders(orders)
        .groupBy("order_month", "channel", "customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    )
    return per_customer.groupBy("order_month", "channel").agg(
        F.sum("orders").alias("orders"),
        _money(F.sum("revenue"), "revenue"),
        F.count("customer_id").alias("customers"),
    )


def earliest_orders(orders: DataFrame, n: int = 10, tagged: DataFrame | None = None) -> DataFrame:
    """The ``n`` earliest cohort-tagged orders (NULL dates last, ties by order id): the mart preview.

    The orders are picked first, so only their customers' histories are read
    for the cohort.
    """
    order = (F.asc_nulls_last("order_date"), F.asc("order_id"))
    if tagged is not None:
        return tagged.orderBy(*order).limit(n)
    # Stored, so that orders tied at the last place are the same in both uses.
    picked = checkpointed(orders.where(F.col("customer_id").isNotNull()).orderBy(*order).limit(n))
    customers = picked.select("customer_id").distinct()
    firsts = first_orders(orders.join(F.broadcast(customers), "customer_id", "left_semi"))
    return cohort_orders(picked, firsts).orderBy(*order)


def cohort_revenue_rollup_yearly(orders: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """New customers and revenue per cohort month, with cohort-year subtotals and a grand total."""
    months = customer_months(orders) if months is None else months
    revenue = (
        months.where(F.col("customer_id").isNotNull() & F.col("cohort_month").isNotNull())
        .groupBy("cohort_month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    counts = acquisition_counts(orders, months).where(F.col("cohort_month").isNotNull())
    monthly = counts.join(revenue, "cohort_month", "full").withColumn("cohort_year", F.substring("cohort_month", 1, 4))
    rolled = monthly.rollup("cohort_year", "cohort_month").agg(
        F.coalesce(F.sum("new_customers"), F.lit(0)).cast("long").alias("new_customers"),
        F.sum("revenue").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), "cohort_year", "cohort_month", "new_customers", _money("revenue"))


def new_customers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate new customers per cohort month (HyperLogLog++), for very large histories.

    The distinct count per cohort is estimated from fixed-size sketches merged
    across partitions instead of an exact distinct count.
    """
    firsts = first_orders(orders)
    return firsts.groupBy("cohort_month").agg(F.approx_count_distinct("customer_id", rsd).alias("new_customers_approx"))


def revenue_quantiles_by_cohort_approx(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order revenue per cohort.

    ``percentile_approx`` keeps a bounded-size summary per cohort, so a large
    cohort never has to be sorted in one task; the rank error is at most
    ``1 / accuracy`` of the cohort's orders.
    """
    tagged = cohort_orders(orders).where(F.col("cohort_month").isNotNull() & F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    agg = tagged.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select(
        "cohort_month",
        "orders",
        F.col("_q")[0].cast("decimal(18,4)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,4)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,4)").alias("p99"),
    )
