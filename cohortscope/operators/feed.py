"""The raw order feed: validation, de-duplication and arrival statistics.

Export files arrive daily; lines are text exactly as written.  Validation is a
set of column expressions (no Python per row), so it runs inside whole-stage
code generation and works the same on a static table and on a stream.

Rules, applied after treating ``NULL``/empty/``NA``/``N/A``/``NaN``/``NULL``/
``null`` (trimmed) as missing:

* ``order_id``: digits only (trimmed);
* ``order_date``: ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` or
  ``YYYY-MM-DDTHH:MM:SS`` (trimmed) naming a real calendar time; a date alone
  means midnight;
* ``revenue``: optional minus, digits, optional point with at most four decimals;
* ``customer_id`` and ``channel`` are kept exactly as written.

A line whose five values are the header names, or with any present value that
breaks its rule, is rejected whole with a reason: ``header``, else the first
failing field as ``bad_order_id``, ``bad_order_date`` or ``bad_revenue``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.functions.dates import MICROS_PER_DAY, micros_between, month_text
from cohortscope.functions.text import is_missing

FEED_VALUE_COLUMNS = ("order_id", "order_date", "customer_id", "channel", "revenue")
ACCEPTED_COLUMNS = (
    "file_name",
    "line_no",
    "ingested_at",
    "order_id",
    "order_date",
    "customer_id",
    "channel",
    "revenue",
)

_DATE_SHAPE = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):([0-5]\d))?\z"
_REVENUE_SHAPE = r"^-?\d+(\.\d{1,4})?\z"


def _parsed_date(text: Column) -> Column:
    """The time named by a trimmed date text of ``_DATE_SHAPE``, else NULL.

    One regular-expression test checks the shape; the shape fixes where each
    field sits, so the fields are then cut out by position (a time part is
    present exactly when the text is at least 19 characters long).
    """
    t = F.trim(text)

    def field(pos: int, size: int) -> Column:
        return F.substring(t, pos, size).try_cast("int")

    has_time = F.length(t) >= 19
    hour = F.when(has_time, field(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, field(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, field(18, 2)).otherwise(F.lit(0))
    made = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), hour, minute, second)
    return F.when(t.rlike(_DATE_SHAPE), made)


def validate_feed(lines: DataFrame) -> DataFrame:
    """Every feed line with typed values, ``accepted`` and the rejection ``reason`` (NULL when accepted)."""
    missing = {c: is_missing(F.col(c)) for c in FEED_VALUE_COLUMNS}
    order_id = F.when(
        ~missing["order_id"] & F.trim(F.col("order_id")).rlike(r"^\d+\z"),
        F.trim(F.col("order_id")).try_cast(T.LongType()),
    )
    order_date = F.when(~missing["order_date"], _parsed_date(F.col("order_date")))
    revenue = F.when(
        ~missing["revenue"] & F.trim(F.col("revenue")).rlike(_REVENUE_SHAPE),
        F.trim(F.col("revenue")).try_cast(T.DecimalType(18, 4)),
    )
    header = F.coalesce(
        F.trim(F.col("order_id")) == "order_id", F.lit(False)
    ) & F.coalesce(
        (F.trim(F.col("order_date")) == "order_date")
        & (F.trim(F.col("customer_id")) == "customer_id")
        & (F.trim(F.col("channel")) == "channel")
        & (F.trim(F.col("revenue")) == "revenue"),
        F.lit(False),
    )
    typed = lines.select(
        "file_name",
        "line_no",
        "ingested_at",
        *[F.col(c).alias(f"raw_{c}") for c in FEED_VALUE_COLUMNS],
        order_id.alias("_order_id"),
        order_date.alias("_order_date"),
        F.when(~missing["customer_id"], F.col("customer_id")).alias("_customer_id"),
        F.when(~missing["channel"], F.col("channel")).alias("_channel"),
        revenue.alias("_revenue"),
        header.alias("_header"),
        missing["order_id"].alias("_m_id"),
        missing["order_date"].alias("_m_date"),
        missing["revenue"].alias("_m_rev"),
    )
    reason = (
        F.when(F.col("_header"), "header")
        .when(~F.col("_m_id") & F.col("_order_id").isNull(), "bad_order_id")
        .when(~F.col("_m_date") & F.col("_order_date").isNull(), "bad_order_date")
        .when(~F.col("_m_rev") & F.col("_revenue").isNull(), "bad_revenue")
    )
    return typed.select(
        "file_name",
        "line_no",
        "ingested_at",
        F.col("_order_id").alias("order_id"),
        F.col("_order_date").alias("order_date"),
        F.col("_customer_id").alias("customer_id"),
        F.col("_channel").alias("channel"),
        F.col("_revenue").alias("revenue"),
        *[f"raw_{c}" for c in FEED_VALUE_COLUMNS],
        reason.alias("reason"),
    )


def accepted_lines(checked: DataFrame) -> DataFrame:
    """Accepted lines of :func:`validate_feed` output as typed orders (``ACCEPTED_COLUMNS``)."""
    return checked.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Rejected lines of :func:`validate_feed` output: raw text as written, plus ``reason``."""
    return checked.where(F.col("reason").isNotNull()).select(
        "file_name",
        "line_no",
        "ingested_at",
        *[F.col(f"raw_{c}").alias(c) for c in FEED_VALUE_COLUMNS],
        "reason",
    )


def ingest_order_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw feed lines into ``(accepted, rejected)``.

    ``accepted`` has typed orders (``ACCEPTED_COLUMNS``), one row per accepted
    line, repeats kept.  ``rejected`` (the quarantine) keeps the raw text of the
    line with ``reason``.  Together they hold every input line exactly once.
    """
    checked = validate_feed(lines)
    return accepted_lines(checked), rejected_lines(checked)


def feed_rejects_by_reason(rejected: DataFrame) -> DataFrame:
    """Rejected lines per (file_name, reason)."""
    return rejected.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def dedupe_order_feed(accepted: DataFrame) -> DataFrame:
    """Current feed orders from accepted lines.

    1. Lines with the same ``(file_name, line_no)`` are one delivery: keep the
       earliest ``ingested_at`` (a re-delivered file adds nothing).
    2. Among lines with the same non-NULL ``order_id`` keep the latest
       ``ingested_at``, ties by greatest ``file_name`` then ``line_no`` (the
       latest correction wins).  Lines without an order id stay.

    Both steps are ``min``/``max`` over a struct whose first field is the
    ordering, so they are aggregations with map-side combining rather than
    windows, and the result does not depend on row order.  The second step is
    keyed by the order id, or by the delivery itself when there is none (such
    a group holds exactly one delivery), so the lines are read and validated
    once and no union of two branches is needed.
    """
    values = ("order_id", "order_date", "customer_id", "channel", "revenue")
    first = accepted.groupBy("file_name", "line_no").agg(
        F.min(F.struct("ingested_at", *values)).alias("_d")
    )
    deliveries = first.select("file_name", "line_no", *[F.col(f"_d.{c}").alias(c) for c in ("ingested_at", *values)])
    no_id = F.col("order_id").isNull()
    latest = deliveries.groupBy(
        F.col("order_id").alias("_k_order"),
        F.when(no_id, F.col("file_name")).alias("_k_file"),
        F.when(no_id, F.col("line_no")).alias("_k_line"),
    ).agg(
        F.max(F.struct("ingested_at", "file_name", "line_no", *values)).alias("_v")
    )
    return latest.select(*[F.col(f"_v.{c}").alias(c) for c in ACCEPTED_COLUMNS])


def feed_orders(current: DataFrame) -> DataFrame:
    """Current feed orders in the five order columns, ready to use as orders."""
    return current.select("order_id", "order_date", "customer_id", "channel", "revenue")


def feed_arrival_lag(accepted: DataFrame) -> DataFrame:
    """Per arrival month: accepted dated lines, lines more than a day late, and the largest lag in whole days."""
    dated = accepted.where(F.col("order_date").isNotNull())
    lag = micros_between("order_date", "ingested_at")
    return dated.groupBy(month_text("ingested_at").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(lag > F.lit(MICROS_PER_DAY), True)).alias("late_lines"),
        F.max(F.floor(lag / F.lit(MICROS_PER_DAY))).cast("long").alias("max_lag_days"),
    )
