"""Reference SQL (DuckDB dialect) for the table queries, used as independent checks.

Each constant states, over the views ``shop_orders``, ``media_spend`` and
``order_feed``, what the same-named function of :mod:`cohortscope.plans.table_queries`
returns.  They are written the direct way (joins, windows, DISTINCT counts) so
that they check the Spark plans, which reach the same results through
pre-aggregation.
"""

# Shared building blocks: orders, first orders, cohort-tagged orders, cohort revenue,
# acquisition counts, monthly spend and blended CAC.
COHORT_BASE_CTES = """
o AS (SELECT order_id, order_date, customer_id, channel, revenue, cost FROM shop_orders),
ch AS (
  SELECT customer_id, channel AS acquisition_channel FROM (
    SELECT customer_id, channel,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY order_date ASC NULLS LAST, order_id, channel) AS rn
    FROM o WHERE channel IS NOT NULL) t
  WHERE rn = 1),
f AS (
  SELECT g.customer_id, g.first_order_date,
         CAST(date_trunc('month', g.first_order_date) AS DATE) AS cohort_month_date,
         strftime(g.first_order_date, '%Y-%m') AS cohort_month,
         ch.acquisition_channel
  FROM (SELECT customer_id, min(order_date) AS first_order_date FROM o GROUP BY customer_id) g
  LEFT JOIN ch ON g.customer_id IS NOT DISTINCT FROM ch.customer_id),
fct AS (
  SELECT o.order_id, o.order_date, strftime(o.order_date, '%Y-%m') AS order_month,
         o.customer_id, o.channel, o.revenue, o.cost,
         f.cohort_month, f.acquisition_channel, f.first_order_date,
         CAST((year(o.order_date) - year(f.first_order_date)) * 12
              + month(o.order_date) - month(f.first_order_date) AS BIGINT) AS months_since_cohort
  FROM o JOIN f ON o.customer_id = f.customer_id),
cr AS (
  SELECT cohort_month, months_since_cohort, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue
  FROM fct GROUP BY cohort_month, months_since_cohort),
ac AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS new_customers FROM f GROUP BY cohort_month),
sm AS (
  SELECT month AS cohort_month, CAST(sum(spend) AS DECIMAL(28,4)) AS spend_total
  FROM media_spend GROUP BY month),
cac AS (
  SELECT ac.cohort_month, CAST(coalesce(sm.spend_total, 0) AS DECIMAL(28,4)) AS spend_total,
         ac.new_customers,
         CAST(sm.spend_total AS DOUBLE) / NULLIF(ac.new_customers, 0) AS CAC,
         CAST(coalesce(sm.spend_total, 0) AS DOUBLE) / NULLIF(ac.new_customers, 0) AS CAC_zero_filled
  FROM ac LEFT JOIN sm ON ac.cohort_month = sm.cohort_month),
ltv AS (
  SELECT cr.cohort_month, cr.months_since_cohort,
         CAST(cr.revenue AS DOUBLE) / NULLIF(ac.new_customers, 0) AS ltv
  FROM cr JOIN ac ON cr.cohort_month = ac.cohort_month),
cum AS (
  SELECT cr.cohort_month, cr.months_since_cohort,
         CAST(sum(cr.revenue) OVER (PARTITION BY cr.cohort_month
                                    ORDER BY cr.months_since_cohort ASC NULLS LAST
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / NULLIF(ac.new_customers, 0) AS ltv_cumulative
  FROM cr JOIN ac ON cr.cohort_month = ac.cohort_month),
summary AS (
  SELECT l.cohort_month, l.ltv_cumulative AS LTV_latest_cumulative, c.CAC,
         l.ltv_cumulative / NULLIF(c.CAC, 0) AS LTV_to_CAC
  FROM (SELECT cohort_month, ltv_cumulative, months_since_cohort,
               max(months_since_cohort) OVER (PARTITION BY cohort_month) AS top
        FROM cum) l
  LEFT JOIN cac c ON l.cohort_month = c.cohort_month
  WHERE l.months_since_cohort = l.top),
grid AS (
  SELECT cr.cohort_month,
         coalesce(CAST(sum(cr.revenue) FILTER (WHERE cr.months_since_cohort IS NOT NULL) AS DOUBLE)
                  / NULLIF(max(ac.new_customers), 0), 0) AS LTV_latest
  FROM cr LEFT JOIN ac ON cr.cohort_month = ac.cohort_month
  WHERE cr.cohort_month IS NOT NULL
  GROUP BY cr.cohort_month),
matched AS (
  SELECT f.cohort_month,
         CAST(sum(s.spend) AS DOUBLE)
           / NULLIF(count(DISTINCT f.customer_id), 0) AS CAC
  FROM f LEFT JOIN media_spend s ON s.month = f.cohort_month AND s.channel = f.acquisition_channel
  GROUP BY f.cohort_month)
"""


def _with(body: str, more_ctes: str = "") -> str:
    ctes = COHORT_BASE_CTES.strip() + (f",\n{more_ctes.strip()}" if more_ctes else "")
    return f"WITH {ctes}\n{body.strip()}\n"


FACT_ORDERS_SQL = """
SELECT order_id, order_date, strftime(order_date, '%Y-%m') AS order_month, customer_id, channel, revenue
FROM shop_orders
"""

FIRST_ORDERS_SQL = _with(
    "SELECT customer_id, first_order_date, cohort_month_date, cohort_month, acquisition_channel FROM f"
)

COHORT_ORDERS_SQL = _with(
    """SELECT order_id, order_date, order_month, customer_id, channel, revenue, cohort_month,
              acquisition_channel, months_since_cohort FROM fct"""
)

COHORT_REVENUE_SQL = _with("SELECT cohort_month, months_since_cohort, revenue FROM cr")

ACQUISITION_COUNTS_SQL = _with("SELECT cohort_month, new_customers FROM ac")

SPEND_BY_MONTH_SQL = _with("SELECT cohort_month, spend_total FROM sm")

CAC_BY_COHORT_SQL = _with("SELECT cohort_month, spend_total, new_customers, CAC FROM cac")

CAC_ZERO_FILLED_SQL = _with(
    "SELECT cohort_month, new_customers, spend_total, CAC_zero_filled AS CAC FROM cac"
)

CAC_CHANNEL_MATCHED_SQL = _with("SELECT cohort_month, CAC FROM matched")

CAC_CHANNEL_MATCHED_ONCE_SQL = _with(
    """
SELECT f.cohort_month, CAST(sum(s.spend) AS DOUBLE) / NULLIF(max(n.customers), 0) AS CAC
FROM (SELECT DISTINCT cohort_month, acquisition_channel FROM f) f
LEFT JOIN media_spend s ON s.month = f.cohort_month AND s.channel = f.acquisition_channel
LEFT JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS customers FROM f GROUP BY cohort_month) n
  ON n.cohort_month IS NOT DISTINCT FROM f.cohort_month
GROUP BY f.cohort_month
"""
)

LTV_BY_COHORT_SQL = _with("SELECT cohort_month, months_since_cohort, ltv FROM ltv")

LTV_CUMULATIVE_SQL = _with("SELECT cohort_month, months_since_cohort, ltv_cumulative FROM cum")


def _matrix_sql(cumulative: bool) -> str:
    ages = (0, 1, 2, 3, 6, 9, 12, 18, 24, 36)
    op = "<=" if cumulative else "="
    cols = ",\n  ".join(
        f"coalesce(CAST(sum(cr.revenue) FILTER (WHERE cr.months_since_cohort {op} {k}) AS DOUBLE)"
        f" / NULLIF(max(ac.new_customers), 0), 0) AS m{k}"
        for k in ages
    )
    return _with(
        f"""SELECT cr.cohort_month,
  {cols}
FROM cr LEFT JOIN ac ON cr.cohort_month = ac.cohort_month
WHERE cr.cohort_month IS NOT NULL
GROUP BY cr.cohort_month"""
    )


LTV_MATRIX_SQL = _matrix_sql(cumulative=False)

LTV_CUMULATIVE_MATRIX_SQL = _matrix_sql(cumulative=True)

LTV_LATEST_VS_CAC_SQL = _with(
    """
SELECT l.cohort_month, l.ltv AS ltv_latest_non_cumulative, c.CAC,
       l.ltv / NULLIF(c.CAC, 0) AS LTV_to_CAC_non_cum
FROM (SELECT cohort_month, ltv, months_since_cohort,
             max(months_since_cohort) OVER (PARTITION BY cohort_month) AS top
      FROM ltv) l
LEFT JOIN cac c ON l.cohort_month = c.cohort_month
WHERE l.months_since_cohort = l.top
"""
)

SUMMARY_CUMULATIVE_SQL = _with("SELECT cohort_month, LTV_latest_cumulative, CAC, LTV_to_CAC FROM summary")

REPORT_SUMMARY_SQL = _with(
    """
SELECT g.cohort_month, g.LTV_latest, c.CAC_zero_filled AS CAC,
       g.LTV_latest / NULLIF(c.CAC_zero_filled, 0) AS LTV_to_CAC
FROM grid g LEFT JOIN cac c ON g.cohort_month = c.cohort_month
"""
)

REPORT_SUMMARY_INF_SQL = _with(
    """
SELECT g.cohort_month, g.LTV_latest, c.CAC_zero_filled AS CAC,
       CASE WHEN c.CAC_zero_filled IS NULL THEN NULL
            WHEN c.CAC_zero_filled <> 0 THEN g.LTV_latest / c.CAC_zero_filled
            WHEN g.LTV_latest > 0 THEN 'Infinity'::DOUBLE
            WHEN g.LTV_latest < 0 THEN '-Infinity'::DOUBLE
            ELSE NULL END AS LTV_to_CAC
FROM grid g LEFT JOIN cac c ON g.cohort_month = c.cohort_month
"""
)

SUMMARY_CHANNEL_MATCHED_SQL = _with(
    """
SELECT g.cohort_month, g.LTV_latest, m.CAC, g.LTV_latest / NULLIF(m.CAC, 0) AS LTV_to_CAC
FROM grid g LEFT JOIN matched m ON g.cohort_month = m.cohort_month
"""
)

LTV_CAC_SERIES_SQL = _with(
    """
SELECT g.cohort_month, 'LTV' AS series, g.LTV_latest AS usd FROM grid g
UNION ALL
SELECT g.cohort_month, 'CAC' AS series, c.CAC_zero_filled AS usd
FROM grid g LEFT JOIN cac c ON g.cohort_month = c.cohort_month
"""
)

CUSTOMER_VALUE_SQL = _with(
    """
SELECT o.customer_id, max(f.cohort_month) AS cohort_month, max(f.acquisition_channel) AS acquisition_channel,
       count(*) AS orders, CAST(sum(o.revenue) AS DECIMAL(28,4)) AS revenue, max(o.order_date) AS last_order_date
FROM o JOIN f ON o.customer_id = f.customer_id
GROUP BY o.customer_id
"""
)

TOP_CUSTOMERS_BY_REVENUE_SQL = _with(
    """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS BIGINT) AS rank,
       customer_id, revenue, orders, cohort_month
FROM (SELECT o.customer_id, CAST(sum(o.revenue) AS DECIMAL(28,4)) AS revenue, count(*) AS orders,
             max(f.cohort_month) AS cohort_month
      FROM o JOIN f ON o.customer_id = f.customer_id GROUP BY o.customer_id) v
WHERE revenue IS NOT NULL
ORDER BY revenue DESC, customer_id
LIMIT 20
"""
)

REVENUE_BY_CHANNEL_MONTH_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_month, channel, count(*) AS orders,
       CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue, count(DISTINCT customer_id) AS customers
FROM shop_orders GROUP BY 1, 2
"""

SPEND_BY_CHANNEL_MONTH_SQL = """
SELECT month, channel, CAST(sum(spend) AS DECIMAL(28,4)) AS spend_total, count(*) AS spend_rows
FROM media_spend GROUP BY month, channel
"""

COHORT_CALENDAR_REVENUE_SQL = _with(
    """
SELECT cohort_month, order_month, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue, count(*) AS orders
FROM fct GROUP BY cohort_month, order_month
"""
)

COHORT_ACTIVE_CUSTOMERS_SQL = _with(
    """
SELECT a.cohort_month, a.months_since_cohort, a.active_customers,
       CAST(a.active_customers AS DOUBLE) / NULLIF(ac.new_customers, 0) AS retention
FROM (SELECT cohort_month, months_since_cohort, count(DISTINCT customer_id) AS active_customers
      FROM fct WHERE cohort_month IS NOT NULL AND months_since_cohort IS NOT NULL
      GROUP BY cohort_month, months_since_cohort) a
LEFT JOIN ac ON a.cohort_month = ac.cohort_month
"""
)

RETENTION_MATRIX_SQL = _with(
    """
SELECT a.cohort_month,
  """
    + ",\n  ".join(
        f"coalesce(max(CAST(a.active AS DOUBLE) / NULLIF(ac.new_customers, 0)) FILTER (WHERE a.age = {k}), 0) AS r{k}"
        for k in (0, 1, 2, 3, 6, 12, 24)
    )
    + """
FROM (SELECT cohort_month, months_since_cohort AS age, count(DISTINCT customer_id) AS active
      FROM fct WHERE cohort_month IS NOT NULL AND months_since_cohort IS NOT NULL GROUP BY 1, 2) a
LEFT JOIN ac ON a.cohort_month = ac.cohort_month
GROUP BY a.cohort_month
"""
)

ACQUISITION_CHANNEL_MIX_SQL = _with(
    """
SELECT m.cohort_month, m.acquisition_channel, m.new_customers,
       CAST(m.new_customers AS DOUBLE) / NULLIF(ac.new_customers, 0) AS share
FROM (SELECT cohort_month, acquisition_channel, count(*) AS new_customers
      FROM f WHERE customer_id IS NOT NULL GROUP BY 1, 2) m
LEFT JOIN ac ON m.cohort_month IS NOT DISTINCT FROM ac.cohort_month
"""
)

CAC_BY_CHANNEL_SQL = _with(
    """
SELECT m.cohort_month, m.acquisition_channel, m.new_customers,
       CAST(coalesce(s.spend_total, 0) AS DECIMAL(28,4)) AS spend_total,
       CAST(coalesce(s.spend_total, 0) AS DOUBLE) / m.new_customers AS CAC
FROM (SELECT cohort_month, acquisition_channel, count(DISTINCT customer_id) AS new_customers
      FROM f WHERE customer_id IS NOT NULL GROUP BY 1, 2) m
LEFT JOIN (SELECT month, channel, sum(spend) AS spend_total FROM media_spend GROUP BY 1, 2) s
  ON s.month = m.cohort_month AND s.channel = m.acquisition_channel
"""
)

_CHANNEL_CUM = """
chan AS (
  SELECT p.cohort_month, p.acquisition_channel, p.months_since_cohort,
         CAST(coalesce(sum(p.revenue) OVER (PARTITION BY p.cohort_month, p.acquisition_channel
                                            ORDER BY p.months_since_cohort
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DOUBLE)
           / NULLIF(n.customers, 0) AS ltv_cumulative
  FROM (SELECT cohort_month, acquisition_channel, months_since_cohort, sum(revenue) AS revenue
        FROM fct WHERE cohort_month IS NOT NULL AND months_since_cohort IS NOT NULL GROUP BY 1, 2, 3) p
  LEFT JOIN (SELECT cohort_month, acquisition_channel, count(DISTINCT customer_id) AS customers
             FROM f GROUP BY 1, 2) n
    ON n.cohort_month IS NOT DISTINCT FROM p.cohort_month
   AND n.acquisition_channel IS NOT DISTINCT FROM p.acquisition_channel)
"""

LTV_CUMULATIVE_BY_CHANNEL_SQL = _with(
    "," + _CHANNEL_CUM + "SELECT cohort_month, acquisition_channel, months_since_cohort, ltv_cumulative FROM chan"
)

SUMMARY_BY_CHANNEL_SQL = _with(
    ","
    + _CHANNEL_CUM
    + """
SELECT l.cohort_month, l.acquisition_channel, l.ltv_cumulative AS LTV_latest, c.CAC,
       l.ltv_cumulative / NULLIF(c.CAC, 0) AS LTV_to_CAC
FROM (SELECT *, max(months_since_cohort) OVER (PARTITION BY cohort_month, acquisition_channel) AS top FROM chan) l
LEFT JOIN (
  SELECT m.cohort_month, m.acquisition_channel,
         CAST(coalesce(s.spend_total, 0) AS DOUBLE) / m.new_customers AS CAC
  FROM (SELECT cohort_month, acquisition_channel, count(DISTINCT customer_id) AS new_customers
        FROM f WHERE customer_id IS NOT NULL GROUP BY 1, 2) m
  LEFT JOIN (SELECT month, channel, sum(spend) AS spend_total FROM media_spend GROUP BY 1, 2) s
    ON s.month = m.cohort_month AND s.channel = m.acquisition_channel) c
  ON c.cohort_month IS NOT DISTINCT FROM l.cohort_month
 AND c.acquisition_channel IS NOT DISTINCT FROM l.acquisition_channel
WHERE l.months_since_cohort = l.top
"""
)

_CONTRIBUTION_CUM = """
contrib AS (
  SELECT p.cohort_month, p.months_since_cohort,
         CAST(sum(p.contribution) OVER (PARTITION BY p.cohort_month ORDER BY p.months_since_cohort ASC NULLS LAST
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / NULLIF(ac.new_customers, 0) AS contribution_cumulative
  FROM (SELECT cohort_month, months_since_cohort, sum(revenue - cost) AS contribution FROM fct GROUP BY 1, 2) p
  JOIN ac ON p.cohort_month = ac.cohort_month)
"""

CONTRIBUTION_LTV_SQL = _with(
    "," + _CONTRIBUTION_CUM + "SELECT cohort_month, months_since_cohort, contribution_cumulative FROM contrib"
)

CONTRIBUTION_PAYBACK_SQL = _with(
    ","
    + _CONTRIBUTION_CUM
    + """
SELECT l.cohort_month, max(l.contribution_cumulative) FILTER (WHERE l.months_since_cohort = l.top) AS contribution_latest,
       max(c.CAC) AS CAC,
       max(l.contribution_cumulative) FILTER (WHERE l.months_since_cohort = l.top) / NULLIF(max(c.CAC), 0) AS ratio,
       min(l.months_since_cohort) FILTER (WHERE l.contribution_cumulative >= c.CAC) AS payback_age
FROM (SELECT *, max(months_since_cohort) OVER (PARTITION BY cohort_month) AS top
      FROM contrib WHERE months_since_cohort IS NOT NULL) l
LEFT JOIN cac c ON c.cohort_month = l.cohort_month
GROUP BY l.cohort_month
"""
)

BLENDED_VS_MATCHED_CAC_SQL = _with(
    """
SELECT c.cohort_month, c.CAC AS blended_cac, c.CAC_zero_filled AS zero_filled_cac, m.CAC AS matched_cac,
       o1.CAC AS matched_once_cac
FROM cac c
LEFT JOIN matched m ON m.cohort_month IS NOT DISTINCT FROM c.cohort_month
LEFT JOIN (
  SELECT f.cohort_month, CAST(sum(s.spend) AS DOUBLE) / NULLIF(max(n.customers), 0) AS CAC
  FROM (SELECT DISTINCT cohort_month, acquisition_channel FROM f) f
  LEFT JOIN media_spend s ON s.month = f.cohort_month AND s.channel = f.acquisition_channel
  LEFT JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS customers FROM f GROUP BY cohort_month) n
    ON n.cohort_month IS NOT DISTINCT FROM f.cohort_month
  GROUP BY f.cohort_month) o1 ON o1.cohort_month IS NOT DISTINCT FROM c.cohort_month
"""
)

MONTHS_TO_BREAKEVEN_SQL = _with(
    """
SELECT s.cohort_month, s.CAC,
       (SELECT min(months_since_cohort) FROM cum WHERE cum.cohort_month = s.cohort_month
          AND cum.months_since_cohort IS NOT NULL AND cum.ltv_cumulative >= s.CAC) AS breakeven_age,
       (SELECT max(months_since_cohort) FROM cum WHERE cum.cohort_month = s.cohort_month) AS latest_age
FROM summary s
"""
)

COHORT_LTV_CAC_TREND_SQL = _with(
    """
SELECT cohort_month, lag(cohort_month) OVER (ORDER BY cohort_month) AS prev_cohort_month, LTV_to_CAC,
       lag(LTV_to_CAC) OVER (ORDER BY cohort_month) AS prev_LTV_to_CAC,
       LTV_to_CAC - lag(LTV_to_CAC) OVER (ORDER BY cohort_month) AS change
FROM summary WHERE cohort_month IS NOT NULL
"""
)

SCALE_OR_PAUSE_SQL = _with(
    """
SELECT cohort_month, LTV_to_CAC,
       CASE WHEN LTV_to_CAC IS NULL THEN 'unknown' WHEN LTV_to_CAC > 1.0 THEN 'scale' ELSE 'pause' END AS decision
FROM summary
"""
)

LTV_TARGET_AT_AGE_SQL = _with(
    """
SELECT cr.cohort_month,
       coalesce(CAST(sum(cr.revenue) FILTER (WHERE cr.months_since_cohort <= 2) AS DOUBLE)
                / NULLIF(max(ac.new_customers), 0), 0) AS ltv_at_age,
       coalesce(CAST(sum(cr.revenue) FILTER (WHERE cr.months_since_cohort <= 2) AS DOUBLE)
                / NULLIF(max(ac.new_customers), 0), 0) * 1.1 AS target,
       coalesce(max(cr.months_since_cohort) >= 2, false) AS reached
FROM cr LEFT JOIN ac ON cr.cohort_month = ac.cohort_month
WHERE cr.cohort_month IS NOT NULL
GROUP BY cr.cohort_month
"""
)

SUMMARY_AT_AGE_SQL = _with(
    """
SELECT a.cohort_month, a.ltv_at_age, c.CAC, a.ltv_at_age / NULLIF(c.CAC, 0) AS LTV_to_CAC,
       coalesce(strftime(CAST(a.cohort_month || '-01' AS DATE) + INTERVAL 6 MONTH, '%Y-%m')
                <= (SELECT max(strftime(order_date, '%Y-%m')) FROM shop_orders), false) AS mature
FROM (SELECT cr.cohort_month,
             coalesce(CAST(sum(cr.revenue) FILTER (WHERE cr.months_since_cohort <= 6) AS DOUBLE)
                      / NULLIF(max(ac.new_customers), 0), 0) AS ltv_at_age
      FROM cr LEFT JOIN ac ON cr.cohort_month = ac.cohort_month
      WHERE cr.cohort_month IS NOT NULL GROUP BY cr.cohort_month) a
LEFT JOIN cac c ON c.cohort_month = a.cohort_month
"""
)

UNMATCHED_SPEND_SQL = _with(
    """
SELECT month, CAST(sum(spend) AS DECIMAL(28,4)) AS spend_total, count(*) AS spend_rows
FROM media_spend
WHERE month NOT IN (SELECT cohort_month FROM ac WHERE cohort_month IS NOT NULL)
GROUP BY month
"""
)

ORDERS_QUALITY_REPORT_SQL = """
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS exact_repeat_rows,
       (SELECT count(*) FROM (SELECT order_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1)) AS repeated_order_ids,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE customer_id = '') AS empty_customer,
       count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
       count(*) FILTER (WHERE channel IS NULL) AS null_channel,
       count(*) FILTER (WHERE revenue IS NULL) AS null_revenue,
       count(*) FILTER (WHERE revenue < 0) AS negative_revenue,
       count(*) FILTER (WHERE order_date < TIMESTAMP '2000-01-01') AS dates_before_2000
FROM shop_orders
"""

DUPLICATE_ORDERS_SQL = """
SELECT order_id, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders d WHERE d.order_id = s.order_id)) AS distinct_versions,
       CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue_total
FROM shop_orders s GROUP BY order_id HAVING count(*) >= 2
"""

SPEND_QUALITY_REPORT_SQL = """
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM media_spend)) AS exact_repeat_rows,
       count(*) FILTER (WHERE spend IS NULL) AS null_spend,
       count(*) FILTER (WHERE spend = 0) AS zero_spend,
       count(*) FILTER (WHERE spend < 0) AS negative_spend,
       count(*) FILTER (WHERE NOT regexp_full_match(month, '\\d{4}-(0[1-9]|1[0-2])')) AS malformed_month,
       count(*) FILTER (WHERE channel <> trim(channel) OR channel <> lower(channel)) AS untidy_channel
FROM media_spend
"""

REPEAT_RATE_BY_COHORT_SQL = _with(
    """
SELECT f.cohort_month, count(*) AS new_customers,
       count(*) FILTER (WHERE s.second <= f.first_order_date + INTERVAL 30 DAY) AS repeat_30d,
       count(*) FILTER (WHERE s.second <= f.first_order_date + INTERVAL 90 DAY) AS repeat_90d,
       count(*) FILTER (WHERE s.second <= f.first_order_date + INTERVAL 365 DAY) AS repeat_365d,
       CAST(count(*) FILTER (WHERE s.second <= f.first_order_date + INTERVAL 365 DAY) AS DOUBLE) / count(*) AS rate_365d
FROM f LEFT JOIN (
  SELECT fct.customer_id, min(fct.order_date) AS second FROM fct
  WHERE fct.order_date > fct.first_order_date GROUP BY fct.customer_id) s ON s.customer_id = f.customer_id
WHERE f.customer_id IS NOT NULL AND f.first_order_date IS NOT NULL
GROUP BY f.cohort_month
"""
)

TIME_TO_SECOND_ORDER_SQL = _with(
    """
SELECT cohort_month, count(*) AS customers_with_second,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY gap) AS median_gap_days, avg(gap) AS mean_gap_days
FROM (SELECT f.cohort_month,
             CAST(epoch_us(s.second) - epoch_us(f.first_order_date) AS DOUBLE) / 86400000000.0 AS gap
      FROM f JOIN (SELECT customer_id, min(order_date) AS second FROM fct
                   WHERE order_date > first_order_date GROUP BY customer_id) s ON s.customer_id = f.customer_id) g
GROUP BY cohort_month
"""
)

CHANNEL_SWITCHING_SQL = _with(
    """
SELECT acquisition_channel, count(*) AS later_orders,
       count(*) FILTER (WHERE channel <> acquisition_channel) AS switched_orders,
       CAST(count(*) FILTER (WHERE channel <> acquisition_channel) AS DOUBLE) / count(*) AS switch_share
FROM fct WHERE order_date > first_order_date AND channel IS NOT NULL AND acquisition_channel IS NOT NULL
GROUP BY acquisition_channel
"""
)

CUSTOMER_REACTIVATION_SQL = """
WITH d AS (
  SELECT customer_id, order_date, strftime(order_date, '%Y-%m') AS m FROM shop_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cm AS (
  SELECT customer_id, m, min(order_date) AS first_in_month FROM d GROUP BY 1, 2),
firsts AS (SELECT customer_id, min(m) AS first_month FROM d GROUP BY 1),
flag AS (
  SELECT cm.m, cm.customer_id, cm.m = firsts.first_month AS is_new,
         (SELECT max(d.order_date) FROM d WHERE d.customer_id = cm.customer_id AND d.order_date < cm.first_in_month) AS prev
  , cm.first_in_month
  FROM cm JOIN firsts USING (customer_id))
SELECT m AS order_month, count(*) AS active_customers, count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) - count(*) FILTER (WHERE is_new)
         - count(*) FILTER (WHERE NOT is_new AND first_in_month >= prev + INTERVAL 180 DAY) AS returning_customers,
       count(*) FILTER (WHERE NOT is_new AND first_in_month >= prev + INTERVAL 180 DAY) AS reactivated_customers
FROM flag GROUP BY m
"""

RFM_SCORES_SQL = """
WITH c AS (
  SELECT customer_id,
         CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(max(order_date))) / 86400000000.0) AS BIGINT)
           AS recency_days,
         count(*) AS frequency, CAST(sum(coalesce(revenue, 0)) AS DECIMAL(28,4)) AS monetary
  FROM shop_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date < TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY customer_id),
r AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency) AS fr,
         rank() OVER (ORDER BY monetary) AS mr, count(*) OVER () AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score,
       CAST(CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS VARCHAR)
         || CAST(CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS VARCHAR)
         || CAST(CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS VARCHAR) AS rfm
FROM r
"""

COHORT_REVENUE_ROLLUP_YEARLY_SQL = _with(
    """
, monthly AS (
  SELECT coalesce(a.cohort_month, r.cohort_month) AS cohort_month, a.new_customers, r.revenue
  FROM (SELECT * FROM ac WHERE cohort_month IS NOT NULL) a
  FULL JOIN (SELECT cohort_month, sum(revenue) AS revenue FROM fct WHERE cohort_month IS NOT NULL GROUP BY 1) r
    ON a.cohort_month = r.cohort_month)
SELECT 'month' AS level, substr(cohort_month, 1, 4) AS cohort_year, cohort_month,
       CAST(coalesce(new_customers, 0) AS BIGINT) AS new_customers, CAST(revenue AS DECIMAL(28,4)) AS revenue
FROM monthly
UNION ALL
SELECT 'year', substr(cohort_month, 1, 4), NULL, CAST(coalesce(sum(new_customers), 0) AS BIGINT),
       CAST(sum(revenue) AS DECIMAL(28,4))
FROM monthly GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, CAST(coalesce(sum(new_customers), 0) AS BIGINT), CAST(sum(revenue) AS DECIMAL(28,4))
FROM monthly
"""
)

# Raw feed validation, stated with DuckDB's own parsing.
_FEED_CHECKED = """
WITH m AS (
  SELECT *,
    order_id IS NULL OR trim(order_id) IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') AS m_id,
    order_date IS NULL OR trim(order_date) IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') AS m_date,
    customer_id IS NULL OR trim(customer_id) IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') AS m_cust,
    channel IS NULL OR trim(channel) IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') AS m_chan,
    revenue IS NULL OR trim(revenue) IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') AS m_rev
  FROM order_feed),
t AS (
  SELECT *,
    CASE WHEN NOT m_id AND regexp_full_match(trim(order_id), '[0-9]+') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS t_id,
    CASE WHEN NOT m_date AND regexp_full_match(trim(order_date), '\\d{4}-\\d{2}-\\d{2}([ T]\\d{2}:\\d{2}:\\d{2})?')
         THEN coalesce(TRY_STRPTIME(replace(trim(order_date), 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                       TRY_STRPTIME(trim(order_date), '%Y-%m-%d')) END AS t_date,
    CASE WHEN NOT m_rev AND regexp_full_match(trim(revenue), '-?[0-9]+(\\.[0-9]{1,4})?')
         THEN TRY_CAST(trim(revenue) AS DECIMAL(18,4)) END AS t_rev,
    coalesce(trim(order_id) = 'order_id' AND trim(order_date) = 'order_date' AND trim(customer_id) = 'customer_id'
             AND trim(channel) = 'channel' AND trim(revenue) = 'revenue', false) AS is_header
  FROM m),
checked AS (
  SELECT file_name, line_no, ingested_at, t_id AS order_id, t_date AS order_date,
         CASE WHEN NOT m_cust THEN customer_id END AS customer_id,
         CASE WHEN NOT m_chan THEN channel END AS channel, t_rev AS revenue,
         CASE WHEN is_header THEN 'header'
              WHEN NOT m_id AND t_id IS NULL THEN 'bad_order_id'
              WHEN NOT m_date AND t_date IS NULL THEN 'bad_order_date'
              WHEN NOT m_rev AND t_rev IS NULL THEN 'bad_revenue' END AS reason
  FROM t)
"""

INGEST_ORDER_FEED_SQL = (
    _FEED_CHECKED
    + """
SELECT file_name, line_no, ingested_at, order_id, order_date, customer_id, channel, revenue
FROM checked WHERE reason IS NULL
"""
)

FEED_REJECTS_BY_REASON_SQL = (
    _FEED_CHECKED
    + """
SELECT file_name, reason, count(*) AS lines FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2
"""
)

_FEED_DEDUPED = """
, acc AS (SELECT * FROM checked WHERE reason IS NULL),
delivery AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY ingested_at) AS rn FROM acc)
  WHERE rn = 1),
current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                              ORDER BY ingested_at DESC, file_name DESC, line_no DESC) AS rn2
                 FROM delivery WHERE order_id IS NOT NULL) WHERE rn2 = 1
  UNION ALL BY NAME
  SELECT *, 1 AS rn2 FROM delivery WHERE order_id IS NULL)
"""

DEDUPE_ORDER_FEED_SQL = (
    _FEED_CHECKED
    + _FEED_DEDUPED
    + """
SELECT file_name, line_no, ingested_at, order_id, order_date, customer_id, channel, revenue FROM current
"""
)

FEED_ARRIVAL_LAG_SQL = (
    _FEED_CHECKED
    + """
SELECT strftime(ingested_at, '%Y-%m') AS arrival_month, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(order_date) > 86400000000) AS late_lines,
       CAST(max(floor((epoch_us(ingested_at) - epoch_us(order_date)) / 86400000000.0)) AS BIGINT) AS max_lag_days
FROM checked WHERE reason IS NULL AND order_date IS NOT NULL GROUP BY 1
"""
)

CLEAN_MEDIA_SPEND_SQL = """
WITH p AS (
  SELECT *, trim(month) AS tm FROM media_spend),
v AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(tm, '\\d{4}-\\d{2}') THEN TRY_STRPTIME(tm || '-01', '%Y-%m-%d')
      WHEN regexp_full_match(tm, '\\d{4}-\\d') THEN TRY_STRPTIME(tm || '-01', '%Y-%m-%d')
      WHEN regexp_full_match(tm, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_STRPTIME(tm, '%Y-%m-%d')
    END AS d
  FROM p)
SELECT DISTINCT strftime(d, '%Y-%m') AS month, lower(trim(channel)) AS channel, spend, campaign
FROM v WHERE d IS NOT NULL
"""

COLUMN_LENGTH_PROFILE_SQL = """
WITH l AS (
  SELECT 'ingested_at' AS column_name,
         length(CASE WHEN microsecond(ingested_at) % 1000000 = 0 THEN strftime(ingested_at, '%Y-%m-%d %H:%M:%S')
                     ELSE rtrim(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f'), '0') END) AS len
  FROM order_feed
  UNION ALL SELECT 'file_name', length(file_name) FROM order_feed
  UNION ALL SELECT 'line_no', length(CAST(line_no AS VARCHAR)) FROM order_feed
  UNION ALL SELECT 'order_id', length(order_id) FROM order_feed
  UNION ALL SELECT 'order_date', length(order_date) FROM order_feed
  UNION ALL SELECT 'customer_id', length(customer_id) FROM order_feed
  UNION ALL SELECT 'channel', length(channel) FROM order_feed
  UNION ALL SELECT 'revenue', length(revenue) FROM order_feed),
p AS (SELECT column_name, quantile_cont(len, 0.9) AS p90_length FROM l GROUP BY column_name)
SELECT column_name, CAST(p90_length AS DOUBLE) AS p90_length,
       CAST(greatest(12, least(40, length(column_name) + 4, CAST(floor(p90_length) AS BIGINT) + 2)) AS BIGINT) AS width
FROM p
"""

LTV_CHANGE_DRIVERS_SQL = _with(
    """SELECT cohort_month, any_value(prev_month), sum(s * v), sum((s - sp) * (v + vp) / 2 + (s + sp) / 2 * (v - vp)),
           sum((s - sp) * (v + vp) / 2), sum((s + sp) / 2 * (v - vp))
    FROM (
      SELECT p.cohort_month, p.prev_month, coalesce(a.share, 0) AS s, coalesce(b.share, 0) AS sp,
             coalesce(a.value, b.value) AS v, coalesce(b.value, a.value) AS vp
      FROM pairs p CROSS JOIN (SELECT DISTINCT channel FROM parts) c
      LEFT JOIN parts a ON a.cohort_month = p.cohort_month AND a.channel = c.channel
      LEFT JOIN parts b ON b.cohort_month = p.prev_month AND b.channel = c.channel
      WHERE a.share IS NOT NULL OR b.share IS NOT NULL) t
    WHERE prev_month IS NOT NULL GROUP BY cohort_month""",
    """
    parts AS (
      SELECT cohort_month, coalesce(acquisition_channel, '(no channel)') AS channel,
             count(DISTINCT customer_id)::DOUBLE / sum(count(DISTINCT customer_id)) OVER (PARTITION BY cohort_month) AS share,
             coalesce(sum(revenue) FILTER (WHERE months_since_cohort BETWEEN 0 AND 2), 0)::DOUBLE
               / count(DISTINCT customer_id) AS value
      FROM fct
      WHERE strftime(CAST(cohort_month || '-01' AS DATE) + INTERVAL 2 MONTH, '%Y-%m') <= (SELECT max(order_month) FROM fct)
      GROUP BY cohort_month, acquisition_channel),
    pairs AS (
      SELECT cohort_month, lag(cohort_month) OVER (ORDER BY cohort_month) AS prev_month
      FROM (SELECT DISTINCT cohort_month FROM parts) t)""",
)

LTV_CAC_CONFIDENCE_SQL = _with(
    """SELECT cohort_month, n, ltv, se, CAC, low, high,
           CASE WHEN low IS NULL THEN 'unknown' WHEN low > 1 THEN 'scale' WHEN high <= 1 THEN 'pause' ELSE 'unclear' END
    FROM (
      SELECT g.*, cac.CAC, CASE WHEN CAC > 0 THEN (ltv - 1.96 * se) / CAC END AS low,
             CASE WHEN CAC > 0 THEN (ltv + 1.96 * se) / CAC END AS high
      FROM g LEFT JOIN cac USING (cohort_month)) t""",
    """
    per AS (
      SELECT customer_id, cohort_month, coalesce(sum(revenue), 0)::DOUBLE AS value
      FROM fct WHERE order_date IS NOT NULL GROUP BY customer_id, cohort_month),
    g AS (
      SELECT cohort_month, count(*) AS n, avg(value) AS ltv, stddev_samp(value) / sqrt(count(*)) AS se
      FROM per GROUP BY cohort_month)""",
)

CHANNEL_SPEND_RESPONSE_SQL = _with(
    """SELECT channel, months, average_cac, slope, r2, CASE WHEN slope > 0 THEN average_cac / slope END
    FROM (
      SELECT channel, count(*) AS months, sum(s)::DOUBLE / sum(n) AS average_cac,
             CASE WHEN min(n) = max(n) THEN 0 ELSE regr_slope(ln(n), ln(s::DOUBLE)) END AS slope,
             CASE WHEN min(n) <> max(n) THEN regr_r2(ln(n), ln(s::DOUBLE)) END AS r2
      FROM spent JOIN won USING (month, channel) WHERE s > 0 AND n > 0
      GROUP BY channel HAVING count(*) >= 3 AND min(s) <> max(s)) t""",
    f"""
    spent AS (SELECT month, channel, sum(spend) AS s FROM ({CLEAN_MEDIA_SPEND_SQL}) c GROUP BY month, channel),
    won AS (
      SELECT cohort_month AS month, lower(trim(acquisition_channel)) AS channel, count(*) AS n
      FROM f WHERE customer_id IS NOT NULL GROUP BY 1, 2)""",
)
