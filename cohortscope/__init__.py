"""Cohort unit economics on Spark.

From an order history and monthly media spend, cohortscope assigns customers to
monthly acquisition cohorts and computes cohort revenue, per-period and
cumulative lifetime value (LTV), blended and channel-matched acquisition cost
(CAC) and LTV:CAC.  Every metric is a lazy ``DataFrame -> DataFrame`` function so
Catalyst plans the whole job; the same results are published as SQL views,
written as Parquet or CSV reports, and kept current over a streamed order feed.

Packages:

* ``functions``  column expressions (month text, month arithmetic, guarded ratios)
* ``sources``    typed readers for the order, spend and raw feed inputs
* ``operators``  the cohort, CAC, LTV, summary, behaviour and quality metrics
* ``plans``      whole jobs: mart build, SQL views, report job, merges, snapshots
* ``streaming``  Structured Streaming ingest and incrementally maintained metrics
"""

__version__ = "0.1.0"
