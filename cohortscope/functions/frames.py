"""Cutting the lineage of a derived table that several branches of one job read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written as a reliable checkpoint (the folder set by ``spark.checkpoint.dir``).

    Spark only shares work between branches of a plan when their subtrees are
    identical, and column pruning often makes them differ, so a table read by
    several branches would be recomputed from its sources once per branch.  Use
    this for derived tables that are small next to their sources (cohort x age
    rows, histograms); the checkpoint survives lost executors.  It is persisted
    while the checkpoint is written, so it is computed a single time.
    """
    staged = df.persist()
    frozen = staged.checkpoint(eager=True)
    staged.unpersist()
    return frozen
