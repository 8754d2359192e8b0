"""Where jobs keep their outputs.

Jobs write to folders passed in by the caller.  Entry points that only get a
tables folder place their outputs under the cluster's shared folder named by
``spark.checkpoint.dir`` (never a machine-local temporary folder), in a
sub-folder keyed by the job and the input folder, so a rerun replaces it.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession

RUN_SCHEMA = "run int, folder string, last_batch long, parts array<int>"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable output folder for ``job`` run over ``tables_dir``."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/cohortscope/{job}/{key}"


def published_runs(spark: SparkSession, path: str) -> list[Row]:
    """Finished runs of the job that keeps its tables under ``path``, oldest first; one short row each."""
    try:
        return spark.read.schema(RUN_SCHEMA).parquet(f"{path}/published").orderBy("run").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def publish_run(
    spark: SparkSession, path: str, run: int, folder: str, last_batch: int, parts: list[int] | None = None
) -> None:
    """Makes a run count, in one last step: what it wrote to ``folder``, up to which ingest batch, and which parts it replaced."""
    spark.createDataFrame([(run, folder, last_batch, parts)], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/published")
