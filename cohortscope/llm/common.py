"""Small helpers shared by the text and vector operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.plans.storage import shared_dir

# ASCII white space separates words; every other character, no-break spaces included, is part of one.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Cuts the lineage of a table that several later jobs read.  The folder is
    the one named by ``spark.checkpoint.dir``, so every executor can read it
    and a lost executor loses nothing.  Each call takes a new sub-folder.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/cohortscope/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, followed by underscores until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words in ``text``; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def id_remainder(id_col: Column, modulus: int) -> Column:
    """CRC32 of the id written as text, modulo ``modulus``: a stable way to set rows aside."""
    return F.crc32(id_col.cast("string").cast("binary")) % F.lit(modulus)
