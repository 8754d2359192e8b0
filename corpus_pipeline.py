"""Turns a table of documents into a tokenized training corpus.

The stages run in order, each on what the one before kept: toxic documents are
dropped, near copies reduced to one document, personal data masked, sources
mixed to target weights and texts encoded.  All stages but the last return the
columns of the documents.

Every stage takes documents as they come: a NULL or empty text is a text without
words, repeated rows are documents of their own, further columns pass through,
and an empty table stays empty.

Run it with ``run(spark, tables_dir)``, where the folder holds
``documents.parquet`` and ``labels.parquet``; labels name examples of toxic and
ordinary documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm import bpe, mixing, personal_data, simhash, toxicity
from cohortscope.llm.common import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5; those without words stay."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies; of all documents without words, one stays."""
    return simhash.without_near_copies(docs, shingle_words=3, max_bits=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    clean = personal_data.without_personal_data(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources with weights 1, 2, 3, repeating, takes them; NULL is a source too."""
    return mixing.mix_documents(docs, mixing.cyclic_weights(docs), share=1.0, max_repeat=3)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids of every text and their number; without words there are none."""
    return bpe.encode_texts(docs, bpe.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokenized corpus.  Each stage's result is stored before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
