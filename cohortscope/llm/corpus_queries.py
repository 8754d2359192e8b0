"""The operators of this package applied to the tables of a folder.

Each function takes ``(spark, tables_dir)`` and returns one row per row of its
table.  Digests stand for long outputs, so that two runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm import (
    bpe,
    infill,
    language_id,
    lattice_score,
    line_dedup,
    line_quality,
    mixing,
    personal_data,
    simhash,
    source_audit,
    toxicity,
    url_filter,
    vector_dedup,
)
from cohortscope.llm.common import id_remainder, read_table

URL_RULES = ("block net/", "allow example.net/en/", "block example.com/de/", "allow org/fr/")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document by a mix of all sources with weights 1, 2, 3, repeating."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mixing.mix_copies(docs, mixing.cyclic_weights(docs), share=1.0, max_repeat=3)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", bpe.round_trip(docs, bpe.read_vocabulary())("text").alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id", bpe.token_count(F.col("token_ids")).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest document id of its group."""
    groups = simhash.simhash_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of at least 0.98, and their groups."""
    return vector_dedup.vector_links(read_table(spark, tables_dir, "embeddings"), min_cosine=0.98)


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """A model fitted to the labelled documents, leaving out a fifth of them by id."""
    labels = read_table(spark, tables_dir, "labels").where(id_remainder(F.col("doc_id"), 5) != 0)
    return toxicity.fit_toxicity(read_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those the model never learns from."""
    docs = read_table(spark, tables_dir, "documents")
    score = toxicity.toxicity_score(docs, toxicity_model(spark, tables_dir))
    scored = docs.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def line_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and word counts of every document, and whether it stays after line-by-line cleaning."""
    docs = read_table(spark, tables_dir, "documents")
    measured = line_quality.measure_lines(docs, notices=line_quality.recurring_notices(docs))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans found by format, and all spans."""
    found = personal_data.personal_spans(read_table(spark, tables_dir, "documents"))
    count = lambda n: F.size(F.filter("base", lambda s: s["kind_no"] == n)).cast("long")
    return found.select(
        "doc_id", *[count(n).alias(f"n_{form.kind}") for n, form in enumerate(personal_data.FORMATS)],
        F.sha2(personal_data.spans_text(F.col("base")), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL, by :data:`URL_RULES` or else by the character models."""
    rules = [url_filter.parse_rule(r) for r in URL_RULES]
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh, chosen by id, is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    scored = lattice_score.lattice_scores(docs, lattice_score.read_pieces(), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; ``held_out`` marks the fifth that the model never learns from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def shared_line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document, how many are dropped because others share them, and a digest of the text left."""
    found = line_dedup.shared_line_bitmaps(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.coalesce(line_dedup.kept_text(F.col("text"), F.col("keep")), F.lit(""))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the output and of the text restored."""
    made = infill.fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def source_term_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms that mark each source."""
    return source_audit.source_differences(read_table(spark, tables_dir, "documents"))
