"""The queries over whole tables: on a copy with missing and repeated values, and on empty tables."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortscope.llm import corpus_queries as q
from tests.conftest import data_dir

COLUMNS = {
    q.mixed_documents: "doc_id:bigint size:bigint source_size:bigint target:double taken:bigint",
    q.near_duplicate_vectors: "vec_id:bigint n_links:bigint component_id:bigint kept:boolean",
    q.personal_data_spans: "doc_id:bigint n_email:bigint n_ip:bigint n_card:bigint n_phone:bigint base_sha256:string spans:string",
    q.token_digests: "doc_id:bigint n_tokens:bigint ids_sha256:string decoded_sha256:string",
    q.toxicity_scores: "doc_id:bigint held_out:boolean score:double predicted:int",
    q.url_verdicts: "page_id:bigint host:string path:string rule:string verdict:string",
    q.text_log_probabilities: "doc_id:bigint held_out:boolean n_tokens:bigint n_known:bigint train_tokens:bigint base_score:double score:double",
    q.line_quality_verdicts: "doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint n_dup_lines:bigint n_repeat_words:bigint base_failed:boolean kept:boolean",
    q.near_duplicate_texts: "doc_id:bigint fingerprint:string component_id:bigint",
    q.document_languages: "doc_id:bigint held_out:boolean lang_pred:string score:double",
    q.shared_line_digests: "doc_id:bigint n_lines:bigint n_dropped:bigint kept_sha256:string",
    q.infilling_digests: "doc_id:bigint n:bigint form:string prefix_chars:bigint middle_chars:bigint output_sha256:string restored_sha256:string",
    q.source_term_differences: "lang:string source:string part:string item:string value:bigint rank:int",
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "embeddings", "labels", "pages"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("query", COLUMNS, ids=lambda f: f.__name__)
def test_columns_and_empty_tables(spark, empty_tables, query):
    result = query(spark, empty_tables)
    assert " ".join(f"{n}:{t}" for n, t in result.dtypes).startswith(COLUMNS[query])
    assert result.count() == 0


def test_digests_of_texts(spark):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sha = lambda value: hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()
    rows = q.token_digests(spark, data_dir("odd")).collect()
    assert {r["doc_id"] for r in rows} == docs.keys()
    for r in rows:
        ids = library.encode(docs[r["doc_id"]], add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids) and r["ids_sha256"] == sha(np.array(ids, "<u4").tobytes())
        assert r["decoded_sha256"] == sha(library.decode(ids, skip_special_tokens=False))
    for r in q.infilling_digests(spark, data_dir("odd")).collect():
        assert r["restored_sha256"] == sha(docs[r["doc_id"]]) and r["n"] == len(docs[r["doc_id"]])
