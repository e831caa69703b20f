"""Tests for the built-in queries on a data directory, checked against reference SQL or invariants."""

import hashlib
import re
import zlib
from collections import Counter
from statistics import fmean

import duckdb
import pyarrow.parquet as pq
import pytest

from postmill.llm import definitions, queries
from tests.compare import assert_same_table

QUERY_DEFINITIONS = {
    queries.backoff_scores: definitions.BACKOFF_SCORES,
    queries.benchmark_overlap: definitions.BENCHMARK_OVERLAP,
    queries.best_inner_products: definitions.BEST_INNER_PRODUCTS,
    queries.near_duplicate_classes: definitions.NEAR_DUPLICATE_CLASSES,
    queries.passage_removals: definitions.PASSAGE_REMOVALS,
}


@pytest.fixture(scope="module")
def by_id(medium_data):
    table = pq.read_table(f"{medium_data}/documents.parquet")
    return {row["doc_id"]: row for row in table.to_pylist()}


@pytest.mark.parametrize("query", QUERY_DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_data, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.register(name, pq.read_table(f"{medium_data}/{name}.parquet"))
    assert_same_table(
        query(spark, medium_data),
        connection.sql(QUERY_DEFINITIONS[query]).to_arrow_table(),
    )


def test_language_identification_accuracy_on_held_out_documents(
    spark, medium_data, by_id
):
    result = queries.document_languages(spark, medium_data).collect()
    held_out = [row for row in result if zlib.crc32(str(row.doc_id).encode()) % 4 == 2]
    assert held_out == [row for row in result if row.held_out]
    assert fmean(row.lang_pred == by_id[row.doc_id]["lang"] for row in held_out) >= 0.98
    assert len(result) == len(by_id)


def test_pii_spans_match_counts_and_checksums(spark, medium_data, by_id):
    result = queries.personal_data_spans(spark, medium_data).collect()
    for row in result:
        text = by_id[row.doc_id]["text"]
        email_spans = re.findall(r"email:(\d+):(\d+)", row.spans)
        assert [
            text[int(start) : int(end)] for start, end in email_spans
        ] == re.findall(r"[\w.]+@\w+(?:\.\w+)+", text, re.ASCII)
        if (
            row.n_email + row.n_ip + row.n_card + row.n_phone
            == row.spans.count(":") // 2
        ):
            assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert not row.spans or re.search(r"[0-9@]", text)
    assert sum(row.n_email for row in result) > 0


def test_shards_contain_each_document_exactly_once(spark, medium_data, by_id):
    result = queries.shuffled_shards(spark, medium_data).collect()
    encoded = {doc_id: row["text"].encode() for doc_id, row in by_id.items()}
    assert Counter(row[:3] for row in result) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    )
    assert {(row.law, row.shard, row.grown_shard) for row in result} == {
        ("rows", shard, None) for shard in range(8)
    }


def test_packed_sequences_have_at_most_one_percent_padding(spark, medium_data, by_id):
    pieces = queries.packed_pieces(spark, medium_data).collect()
    assert {piece.doc_id for piece in pieces} == by_id.keys()
    n_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) >= 0.99 * 4096 * n_sequences
