"""Every corpus query returns no rows for empty tables."""

from __future__ import annotations

import tempfile

import pytest

from kioskpulse.llm import queries

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
}
QUERIES = [
    queries.exact_copies, queries.bpe_round_trip, queries.document_token_counts, queries.nearest_vectors,
    queries.document_languages, queries.near_copies, queries.token_file_index, queries.document_secrets,
    queries.packed_sequences, queries.document_toxicity,
]


@pytest.fixture(scope="module")
def empty(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables(spark, empty, query):
    assert query(spark, empty).count() == 0
