"""Tests for chunk-based exact deduplication, using full-text comparison as the reference."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, length

from tests.compare import assert_same_rows, connect
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_counts,
    create_documents_df,
    min_id,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import NO_BROADCAST
from tidebook.llm import queries
from tidebook.llm.exact_dedup import (
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tidebook.sql import load_sql


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def make_corpus():
    text = generate_text(20, 400)
    variants = [
        text,
        text.replace(" ", "\r\n\x0b"),
        " " + text,
        text.upper(),
        text[:-9],
        text * 2,
    ]
    sentences = ["a. b.", "b. a.", " b.a.", "a. b. b.", "a.\u00a0b.", "a.\tb."]
    rows = list(enumerate([*variants, *sentences, *[text] * 40], 100))
    return [*edge_case_rows(), *rows, (None, text)]


def reference_exact_dedup(rows):
    for doc_id, text, *_ in rows:
        group_ids = [
            other[0]
            for other in rows
            if normalize_whitespace(other[1]) == normalize_whitespace(text)
        ]
        digest = hashlib.sha256(normalize_whitespace(text).encode()).hexdigest()
        yield doc_id, min_id(group_ids), len(group_ids), doc_id == min_id(
            group_ids
        ), digest


@pytest.fixture(scope="module")
def expected():
    return Counter(reference_exact_dedup(make_corpus()))


def test_handles_edge_cases_and_large_duplicate_group_without_broadcast(
    spark, configure, expected
):
    configure(NO_BROADCAST)
    input_df = with_conflicting_columns(
        create_documents_df(spark, make_corpus()), "kept", "recipe"
    )
    assert Counter(map(tuple, find_exact_duplicates(input_df).collect())) == expected


def test_handles_chunk_hash_collisions(spark, expected):
    def one_bit_digest(chunk):
        return (length(chunk) % 2).cast("string").cast("binary")

    result_df = find_exact_duplicates(
        create_documents_df(spark, make_corpus()), chunk_bytes=8, digest=one_bit_digest
    )
    assert Counter(map(tuple, result_df.collect())) == expected


def test_keeps_one_unmodified_row_per_duplicate_group(spark, expected):
    input_df = with_conflicting_columns(create_documents_df(spark, make_corpus()))
    deduplicated = drop_exact_duplicates(input_df)
    assert deduplicated.columns == input_df.columns
    deduplicated = deduplicated.collect()
    assert row_counts(deduplicated, "doc_id") == Counter(
        row[:1] for row in expected if row[3]
    )
    assert row_counts(deduplicated, "doc_id", "text") <= Counter(
        row[:2] for row in make_corpus()
    )
    assert_extra_columns_preserved(deduplicated[0])


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    text = generate_text(1, 5000)
    texts = [text, "New words. " + text, "x" * 300_000, "🐟" * 1000, "...", ""]
    chunked_df = create_documents_df(spark, enumerate(texts)).select(
        split_into_chunks(col("text"), 256)
    )
    chunks = [row[0] for row in chunked_df.collect()]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert 100 < len(chunks[0]) < 200 and len(set(chunks[1]) - set(chunks[0])) <= 3
    assert max(map(len, chunks[2])) <= 65_536


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    connection = connect(sample_dir)
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(load_sql("exact_copies")).to_arrow_table()
    assert_same_rows(queries.exact_copies(spark, sample_dir).toArrow(), expected)
