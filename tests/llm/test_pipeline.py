"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import create_arrow_table
from tidebook.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (100 + n, generate_text(100 + n, 2000), "aa", f"source {n % 3}")
        for n in range(30)
    ]
    text = clean_rows[0][1]
    duplicate_rows = [
        (200, text.replace(" ", "\n"), "aa", "web"),
        (201, text.title() + " ta", None, None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows() + clean_rows + duplicate_rows),
        "score",
        "size",
        "copies",
    )
    columns = docs.columns
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        assert_extra_columns_preserved(docs.first())
        docs = materialize(stage(spark, docs, "unused"), name)
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    raw, filtered, exact_deduped, near_deduped, mixed, encoded = id_counts
    assert set(raw - filtered) - {5} == {1, 2, 3, -(2**63)}
    assert filtered - exact_deduped == Counter([7, 200])
    assert exact_deduped - near_deduped == Counter([201])
    assert mixed.keys() <= near_deduped.keys() and mixed.total() > near_deduped.total()
    assert encoded == mixed and docs.filter("n_tokens = 0").isEmpty()


def test_handles_empty_input(spark, tmp_path):
    pq.write_table(
        create_arrow_table([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    tokens_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert tokens_df.collect() == [] and "token_ids" in tokens_df.columns
