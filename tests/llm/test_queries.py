"""Tests for the predefined queries on the sample tables, using pure Python references."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, split_words
from tests.llm.test_neighbours import brute_force_knn
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_sharding import assert_exact_shards
from tests.llm.test_simhash import (
    find_near_duplicate_pairs,
    reference_connected_components,
    reference_simhash,
)
from tests.rows import NO_BROADCAST, collect_tuples
from tidebook.llm import queries


def table(data_dir, name, *columns):
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return table(sample_dir, "documents", "doc_id", "text")


def collect_and_verify_recomputation(spark, df):
    initial_rows = df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(df.collect()) == Counter(initial_rows)
    return sorted(initial_rows)


@pytest.mark.parametrize(
    "name", ["shuffled_shards", "exact_copies", "document_licenses"]
)
def test_sql_operators_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, monkeypatch, capsys, name
):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    getattr(queries, name)(spark, sample_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_shuffled_shards_recovers_from_shuffle_output_loss(spark, sample_dir, texts):
    rows = collect_and_verify_recomputation(
        spark, queries.shuffled_shards(spark, sample_dir)
    )
    assert_exact_shards(rows, 8)
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode())) for i, text in texts
    ]
    assert [row[:3] for row in rows] == expected


def test_source_mix_recovers_from_shuffle_output_loss(spark, sample_dir, texts):
    rows = collect_and_verify_recomputation(
        spark, queries.source_mix(spark, sample_dir)
    )
    assert [row[:2] for row in rows] == [
        (i, len(split_words(text))) for i, text in texts
    ]
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))


def test_repeated_passages_recovers_from_shuffle_output_loss(
    spark, configure, sample_dir, texts
):
    configure(NO_BROADCAST)
    rows = collect_and_verify_recomputation(
        spark, queries.repeated_passages(spark, sample_dir)
    )
    assert [tuple(row) for row in rows] == [
        (
            i,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (_, text), (i, spans, kept_bytes) in zip(
            texts, reference_remove_repeats(texts, 400)
        )
    ]


def test_url_verdicts_classifies_every_page_using_labels(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(row[:1] for row in rows) == table(sample_dir, "pages", "page_id")
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert len({row.bad_rate for row in rows}) > 1


def test_near_copies_matches_reference(spark, sample_dir, texts):
    hashes = {i: reference_simhash(text) for i, text in texts}
    components = reference_connected_components(
        hashes.values(), find_near_duplicate_pairs(hashes.values())
    )
    assert [
        row[:3] for row in collect_tuples(queries.near_copies(spark, sample_dir))
    ] == [
        (
            i,
            f"{simhash:016x}",
            min(j for j in hashes if hashes[j] in components[simhash]),
        )
        for i, simhash in hashes.items()
    ]


def test_token_digests_matches_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    encoded = [
        tokenizer.encode(text, add_special_tokens=False).ids for _, text in texts
    ]
    assert collect_tuples(queries.token_digests(spark, sample_dir)) == [
        (i, len(ids), sha256(",".join(map(str, ids)).encode()), sha256(text.encode()))
        for (i, text), ids in zip(texts, encoded)
    ]


def test_nearest_neighbours_recall(spark, sample_dir):
    rows = table(sample_dir, "embeddings", "vec_id", "embedding")
    expected = {
        (i, j)
        for i, v in rows
        if i % 100 == 0
        for _, j in brute_force_knn(rows, i, v, 10)
    }
    actual = collect_tuples(
        queries.nearest_neighbours(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_license_is_detected_exactly_when_notice_is_present(spark, larger_sample_dir):
    actual = collect_tuples(
        queries.document_licenses(spark, larger_sample_dir), "doc_id", "license"
    )
    assert [(i, name is not None) for i, name in actual] == [
        (i, "license" in text.lower() or "rights reserved" in text.lower())
        for i, text in table(larger_sample_dir, "documents", "doc_id", "text")
    ]


def test_lists_all_licenses_per_document(spark, tmp_path):
    texts = [
        "Also released under the MIT License.\nLicensed under CC BY-NC 4.0.",
        "ta ki",
        None,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(queries.document_licenses(spark, str(tmp_path)).collect())
    assert [(row.license, row.n_licenses, row.licenses) for row in actual] == [
        ("CC-BY-NC-4.0", 2, [("CC-BY-NC-4.0", 1), ("MIT", 8 / 9)]),
        (None, 0, []),
        (None, 0, []),
    ]


def test_language_detection_accuracy_on_holdout_set(spark, larger_sample_dir):
    labels = dict(table(larger_sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, larger_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
