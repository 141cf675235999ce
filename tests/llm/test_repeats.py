"""Tests comparing suffix arrays to sorting and substring deduplication to naive window counts."""

import os
import random
from collections import Counter
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import NO_BROADCAST
from tests.work import measured
from tidebook.llm import suffix_array
from tidebook.llm.anchors import Winnower
from tidebook.llm.repeats import remove_repeats

thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
motifs = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=9).map(bytes)
repetitive_bytes = st.lists(st.builds(bytes.__mul__, motifs, st.integers(1, 12))).map(
    b"".join
)


def reference_remove_repeats(rows, min_bytes):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        t[i : i + min_bytes] for t in texts for i in range(len(t) - min_bytes + 1)
    )
    for row, text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                mask[i : i + min_bytes] = b"\1" * min_bytes
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        yield row[0], tuple((run[0], run[-1] + 1) for run in runs), kept_bytes


def assert_matches_reference(output_rows, input_rows, min_bytes):
    actual = [
        (row.doc_id, tuple(row.removed_spans), bytes(row.kept_bytes))
        for row in output_rows
    ]
    assert Counter(actual) == Counter(reference_remove_repeats(input_rows, min_bytes))


@thorough_settings
@given(
    repetitive_bytes,
    st.sampled_from([1, 7, 8, 9, 30, 400]),
    st.sampled_from([0, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_reference(block, depth, key_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_KEY_BYTES", key_bytes)
        order = suffix_array.build_suffix_array(block, depth)
    prefixes = [block[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(block))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *prefixes])
    ]
    assert suffix_array.build_lcp_array(block, order, depth).tolist() == expected_lcp


@thorough_settings
@given(repetitive_bytes, st.integers(1, 12))
def test_duplicate_windows_share_a_repeated_anchor(text, num_candidates):
    segments = [
        segment
        for arrays in Winnower(12, num_candidates).stretches(text)
        for segment in zip(*arrays)
    ]
    starts, anchors_by_window = [], {}
    for anchor, start, length in segments:
        for i in range(start, start + length - 11):
            starts.append(i)
            anchors_by_window.setdefault(text[i : i + 12], []).append(anchor)
    assert starts == list(range(len(text) - 11))
    anchor_counts = Counter(anchor for anchor, _, _ in segments)
    for first, *others in anchors_by_window.values():
        assert all(other == first and anchor_counts[first] > 1 for other in others)


def test_handles_edge_case_rows_and_repeat_boundaries(spark):
    shared = generate_text(20, 99)[:400]
    short = generate_text(21, 99)[:399]
    split = generate_text(22, 99)[:500]
    texts = [f"<{shared}>", f"é{shared}!", f"©{shared}?", f"<{short}", f"{short}>"]
    texts += [split, split[:250], split[250:], "z" * 400, "y" * 401, "ab" * 40_000]
    texts += [generate_text(23, 80) * 2, generate_text(4, 60_000)[32_500:33_300]]
    rows = edge_case_rows() + list(enumerate(texts, 100))
    actual = remove_repeats(
        with_conflicting_columns(
            create_documents_df(spark, rows), "spans", "kept_bytes"
        )
    ).collect()
    assert_matches_reference(actual, rows, 400)
    assert_extra_columns_preserved(actual[0])
    assert [row.kept_text for row in actual if row.doc_id == 101] == ["\ufffd!"]


def test_splits_skewed_anchors_without_missing_repeats(spark, configure):
    configure(NO_BROADCAST | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(5)
    passage = generate_text(1, 12)
    texts = [
        generate_text(100 + n, 6)
        + passage[rng.randrange(20) : -rng.randrange(1, 40)]
        + generate_text(n, 6)
        for n in range(200)
    ]
    rows = list(enumerate(texts + texts[:1] * 60 + ["a" * 2000]))
    result_df = remove_repeats(
        create_documents_df(spark, rows), min_bytes=48, stretches_per_anchor=5
    )
    assert_matches_reference(result_df.collect(), rows, 48)


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 200)), (2, None)]], ids=["empty", "clean"]
)
def test_handles_input_without_repeats(spark, rows):
    assert_matches_reference(
        remove_repeats(create_documents_df(spark, rows)).collect(), rows, 400
    )


def test_scan_batch_size_is_bounded(spark, tmp_path):
    rows = [(n, generate_text(n % 900, 100)) for n in range(1000)]
    path = str(tmp_path / "texts.parquet")
    pq.write_table(pa.table(list(map(pa.array, zip(*rows))), ["doc_id", "text"]), path)
    with measured(spark, tmp_path) as metrics:
        actual = remove_repeats(spark.read.parquet(path)).collect()
    assert_matches_reference(actual, rows, 400)
    assert len(metrics.rows_per_read) >= 3 and max(metrics.rows_per_read) <= 128
