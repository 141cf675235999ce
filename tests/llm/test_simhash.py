"""Tests checking SimHash, Golay keys and connected components against their definitions."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_counts,
    create_documents_df,
    min_id,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.rows import NO_BROADCAST, create_df
from tidebook.llm.golay import find_nearby_codewords
from tidebook.llm.hamming import iter_bucket_keys, find_spanning_edges
from tidebook.llm.simhash import drop_near_duplicates, find_near_duplicates


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def make_corpus():
    words = generate_text(1, 900).split()
    texts = ["one", "ONE", "one two", "É", "é", "a b c " * 300]
    for step in range(40):
        words[step * 20] = "changed"
        texts.append(" ".join(words))
    return edge_case_rows() + list(enumerate(texts + texts[-1:] * 30, 100))


@pytest.fixture(scope="module")
def expected():
    doc_hashes = [(row[0], reference_simhash(row[1])) for row in make_corpus()]
    unique_hashes = {h for _, h in doc_hashes}
    components = reference_connected_components(
        unique_hashes, find_near_duplicate_pairs(unique_hashes)
    )
    assert max(map(len, components.values())) > 5
    member_ids = {
        h: [doc_id for doc_id, other in doc_hashes if other in components[h]]
        for h in unique_hashes
    }
    return [
        (doc_id, f"{h:016x}", min_id(member_ids[h]), len(member_ids[h]))
        for doc_id, h in doc_hashes
    ]


def test_each_word_maps_to_one_or_six_of_4096_golay_keys():
    word_indices, keys = find_nearby_codewords(
        np.random.default_rng(0).integers(2**23, size=50_000)
    )
    assert set(np.bincount(word_indices)) == {1, 6} and set(keys) == set(range(4096))


@pytest.mark.parametrize(
    "fingerprint", [0, 2**64 - 1, 0x9E3779B97F4A7C15, 0x0123456789ABCDEF]
)
def test_fingerprints_within_hamming_distance_three_share_a_bucket(fingerprint):
    bits = [1 << bit for bit in range(64)]
    error_masks = [
        sum(flipped) for count in range(4) for flipped in combinations(bits, count)
    ]
    matched_indices = set()
    for buckets, indices in iter_bucket_keys(
        np.array(error_masks, np.uint64) ^ np.uint64(fingerprint)
    ):
        matched_indices.update(indices[np.isin(buckets, buckets[indices == 0])])
    assert len(matched_indices) == len(error_masks)


@pytest.mark.parametrize("distance, bucket_size", [(3, 1024), (3, 100), (1, 1024)])
def test_spanning_edges_preserve_connectivity_in_dense_cluster(
    spark, distance, bucket_size
):
    rng = random.Random(3)
    hashes = {-5 ^ sum(1 << rng.randrange(60) for _ in range(4)) for _ in range(1000)}
    edges_df = find_spanning_edges(
        create_df(spark, zip(hashes), "fingerprint bigint"), distance, bucket_size
    )
    true_pairs = find_near_duplicate_pairs(hashes, distance)
    assert true_pairs and reference_connected_components(
        hashes, edges_df.collect()
    ) == reference_connected_components(hashes, true_pairs)


def test_handles_edge_cases_chains_and_large_component_without_broadcast(
    spark, configure, expected
):
    configure(NO_BROADCAST)
    result_df = find_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, make_corpus()), "fingerprint"
        )
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_deduplication_keeps_one_unchanged_row_per_component(spark, expected):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, make_corpus()))
    ).collect()
    assert row_counts(deduplicated, "doc_id") == Counter(
        row[:1] for row in set(expected) if row[0] == row[2]
    )
    assert_extra_columns_preserved(deduplicated[0])


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="between 0 and 3"):
        find_spanning_edges(create_df(spark, [], "fingerprint bigint"), 4, 1024)
