"""Similarity join for 64-bit fingerprints within Hamming distance 3.

A fingerprint is treated as a circular sequence of four 16-bit blocks. For any three differing bits,
some block contains none and the next two blocks contain at most two. Similar fingerprints therefore
match on that block and share a Golay key for the following 23 bits. Fingerprints are joined on
these 28-bit bucket keys (about 21 per fingerprint), and distances are verified within each bucket.
There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, xxhash64

from tidebook.llm.batches import rebatch_by_key
from tidebook.llm.golay import INDEX_BITS, WORD_BITS, find_nearby_codewords
from tidebook.operators.joins import join_lookup
from tidebook.sources.scratch import materialize

MAX_DISTANCE = 3
_NUM_BLOCKS = MAX_DISTANCE + 1
_BLOCK_BITS = 64 // _NUM_BLOCKS

# Fingerprints in smaller buckets may differ in so few bits that splitting would never terminate.
_MIN_BUCKET_SIZE = 64


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return ``(node, other)`` edges spanning each connected component of similar fingerprints.

    Buckets larger than ``max_bucket_size`` are split repeatedly to bound the comparisons per
    fingerprint. Each task emits only enough edges to connect its distinct, similar fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
    max_bucket_size = max(max_bucket_size, _MIN_BUCKET_SIZE)
    entries = fingerprints.mapInArrow(
        _iter_bucket_entries, "bucket long, fingerprint long"
    )
    small_buckets = []
    for iteration in count():
        bucket_sizes = entries.groupBy("bucket").count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > max_bucket_size), "crowded-buckets"
        )
        if oversized.isEmpty():
            break
        with_counts = materialize(
            join_lookup(entries, oversized, "bucket", ["fingerprint"]), "buckets"
        )
        small_buckets.append(with_counts.filter("count IS NULL").drop("count"))
        entries = _split_buckets(with_counts.filter("count IS NOT NULL"), iteration)
    buckets = reduce(DataFrame.union, small_buckets, entries).repartition("bucket")
    find_edges = partial(_find_bucket_edges, max_distance=max_distance)
    return buckets.sortWithinPartitions("bucket").mapInArrow(
        find_edges, "node long, other long"
    )


def iter_bucket_keys(
    fingerprints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of bucket keys and fingerprint indices for each block."""
    rotated = fingerprints.view(np.uint64)
    for block in range(_NUM_BLOCKS):
        bits = rotated.view(np.int64)
        indices, codewords = find_nearby_codewords(
            (bits >> _BLOCK_BITS) % (1 << WORD_BITS)
        )
        block_keys = block << _BLOCK_BITS | bits[indices] % (1 << _BLOCK_BITS)
        yield block_keys << INDEX_BITS | codewords, indices
        rotated = rotated >> _BLOCK_BITS | rotated << (64 - _BLOCK_BITS)


def _iter_bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for buckets, indices in iter_bucket_keys(fingerprints):
            yield pa.record_batch(
                {"bucket": buckets, "fingerprint": fingerprints[indices]}
            )


def _split_buckets(entries: DataFrame, seed: int) -> DataFrame:
    """Split buckets by four random disjoint bit masks. Similar pairs match under at least one."""
    bits = np.random.default_rng(seed).permutation(64).reshape(_NUM_BLOCKS, -1)
    masks = np.bitwise_or.reduce(np.int64(1) << bits, axis=1).tolist()
    sub_buckets = (
        xxhash64("bucket", lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in masks
    )
    return entries.select(explode(array(*sub_buckets)).alias("bucket"), "fingerprint")


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = fingerprints.view(np.uint64)
        indices = np.arange(len(buckets))
        for lag in count(1):
            indices = indices[indices >= lag]
            indices = indices[buckets[indices] == buckets[indices - lag]]
            if not len(indices):
                break
            matches = indices[
                np.bitwise_count(bits[indices] ^ bits[indices - lag]) <= max_distance
            ]
            roots = _union_components(
                roots, row_to_node[matches], row_to_node[matches - lag]
            )
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair using union-find and return every node's root."""
    while (roots[left] != roots[right]).any():
        lower, higher = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, higher, lower)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
