"""Near-duplicate detection using connected components of similar SimHash fingerprints.

Features are word shingles, ASCII-lowercased and counted once per occurrence. A text shorter than
the shingle size forms a single shingle. A fingerprint bit is set if it is set in more than half of
the shingles' XXH64 hashes. Null and empty texts therefore have fingerprint zero and are duplicates
of each other.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lower, lpad

from tidebook.llm.batches import set_default_arrow_batch_size
from tidebook.llm.columns import named, encode_utf8
from tidebook.llm.copies import assign_canonical_keys, keep_canonical_rows
from tidebook.llm.hamming import find_spanning_edges
from tidebook.llm.rows import document_key
from tidebook.operators.graphs import connected_components
from tidebook.operators.joins import join_lookup
from tidebook.sources.scratch import materialize

_SEED = 42

# The most shingles a one-byte counter can count without overflow, and the number hashed per batch.
_MAX_BYTE_COUNT = 255
_SHINGLE_BATCH_SIZE = 256 * _MAX_BYTE_COUNT


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_size: int = 1024,
) -> DataFrame:
    """Return each row's id, hex ``fingerprint``, ``component_id`` and ``group_size``.

    ``component_id`` is the smallest id in the component, and is null only if all its ids are null.
    Duplicate rows are each counted, and other columns are ignored. Fingerprints are deduplicated
    before the search, so a large group of exact duplicates costs no more to search than one
    document. ``bucket_size`` bounds the work per fingerprint and does not affect the result.
    """
    members = _cluster_near_duplicates(
        documents, shingle_words, max_distance, id_column, text_column, bucket_size
    )
    return members.select(
        col("key.id").alias(id_column),
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("keeper.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_size: int = 1024,
) -> DataFrame:
    """Keep one unchanged row per near-duplicate component, choosing the smallest id."""
    members = _cluster_near_duplicates(
        documents, shingle_words, max_distance, id_column, text_column, bucket_size
    )
    return keep_canonical_rows(documents, document_key(id_column, text_column), members)


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.uint64)
    num_shingles = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = (
            np.unpackbits(np.frombuffer(hash_batch, np.uint8))
            .view(np.uint64)
            .reshape(-1, 8)
        )
        partial_counts = np.add.reduceat(bits, np.arange(0, len(bits), _MAX_BYTE_COUNT))
        bit_counts += partial_counts.view(np.uint8).sum(axis=0)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
    bucket_size: int,
) -> DataFrame:
    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    set_default_arrow_batch_size(documents.sparkSession)
    fingerprints = documents.select(
        document_key(id_column, text_column).alias("key"),
        fingerprint(encode_utf8(named(text_column))).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    edges = find_spanning_edges(
        fingerprints.select("fingerprint").distinct(), max_distance, bucket_size
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    members = join_lookup(fingerprints, components, "fingerprint", ["key"]).withColumn(
        "component", coalesce("component", "fingerprint")
    )
    return assign_canonical_keys(materialize(members, "near-copies"), "component")
