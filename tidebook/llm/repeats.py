"""Exact substring deduplication: remove every long passage that is repeated in a corpus.

A single suffix array over the corpus would be many times its size, but identical windows only need
to land in the *same* suffix array. Texts are therefore split into overlapping segments (see
``anchors``) and shuffled by anchor, and each task builds suffix arrays over blocks of segments.
Adjacent suffixes with a long enough common prefix are repeats. A segment with a unique anchor
cannot contain a repeat, so its data is never shuffled. Hashes are only used for partitioning, so
the result is exact.
"""

from collections.abc import Iterator
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    unhex,
    zip_with,
)
from pyspark.sql.types import StructType

from tidebook.llm.anchors import Winnower
from tidebook.llm.batches import (
    flatten_to_bytes,
    iter_slices_by_size,
    set_default_arrow_batch_size,
    set_default_parquet_batch_size,
    find_run_starts,
    rebatch_by_key,
)
from tidebook.llm.columns import bind, named, encode_utf8
from tidebook.llm.rows import document_key, pack_rows, unpack_rows
from tidebook.llm.suffix_array import build_lcp_array, build_suffix_array
from tidebook.operators.joins import join_lookup
from tidebook.operators.sizing import broadcast_if_small, force_shuffle_join, task_count
from tidebook.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Small enough for a block to be sorted within the CPU cache.
_BLOCK_BYTES = 64 * 1024

# Factor by which segments shrink when a skewed anchor is split.
_REFINEMENT_FACTOR = 16


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    stretches_per_anchor: int = 2048,
) -> DataFrame:
    """Add ``removed_spans``, ``kept_bytes`` and ``kept_text`` to each row.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs at another
    position, in the same document or another. All occurrences are removed, including the first.
    Spans are the maximal ``[start, end)`` ranges of removed UTF-8 bytes. ``kept_text`` contains
    U+FFFD where a span boundary splits a character. Null text is treated as empty, duplicate rows
    count as repeats of each other, and ids may be null or non-unique. ``stretches_per_anchor``
    limits the segments per anchor, and so the suffix array size, without affecting the result.
    """
    if min_bytes < 2:
        raise ValueError("a repeat must be at least two bytes long")
    set_default_arrow_batch_size(documents.sparkSession)
    set_default_parquet_batch_size(documents.sparkSession)
    key = document_key(id_column, text_column)
    texts = documents.select(
        key.alias("key"), encode_utf8(named(text_column)).alias("data")
    )
    spans = _find_repeated_spans(
        texts, min_bytes, min_bytes * 3 // 4, stretches_per_anchor
    )
    deduplicated = (
        pack_rows(documents, key=key)
        .join(broadcast_if_small(spans), "key", "left")
        .withColumn("removed_spans", coalesce("spans", array().cast(_SPANS_TYPE)))
        .withColumn(
            "kept_bytes",
            _remove_spans(encode_utf8(col("row")[text_column]), col("removed_spans")),
        )
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )
    return unpack_rows(deduplicated, "removed_spans", "kept_bytes", "kept_text")


def _find_repeated_spans(
    texts: DataFrame, window: int, choices: int, skew_threshold: float
) -> DataFrame:
    """Return the repeated ``spans`` in ``data`` for each ``key`` that has any."""
    segments = texts.mapInArrow(
        partial(_extract_segments, window=window, choices=choices),
        _keyed_schema(texts, "anchor long, start long, length long"),
    )
    segments = materialize(segments, "stretches")
    anchor_counts = segments.groupBy("anchor").count().filter("count > 1")
    shared_anchors = anchor_counts.select(
        "anchor", (col("count") > skew_threshold).alias("crowded")
    )
    shared_anchors = materialize(shared_anchors, "shared-anchors")
    has_skew = shared_anchors.agg(bool_or("crowded")).first()[0]
    if has_skew is None:
        return segments.limit(0).select("key", array().cast(_SPANS_TYPE).alias("spans"))

    matched_segments = join_lookup(
        segments, shared_anchors, "anchor", ["key", "start"], "inner"
    )
    candidates = materialize(
        _attach_segment_data(texts, matched_segments), "candidate-stretches"
    )
    segment_spans = (
        candidates.filter("NOT crowded")
        .repartition(task_count(candidates, 16 * _BLOCK_BYTES), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_blocks, window=window),
            _keyed_schema(texts, f"start long, spans {_SPANS_TYPE}"),
        )
    )
    if has_skew:
        segment_spans = segment_spans.union(
            _search_skewed_anchors(
                candidates.filter("crowded"), window, choices, skew_threshold
            )
        )
    return materialize(_merge_spans(segment_spans), "repeated-spans")


def _keyed_schema(texts: DataFrame, columns_ddl: str) -> StructType:
    return StructType(
        [texts.schema["key"], *StructType.fromDDL(columns_ddl)]
    ).toNullable()


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    winnower = Winnower(window, choices)
    for batch in batches:
        chunks = [
            (np.full(len(anchors), row_index), anchors, starts, lengths)
            for row_index, data in enumerate(batch["data"])
            for anchors, starts, lengths in winnower.stretches(data.as_py())
        ]
        if chunks:
            row_indices, *columns = map(np.concatenate, zip(*chunks))
            names = ["key", "anchor", "start", "length"]
            yield pa.record_batch([batch["key"].take(row_indices), *columns], names)


def _attach_segment_data(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each segment's ``data``. Segments are grouped by key so each text is joined only once."""
    segment_list = sort_array(
        collect_set(struct("start", "length", "anchor", "crowded"))
    )
    segments_by_key = segments.groupBy("key").agg(segment_list.alias("stretches"))
    return (
        texts.join(force_shuffle_join(segments_by_key), "key")
        .select("key", "data", inline("stretches"))
        .selectExpr(
            "key",
            "start",
            "anchor",
            "crowded",
            "substr(data, start + 1, length) AS data",
        )
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's repeated spans. Duplicates are sorted once, weighted by their count."""
    for batch in rebatch_by_key(batches, "anchor"):
        encoded = batch["data"].dictionary_encode()
        data, offsets = flatten_to_bytes(encoded.dictionary)
        _, first_rows, counts = np.unique(
            encoded.indices, return_index=True, return_counts=True
        )
        group_bounds = np.append(
            find_run_starts(batch["anchor"].to_numpy()[first_rows]), len(counts)
        )
        repeat_masks = []
        for block in iter_slices_by_size(offsets[group_bounds], _BLOCK_BYTES):
            start = group_bounds[block.start]
            end = group_bounds[block.stop]
            text = data[offsets[start] : offsets[end]]
            lengths = np.diff(offsets[start : end + 1])
            repeat_masks.append(
                _find_repeated_windows(
                    text.tobytes(), lengths, counts[start:end], window
                )
            )
        spans = _group_spans_by_segment(
            np.concatenate(repeat_masks), offsets, window
        ).take(encoded.indices)
        yield batch.select(["key", "start"]).append_column("spans", spans)


def _find_repeated_windows(
    block: bytes, lengths: np.ndarray, counts: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the offsets in the concatenated segments where a repeated window starts."""
    run_lengths = np.column_stack(
        [lengths - window + 1, np.full_like(lengths, window - 1)]
    )
    weights = np.repeat(np.column_stack([counts, 0 * counts]), run_lengths.ravel())
    suffix_array = build_suffix_array(block, window)
    group_starts = np.flatnonzero(build_lcp_array(block, suffix_array, window) < window)
    occurrences = np.add.reduceat(weights[suffix_array], group_starts)
    is_repeated = np.empty(len(block), bool)
    is_repeated[suffix_array] = np.repeat(
        occurrences > 1, np.diff(group_starts, append=len(block))
    )
    return is_repeated & (weights > 0)


def _group_spans_by_segment(
    is_repeated: np.ndarray, offsets: np.ndarray, window: int
) -> pa.Array:
    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    starts = boundaries[0::2]
    ends = boundaries[1::2] + window - 1
    segment_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [starts - segment_starts, ends - segment_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )


def _search_skewed_anchors(
    segments: DataFrame, window: int, choices: int, skew_threshold: float
) -> DataFrame:
    """Find spans as ``_search_blocks`` does, for anchors with too many segments for one block.

    The distinct segments are searched recursively with longer, and therefore rarer, anchors. In the
    base case the anchor hashes the whole window, so distinct windows share it only on a collision.
    """
    digest = unhex(sha2("data", 256))
    distinct_segments = materialize(
        segments.groupBy("data").count().withColumn("key", digest), "crowds"
    )
    partial_repeats = _find_repeated_spans(
        distinct_segments.select("key", "data"),
        window,
        max(1, choices // _REFINEMENT_FACTOR),
        skew_threshold if choices > 1 else inf,
    )
    full_repeats = distinct_segments.filter("count > 1").select(
        "key", array(struct(lit(0), length("data"))).cast(_SPANS_TYPE)
    )
    repeats = partial_repeats.union(full_repeats).toDF("digest", "spans")
    occurrences = segments.select("key", "start", digest.alias("digest"))
    return join_lookup(occurrences, repeats, "digest", ["key", "start"], "inner").drop(
        "digest"
    )


def _merge_spans(segment_spans: DataFrame) -> DataFrame:
    """Convert segment offsets to document offsets and merge overlapping or adjacent spans."""
    exploded = segment_spans.select(
        "key", col("start").alias("origin"), inline("spans")
    )
    spans = expr("collect_set(struct(origin + start AS start, origin + end AS end))")
    boundaries = exploded.groupBy("key").agg(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    starts, ends = col("starts"), col("ends")
    merged_spans = zip_with(
        F.filter(starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))),
        F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        ),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return boundaries.select("key", merged_spans.alias("spans"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans``, which must be sorted."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(data).cast("long"))
    gaps = bind(
        data,
        lambda bound_data: zip_with(
            starts,
            ends,
            lambda start, end: substr(bound_data, start + 1, end - start).cast(
                "string"
            ),
        ),
    )
    return array_join(gaps, "").cast("binary")
