"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Neither operation requires a shuffle. Each task encodes distinct pieces once (see ``bpe_model``)
and stores the results in a size-bounded cache.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.types import StructType

from tidebook.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    iter_slices_by_size,
    set_default_arrow_batch_size,
)
from tidebook.llm.bpe_model import PieceEncoder, Vocabulary
from tidebook.llm.columns import named, encode_utf8
from tidebook.llm.pretokenizer import character_classes, compute_piece_offsets
from tidebook.llm.rows import unpack_rows

_BYTES_PER_BATCH = 512 * 1024

# A task clears its cache once the total size of the cached pieces exceeds this limit.
_MAX_CACHE_BYTES = 4 * 1024 * 1024


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    keep_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Return ``keep_columns`` and the untruncated ``token_ids`` for each row, including duplicates.

    Null or empty text yields an empty array. Special tokens are never added, but are recognised
    if they appear in the text. If ``decode`` is set, a ``decoded`` column is added in the same pass.
    """
    set_default_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        struct(*map(named, keep_columns)).alias("row"),
        encode_utf8(make_valid_utf8(named(text_column))).alias("data"),
    )
    added_schema = StructType.fromDDL(
        "token_ids array<int>" + ", decoded binary" * decode
    )
    encode = partial(
        _encode, vocabulary=vocabulary, classes=character_classes(), decode=decode
    )
    encoded = texts.mapInArrow(encode, StructType([texts.schema["row"], *added_schema]))
    if decode:
        encoded = encoded.withColumn("decoded", _decode_utf8(col("decoded")))
    return unpack_rows(encoded, *added_schema.names)


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column, including special tokens.

    Null and unknown ids are skipped, a null array yields an empty string, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    tokens = pa.array(vocabulary.tokens, pa.large_binary())

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, tokens)

    return df.withColumn("decoded", _decode_utf8(decode(named(ids_column))))


def _decode_utf8(data: Column) -> Column:
    return make_valid_utf8(data.cast("string"))


class _PieceCache(dict):
    """Cache of packed token ids by piece, populated on first lookup."""

    def __init__(self, vocabulary: Vocabulary):
        self._encode = PieceEncoder(vocabulary).encode
        self._bytes = 0

    def __missing__(self, piece: bytes) -> bytes:
        if self._bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += len(piece)
        ids = self[piece] = self._encode(piece)
        return ids


def _encode(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    classes: np.ndarray,
    decode: bool,
) -> Iterator[pa.RecordBatch]:
    cache = _PieceCache(vocabulary)
    tokens = pa.array(vocabulary.tokens, pa.large_binary())
    for batch in batches:
        for row_slice in iter_slices_by_size(
            flatten_to_bytes(batch["data"])[1], _BYTES_PER_BATCH
        ):
            data, offsets = flatten_to_bytes(batch["data"][row_slice])
            piece_offsets = compute_piece_offsets(
                data, offsets, classes, vocabulary.special
            )
            ids = _encode_pieces(to_binary_array(data, piece_offsets), cache)
            ids = pa.ListArray.from_arrays(
                ids.offsets.take(piece_offsets.searchsorted(offsets)), ids.values
            )
            encoded = pa.record_batch(
                {"row": batch["row"][row_slice], "token_ids": ids}
            )
            yield (
                encoded.append_column("decoded", _decode(ids, tokens))
                if decode
                else encoded
            )
    pa.default_memory_pool().release_unused()


def _encode_pieces(pieces: pa.Array, cache: _PieceCache) -> pa.ListArray:
    dict_encoded = pieces.dictionary_encode()
    packed_ids = [
        cache[piece] for piece in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    ids, offsets = flatten_to_bytes(pa.array(packed_ids, pa.large_binary()))
    id_lists = pa.ListArray.from_arrays(
        (offsets // 4).astype(np.int32), ids.view(np.int32)
    )
    return id_lists.take(dict_encoded.indices)


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
    ).fill_null(b"")
    data, offsets = flatten_to_bytes(token_bytes)
    list_offsets = np.append(
        0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    )
    return to_binary_array(data, offsets[list_offsets]).cast(pa.binary())
