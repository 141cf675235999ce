"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import os
import random
from array import array
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tidebook.llm.batches import flatten_to_bytes
from tidebook.llm.bpe import decode_ids, encode_texts
from tidebook.llm.bpe_model import PieceEncoder, load_vocabulary
from tidebook.llm.pretokenizer import character_classes, compute_piece_offsets

FRAGMENTS = [
    *"'stremdlvS 1.\n\t\x1c\x85\u00a0\u2003é٣½湾🐟\u0301\0",
    "'ll",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def encode_together(vocabulary):
    encoder = PieceEncoder(vocabulary)
    char_classes = character_classes()

    def encode_batch(texts):
        data, offsets = flatten_to_bytes(pa.array(texts, pa.string()))
        piece_offsets = compute_piece_offsets(
            data, offsets, char_classes, vocabulary.special
        )
        pieces = [data[start:end].tobytes() for start, end in pairwise(piece_offsets)]
        return array("i", b"".join(map(encoder.encode, pieces))).tolist()

    return encode_batch


def reference_token_ids(tokenizer, *texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [token_id for encoding in encodings for token_id in encoding.ids]


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4))
def test_batched_edge_case_texts_match_reference(library, encode_together, texts):
    assert encode_together(texts) == reference_token_ids(library, *texts)


def test_concatenated_tokens_and_long_runs_match_reference(
    library, vocabulary, encode_together
):
    rng = random.Random(1)
    words = [token.decode(errors="ignore").strip() for token in vocabulary.tokens]
    texts = ["".join(rng.choices(words, k=4)) for _ in range(5000)]
    texts += [char * length for char in "a0=-. \n" for length in (*range(70), 20_001)]
    assert encode_together(texts) == reference_token_ids(library, *texts)


def test_character_classes_match_reference(library, encode_together):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert encode_together(texts) == reference_token_ids(library, *texts)


def test_edge_case_rows_round_trip(spark, library, vocabulary):
    rows = [*edge_case_rows(), (9, "it's<|endoftext|>  over")]
    input_df = with_conflicting_columns(create_documents_df(spark, rows), "token_ids")
    encoded = encode_texts(
        input_df, vocabulary, input_df.columns, decode=True
    ).collect()
    assert Counter(row[:2] for row in encoded) == Counter(row[:2] for row in rows)
    for row in encoded:
        assert row.token_ids == reference_token_ids(
            library, row.text
        ) and row.decoded == (row.text or "")
        assert_extra_columns_preserved(row)


def test_decodes_arbitrary_token_ids(spark, library, vocabulary):
    rng = random.Random(2)
    sequences = [rng.choices(range(300), k=6) for _ in range(300)] + [[50256, 11], []]
    table = pa.table({"token_ids": [*sequences, None, [None, 64, -1, 10**6]]})
    decoded_df = decode_ids(spark.createDataFrame(table), vocabulary)
    decoded = [row.decoded for row in decoded_df.collect()]
    assert decoded == [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, vocabulary):
    assert (
        decode_ids(
            encode_texts(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
