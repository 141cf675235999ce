"""Byte-pair encoding of a single piece, using dynamic programming over its prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is *compatible*: encoding
the pair's bytes in isolation yields the same two tokens (Berglund and van der Merwe, 2023). Each
prefix therefore has a unique last token: the one that ends there and is compatible with the last
token of the preceding prefix. An Aho-Corasick automaton finds the tokens ending at each byte, and
the ids are recovered by backtracking. No merges are applied, and runtime is linear in piece length.
"""

import json
import os
from array import array
from dataclasses import dataclass
from functools import lru_cache
from math import inf
from pathlib import Path

import ahocorasick

_DEFAULT_FILE = "byte_bpe_50k.json"
_PAIR_CACHE_SIZE = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, ``(left, right, result)`` merges by rank, and special token ids."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[bytes, int]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file on the driver.

    Defaults to ``byte_bpe_50k.json`` in the directory given by ``TOKENIZER_DIR``.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
    config = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    token_to_id = config["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {token_id: content for content, token_id in special_tokens.items()}
    for token, token_id in token_to_id.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    return Vocabulary(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ],
        special_tokens,
    )


class PieceEncoder:
    """BPE encoder backed by an Aho-Corasick automaton and a token-pair compatibility check."""

    def __init__(self, vocabulary: Vocabulary):
        self._special = vocabulary.special
        self._lengths = [len(token) for token in vocabulary.tokens]
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(vocabulary.merges)}
        byte_tokens = (
            token for token, length in enumerate(self._lengths) if length == 1
        )
        self._origins = {token: (-1, token, token) for token in byte_tokens}
        for rank, (left, right, token) in enumerate(vocabulary.merges):
            both_reachable = left in self._origins and right in self._origins
            if both_reachable and self._stay_apart(left, right, rank):
                self._origins[token] = (rank, left, right)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in self._origins:
            self._automaton.add_word(vocabulary.tokens[token].decode("latin-1"), token)
        self._automaton.make_automaton()

    def encode(self, piece: bytes) -> bytes:
        """Return the token ids of a piece as packed 32-bit integers."""
        if piece in self._special:
            return array("i", [self._special[piece]]).tobytes()
        lengths = self._lengths
        is_compatible = self._compatible
        last_tokens, prefix_end = [], -1
        for end, token in self._automaton.iter(piece.decode("latin-1")):
            if end > prefix_end:
                prev_end = end - lengths[token]
                if prev_end < 0 or is_compatible(last_tokens[prev_end], token):
                    last_tokens.append(token)
                    prefix_end = end
        ids = array("i")
        while prefix_end >= 0:
            ids.append(token := last_tokens[prefix_end])
            prefix_end -= lengths[token]
        ids.reverse()
        return ids.tobytes()

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Return True if no merge ranked before ``rank_limit`` crosses the two tokens' boundary.

        Undoes the tokens' merges in reverse order, checking the pair at the boundary at each step.
        Merges of equal rank apply left to right.
        """
        while self._ranks.get((left, right), inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, model_options))
        and not any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
        and all(chr(code_point) in model["vocab"] for code_point in _byte_alphabet())
    )


def _byte_alphabet() -> dict[int, int]:
    """Map byte-level alphabet code points to bytes. Non-printable bytes start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))
