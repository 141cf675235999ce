"""Vectorised pre-tokenization: split texts into the pieces within which byte-level BPE merges.

A piece is an English contraction suffix; a run of letters, of numbers or of other symbols, with an
optional leading space; or a run of whitespace. When whitespace precedes non-whitespace, its last
character is split off. It prefixes the next piece if it is a space, and is its own piece otherwise.
"""

import re
import sys
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)

# All Unicode scripts are encoded in the first four planes.
_SCRIPT_POINTS = 4 << 16

# Suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Each Unicode release adds letters, so the classes come from the ``tokenizers`` library. This is
    the only use of that library, and it is not required on the executors.
    """
    characters = (
        np.arange(_SCRIPT_POINTS, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _WHITE: r"\s+",
    }.items():
        splitter = Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in splitter.pre_tokenize_str(characters):
            classes[start:end] = char_class
    return classes


def compute_piece_offsets(
    data: np.ndarray,
    offsets: np.ndarray,
    classes: np.ndarray,
    special_tokens: Collection[bytes],
) -> np.ndarray:
    """Return the byte offsets of the pieces in UTF-8 texts. Each special token is one piece."""
    raw = data.tobytes()
    code_points = np.frombuffer((raw.decode() + "\0\0\0").encode("utf-32-le"), "<u4")
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    special_spans = np.searchsorted(
        byte_offsets, _find_special_token_spans(raw, offsets, special_tokens)
    )
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[np.searchsorted(byte_offsets, offsets)] = is_boundary[special_spans] = (
        True
    )

    is_start = _find_piece_starts(code_points, classes.take(code_points), is_boundary)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return byte_offsets[np.flatnonzero(is_start[: len(byte_offsets)])]


def _find_special_token_spans(
    raw: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> list[tuple]:
    if not any(token in raw for token in special_tokens):
        return []
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    text_spans = pairwise(offsets.tolist())
    return [
        match.span()
        for text_span in text_spans
        for match in pattern.finditer(raw, *text_span)
    ]


def _find_piece_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    is_start = is_boundary.copy()
    is_start[1:] |= char_classes[1:] != char_classes[:-1]
    is_last_whitespace = (char_classes[:-1] == _WHITE) & is_start[1:] & ~is_boundary[1:]
    is_start[:-1] |= is_last_whitespace
    is_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_boundary[matches + i]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start
