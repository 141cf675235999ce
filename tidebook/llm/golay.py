"""Fuzzy hashing with the perfect binary Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of 4096 codewords. A word's *keys* are
the indices of the codewords that it and its 23 one-bit variants decode to; there are one or six.
Words within Hamming distance 2 share a variant, and therefore a key.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all Golay keys for the words as parallel arrays of word indices and keys."""
    corrections = _CORRECTIONS[_compute_syndromes(words)]
    word_indices, key_indices = np.nonzero(corrections >= 0)
    return (
        word_indices,
        (words[word_indices] >> _CHECK_BITS) ^ corrections[word_indices, key_indices],
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _generate_error_patterns(max_bits: int) -> np.ndarray:
    bits = [1 << position for position in range(WORD_BITS)]
    return np.array(
        [sum(subset) for n in range(max_bits + 1) for subset in combinations(bits, n)]
    )


def _build_correction_table() -> np.ndarray:
    """Build per-syndrome XOR masks that map a word's leading bits to its keys, padded with -1."""
    correctable = _generate_error_patterns(3)
    variants = _generate_error_patterns(1)
    error_by_syndrome = correctable[np.argsort(_compute_syndromes(correctable))]
    variant_syndromes = np.arange(len(error_by_syndrome))[:, None] ^ _compute_syndromes(
        variants
    )
    table = np.full((len(error_by_syndrome), 6), -1, np.int16)
    for syndrome, masks in enumerate(
        (variants ^ error_by_syndrome[variant_syndromes]) >> _CHECK_BITS
    ):
        unique_masks = sorted(set(masks.tolist()))
        table[syndrome, : len(unique_masks)] = unique_masks
    return table


_CORRECTIONS = _build_correction_table()
