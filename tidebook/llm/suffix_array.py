"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of a block of bytes within a single task.

Suffixes are compared on their first ``depth`` bytes, and the block is treated as zero-padded.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WORD_BYTES = 8

# Memory budget for the sort keys of one tie-breaking pass.
_KEY_BYTES = 16 * 1024 * 1024


def build_suffix_array(block: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted ascending by their first ``depth`` bytes."""
    if not block:
        return np.empty(0, np.intp)
    padded = _pad_block(block, depth)
    text = padded[: len(block)]
    is_s_type = _s_type_mask(text)
    return _induced_sort(
        text, is_s_type, _sort_directly(padded, np.flatnonzero(is_s_type), depth)
    )


def build_lcp_array(block: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous one in sort order.

    Lengths are capped at ``depth``. If two adjacent suffixes share their first byte and are still
    adjacent without it, their LCP is one more than that of the shortened pair. Only the last pair
    in each such chain needs a direct comparison.
    """
    if not block:
        return np.empty(0, np.intp)
    padded = _pad_block(block, depth)
    previous = np.empty_like(suffix_array)
    previous[suffix_array] = np.roll(suffix_array, 1)
    is_reducible = (np.diff(previous) == 1) & (
        padded[: len(block) - 1] == padded[previous[:-1]]
    )
    chain_ends = np.flatnonzero(np.append(~is_reducible, True))
    match_ends = chain_ends + _common_prefix_lengths(
        padded, chain_ends, previous[chain_ends], depth
    )
    lcp = (
        np.repeat(match_ends, np.diff(chain_ends, prepend=-1))[suffix_array]
        - suffix_array
    )
    lcp[0] = 0
    return np.minimum(lcp, depth)


def _pad_block(block: bytes, depth: int) -> np.ndarray:
    return np.frombuffer(block + bytes(depth + _WORD_BYTES), np.uint8)


def _sliding_words(padded: np.ndarray, byte_order: str) -> np.ndarray:
    """Read the eight bytes starting at each offset as a uint64."""
    count = len(padded) - _WORD_BYTES + 1
    return np.ndarray(count, f"{byte_order}u8", padded, strides=(1,)).astype(np.uint64)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which sort before the suffix at the next offset.

    In a run of identical bytes, every suffix has the type of the run's last one.
    """
    run_ends = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
    is_ascending = np.append(text[:-1] < text[1:], False)
    return np.repeat(is_ascending[run_ends], np.diff(run_ends, prepend=-1))


def _sort_directly(padded: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Stage one: sort by the first word, then break ties in passes sized to fit ``_KEY_BYTES``."""
    first_words = _sliding_words(padded, ">")[starts]
    sort_order = np.argsort(first_words)
    suffixes = starts[sort_order]
    keys = first_words[sort_order]
    tied_indices = np.arange(len(suffixes))
    bytes_compared = _WORD_BYTES
    while bytes_compared < depth and (ties := keys[1:] == keys[:-1]).any():
        equals_previous = np.append(False, ties)
        is_tied = equals_previous | np.append(ties, False)
        tied_indices = tied_indices[is_tied]
        group_ids = np.cumsum(~equals_previous[is_tied]).astype(">u4")
        width = min(
            depth - bytes_compared, max(_WORD_BYTES, _KEY_BYTES // len(tied_indices))
        )
        windows = sliding_window_view(padded, group_ids.itemsize + width)
        keys = windows[suffixes[tied_indices] + bytes_compared - group_ids.itemsize]
        keys[:, : group_ids.itemsize] = group_ids[:, None].view(np.uint8)
        keys = keys.view(f"S{keys.shape[1]}").ravel()
        sort_order = np.argsort(keys, kind="stable")
        suffixes[tied_indices] = suffixes[tied_indices[sort_order]]
        bytes_compared += width
        if bytes_compared < depth:
            keys = keys[sort_order]
    return suffixes


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, s_suffixes: np.ndarray
) -> np.ndarray:
    """Stage two: induce the order of the L-type suffixes from the sorted S-type suffixes.

    Scans the first-byte buckets in ascending order, inserting each suffix's L-type predecessor.
    Within a bucket, the induced suffixes come first, in the order their successors were scanned,
    followed by the directly sorted ones.
    """
    suffix_array = np.empty(len(text), np.intp)
    bucket_sizes = np.bincount(text, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    next_free = bucket_ends - bucket_sizes
    first_bytes = text[s_suffixes]
    s_offsets = bucket_ends - np.cumsum(np.bincount(first_bytes, minlength=256))
    suffix_array[np.arange(len(s_suffixes)) + s_offsets[first_bytes]] = s_suffixes
    follows_l_type = np.append(False, ~is_s_type)

    def induce_predecessors(suffixes: np.ndarray) -> None:
        l_suffixes = suffixes[follows_l_type[suffixes]] - 1
        buckets = text[l_suffixes]
        counts = np.bincount(buckets, minlength=256)
        positions = np.repeat(
            next_free - np.cumsum(counts) + counts, counts
        ) + np.arange(len(l_suffixes))
        suffix_array[positions] = l_suffixes[np.argsort(buckets, kind="stable")]
        next_free[:] += counts

    induce_predecessors(np.array([len(text)]))
    for bucket in np.flatnonzero(bucket_sizes):
        scan_start = bucket_ends[bucket] - bucket_sizes[bucket]
        while scan_start < (scan_end := next_free[bucket]):
            induce_predecessors(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce_predecessors(suffix_array[scan_start : bucket_ends[bucket]])
    return suffix_array


def _common_prefix_lengths(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix pair's LCP length, comparing word by word up to a mismatch or ``depth``."""
    words = _sliding_words(padded, "<")
    lengths = np.empty(len(left), np.intp)
    active_pairs = np.arange(len(left))
    for offset in range(0, depth, _WORD_BYTES):
        difference = words[offset:][left] ^ words[offset:][right]
        equal_bits = np.bitwise_count(~difference & (difference - np.uint64(1)))
        lengths[active_pairs] = (equal_bits >> 3).astype(np.intp) + offset
        matching = np.flatnonzero(difference == 0)
        if not len(matching):
            break
        active_pairs = active_pairs[matching]
        left = left[matching]
        right = right[matching]
    return lengths
