"""Winnowing: split text into segments so that identical windows share the same anchor.

A window's anchor (minimizer) is the minimum hash of its ``choices`` equal-length substrings, so it
depends only on the window's bytes. A segment is a run of consecutive windows with the same anchor.
"""

from collections.abc import Iterator

import numpy as np

# Any odd multiplier has an inverse modulo 2^64, so prefix sums can replace a rolling hash.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_WINDOWS_PER_BATCH = 32 * 1024


class Winnower:
    """Groups sliding windows of ``window`` bytes into segments by anchor."""

    def __init__(self, window: int, choices: int):
        self.window = window
        self.choices = choices
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(_WINDOWS_PER_BATCH + window, factor, np.uint64)).view(
                np.int64
            )
            for factor in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
        )

    def stretches(
        self, data: bytes
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of segment anchors, offsets and lengths. Each window is in one segment."""
        text = np.frombuffer(data, np.uint8)
        for offset in range(0, len(text) - self.window + 1, _WINDOWS_PER_BATCH):
            hashes = self._hashes(
                text[offset : offset + _WINDOWS_PER_BATCH + self.window - 1]
            )
            anchors = _sliding_minimum(hashes, self.choices)
            boundaries = self._cuts(hashes, anchors)
            starts = boundaries[:-1]
            yield anchors[starts], offset + starts, boundaries[1:] - starts + (
                self.window - 1
            )

    def _hashes(self, text: np.ndarray) -> np.ndarray:
        ngram_size = self.window - self.choices + 1
        prefix_sums = np.zeros(len(text) + 1, np.int64)
        np.cumsum(text * self._powers[1 : len(text) + 1], out=prefix_sums[1:])
        return (
            prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        ) * self._inverse_powers[: len(prefix_sums) - ngram_size]

    def _cuts(self, hashes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return the first window index of each segment, followed by the number of windows.

        In periodic text, an anchor that leaves the window is replaced by an equal one. Splitting
        at some of these points keeps segments short and reveals that the anchor is repeated.
        """
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        anchor_exits = np.flatnonzero(hashes[: len(anchors)] == anchors) + 1
        anchor_repeats = anchor_exits[~is_boundary[anchor_exits]]
        if len(anchor_repeats):
            group_ids = (
                np.cumsum(is_boundary)[anchor_repeats] + anchor_repeats // self.choices
            )
            is_boundary[anchor_repeats[np.diff(group_ids, prepend=-1) > 0]] = True
        return np.flatnonzero(is_boundary)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
