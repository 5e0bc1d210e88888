"""Content-defined chunking: phrase boundaries depend only on nearby bytes, so identical passages split the same way.

A *window* is a byte sequence of the minimum repeat length. Each position has a *minimizer*: the minimum hash of the
short n-grams in the `context` bytes starting there. A *phrase* is a maximal run of positions with the same minimizer,
and its bytes include the context of its last position. This gives two invariants that `repeats` relies on:

- identical windows start with the same minimizer;
- a phrase strictly inside a window, touching neither end, is also a phrase of every identical window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txnrisk.llm.texts import TextBlock, coverage_mask, read_uint64_windows, mix64


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `length` bytes."""
    width = min(length, 8)
    hashes = (read_uint64_windows(data) << np.uint64(64 - 8 * width))[
        : max(0, len(data) - width + 1)
    ]
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        width = width + step
    return mix64(hashes)


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


@dataclass(frozen=True)
class PhraseChunker:
    """Chunker for a given window length. Except in periodic text, every window contains at least one full phrase."""

    window: int

    @property
    def gram(self) -> int:
        return max(1, self.window * 2 // 25)

    @property
    def context(self) -> int:
        return self.gram + self.window * 3 // 10

    def cut(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and minimizer of each phrase. Every text must be at least one window long."""
        minimizers = _sliding_minimum(
            window_hashes(block.data, self.gram), self.context - self.gram + 1
        )
        last_ends = block.ends - self.context + 1
        is_start = np.append(False, minimizers[1:] != minimizers[:-1])
        is_start[block.starts] = True
        starts = np.flatnonzero(
            is_start & coverage_mask(len(minimizers), block.starts, last_ends)
        )
        ends = np.minimum(
            np.append(starts[1:], len(minimizers)),
            np.repeat(last_ends, block.counts(starts)),
        )
        return starts, ends, minimizers[starts]

    def reaches(self, ends: np.ndarray, last_ends: np.ndarray) -> np.ndarray:
        """For each phrase, count the phrases (itself included) needed to cover every window that starts in it."""
        required_ends = np.minimum(ends + self.window - self.context, last_ends)
        return np.searchsorted(ends, required_ends) - np.arange(len(ends)) + 1

    def unrefuted_ends(
        self, ends: np.ndarray, is_last: np.ndarray, is_unique: np.ndarray
    ) -> np.ndarray:
        """Return each phrase's first position whose window contains a later unique phrase or overruns the text."""
        stops = np.flatnonzero(is_unique | is_last)
        next_stop = stops[np.searchsorted(stops, np.arange(len(ends)) + ~is_last)]
        return np.minimum(ends, ends[next_stop] + self.context - self.window)
