"""Utilities for processing text as NumPy arrays of UTF-8 bytes inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by their total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with j < counts[i], in order, as two arrays."""
    offsets = sizes_to_offsets(counts)
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(offsets[-1]) - offsets[group_ids]


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by at least one range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `budget`. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lookup_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys by binary search and return the indices of the matches in `keys` and in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matches = in_bounds[sorted_keys[positions[in_bounds]] == keys[in_bounds]]
    return matches, positions[matches]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of `ngram_size` consecutive word hashes."""
    n_ngrams = max(0, len(word_hashes) - ngram_size + 1)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes = (
            ngram_hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_ngrams]
        )
    return ngram_hashes


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    span_ids, chunk_indices = expand_counts(chunk_counts)
    positions = starts[span_ids] + 8 * chunk_indices
    chunks = (
        read_uint64_windows(data)[positions]
        & _LOW_BYTE_MASKS[np.minimum(ends[span_ids] - positions, 8)]
    )
    hashes = mix64(
        mix64(chunks) + (chunk_indices + 1).view(np.uint64) * _HASH_MULTIPLIER
    )
    return (
        np.add.reduceat(hashes, sizes_to_offsets(chunk_counts)[:-1])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize case and replace non-ASCII characters other than letters, marks and numbers with spaces."""
    lowercased = pc.replace_substring(pc.utf8_lower(sanitize_utf8(texts)), "ß", "ss")
    return pc.replace_substring_regex(lowercased, r"[^\x00-\x7f\pL\pM\pN]", " ")


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8, which Spark does not reject, with U+FFFD, and nulls with empty strings."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(
            [
                (raw or b"").decode(errors="replace")
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
    return texts.fill_null("")


def iter_block_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, keeping memory use proportional to `max_bytes` or to a single oversized text."""
    return split_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


@dataclass(frozen=True)
class TextBlock:
    """Separator-prefixed texts packed into one byte array. Text i is data[starts[i]:ends[i]]; nulls are empty."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separator: bytes = b"\n") -> TextBlock:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        lengths = np.fromiter(map(len, raw_texts), np.int64, len(raw_texts))
        ends = np.cumsum(lengths + len(separator))
        return cls(
            np.frombuffer(separator.join([b"", *raw_texts]), np.uint8),
            ends - lengths,
            ends,
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall within each text. `positions` must be sorted in ascending order."""
        return np.searchsorted(positions, self.ends) - np.searchsorted(
            positions, self.starts
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every word (a run of letters and digits), in order, and the word count of each text."""
        starts, ends = find_runs(IS_WORD_BYTE.take(self.data))
        return hash_spans(self.data, starts, ends), self.counts(starts)
