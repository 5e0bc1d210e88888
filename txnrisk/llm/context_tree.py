"""Prediction by partial matching (Cleary and Witten, 1984) with static counts, escape method C and exclusions.

An n-gram packs a byte and its preceding context into one integer, with the last byte in the lowest position. Masking
an n-gram truncates its context, and shifting it right by one byte extracts the context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txnrisk.llm.texts import lookup_sorted

ALPHABET_SIZE = 256


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << 8 * (order + 1)) - 1)


@dataclass(frozen=True)
class _Level:
    """Tree nodes at one depth. `in_parent` is the parent context's total count of the bytes seen at each node."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_symbols: np.ndarray
    in_parent: np.ndarray

    @classmethod
    def count(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int, parent: _Level | None
    ) -> _Level:
        ngrams, inverse = np.unique(
            _truncate_ngrams(ngrams, order), return_inverse=True
        )
        counts = np.bincount(inverse, counts)
        contexts, nodes, n_symbols = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        parent_counts = (
            parent.counts[
                np.searchsorted(parent.grams, _truncate_ngrams(ngrams, order - 1))
            ]
            if parent
            else counts
        )
        return cls(
            ngrams,
            counts,
            contexts,
            np.bincount(nodes, counts),
            n_symbols,
            np.bincount(nodes, parent_counts),
        )


@dataclass(frozen=True)
class ContextTree:
    """A language's context tree, or its root and a subset of branches. Each branch's contexts share their last byte."""

    levels: list[_Level]

    @classmethod
    def grow(
        cls, byte_counts: np.ndarray, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build a tree from the counts of all 256 byte values and of the branches' highest-order n-grams."""
        seen_bytes = np.flatnonzero(byte_counts)
        levels = [_Level.count(seen_bytes, byte_counts[seen_bytes], 0, None)]
        for depth in range(1, order + 1):
            levels.append(_Level.count(ngrams, counts, depth, levels[-1]))
        return cls(levels)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram.

        Coding starts at the longest known context and escapes to shorter ones until the byte is found. The escape
        count is the number of distinct bytes in the context, and those bytes are excluded from shorter contexts.
        """
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for order, level in reversed(list(enumerate(self.levels))):
            truncated = _truncate_ngrams(ngrams[pending], order)
            context_hits, nodes = lookup_sorted(level.contexts, truncated >> 8)
            ngram_hits, entries = lookup_sorted(level.grams, truncated[context_hits])
            weights = level.n_symbols[nodes].astype(float)
            weights[ngram_hits] = level.counts[entries]
            rows = pending[context_hits]
            bits[rows] -= np.log2(
                weights
                / (level.totals[nodes] - excluded[rows] + level.n_symbols[nodes])
            )
            excluded[rows] = level.in_parent[nodes]
            pending = np.delete(pending, context_hits[ngram_hits])
        if len(pending):
            bits[pending] += np.log2(ALPHABET_SIZE - len(self.levels[0].grams))
        return bits
