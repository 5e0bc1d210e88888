"""An inverted index with block-max WAND search (Ding and Suel, 2011), vectorized across queries.

Per-term upper bounds select a pivot, and the cursors skip to its block. Per-block upper bounds then determine
whether that block can be pruned before any of its entries are scored.

Blocks are aligned on entry ids, so a term's postings within a block form a bitmask, and a cursor is the remaining
bits of that mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from txnrisk.llm.texts import expand_counts, sizes_to_offsets, split_by_budget

BLOCK_ENTRIES = 8
CURSORS_AT_ONCE = 1 << 18

_FIRST_ENTRY = np.array(
    [(mask & -mask).bit_length() - 1 for mask in range(1 << BLOCK_ENTRIES)]
)
# Floating-point tolerance, needed because upper bounds and scores are summed in different orders.
_SLACK = 1e-9
# Term maxima are rounded up to fixed-point fractions of the threshold, so a cumulative sum across queries is exact.
_THRESHOLD_PARTS = 1 << 32
_STRETCH_GROWTH = 4


@dataclass(frozen=True)
class BlockMaxIndex:
    """Block-max index. Term t owns blocks offsets[t]:offsets[t + 1], each with a number, mask, impacts and max impact.

    Block `keys` (t * n_blocks + number) are sorted in ascending order, so cursors can skip ahead by binary search.
    """

    offsets: np.ndarray
    keys: np.ndarray
    numbers: np.ndarray
    masks: np.ndarray
    impacts: np.ndarray
    maxima: np.ndarray
    term_maxima: np.ndarray
    n_blocks: int

    @classmethod
    def of(
        cls, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> BlockMaxIndex:
        """Build an index from postings: distinct pairs of zero-based term and entry ids, with positive impacts."""
        n_blocks = int(entries.max()) // BLOCK_ENTRIES + 1
        keys, blocks = np.unique(
            terms * n_blocks + entries // BLOCK_ENTRIES, return_inverse=True
        )
        block_impacts = np.zeros((len(keys), BLOCK_ENTRIES), np.float32)
        block_impacts[blocks, entries % BLOCK_ENTRIES] = impacts
        masks = np.packbits(block_impacts > 0, axis=1, bitorder="little")[:, 0]
        offsets = sizes_to_offsets(np.bincount(keys // n_blocks))
        block_maxima = block_impacts.max(axis=1).astype(float)
        term_maxima = np.zeros(len(offsets) - 1)
        np.maximum.at(term_maxima, keys // n_blocks, block_maxima)
        return cls(
            offsets,
            keys,
            keys % n_blocks,
            masks,
            block_impacts,
            block_maxima,
            term_maxima,
            n_blocks,
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (queries, entries, scores) arrays for all matches that score at least `threshold`.

        The threshold must be positive, and the input (query, term) pairs must be distinct and sorted by query.
        """
        n_cursors = self.offsets[terms + 1] - self.offsets[terms]
        for batch in split_by_budget(
            np.bincount(queries, n_cursors) + self.n_blocks, CURSORS_AT_ONCE
        ):
            pair_slice = slice(*np.searchsorted(queries, [batch.start, batch.stop]))
            for query_ids, entries, scores in self._walk(
                queries[pair_slice] - batch.start, terms[pair_slice], threshold
            ):
                yield batch.start + query_ids, entries, scores

    def _walk(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND across blocks, with one cursor per (query, term) pair.

        Each iteration scans a window of blocks starting at each query's pivot. The window grows geometrically, so
        even a query with a pivot in every block needs few iterations.
        """
        cursors, window_size = self.offsets[terms], 1
        while len(active := np.flatnonzero(cursors < self.offsets[terms + 1])):
            queries, terms = queries[active], terms[active]
            pivots = self._pivot_blocks(queries, terms, cursors[active], threshold)
            window_bounds = np.minimum(
                pivots[queries] + [[0], [window_size]], self.n_blocks
            )
            starts, cursors = np.searchsorted(
                self.keys, terms * self.n_blocks + window_bounds
            )
            pair_ids, block_offsets = expand_counts(cursors - starts)
            blocks = starts[pair_ids] + block_offsets
            query_blocks = (queries * window_size - pivots[queries])[
                pair_ids
            ] + self.numbers[blocks]
            # Shallow check: prune blocks whose summed maxima are below the threshold.
            is_candidate = (
                np.bincount(query_blocks, self.maxima[blocks]) >= threshold - _SLACK
            )
            candidates = np.flatnonzero(is_candidate)
            unpruned = np.flatnonzero(is_candidate[query_blocks])
            search_ids = (np.cumsum(is_candidate) - 1)[query_blocks[unpruned]]
            for hits, entries, scores in self._pivot(
                search_ids, blocks[unpruned], threshold
            ):
                query_ids, window_offsets = np.divmod(candidates[hits], window_size)
                yield query_ids, (
                    pivots[query_ids] + window_offsets
                ) * BLOCK_ENTRIES + entries, scores
            window_size = min(window_size * _STRETCH_GROWTH, self.n_blocks)

    def _pivot_blocks(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        cursors: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return each query's pivot: the first block where its cursors' cumulative term maxima reach the threshold.

        No earlier entry can reach the threshold. A query with no pivot gets `n_blocks`, which terminates its search.
        """
        order = np.argsort(queries * self.n_blocks + self.numbers[cursors])
        bounds = (
            np.minimum(self.term_maxima[terms[order]] / threshold, 1) * _THRESHOLD_PARTS
        ).astype(np.int64) + 1
        prefix_sums = sizes_to_offsets(bounds)
        n_terms = np.bincount(queries)
        meets_threshold = (
            prefix_sums[1:] - prefix_sums[sizes_to_offsets(n_terms)[queries]]
            >= _THRESHOLD_PARTS
        )
        pivots = np.full(len(n_terms), self.n_blocks)
        np.minimum.at(
            pivots,
            queries[meets_threshold],
            self.numbers[cursors[order[meets_threshold]]],
        )
        return pivots

    def _pivot(
        self, search_ids: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND within blocks. Each search is a (query, block) pair, with one cursor per query term in the block.

        The pivot is the first entry where the cursors' cumulative block maxima reach the threshold. No earlier entry
        can reach it, so the cursors skip to the pivot and advance past it once it is scored.
        """
        masks = self.masks[blocks].astype(np.intp)
        while len(search_ids):
            n_searches = int(search_ids.max()) + 1
            positions = search_ids * BLOCK_ENTRIES + _FIRST_ENTRY[masks]
            bounds = np.bincount(
                positions, self.maxima[blocks], n_searches * BLOCK_ENTRIES
            ).reshape(n_searches, -1)
            meets_threshold = bounds.cumsum(axis=1) >= threshold - _SLACK
            pivots = meets_threshold.argmax(axis=1)
            active = np.flatnonzero(meets_threshold[search_ids, -1])
            search_ids = search_ids[active]
            blocks = blocks[active]
            masks = masks[active]
            scores = np.bincount(search_ids, self.impacts[blocks, pivots[search_ids]])
            hits = np.flatnonzero(scores >= threshold)
            yield hits, pivots[hits], scores[hits]
            masks &= -2 << pivots[search_ids]
            active = np.flatnonzero(masks)
            search_ids = search_ids[active]
            blocks = blocks[active]
            masks = masks[active]
