"""Compute exact global row positions without a single-partition sort.

An unpartitioned window runs as a single task, and one partitioned by class runs as two. This module instead uses a
bounded sample to split the key space into ranges of similar size. Per-range row counts give each range's start offset,
and windows are then partitioned by range. The sample only affects load balancing, never the result.

Sort keys are non-null numeric columns in ascending order; negate a column to sort descending. They must uniquely
identify a row, so end them with an id as a tiebreaker. This also spreads a heavily skewed value over many ranges.

For pre-aggregated input, `weight` names the count column, and each row spans that many positions.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnrisk.functions.columns import (
    evaluate_once,
    literal_array,
    random_fraction,
    sql_array,
)
from txnrisk.schema import DEFAULT_SEED, ID

RANGE = "range_no"
POSITION = "position"

# At most MAX_RANGES * SAMPLES_PER_RANGE keys are collected, and at most MAX_RANGES are embedded in a query plan.
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 16
# Up to this many rows, a single-task sort is faster than range partitioning.
MAX_SINGLE_RANGE_ROWS = 250_000


def choose_range_count(n_rows: int) -> int:
    """Choose the number of ranges, so that their count and size both grow with the square root of the row count."""
    return (
        1
        if n_rows <= MAX_SINGLE_RANGE_ROWS
        else min(MAX_RANGES, math.isqrt(n_rows) // 4 + 2)
    )


def lookup_by_range(values: Sequence, element_type: str = "bigint") -> Column:
    """Index into `values` by each row's range number."""
    return F.get(literal_array(values, element_type), F.col(RANGE))


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous key ranges, numbered from 0. Each of the ascending `bounds` is a range's inclusive lower bound."""

    keys: Sequence[str]
    bounds: Sequence[tuple]

    @classmethod
    def balanced(cls, rows: DataFrame, keys: Sequence[str], n_rows: int) -> KeyRanges:
        """Sample the keys to build ranges that split the `n_rows` rows roughly evenly."""
        if choose_range_count(n_rows) == 1:
            return cls(keys, [])
        fraction = choose_range_count(n_rows) * SAMPLES_PER_RANGE / n_rows
        sample = (
            rows.select(*keys)
            .filter(random_fraction(DEFAULT_SEED, "ranges", *keys) < fraction)
            .toArrow()
        )
        sorted_keys = sorted(
            zip(*(column.to_pylist() for column in sample.columns)),
            key=_nan_last_sort_key,
        )
        return cls(keys, sorted_keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])

    def __len__(self) -> int:
        return len(self.bounds) + 1

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(RANGE).orderBy(*self.keys)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's range number, using a binary search unrolled into one projection per bit."""
        types = dict(rows.dtypes)
        rows = rows.withColumn(RANGE, F.lit(0))
        for bit in reversed(range(len(self.bounds).bit_length())):
            pivots = zip(*self.bounds[2**bit - 1 :: 2 ** (bit + 1)])
            at_or_above_pivot = "true"
            for key, values in reversed(list(zip(self.keys, pivots))):
                pivot = f"get({sql_array(values, types[key])}, {RANGE})"
                at_or_above_pivot = (
                    f"({pivot} < `{key}` OR {pivot} = `{key}` AND {at_or_above_pivot})"
                )
            rows = rows.withColumn(
                RANGE, F.expr(f"shiftleft({RANGE}, 1) | if({at_or_above_pivot}, 1, 0)")
            )
        return rows.withColumn(RANGE, evaluate_once(RANGE))

    def starts(self, ranged: DataFrame, weight: str | None = None) -> list[int]:
        """Return the global start offset of each range, given the output of `assign`."""
        size = F.sum(weight) if weight else F.count("*")
        sizes = dict(ranged.groupBy(RANGE).agg(size).collect()) if self.bounds else {}
        return list(
            accumulate(
                (sizes.get(range_no, 0) for range_no in range(len(self) - 1)), initial=0
            )
        )

    def number(
        self, ranged: DataFrame, starts: Sequence[int], weight: str | None = None
    ) -> DataFrame:
        """Add global positions. The input must contain whole ranges. A weighted row gets the last position it spans."""
        running_window = self.window.rowsBetween(Window.unboundedPreceding, 0)
        running_count = (F.sum(weight) if weight else F.row_number()).over(
            running_window
        )
        return ranged.withColumn(
            POSITION, lookup_by_range(starts) + running_count - 1
        ).drop(RANGE)


def _nan_last_sort_key(key: tuple) -> tuple:
    return tuple((True, 0) if math.isnan(value) else (False, value) for value in key)


def with_position(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Number the `n_rows` rows from 0 in key order, with a single shuffle."""
    ranges = KeyRanges.balanced(rows, keys, n_rows)
    ranged = ranges.assign(rows)
    return ranges.number(ranged, ranges.starts(ranged))


def get_keys_at_positions(
    rows: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    positions: Sequence[int],
    weight: str | None = None,
) -> list[tuple]:
    """Return the keys at a few zero-based positions. Only the ranges containing those positions are shuffled."""
    if not positions:
        return []
    targets = literal_array(positions, "bigint")
    end = F.col(POSITION)
    if weight:
        columns = [*keys, weight]
        is_target = F.exists(
            targets, lambda pos: pos.between(end - F.col(weight) + 1, end)
        )
    else:
        columns = keys
        is_target = F.array_contains(targets, end)
    ranges = KeyRanges.balanced(rows, keys, n_rows)
    ranged = ranges.assign(rows.select(*columns))
    starts = ranges.starts(ranged, weight)
    target_ranges = {bisect_right(starts, position) - 1 for position in positions}
    candidates = ranged.filter(
        lookup_by_range([i in target_ranges for i in range(len(ranges))], "boolean")
    )
    matches = ranges.number(candidates, starts, weight).filter(is_target)
    key_by_position = {row[POSITION]: row[: len(keys)] for row in matches.collect()}
    end_positions = sorted(key_by_position)
    return [
        key_by_position[end_positions[bisect_left(end_positions, position)]]
        for position in positions
    ]


def exact_percentiles(
    rows: DataFrame,
    column: str,
    n_values: int,
    quantiles: Sequence[float],
    weight: str | None = None,
) -> list[float | None]:
    """Compute linearly interpolated percentiles of a column. Spark's `percentile` would gather all values in one task.

    `n_values` is the row count, or the sum of the weights. Weighted rows do not need an id column.
    """
    if not n_values:
        return [None] * len(quantiles)
    ranks = [quantile * (n_values - 1) for quantile in quantiles]
    positions = sorted(
        {round_fn(rank) for rank in ranks for round_fn in (math.floor, math.ceil)}
    )
    keys, n_rows = ([column], rows.count()) if weight else ([column, ID], n_values)
    values = {
        pos: key[0]
        for pos, key in zip(
            positions, get_keys_at_positions(rows, keys, n_rows, positions, weight)
        )
    }
    return [
        values[math.floor(rank)]
        + (rank % 1) * (values[math.ceil(rank)] - values[math.floor(rank)])
        for rank in ranks
    ]
