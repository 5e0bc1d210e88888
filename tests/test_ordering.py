import numpy as np
import pytest

from txnrisk.operators import ordering
from txnrisk.workspace import small_table

KEYS = ["value", "txn_id"]


@pytest.fixture(scope="module")
def keys() -> list[tuple[float, int]]:
    """Return sort keys where half the values are tied and the IDs are too large to distinguish as doubles."""
    values = np.random.default_rng(0).normal(size=6000)
    values[::2], values[1:40:4], values[3:40:4] = 0.25, 0.0, -0.0
    return [(value, 2**62 - index) for index, value in enumerate(values.tolist())]


@pytest.fixture(scope="module")
def rows(spark, keys):
    return small_table(spark, keys, "value double, txn_id bigint").repartition(5)


def test_positions_match_sort_key_order(rows, keys):
    numbered = ordering.with_position(rows, KEYS, len(keys)).collect()
    assert sorted(map(tuple, numbered)) == [
        (*key, position) for position, key in enumerate(sorted(keys))
    ]


def test_returns_keys_at_requested_positions(rows, keys):
    positions = [5999, 0, 0, *range(1, 6000, 97)]
    assert ordering.get_keys_at_positions(rows, KEYS, len(keys), positions) == [
        sorted(keys)[position] for position in positions
    ]


def test_percentiles_match_numpy(rows, keys):
    quantiles = [0, 0.05, 0.25, 0.5, 0.95, 1]
    expected = np.quantile([value for value, _ in keys], quantiles)
    assert ordering.exact_percentiles(
        rows, "value", len(keys), quantiles
    ) == pytest.approx(expected, rel=1e-12)


def test_count_weighted_percentiles_match_raw_row_percentiles(rows, keys):
    quantiles = np.linspace(0, 1, 41).tolist()
    counts_df = rows.groupBy("value", rows.txn_id % 2).count()
    expected = ordering.exact_percentiles(rows, "value", len(keys), quantiles)
    assert (
        ordering.exact_percentiles(
            counts_df, "value", len(keys), quantiles, weight="count"
        )
        == expected
    )


def test_range_count_is_capped():
    assert ordering.choose_range_count(10**15) == ordering.MAX_RANGES
