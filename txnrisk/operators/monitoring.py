"""Monitor the live topic for feature drift from the training history, and reconcile it against uploads."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import signed_log
from txnrisk.functions.scoring import is_flagged, margin
from txnrisk.model import Model
from txnrisk.operators.joins import salted_lookup_join
from txnrisk.operators.ordering import get_keys_at_positions
from txnrisk.operators.scaling import FEATURE_NO, unpivot_features, lookup_by_feature
from txnrisk.schema import FEATURE_NAMES, FEATURES, ID
from txnrisk.workspace import cached, materialize

# Time always advances, so it is excluded from drift monitoring.
DRIFT_FEATURES = tuple(name for name in FEATURE_NAMES if name != "Time")
DRIFT_BINS = 10
# Histogram cells have equal width on the `signed_log` scale.
_CELLS_PER_UNIT = 256
_CELLS_PER_FEATURE = 2 * 710 * _CELLS_PER_UNIT

# A payment duplicated across many uploads is a hot join key; salting spreads it over up to this many tasks.
AUDIT_SALTS = 4096


def sent_date() -> Column:
    return F.col("sent_at").cast("date").alias("sent_date")


def _compute_bin_edges(
    history: DataFrame, feature_names: Sequence[str]
) -> list[list[float]]:
    """Compute exact equal-frequency bin edges for each feature in the history.

    A histogram with fixed cells identifies the cells that contain an edge. Only the values in those cells, typically
    about 1% of the data, then need sorting.
    """
    cell_no = F.col(FEATURE_NO) * _CELLS_PER_FEATURE + F.floor(
        signed_log(F.col("value")) * _CELLS_PER_UNIT
    )
    values = unpivot_features(history, feature_names, ID).select(
        cell_no.alias("cell"), "value", ID
    )
    histogram = values.groupBy("cell").count().toArrow().sort_by("cell")
    cells = histogram["cell"].to_numpy()
    counts = histogram["count"].to_numpy()
    n_rows = int(counts.sum()) // len(feature_names)
    if not n_rows:
        return [[] for _ in feature_names]

    edge_ranks = [-(-edge * n_rows // DRIFT_BINS) - 1 for edge in range(1, DRIFT_BINS)]
    positions = np.add.outer(np.arange(len(feature_names)) * n_rows, edge_ranks).ravel()
    edge_cell_indices = np.searchsorted(counts.cumsum(), positions, side="right")
    has_edge = np.isin(np.arange(len(cells)), edge_cell_indices)
    positions -= np.where(has_edge, 0, counts).cumsum()[edge_cell_indices]
    with cached(
        values.filter(f"cell IN ({', '.join(map(str, cells[has_edge]))})")
    ) as candidates:
        keys = get_keys_at_positions(
            candidates,
            ["cell", "value", ID],
            int(counts[has_edge].sum()),
            positions.tolist(),
        )
    return np.reshape(
        [value for _, value, _ in keys], (len(feature_names), len(edge_ranks))
    ).tolist()


def _compute_bin_shares(
    values: DataFrame, edges: list[list[float]], by: Sequence[str]
) -> DataFrame:
    """Compute each group's `total` and bin `shares`, with a pseudocount of 0.5 per bin to avoid zero shares."""
    bin_no = F.expr(
        " + ".join(
            f"if(get(edges, {edge}) < value, 1, 0)" for edge in range(DRIFT_BINS - 1)
        )
    )
    counts = (
        values.withColumn("edges", lookup_by_feature(edges, "array<double>"))
        .groupBy(*by, bin_no.alias("bin"))
        .count()
    )
    shares = (
        f"(sum(if(bin = {i}, count, 0)) + 0.5D) / (sum(count) + {DRIFT_BINS / 2}D)"
        for i in range(DRIFT_BINS)
    )
    return counts.groupBy(*by).agg(
        F.sum("count").alias("total"), F.expr(f"array({', '.join(shares)}) AS shares")
    )


def compute_feature_drift(
    history: DataFrame,
    messages: DataFrame,
    feature_names: Sequence[str] = DRIFT_FEATURES,
) -> DataFrame:
    """Compute each feature's daily population stability index (PSI) for valid messages, using the history's deciles."""
    edges = _compute_bin_edges(history, feature_names)
    baseline = _compute_bin_shares(
        unpivot_features(history, feature_names), edges, [FEATURE_NO]
    ).select(FEATURE_NO, F.col("shares").alias("usual"))
    daily = _compute_bin_shares(
        unpivot_features(messages, feature_names, sent_date()),
        edges,
        ["sent_date", FEATURE_NO],
    )
    expected_shares = F.coalesce(
        "usual", F.array_repeat(F.lit(1 / DRIFT_BINS), DRIFT_BINS)
    )
    terms = F.zip_with(
        "shares",
        expected_shares,
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    # The baseline has one row per feature, so it is safe to broadcast.
    return daily.join(F.broadcast(baseline), FEATURE_NO, "left").select(
        "sent_date",
        lookup_by_feature(feature_names, "string").alias("feature"),
        F.col("total").alias("n_messages"),
        F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term).alias("psi"),
    )


def audit_delivery(lines: DataFrame, messages: DataFrame, model: Model) -> DataFrame:
    """Count each upload's valid lines with no matching valid message, and how many of those the model would flag.

    Payments are joined on a 128-bit hash of their features, which shuffles 16 bytes instead of 240.
    """
    digest = {
        "forwards": F.xxhash64(*FEATURES),
        "backwards": F.xxhash64(F.lit("backwards"), *reversed(FEATURES)),
    }
    uploaded = materialize(
        lines.withColumns({**digest, "flagged": is_flagged(margin(model))}).select(
            "upload_id", *digest, "flagged"
        )
    )
    delivered = (
        messages.withColumns(digest)
        .select(*digest)
        .distinct()
        .withColumn("delivered", F.lit(True))
    )
    salt = F.pmod(F.xxhash64("upload_id"), F.lit(AUDIT_SALTS))
    line_counts = uploaded.groupBy(uploaded.columns).count()
    is_lost = F.col("delivered").isNull()
    return (
        salted_lookup_join(line_counts, delivered, list(digest), salt, "left")
        .groupBy("upload_id")
        .agg(
            F.sum("count").alias("good_lines"),
            F.sum(F.when(is_lost, F.col("count")).otherwise(0)).alias("lost_lines"),
            F.sum(
                F.when(is_lost & F.col("flagged"), F.col("count")).otherwise(0)
            ).alias("lost_alerts"),
        )
    )
