"""ROC and precision-recall curves, and the area under the ROC curve.

Payments are ranked by margin rather than probability, which saturates and would create spurious ties. They are first
aggregated to one row per distinct margin, however many payments share it. Cumulative sums over the margins are then
computed within the range partitions from `ordering`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import literal_array
from txnrisk.functions.scoring import is_flagged
from txnrisk.operators.ordering import RANGE, KeyRanges, lookup_by_range
from txnrisk.operators.scoring import MARGIN
from txnrisk.schema import LABEL
from txnrisk.workspace import limit_sketch_partitions, materialize


def count_by_margin(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the `frauds` and `legitimate` payments at each distinct margin."""
    label = F.col(LABEL)
    return scored.groupBy(*group_cols, MARGIN).agg(
        F.count_if(label == 1).alias("frauds"),
        F.count_if(label == 0).alias("legitimate"),
    )


def summarise_ranges(ranged_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate margin counts by group and range, including the concordant (`wins`) and tied pairs in each range."""
    frauds = F.col("frauds")
    legitimate = F.col("legitimate")
    flagged = is_flagged(F.col(MARGIN))
    cumulative_window = (
        Window.partitionBy(*group_cols, RANGE)
        .orderBy(MARGIN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_counts.withColumn(
            "beaten", F.sum(legitimate).over(cumulative_window) - legitimate / 2
        )
        .groupBy(*group_cols, RANGE)
        .agg(
            F.sum(frauds).alias("frauds"),
            F.sum(legitimate).alias("legitimate"),
            F.sum(F.when(flagged, frauds).otherwise(0)).alias("true_positives"),
            F.sum(F.when(flagged, legitimate).otherwise(0)).alias("false_positives"),
            F.sum(frauds * F.col("beaten")).alias("wins"),
            F.sum(frauds.cast("double") * legitimate).alias("ties"),
        )
    )


def combine_ranges(summaries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Combine range summaries into each group's class counts, confusion matrix, `auc` and fraction of tied pairs.

    A fraud also outranks every legitimate payment in lower ranges. Each group has at most one row per range.
    """
    sorted_summaries = F.sort_array(
        F.collect_list(F.struct(RANGE, "frauds", "legitimate", "wins"))
    )
    u_statistic = F.aggregate(
        sorted_summaries,
        F.struct(F.lit(0.0).alias("wins"), F.lit(0.0).alias("below")),
        lambda acc, summary: F.struct(
            (acc["wins"] + summary["wins"] + summary["frauds"] * acc["below"]).alias(
                "wins"
            ),
            (acc["below"] + summary["legitimate"]).alias("below"),
        ),
    )["wins"]
    frauds, legitimate, true_positives, false_positives = (
        F.zeroifnull(F.sum(name))
        for name in ("frauds", "legitimate", "true_positives", "false_positives")
    )
    n_pairs = frauds.cast("double") * legitimate
    return summaries.groupBy(*group_cols).agg(
        frauds.alias("n_frauds"),
        legitimate.alias("n_legitimate"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (frauds - true_positives).alias("false_negatives"),
        (legitimate - false_positives).alias("true_negatives"),
        F.try_divide(u_statistic, n_pairs).alias("auc"),
        F.try_divide(F.sum("ties"), n_pairs).alias("tied_share"),
    )


def compute_auc_by_group(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact AUC and the `combine_ranges` counts for any number of groups, even with skewed sizes."""
    counts = materialize(count_by_margin(scored, group_cols))
    ranged = KeyRanges.balanced(counts, [*group_cols, MARGIN], counts.count()).assign(
        counts
    )
    return combine_ranges(summarise_ranges(ranged, group_cols), group_cols)


def _merge_runs(ranged_counts: DataFrame) -> DataFrame:
    """Merge each run of `n_margins` fraud-free margins with equal legitimate counts into one row at its lowest margin.

    Runs never cross a range boundary or the alert threshold. The highest margin in each range keeps its own row.
    """
    desc_window = Window.partitionBy(RANGE).orderBy(F.desc(MARGIN))
    row_number = F.col("place")
    frauds = F.col("frauds")
    legitimate = F.col("legitimate")
    margin = F.col(MARGIN)
    next_frauds, next_legitimate, next_margin = (
        F.lead(col).over(desc_window) for col in (frauds, legitimate, margin)
    )
    same_step = (
        (frauds == 0) & next_frauds.eqNullSafe(0) & (next_legitimate == legitimate)
    )
    run_continues = same_step & (is_flagged(next_margin) == is_flagged(margin))
    return (
        ranged_counts.withColumns(
            {"place": F.row_number().over(desc_window), "goes_on": run_continues}
        )
        .filter("NOT goes_on OR place = 1")
        .withColumn(
            "n_margins", row_number - F.lag(row_number, default=0).over(desc_window)
        )
        .withColumn("legitimate", legitimate * F.col("n_margins"))
        .drop("place", "goes_on")
    )


def _counts_per_margin() -> list[Column]:
    """Return the per-margin fraud and legitimate counts of a row, which may cover several merged margins."""
    return [F.col("frauds"), F.expr("legitimate DIV n_margins")]


class MarginRanking:
    """Range-partitioned margin counts for one model, computed once and used to derive the exact curves and AUC.

    Each result requires a sort. When computing several, set `merge_runs` to sort once and materialize the merged rows,
    which are few when fraud is rare. Results are unchanged, but the ROC curve can no longer include all repeated steps.

    Pass `max_rows`, an upper bound on the number of payments, to skip counting the margins. It only sizes the ranges.
    """

    def __init__(
        self, scored: DataFrame, merge_runs: bool = False, max_rows: int | None = None
    ):
        counts = materialize(count_by_margin(scored))
        self._ranges = KeyRanges.balanced(
            counts, [MARGIN], counts.count() if max_rows is None else max_rows
        )
        ranged = self._ranges.assign(counts)
        self._counts = (
            materialize(_merge_runs(ranged))
            if merge_runs
            else ranged.withColumn("n_margins", F.lit(1))
        )

    def summary(self) -> DataFrame:
        """Return one row of `combine_ranges` metrics. Ties count as 0.5; the AUC is null if either class is absent."""
        return combine_ranges(summarise_ranges(self._counts, ()), ())

    @cached_property
    def _range_totals(self) -> list[tuple]:
        """The fraud counts, legitimate counts and highest-margin steps of all ranges, in range order."""
        top_step = F.array(*(F.max_by(count, MARGIN) for count in _counts_per_margin()))
        totals = self._counts.groupBy(RANGE).agg(
            F.sum("frauds"), F.sum("legitimate"), top_step
        )
        return list(zip(*sorted(totals.collect()) or [(0, 0, 0, None)]))[1:]

    def _points(self) -> DataFrame:
        """Return a curve point per margin (`cutoff`). `repeats` is true if the next lower margin has the same step."""
        step = F.array(*_counts_per_margin())
        frauds, legitimate, top_steps = self._range_totals
        desc_window = Window.partitionBy(RANGE).orderBy(F.desc(MARGIN))

        def count_at_or_above(column: str, range_counts: Sequence[int]) -> Column:
            total = sum(range_counts)
            range_offset = lookup_by_range(
                [total - running_total for running_total in accumulate(range_counts)]
            )
            return range_offset + F.sum(column).over(
                desc_window.rowsBetween(Window.unboundedPreceding, 0)
            )

        next_step = F.coalesce(
            F.lead(step).over(desc_window),
            lookup_by_range([None, *top_steps], "array<bigint>"),
        )
        return self._counts.select(
            "frauds",
            "legitimate",
            F.col(MARGIN).alias("cutoff"),
            count_at_or_above("frauds", frauds).alias("true_positives"),
            count_at_or_above("legitimate", legitimate).alias("false_positives"),
            step.eqNullSafe(next_step).alias("repeats"),
        ).withColumns(
            {
                "tpr": F.try_divide("true_positives", F.lit(sum(frauds))),
                "fpr": F.try_divide("false_positives", F.lit(sum(legitimate))),
            }
        )

    def roc_curve(self, drop_repeated_steps: bool = True) -> DataFrame:
        """Return the exact ROC curve, including the origin. By default, drop points between two equal steps."""
        points = self._points()
        if drop_repeated_steps:
            points = points.filter(
                "NOT repeats OR (true_positives = frauds AND false_positives = legitimate)"
            )
        frauds, legitimate, _ = self._range_totals
        origin = points.sparkSession.range(1, numPartitions=1).selectExpr(
            "0L",
            "0L",
            "double(NULL)",
            f"try_divide(0, {sum(legitimate)})",
            f"try_divide(0, {sum(frauds)})",
        )
        return points.select(
            "false_positives", "true_positives", "cutoff", "fpr", "tpr"
        ).union(origin)

    def precision_recall_curve(self) -> DataFrame:
        """Return precision and recall at each margin with at least one fraud, along with the average precision."""
        points = materialize(
            self._points()
            .filter("frauds > 0")
            .selectExpr(
                "frauds",
                "true_positives",
                "true_positives + false_positives AS n_flagged",
                "cutoff",
                "true_positives / (true_positives + false_positives) AS precision_rate",
                "tpr AS recall_rate",
            )
        )
        average_precision = points.selectExpr(
            "sum(frauds * precision_rate) / sum(frauds)"
        ).scalar()
        return points.drop("frauds").withColumn("average_precision", average_precision)


def approx_roc_curve(scored: DataFrame, n_steps: int = 1000) -> DataFrame:
    """Approximate the ROC curve at evenly spaced false positive rates, accurate to within one step on both axes.

    A single pass builds a quantile sketch of each class's margins. Each cutoff is a quantile of the legitimate margins,
    and its true positive rate is the fraction of evenly spaced fraud quantiles above it.
    """
    n_quantiles = 2 * n_steps
    # The epsilon prevents a product such as 0.7 * 1000 from being rounded up to the next rank.
    cutoff_probs = [max(0.0, 1 - step / n_steps - 1e-15) for step in range(n_steps + 1)]
    fraud_probs = [(step + 0.5) / n_quantiles for step in range(n_quantiles)]

    def approx_quantiles(label: int, probs: Sequence[float]) -> Column:
        margins = F.when(F.col(LABEL) == label, F.col(MARGIN))
        return F.percentile_approx(margins, literal_array(probs, "double"), 4 * n_steps)

    tpr = (
        F.size(F.filter("frauds", lambda quantile: quantile > F.col("cutoff")))
        / n_quantiles
    )
    return (
        limit_sketch_partitions(scored.select(LABEL, MARGIN))
        .agg(
            approx_quantiles(0, cutoff_probs).alias("cutoffs"),
            approx_quantiles(1, fraud_probs).alias("frauds"),
        )
        .filter(F.col("frauds").isNotNull())
        .select("frauds", F.posexplode("cutoffs").alias("point_no", "cutoff"))
        .select(
            "point_no",
            (F.col("point_no") / n_steps).alias("fpr"),
            F.when(F.col("point_no") == n_steps, 1.0).otherwise(tpr).alias("tpr"),
        )
    )
