"""Queries for the model report and its chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.model import BALANCED
from txnrisk.operators.distributions import (
    AmountDistribution,
    feature_quantiles,
    number_by_amount,
)
from txnrisk.plans import report
from txnrisk.queries.inputs import (
    ACCURACY,
    AUC_SQL,
    CONFUSION_COUNTS_SQL,
    USABLE_SQL,
    load_active_model,
    model_sql,
    ranked_sql,
    scored_sql,
    read_usable_history,
)
from txnrisk.schema import ID, LABEL
from txnrisk.sources.models import saved_row
from txnrisk.sources.tables import read_table, table_path
from txnrisk.workspace import new_temp_folder, ensure_min_partitions


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced model's features ranked by absolute coefficient, and write the ranking as CSV."""
    model_row = saved_row(
        spark,
        table_path(data_dir, "saved_models"),
        load_active_model(spark, data_dir, BALANCED),
    )
    return report.write_importances(model_row, new_temp_folder(spark, "importance"))


FEATURE_IMPORTANCE_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY importance DESC, feature))::INT AS importance_rank,
       importance_rank <= 10 AS top_ten
FROM (SELECT unnest(feature_names) AS feature, abs(unnest(coefficients)) AS importance FROM {model_sql(BALANCED)})"""


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report for the balanced model and return its one-row summary."""
    paths = table_path(data_dir, "card_txns"), table_path(data_dir, "saved_models")
    return report.model_report(spark, *paths, new_temp_folder(spark, "report"))


MODEL_REPORT_SQL = f"""
SELECT count(*) AS n_rows, {CONFUSION_COUNTS_SQL}, {ACCURACY} AS accuracy, {AUC_SQL} AS auc,
       printf('ROC-AUC Score: %.4f', round(auc, 4)) AS auc_text,
       (SELECT list(feature ORDER BY importance_rank) FROM ({FEATURE_IMPORTANCE_SQL}) WHERE top_ten) AS top_features
FROM {ranked_sql(scored_sql(USABLE_SQL, BALANCED))}"""

_BINS = f"""(
    SELECT min(amount) AS least_amount, max(amount) - min(amount) AS span,
           2 * (quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25)) / count(*) ** (1 / 3) AS by_quartiles,
           if(span > 0, ceil(span / least(span / (log2(count(*)) + 1), nullif(by_quartiles, 0))), 1) AS n_bins
    FROM {USABLE_SQL})"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per class and amount bin, using the same bin edges for both classes."""
    return AmountDistribution(read_usable_history(spark, data_dir)).histogram()


AMOUNT_HISTOGRAM_SQL = f"""
WITH binned AS (
    SELECT *, if(span > 0, least(n_bins - 1, floor(n_bins * (amount - least_amount) / span)), 0)::BIGINT AS bin_no
    FROM {USABLE_SQL}, {_BINS})
SELECT is_fraud, bin_no, least_amount + bin_no * span / n_bins AS bin_low,
       least_amount + (bin_no + 1) * span / n_bins AS bin_high, count(*) AS n_rows
FROM binned GROUP BY ALL"""


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density estimate (KDE) of amounts per class at 200 grid points."""
    return AmountDistribution(read_usable_history(spark, data_dir)).density()


AMOUNT_DENSITY_SQL = f"""
WITH classes AS (SELECT is_fraud, count(*) AS size, stddev_samp(amount) * count(*) ** -0.2 AS bandwidth
                 FROM {USABLE_SQL} GROUP BY is_fraud HAVING min(amount) < max(amount)),
grid AS (SELECT step::INT AS point_no, least_amount + step * span / 199 AS point, span / n_bins AS bin_width
         FROM range(200) AS steps(step), {_BINS}),
heights AS (
    SELECT is_fraud, point_no, point, bandwidth, size * bin_width AS to_counts,
           avg(exp(-0.5 * ((point - amount) / bandwidth) ** 2) / (bandwidth * sqrt(2 * pi()))) AS height
    FROM {USABLE_SQL} JOIN classes USING (is_fraud), grid GROUP BY ALL)
SELECT is_fraud, point_no, point AS amount, bandwidth, if(height < 1e-100, 0, height) AS density,
       density * to_counts AS scaled_density
FROM heights"""


def amount_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a binned KDE of amounts per class, accurate enough to plot, at a cost independent of cardinality."""
    return AmountDistribution(read_usable_history(spark, data_dir)).binned_density()


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles per feature and class."""
    return feature_quantiles(
        ensure_min_partitions(read_usable_history(spark, data_dir))
    )


def sort_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each history row a row number, ordered by amount descending."""
    return number_by_amount(
        read_table(spark, data_dir, "card_txns").select(ID, "amount", LABEL)
    )


SORT_BY_AMOUNT_SQL = """
SELECT *, row_number() OVER (ORDER BY amount DESC NULLS LAST, txn_id) AS sort_position
FROM (SELECT txn_id, if(isfinite(amount), amount, NULL) AS amount, is_fraud FROM card_txns)"""
