"""Readers for payment CSV files and for inputs that may be either CSV or Parquet."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.errors import MissingInputError
from txnrisk.functions.columns import evaluate_once
from txnrisk.operators.uploads import (
    parse_headers,
    parse_history_lines,
    find_rejected_uploads,
)
from txnrisk.schema import (
    FEATURE_NAMES,
    ID,
    LABEL,
    LABEL_NAME,
    UNPARSED_LINE,
    column_of,
)
from txnrisk.sources.tables import read_table_at
from txnrisk.workspace import list_files, materialize, require_path

# The broadcast offsets take 32 bytes per split. At the default split size, this limit covers 256 TB of input.
MAX_BROADCAST_SPLITS = 2_000_000
# Training aggregates an n_features x n_features matrix for every candidate and fold.
MAX_FEATURES = 1000


def csv_columns(
    feature_names: Sequence[str] = FEATURE_NAMES, *extra_cols: str
) -> list[Column]:
    """Return the payment columns and any `extra_cols`, aliased to their CSV header names.

    Spark resolves names case-insensitively, so colliding names get their index appended, as in Spark's CSV reader.
    """
    names = [*feature_names, LABEL_NAME, *extra_cols]
    columns = [*map(column_of, feature_names), LABEL, *extra_cols]
    name_counts = Counter(name.lower() for name in names)
    return [
        F.col(column).alias(
            name if name_counts[name.lower()] == 1 else f"{name}{index}"
        )
        for index, (name, column) in enumerate(zip(names, columns))
    ]


def _pin_scan_partitions(scan: DataFrame) -> DataFrame:
    """Fix a scan's splits and their assignment to tasks across actions. No data is cached or leaves the JVM.

    Otherwise Spark would re-plan the file partitions for each job, based on the cores available at the time.
    """
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )


def _compute_split_offsets(raw_lines: DataFrame) -> DataFrame:
    """Compute per-split offsets from cumulative line counts. `shift` converts a sequence ID to a global row number."""
    split_window = Window.orderBy("file_name", "byte_no")
    split_sizes = raw_lines.groupBy("file_name", "byte_no").agg(
        F.count("*").alias("n_lines"), F.min("sequence").alias("first_sequence")
    )
    return materialize(
        split_sizes.withColumn(
            "before", F.sum("n_lines").over(split_window) - F.col("n_lines")
        ).select(
            "file_name",
            "byte_no",
            F.count_if(F.col("byte_no") == 0).over(split_window).alias("upload_id"),
            F.max(F.when(F.col("byte_no") == 0, F.col("before")))
            .over(split_window)
            .alias("before_file"),
            (F.col("before") + 1 - F.col("first_sequence")).alias("shift"),
        )
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as an `upload_lines` table, adding each line's `file_name` and global `row_no`.

    Files are numbered from 1 in name order, and large files are read in parallel splits. Only the split offsets and
    the first line of each file are materialized, so querying the headers does not rescan the files.
    """
    raw_lines = _pin_scan_partitions(
        spark.read.text(require_path(spark, "input", path)).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("byte_no"),
            F.monotonically_increasing_id().alias("sequence"),
            F.col("value").alias("line_text"),
        )
    )
    splits = _compute_split_offsets(raw_lines)
    split_key = F.xxhash64("file_name", "byte_no").alias("split")
    offsets = splits.select(split_key, "upload_id", "before_file", "shift")
    row_no = F.col("sequence") + F.col("shift")
    line_no = evaluate_once(row_no - F.col("before_file"))
    lines = (
        raw_lines.select("*", split_key)
        .join(
            F.broadcast(offsets) if splits.count() <= MAX_BROADCAST_SPLITS else offsets,
            "split",
        )
        .select(
            "upload_id",
            line_no.alias("line_no"),
            "line_text",
            "file_name",
            row_no.alias("row_no"),
        )
    )
    return materialize(lines.filter(F.col("line_no") == 1)).union(
        lines.filter(F.col("line_no") > 1)
    )


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return True
    return (
        not list_files(spark, require_path(spark, "input", path))
        .filter(F.col("path").endswith(".parquet"))
        .isEmpty()
    )


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read upload lines from an `upload_lines` table or from raw CSV files."""
    return (
        read_table_at(spark, path, "upload_lines")
        if _is_parquet(spark, path)
        else read_csv_lines(spark, path)
    )


def _infer_feature_names(lines: DataFrame) -> list[str]:
    """Return the non-label columns from all headers: standard features in model order, then the rest sorted by name."""
    names = (
        parse_headers(lines)
        .select(F.explode("names").alias("name"))
        .filter(F.col("name") != LABEL_NAME)
    )
    found_names = {row.name for row in names.distinct().take(MAX_FEATURES + 1)}
    if not 0 < len(found_names) <= MAX_FEATURES:
        raise MissingInputError(
            f"The files must start with a header that names from 1 to {MAX_FEATURES} features."
        )
    return [name for name in FEATURE_NAMES if name in found_names] + sorted(
        found_names.difference(FEATURE_NAMES)
    )


def read_history(
    spark: SparkSession, path: str, feature_names: Sequence[str] | None = FEATURE_NAMES
) -> DataFrame:
    """Read the labelled history from a `card_txns` table or from CSV files with a header.

    If `feature_names` is None, every CSV column except the label is a feature. Each non-blank data line becomes a row,
    with IDs increasing in file order. NaN, infinities and unexpected labels are kept; non-numeric values become null.
    A line with the wrong field count gets null values, and its raw text is kept in the `UNPARSED_LINE` column.
    """
    if _is_parquet(spark, path):
        if unknown_features := sorted(
            set(feature_names or ()).difference(FEATURE_NAMES)
        ):
            raise MissingInputError(
                f"The table at {path} does not have the features {', '.join(unknown_features)}."
            )
        return read_table_at(spark, path, "card_txns")
    lines = read_csv_lines(spark, path)
    feature_names = feature_names or _infer_feature_names(lines)
    if rejected := find_rejected_uploads(lines, feature_names).first():
        raise MissingInputError(
            f"The header of {rejected.file_name} must name once: {', '.join(rejected.bad_columns)}."
        )
    parsed = parse_history_lines(lines.drop("file_name"), feature_names)
    features = map(column_of, feature_names)
    return materialize(
        parsed.selectExpr(
            f"row_no AS {ID}", "upload_id AS file_id", *features, LABEL, UNPARSED_LINE
        )
    )
