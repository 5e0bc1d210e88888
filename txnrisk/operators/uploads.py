"""Parsing and validation of uploaded CSV files, stored as a table of numbered lines with one header per file."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import csv_text
from txnrisk.functions.columns import evaluate_once, is_finite, literal_array
from txnrisk.functions.payments import (
    all_features_finite,
    first_invalid_feature,
    payment_columns,
)
from txnrisk.operators.joins import salted_lookup_join
from txnrisk.schema import FEATURE_NAMES, LABEL, LABEL_NAME, UNPARSED_LINE
from txnrisk.workspace import ensure_min_partitions

# The broadcast metadata takes about 200 bytes per header.
MAX_BROADCAST_HEADERS = 200_000
# Above the broadcast limit, a salted join distributes large files across tasks in chunks of this many lines.
LINES_PER_SALT = 4096
MAX_TASKS_PER_FILE = 65_536


def _bad_columns(header_names: Column, feature_names: Sequence[str]) -> Column:
    def is_missing_or_duplicated(feature: Column) -> Column:
        return F.size(header_names) - F.size(F.array_remove(header_names, feature)) != 1

    required_names = literal_array(feature_names, "string")
    has_duplicates = F.size(F.array_distinct(header_names)) < F.size(header_names)
    return F.when(
        has_duplicates, F.filter(required_names, is_missing_or_duplicated)
    ).otherwise(F.array_except(required_names, header_names))


def _upload_key_columns(lines: DataFrame) -> list[str]:
    """Return the columns that identify an upload, including `file_name` for lines read from files."""
    return [column for column in ("upload_id", "file_name") if column in lines.columns]


def parse_headers(
    lines: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Parse each non-blank header into its column `names` and `bad_columns` (missing or duplicated features)."""
    return (
        lines.filter((F.col("line_no") == 1) & ~csv_text.is_blank(F.col("line_text")))
        .select(
            "upload_id",
            evaluate_once(csv_text.header_names(F.col("line_text"))).alias("names"),
        )
        .withColumn("bad_columns", _bad_columns(F.col("names"), feature_names))
    )


def find_rejected_uploads(
    lines: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Return the uploads that cannot be scored, with the features missing or duplicated in their headers."""
    bad_columns = F.coalesce("bad_columns", literal_array(feature_names, "string"))
    # Uploads read from files always have a first line; uploads read from a table may not.
    upload_lines = (
        lines.filter(F.col("line_no") == 1) if "file_name" in lines.columns else lines
    )
    uploads = (
        upload_lines.select(_upload_key_columns(lines))
        .distinct()
        .join(parse_headers(lines, feature_names), "upload_id", "left")
    )
    return (
        uploads.withColumn("bad_columns", bad_columns)
        .filter(F.size("bad_columns") > 0)
        .drop("names")
    )


def line_salt() -> Column:
    """Return the join salt that distributes an upload's lines across partitions."""
    return F.expr(f"line_no div {LINES_PER_SALT} % {MAX_TASKS_PER_FILE}")


def filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") > 1) & ~csv_text.is_blank(F.col("line_text")))


def _join_headers(lines: DataFrame, header_metadata: DataFrame, how: str) -> DataFrame:
    """Join data lines to fixed-size header metadata, broadcasting it to avoid a shuffle when it is small enough."""
    if lines.filter(F.col("line_no") == 1).count() <= MAX_BROADCAST_HEADERS:
        return ensure_min_partitions(filter_data_lines(lines)).join(
            F.broadcast(header_metadata), "upload_id", how
        )
    return salted_lookup_join(
        filter_data_lines(lines), header_metadata, ["upload_id"], line_salt(), how
    )


def _parse_in_feature_order(
    lines: DataFrame,
    feature_names: Sequence[str],
    parse_fields: Callable[[Column], Column],
) -> DataFrame:
    """Return data lines with a `have_header` flag and `numbers`, null unless the field count matches the header."""
    header_names = F.col("names")
    expected_names = literal_array([*feature_names, LABEL_NAME], "string")
    field_indices = F.transform(
        expected_names,
        lambda name: F.array_position(header_names, name).cast("int") - 1,
    )
    header_metadata = (
        parse_headers(lines, feature_names)
        .filter(F.size("bad_columns") == 0)
        .select(
            "upload_id",
            F.size(header_names).alias("width"),
            field_indices.alias("places"),
            (header_names == F.slice(expected_names, 1, F.size(header_names))).alias(
                "in_order"
            ),
        )
    )
    fields = F.col("fields")
    numbers = (
        F.when(F.size(fields) != F.col("width"), None)
        .when(F.col("in_order"), fields)
        .otherwise(F.transform("places", lambda index: F.get(fields, index)))
    )
    return (
        _join_headers(lines, header_metadata, "left")
        .withColumn("fields", evaluate_once(parse_fields(F.col("line_text"))))
        .select(
            *lines.columns,
            F.isnotnull("places").alias("have_header"),
            evaluate_once(numbers).alias("numbers"),
        )
    )


def parse_lines(
    lines: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Parse and validate every non-blank data line.

    Adds the feature columns, the label, and a `reason` that is null for valid lines and otherwise "bad_header",
    "field_count" or "bad_value". For "bad_value", `bad_feature` names the first invalid feature.
    """
    numbers = F.col("numbers")
    reason = (
        F.when(~F.col("have_header"), "bad_header")
        .when(numbers.isNull(), "field_count")
        .when(F.col("bad_feature").isNotNull(), "bad_value")
    )
    bad_feature = first_invalid_feature(
        numbers, feature_names, lambda value: value.isNull() | ~is_finite(value)
    )
    return (
        _parse_in_feature_order(lines, feature_names, csv_text.field_numbers)
        .withColumn("is_sound", all_features_finite("numbers", feature_names))
        .withColumn(
            "bad_feature", evaluate_once(F.when(~F.col("is_sound"), bad_feature))
        )
        .select("*", *payment_columns("numbers", feature_names), reason.alias("reason"))
        .drop("have_header", "numbers", "is_sound")
    )


def parse_history_lines(
    lines: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Parse data lines without validating values: accept any double as a feature and any integer as a label."""
    label = F.get("numbers", len(feature_names))
    return _parse_in_feature_order(lines, feature_names, csv_text.field_doubles).select(
        *lines.columns,
        *payment_columns("numbers", feature_names)[:-1],
        F.when(label == F.rint(label), label.try_cast("int")).alias(LABEL),
        F.when(F.isnull("numbers"), F.col("line_text")).alias(UNPARSED_LINE),
    )


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid payments."""
    return parsed_lines.filter(F.col("reason").isNull()).drop(
        "line_text", "reason", "bad_feature"
    )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed lines that cannot be scored, with their rejection reason and raw text."""
    rejected_lines = parsed_lines.filter(F.col("reason").isNotNull())
    return rejected_lines.select(
        *_upload_key_columns(parsed_lines),
        "line_no",
        "reason",
        "bad_feature",
        "line_text",
    )


def validate_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each upload's validation status, missing or duplicated columns, and total and valid data line counts."""
    line_counts = (
        parse_lines(lines)
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(F.col("reason").isNull()).alias("good_lines"),
        )
    )
    headers = parse_headers(lines).withColumn(
        "labelled", F.array_contains("names", LABEL_NAME)
    )
    status = F.when(F.col("bad_columns").isNull(), "empty").when(
        F.size("bad_columns") > 0, "bad_header"
    )
    return (
        uploads.join(headers, "upload_id", "left")
        .join(line_counts, "upload_id", "left")
        .select(
            "upload_id",
            "file_name",
            status.otherwise("ok").alias("status"),
            F.coalesce("bad_columns", literal_array(FEATURE_NAMES, "string")).alias(
                "bad_columns"
            ),
            F.col("labelled").eqNullSafe(True).alias("has_label"),
            F.zeroifnull("data_lines").alias("data_lines"),
            F.zeroifnull("good_lines").alias("good_lines"),
        )
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each upload's column names and types, using all lines whose field count matches the header."""
    headers = parse_headers(lines)
    type_index = F.col("kind")
    column_stats = (
        _join_headers(
            lines, headers.select("upload_id", F.size("names").alias("width")), "inner"
        )
        .withColumn("fields", evaluate_once(csv_text.split_fields(F.col("line_text"))))
        .filter(F.size("fields") == F.col("width"))
        .select("upload_id", F.posexplode("fields").alias("place", "field"))
        .withColumn("kind", csv_text.field_type(F.trim("field")))
        .groupBy("upload_id", "place")
        .agg(
            F.count(type_index).alias("n_values"),
            F.count_if(type_index.isNull()).alias("n_empty"),
            F.max(type_index).alias("kind"),
        )
    )
    return (
        headers.select("upload_id", F.posexplode("names").alias("place", "column_name"))
        .join(column_stats, ["upload_id", "place"], "left")
        .select(
            "upload_id",
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            F.zeroifnull("n_values").alias("n_values"),
            F.zeroifnull("n_empty").alias("n_empty"),
            F.coalesce(
                F.get(literal_array(csv_text.FIELD_TYPES, "string"), type_index),
                F.lit("string"),
            ).alias("inferred_type"),
        )
    )
