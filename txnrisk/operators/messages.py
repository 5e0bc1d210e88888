"""Operators for payment topic messages. Parsing and encoding support both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import json_text
from txnrisk.functions.columns import evaluate_once, is_finite
from txnrisk.functions.payments import (
    all_features_finite,
    first_invalid_feature,
    payment_columns,
)
from txnrisk.operators.ordering import RANGE, KeyRanges
from txnrisk.schema import (
    FEATURE_NAMES,
    LABEL,
    LABEL_NAME,
    column_of,
    get_feature_names,
)
from txnrisk.workspace import materialize

MESSAGE_KEY = ("partition_no", "msg_offset")


def parse_messages(
    messages: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Parse and validate every payload. Invalid payloads never fail the job.

    Adds the feature columns (null unless the value is a finite, unquoted number), the label, and a `reason`.
    The reason is null for a valid message, "malformed" if the payload is not a single UTF-8 JSON object, and otherwise
    "missing_feature" or "bad_value", with the first offending feature in `bad_feature`.
    """
    numbers = F.col("numbers")
    decoded = json_text.extract_numbers(F.col("text"), [*feature_names, LABEL_NAME])
    null_string = F.lit(None).cast("string")
    valid_result = F.struct(
        numbers.alias("finite"),
        null_string.alias("missing"),
        null_string.alias("spoilt"),
    )
    invalid_result = F.struct(
        F.transform(numbers, lambda value: F.when(is_finite(value), value)).alias(
            "finite"
        ),
        first_invalid_feature(numbers, feature_names, F.isnull).alias("missing"),
        first_invalid_feature(
            numbers, feature_names, lambda value: ~is_finite(value)
        ).alias("spoilt"),
    )
    validation_result = F.when(F.col("is_sound"), valid_result).otherwise(
        invalid_result
    )
    reason = (
        F.when(F.col("finite").isNull(), "malformed")
        .when(F.col("missing").isNotNull(), "missing_feature")
        .when(F.col("spoilt").isNotNull(), "bad_value")
    )
    return (
        messages.withColumn("text", json_text.decode_utf8(F.col("payload")))
        .withColumn("numbers", evaluate_once(decoded))
        .withColumn("is_sound", all_features_finite("numbers", feature_names))
        .select(*messages.columns, F.inline(F.array(validation_result)))
        .select(
            *messages.columns,
            *payment_columns("finite", feature_names),
            reason.alias("reason"),
            F.coalesce("missing", "spoilt").alias("bad_feature"),
        )
    )


def filter_valid_messages(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that are valid payments."""
    return parsed.filter(F.col("reason").isNull()).drop(
        "payload", "reason", "bad_feature"
    )


def filter_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that cannot be scored, with their rejection reason and raw payload."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *MESSAGE_KEY, "reason", "bad_feature", "payload"
    )


def encode_messages(payments: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Serialize each payment to a JSON `payload` with its features, its label if present, and the `carry` columns."""
    features = {name: column_of(name) for name in get_feature_names(payments.columns)}
    fields = {**features, LABEL_NAME: LABEL, **{column: column for column in carry}}
    return payments.select(json_text.encode_object(fields).alias("payload"))


def profile_message_schema(messages: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type: message count, first and last send time, and whether it is expected.

    Messages that differ only in their numeric values are pre-aggregated, so few payloads have to be parsed.
    """
    shapes = messages.groupBy(
        json_text.shape(json_text.decode_utf8(F.col("payload"))).alias("shape")
    ).agg(
        F.count("*").alias("n_messages"),
        F.min("sent_at").alias("first"),
        F.max("sent_at").alias("last"),
    )
    return (
        shapes.select(
            "n_messages",
            "first",
            "last",
            F.inline(json_text.extract_member_types(F.col("shape"))),
        )
        .groupBy("key_name", "json_type")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first").alias("first_sent_at"),
            F.max("last").alias("last_sent_at"),
        )
        .withColumn("expected", F.col("key_name").isin(*FEATURE_NAMES, LABEL_NAME))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the runs of missing offsets between consecutive messages in each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle, and only the boundaries of contiguous runs are sorted.
    Large topic partitions are split into key ranges; gaps between ranges are found from their min and max offsets.
    """
    bitmaps = messages.groupBy(
        "partition_no", F.shiftright("msg_offset", 6).alias("word_no")
    ).agg(F.expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("present"))
    run_boundaries = materialize(
        bitmaps.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(
            "getbit(present & ~(shiftleft(present, 1) & shiftrightunsigned(present, 1)), bit) = 1"
        )
        .selectExpr(
            "partition_no",
            "shiftleft(word_no, 6) + bit AS msg_offset",
            "getbit(shiftleft(present, 1), bit) = 0 AS opens_run",
        )
    )
    ranged = KeyRanges.balanced(
        run_boundaries, MESSAGE_KEY, run_boundaries.count()
    ).assign(run_boundaries)
    within_ranges = ranged.withColumn(
        "previous",
        F.lag("msg_offset").over(
            Window.partitionBy("partition_no", RANGE).orderBy("msg_offset")
        ),
    )
    between_ranges = (
        ranged.groupBy("partition_no", RANGE)
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            F.min_by("opens_run", "msg_offset").alias("opens_run"),
            F.max("msg_offset").alias("last"),
        )
        .withColumn(
            "previous",
            F.lag("last").over(Window.partitionBy("partition_no").orderBy(RANGE)),
        )
    )
    return (
        within_ranges.unionByName(between_ranges.drop("last"))
        .filter("opens_run AND msg_offset > previous + 1")
        .selectExpr(
            "partition_no",
            "previous + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - previous - 1 AS n_missing",
        )
    )
