"""Loading jobs: raw files and history into clean tables, with everything that does not fit set aside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.history import filter_unusable, filter_usable
from txnrisk.operators.messages import encode_messages
from txnrisk.operators.uploads import (
    filter_valid_lines,
    parse_lines,
    find_rejected_uploads,
    rejected_lines,
)
from txnrisk.schema import FEATURE_NAMES, LABEL, column_of
from txnrisk.sources.csv_files import read_history, read_upload_lines
from txnrisk.sources.outputs import OutputFolder
from txnrisk.sources.topic import Topic
from txnrisk.workspace import materialize, releasing_tables, run_concurrently

LINE_KEY = ("upload_id", "line_no")
REJECTED_LINES = "rejected_lines"
REJECTED_UPLOADS = "refused_uploads"


def quarantine_rejects(
    lines: DataFrame,
    parsed: DataFrame,
    folder: str,
    feature_names: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Write the rejected lines, with their reasons, and the refused files, with the columns at fault, to a folder.

    Returns the good ones among the parsed lines, which can be used any number of times without parsing them again.
    """
    outputs = OutputFolder(folder)
    kept, _ = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            parsed.withColumn(
                "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
            )
        ),
        lambda: outputs.write_table(
            REJECTED_UPLOADS, find_rejected_uploads(lines, feature_names)
        ),
    )
    outputs.write_table(REJECTED_LINES, rejected_lines(kept))
    return filter_valid_lines(kept)


@releasing_tables()
def ingest_uploads(
    spark: SparkSession,
    uploads_path: str,
    folder: str,
    feature_names: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Load the good lines of CSV files into one typed `payments` table, replacing an earlier load, and return it."""
    lines = read_upload_lines(spark, uploads_path)
    payments = quarantine_rejects(
        lines, parse_lines(lines, feature_names), folder, feature_names
    )
    typed = payments.select(*LINE_KEY, *map(column_of, feature_names), LABEL)
    return OutputFolder(folder).write_table("payments", typed)


def quarantine_uploads(
    spark: SparkSession, uploads_path: str, folder: str
) -> DataFrame:
    """Write and return just the uploaded lines that cannot be scored."""
    rejected = rejected_lines(parse_lines(read_upload_lines(spark, uploads_path)))
    return OutputFolder(folder).write_table(REJECTED_LINES, rejected)


@releasing_tables()
def publish_uploads(
    spark: SparkSession,
    uploads_path: str,
    topic: Topic,
    folder: str,
    feature_names: Sequence[str] = FEATURE_NAMES,
) -> None:
    """Publish each good line as a JSON message that also says which upload and line it came from."""
    lines = read_upload_lines(spark, uploads_path)
    payments = quarantine_rejects(
        lines, parse_lines(lines, feature_names), folder, feature_names
    )
    topic.publish(encode_messages(payments, carry=LINE_KEY))


@releasing_tables()
def quarantine_history(
    spark: SparkSession, history_path: str, folder: str
) -> DataFrame:
    """Divide the history between a `usable` and a `quarantine` table, and return the latter."""
    history = read_history(spark, history_path, None)
    outputs = OutputFolder(folder)
    quarantine, _ = run_concurrently(
        spark,
        lambda: outputs.write_table("quarantine", filter_unusable(history)),
        lambda: outputs.write_table("usable", filter_usable(history)),
    )
    return quarantine
