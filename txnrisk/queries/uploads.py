"""Queries on uploaded CSV files, from validation to alert generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.model import BALANCED, STANDARD
from txnrisk.operators.uploads import infer_schemas, validate_uploads
from txnrisk.plans.alerts import export_alerts, process_uploads, score_uploads
from txnrisk.plans.ingest import ingest_uploads, publish_uploads, quarantine_uploads
from txnrisk.queries.inputs import (
    DECIMAL_PATTERN,
    HEADERS_SQL,
    FEATURE_NAMES_SQL,
    PARSED_LINES_SQL,
    SPLIT_LINES_SQL,
    UPLOADED_PAYMENTS_SQL,
    scored_sql,
)
from txnrisk.sources.alert_store import AlertStore
from txnrisk.sources.tables import read_table, table_path
from txnrisk.sources.topic import FolderTopic
from txnrisk.workspace import new_temp_folder


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid lines of all uploads into one typed table, regardless of each file's column order."""
    return ingest_uploads(
        spark, table_path(data_dir, "upload_lines"), new_temp_folder(spark, "ingest")
    )


CSV_INGEST_SQL = f"SELECT * FROM {UPLOADED_PAYMENTS_SQL}"


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's schema: the name and narrowest type of every column."""
    return infer_schemas(read_table(spark, data_dir, "upload_lines"))


CSV_SCHEMA_INFERENCE_SQL = f"""
WITH named AS (SELECT upload_id, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no
               FROM {HEADERS_SQL}),
cells AS (SELECT upload_id, unnest(fields) AS field, generate_subscripts(fields, 1)::INT AS column_no
          FROM {SPLIT_LINES_SQL} JOIN {HEADERS_SQL} USING (upload_id) WHERE line_no > 1 AND len(fields) = len(names))
SELECT upload_id, column_no, column_name,
       count(*) FILTER (field <> '') AS n_values, count(*) FILTER (field = '') AS n_empty,
       CASE WHEN bool_and(nullif(field, '') SIMILAR TO '[+-]?[0-9]+') THEN 'integer'
            WHEN bool_and(nullif(field, '') SIMILAR TO '{DECIMAL_PATTERN}|[+-]?(?i:nan|inf|infinity)') THEN 'double'
            ELSE 'string' END AS inferred_type
FROM named LEFT JOIN cells USING (upload_id, column_no) GROUP BY upload_id, column_no, column_name"""


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload for scoring and return its status, invalid columns and valid line count."""
    return validate_uploads(
        read_table(spark, data_dir, "uploads"),
        read_table(spark, data_dir, "upload_lines"),
    )


UPLOAD_VALIDATION_SQL = f"""
WITH counts AS (SELECT upload_id, count(*) AS n_lines, count(reason) AS n_bad FROM {PARSED_LINES_SQL} GROUP BY upload_id)
SELECT upload_id, file_name,
       CASE WHEN names IS NULL THEN 'empty' WHEN len(header.bad_columns) > 0 THEN 'bad_header' ELSE 'ok' END AS status,
       coalesce(header.bad_columns, {FEATURE_NAMES_SQL}) AS bad_columns, coalesce('Class' IN names, false) AS has_label,
       coalesce(n_lines, 0) AS data_lines, coalesce(n_lines - n_bad, 0) AS good_lines
FROM uploads LEFT JOIN {HEADERS_SQL} AS header USING (upload_id) LEFT JOIN counts USING (upload_id)"""


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded lines that cannot be scored, with the rejection reason and raw text."""
    return quarantine_uploads(
        spark,
        table_path(data_dir, "upload_lines"),
        new_temp_folder(spark, "quarantine"),
    )


UPLOAD_QUARANTINE_SQL = f"""
SELECT upload_id, line_no, reason,
       if(reason = 'bad_value', {FEATURE_NAMES_SQL}[list_position([number IS NULL FOR number IN numbers], true)], NULL)
           AS bad_feature,
       line_text
FROM {PARSED_LINES_SQL} WHERE reason IS NOT NULL"""


def batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the uploaded lines with the balanced model, then store and return the alerts."""
    paths = table_path(data_dir, "upload_lines"), table_path(data_dir, "saved_models")
    return score_uploads(spark, *paths, new_temp_folder(spark, "alerts"))


BATCH_ALERTS_SQL = f"""
SELECT upload_id, line_no, time_s, amount, 1::DOUBLE AS prediction
FROM {scored_sql(UPLOADED_PAYMENTS_SQL, BALANCED)} WHERE margin > 0"""


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the uploaded payments to a folder-backed topic and return the messages read back from it."""
    output_dir = new_temp_folder(spark, "publish")
    topic = FolderTopic(f"{output_dir}/topic")
    publish_uploads(spark, table_path(data_dir, "upload_lines"), topic, output_dir)
    parsed_payload = F.from_json(
        "payload",
        "upload_id bigint, line_no bigint, Time double, Amount double, Class int",
    )
    messages_df = (
        topic.read(spark)
        .select(F.col("payload").cast("string"))
        .select("payload", F.inline(F.array(parsed_payload)))
    )
    return messages_df.selectExpr(
        "upload_id",
        "line_no",
        "payload",
        "Time time_s",
        "Amount amount",
        "Class is_fraud",
    )


def upload_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an alert store with the prior alerts, run the full upload pipeline and return the store's contents."""
    output_dir = new_temp_folder(spark, "uploads")
    AlertStore(spark, output_dir).deliver(
        read_table(spark, data_dir, "prior_alerts"), "prior", "import"
    )
    return process_uploads(
        spark,
        table_path(data_dir, "upload_lines"),
        table_path(data_dir, "saved_models"),
        output_dir,
    )


UPLOAD_TO_ALERTS_SQL = f"""
WITH payments AS {UPLOADED_PAYMENTS_SQL}
SELECT 'batch' AS channel, time_s, amount, 1::DOUBLE AS prediction
FROM {scored_sql("payments", BALANCED)} WHERE margin > 0
UNION ALL
SELECT 'stream', time_s, amount, 1 FROM {scored_sql("payments", STANDARD)} WHERE margin > 0"""


def alerts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prior alerts as CSV and JSON, and return the rows read back from both exports."""
    return export_alerts(
        read_table(spark, data_dir, "prior_alerts"), new_temp_folder(spark, "export")
    )


FINITE_PRIOR_ALERTS = """(
    SELECT if(isfinite(time_s), time_s, NULL) AS time_s, if(isfinite(amount), amount, NULL) AS amount,
           if(isfinite(prediction), prediction, NULL) AS prediction
    FROM prior_alerts)"""
ALERTS_EXPORT_SQL = (
    f"SELECT unnest(['csv', 'json']) AS export_format, * FROM {FINITE_PRIOR_ALERTS}"
)
