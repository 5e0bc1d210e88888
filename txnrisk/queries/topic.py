"""Batch queries over the messages published to the topic so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.model import STANDARD
from txnrisk.operators import messages, monitoring, scaling
from txnrisk.queries.inputs import (
    FEATURE_COLUMNS_SQL,
    DECODED_MESSAGES_SQL,
    FEATURE_NAMES_SQL,
    PAYMENT_COLUMNS_SQL,
    SCORABLE_SQL,
    TOPIC_PAYMENTS_SQL,
    UPLOADED_PAYMENTS_SQL,
    render_per_feature,
    feature_values_sql,
    load_active_model,
    model_sql,
    read_scorable_history,
    scored_sql,
    read_topic_payments,
    read_uploaded_payments,
)
from txnrisk.schema import FEATURES, ID, LABEL
from txnrisk.sources.tables import read_table
from txnrisk.workspace import ensure_min_partitions


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into typed columns (null if missing or invalid) and flag whether it can be scored."""
    parsed_df = messages.parse_messages(
        ensure_min_partitions(read_table(spark, data_dir, "txn_messages"))
    )
    return parsed_df.select(
        *messages.MESSAGE_KEY,
        *FEATURES,
        LABEL,
        F.col("reason").isNull().alias("is_valid"),
    )


PARSE_MESSAGES_SQL = f"""
SELECT partition_no, msg_offset, {PAYMENT_COLUMNS_SQL}, list_count(numbers[:30]) = 30 AS is_valid FROM {DECODED_MESSAGES_SQL}"""


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the scorable history as JSON payloads for replay to a topic."""
    return messages.encode_messages(
        ensure_min_partitions(read_scorable_history(spark, data_dir)), carry=[ID]
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed JSON keys and value types, with message counts and first- and last-seen timestamps."""
    return messages.profile_message_schema(
        ensure_min_partitions(read_table(spark, data_dir, "txn_messages"))
    )


MESSAGE_SCHEMA_DRIFT_SQL = f"""
WITH members AS (SELECT sent_at, keys, items, unnest(list_distinct(keys)) AS key_name FROM {DECODED_MESSAGES_SQL}),
typed AS (SELECT *, lower(coalesce(json_type(items[list_position(keys, key_name)]), 'null')) AS kind FROM members)
SELECT key_name,
       CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('null', 'boolean', 'array', 'object') THEN kind
            ELSE 'number' END AS json_type,
       count(*) AS n_messages, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       list_contains({FEATURE_NAMES_SQL} || ['Class'], key_name) AS expected
FROM typed GROUP BY 1, 2"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing offsets in each topic partition."""
    return messages.find_offset_gaps(read_table(spark, data_dir, "txn_messages"))


OFFSET_GAPS_SQL = """
SELECT partition_no, previous + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - previous - 1 AS n_missing
FROM (SELECT *, lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS previous FROM txn_messages)
WHERE msg_offset > previous + 1"""


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features of valid messages with the standard model's stored scaler."""
    scaled_df = scaling.apply_scaler(
        read_topic_payments(spark, data_dir),
        load_active_model(spark, data_dir, STANDARD).scaler,
    )
    return scaled_df.select(*messages.MESSAGE_KEY, *FEATURES)


APPLY_SCALER_SQL = f"""
SELECT partition_no, msg_offset,
       {render_per_feature("if(stds[{place}] > 0, ({column} - means[{place}]) / stds[{place}], 0) AS {column}")}
FROM {TOPIC_PAYMENTS_SQL}, {model_sql(STANDARD)}"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each upload, count the payments that never reached the topic and the resulting missed streaming alerts."""
    model = load_active_model(spark, data_dir, STANDARD)
    return monitoring.audit_delivery(
        read_uploaded_payments(spark, data_dir),
        read_topic_payments(spark, data_dir),
        model,
    )


DELIVERY_AUDIT_SQL = f"""
SELECT upload_id, count(*) AS good_lines, count(*) FILTER (delivered IS NULL) AS lost_lines,
       count(*) FILTER (delivered IS NULL AND margin > 0) AS lost_alerts
FROM {scored_sql(UPLOADED_PAYMENTS_SQL, STANDARD)}
LEFT JOIN (SELECT DISTINCT {FEATURE_COLUMNS_SQL}, true AS delivered FROM {TOPIC_PAYMENTS_SQL}) USING ({FEATURE_COLUMNS_SQL})
GROUP BY upload_id"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of messages per feature and day, with the history as baseline."""
    return monitoring.compute_feature_drift(
        ensure_min_partitions(read_scorable_history(spark, data_dir)),
        read_topic_payments(spark, data_dir),
    )


FEATURE_DRIFT_SQL = f"""
WITH history AS (SELECT feature, value FROM {feature_values_sql(SCORABLE_SQL)} WHERE feature <> 'Time'),
sorted AS (SELECT feature, list(value ORDER BY value) AS ascending FROM history GROUP BY feature),
cuts AS (SELECT feature, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sorted),
seen AS (SELECT NULL::DATE AS sent_date, feature, value FROM history
         UNION ALL SELECT sent_at::DATE, feature, value FROM {feature_values_sql(TOPIC_PAYMENTS_SQL)}),
shares AS (
    SELECT sent_date, feature, bin_no, count(*) AS total,
           (count(*) FILTER (len([edge FOR edge IN edges IF edge < value]) = bin_no) + 0.5) / (count(*) + 5) AS share
    FROM seen JOIN cuts USING (feature), range(10) AS bins(bin_no) GROUP BY sent_date, feature, bin_no)
SELECT daily.sent_date, feature, daily.total AS n_messages,
       sum((daily.share - usual.share) * ln(daily.share / usual.share)) AS psi
FROM shares AS daily JOIN shares AS usual USING (feature, bin_no)
WHERE daily.sent_date IS NOT NULL AND usual.sent_date IS NULL GROUP BY ALL"""
