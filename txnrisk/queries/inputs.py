"""Shared query inputs, each available as a DataFrame and as an equivalent DuckDB table expression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.model import Model
from txnrisk.operators.forest import Forest
from txnrisk.operators.history import filter_scorable, filter_usable
from txnrisk.operators.messages import parse_messages, filter_valid_messages
from txnrisk.operators.scoring import with_margin
from txnrisk.operators.uploads import filter_valid_lines, parse_lines
from txnrisk.schema import FEATURE_NAMES, FEATURES
from txnrisk.sources.forests import load_forest
from txnrisk.sources.models import load_model
from txnrisk.sources.tables import read_table, table_path
from txnrisk.workspace import ensure_min_partitions

FEATURE_COLUMNS_SQL = ", ".join(FEATURES)
FEATURE_NAMES_SQL = str(list(FEATURE_NAMES))


def render_per_feature(template: str, separator: str = ", ") -> str:
    """Render a SQL template with each feature's {column}, {name} and one-based index {place}, and join the results."""
    features = enumerate(zip(FEATURES, FEATURE_NAMES), start=1)
    return separator.join(
        template.format(place=index, column=column, name=name)
        for index, (column, name) in features
    )


def feature_values_sql(relation: str) -> str:
    return f"""(SELECT *, unnest({FEATURE_NAMES_SQL}) AS feature, unnest([{FEATURE_COLUMNS_SQL}]) AS value,
        unnest(generate_series(1, {len(FEATURES)})) AS place FROM {relation})"""


def read_scorable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_scorable(read_table(spark, data_dir, "card_txns"))


SCORABLE_SQL = f"(SELECT * FROM card_txns WHERE {render_per_feature('isfinite({column})', ' AND ')})"


def read_usable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable(read_table(spark, data_dir, "card_txns"))


USABLE_SQL = f"(SELECT * FROM {SCORABLE_SQL} WHERE is_fraud IN (0, 1))"


def load_active_model(spark: SparkSession, data_dir: str, trainer: str) -> Model:
    return load_model(spark, table_path(data_dir, "saved_models"), trainer)


def model_sql(trainer: str) -> str:
    return f"(SELECT * FROM saved_models WHERE trainer = '{trainer}' ORDER BY model_id DESC LIMIT 1)"


def score_history(spark: SparkSession, data_dir: str, trainer: str) -> DataFrame:
    return with_margin(
        read_usable_history(spark, data_dir),
        load_active_model(spark, data_dir, trainer),
    )


MARGIN_SQL = "intercept + " + render_per_feature(
    "if(stds[{place}] > 0, coefficients[{place}] * ({column} - means[{place}]) / stds[{place}], 0)",
    " + ",
)


def scored_sql(relation: str, trainer: str) -> str:
    return f"(SELECT payment.*, {MARGIN_SQL} AS margin FROM {relation} AS payment, {model_sql(trainer)})"


CONFUSION_COUNTS_SQL = """
    count(*) FILTER (is_fraud = 1 AND margin > 0) AS true_positives,
    count(*) FILTER (is_fraud = 0 AND margin > 0) AS false_positives,
    count(*) FILTER (is_fraud = 1 AND margin <= 0) AS false_negatives,
    count(*) FILTER (is_fraud = 0 AND margin <= 0) AS true_negatives"""
ACCURACY = "avg(((margin > 0) = (is_fraud = 1))::INT)"


def ranked_sql(scored_relation: str, partition_by: str = "NULL") -> str:
    """Return SQL that adds the mid-ranks required by `AUC_SQL` to scored rows."""
    return f"""(SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY margin)
        + (count(*) OVER (PARTITION BY {partition_by}, margin) - 1) / 2 AS mid_rank FROM {scored_relation})"""


AUC_SQL = """(sum(mid_rank * is_fraud) - sum(is_fraud) * (sum(is_fraud) + 1) / 2)
    / nullif(sum(is_fraud) * sum(1 - is_fraud), 0)"""


def read_topic_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_messages(
        parse_messages(
            ensure_min_partitions(read_table(spark, data_dir, "txn_messages"))
        )
    )


DECODED_MESSAGES_SQL = f"""(
    WITH texts AS (SELECT *, try(decode(payload)) AS text FROM txn_messages),
    objects AS (SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS object
                FROM texts),
    members AS (SELECT *, list_reverse(json_keys(object)) AS keys, list_reverse(json_extract(object, '$.*')) AS items
                FROM objects),
    picked AS (SELECT *, [items[list_position(keys, name)] FOR name IN {FEATURE_NAMES_SQL} || ['Class']] AS tokens FROM members),
    typed AS (SELECT *, [try_cast(token::VARCHAR AS DOUBLE) FOR token IN tokens] AS doubles FROM picked)
    SELECT *, [if(isfinite(number), number, NULL) FOR number IN doubles] AS numbers FROM typed)"""
PAYMENT_COLUMNS_SQL = f"""{render_per_feature("numbers[{place}] AS {column}")},
    [0, 1][list_position([0, 1], numbers[31])] AS is_fraud"""
TOPIC_PAYMENTS_SQL = f"""(SELECT partition_no, msg_offset, sent_at, {PAYMENT_COLUMNS_SQL}
    FROM {DECODED_MESSAGES_SQL} WHERE list_count(numbers[:30]) = 30)"""


def read_uploaded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_lines(parse_lines(read_table(spark, data_dir, "upload_lines")))


DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
SPLIT_LINES_SQL = r"""(
    WITH raw AS (
        SELECT *, regexp_extract_all(',' || if(line_no = 1, regexp_replace(line_text, '^\x{feff}', ''), line_text),
                                     ',( *(?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS pieces
        FROM upload_lines WHERE trim(line_text, ' ') <> '')
    SELECT *, [trim(if(piece SIMILAR TO ' *".*', replace(regexp_replace(piece, '"((?:[^"]|"")*)"?', '\1'), '""', '"'),
                       piece), ' ') FOR piece IN pieces] AS fields
    FROM raw)"""
HEADERS_SQL = f"""(SELECT upload_id, fields AS names,
        [name FOR name IN {FEATURE_NAMES_SQL} IF len([field FOR field IN fields IF field = name]) <> 1] AS bad_columns
    FROM {SPLIT_LINES_SQL} WHERE line_no = 1)"""
PARSED_LINES_SQL = f"""(
    WITH picked AS (
        SELECT *, [fields[list_position(names, name)] FOR name IN {FEATURE_NAMES_SQL} || ['Class']] AS tokens
        FROM {SPLIT_LINES_SQL} LEFT JOIN {HEADERS_SQL} USING (upload_id) WHERE line_no > 1),
    typed AS (
        SELECT *, [if(token SIMILAR TO '{DECIMAL_PATTERN}' AND isfinite(try_cast(token AS DOUBLE)),
                      try_cast(token AS DOUBLE), NULL) FOR token IN tokens] AS numbers
        FROM picked)
    SELECT *, CASE WHEN names IS NULL OR len(bad_columns) > 0 THEN 'bad_header'
                   WHEN len(fields) <> len(names) THEN 'field_count'
                   WHEN list_count(numbers[:30]) < 30 THEN 'bad_value' END AS reason
    FROM typed)"""
UPLOADED_PAYMENTS_SQL = f"(SELECT upload_id, line_no, {PAYMENT_COLUMNS_SQL} FROM {PARSED_LINES_SQL} WHERE reason IS NULL)"


def load_saved_forest(spark: SparkSession, data_dir: str) -> Forest:
    return load_forest(spark, table_path(data_dir, "saved_trees"))


def _path_length_sql(n_rows: str) -> str:
    return f"if({n_rows} <= 2, {n_rows} - 1, 2 * (ln({n_rows} - 1) + 0.5772156649) - 2 * ({n_rows} - 1) / {n_rows})"


def anomaly_scores_sql(relation: str) -> str:
    """Return SQL that adds the saved forest's anomaly `score` to each row by traversing every tree to depth eight."""
    traversal_sql = f"(SELECT row_no, [{FEATURE_COLUMNS_SQL}] AS features, tree_id, 0 AS node_no, 0 AS depth FROM payments, saved_trees)"
    for _ in range(8):
        traversal_sql = f"""(
            SELECT row_no, features, tree_id, depth + (split_feature IS NOT NULL)::INT AS depth,
                   coalesce(if(features[split_feature + 1] <= split_value, left_node, right_node), node_no) AS node_no
            FROM {traversal_sql} LEFT JOIN tree_nodes USING (tree_id, node_no))"""
    return f"""(
    WITH payments AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {relation}),
    tree_nodes AS MATERIALIZED (
        SELECT tree_id, unnest(range(len(nodes))) AS node_no, unnest(nodes, recursive := true) FROM saved_trees),
    lengths AS (
        SELECT row_no, avg((depth + {_path_length_sql("n_rows")})::DECIMAL(18, 15)) AS mean_length
        FROM {traversal_sql} LEFT JOIN tree_nodes USING (tree_id, node_no) GROUP BY row_no)
    SELECT *, pow(2, -mean_length / {_path_length_sql("256")}) AS score FROM payments JOIN lengths USING (row_no))"""
