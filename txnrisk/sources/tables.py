"""Schemas and readers for the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.schema import FEATURES
from txnrisk.workspace import require_path

_FEATURE_FIELDS = ", ".join(f"{column} double" for column in FEATURES)

SCHEMAS = {
    "card_txns": f"txn_id bigint, file_id bigint, {_FEATURE_FIELDS}, is_fraud int",
    "uploads": "upload_id bigint, file_name string, uploaded_at timestamp_ntz",
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "txn_messages": "partition_no bigint, msg_offset bigint, sent_at timestamp_ntz, payload binary",
    "prior_alerts": "time_s double, amount double, prediction double",
    "saved_models": """
        model_id bigint, trainer string, saved_at timestamp_ntz, feature_names array<string>,
        means array<double>, stds array<double>, coefficients array<double>, intercept double,
        params struct<reg_param: double, elastic_net: double, c_value: double>""",
    "saved_trees": """
        tree_id bigint,
        nodes array<struct<split_feature: int, split_value: double, left_node: int, right_node: int, n_rows: int>>""",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under `data_dir`, which may be a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table_at(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data from `path` using the schema declared for `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        require_path(spark, f"{table_name} table", path)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return read_table_at(spark, table_path(data_dir, table_name), table_name)
