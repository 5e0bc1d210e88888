"""The alert store: CSV files with the header Time,Amount,Prediction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnrisk.errors import TxnRiskError
from txnrisk.functions.columns import finite_or_null
from txnrisk.sources.batch_log import BatchLog, list_active_folders
from txnrisk.workspace import exists, list_files, require_path, small_table

# Maps internal alert column names to the names used in output files.
ALERT_COLUMNS = {"time_s": "Time", "amount": "Amount", "prediction": "Prediction"}

_FILE_SCHEMA = ", ".join(f"{name} double" for name in ALERT_COLUMNS.values())
_STORE_SCHEMA = f"{_FILE_SCHEMA}, channel string, delivery string"
_CSV = {"format": "csv", "header": True, "enforceSchema": False}


def to_file_columns(alerts: DataFrame) -> DataFrame:
    """Convert alerts to the file schema. Non-finite values become null, which both CSV and JSON can represent."""
    return alerts.select(*map(finite_or_null, ALERT_COLUMNS)).toDF(
        *ALERT_COLUMNS.values()
    )


def read_alert_files(spark: SparkSession, path: str) -> DataFrame:
    """Read alerts from CSV files with the standard header. Return an empty DataFrame if the path does not exist."""
    path_exists = exists(spark, path)
    df = (
        spark.read.load(path, schema=_FILE_SCHEMA, **_CSV)
        if path_exists
        else small_table(spark, [], _FILE_SCHEMA)
    )
    return df.toDF(*ALERT_COLUMNS)


@dataclass(frozen=True)
class AlertStore:
    """Alert table partitioned as `<folder>/alerts/channel=<source>/delivery=<name>/`.

    Each delivery writes only to its own partition, and a retry overwrites that partition, so each alert is stored
    exactly once. Small streaming deliveries are compacted while the stream runs.
    """

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        return f"{self.folder.rstrip('/')}/alerts"

    def create(self) -> None:
        """Create an empty, header-only store if none exists."""
        empty_df = small_table(self.spark, [], _FILE_SCHEMA)
        empty_df.write.mode("ignore").csv(
            f"{self.path}/channel=none/delivery=header", header=True
        )

    def clear(self) -> None:
        """Truncate the store. Raise `TxnRiskError` if it contains files outside the delivery partitions."""
        if exists(self.spark, self.path):
            if (
                not list_files(self.spark, self.path)
                .filter("path NOT LIKE '%/delivery=%'")
                .isEmpty()
            ):
                raise TxnRiskError(
                    f"{self.path} holds files that are not alerts, so it is not cleared."
                )
        writer = small_table(self.spark, [], _STORE_SCHEMA).write.partitionBy(
            "channel", "delivery"
        )
        writer.option("partitionOverwriteMode", "static").mode("overwrite").csv(
            self.path
        )
        self.create()

    def deliver(self, alerts: DataFrame, channel: str, delivery_name: str) -> None:
        """Write alerts to the given channel and delivery partition, overwriting it."""
        partition_path = f"{self.path}/channel={channel}/delivery={delivery_name}"
        to_file_columns(alerts).write.mode("overwrite").csv(partition_path, header=True)

    def stream_log(self, channel: str) -> BatchLog:
        """Return the batch log for a channel's streaming alerts. Rows must have the `to_file_columns` schema."""
        return BatchLog(
            self.spark,
            f"{self.path}/channel={channel}/delivery=",
            _FILE_SCHEMA,
            file_options=_CSV,
        )

    def read(self) -> DataFrame:
        """Read all stored alerts with their `channel`."""
        path = require_path(self.spark, "alert store", self.path)
        delivery_paths = list_active_folders(self.spark, f"{path}/channel=*/delivery=*")
        alerts = self.spark.read.load(
            delivery_paths, schema=_STORE_SCHEMA, basePath=path, **_CSV
        )
        return alerts.select("channel", *ALERT_COLUMNS.values()).toDF(
            "channel", *ALERT_COLUMNS
        )
