import math
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_same_rows
from tests.samples import HEADER, csv_line
from txnrisk import workspace
from txnrisk.errors import MissingInputError, TxnRiskError
from txnrisk.model import BALANCED, STANDARD, Penalty
from txnrisk.operators.history import filter_unusable
from txnrisk.plans.ingest import quarantine_history
from txnrisk.sources import models
from txnrisk.sources.alert_store import AlertStore
from txnrisk.sources.csv_files import csv_columns, read_csv_lines, read_history
from txnrisk.sources.tables import SCHEMAS, read_table, table_path
from txnrisk.sources.topic import FolderTopic, KafkaTopic, resolve_topic
from txnrisk.workspace import small_table


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, setting):
    lines_by_file = {
        "a b.csv": [f"line {number}" if number % 9 else "" for number in range(900)],
        "z.csv": ["only", "two"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    setting("spark.sql.files.maxPartitionBytes", "700")
    rows = read_csv_lines(spark, str(tmp_path)).orderBy("row_no").collect()
    assert [row.row_no for row in rows] == list(range(1, 903))
    assert [row[:3] for row in rows] == [
        (upload_id, *line)
        for upload_id, lines in enumerate(lines_by_file.values(), 1)
        for line in enumerate(lines, 1)
    ]


def test_read_history_handles_different_column_orders(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        "\n".join([HEADER, csv_line(1, 10, '"1"'), csv_line(2, "n/a"), "3,cut short"])
    )
    (tmp_path / "2.csv").write_text(
        "\n".join(",".join(line.split(",")[::-1]) for line in (HEADER, csv_line(4, 40)))
    )
    history_df = read_history(spark, str(tmp_path))
    assert (
        history_df.drop("unread_line").schema
        == small_table(spark, [], SCHEMAS["card_txns"]).schema
    )
    rows = (
        history_df.orderBy("txn_id")
        .select("file_id", "time_s", "amount", "is_fraud")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (1, 1.0, 10.0, 1),
        (1, 2.0, None, 0),
        (1, None, None, None),
        (2, 4.0, 40.0, 0),
    ]
    rejected_rows = (
        filter_unusable(history_df)
        .orderBy("txn_id")
        .select("reason", "unread_line")
        .collect()
    )
    assert list(map(tuple, rejected_rows)) == [
        ("null_feature", None),
        ("field_count", "3,cut short"),
    ]


def test_csv_quarantine_matches_parquet_and_raw_text_is_not_materialized(
    spark, tmp_path, awkward_data, setting
):
    read_table(spark, awkward_data, "card_txns").select(*csv_columns()).write.csv(
        f"{tmp_path}/csv", header=True
    )
    csv_quarantine_df, parquet_quarantine_df = (
        quarantine_history(spark, path, f"{tmp_path}/{index}").drop(
            "txn_id", "file_id", "unread_line"
        )
        for index, path in enumerate(
            [f"{tmp_path}/csv", table_path(awkward_data, "card_txns")]
        )
    )
    assert {row.reason for row in parquet_quarantine_df.collect()} == {
        "null_feature",
        "not_finite",
        "bad_label",
    }
    assert_same_rows(csv_quarantine_df, parquet_quarantine_df)

    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting("spark.checkpoint.dir", str(tmp_path / "shared"))
    assert read_history(spark, f"{tmp_path}/csv").count() == 600
    materialized_tables = [
        pq.read_table(path) for path in (tmp_path / "shared").rglob("*.parquet")
    ]
    assert (
        sum(
            len(table)
            for table in materialized_tables
            if "line_text" in table.column_names
        )
        == 1
    )
    headers_df = read_csv_lines(spark, f"{tmp_path}/csv").filter("line_no = 1")
    assert "RDD" not in headers_df._jdf.queryExecution().optimizedPlan().toString()


def test_read_history_reports_file_with_missing_features(spark, tmp_path):
    (tmp_path / "march.csv").write_text(
        HEADER.replace("Time,", "").replace(",Amount", "")
    )
    with pytest.raises(MissingInputError, match="march.csv.*Time, Amount"):
        read_history(spark, str(tmp_path))
    (tmp_path / "april.csv").write_text(HEADER)
    with pytest.raises(MissingInputError, match="march.csv.*Time, Amount"):
        read_history(spark, str(tmp_path), feature_names=None)


def test_save_model_activates_new_version_and_keeps_previous_versions(spark, tmp_path):
    first = samples.make_amount_model(1 / 3, penalty=Penalty(0.1, 0.5))
    second = samples.make_amount_model(7.0)
    for model, trainer in ((second, STANDARD), (second, BALANCED), (first, STANDARD)):
        models.save_model(spark, model, str(tmp_path), trainer)
    assert [
        replace(model, saved_at=None)
        for model in models.load_models(spark, str(tmp_path))
    ] == [
        replace(second, trainer=STANDARD, model_id=1),
        replace(second, trainer=BALANCED, model_id=2),
        replace(first, trainer=STANDARD, model_id=3),
    ]
    assert models.load_model(spark, str(tmp_path), STANDARD).model_id == 3


@pytest.mark.parametrize("folders", [[], ["trainer"]])
def test_save_model_is_atomic_and_preserves_models_in_either_partition_layout(
    spark, tmp_path, awkward_data, monkeypatch, folders
):
    def make_failing_table(*args):
        return (
            small_table(*args)
            .repartition(1)
            .withColumn("intercept", F.expr("double(raise_error('made up'))"))
        )

    store = str(tmp_path / "store")
    read_table(spark, awkward_data, "saved_models").write.partitionBy(*folders).parquet(
        store
    )
    existing_models = models.load_models(spark, store)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch.setattr(models, "small_table", make_failing_table)
        models.save_model(spark, samples.make_amount_model(), store, STANDARD)
    assert (
        models.load_models(spark, store) == existing_models
        and len(existing_models) == 5
    )

    models.save_model(spark, samples.make_amount_model(), store, STANDARD)
    assert models.load_models(spark, store)[:-1] == existing_models
    assert [
        models.load_model(spark, store, trainer).model_id
        for trainer in (BALANCED, STANDARD)
    ] == [6, 7]


def test_standalone_scaler_round_trips(spark, tmp_path):
    models.save_scaler(spark, samples.make_amount_model().scaler, str(tmp_path))
    assert (
        models.load_scaler(spark, str(tmp_path)) == samples.make_amount_model().scaler
    )


def test_error_message_identifies_missing_input(spark, tmp_path):
    missing_path = str(tmp_path / "nowhere")
    models.save_model(spark, samples.make_amount_model(), str(tmp_path), STANDARD)
    for load_input, message in (
        (
            lambda: models.load_model(spark, str(tmp_path), BALANCED),
            "no balanced model",
        ),
        (
            lambda: models.load_model(spark, missing_path, BALANCED),
            "no saved_models table",
        ),
        (lambda: read_history(spark, missing_path), "no input"),
        (lambda: AlertStore(spark, missing_path).read(), "no alert store"),
        (lambda: FolderTopic(missing_path).stream(spark), "no txn_messages table"),
    ):
        with pytest.raises(MissingInputError, match=message):
            load_input()


def test_alert_store_lifecycle(spark, tmp_path):
    def read_headers() -> set[str]:
        return {path.read_text().splitlines()[0] for path in tmp_path.rglob("*.csv")}

    (tmp_path / "notes.txt").write_text("not the store's")
    store = AlertStore(spark, str(tmp_path))
    alerts_df = small_table(
        spark, [(1.0, math.inf, 1.0), (None, None, None)], SCHEMAS["prior_alerts"]
    )
    store.create()
    assert store.read().collect() == [] and read_headers() == {"Time,Amount,Prediction"}

    for name in ("first", "first", "second"):
        store.deliver(alerts_df, "batch", name)
    store.create()
    assert sorted(map(str, map(tuple, store.read().collect()))) == sorted(
        map(str, [("batch", 1.0, None, 1.0), ("batch", None, None, None)] * 2)
    )

    store.clear()
    assert store.read().collect() == [] and read_headers() == {"Time,Amount,Prediction"}
    assert (tmp_path / "notes.txt").exists()

    (tmp_path / "alerts" / "notes.txt").write_text("not the store's either")
    with pytest.raises(TxnRiskError, match="not cleared"):
        store.clear()


def test_folder_topic_assigns_unique_partition_offset_pairs(
    spark, tmp_path, monkeypatch
):
    topic = resolve_topic(str(tmp_path / "topic"))
    with monkeypatch.context() as patch:
        # Simulate concurrent publishers: neither can read the other's writes.
        patch.delattr(FolderTopic, "read")
        for _ in range(2):
            topic.publish(
                spark.range(6, numPartitions=2).selectExpr(
                    "binary(string(id)) AS payload"
                )
            )
    partition_offsets = sorted(row[:2] for row in topic.read(spark).collect())
    partitions = sorted({partition_no for partition_no, _ in partition_offsets})
    assert len(partitions) == 4 and partition_offsets == [
        (partition_no, offset) for partition_no in partitions for offset in range(3)
    ]
    assert (
        "Repartition"
        not in topic.stream(spark, "1 second")
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )


def test_kafka_url_parsing_read_options_and_schema(spark):
    topic = resolve_topic("kafka://one:9092,two:9092/payments", batch_limit=500)
    assert topic == KafkaTopic("one:9092,two:9092", "payments", 500)
    assert resolve_topic("kafka://one:9092").name == "credit_card_transactions"
    expected_options = {
        "subscribe": "payments",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    assert expected_options.items() <= topic.read_options(spark).items()

    kafka_df = spark.sql(
        "SELECT 3 AS partition, 7L AS offset, TIMESTAMP '2025-03-09 02:30:00.000001Z' AS timestamp, X'7B7D' AS value"
    )
    messages_df = topic.as_messages(kafka_df)
    assert messages_df.dtypes == small_table(spark, [], SCHEMAS["txn_messages"]).dtypes
    assert tuple(messages_df.first()) == (
        3,
        7,
        datetime(2025, 3, 9, 2, 30, 0, 1),
        b"{}",
    )


def test_intermediate_tables_use_checkpoint_dir_and_cleanup_keeps_unrelated_files(
    spark, tmp_path, setting
):
    (tmp_path / "someone_elses").write_text("kept")
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting("spark.checkpoint.dir", str(tmp_path))
    with workspace.releasing_tables():
        workspace.run_concurrently(spark, lambda: workspace.materialize(spark.range(5)))
    assert not list(tmp_path.rglob("*.parquet"))
    assert workspace.materialize(spark.range(5)).count() == 5
    assert list(tmp_path.rglob("*.parquet"))
    workspace.cleanup_temp_folders(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["someone_elses"]


def test_cluster_requires_checkpoint_dir(spark, setting, monkeypatch):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting("spark.checkpoint.dir", "")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(TxnRiskError, match="spark.checkpoint.dir"):
        workspace.new_temp_folder(spark, "table")
