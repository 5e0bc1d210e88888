"""Test that streaming results are independent of batch boundaries, arrival order, restarts and replays."""

import random
import time
from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.compare import assert_same_rows, run_sql
from tests.samples import HEADER, csv_line
from txnrisk.model import STANDARD, Model, Scaler
from txnrisk.queries import streams
from txnrisk.queries.inputs import load_active_model, read_scorable_history
from txnrisk.schema import FEATURE_NAMES
from txnrisk.sources.alert_store import AlertStore
from txnrisk.sources.models import save_model
from txnrisk.sources.tables import read_table, table_path
from txnrisk.sources.topic import FolderTopic, stream_table
from txnrisk.streaming import console, learning, merging, monitors, scoring
from txnrisk.workspace import small_table

SQL = {
    name.removesuffix("_SQL").lower(): sql
    for name, sql in vars(streams).items()
    if name.endswith("_SQL")
}


def delete_last_commit(folder: Path) -> None:
    """Simulate a crash between a batch's writes and its checkpoint commit, so the batch is replayed on restart."""
    commits_dir = folder / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def count_rows_and_corrupt_files(folder: Path) -> int:
    """Count the rows in a table's new files, then corrupt those files so that any later read fails."""
    n_rows = 0
    for path in folder.rglob("*.parquet"):
        if path.read_bytes() != b"spoilt":
            n_rows += pq.read_metadata(path).num_rows
            path.write_bytes(b"spoilt")
    return n_rows


def split_into_three_batches(table_name: str) -> list[list[tuple]]:
    rows = samples.edge_case_tables()[table_name]
    random.Random(2).shuffle(rows)
    return [rows[batch_index::3] for batch_index in range(3)]


def test_restart_with_pending_input_delivers_exactly_once(
    spark, tmp_path, awkward_data
):
    for batch_index, batch in enumerate(split_into_three_batches("txn_messages")):
        samples.write_table(
            tmp_path / "topic" / f"{batch_index}.parquet", "txn_messages", batch
        )
    folder = str(tmp_path / "job")
    topic = FolderTopic(str(tmp_path / "topic"), batch_limit=1)
    store = AlertStore(spark, folder)
    models_path = table_path(awkward_data, "saved_models")
    store.deliver(read_table(spark, awkward_data, "prior_alerts"), "prior", "import")
    expected = run_sql(
        f"SELECT time_s, amount, prediction FROM ({streams.STREAM_ALERTS_SQL})",
        awkward_data,
    )

    first_run = scoring.score_topic(spark, topic, models_path, folder, interval="1 day")
    while first_run.query.isActive and first_run.query.lastProgress is None:
        time.sleep(0.05)
    first_run.query.stop()
    assert 0 < first_run.result().count() < expected.num_rows

    for _ in range(2):
        scoring.score_topic(spark, topic, models_path, folder).finish()
        assert_same_rows(
            store.read().filter("channel = 'stream'").drop("channel"), expected
        )
    assert store.read().filter("channel = 'prior'").count() == 5
    quarantined_df = spark.read.parquet(f"{folder}/{scoring.QUARANTINE}").drop("batch")
    assert_same_rows(
        quarantined_df, run_sql(streams.STREAM_QUARANTINE_SQL, awkward_data)
    )


def test_second_stream_appends_to_store_without_overwriting(spark, tmp_path):
    store = AlertStore(spark, str(tmp_path))
    for amount in (500, 600):
        rows = [(0, 0, samples.START, samples.payload(1, amount))]
        topic = FolderTopic(
            samples.write_table(tmp_path / f"{amount}.parquet", "txn_messages", rows)
        )
        scoring.start_scoring(
            topic.stream(spark),
            samples.make_amount_model(),
            store,
            str(tmp_path / f"{amount}"),
        ).finish()
    assert sorted(row.amount for row in store.read().collect()) == [500, 600]


def test_messages_are_parsed_using_model_feature_names(spark, tmp_path):
    model = Model(
        Scaler(("Amount", "Velocity", "Time"), (0.0,) * 3, (1.0,) * 3),
        (0.0, 1.0, 0.0),
        -5.0,
    )
    payloads = [
        b'{"Time": 1, "Amount": 2, "Velocity": 9}',
        samples.payload(3, 4),
        samples.payload(5, 6, Velocity=1),
    ]
    rows = [
        (0, offset, samples.START, payload) for offset, payload in enumerate(payloads)
    ]
    topic = FolderTopic(
        samples.write_table(tmp_path / "topic.parquet", "txn_messages", rows)
    )
    folder = str(tmp_path)
    flagged_df = scoring.start_scoring(
        topic.stream(spark), model, AlertStore(spark, folder), folder
    ).finish()
    assert [tuple(row) for row in flagged_df.collect()] == [(0, 0, 1.0, 2.0, 1.0)]
    assert [
        row.bad_feature
        for row in spark.read.parquet(f"{folder}/{scoring.QUARANTINE}").collect()
    ] == ["Velocity"]


def test_newer_upload_replaces_alerts_and_stale_upload_is_ignored(spark, tmp_path):
    amounts = {1: 101, 2: 102, 3: 5, 4: 104, 5: 105}
    lines = [
        (key, *line)
        for key, amount in amounts.items()
        for line in enumerate([HEADER, csv_line(0, amount)], 1)
    ]
    lines_path = samples.write_table(tmp_path / "lines.parquet", "upload_lines", lines)
    for upload_id, file_name, hour, expected_amounts in (
        (1, "a.csv", 1, [101]),
        (2, "b.csv", 1, [101, 102]),
        (3, "a.csv", 3, [102]),
        (4, "a.csv", 2, [102]),
        (5, "a.csv", 3, [102, 105]),
    ):
        upload_rows = [(upload_id, file_name, samples.START + timedelta(hours=hour))]
        samples.write_table(
            tmp_path / "uploads" / f"{upload_id}.parquet", "uploads", upload_rows
        )
        stream = stream_table(spark, str(tmp_path / "uploads"), "uploads")
        job = merging.start_upload_scoring(
            stream, lines_path, samples.make_amount_model(), str(tmp_path)
        )
        assert sorted(row.amount for row in job.finish().collect()) == expected_amounts


def test_online_learning_adapts_to_new_fraud_pattern_consistently_across_restarts(
    spark, tmp_path
):
    features, labels = samples.random_payments(2400, fraud_share=0.3)
    stale_model = Model(
        Scaler(FEATURE_NAMES, (0.0,) * 30, tuple(features.std(axis=0))),
        (0.0,) * 30,
        -1.0,
    )
    topic = FolderTopic(str(tmp_path / "topic"))

    def run_learning(job_name: str):
        return learning.start_learning(
            topic.stream(spark), stale_model, str(tmp_path / job_name)
        ).finish()

    for day, indices in enumerate(np.split(np.arange(2400), 3)):
        payloads = samples.labelled_payloads(features[indices], labels[indices])
        rows = [
            (day, offset, samples.START + timedelta(days=day), payload)
            for offset, payload in enumerate(payloads)
        ]
        samples.write_table(tmp_path / "topic" / f"{day}.parquet", "txn_messages", rows)
        run_learning("daily")
        delete_last_commit(tmp_path / "daily")

    daily = sorted(run_learning("daily").collect())
    backlog = sorted(run_learning("backlog").collect())
    assert [row.version for row in daily] == [1, 2, 3]
    assert daily[0].log_loss == pytest.approx(daily[0].saved_model_log_loss)
    assert daily[2].log_loss < 0.7 * daily[2].saved_model_log_loss
    for daily_row, backlog_row in zip(daily, backlog, strict=True):
        assert daily_row.coefficients == pytest.approx(
            backlog_row.coefficients, abs=1e-9
        )
    alert_counts_df = (
        spark.read.parquet(str(tmp_path / "daily" / "adaptive_alerts"))
        .groupBy("version")
        .count()
    )
    assert dict(alert_counts_df.collect()) == {
        row.version - 1: row.n_alerts for row in daily if row.n_alerts
    }


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_online_learning_counts_every_valid_message(spark, request, data):
    data_dir = request.getfixturevalue(data)
    versions_df = streams.stream_model_update(spark, data_dir).selectExpr(
        "first_sent_date AS sent_date", "n_messages"
    )
    counts_sql = f"SELECT sent_at::DATE AS sent_date, count(*) AS n_messages FROM {streams.TOPIC_PAYMENTS_SQL} GROUP BY ALL"
    assert_same_rows(versions_df, run_sql(counts_sql, data_dir))


def test_backlog_matches_incremental_batches_and_decay_tolerates_clock_skew(
    spark, tmp_path
):
    features, labels = samples.random_payments(300, fraud_share=0.3)
    saved_model = Model(
        Scaler(FEATURE_NAMES, (0.0,) * 30, tuple(features.std(axis=0))),
        (0.0,) * 30,
        0.1,
    )
    rows = [
        (0, day, samples.START + timedelta(days=day), samples.payload(day, 5))
        for day in range(30)
    ]
    for offset, payload in enumerate(samples.labelled_payloads(features, labels)):
        rows.append(
            (1, offset, samples.START + timedelta(days=offset % 2 * 20), payload)
        )
    topic = FolderTopic(str(tmp_path / "topic"))

    def publish_and_learn(job_name: str, batch_index: int, new_rows: list[tuple]):
        samples.write_table(
            tmp_path / "topic" / f"{batch_index}.parquet", "txn_messages", new_rows
        )
        versions_df = learning.start_learning(
            topic.stream(spark), saved_model, str(tmp_path / job_name)
        ).finish()
        return versions_df.drop("coefficients"), spark.read.parquet(
            str(tmp_path / job_name / "adaptive_alerts")
        ).drop("batch")

    for batch_index in range(3):
        incremental_dfs = publish_and_learn(
            "lots",
            batch_index,
            [row for row in rows if (row[2] - samples.START).days // 10 == batch_index],
        )
    assert incremental_dfs[0].count() == 30
    for incremental_df, backlog_df in zip(
        incremental_dfs, publish_and_learn("backlog", 3, [])
    ):
        assert_same_rows(backlog_df, incremental_df)

    for batch_index, day in ((4, 40_000), (5, 30)):
        publish_and_learn(
            "backlog",
            batch_index,
            [(0, day, samples.START + timedelta(days=day), samples.payload(1, 5))],
        )
    stored_df = (
        spark.read.parquet(str(tmp_path / "backlog" / "versions"))
        .filter("version >= 30")
        .orderBy("version")
    )
    data_precision = [
        row.stiffness[-1] - learning.PRIOR_PRECISION for row in stored_df.collect()
    ]
    assert (
        data_precision
        == pytest.approx(
            data_precision[0] * learning.DAILY_DECAY_FACTOR ** np.arange(3)
        )
        and data_precision[0] > 1
    )


def test_console_prints_full_batch_and_empty_outputs_are_skipped(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(console, "ALERTS_PER_PAGE", 60)
    for batch_index, amount in enumerate((500, 5)):
        rows = [
            (batch_index, offset, samples.START, samples.payload(offset / 3, amount))
            for offset in range(100)
        ]
        samples.write_table(
            tmp_path / "topic" / f"{batch_index}.parquet", "txn_messages", rows
        )
    messages = FolderTopic(str(tmp_path / "topic"), batch_limit=1).stream(spark)
    folder = str(tmp_path)
    store = AlertStore(spark, folder)
    scoring.start_scoring(
        messages, samples.make_amount_model(), store, folder, console=console.Console()
    ).finish()
    expected = ["Time,Amount,Prediction"] * 2 + [
        f"{offset / 3},500.0,1.0" for offset in range(100)
    ]
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(expected)
    outputs = ("alerts/channel=stream", scoring.FLAGGED_MESSAGES, scoring.QUARANTINE)
    assert [len(list(tmp_path.glob(f"{name}/*"))) for name in outputs] == [1, 1, 0]


def test_running_stream_loads_new_model_versions_and_matches_replay(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    models_path = str(tmp_path / "models")
    live_job = None
    two_feature_model = Model(
        Scaler(("Time", "Amount"), (0.0, 0.0), (1.0, 1.0)), (0.0, 1.0), -300.0
    )
    for model in (
        samples.make_amount_model(100.0),
        samples.make_amount_model(200.0),
        two_feature_model,
    ):
        save_model(spark, model, models_path, STANDARD)
        topic.publish(
            small_table(
                spark,
                [(samples.payload(1, amount),) for amount in (150, 350)],
                "payload binary",
            )
        )
        live_job = live_job or scoring.start_versioned_scoring(
            topic.stream(spark), models_path, str(tmp_path), interval="0 seconds"
        )
        live_job.query.processAllAvailable()
    live_job.query.stop()
    replayed_df = scoring.start_versioned_scoring(
        topic.stream(spark), models_path, str(tmp_path / "replay")
    ).finish()
    assert sorted((row.model_id, row.margin) for row in replayed_df.collect()) == [
        (1, 50),
        (1, 250),
        (2, 150),
        (3, 50),
    ]
    assert_same_rows(live_job.result(), replayed_df)


@pytest.mark.parametrize("size", [5, 500])
def test_alert_upsert_does_not_read_or_rewrite_existing_files(spark, tmp_path, size):
    prior_alerts_df = spark.range(size).selectExpr(
        "double(id) AS time_s", "500D AS amount"
    )

    def upsert_and_count_rows(batch_index: int) -> int:
        rows = [(0, batch_index, samples.START, samples.payload(1, 500))]
        samples.write_table(
            tmp_path / "topic" / f"{batch_index}.parquet", "txn_messages", rows
        )
        messages = FolderTopic(str(tmp_path / "topic")).stream(spark)
        merging.start_alert_upsert(
            messages, samples.make_amount_model(), prior_alerts_df, str(tmp_path)
        ).query.awaitTermination()
        return count_rows_and_corrupt_files(tmp_path / "payment_alerts")

    assert [upsert_and_count_rows(0), upsert_and_count_rows(1)] == [size + 1, 1]


@pytest.mark.parametrize("size", [5, 500])
def test_upload_batch_reads_only_its_own_lines_with_non_contiguous_ids(
    spark, tmp_path, size
):
    def score_and_count_rows(upload_ids: Sequence[int]) -> int:
        upload_rows = [
            (upload_id, f"{upload_id}.csv", samples.START) for upload_id in upload_ids
        ]
        samples.write_table(
            tmp_path / "uploads" / f"{upload_ids[0]}.parquet", "uploads", upload_rows
        )
        stream = stream_table(spark, str(tmp_path / "uploads"), "uploads")
        job = merging.start_upload_scoring(
            stream, str(tmp_path / "lines"), samples.make_amount_model(), str(tmp_path)
        )
        job.query.awaitTermination()
        return count_rows_and_corrupt_files(tmp_path / "file_alerts")

    for name, upload_ids in (
        ("first", [0]),
        ("between", range(1, size)),
        ("last", [size]),
    ):
        lines = [
            (upload_id, *line)
            for upload_id in upload_ids
            for line in enumerate([HEADER, csv_line(0, 500)], 1)
        ]
        samples.write_table(
            tmp_path / "lines" / f"{name}.parquet", "upload_lines", lines
        )
    assert score_and_count_rows(range(1, size)) == 2 * (size - 1)
    # Corrupt the text column chunk of the other uploads so that any attempt to read it fails.
    with (tmp_path / "lines" / "between.parquet").open("r+b") as file:
        text_chunk = pq.read_metadata(file).row_group(0).column(2)
        file.seek(text_chunk.dictionary_page_offset)
        file.write(b"\xff" * text_chunk.total_compressed_size)
    assert score_and_count_rows([size, 0]) == 4


def test_alerts_are_unchanged_when_ids_exceed_pushdown_limit(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(merging, "MAX_PUSHED_IDS", 2)
    expected = run_sql(streams.STREAM_UPLOAD_ALERTS_SQL, awkward_data)
    assert_same_rows(streams.stream_upload_alerts(spark, awkward_data), expected)


def test_monitor_limits_state_partitions_without_changing_session_config(
    spark, tmp_path, awkward_data, monkeypatch
):
    monkeypatch.setattr(spark.conf, "set", None)
    messages = FolderTopic(table_path(awkward_data, "txn_messages")).stream(spark)
    job = monitors.start_hourly_traffic(
        messages, samples.make_amount_model(), str(tmp_path)
    )
    job.finish()
    assert job.query.lastProgress.stateOperators[0].numShufflePartitions == 4
