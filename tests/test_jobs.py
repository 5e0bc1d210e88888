"""End-to-end tests for batch jobs, mostly run through the CLI on real CSV files."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import by_hand, samples
from tests.compare import assert_same_rows, run_sql
from tests.running import read_csv, run
from tests.samples import HEADER, csv_line
from txnrisk.cli import main
from txnrisk.model import BALANCED, STANDARD, Model, Scaler
from txnrisk.operators.messages import parse_messages, filter_valid_messages
from txnrisk.queries import evaluation, inputs, reports, streams, training, uploads
from txnrisk.queries.topic import encode_messages
from txnrisk.schema import FEATURE_NAMES, FEATURES
from txnrisk.sources.alert_store import AlertStore
from txnrisk.sources.mllib import load_mllib_model
from txnrisk.sources.models import load_model, load_models, save_model
from txnrisk.sources.tables import read_table, table_path
from txnrisk.streaming.merging import read_file_alerts, read_payment_alerts
from txnrisk.workspace import materialize


def read_stored_alerts(spark, folder: Path) -> list[tuple]:
    return sorted(row[:3] for row in AlertStore(spark, str(folder)).read().collect())


@pytest.fixture
def models(spark, tmp_path) -> Path:
    """Save models that flag amounts above 100 in files and above 200 in messages."""
    save_model(
        spark, samples.make_amount_model(100.0), str(tmp_path / "models"), BALANCED
    )
    save_model(
        spark, samples.make_amount_model(200.0), str(tmp_path / "models"), STANDARD
    )
    return tmp_path / "models"


@pytest.fixture
def upload(tmp_path) -> Path:
    path = tmp_path / "uploads" / "monday.csv"
    path.parent.mkdir()
    path.write_text(
        "\n".join(
            [
                HEADER,
                csv_line(1, 50),
                csv_line(2, 150),
                csv_line(3, "n/a"),
                csv_line(4, 250, "1"),
            ]
        )
    )
    return path


def test_score_files_overwrites_alerts_even_with_empty_result(
    spark, tmp_path, models, upload
):
    output = tmp_path / "output"
    assert run("score-files", uploads=upload, models=models, output=output) == 0
    assert read_stored_alerts(spark, output) == [("batch", 2, 150), ("batch", 4, 250)]
    rejected = pd.read_parquet(output / "rejected_lines")
    assert rejected[["line_no", "reason", "bad_feature"]].values.tolist() == [
        [4, "bad_value", "Amount"]
    ]

    upload.write_text("\n".join([HEADER, csv_line(1, 50)]))
    assert run("score-files", uploads=upload, models=models, output=output) == 0
    assert [path.read_text() for path in (output / "alerts").rglob("*.csv")] == [
        "Time,Amount,Prediction\n"
    ]


def test_score_files_reports_file_with_missing_feature_and_scores_valid_files(
    spark, tmp_path, models, upload, capsys
):
    (upload.parent / "tuesday.csv").write_text(HEADER.replace("V9,", ""))
    assert (
        run(
            "score-files",
            uploads=upload.parent,
            models=models,
            output=tmp_path / "output",
        )
        == 1
    )
    assert "tuesday.csv: V9" in capsys.readouterr().err
    assert len(read_stored_alerts(spark, tmp_path / "output")) == 2


def test_missing_model_or_input_fails_before_writing_output(
    spark, tmp_path, models, upload, capsys
):
    output = tmp_path / "output"
    missing_path = tmp_path / "nowhere"
    assert run("upload", uploads=upload, models=missing_path, output=output) == 1
    assert (
        run("publish", uploads=missing_path, topic=output / "topic", output=output) == 1
    )
    assert capsys.readouterr().err.count(f"at {missing_path}") == 2
    assert not output.exists()


def test_upload_writes_alerts_idempotently(spark, tmp_path, models, upload):
    for _ in range(2):
        assert (
            run("upload", uploads=upload, models=models, output=tmp_path / "output")
            == 0
        )
        assert read_stored_alerts(spark, tmp_path / "output") == [
            ("batch", 2, 150),
            ("batch", 4, 250),
            ("stream", 4, 250),
        ]


def test_publish_score_watch_and_export(spark, tmp_path, models, upload, capsys):
    topic = tmp_path / "topic"
    output = tmp_path / "output"
    export = tmp_path / "export"
    for run_count in (1, 2):
        assert (
            run("publish", uploads=upload, topic=topic, output=tmp_path / "publisher")
            == 0
        )
        assert (
            main(
                [
                    "score-stream",
                    f"--topic={topic}",
                    f"--models={models}",
                    f"--output={output}",
                    "--console",
                ]
            )
            == 0
        )
        assert capsys.readouterr().out == "Time,Amount,Prediction\n4.0,250.0,1.0\n"
        assert run("export", store=output, output=export) == 0

        expected = [{"Time": 4.0, "Amount": 250.0, "Prediction": 1.0}] * run_count
        assert read_csv(export / "csv").to_dict("records") == expected
        records = (
            line
            for path in export.glob("json/*.json")
            for line in path.read_text().splitlines()
        )
        assert list(map(json.loads, records)) == expected

    assert (
        run(
            "watch",
            job="traffic",
            topic=topic,
            models=models,
            output=tmp_path / "watch",
        )
        == 0
    )
    assert pd.read_parquet(tmp_path / "watch" / "hourly_traffic")[
        ["n_messages", "n_alerts"]
    ].sum().tolist() == [6, 2]


def test_remaining_streaming_commands_match_sql(spark, tmp_path, awkward_data):
    topic, models, trees, history = (
        table_path(awkward_data, name)
        for name in ("txn_messages", "saved_models", "saved_trees", "card_txns")
    )
    AlertStore(spark, str(tmp_path)).deliver(
        read_table(spark, awkward_data, "prior_alerts"), "prior", "import"
    )

    def assert_output_matches(table: str, sql: str, command: str, **options) -> None:
        assert run(command, output=tmp_path / command, **options) == 0
        expected = run_sql(sql, awkward_data)
        actual_df = spark.read.parquet(str(tmp_path / command / table)).select(
            expected.column_names
        )
        assert_same_rows(actual_df, expected)

    assert_output_matches(
        "txn_messages.parquet", streams.STREAM_SOURCE_SQL, "archive-stream", topic=topic
    )
    assert_output_matches(
        "quarantine", streams.STREAM_QUARANTINE_SQL, "quarantine-stream", topic=topic
    )
    assert_output_matches(
        "versioned_alerts",
        streams.STREAM_MODEL_ROLLOVER_SQL,
        "replay-stream",
        topic=topic,
        models=models,
    )
    assert_output_matches(
        "anomalies",
        streams.STREAM_ANOMALIES_SQL,
        "watch-anomalies",
        topic=topic,
        trees=trees,
        history=history,
    )
    file_alerts_dir = str(tmp_path / "files")
    payment_alerts_dir = str(tmp_path / "payments")
    assert (
        run("watch-uploads", data=awkward_data, models=models, output=file_alerts_dir)
        == 0
    )
    assert_same_rows(
        read_file_alerts(spark, file_alerts_dir),
        run_sql(streams.STREAM_UPLOAD_ALERTS_SQL, awkward_data),
    )
    assert (
        run(
            "merge-alerts",
            topic=topic,
            models=models,
            store=tmp_path,
            output=payment_alerts_dir,
        )
        == 0
    )
    assert_same_rows(
        read_payment_alerts(spark, payment_alerts_dir),
        run_sql(streams.STREAM_ALERT_UPSERT_SQL, awkward_data),
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_published_messages_preserve_uploaded_values_exactly(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lines = run_sql(
        f"{uploads.CSV_INGEST_SQL} ORDER BY upload_id, line_no", data_dir
    ).to_pylist()
    for message, line in zip(
        sorted(uploads.publish_messages(spark, data_dir).collect()), lines, strict=True
    ):
        payload = json.loads(message.payload)
        assert [payload[name] for name in FEATURE_NAMES] == [
            line[column] for column in FEATURES
        ]
        assert payload.get("Class", "absent") == (
            "absent" if line["is_fraud"] is None else line["is_fraud"]
        )
        assert all(
            message[column] == line[column]
            for column in message.asDict().keys() - {"payload"}
        )


def test_history_round_trips_through_message_encoding(spark, awkward_data):
    parsed_df = filter_valid_messages(
        parse_messages(encode_messages(spark, awkward_data))
    ).select(*FEATURES, "is_fraud")
    history_sql = f"SELECT {inputs.FEATURE_COLUMNS_SQL}, if(is_fraud IN (0, 1), is_fraud, NULL) AS is_fraud FROM {inputs.SCORABLE_SQL}"
    assert_same_rows(parsed_df, run_sql(history_sql, awkward_data))


def test_load_files_overwrites_table_on_rerun(spark, tmp_path, upload):
    for _ in range(2):
        assert run("load-files", uploads=upload, output=tmp_path / "output") == 0
    assert sorted(pd.read_parquet(tmp_path / "output" / "payments").amount) == [
        50,
        150,
        250,
    ]


def test_clean_history_writes_each_row_to_exactly_one_table(
    spark, tmp_path, awkward_data
):
    assert (
        run(
            "clean-history",
            history=table_path(awkward_data, "card_txns"),
            output=tmp_path,
        )
        == 0
    )
    valid_ids, quarantined_ids = (
        pd.read_parquet(tmp_path / name).txn_id.tolist()
        for name in ("usable", "quarantine")
    )
    assert sorted(valid_ids) == by_hand.load_valid_history(awkward_data)[0].tolist()
    assert sorted(valid_ids + quarantined_ids) == list(range(1, 601))


def test_query_command_writes_catalog_query_result(spark, tmp_path, tiny_data):
    assert run("query", name="roc_curve", data=tiny_data, output=tmp_path) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "roc_curve")),
        run_sql(evaluation.ROC_CURVE_SQL, tiny_data),
    )


def test_report_contains_all_tables_and_is_overwritten_on_rerun(
    spark, tmp_path, tiny_data, awkward_data
):
    for data_dir in (tiny_data, awkward_data):
        history = table_path(data_dir, "card_txns")
        models = table_path(data_dir, "saved_models")
        assert run("write-report", history=history, models=models, output=tmp_path) == 0

    for name, sql in {
        "roc_curve": evaluation.ROC_CURVE_SQL,
        "confusion_matrix": evaluation.CONFUSION_MATRIX_SQL,
        "amount_histogram": reports.AMOUNT_HISTOGRAM_SQL,
        "amount_density": reports.AMOUNT_DENSITY_SQL,
    }.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), run_sql(sql, awkward_data)
        )
    (summary,) = run_sql(reports.MODEL_REPORT_SQL, awkward_data).to_pylist()
    assert [path.read_text() for path in tmp_path.glob("auc/*.txt")] == [
        summary["auc_text"] + "\n"
    ]

    ranked_sql = f"""SELECT feature AS Feature, importance AS Importance
        FROM ({reports.FEATURE_IMPORTANCE_SQL}) ORDER BY importance_rank"""
    assert (
        read_csv(tmp_path / "feature_importance").to_dict("records")
        == run_sql(ranked_sql, awkward_data).to_pylist()
    )

    anomaly_report = read_csv(tmp_path / "anomalies")
    assert list(anomaly_report.columns) == [*FEATURE_NAMES, "Class", "Anomaly"]
    assert (
        len(anomaly_report) == inputs.read_scorable_history(spark, awkward_data).count()
    )
    assert dict(pd.read_parquet(tmp_path / "anomaly_counts").values) == dict(
        anomaly_report.Anomaly.value_counts()
    )


def test_feature_importance_ranks_in_spark_and_breaks_ties_by_name(spark, tmp_path):
    weights = (0.0, -2.0, 2.0, *[0.0] * 7, 2.0, *[-0.0] * 19)
    model = replace(samples.make_amount_model(), coefficients=weights)
    save_model(spark, model, f"{tmp_path}/saved_models.parquet", BALANCED)
    ranked_df = reports.feature_importance(spark, str(tmp_path))
    assert (
        all("saved_models" in name for name in ranked_df.inputFiles())
        and ranked_df.inputFiles()
    )
    assert [row.feature for row in ranked_df.orderBy("importance_rank").take(5)] == [
        "V1",
        "V10",
        "V2",
        "Amount",
        "Time",
    ]


def test_export_model_overwrites_previous_export_and_round_trips(
    spark, tmp_path, awkward_data
):
    for trainer in (STANDARD, BALANCED):
        assert (
            run(
                "export-model",
                trainer=trainer,
                models=f"{awkward_data}/saved_models.parquet",
                output=tmp_path,
            )
            == 0
        )
        saved = inputs.load_active_model(spark, awkward_data, trainer)
        imported = load_mllib_model(f"{tmp_path}/scaler", f"{tmp_path}/classifier")
        assert (imported.scaler, imported.coefficients, imported.intercept) == (
            saved.scaler,
            saved.coefficients,
            saved.intercept,
        )


def test_retrain_scores_topic_with_new_model_and_files_with_existing_model(
    spark, tiny_data
):
    balanced, standard = sorted(training.retrain_and_score(spark, tiny_data).collect())
    existing_models = load_models(spark, table_path(tiny_data, "saved_models"))
    assert standard.model_id == existing_models[-1].model_id + 1
    assert (
        tuple(balanced.coefficients)
        == inputs.load_active_model(spark, tiny_data, BALANCED).coefficients
    )
    for row, payments_sql in (
        (balanced, inputs.UPLOADED_PAYMENTS_SQL),
        (standard, inputs.TOPIC_PAYMENTS_SQL),
    ):
        features = (
            run_sql(
                f"SELECT {inputs.FEATURE_COLUMNS_SQL} FROM {payments_sql}", tiny_data
            )
            .to_pandas()
            .to_numpy()
        )
        model = Model(
            Scaler(FEATURE_NAMES, row.means, row.stds), row.coefficients, row.intercept
        )
        flagged = features[by_hand.margins(model, features) > 0]
        assert row[-3:] == pytest.approx(
            (len(features), len(flagged), flagged[:, -1].sum())
        )


def test_standard_model_minimises_objective_on_training_set(spark, small_data):
    ids, features, labels = by_hand.load_valid_history(small_data)
    predictions = (
        training.train_standard(spark, small_data).toPandas().sort_values("txn_id")
    )
    is_train = (predictions.subset == "train").to_numpy()
    assert (
        predictions.txn_id.tolist() == ids.tolist()
        and is_train.mean() == pytest.approx(0.8, abs=0.02)
    )
    assert (
        set(predictions.fold[is_train]) == {0, 1, 2}
        and predictions.fold[~is_train].isna().all()
    )

    ((reg_param, l1_ratio),) = set(zip(predictions.reg_param, predictions.elastic_net))
    design_matrix = np.c_[
        features[is_train] / features[is_train].std(axis=0, ddof=1),
        np.ones(is_train.sum()),
    ]
    probs = predictions.probability[is_train].to_numpy()
    weights = np.linalg.lstsq(design_matrix, np.log(probs / (1 - probs)))[0].round(10)
    gradient = (
        design_matrix.T @ (probs - labels[is_train]) / is_train.sum()
        + reg_param * (1 - l1_ratio) * weights
    )[:-1]
    assert (
        np.abs(gradient + reg_param * l1_ratio * np.sign(weights[:-1]))[
            weights[:-1] != 0
        ].max()
        < 1e-7
    )
    assert (
        by_hand.auc(predictions.probability[~is_train].to_numpy(), labels[~is_train])
        > 0.8
    )


def test_balanced_model_is_close_to_reference_fit(spark, small_data):
    _, features, labels = by_hand.load_valid_history(small_data)
    predictions = (
        training.train_balanced(spark, small_data).toPandas().sort_values("txn_id")
    )
    is_train = (predictions.subset == "train").to_numpy()
    assert (~is_train).sum() == -(-len(labels) // 5)
    (c_value,) = set(predictions.c_value)
    expected_probs = by_hand.sigmoid(
        by_hand.fit_oversampled(features[is_train], labels[is_train], c_value)(features)
    )
    assert np.abs(predictions.probability - expected_probs).mean() < 0.015


def test_train_and_report_metrics_match_both_saved_models(spark, tiny_data):
    _, features, labels = by_hand.load_valid_history(tiny_data)
    balanced, standard = sorted(training.train_and_report(spark, tiny_data).collect())
    assert not any(standard.means) and all(balanced.means)
    for row in (balanced, standard):
        margins = row.intercept + (
            (features - row.means) / row.stds * row.coefficients
        ).sum(axis=1)
        assert (row.n_rows, row.n_frauds, row.n_flagged) == (
            len(labels),
            labels.sum(),
            (margins > 0).sum(),
        )
        assert row.auc == pytest.approx(by_hand.auc(margins, labels))


@pytest.mark.parametrize("data", ["tiny_data", "awkward_data"])
def test_retrain_deduplicates_labelled_messages(spark, tmp_path, request, data):
    data_dir = request.getfixturevalue(data)
    _, features, labels = by_hand.load_valid_history(data_dir)
    distinct_sql = f"SELECT DISTINCT {inputs.FEATURE_COLUMNS_SQL}, is_fraud FROM {inputs.TOPIC_PAYMENTS_SQL} WHERE is_fraud IS NOT NULL"
    train_rows = np.r_[
        np.c_[features, labels], run_sql(distinct_sql, data_dir).to_pandas().to_numpy()
    ]

    terms = training.retrain_with_stream_labels(spark, data_dir).collect()
    assert {(term.history_rows, term.message_rows) for term in terms} == {
        (len(labels), len(train_rows) - len(labels))
    }
    assert [term["std"] for term in terms] == pytest.approx(
        [*train_rows[:, :-1].std(axis=0, ddof=1), None]
    )

    history = table_path(data_dir, "card_txns")
    topic = table_path(data_dir, "txn_messages")
    assert run("retrain", history=history, topic=topic, models=tmp_path) == 0
    expected = by_hand.fit_ridge(train_rows[:, :-1], train_rows[:, -1], 0.01, ddof=1)(
        features
    )
    assert by_hand.margins(
        load_model(spark, str(tmp_path), STANDARD), features
    ) == pytest.approx(expected, abs=1e-5)
