"""Test training, reporting and scoring with custom features instead of the default 30. All files are synthetic."""

import csv
import json
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.running import read_csv, run
from txnrisk.model import BALANCED, STANDARD, Model, Penalty, Scaler
from txnrisk.operators import datasets
from txnrisk.operators.messages import parse_messages
from txnrisk.plans.datasets import train_datasets
from txnrisk.queries.training import train_any_columns
from txnrisk.schema import FEATURE_NAMES, column_of, get_feature_names
from txnrisk.sources.models import load_model, save_model
from txnrisk.sources.tables import table_path
from txnrisk.workspace import small_table

FEATURE_LISTS = [
    ("score", "Score", "", "fx.rate", "V2"),
    (*FEATURE_NAMES, "Velocity", "Âge"),
]


def make_labelled_table(names: tuple[str, ...]) -> tuple[pd.DataFrame, np.ndarray]:
    """Generate random payments and labels, with the last feature strongly predictive of fraud."""
    rng = np.random.default_rng(1)
    labels = (rng.random(400) < 0.2).astype(int)
    table = pd.DataFrame(rng.normal(size=(400, len(names))), columns=names)
    table[names[-1]] += 3 * labels
    return table, labels


def test_arbitrary_feature_names_map_to_unique_columns():
    names = (
        "Time",
        "time_s",
        "v1",
        "V1",
        "",
        "part",
        "a_b",
        "a`b.c %41",
        "É",
        "é",
        "input_x",
    )
    assert get_feature_names(["txn_id", *map(column_of, names), "part"]) == names
    assert len({column_of(name).lower() for name in names}) == len(names)


@pytest.mark.parametrize("extra", [{}, {"note": {"nested": "Infinity"}}])
def test_parse_messages_supports_arbitrary_feature_names(spark, extra):
    names = ("v1", "V1", "class", "", "a`b.c", "_unparsed", "value0")
    payload = json.dumps(
        {name: i + 0.5 for i, name in enumerate(names)} | {"Class": 1} | extra
    ).encode()
    row = parse_messages(
        small_table(spark, [(payload,)], "payload binary"), names
    ).first()
    assert [row[column_of(name)] for name in names] == [
        i + 0.5 for i in range(len(names))
    ]
    assert (row.is_fraud, row.reason) == (1, None)


@pytest.mark.parametrize("names", FEATURE_LISTS)
def test_train_report_and_score_with_custom_features(spark, tmp_path, names):
    table, labels = make_labelled_table(names)
    table.assign(Class=labels).to_csv(tmp_path / "history.csv", index=False)
    models = tmp_path / "models"
    report = tmp_path / "report"

    assert (
        run("train", history=tmp_path / "history.csv", models=models, output=report)
        == 0
    )
    model = load_model(spark, str(models), BALANCED)
    margins = by_hand.margins(model, table[list(model.feature_names)].to_numpy())
    assert sorted(model.feature_names) == sorted(names)
    assert (
        0.95
        < pd.read_parquet(report / "summary").auc.item()
        == pytest.approx(by_hand.auc(margins, labels))
    )
    assert read_csv(report / "feature_importance").Feature.iloc[0] == names[-1]
    assert read_csv(report / "anomalies").shape == (400, len(names) + 2)
    assert (report / "amount_histogram").exists() == ("Amount" in names)

    assert (
        run(
            "score-files",
            uploads=tmp_path / "history.csv",
            models=models,
            output=tmp_path / "out",
        )
        == 0
    )
    assert sorted(pd.read_parquet(tmp_path / "out" / "flagged_lines").line_no) == list(
        np.flatnonzero(margins > 0) + 2
    )


@pytest.mark.parametrize("names", FEATURE_LISTS)
def test_load_publish_retrain_and_score_stream_with_custom_features(
    spark, tmp_path, names
):
    table, labels = make_labelled_table(names)
    history, upload, models, topic = (
        tmp_path / name for name in ("history.csv", "upload.csv", "models", "topic")
    )
    table.assign(Class=labels)[:300].to_csv(history, index=False)
    table.assign(Class=labels)[300:].to_csv(upload, index=False)
    zeros = (0.0,) * len(names)
    feature_options = {"features-of": models}
    save_model(
        spark,
        Model(Scaler(names, zeros, zeros), zeros, 0.0, Penalty()),
        str(models),
        STANDARD,
    )

    assert (
        run("load-files", uploads=upload, output=tmp_path / "loaded", **feature_options)
        == 0
    )
    assert (
        get_feature_names(pd.read_parquet(tmp_path / "loaded" / "payments").columns)
        == names
    )
    assert (
        run(
            "publish",
            uploads=upload,
            topic=topic,
            output=tmp_path / "published",
            **feature_options,
        )
        == 0
    )
    assert (
        run(
            "quarantine-stream",
            topic=topic,
            output=tmp_path / "checked",
            **feature_options,
        )
        == 0
    )
    assert pd.read_parquet(tmp_path / "checked" / "quarantine").empty

    assert run("retrain", history=history, topic=topic, models=models) == 0
    model = load_model(spark, str(models), STANDARD)
    assert sorted(model.feature_names) == sorted(names)
    values = table[list(model.feature_names)].to_numpy()
    assert model.scaler.stds == pytest.approx(values.std(axis=0, ddof=1))
    assert run("score-stream", topic=topic, models=models, output=tmp_path / "out") == 0
    assert (
        0
        < len(read_csv(tmp_path / "out/alerts/channel=stream"))
        == (by_hand.margins(model, values[300:]) > 0).sum()
    )


def reference_datasets(data_dir: str) -> dict[int, pd.DataFrame]:
    """Group valid upload rows by column set and return the datasets that contain both classes."""
    uploads_by_schema = defaultdict(dict)
    lines = (
        pd.read_parquet(table_path(data_dir, "upload_lines"))
        .dropna()
        .sort_values("line_no")
    )
    for upload_id, upload_lines in lines.groupby("upload_id"):
        texts = (
            text.removeprefix("\N{BYTE ORDER MARK}") for text in upload_lines.line_text
        )
        names, *rows = (
            [field.strip(" ") for field in next(csv.reader([text]))] for text in texts
        )
        if (
            upload_lines.line_no.min() == 1
            and "Class" in names
            and 1 < len(names) == len(set(names))
        ):
            table = pd.DataFrame(
                [row for row in rows if len(row) == len(names)], columns=names
            )
            table = table.apply(pd.to_numeric, errors="coerce").astype(float)
            uploads_by_schema[frozenset(names)][upload_id] = table[
                np.isfinite(table).all(axis=1) & table.Class.isin([0, 1])
            ]
    tables = {
        min(uploads): pd.concat(uploads.values())
        for uploads in uploads_by_schema.values()
    }
    return {
        dataset_id: table
        for dataset_id, table in tables.items()
        if table.Class.nunique() == 2
    }


@pytest.mark.parametrize(
    ("data", "limit"),
    [("small_data", 10**6), ("awkward_data", 100), ("empty_data", 100)],
)
def test_single_task_and_distributed_fits_match_reference(
    spark, request, monkeypatch, data, limit
):
    monkeypatch.setattr(datasets, "MAX_VALUES_PER_TASK", limit)
    monkeypatch.setattr(datasets, "MAX_BROADCAST_VALUES", limit // 10)
    data_dir = request.getfixturevalue(data)
    expected = reference_datasets(data_dir)
    terms = train_any_columns(spark, data_dir).toPandas()
    assert set(terms.dataset_id) == set(expected) and bool(expected) == (
        data != "empty_data"
    )
    for dataset_id, dataset_terms in terms.groupby("dataset_id"):
        table = expected[dataset_id]
        features = table[dataset_terms.feature].to_numpy()
        labels = table.Class.to_numpy()
        assert sorted([*dataset_terms.feature, "Class"]) == sorted(
            table.columns
        ) and set(dataset_terms.n_rows) == {len(table)}
        assert dataset_terms["std"].to_numpy() == pytest.approx(
            features.std(axis=0, ddof=1)
        )
        nonconstant_features = features[:, dataset_terms["std"] > 0]
        margins = by_hand.fit_ridge(nonconstant_features, labels, 0.01, ddof=1)(
            nonconstant_features
        )
        unscaled_weights = (dataset_terms.coefficient / dataset_terms["std"]).fillna(0)
        assert features @ unscaled_weights + dataset_terms.intercept.iloc[
            0
        ] == pytest.approx(margins, abs=1e-5)
        objective = (
            by_hand.mean_log_loss(margins, labels)
            + 0.01 * (dataset_terms.coefficient**2).sum() / 2
        )
        assert (
            dataset_terms.objective.iloc[0],
            dataset_terms.auc.iloc[0],
        ) == pytest.approx((objective, by_hand.auc(margins, labels)))


def test_invalid_inputs_are_rejected_with_a_reason(spark, tmp_path):
    files = [
        "x,Class,\n1,0,5\n3,1,5\n1\nNaN,0,5\n2,7,5",
        ",x,Class\n5,4,1.0",
        "X,Class\n1,0",
    ]
    files += ["x,x,Class", "x", "Class"]
    (tmp_path / "in").mkdir()
    for i, text in enumerate(files):
        (tmp_path / "in" / f"{i}.csv").write_text(text)
    terms = train_datasets(
        spark, str(tmp_path / "in"), str(tmp_path / "models"), str(tmp_path)
    ).collect()
    assert sorted(
        (row.feature, row.coefficient > 0, row.n_rows, row.auc) for row in terms
    ) == [
        ("", False, 3, 1.0),
        ("x", True, 3, 1.0),
    ]

    def read_reasons(name: str) -> list[str]:
        return sorted(pd.read_parquet(tmp_path / name).reason)

    assert read_reasons("unused_uploads") == [
        "no_feature",
        "no_label",
        "repeated_column",
    ]
    assert read_reasons("rejected_lines") == ["bad_label", "bad_value", "field_count"]
    assert ["both classes" in reason for reason in read_reasons("unused_datasets")] == [
        True
    ]
    assert pd.read_parquet(tmp_path / "dataset_importance").sort_values(
        "importance_rank"
    ).feature.tolist() == ["x", ""]
