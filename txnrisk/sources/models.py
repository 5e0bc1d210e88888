"""Versioned model store. Each model is one Parquet row, keeping its classifier, scaler and feature names together."""

from __future__ import annotations

from dataclasses import asdict, astuple
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import MissingInputError, TxnRiskError
from txnrisk.model import Model, Penalty, Scaler
from txnrisk.sources.appending import append_files, claimed_number
from txnrisk.sources.outputs import OutputFolder
from txnrisk.sources.tables import SCHEMAS
from txnrisk.workspace import exists, require_path, small_table

# Models are embedded in the query plans sent to executors, at about 1 kB each.
MAX_MODELS = 10_000

_SCALER_SCHEMA = "feature_names array<string>, means array<double>, stds array<double>"


def _row_to_scaler(row: Row) -> Scaler:
    return Scaler(tuple(row.feature_names), tuple(row.means), tuple(row.stds))


def _row_to_model(row: Row) -> Model:
    penalty = Penalty(**row.params.asDict()) if row.params else Penalty()
    coefficients = tuple(row.coefficients)
    return Model(
        _row_to_scaler(row),
        coefficients,
        row.intercept,
        penalty,
        row.trainer,
        row.model_id,
        row.saved_at,
    )


def read_model_store(spark: SparkSession, path: str) -> DataFrame:
    """Read all saved models, taking `trainer` from the data column or, if null, the `trainer=` partition folder."""
    reader = spark.read.schema(SCHEMAS["saved_models"]).option(
        "recursiveFileLookup", True
    )
    trainer_from_path = F.nullif(
        F.regexp_extract("_metadata.file_path", r"/trainer=([^/]+)/[^/]+$", 1),
        F.lit(""),
    )
    df = reader.parquet(require_path(spark, "saved_models table", path))
    return df.withColumn("trainer", F.coalesce("trainer", trainer_from_path)).dropna(
        subset=["trainer", "model_id"]
    )


def _load_latest_models(
    spark: SparkSession, path: str, trainer: str | None, limit: int
) -> list[Model]:
    df = read_model_store(spark, path)
    rows = (
        (df.filter(F.col("trainer") == trainer) if trainer else df)
        .orderBy(F.desc("model_id"))
        .take(limit)
    )
    if not rows:
        raise MissingInputError(
            f"There is no {trainer or 'saved'} model at {path}; train one first."
        )
    return [_row_to_model(row) for row in rows]


def load_model(spark: SparkSession, path: str, trainer: str) -> Model:
    """Load the trainer's active model, which is its latest version."""
    return _load_latest_models(spark, path, trainer, 1)[0]


def load_models(
    spark: SparkSession, path: str, trainer: str | None = None
) -> list[Model]:
    """Load all saved models in ascending version order, optionally filtered by trainer."""
    models = _load_latest_models(spark, path, trainer, MAX_MODELS + 1)
    if len(models) > MAX_MODELS:
        raise TxnRiskError(
            f"{path} holds more than {MAX_MODELS} models; move old versions elsewhere."
        )
    return models[::-1]


def saved_row(spark: SparkSession, path: str, model: Model) -> DataFrame:
    """Return the model store row that `model` was loaded from."""
    return read_model_store(spark, path).filter(
        (F.col("model_id") == model.model_id) & (F.col("trainer") == model.trainer)
    )


def save_model(spark: SparkSession, model: Model, path: str, trainer: str) -> None:
    """Append a model to the store as the next version, making it the trainer's active model.

    The save atomically adds one file and deletes nothing: the other trainer's model stays active, and previous
    versions remain available for scoring older messages. Concurrent saves get distinct versions.
    """
    latest_version = (
        read_model_store(spark, path).agg(F.max("model_id")).first()[0]
        if exists(spark, path)
        else 0
    )
    model_fields = (
        *astuple(model.scaler),
        model.coefficients,
        model.intercept,
        asdict(model.penalty),
    )
    with claimed_number(
        spark, f"{path.rstrip('/')}/_versions", (latest_version or 0) + 1
    ) as version:
        row = (version, trainer, datetime.now(UTC).replace(tzinfo=None), *model_fields)
        append_files(
            small_table(spark, [row], SCHEMAS["saved_models"]).coalesce(1), path
        )


def save_scaler(spark: SparkSession, scaler: Scaler, folder: str) -> None:
    """Save a standalone scaler with its feature names."""
    OutputFolder(folder).write_table(
        "scaler", small_table(spark, [astuple(scaler)], _SCALER_SCHEMA)
    )


def load_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Load a scaler written by `save_scaler`."""
    path = require_path(spark, "scaler", OutputFolder(folder).path("scaler"))
    return _row_to_scaler(spark.read.schema(_SCALER_SCHEMA).parquet(path).first())
