"""Model import and export in Spark's native format, for interoperability with MLlib-only applications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from txnrisk.errors import TxnRiskError
from txnrisk.functions.scoring import DEFAULT_THRESHOLD
from txnrisk.model import Model, Penalty, Scaler
from txnrisk.schema import FEATURE_NAMES, LABEL_NAME, column_of
from txnrisk.sources.outputs import OutputFolder

# Input and output vector columns of the exported scaler.
RAW_VECTOR = "features"
SCALED_VECTOR = "scaledFeatures"


def load_mllib_model(
    scaler_path: str, classifier_path: str, feature_names: Sequence[str] = FEATURE_NAMES
) -> Model:
    """Load an MLlib `StandardScalerModel` and the `LogisticRegressionModel` fitted on its output as one `Model`."""
    scaler = StandardScalerModel.load(scaler_path)
    classifier = LogisticRegressionModel.load(classifier_path)
    n_features = len(feature_names)
    if not len(scaler.std) == classifier.numFeatures == n_features:
        raise TxnRiskError(
            f"The scaler and the classifier must both have {n_features} features."
        )
    means = (
        scaler.mean.toArray().tolist() if scaler.getWithMean() else [0.0] * n_features
    )
    stds = scaler.std.toArray().tolist() if scaler.getWithStd() else [1.0] * n_features
    return Model(
        Scaler(tuple(feature_names), tuple(means), tuple(stds)),
        tuple(classifier.coefficients.toArray().tolist()),
        classifier.intercept,
        Penalty(classifier.getRegParam(), classifier.getElasticNetParam()),
    )


def save_mllib_model(spark: SparkSession, model: Model, folder: str) -> tuple[str, str]:
    """Export a model to `scaler` and `classifier` under `folder`, overwriting any earlier export; return both paths.

    No fitting is done. PySpark has no constructors for fitted MLlib models, so the JVM constructors are called.
    """
    stds, means, coefficients = (
        _py2java(spark.sparkContext, Vectors.dense(values))
        for values in (model.scaler.stds, model.scaler.means, model.coefficients)
    )
    ml = spark._jvm.org.apache.spark.ml
    scaler = StandardScalerModel(ml.feature.StandardScalerModel("scaler", stds, means))
    scaler.setInputCol(RAW_VECTOR).setOutputCol(SCALED_VECTOR).set(
        scaler.withMean, any(model.scaler.means)
    )
    java_model = ml.classification.LogisticRegressionModel(
        "classifier", coefficients, float(model.intercept)
    )
    classifier = (
        LogisticRegressionModel(java_model)
        .setFeaturesCol(SCALED_VECTOR)
        .setThreshold(DEFAULT_THRESHOLD)
    )
    classifier.set(classifier.labelCol, LABEL_NAME)
    classifier.set(classifier.regParam, model.penalty.reg_param or 0.0)
    classifier.set(classifier.elasticNetParam, model.penalty.elastic_net or 0.0)
    paths = OutputFolder(folder).path("scaler"), OutputFolder(folder).path("classifier")
    for stage, path in zip((scaler, classifier), paths):
        stage.write().overwrite().save(path)
    return paths


def score_with_mllib(
    payments: DataFrame,
    scaler_path: str,
    classifier_path: str,
    feature_names: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Score payments with MLlib, adding `margin` and `prediction` columns. Features must be finite."""
    vectors = VectorAssembler(
        inputCols=list(map(column_of, feature_names)), outputCol=RAW_VECTOR
    ).transform(payments)
    scaled = StandardScalerModel.load(scaler_path).transform(vectors)
    scored = LogisticRegressionModel.load(classifier_path).transform(scaled)
    return scored.select(
        *payments.columns,
        vector_to_array(scored["rawPrediction"])[1].alias("margin"),
        "prediction",
    )
