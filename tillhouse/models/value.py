"""Models that predict a customer's margin over the horizon from their past year of activity."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    percentile_approx,
    stddev_pop,
    when,
)

from tillhouse.errors import DataCheckError, InputError
from tillhouse.functions.measures import safe_divide
from tillhouse.models.histories import features
from tillhouse.sources.tables import StoredTable

# A Tweedie model with a log link suits a target that is often zero and otherwise skewed.
_TWEEDIE_PARAMS = {"family": "tweedie", "linkPower": 0.0, "tol": 1e-4}

# Estimator class and hyperparameters of each candidate model, keyed by name.
CANDIDATES: Mapping[str, tuple[type, dict[str, Any]]] = {
    "tweedie": (
        GeneralizedLinearRegression,
        {**_TWEEDIE_PARAMS, "variancePower": 1.5, "regParam": 0.01},
    ),
    "tweedie_shrunk": (
        GeneralizedLinearRegression,
        {**_TWEEDIE_PARAMS, "variancePower": 1.5, "regParam": 0.3},
    ),
    "tweedie_near_poisson": (
        GeneralizedLinearRegression,
        {**_TWEEDIE_PARAMS, "variancePower": 1.1, "regParam": 0.01},
    ),
    "boosted_trees": (GBTRegressor, {"maxDepth": 3, "stepSize": 0.2, "seed": 1}),
}
DEFAULT_CANDIDATE = "tweedie"


def get_feature_names(limit: int) -> list[str]:
    """Return the names of the first ``limit`` features."""
    return list(features())[:limit]


@dataclass(frozen=True)
class ValueModel:
    """A fitted model, with the name of its kind and the features that it was trained on."""

    candidate: str
    features: list[str]
    fitted: PipelineModel

    @classmethod
    def train(
        cls,
        training_df: DataFrame,
        feature_names: list[str],
        candidate: str,
        max_iter: int,
    ) -> Self:
        """Fit to ``future_value``, clipped at zero because Tweedie needs non-negative labels."""
        if training_df.isEmpty():
            raise DataCheckError("there are no customers to learn from")
        estimator_cls, hyperparams = CANDIDATES[candidate]
        stages = [
            VectorAssembler(inputCols=feature_names, outputCol="features"),
            estimator_cls(maxIter=max_iter, **hyperparams),
        ]
        label = greatest(col("future_value").cast("double"), lit(0.0))
        fitted = Pipeline(stages=stages).fit(training_df.withColumn("label", label))
        return cls(candidate, feature_names, fitted)

    @classmethod
    def load(cls, table: StoredTable, feature_names: list[str]) -> Self:
        """The model that was stored last. Fails unless it was trained on these features."""
        if not table.exists():
            raise InputError(f"no finished model at {table.path}")
        notes = table.notes()
        if notes["features"] != feature_names:
            raise InputError(
                f"the stored model was trained on {notes['features']}, not on {feature_names}"
            )
        fitted = PipelineModel.load(f"{table.workspace}/{notes['folder']}")
        return cls(notes["candidate"], feature_names, fitted)

    def save(self, table: StoredTable, metrics: DataFrame, **notes: Any) -> None:
        """Save the model alongside its metrics table. Writing that table commits the model."""
        model_dir = f"models/{uuid4().hex}"
        self.fitted.save(f"{table.workspace}/{model_dir}")
        metadata = {
            "candidate": self.candidate,
            "features": self.features,
            "folder": model_dir,
        }
        table.replace(metrics, **metadata, **notes)

    def predict(self, histories: DataFrame) -> DataFrame:
        """Add ``predicted_margin``, rounded because the last digits vary with summation order."""
        margin = F.round("prediction", 6).alias("predicted_margin")
        return self.fitted.transform(histories).select(*histories.columns, margin)


def compute_error_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compare prediction error with a baseline that carries last year's margin forward.

    Mean errors exclude the top 1% by past margin, as a single house card would dominate them.
    """
    actual, predicted, baseline = (
        col(name).cast("double")
        for name in ("future_value", "predicted_margin", "past_value")
    )
    is_inlier = baseline <= predictions.agg(percentile_approx(baseline, 0.99)).scalar()
    log_actual = asinh(actual)
    log_predicted = asinh(predicted)
    stddev_product = stddev_pop(log_actual) * stddev_pop(log_predicted)
    return (
        predictions.withColumn("ordinary", is_inlier)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("customers"),
            avg(when(col("ordinary"), F.abs(predicted - actual))).alias("mean_error"),
            avg(when(col("ordinary"), F.abs(baseline - actual))).alias(
                "carry_forward_error"
            ),
            safe_divide(covar_pop(log_actual, log_predicted), stddev_product).alias(
                "log_correlation"
            ),
        )
    )
