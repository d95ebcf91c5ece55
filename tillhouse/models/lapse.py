"""Churn prediction for active customers."""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.errors import DataCheckError
from tillhouse.functions.keys import CUSTOMER
from tillhouse.models.histories import build_customer_histories, features
from tillhouse.sources.scratch import materialized


def score_holdout_churn_risk(
    lines: DataFrame, prior_day: date, weeks: int, max_iter: int
) -> DataFrame:
    """Train on churn among customers active ``weeks`` weeks ago, and score the holdout set."""
    active = _label_active_customers(lines, [prior_day - timedelta(weeks=weeks)], weeks)
    scored = _fit_and_score(
        active.filter("held_out"), active.filter("NOT held_out"), max_iter
    )
    return scored.select(CUSTOMER, "recency_days", "lapsed", "lapse_probability")


def score_current_churn_risk(
    lines: DataFrame, prior_day: date, weeks: int, max_iter: int
) -> DataFrame:
    """Train the churn model without a holdout, and score customers active as of ``prior_day``."""
    active = _label_active_customers(
        lines, [prior_day - timedelta(weeks=weeks), prior_day], weeks
    )
    is_current = col("cutoff_dt") == prior_day
    scored = _fit_and_score(
        active.filter(is_current), active.filter(~is_current), max_iter
    )
    return scored.select(CUSTOMER, "recency_days", "lapse_probability")


def _label_active_customers(
    lines: DataFrame, cutoffs: list[date], weeks: int
) -> DataFrame:
    return materialized(
        build_customer_histories(lines, cutoffs, weeks, "selling_retail_amt")
        .filter(col("recency_days") < 7 * weeks)
        .withColumn("lapsed", (col("future_days") == 0).cast("int"))
    )


def _fit_and_score(
    scoring_df: DataFrame, training_df: DataFrame, max_iter: int
) -> DataFrame:
    """Fit a logistic regression by IRLS, which needs few passes, and score ``scoring_df``."""
    if training_df.isEmpty():
        raise DataCheckError("there are no active customers to learn from")
    stages = [
        VectorAssembler(inputCols=list(features()), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial",
            labelCol="lapsed",
            regParam=0.05,
            maxIter=max_iter,
            tol=1e-4,
        ),
    ]
    scored = Pipeline(stages=stages).fit(training_df).transform(scoring_df)
    # Round because the last digits depend on the floating-point summation order during fitting.
    return scored.withColumn("lapse_probability", F.round("prediction", 6))
