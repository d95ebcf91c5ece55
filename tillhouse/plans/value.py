"""Jobs that measure and predict customer value."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from tillhouse.config import DEFAULTS, RunConfig
from tillhouse.functions.keys import CUSTOMER, RECEIPT
from tillhouse.models import markov, repeat_buying
from tillhouse.models.histories import build_customer_histories
from tillhouse.models.value import (
    CANDIDATES,
    DEFAULT_CANDIDATE,
    ValueModel,
    compute_error_metrics,
    get_feature_names,
)
from tillhouse.operators import features, value
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ranking import with_quantile_bands
from tillhouse.plans.datasets import (
    CORE,
    get_core_between,
    load_member_lines,
    load_member_totals,
    get_status_rules,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialized
from tillhouse.sources.warehouse import Warehouse

_TUNING_TABLE = "value_model_tuning"


def customer_value_features(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write recency, cadence, spend, margin, breadth and promo features for in-scope customers."""
    warehouse = Warehouse(spark, data_dir, config)
    in_scope_from = get_status_rules(config).in_scope_from
    features_df = features.build_value_features(
        CORE.rows(warehouse), config.prior_day, in_scope_from
    )
    return warehouse.publish("customer_value_features", features_df)


def value_training_set(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    cutoffs: Sequence[date] = (),
) -> DataFrame:
    """Write point-in-time training examples for each cutoff.

    Features come from the year before the cutoff, and labels from the horizon after it.
    """
    warehouse = Warehouse(spark, data_dir, config)
    examples = features.build_training_examples(
        CORE.rows(warehouse),
        cutoffs or _get_training_cutoffs(config),
        config.horizon_weeks,
        config.core_window,
    )
    return warehouse.publish("value_training_set", examples, partition_by="cutoff_dt")


def value_feature_selection(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Select the subcategories whose spend correlates best with customer spend over the horizon."""
    warehouse = Warehouse(spark, data_dir, config)
    member_lines = load_member_lines(warehouse)
    product_master = warehouse.input("product_master")
    return features.select_spend_features(
        member_lines, product_master, config.value_cutoff, config.feature_limit
    )


def value_feature_drift(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Measure each feature's distribution drift since the value model's cutoff."""
    core = CORE.rows(Warehouse(spark, data_dir, config))
    cutoffs = [config.value_cutoff, config.prior_day]
    examples = materialized(
        features.build_training_examples(core, cutoffs, 0, config.core_window)
    )
    return features.compute_feature_drift(
        *(examples.filter(col("cutoff_dt") == cutoff) for cutoff in cutoffs)
    )


def rfm_segments(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    receipts = load_member_totals(Warehouse(spark, data_dir, config), RECEIPT)
    return value.rfm_segments(receipts, config.prior_day)


def customer_value_deciles(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Report the concentration of last year's margin by customer decile."""
    return value.compute_value_deciles(
        get_core_between(Warehouse(spark, data_dir, config), config.last_year)
    )


def customer_value_migration(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Report year-over-year customer migration between value quintiles."""
    return value.compute_value_migration(
        CORE.rows(Warehouse(spark, data_dir, config)), config.prior_day
    )


def cohort_value_curves(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Build retention and margin curves for customer cohorts by month of first purchase."""
    return value.build_cohort_curves(
        CORE.rows(Warehouse(spark, data_dir, config)), config.prior_day
    )


def customer_value_markov(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Estimate customer value from a Markov chain of observed recency state transitions."""
    core = CORE.rows(Warehouse(spark, data_dir, config))
    return markov.compute_recency_state_values(core, config.core_window)


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Estimate customer lifetime value with a repeat-purchase model that needs no labelled data."""
    core = CORE.rows(Warehouse(spark, data_dir, config))
    return repeat_buying.estimate_lifetime_value(
        core, config.prior_day, config.horizon_weeks
    )


def customer_value_model(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Train a model to predict margin over the horizon and evaluate it on held-out customers.

    The model is saved with its feature list and test metrics.
    """
    warehouse = Warehouse(spark, data_dir, config)
    examples = _filter_training_examples(
        warehouse, _build_histories(warehouse, [config.value_cutoff])
    )
    model = _train(warehouse, examples.filter("NOT held_out"))
    predictions = model.predict(examples.filter("held_out"))
    model.save(
        warehouse.dated_table("value_model_test"),
        compute_error_metrics(predictions),
        **warehouse.stamp,
    )
    return predictions.selectExpr(
        CUSTOMER,
        "past_value AS past_margin",
        "future_value AS actual_margin",
        "predicted_margin",
    )


def customer_value_scoring(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    retrain: bool = True,
) -> DataFrame:
    """Publish each in-scope customer's predicted margin and value decile using the saved model.

    The model is first retrained on all customers, unless ``retrain`` is false.
    """
    warehouse = Warehouse(spark, data_dir, config)
    table = warehouse.table("value_model")
    histories = _build_histories(warehouse, [config.value_cutoff, config.prior_day])
    if retrain:
        examples = _filter_training_examples(warehouse, histories)
        model = _train(warehouse, examples)
        model.save(
            table, compute_error_metrics(model.predict(examples)), **warehouse.stamp
        )

    current_histories = histories.filter(col("cutoff_dt") == config.prior_day)
    in_scope_df = current_histories.filter(
        col("recency_days") <= 7 * config.in_scope_weeks
    )
    scores = materialized(
        ValueModel.load(table, get_feature_names(config.feature_limit))
        .predict(in_scope_df)
        .selectExpr(CUSTOMER, "past_value AS past_margin", "predicted_margin")
    )
    sort_keys = {"value_decile": -col("predicted_margin")}
    deciles = with_quantile_bands(scores, CUSTOMER, sort_keys, bands=10)
    return warehouse.publish("customer_value_scores", deciles)


def value_model_tuning(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compare value model types and hyperparameters using out-of-time validation.

    Candidates are trained on early cutoffs and validated on later ones, with disjoint customers.
    Both sets exclude the held-out customers, who are reserved for evaluating the final model.
    The candidate with the lowest error is recorded for later training runs.
    """
    warehouse = Warehouse(spark, data_dir, config)
    cutoffs = _get_training_cutoffs(config)
    examples = _filter_training_examples(
        warehouse, _build_histories(warehouse, cutoffs)
    ).filter("NOT held_out")
    is_validation_customer = pmod(xxhash64(CUSTOMER), 3) == 0
    is_validation_cutoff = col("cutoff_dt") >= cutoffs[len(cutoffs) // 2]

    def fit_and_predict(candidate: str) -> DataFrame:
        model = _train(
            warehouse,
            examples.filter(~is_validation_customer & ~is_validation_cutoff),
            candidate,
        )
        scored_df = model.predict(
            examples.filter(is_validation_customer & is_validation_cutoff)
        )
        return scored_df.withColumn("candidate", lit(candidate))

    predictions = union_by_name(run_concurrently(spark, fit_and_predict, CANDIDATES))
    metrics = materialized(compute_error_metrics(predictions, "candidate", "cutoff_dt"))
    candidate_errors = metrics.groupBy("candidate").agg(
        avg("mean_error").alias("error")
    )
    best_row = candidate_errors.orderBy("error", "candidate").first()
    best_candidate = best_row.candidate if best_row else DEFAULT_CANDIDATE
    table = warehouse.table(_TUNING_TABLE)
    trials = metrics.withColumn("is_best", col("candidate") == best_candidate)
    table.replace(trials, best=best_candidate, **warehouse.stamp)
    return table.read()


def _get_training_cutoffs(config: RunConfig) -> list[date]:
    """Return four cutoffs, four weeks apart, ending at the latest with a fully observed horizon."""
    return [config.value_cutoff - timedelta(weeks=weeks) for weeks in (12, 8, 4, 0)]


def _build_histories(warehouse: Warehouse, cutoffs: Sequence[date]) -> DataFrame:
    config = warehouse.config
    features.get_training_date_range(
        [min(cutoffs)], config.horizon_weeks, config.core_window
    )
    core = CORE.rows(warehouse)
    return materialized(
        build_customer_histories(core, cutoffs, config.horizon_weeks, "e2e_margin")
    )


def _filter_training_examples(warehouse: Warehouse, histories: DataFrame) -> DataFrame:
    """Keep the histories with at least one purchase and a fully observed horizon."""
    has_label = col("cutoff_dt") <= warehouse.config.value_cutoff
    return histories.filter(has_label & (col("days_52w") > 0))


def _train(
    warehouse: Warehouse, examples: DataFrame, candidate: str | None = None
) -> ValueModel:
    config = warehouse.config
    candidate = candidate or warehouse.table(_TUNING_TABLE).notes().get(
        "best", DEFAULT_CANDIDATE
    )
    feature_names = get_feature_names(config.feature_limit)
    return ValueModel.train(
        examples, feature_names, candidate, config.training_iterations
    )
