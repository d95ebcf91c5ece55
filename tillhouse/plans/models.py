"""Jobs that train and apply customer and product models."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.config import DEFAULTS, RunConfig
from tillhouse.models.categories import propose_categories
from tillhouse.models.lapse import score_current_churn_risk, score_holdout_churn_risk
from tillhouse.models.lookalikes import lookalikes
from tillhouse.models.recommendations import recommend_articles
from tillhouse.models.repeat_buying import repeat_buying
from tillhouse.models.segments import cluster_customers_by_spend
from tillhouse.plans.datasets import load_member_lines, load_member_totals
from tillhouse.sources.warehouse import Warehouse


def lapse_risk_model(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Train a churn model on active customers and score the holdout set."""
    member_lines = load_member_lines(Warehouse(spark, data_dir, config))
    return score_holdout_churn_risk(
        member_lines, config.prior_day, config.active_weeks, config.training_iterations
    )


def lapse_risk_scoring(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Publish the churn probability of each currently active customer."""
    warehouse = Warehouse(spark, data_dir, config)
    scores = score_current_churn_risk(
        load_member_lines(warehouse),
        config.prior_day,
        config.active_weeks,
        config.training_iterations,
    )
    return warehouse.publish("lapse_risk_scores", scores)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Estimate each customer's probability of not having churned and their expected purchase days."""
    daily_totals = load_member_totals(Warehouse(spark, data_dir, config))
    return repeat_buying(daily_totals, config.prior_day, config.horizon_weeks)


def customer_segments(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Cluster customers into eight segments by their share of spend per department."""
    warehouse = Warehouse(spark, data_dir, config)
    return cluster_customers_by_spend(
        load_member_lines(warehouse), warehouse.input("product_master")
    )


def lookalike_customers(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Find five lookalikes per customer by products purchased, for imputation or matched controls."""
    warehouse = Warehouse(spark, data_dir, config)
    return lookalikes(load_member_lines(warehouse), warehouse.input("product_master"))


def article_recommendations(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    test_weeks: int = 12
) -> DataFrame:
    """Recommend ten advertisable articles that each customer has not yet purchased.

    The last ``test_weeks`` weeks are held out to evaluate hits; pass 0 to train on all purchases.
    """
    warehouse = Warehouse(spark, data_dir, config)
    article_inputs = warehouse.inputs("product_master", "excluded_articles")
    cutoff = config.weeks_back(test_weeks).first
    return recommend_articles(
        load_member_lines(warehouse), *article_inputs, config.region, cutoff
    )


def missing_category_model(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Train a classifier on product descriptions and predict categories for uncategorized items."""
    return propose_categories(
        Warehouse(spark, data_dir, config).input("product_master")
    )
