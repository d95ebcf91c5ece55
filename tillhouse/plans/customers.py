"""Customer analytics jobs: purchase profiles, retention and churn, and campaign audiences."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.config import DEFAULTS, RunConfig
from tillhouse.operators import (
    activity,
    campaigns,
    graphs,
    lines,
    products,
    profiles,
    sketches,
)
from tillhouse.plans.datasets import (
    CORE,
    STATUS,
    Dataset,
    get_core_between,
    load_member_lines,
    load_member_totals,
    load_resolved_hierarchy,
)
from tillhouse.sources.warehouse import Warehouse

CONTROL_GROUP = Dataset(
    "control_group",
    lambda warehouse: campaigns.assign_control_group(STATUS.rows(warehouse)),
    dated=True,
    settings=STATUS.settings,
)


def basket_summary(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Aggregate the core table to one row per receipt and customer."""
    return profiles.summarize_baskets(CORE.rows(Warehouse(spark, data_dir, config)))


def return_matching(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Match each return to the customer's most recent prior purchase of the same item."""
    return lines.match_returns(Warehouse(spark, data_dir, config).input("txn_lines"))


def customer_week_panel(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Build each customer's time series of baskets, revenue and margin by ad week."""
    return profiles.build_weekly_panel(CORE.rows(Warehouse(spark, data_dir, config)))


def customer_department_mix(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compare each customer's spend per department with the regional mix."""
    warehouse = Warehouse(spark, data_dir, config)
    return profiles.compute_department_mix(
        load_member_lines(warehouse), load_resolved_hierarchy(warehouse)
    )


def home_store(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Identify each customer's primary store over the last year and measure their loyalty to it."""
    return profiles.find_home_store(
        get_core_between(Warehouse(spark, data_dir, config), config.last_year)
    )


def customer_top_articles(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """List each customer's ten most purchased advertisable master articles over the last year."""
    warehouse = Warehouse(spark, data_dir, config)
    items = load_resolved_hierarchy(warehouse)
    excluded = warehouse.input("excluded_articles")
    advertisable_items = products.drop_excluded_articles(items, excluded, config.region)
    recent_lines = load_member_lines(warehouse).filter(config.last_year.contains())
    return profiles.get_top_articles(recent_lines, advertisable_items)


def customer_identity_groups(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Group customer IDs linked by shared cards so that each group's revenue is counted once."""
    warehouse = Warehouse(spark, data_dir, config)
    return graphs.build_identity_groups(*warehouse.inputs("txn_lines", "card_map"))


def active_customer_flows(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Count retained, first-seen, reactivated and lapsed customers for each weekly snapshot."""
    core = CORE.rows(Warehouse(spark, data_dir, config))
    return activity.compute_active_flows(core, config.snapshots, config.active_weeks)


def active_spells(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Split each customer's history into spells of continuous activity."""
    daily_totals = load_member_totals(Warehouse(spark, data_dir, config))
    return activity.build_active_spells(
        daily_totals, config.prior_day, config.active_weeks
    )


def customer_survival(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Estimate how long customers stay active after their first purchase."""
    spells = active_spells(spark, data_dir, config)
    return activity.estimate_survival_curve(
        spells, config.prior_day, config.active_weeks
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Estimate each department's active customers per snapshot, from stored weekly sketches."""
    warehouse = Warehouse(spark, data_dir, config)
    weekly_sketches = sketches.build_weekly_customer_sketches(
        load_member_lines(warehouse),
        warehouse.input("product_master"),
        config.snapshots,
    )
    stored_sketches = warehouse.publish("weekly_customer_sketches", weekly_sketches)
    return sketches.estimate_active_customers(
        stored_sketches, config.snapshots, config.active_weeks
    )


def control_group_assignment(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Assign and store a deterministic 10% control group of in-scope customers, excluding new ones."""
    return CONTROL_GROUP.rebuild(Warehouse(spark, data_dir, config))


def control_group_balance(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Check pre-campaign balance by comparing last year's value for controls and other customers."""
    warehouse = Warehouse(spark, data_dir, config)
    last_year_core = get_core_between(warehouse, config.last_year)
    return campaigns.compute_control_balance(
        CONTROL_GROUP.rows(warehouse), last_year_core
    )


def contactable_audience(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """List the active customers who may be contacted on the run date, by channel."""
    warehouse = Warehouse(spark, data_dir, config)
    contact_preferences = warehouse.input("contact_channels")
    return campaigns.get_contactable_audience(
        STATUS.rows(warehouse), contact_preferences, config.run_date
    )
