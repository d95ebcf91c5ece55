"""Data quality audits that detect issues in the source feeds and measure their impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from tillhouse.config import DEFAULTS, RunConfig
from tillhouse.functions.keys import RECEIPT
from tillhouse.operators import (
    audits,
    calendar,
    costs,
    products,
    sketches,
    transactions,
)
from tillhouse.operators.lines import detect_price_outliers
from tillhouse.plans.datasets import CALENDAR, CORE, counted_items, load_member_totals
from tillhouse.sources.scratch import materialized
from tillhouse.sources.warehouse import Warehouse


def dropped_line_audit(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Classify each raw line by the first core rule it fails, and quarantine repairable lines."""
    warehouse = Warehouse(spark, data_dir, config)
    lines, card_map, store_versions = warehouse.inputs(
        "txn_lines", "card_map", "store_versions"
    )
    classified = transactions.with_outcome(
        lines, card_map, CALENDAR.rows(warehouse), store_versions, config.core_window
    )
    # Materialize once for both outputs, keeping the full record only for repairable lines.
    is_repairable = col("outcome").isin(*transactions.REPAIRABLE_OUTCOMES)
    line_struct = when(is_repairable, struct(*lines.columns)).alias("line")
    outcomes = materialized(
        classified.select("load_dt", "selling_retail_amt", "outcome", line_struct)
    )
    quarantine = outcomes.filter(isnotnull("line")).selectExpr(
        "line.*", "outcome AS reason"
    )
    warehouse.dated_table("line_quarantine").replace(quarantine, **warehouse.stamp)
    return audits.summarize_outcomes_by_load_month(outcomes)


def line_amount_outliers(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compare each line's unit price with its article's median, and quarantine 10x outliers."""
    warehouse = Warehouse(spark, data_dir, config)
    priced_lines = materialized(
        detect_price_outliers(*warehouse.inputs("txn_lines", "product_master"))
    )
    outliers = priced_lines.filter(col("excess_amt") > 0)
    warehouse.dated_table("amount_quarantine").replace(outliers, **warehouse.stamp)
    return priced_lines


def load_lateness(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Measure load latency, which shows how long a day's figures keep changing."""
    lines = Warehouse(spark, data_dir, config).input("txn_lines")
    return audits.measure_load_latency(lines, config.core_window)


def card_fanout_audit(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Find cards that map to multiple customers, and the revenue duplicated by the join fan-out."""
    lines, card_map = Warehouse(spark, data_dir, config).inputs("txn_lines", "card_map")
    return audits.find_card_fanout(lines, card_map, config.core_window)


def calendar_repair_impact(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Report how the calendar repair changed each trading date, and the revenue affected."""
    lines, ad_calendar = Warehouse(spark, data_dir, config).inputs(
        "txn_lines", "ad_calendar"
    )
    return calendar.compute_repair_impact(
        lines, ad_calendar, config.region, config.calendar_fix_date
    )


def cost_coverage(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Report cost coverage of revenue by week and banner, with the reasons for missing margins."""
    warehouse = Warehouse(spark, data_dir, config)
    return audits.compute_cost_coverage(
        CORE.rows(warehouse), warehouse.input("item_costs")
    )


def cost_conflicts(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """List cost keys with conflicting rows, along with the row that the core table uses."""
    return costs.find_cost_conflicts(
        Warehouse(spark, data_dir, config).input("item_costs")
    )


def hierarchy_conflicts(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """List hierarchy nodes with multiple parents, each parent's basket count, and the one chosen."""
    items = counted_items(Warehouse(spark, data_dir, config))
    return products.find_hierarchy_conflicts(materialized(items))


def store_feed_gaps(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Find the days on which a trading store sent no lines, making its customers look inactive."""
    lines, store_versions = Warehouse(spark, data_dir, config).inputs(
        "txn_lines", "store_versions"
    )
    return audits.find_store_feed_gaps(lines, store_versions, config.core_window)


def shared_card_detection(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Find customer IDs with too many transactions in a day to be a single household."""
    return audits.detect_shared_cards(
        load_member_totals(Warehouse(spark, data_dir, config), RECEIPT)
    )


def banner_at_sale_time(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Report the sales that the core table restates under the store's latest banner."""
    lines, store_versions = Warehouse(spark, data_dir, config).inputs(
        "txn_lines", "store_versions"
    )
    return audits.summarize_sales_by_historical_banner(lines, store_versions)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Find heavy hitters: customers, cards and items that account for a large share of lines."""
    lines = Warehouse(spark, data_dir, config).input("txn_lines")
    return sketches.find_heavy_hitters(
        lines, ["customer_sk", "customer_card_sk", "item_sk"]
    )
