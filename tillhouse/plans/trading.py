"""Merchandising jobs: trading reports, margins, promotions and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.config import DEFAULTS, RunConfig
from tillhouse.operators import baskets, costs, graphs, promotions, sketches, trading
from tillhouse.plans.datasets import CORE
from tillhouse.sources.warehouse import Warehouse


def weekly_banner_margin(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Report revenue, margin, baskets and customers per ad week and banner."""
    return trading.compute_weekly_banner_margin(
        CORE.rows(Warehouse(spark, data_dir, config))
    )


def fiscal_rollup(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Roll up the core table by fiscal year, quarter and period, per department and overall."""
    return trading.build_fiscal_rollup(CORE.rows(Warehouse(spark, data_dir, config)))


def store_year_over_year(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compare each store's ad week with the same week of the previous fiscal year."""
    return trading.compute_store_year_over_year(
        CORE.rows(Warehouse(spark, data_dir, config))
    )


def margin_with_last_known_cost(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Forward-fill the last known margin so that weeks without cost data do not report zero."""
    warehouse = Warehouse(spark, data_dir, config)
    return costs.compute_margin_with_last_known_cost(
        CORE.rows(warehouse), warehouse.input("item_costs")
    )


def approx_basket_quantiles(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Estimate percentiles of basket value per month, for known and anonymous shoppers."""
    return sketches.estimate_basket_quantiles(
        Warehouse(spark, data_dir, config).input("txn_lines")
    )


def promo_uplift(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compare each article's volume and margin in its promoted and regular weeks."""
    return promotions.compute_promo_uplift(
        CORE.rows(Warehouse(spark, data_dir, config))
    )


def price_elasticity(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Estimate each article's price elasticity from its weekly prices and volumes."""
    return promotions.estimate_price_elasticity(
        CORE.rows(Warehouse(spark, data_dir, config))
    )


def promo_cannibalization(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Estimate how much of an article's promo uplift is cannibalized from its subcategory."""
    return promotions.estimate_promo_cannibalization(
        CORE.rows(Warehouse(spark, data_dir, config))
    )


def article_halo_pairs(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Find each article's top ten co-purchased articles by lift."""
    warehouse = Warehouse(spark, data_dir, config)
    return baskets.find_halo_pairs(*warehouse.inputs("txn_lines", "product_master"))


def frequent_category_sets(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Find all frequent itemsets of categories bought together."""
    warehouse = Warehouse(spark, data_dir, config)
    return baskets.find_frequent_category_sets(
        *warehouse.inputs("txn_lines", "product_master")
    )


def master_article_roots(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Resolve each article to the root master article of its price family, handling cycles."""
    warehouse = Warehouse(spark, data_dir, config)
    return graphs.find_article_roots(
        *warehouse.inputs("product_master", "price_family")
    )
