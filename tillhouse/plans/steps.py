"""Individual nightly pipeline steps, each run on the full feed for inspection or reuse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.config import DEFAULTS, RunConfig
from tillhouse.functions.keys import BANNER, CUSTOMER, OUTLET, RECEIPT
from tillhouse.operators import calendar, cards, products, status, stores, transactions
from tillhouse.operators.lines import LINE_KEY
from tillhouse.plans import datasets
from tillhouse.plans.datasets import CALENDAR, CORE
from tillhouse.sources.warehouse import Warehouse

_STORE_LINE_COLUMNS = (
    *LINE_KEY,
    "calendar_dt",
    "item_sk",
    "selling_retail_amt",
    OUTLET,
)


def attach_card_id(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Add the customer ID to all raw lines, repeating a line for each holder of its card."""
    lines, card_map = Warehouse(spark, data_dir, config).inputs("txn_lines", "card_map")
    columns = [
        *LINE_KEY,
        "calendar_dt",
        "customer_sk",
        "customer_card_sk",
        "selling_retail_amt",
    ]
    return cards.attach_card_id(lines, card_map).select(*columns, CUSTOMER)


def attach_store_number(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Replace each raw line's outlet key with the physical store number, or null if unmatched."""
    lines, versions = Warehouse(spark, data_dir, config).inputs(
        "txn_lines", "store_versions"
    )
    return stores.attach_store_number(
        lines.select(*_STORE_LINE_COLUMNS), versions, drop_outlet_key=True
    )


def attach_banner(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Add each store's current banner to the raw lines, dropping lines from unknown stores."""
    lines, versions = Warehouse(spark, data_dir, config).inputs(
        "txn_lines", "store_versions"
    )
    store_lines = stores.attach_store_number(
        lines.select(*_STORE_LINE_COLUMNS), versions, drop_outlet_key=True
    )
    return stores.attach_banner(store_lines, versions).select(
        *store_lines.columns, BANNER
    )


def attach_margin(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return each core row's margin with the cost join key and the units used to compute it."""
    return CORE.rows(Warehouse(spark, data_dir, config)).select(
        *(RECEIPT, "year_wk", "item_no", BANNER),
        *("price_units", "item_qty", "item_weight", "net_price", "e2e_margin"),
    )


def clean_transactions(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the window's member lines with ad week and product, before filtering by store."""
    warehouse = Warehouse(spark, data_dir, config)
    lines = warehouse.input("txn_lines")
    dimensions = datasets.load_dimensions(warehouse)
    window = config.core_window
    columns = config.core_line_columns
    return transactions.clean_window_lines_by_week(lines, dimensions, window, columns)


def clean_full_history(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return member lines for all dates with all raw columns, ad week and resolved hierarchy."""
    warehouse = Warehouse(spark, data_dir, config)
    lines, card_map = warehouse.inputs("txn_lines", "card_map")
    weeks = CALENDAR.rows(warehouse).select(
        "calendar_dt", "year_wk", "ad_week_start_date"
    )
    items = datasets.load_resolved_hierarchy(warehouse).select(
        "item_sk", *products.HIERARCHY_PATH
    )
    return transactions.clean_lines_by_week(lines, card_map, weeks, items)


def fiscal_year_sales(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Summarize each fiscal year's date range, length and sales without the calendar table."""
    return calendar.summarize_fiscal_year_sales(
        Warehouse(spark, data_dir, config).input("txn_lines")
    )


def in_scope_customers(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the customers whose last purchase is recent enough for them to be modelled."""
    return _get_recent_buyers(
        Warehouse(spark, data_dir, config), config.in_scope_weeks, "in_scope"
    )


def active_customers(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the customers active on the run date, using only lines in the lookback window."""
    return _get_recent_buyers(
        Warehouse(spark, data_dir, config), config.active_weeks, "is_active"
    )


def new_customer_flag(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return every customer in the card map, flagged as new if their first core row is recent."""
    warehouse = Warehouse(spark, data_dir, config)
    core = CORE.rows(warehouse)
    customers = warehouse.input("card_map").select(CUSTOMER).dropna().distinct()
    return status.flag_new_customers(
        customers, core, datasets.get_status_rules(config).new_from
    )


def products_in_region(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the region's deduplicated items with their hierarchy levels from the product feed."""
    return datasets.load_region_items(Warehouse(spark, data_dir, config))


def item_master_articles(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Map each of the region's items to the master article of its price family."""
    warehouse = Warehouse(spark, data_dir, config)
    items = datasets.load_region_items(warehouse)
    price_family = warehouse.input("price_family")
    items_with_master = products.attach_master_article(items, price_family)
    return items_with_master.select("item_sk", "item_no", "master_article")


def item_basket_counts(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Count the recent baskets that contain each of the region's items."""
    return datasets.counted_items(Warehouse(spark, data_dir, config)).select(
        "item_sk", "baskets"
    )


def _get_recent_buyers(warehouse: Warehouse, weeks: int, flag_column: str) -> DataFrame:
    lookback = warehouse.config.weeks_back(weeks)
    return status.get_buyers_since(
        datasets.get_core_between(warehouse, lookback), lookback.first, flag_column
    )
