"""Reports on data quality issues in the feeds and their impact on metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
)

from tillhouse.functions.dates import DateRange, truncate_to_month
from tillhouse.functions.keys import BANNER, CUSTOMER, RECEIPT, STORE, is_member
from tillhouse.functions.measures import (
    AMOUNT_TYPE,
    distinct_count,
    is_purchase,
    line_totals,
    null_unless,
    coalesce_zero,
    safe_divide,
    total_amount,
    total_count,
)
from tillhouse.operators.cards import get_card_holders
from tillhouse.operators.costs import COST_KEY
from tillhouse.operators.joins import lookup
from tillhouse.operators.stores import (
    attach_store_number,
    build_banner_validity_intervals,
    get_latest_banners,
)
from tillhouse.sources.scratch import materialized

# Daily receipt count at which a card's activity is too high for a single household.
BUSY_DAY_BASKETS = 5


def summarize_outcomes_by_load_month(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and sales by load month and ``outcome``."""
    load_month = truncate_to_month("load_dt").alias("load_month")
    return lines.groupBy(load_month, "outcome").agg(*line_totals())


def measure_load_latency(lines: DataFrame, date_range: DateRange) -> DataFrame:
    """Compute the cumulative share of each sales month's lines loaded, by days since the sale."""
    cumulative_window = Window.partitionBy("sales_month").orderBy("days_late")
    loaded_count = F.sum("line_count")
    month_total = loaded_count.over(Window.partitionBy("sales_month"))
    return (
        lines.filter(date_range.contains())
        .groupBy(
            truncate_to_month("calendar_dt").alias("sales_month"),
            datediff("load_dt", "calendar_dt").alias("days_late"),
        )
        .agg(*line_totals())
        .withColumn(
            "share_delivered",
            safe_divide(loaded_count.over(cumulative_window), month_total),
        )
    )


def find_card_fanout(
    lines: DataFrame, card_map: DataFrame, date_range: DateRange
) -> DataFrame:
    """Find cards with multiple holders and the revenue overstated by their join fan-out."""
    multi_holder_cards = (
        get_card_holders(card_map)
        .groupBy("card_key")
        .agg(
            count("*").alias("holders"),
            F.min(CUSTOMER).alias("first_holder"),
            F.max(CUSTOMER).alias("last_holder"),
        )
        .filter(col("holders") > 1)
    )
    card_totals = (
        lines.filter(date_range.contains() & is_member())
        .groupBy(col("customer_card_sk").alias("card_key"))
        .agg(*line_totals())
    )
    sales = coalesce_zero("sales_amt")
    return multi_holder_cards.join(card_totals, "card_key", "left").select(
        *multi_holder_cards.columns,
        coalesce_zero("line_count").alias("line_count"),
        sales.alias("sales_amt"),
        (sales * (col("holders") - 1)).cast(AMOUNT_TYPE).alias("overstated_amt"),
    )


def compute_cost_coverage(core: DataFrame, item_costs: DataFrame) -> DataFrame:
    """Compute the share of revenue with a margin per week and banner, and count gaps by cause."""
    has_margin = col("costed")
    no_article = isnull("item_no")
    has_cost_record = isnotnull("listed")
    # Only rows without a margin need their article, so the rest collapse to one per week and banner.
    aggregated = (
        core.withColumn("costed", isnotnull("e2e_margin"))
        .groupBy(
            "year_wk",
            BANNER,
            "costed",
            null_unless("item_no", ~has_margin).alias("item_no"),
        )
        .agg(count("*").alias("rows"), total_amount(where=is_purchase()).alias("gross"))
    )
    cost_keys = item_costs.select(*COST_KEY).distinct().withColumn("listed", lit(True))
    return (
        aggregated.join(cost_keys, COST_KEY, "left")
        .groupBy("year_wk", BANNER)
        .agg(
            total_count("rows").alias("row_count"),
            total_count("rows", ~has_margin & no_article).alias("no_article_rows"),
            total_count("rows", ~no_article & ~has_cost_record).alias("no_cost_rows"),
            total_count("rows", has_cost_record).alias("no_value_rows"),
            total_amount("gross").alias("gross_amt"),
            total_amount("gross", has_margin).alias("covered_amt"),
        )
        .withColumn("coverage", safe_divide("covered_amt", "gross_amt"))
    )


def find_store_feed_gaps(
    lines: DataFrame, store_versions: DataFrame, date_range: DateRange
) -> DataFrame:
    """Find runs of days with no lines between two trading days of a store."""
    store_window = Window.partitionBy(STORE).orderBy("calendar_dt")
    prev_trading_day = lag("calendar_dt").over(store_window)
    return (
        attach_store_number(lines.filter(date_range.contains()), store_versions)
        .filter(isnotnull(STORE))
        .groupBy(STORE, "calendar_dt")
        .agg(count("*").alias("lines"))
        .select(
            STORE,
            date_add(prev_trading_day, 1).alias("gap_start"),
            date_sub("calendar_dt", 1).alias("gap_end"),
            (datediff("calendar_dt", prev_trading_day) - 1).alias("gap_days"),
            lag("lines").over(store_window).alias("lines_before"),
            col("lines").alias("lines_after"),
        )
        .filter(col("gap_days") > 0)
    )


def detect_shared_cards(
    receipt_totals: DataFrame, basket_threshold: int = BUSY_DAY_BASKETS
) -> DataFrame:
    """Find customers with too many receipts on any one day to be a single household."""
    is_busy_day = col("baskets") >= basket_threshold
    peak_day = F.min(struct(-col("baskets"), "calendar_dt"))
    customers = materialized(
        receipt_totals.groupBy(CUSTOMER, "calendar_dt")
        .agg(
            distinct_count(RECEIPT).alias("baskets"),
            total_amount().alias("sales_amt"),
            F.sum("line_count").alias("line_count"),
        )
        .groupBy(CUSTOMER)
        .agg(
            count_if(is_busy_day).alias("busy_days"),
            F.min(null_unless("calendar_dt", is_busy_day)).alias("first_busy_dt"),
            F.max(null_unless("calendar_dt", is_busy_day)).alias("last_busy_dt"),
            F.max("baskets").alias("peak_baskets"),
            peak_day["calendar_dt"].alias("peak_dt"),
            total_amount("sales_amt").alias("sales_amt"),
            F.sum("line_count").alias("lines"),
        )
    )
    line_share = safe_divide("lines", customers.agg(F.sum("lines")).scalar())
    return (
        customers.filter(col("busy_days") > 0)
        .withColumn("line_share", line_share)
        .drop("lines")
    )


def summarize_sales_by_historical_banner(
    lines: DataFrame, store_versions: DataFrame
) -> DataFrame:
    """Aggregate each store's sales by its banner at the time of sale, and add its latest banner."""
    intervals = build_banner_validity_intervals(store_versions).withColumnsRenamed(
        {STORE: "store", BANNER: "banner_then"}
    )
    sale_time = col("transaction_tm")
    valid_until = col("valid_until")
    in_interval = (sale_time >= col("valid_from_dttm")) & (
        valid_until.isNull() | (sale_time < valid_until)
    )
    store_lines = attach_store_number(lines, store_versions).filter(isnotnull(STORE))
    return (
        lookup(store_lines, intervals, (col(STORE) == col("store")) & in_interval)
        .groupBy(STORE, "banner_then")
        .agg(*line_totals())
        .join(get_latest_banners(store_versions), STORE)
        .select(
            STORE,
            "banner_then",
            col(BANNER).alias("banner_now"),
            "line_count",
            "sales_amt",
            (~equal_null("banner_then", BANNER)).alias("restated"),
        )
    )
