"""Customer purchase profiles by product, store and week.

Each profile first aggregates by customer and a secondary key, which spreads skewed keys such as
house cards across many tasks. Only the pre-aggregated rows, one per week, store or department,
are then combined per customer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    desc,
    isnotnull,
    struct,
    unix_date,
)

from tillhouse.functions.keys import BANNER, CUSTOMER, RECEIPT, STORE
from tillhouse.functions.measures import (
    MARGIN_TYPE,
    distinct_count,
    is_promoted,
    is_purchase,
    is_return,
    money_totals,
    coalesce_zero,
    safe_divide,
    total_amount,
    total_margin,
)
from tillhouse.operators.joins import lookup, with_linked_value
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.scratch import materialized


def summarize_baskets(core: DataFrame) -> DataFrame:
    """Aggregate basket size, returns, promoted sales and margin per receipt and customer."""
    return core.groupBy(RECEIPT, CUSTOMER).agg(
        F.min("calendar_dt").alias("basket_dt"),
        F.min(STORE).alias(STORE),
        count("*").alias("row_count"),
        distinct_count("item_sk").alias("item_count"),
        total_amount().alias("sales_amt"),
        total_amount(where=is_return()).alias("return_amt"),
        total_amount(where=is_promoted()).alias("promo_amt"),
        total_margin().alias("margin_amt"),
        bool_and(isnotnull("e2e_margin")).alias("margin_complete"),
    )


def build_weekly_panel(core: DataFrame) -> DataFrame:
    """Aggregate by customer and ad week, adding previous-week sales and cumulative margin."""
    cumulative_window = Window.partitionBy(CUSTOMER).orderBy("ad_week_start_date")
    weekly_totals = core.groupBy(
        CUSTOMER, "year_wk", "ad_week_start_date", "year_wk_prev"
    ).agg(distinct_count(RECEIPT, is_purchase()).alias("baskets"), *money_totals())
    return (
        with_linked_value(
            weekly_totals,
            [CUSTOMER],
            "year_wk",
            "year_wk_prev",
            "sales_amt",
            "previous",
        )
        .withColumn("prev_sales_amt", coalesce_zero("previous"))
        .withColumn(
            "cum_margin_amt",
            F.sum("margin_amt").over(cumulative_window).cast(MARGIN_TYPE),
        )
        .drop("year_wk_prev", "previous")
    )


def compute_department_mix(member_lines: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Compute each customer's spend share per department and its ratio to the overall share.

    Items with a null department are treated as a separate department.
    """
    departments = hierarchy.select("item_sk", "lvl2_id")
    spend = materialized(
        lookup(member_lines.filter(is_purchase()), departments, "item_sk")
        .groupBy(CUSTOMER, "lvl2_id")
        .agg(
            total_amount().alias("spend_amt"), distinct_count(RECEIPT).alias("baskets")
        )
    )
    overall_shares = (
        spend.groupBy(col("lvl2_id").alias("department"))
        .agg(F.sum("spend_amt").alias("department_amt"))
        .withColumn(
            "usual_share",
            safe_divide("department_amt", spend.agg(F.sum("spend_amt")).scalar()),
        )
    )
    spend_share = safe_divide(
        "spend_amt", F.sum("spend_amt").over(Window.partitionBy(CUSTOMER))
    )
    shares = spend.withColumn("spend_share", spend_share)
    return lookup(
        shares, overall_shares, col("lvl2_id").eqNullSafe(col("department"))
    ).select(
        *shares.columns, safe_divide("spend_share", "usual_share").alias("affinity")
    )


def find_home_store(core: DataFrame) -> DataFrame:
    """Find the store where each customer has the most baskets, breaking ties by latest visit."""
    sort_key = struct(-col("baskets"), -unix_date("last_dt"), STORE, BANNER)
    home_baskets = F.max("baskets")
    return (
        core.filter(is_purchase())
        .groupBy(CUSTOMER, STORE, BANNER)
        .agg(
            distinct_count(RECEIPT).alias("baskets"),
            F.max("calendar_dt").alias("last_dt"),
        )
        .groupBy(CUSTOMER)
        .agg(
            F.min(sort_key)[STORE].alias(STORE),
            F.min(sort_key)[BANNER].alias(BANNER),
            home_baskets.alias("home_baskets"),
            count("*").alias("stores"),
            safe_divide(home_baskets, F.sum("baskets")).alias("home_share"),
        )
    )


def get_top_articles(
    member_lines: DataFrame, items: DataFrame, n: int = 10
) -> DataFrame:
    """Return each customer's ``n`` most purchased master articles, counting only ``items``."""
    master_articles = items.select("item_sk", "master_article").dropna()
    purchase_totals = (
        lookup(member_lines.filter(is_purchase()), master_articles, "item_sk", "inner")
        .groupBy(CUSTOMER, "master_article")
        .agg(
            distinct_count(RECEIPT).alias("baskets"),
            total_amount().alias("spend_amt"),
            F.max("calendar_dt").alias("last_dt"),
        )
    )
    order = [desc("baskets"), desc("spend_amt"), "master_article"]
    return top_n_per_group(purchase_totals, CUSTOMER, order, n, "article_rank")
