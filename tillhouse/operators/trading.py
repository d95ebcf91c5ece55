"""Trading reports by ad week, banner, store and fiscal period."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    left,
    length,
    lit,
    right,
    row_number,
    struct,
    when,
)

from tillhouse.functions.keys import BANNER, CUSTOMER, RECEIPT, STORE
from tillhouse.functions.measures import (
    distinct_count,
    money_totals,
    safe_divide,
    total_amount,
    total_count,
    total_margin,
)
from tillhouse.operators.joins import with_linked_value

_FISCAL_HIERARCHY = ("year", "quarter", "period")
_ROLLUP_KEYS = (*_FISCAL_HIERARCHY, "lvl2_id")
# Each level's index is the number of fiscal columns it groups by.
_TIME_LEVELS = ("total", *_FISCAL_HIERARCHY)


def compute_weekly_banner_margin(core: DataFrame) -> DataFrame:
    """Aggregate baskets, customers, revenue and margin per ad week and banner.

    Sales are also compared with the previous week.
    """
    costed_sales = total_amount(where=isnotnull("e2e_margin"))
    weekly_totals = core.groupBy("year_wk", BANNER, "year_wk_prev").agg(
        distinct_count(RECEIPT).alias("baskets"),
        distinct_count(CUSTOMER).alias("customers"),
        *money_totals(),
        safe_divide(total_margin(), costed_sales).alias("margin_rate"),
    )
    return (
        with_linked_value(
            weekly_totals,
            [BANNER],
            "year_wk",
            "year_wk_prev",
            "sales_amt",
            "prev_sales_amt",
        )
        .withColumn("sales_ratio", safe_divide("sales_amt", "prev_sales_amt"))
        .drop("year_wk_prev")
    )


def build_fiscal_rollup(core: DataFrame) -> DataFrame:
    """Roll up exact totals by fiscal period, quarter, year and overall, per and across departments.

    A standard rollup with two distinct counts would expand every line 24 times. Instead, lines are
    pre-aggregated per customer and per receipt for each period and department. At each rollup
    level, a customer's or receipt's first row in a group is flagged. The flags are additive, like
    the amounts, and sum to the distinct counts.
    """
    levels = list(product(range(len(_TIME_LEVELS)), (False, True)))
    first_row_flags = {
        f"opens_{index}": _is_first_in_group(*level)
        for index, level in enumerate(levels)
    }
    group_keys = [
        _rollup_group_key(*level, col(flag))
        for level, flag in zip(levels, first_row_flags, strict=True)
    ]
    is_customer_row = col("per_customer")
    return (
        core.groupingSets(
            [[*_ROLLUP_KEYS, CUSTOMER], [*_ROLLUP_KEYS, RECEIPT]],
            *_ROLLUP_KEYS,
            CUSTOMER,
            RECEIPT,
        )
        .agg(*money_totals())
        .withColumns(first_row_flags)
        .groupBy(*_ROLLUP_KEYS, isnotnull(CUSTOMER).alias("per_customer"))
        .agg(
            total_amount("sales_amt").alias("sales_amt"),
            total_margin("margin_amt").alias("margin_amt"),
            *(count_if(flag).alias(flag) for flag in first_row_flags),
        )
        .select(inline(array(*group_keys)), is_customer_row, "sales_amt", "margin_amt")
        .groupBy("time_level", *_FISCAL_HIERARCHY, "by_department", "lvl2_id")
        .agg(
            total_count("opened", is_customer_row).alias("customers"),
            total_count("opened", ~is_customer_row).alias("baskets"),
            total_amount("sales_amt", is_customer_row).alias("sales_amt"),
            total_margin("margin_amt", is_customer_row).alias("margin_amt"),
        )
    )


def compute_store_year_over_year(core: DataFrame) -> DataFrame:
    """Compare each store's ad week with the same week of the prior fiscal year, if both exist."""
    store_window = Window.partitionBy(STORE, "week").orderBy("year")
    customer_window = Window.partitionBy(STORE, "week", CUSTOMER).orderBy("year")
    # Use the year_wk label as the source of truth; it can differ from the repaired year and week.
    year_week_cols = {
        "year": left("year_wk", length("year_wk") - 2).try_cast("int"),
        "week": right("year_wk", lit(2)),
    }
    return (
        core.groupBy(STORE, "year_wk", CUSTOMER)
        .agg(total_amount().alias("sales_amt"))
        .withColumns(year_week_cols)
        .withColumn("kept", _prior_year_value(CUSTOMER, customer_window))
        .groupBy(STORE, "year_wk", "year", "week")
        .agg(
            total_amount("sales_amt").alias("sales_amt"),
            count("*").alias("customers"),
            count("kept").alias("kept_customers"),
        )
        .withColumn("prior_sales_amt", _prior_year_value("sales_amt", store_window))
        .withColumn("prior_customers", _prior_year_value("customers", store_window))
        .filter(isnotnull("prior_customers"))
        .select(
            STORE,
            "year_wk",
            "sales_amt",
            "prior_sales_amt",
            safe_divide("sales_amt", "prior_sales_amt").alias("sales_ratio"),
            "customers",
            "prior_customers",
            "kept_customers",
        )
    )


def _prior_year_value(column: str, window: WindowSpec) -> Column:
    return when(lag("year").over(window) == col("year") - 1, lag(column).over(window))


def _is_first_in_group(depth: int, by_department: bool) -> Column:
    """Flag each customer's or receipt's first row in a group at this rollup level."""
    department_cols = ["lvl2_id"] if by_department else []
    window = Window.partitionBy(CUSTOMER, RECEIPT).orderBy(
        *department_cols, *_FISCAL_HIERARCHY
    )
    is_first = row_number().over(window) == 1
    for column in (*department_cols, *_FISCAL_HIERARCHY[:depth]):
        is_first |= ~col(column).eqNullSafe(lag(column).over(window))
    return is_first


def _rollup_group_key(
    depth: int, by_department: bool, first_row_count: Column
) -> Column:
    """Build a row's grouping struct for this level, with rolled-up columns set to null."""
    group_cols = {*_FISCAL_HIERARCHY[:depth], *(["lvl2_id"] if by_department else [])}
    return struct(
        lit(_TIME_LEVELS[depth]).alias("time_level"),
        lit(by_department).alias("by_department"),
        *(
            when(lit(name in group_cols), col(name)).alias(name)
            for name in _ROLLUP_KEYS
        ),
        first_row_count.alias("opened"),
    )
