"""Historical customer value: RFM scores, deciles and cohorts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    desc,
    explode,
    first,
    lead,
    lit,
    months_between,
    sequence,
)

from tillhouse.functions.dates import WEEKS_PER_YEAR, DateRange, truncate_to_month
from tillhouse.functions.keys import CUSTOMER, RECEIPT
from tillhouse.functions.measures import (
    distinct_count,
    is_purchase,
    money_totals,
    null_unless,
    coalesce_zero,
    safe_divide,
    total_amount,
    total_margin,
)
from tillhouse.operators.ranking import position_to_band, rank_rows, with_quantile_bands
from tillhouse.sources.scratch import materialized


def rfm_segments(member_lines: DataFrame, prior_day: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, by exact quintile."""
    last_purchase = F.max(null_unless("calendar_dt", is_purchase()))
    buyers = materialized(
        member_lines.groupBy(CUSTOMER)
        .agg(
            datediff(lit(prior_day), last_purchase).alias("recency_days"),
            distinct_count(RECEIPT, is_purchase()).alias("baskets"),
            total_amount().alias("sales_amt"),
        )
        .filter(col("baskets") > 0)
    )
    scores = {
        "r_score": -col("recency_days"),
        "f_score": col("baskets"),
        "m_score": col("sales_amt"),
    }
    scored = with_quantile_bands(buyers, CUSTOMER, scores, bands=5)
    return scored.withColumn("segment", concat_ws("", *scores))


def compute_value_deciles(core: DataFrame) -> DataFrame:
    """Summarize customers by margin decile, where decile 1 has the highest margins."""
    customers = core.groupBy(CUSTOMER).agg(*money_totals())
    ranking = rank_rows(customers, desc("margin_amt"), CUSTOMER)
    # Unpartitioned windows are safe here: both run over only the ten decile rows.
    cumulative_window = Window.orderBy("decile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    margin = F.sum("margin_amt")
    return (
        ranking.rows.groupBy(
            position_to_band(col("position"), ranking.size, 10).alias("decile")
        )
        .agg(
            count("*").alias("customers"),
            total_margin("margin_amt").alias("margin_amt"),
            F.min("margin_amt").alias("min_value"),
            F.max("margin_amt").alias("max_value"),
            total_amount("sales_amt").alias("sales_amt"),
        )
        .withColumn(
            "cum_margin_share",
            safe_divide(margin.over(cumulative_window), margin.over(total_window)),
        )
    )


def compute_value_migration(core: DataFrame, prior_day: date) -> DataFrame:
    """Count customers by year-over-year transition between margin quintiles.

    Quintile 1 has the highest margins. A customer with no rows in a year gets zero margin for that
    year, and ties share a quintile.
    """
    is_recent = DateRange.weeks_ending(prior_day, WEEKS_PER_YEAR).contains()
    customers = materialized(
        core.filter(DateRange.weeks_ending(prior_day, 2 * WEEKS_PER_YEAR).contains())
        .groupBy(CUSTOMER)
        .agg(
            total_margin(where=~is_recent).alias("before"),
            total_margin(where=is_recent).alias("now"),
        )
    )
    quintiles = {"prior_quintile": -col("before"), "quintile": -col("now")}
    prior_quintile_size = F.sum("customers").over(Window.partitionBy("prior_quintile"))
    return (
        with_quantile_bands(customers, CUSTOMER, quintiles, bands=5)
        .groupBy(*quintiles)
        .agg(
            count("*").alias("customers"),
            total_margin("before").alias("prior_margin_amt"),
            total_margin("now").alias("margin_amt"),
        )
        .withColumn(
            "share_of_prior_quintile", safe_divide("customers", prior_quintile_size)
        )
    )


def build_cohort_curves(core: DataFrame, last_day: date) -> DataFrame:
    """Compute monthly retention and margin for cohorts defined by month of first purchase."""
    cohort_month = F.min(null_unless("month", col("bought"))).over(
        Window.partitionBy(CUSTOMER)
    )
    observed_months = (
        core.groupBy(CUSTOMER, truncate_to_month("calendar_dt").alias("month"))
        .agg(bool_or(is_purchase()).alias("bought"), total_margin().alias("margin_amt"))
        .withColumn("cohort_month", cohort_month)
        .filter(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", _months_since_cohort_start(col("month")).alias("seen"))
        .agg(
            count_if("bought").alias("buyers"),
            total_margin("margin_amt").alias("margin_amt"),
        )
    )

    # Forward-fill cumulative values from each observed month across months with no activity.
    cohort_window = Window.partitionBy("cohort_month").orderBy("seen")
    last_month_offset = _months_since_cohort_start(lit(last_day.replace(day=1)))
    window_columns = {
        "cohort_size": first("buyers").over(cohort_window),
        "margin_so_far": F.sum("margin_amt").over(cohort_window),
        "until": coalesce(lead("seen").over(cohort_window) - 1, last_month_offset),
    }
    is_observed = col("months_since") == col("seen")
    buyers = coalesce_zero(null_unless("buyers", is_observed))
    return (
        observed_months.withColumns(window_columns)
        .withColumn("months_since", explode(sequence("seen", "until")))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            buyers.alias("buyers"),
            safe_divide(buyers, "cohort_size").alias("retention"),
            coalesce_zero(null_unless("margin_amt", is_observed)).alias("margin_amt"),
            safe_divide("margin_so_far", "cohort_size").alias("value_per_customer"),
        )
    )


def _months_since_cohort_start(month: Column) -> Column:
    return F.round(months_between(month, "cohort_month")).cast("int")
