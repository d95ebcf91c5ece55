"""Promotion uplift, price elasticity and cannibalization from weekly article sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
    zip_with,
)

from tillhouse.functions.measures import (
    is_promoted,
    is_purchase,
    conditional_mean,
    money_totals,
    null_unless,
    coalesce_zero,
    safe_divide,
    total_amount,
    units_sold,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialized

_SUBCATEGORY_WEEK = ["lvl4_id", "year_wk"]
_HALF_CENT = 0.005


def aggregate_article_weeks(core: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate purchase units, sales and margin per article and ad week.

    A week is ``promoted`` if more than half of the article's lines were promoted.
    """
    purchases = core.filter(isnotnull("item_no") & is_purchase() & (units_sold() > 0))
    return purchases.groupBy(*group_cols, "item_no", "year_wk").agg(
        F.sum(units_sold()).alias("units"),
        *money_totals(),
        (2 * count_if(is_promoted()) > count("*")).alias("promoted"),
    )


def compute_promo_uplift(core: DataFrame) -> DataFrame:
    """Compare each article's mean weekly units and margin between promoted and regular weeks."""
    promoted = col("promoted")
    promo_units = conditional_mean("units", promoted)
    regular_units = conditional_mean("units", ~promoted)
    return (
        aggregate_article_weeks(core)
        .groupBy("item_no")
        .agg(
            *_week_counts(),
            promo_units.alias("promo_units"),
            regular_units.alias("regular_units"),
            safe_divide(promo_units, regular_units).alias("uplift"),
            conditional_mean("margin_amt", promoted).alias("promo_margin"),
            conditional_mean("margin_amt", ~promoted).alias("regular_margin"),
        )
        .filter(least("promo_weeks", "regular_weeks") > 0)
    )


def estimate_price_elasticity(core: DataFrame, min_weeks: int = 10) -> DataFrame:
    """Regress log units on log price (OLS) for articles whose price varied by more than 1%."""
    price, log_units = col("price"), log("units")
    # Prices exactly 1% apart are common; round so floating-point error cannot flip the comparison.
    has_price_variation = F.round(col("max_price") / col("min_price"), 13) > 1.01
    return (
        aggregate_article_weeks(core)
        .withColumn("price", safe_divide("sales_amt", "units"))
        .groupBy("item_no")
        .agg(
            count("*").alias("weeks"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            regr_slope(log_units, log(price)).alias("elasticity"),
            regr_intercept(log_units, log(price)).alias("intercept"),
        )
        .filter((col("weeks") >= min_weeks) & has_price_variation)
    )


def estimate_promo_cannibalization(core: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Estimate how much of an article's promotion uplift comes from rivals in its subcategory.

    Sales are first normalized to an average week of sales outside the subcategory, so seasonality
    is not mistaken for uplift or loss. Promoted rivals are counted at their baseline sales;
    otherwise brands with alternating promotions would appear to cannibalize each other. Rival
    sales are the subcategory total minus the article's own, which avoids a pairwise self-join.

    Every week with subcategory sales is included, even if the article sold nothing. Such weeks
    have no row for the article and are accounted for through the subcategory totals.

    ``extra_sales`` and ``rival_loss`` are per promoted week, each with its standard error.
    ``cannibalization_rate`` is ``rival_loss / extra_sales``. It is null unless the extra sales
    exceed twice the larger standard error, since the ratio would otherwise be dominated by noise.
    """
    weekly_sales = materialized(
        aggregate_article_weeks(core, "lvl4_id").drop("units", "margin_amt")
    )
    normalized = materialized(_normalize_weekly_sales(weekly_sales))
    weekly_totals = normalized.groupBy(*_SUBCATEGORY_WEEK).agg(
        F.sum("unpromoted").alias("whole")
    )
    promoted = col("promoted")
    own_sales = col("own")
    subcategory_sales = col("whole")
    rival_sales = subcategory_sales - col("unpromoted")
    subcategory_stats = weekly_totals.groupBy("lvl4_id").agg(
        count("*").alias("weeks"), _moment_sums(subcategory_sales).alias("all_weeks")
    )
    article_stats = (
        lookup(normalized, weekly_totals, _SUBCATEGORY_WEEK, "inner")
        .groupBy("item_no", "lvl4_id")
        .agg(
            count_if(promoted).alias("promo_weeks"),
            _moment_sums(subcategory_sales).alias("own_weeks"),
            _moment_sums(when(promoted, own_sales)).alias("own_promo"),
            _moment_sums(when(~promoted, own_sales)).alias("own_regular"),
            _moment_sums(when(promoted, rival_sales)).alias("rival_promo"),
            _moment_sums(when(~promoted, rival_sales)).alias("rival_regular"),
        )
    )
    promo_weeks = col("promo_weeks")
    regular_weeks = col("weeks") - promo_weeks
    missing_week_sums = zip_with("all_weeks", "own_weeks", lambda x, y: x - y)
    rival_regular_sums = zip_with(
        "rival_regular", missing_week_sums, lambda x, y: x + y
    )
    baseline, uplift, uplift_error = _estimate_promo_effect(
        col("own_regular"), col("own_promo")
    )
    rival_baseline, rival_change, rival_error = _estimate_promo_effect(
        rival_regular_sums, col("rival_promo")
    )
    is_significant = uplift > 2 * greatest(uplift_error, rival_error, lit(_HALF_CENT))
    return (
        lookup(article_stats, subcategory_stats, "lvl4_id", "inner")
        .filter(least(promo_weeks, regular_weeks) >= min_weeks)
        .select(
            "item_no",
            "lvl4_id",
            promo_weeks,
            regular_weeks.alias("regular_weeks"),
            baseline.alias("regular_sales"),
            uplift.alias("extra_sales"),
            uplift_error.alias("extra_sales_error"),
            rival_baseline.alias("rival_regular_sales"),
            (0 - rival_change).alias("rival_loss"),
            rival_error.alias("rival_loss_error"),
            (uplift + rival_change).alias("net_extra_sales"),
            when(is_significant, 0 - safe_divide(rival_change, uplift)).alias(
                "cannibalization_rate"
            ),
        )
    )


def _moment_sums(value: Column) -> Column:
    """Return the sum and sum of squares, which are additive, unlike the mean and variance."""
    return array(coalesce_zero(F.sum(value)), coalesce_zero(F.sum(value * value)))


def _estimate_promo_effect(
    regular_sums: Column, promo_sums: Column
) -> tuple[Column, Column, Column]:
    """Derive the baseline mean, the promotion effect and its standard error from moment sums."""

    def estimate_mean_and_variance(
        sums: Column, num_weeks: Column
    ) -> tuple[Column, Column]:
        mean = safe_divide(sums[0], num_weeks)
        return mean, safe_divide(
            greatest(safe_divide(sums[1], num_weeks) - mean * mean, lit(0)),
            num_weeks - 1,
        )

    regular_mean, regular_var = estimate_mean_and_variance(
        regular_sums, col("weeks") - col("promo_weeks")
    )
    promo_mean, promo_var = estimate_mean_and_variance(promo_sums, col("promo_weeks"))
    return regular_mean, promo_mean - regular_mean, sqrt(regular_var + promo_var)


def _normalize_weekly_sales(weekly_sales: DataFrame) -> DataFrame:
    """Compute seasonally adjusted sales (``own``) and their non-promo baseline (``unpromoted``)."""
    subcategory_window = Window.partitionBy("lvl4_id")
    article_window = Window.partitionBy("lvl4_id", "item_no")
    week_total = F.sum("subcategory_amt").over(Window.partitionBy("year_wk"))
    scale = coalesce(
        safe_divide(avg("elsewhere").over(subcategory_window), "elsewhere"), lit(1.0)
    )
    scale_factors = (
        weekly_sales.groupBy(*_SUBCATEGORY_WEEK)
        .agg(total_amount("sales_amt").alias("subcategory_amt"))
        .withColumn("elsewhere", week_total - col("subcategory_amt"))
        .withColumns(
            {"scale": scale, "trading_weeks": count("*").over(subcategory_window)}
        )
    )
    # Weeks in which only rivals sold count as regular weeks with zero sales for the article.
    promoted = col("promoted")
    regular_weeks = col("trading_weeks") - count_if(promoted).over(article_window)
    baseline = coalesce_zero(
        safe_divide(
            F.sum(null_unless("own", ~promoted)).over(article_window), regular_weeks
        )
    )
    return (
        lookup(weekly_sales, scale_factors, _SUBCATEGORY_WEEK, "inner")
        .withColumn("own", col("sales_amt") * col("scale"))
        .withColumn("unpromoted", when(promoted, baseline).otherwise(col("own")))
        .select(*_SUBCATEGORY_WEEK, "item_no", "promoted", "own", "unpromoted")
    )


def _week_counts() -> list[Column]:
    promoted = col("promoted")
    return [
        count_if(promoted).alias("promo_weeks"),
        count_if(~promoted).alias("regular_weeks"),
    ]
