"""Feature tables, labelled examples and feature selection for the customer value models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    avg,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    get,
    isnotnull,
    lit,
    log,
    log1p,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    sqrt,
    stddev_pop,
    var_pop,
    when,
    zip_with,
)

from tillhouse.errors import ConfigError
from tillhouse.functions.dates import WEEKS_PER_YEAR, DateRange
from tillhouse.functions.keys import CUSTOMER, RECEIPT, STORE
from tillhouse.functions.measures import (
    MARGIN_TYPE,
    distinct_count,
    is_promoted,
    is_purchase,
    null_unless,
    coalesce_zero,
    safe_divide,
    total_amount,
    total_margin,
)
from tillhouse.operators.joins import lookup, union_by_name
from tillhouse.operators.products import get_item_attributes
from tillhouse.operators.ranking import rank_rows
from tillhouse.sources.scratch import materialized

_DRIFT_FEATURES = ["recency_days", "baskets", "sales_amt", "margin_amt"]


def build_value_features(
    core: DataFrame, as_of_date: date, in_scope_from: date
) -> DataFrame:
    """Build recency, frequency, spend, margin, breadth and promotion features per customer.

    Only customers with a purchase on or after ``in_scope_from`` are included.

    A single hash aggregate reduces the lines to one row per receipt, per category, and per day
    and store. Receipts, which are unbounded for a house card, then need only a plain count, and
    only a customer's dates and stores are collected into sets.
    """
    in_last_52w, in_last_12w, in_last_4w = (
        DateRange.weeks_ending(as_of_date, weeks).contains()
        for weeks in (WEEKS_PER_YEAR, 12, 4)
    )
    trailing_aggs = {
        "baskets_52w": count(RECEIPT),
        "stores_52w": F.size(collect_set(STORE)).cast("long"),
        "categories_52w": count("lvl3_id"),
        "sales_52w": total_amount("sales", in_last_52w),
        "margin_52w": total_margin("margin", in_last_52w),
        "promo_share_52w": safe_divide(
            total_amount("promo_spend"), total_amount("spend")
        ),
        "sales_12w": total_amount("sales", in_last_12w),
        "sales_4w": total_amount("sales", in_last_4w),
    }
    purchase_dates = sort_array(
        collect_set(null_unless("calendar_dt", col("purchase")))
    )
    return (
        _aggregate_grouping_sets(core, bought=in_last_52w & is_purchase())
        .groupBy(CUSTOMER)
        .agg(
            purchase_dates.alias("days"),
            *(expr.alias(name) for name, expr in trailing_aggs.items()),
        )
        .filter(array_max("days") >= in_scope_from)
        .withColumn("gaps", _sorted_gaps(col("days")))
        .select(
            CUSTOMER,
            datediff(lit(as_of_date), array_max("days")).alias("recency_days"),
            datediff(lit(as_of_date), array_min("days")).alias("tenure_days"),
            F.size("days").cast("long").alias("purchase_days"),
            _median(col("gaps")).alias("median_gap_days"),
            *trailing_aggs,
        )
    )


def build_training_examples(
    core: DataFrame,
    cutoffs: Sequence[date],
    horizon_weeks: int,
    available_range: DateRange,
) -> DataFrame:
    """Build one example per cutoff and customer with a purchase in the year up to that cutoff.

    Labels cover the ``horizon_weeks`` after the cutoff. ``available_range`` is the date range of
    ``core``. Lines are aggregated to receipts before being exploded across cutoffs.
    """
    training_range = get_training_date_range(cutoffs, horizon_weeks, available_range)
    day_offset = datediff("calendar_dt", "cutoff_dt")
    in_history = day_offset <= 0
    in_horizon = day_offset > 0
    has_purchase = col("bought")
    return (
        core.filter(training_range.contains())
        .groupBy(CUSTOMER, RECEIPT, "calendar_dt")
        .agg(
            bool_or(is_purchase()).alias("bought"),
            total_amount().alias("amount"),
            total_margin().alias("margin"),
        )
        .withColumn("cutoff_dt", explode(lit(sorted(set(cutoffs)))))
        .filter(day_offset.between(1 - 7 * WEEKS_PER_YEAR, 7 * horizon_weeks))
        .groupBy("cutoff_dt", CUSTOMER)
        .agg(
            F.min(when(in_history & has_purchase, -day_offset)).alias("recency_days"),
            distinct_count(RECEIPT, in_history & has_purchase).alias("baskets"),
            total_amount("amount", in_history).alias("sales_amt"),
            total_margin("margin", in_history).alias("margin_amt"),
            total_amount("amount", in_horizon).alias("label_sales_amt"),
            total_margin("margin", in_horizon).alias("label_margin_amt"),
            (count_if(in_horizon & has_purchase) > 0).cast("int").alias("label_bought"),
        )
        .filter(col("baskets") > 0)
    )


def get_training_date_range(
    cutoffs: Sequence[date], horizon_weeks: int, available_range: DateRange
) -> DateRange:
    """Return the date range the cutoffs require, raising if it exceeds ``available_range``."""
    start_date = DateRange.weeks_ending(min(cutoffs), WEEKS_PER_YEAR).first
    end_date = DateRange.weeks_after(max(cutoffs), horizon_weeks).last
    if end_date > available_range.last:
        raise ConfigError(
            f"the horizon of cutoff {max(cutoffs)} ends after {available_range.last}"
        )
    if start_date < available_range.first:
        raise ConfigError(
            f"the history of cutoff {min(cutoffs)} starts before {available_range.first}"
        )
    return DateRange(start_date, end_date)


def select_spend_features(
    member_lines: DataFrame, product_master: DataFrame, cutoff: date, limit: int
) -> DataFrame:
    """Select the subcategories whose log spend correlates most strongly with future log spend.

    Features cover the year up to the cutoff and are sparse: only customers who bought a
    subcategory have a row for it. The implicit zeros enter the Pearson correlation through the
    overall totals, so the dense matrix is never built.
    """
    log_spend = materialized(
        _aggregate_subcategory_log_spend(member_lines, product_master, cutoff)
    )
    num_customers, label_mean, label_stddev, label_has_variance = (
        log_spend.select(CUSTOMER, "label")
        .distinct()
        .agg(count("*"), avg("label"), stddev_pop("label"), _has_variance("label"))
        .first()
    )
    feature = col("feature")
    buyer_share = safe_divide(count("*"), lit(num_customers))
    covariance = buyer_share * avg(feature * (col("label") - label_mean))
    variance = buyer_share * (var_pop(feature) + (1 - buyer_share) * avg(feature) ** 2)
    rank_order = [F.round(F.abs("correlation"), 9).desc(), "lvl4_id"]
    return (
        log_spend.filter(isnotnull("lvl4_id") & lit(bool(label_has_variance)))
        .groupBy("lvl4_id")
        .agg(
            safe_divide(covariance, sqrt(variance) * label_stddev).alias("correlation"),
            count("*").alias("buyers"),
            _has_variance("feature").alias("varies"),
        )
        .filter(col("varies") | (col("buyers") < num_customers))
        .orderBy(*rank_order)
        .limit(limit)
        .select(
            "lvl4_id",
            row_number().over(Window.orderBy(*rank_order)).alias("feature_rank"),
            "correlation",
            "buyers",
        )
    )


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index over exact quantile bins of ``baseline``.

    Both inputs are materialized outputs of :func:`build_training_examples`. Equal values share a
    bin, and bin counts are smoothed by adding 0.5 to keep the index finite when a bin is empty.
    Returns no rows if either input is empty.
    """

    def unpivot_features(examples: DataFrame) -> DataFrame:
        decimal_features = examples.select(
            CUSTOMER, *(col(name).cast(MARGIN_TYPE) for name in _DRIFT_FEATURES)
        )
        return decimal_features.unpivot(CUSTOMER, _DRIFT_FEATURES, "feature", "value")

    ranking = rank_rows(unpivot_features(baseline), "feature", "value", CUSTOMER)
    num_examples = ranking.size // len(_DRIFT_FEATURES)
    quantile_positions = [
        -(-bin_no * num_examples // num_bins) - 1 for bin_no in range(1, num_bins)
    ]
    bin_edges = (
        ranking.rows.filter(
            (col("position") % max(num_examples, 1)).isin(quantile_positions)
        )
        .groupBy("feature")
        .agg(sort_array(collect_set("value")).alias("edges"))
    )
    edges_below = F.filter("edges", lambda edge: edge < col("value"))
    samples = (
        unpivot_features(rows).withColumn("now", lit(rows is current))
        for rows in (baseline, current)
    )
    binned = (
        union_by_name(samples)
        .join(broadcast(bin_edges), "feature")
        .withColumn("bin", F.size(edges_below))
    )
    all_bins = posexplode(array_append("edges", None)).alias("bin", "upper_edge")

    feature_window = Window.partitionBy("feature")
    base_share, current_share = (
        (col(count_col) + 0.5) / F.sum(col(count_col) + 0.5).over(feature_window)
        for count_col in ("base_customers", "current_customers")
    )
    return (
        union_by_name([binned, bin_edges.select("feature", all_bins)])
        .groupBy("feature", (col("bin") + 1).alias("bin_no"))
        .agg(
            F.max("upper_edge").alias("upper_edge"),
            count_if(~col("now")).alias("base_customers"),
            count_if("now").alias("current_customers"),
        )
        .withColumns({"base_share": base_share, "current_share": current_share})
        .withColumn(
            "psi", (current_share - base_share) * log(current_share / base_share)
        )
        .withColumn("psi", F.sum("psi").over(feature_window))
        .filter(lit(not current.isEmpty()))
    )


def _aggregate_grouping_sets(core: DataFrame, bought: Column) -> DataFrame:
    """Aggregate each customer's lines by three grouping sets: receipt, category, and day and store.

    Each line contributes once to each set, with the other sets' columns left null. Receipt,
    category and store keys are set only where ``bought`` is true. Amounts are summed only in the
    day and store set.
    """
    is_receipt_set, is_category_set, is_day_set = (
        col("facet") == set_id for set_id in range(3)
    )
    group_keys = {
        RECEIPT: null_unless(RECEIPT, is_receipt_set & bought),
        "lvl3_id": null_unless("lvl3_id", is_category_set & bought),
        STORE: null_unless(STORE, is_day_set & bought),
        "calendar_dt": null_unless("calendar_dt", is_day_set),
        "purchase": is_day_set & is_purchase(),
    }
    amounts = {
        "sales": null_unless("selling_retail_amt", is_day_set),
        "margin": null_unless("e2e_margin", is_day_set),
        "spend": null_unless("selling_retail_amt", is_day_set & bought),
        "promo_spend": null_unless(
            "selling_retail_amt", is_day_set & bought & is_promoted()
        ),
    }
    return (
        core.withColumn("facet", explode(lit([0, 1, 2])))
        .groupBy(CUSTOMER, *(key.alias(name) for name, key in group_keys.items()))
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
    )


def _aggregate_subcategory_log_spend(
    member_lines: DataFrame, product_master: DataFrame, cutoff: date
) -> DataFrame:
    """Return historical log spend per customer and subcategory, with the customer's label."""
    start_date = DateRange.weeks_ending(cutoff, WEEKS_PER_YEAR).first
    purchases = member_lines.filter(is_purchase() & (col("calendar_dt") >= start_date))
    in_history = col("past")
    future_spend = F.sum(null_unless("spend", ~in_history)).over(
        Window.partitionBy(CUSTOMER)
    )
    return (
        lookup(purchases, get_item_attributes(product_master, "lvl4_id"), "item_sk")
        .withColumn("past", col("calendar_dt") <= cutoff)
        .groupBy(CUSTOMER, "past", null_unless("lvl4_id", in_history).alias("lvl4_id"))
        .agg(total_amount().alias("spend"))
        .withColumn("label", log1p(coalesce_zero(future_spend)))
        .filter(in_history)
        .select(CUSTOMER, "lvl4_id", log1p("spend").alias("feature"), "label")
    )


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)


def _sorted_gaps(sorted_dates: Column) -> Column:
    num_gaps = F.size(sorted_dates) - 1
    end_dates = F.slice(sorted_dates, 2, num_gaps)
    start_dates = F.slice(sorted_dates, 1, num_gaps)
    return sort_array(zip_with(end_dates, start_dates, datediff))


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
