"""Approximate aggregations that use fixed-size sketches to avoid shuffling every key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    concat,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from tillhouse.functions.dates import Snapshots, truncate_to_month
from tillhouse.functions.keys import CUSTOMER, RECEIPT, is_member
from tillhouse.functions.measures import is_purchase, total_amount
from tillhouse.operators.products import attach_required_attribute

PERCENTILES = (25, 50, 75, 90, 99)

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A percentile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# The count error is at most 3.5 / 8192 of all rows, which is under 0.05%.
_MAX_TRACKED_KEYS = 6_000
# Midpoint cutoff: sketch error can neither exclude a value at 0.5% nor include one under 0.4%.
_HEAVY_HITTER_THRESHOLD = 0.0045
# Number of intermediate tasks that merge the scan tasks' sketches before the final merge.
_MERGE_PARTITIONS = 256


def build_weekly_customer_sketches(
    member_lines: DataFrame, product_master: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per department and week ending on a snapshot date."""
    week_end = snapshots.date_at(snapshots.age_of("calendar_dt"))
    # Hash the IDs because the sketch ignores empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64(CUSTOMER), _HLL_LG_CONFIG_K)
    return (
        attach_required_attribute(
            member_lines.filter(is_purchase()), product_master, "lvl2_id"
        )
        .groupBy(week_end.alias("week_end_dt"), "lvl2_id")
        .agg(buyer_sketch.alias("buyers"))
    )


def estimate_active_customers(
    sketches: DataFrame, snapshots: Snapshots, active_weeks: int
) -> DataFrame:
    """Estimate distinct buyers per department over the ``active_weeks`` up to each snapshot."""
    week_offset = explode(sequence(lit(0), lit(active_weeks - 1)))
    return (
        sketches.withColumn("weeks_later", week_offset)
        .withColumn("snapshot_dt", date_add("week_end_dt", col("weeks_later") * 7))
        .filter(col("snapshot_dt").between(snapshots.first, snapshots.last))
        .groupBy("snapshot_dt", "lvl2_id")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("active_customers"))
    )


def estimate_basket_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly basket value percentiles, separately for members and anonymous shoppers."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        lines.groupBy(RECEIPT)
        .agg(
            total_amount().alias("amount"),
            F.min("calendar_dt").alias("day"),
            (~bool_or(is_member())).alias("anonymous"),
        )
        .filter(isnotnull("day"))
        .groupBy(truncate_to_month("day").alias("basket_month"), "anonymous")
        .agg(
            count("*").alias("baskets"),
            percentile_approx("amount", fractions, _QUANTILE_ACCURACY).alias("amounts"),
        )
        .select("*", posexplode("amounts").alias("place", "basket_amt"))
        .withColumn("percentile", get(lit(list(percentiles)), "place"))
        .select("basket_month", "anonymous", "percentile", "baskets", "basket_amt")
    )


def find_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find each column's most frequent non-null values in a single scan.

    Values in at least 0.5% of rows are always included; those under 0.4% are always excluded.
    """
    max_tracked_keys = lit(_MAX_TRACKED_KEYS)

    def build_sketch_aggs(function_name: str) -> list[Column]:
        return [
            call_function(function_name, col(name), max_tracked_keys).alias(name)
            for name in columns
        ]

    # Merging zero sketches is an error, so group by a constant: empty input then yields no group.
    merged = (
        df.withColumn("lane", spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("lane")
        .agg(count("*").alias("lines"), *build_sketch_aggs("approx_top_k_accumulate"))
        .groupBy(lit(True))
        .agg(
            F.sum("lines").alias("total_lines"),
            *build_sketch_aggs("approx_top_k_combine"),
        )
    )
    return (
        merged.select(inline(concat(*map(_frequent_values, columns))), "total_lines")
        .filter(isnotnull("key_value"))
        .filter(col("line_count") >= col("total_lines") * _HEAVY_HITTER_THRESHOLD)
    )


def _frequent_values(column: str) -> Column:
    """Return a sketch's top k values, where k is twice the maximum number of heavy hitters."""
    top_k = call_function(
        "approx_top_k_estimate", col(column), lit(int(2 / _HEAVY_HITTER_THRESHOLD))
    )
    return transform(
        top_k,
        lambda entry: struct(
            lit(column).alias("key_column"),
            entry["item"].cast("string").alias("key_value"),
            entry["count"].alias("line_count"),
        ),
    )
