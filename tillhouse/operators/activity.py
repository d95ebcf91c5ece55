"""Customer activity over time: weekly snapshots, flows, spells and survival curves.

Lines are aggregated to one row per customer and day or week before any window function runs,
so a house card needs no more task memory than a daily shopper.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    when,
)

from tillhouse.functions.dates import Snapshots
from tillhouse.functions.keys import CUSTOMER
from tillhouse.functions.measures import (
    is_purchase,
    safe_divide,
    total_amount,
    total_count,
)

_SNAPSHOTS_PER_BUCKET = 4


def active_history(
    lines: DataFrame, snapshots: Snapshots, active_weeks: int, *, arranged: bool = False
) -> DataFrame:
    """Return one row per snapshot and customer who bought in the ``active_weeks`` ending on it.

    With ``arranged``, the output is partitioned for writing by snapshot. The shuffle runs before
    the intervals are exploded into snapshots, while the row count is still small.
    """
    intervals = _build_snapshot_intervals(lines, snapshots, active_weeks)
    return (
        (_repartition_by_snapshot_bucket(intervals) if arranged else intervals)
        .withColumn("age", _explode_snapshot_ages())
        .select(
            snapshots.date_at(col("age")).alias("snapshot_dt"),
            CUSTOMER,
            "last_purchase_dt",
        )
    )


def compute_active_flows(
    lines: DataFrame, snapshots: Snapshots, active_weeks: int
) -> DataFrame:
    """Count the changes in the active customer base at each snapshot after the first.

    Identical intervals are aggregated before being exploded into snapshots, so the full
    per-customer history is never built.
    """
    age, last_age = col("age"), col("to_age")
    flow_type = (
        when(age == col("from_age"), col("entry"))
        .when(age < last_age, "lapsed")
        .otherwise("retained")
    )
    flow_types = ["retained", "first_time", "reactivated", "lapsed"]
    counts = (
        _build_snapshot_intervals(lines, snapshots, active_weeks)
        .groupBy("from_age", "to_age", "entry", "lapses")
        .agg(count("*").alias("customers"))
        .withColumn("age", _explode_snapshot_ages(beyond=col("lapses").cast("int")))
        .groupBy(snapshots.date_at(age).alias("snapshot_dt"))
        .agg(
            *(
                total_count("customers", flow_type == name).alias(name)
                for name in flow_types
            )
        )
    )
    retained, first_time, reactivated, lapsed = map(col, flow_types)
    return (
        Snapshots(snapshots.last, snapshots.weeks - 1)
        .frame(lines.sparkSession)
        .join(counts, "snapshot_dt", "left")
        .fillna(0, flow_types)
        .select(
            "snapshot_dt",
            (retained + first_time + reactivated).alias("active"),
            *flow_types,
            safe_divide(lapsed, retained + lapsed).alias("lapse_rate"),
        )
    )


def aggregate_purchase_days(lines: DataFrame) -> DataFrame:
    """Return one row per customer and purchase date, with that day's ``spend_amt``."""
    purchases = lines.filter(is_purchase())
    return purchases.groupBy(CUSTOMER, "calendar_dt").agg(
        total_amount().alias("spend_amt")
    )


def build_active_spells(
    lines: DataFrame, prior_day: date, active_weeks: int
) -> DataFrame:
    """Sessionize each customer's purchase dates into spells, split at gaps over ``active_weeks``."""
    customer_window = Window.partitionBy(CUSTOMER).orderBy("calendar_dt")
    gap_days = datediff("calendar_dt", lag("calendar_dt").over(customer_window))
    return (
        aggregate_purchase_days(lines)
        .withColumn("days_away", when(gap_days > 7 * active_weeks, gap_days))
        .withColumn(
            "spell_no", (count("days_away").over(customer_window) + 1).cast("int")
        )
        .groupBy(CUSTOMER, "spell_no")
        .agg(
            F.min("calendar_dt").alias("first_dt"),
            F.max("calendar_dt").alias("last_dt"),
            count("*").alias("purchase_days"),
            total_amount("spend_amt").alias("spend_amt"),
            F.max("days_away").alias("days_away"),
        )
        .withColumn(
            "lapsed", col("last_dt") <= prior_day - timedelta(weeks=active_weeks)
        )
    )


def estimate_survival_curve(
    spells: DataFrame, prior_day: date, active_weeks: int
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of how many weeks a customer's first spell lasts.

    Ongoing spells are censored at ``prior_day``. The window for the cumulative product processes
    only one row per week.
    """
    lapsed = col("lapsed")
    end_date = when(lapsed, date_add("last_dt", 7 * active_weeks)).otherwise(prior_day)
    is_final_week = col("week_no") == col("duration")
    return (
        spells.filter(col("spell_no") == 1)
        .groupBy(
            floor(datediff(end_date, "first_dt") / 7).cast("int").alias("duration"),
            lapsed,
        )
        .agg(count("*").alias("customers"))
        .withColumn("week_no", explode(sequence(lit(0), "duration")))
        .groupBy("week_no")
        .agg(
            F.sum("customers").alias("at_risk"),
            total_count("customers", is_final_week & lapsed).alias("lapses"),
            total_count("customers", is_final_week & ~lapsed).alias("censored"),
        )
        .withColumn(
            "survival",
            product(1 - safe_divide("lapses", "at_risk")).over(
                Window.orderBy("week_no")
            ),
        )
    )


def _build_snapshot_intervals(
    lines: DataFrame, snapshots: Snapshots, active_weeks: int
) -> DataFrame:
    """Return, per customer and purchase week, the active snapshots where that week is their latest.

    Intervals run from ``from_age`` down to ``to_age`` and never overlap. ``entry`` is the flow
    type at the first snapshot, and ``lapses`` is whether the customer lapses after the last.
    """
    age = col("age")
    customer_window = Window.partitionBy(CUSTOMER).orderBy(age.desc())
    prev_age = lag(age).over(customer_window)
    next_age = lead(age).over(customer_window)
    entry_type = (
        when(prev_age.isNull(), "first_time")
        .when(prev_age - age > active_weeks, "reactivated")
        .otherwise("retained")
    )
    return (
        lines.filter(is_purchase() & snapshots.reach(active_weeks).contains())
        .groupBy(CUSTOMER, snapshots.age_of("calendar_dt").alias("age"))
        .agg(F.max("calendar_dt").alias("last_purchase_dt"))
        .select(
            CUSTOMER,
            "last_purchase_dt",
            least(age, lit(snapshots.weeks - 1)).alias("from_age"),
            greatest(age - active_weeks + 1, next_age + 1, lit(0)).alias("to_age"),
            entry_type.alias("entry"),
            (next_age.isNull() | (age - next_age > active_weeks)).alias("lapses"),
        )
        .filter(col("from_age") >= col("to_age"))
    )


def _repartition_by_snapshot_bucket(intervals: DataFrame) -> DataFrame:
    """Split intervals into snapshot buckets and rebalance to one task each, or several if large."""
    bucket_bounds = (
        floor(col(bound) / _SNAPSHOTS_PER_BUCKET) for bound in ("to_age", "from_age")
    )
    bucket_min_age = (col("span") * _SNAPSHOTS_PER_BUCKET).cast("int")
    return (
        intervals.withColumn("span", explode(sequence(*bucket_bounds)))
        .withColumn(
            "from_age", least("from_age", bucket_min_age + _SNAPSHOTS_PER_BUCKET - 1)
        )
        .withColumn("to_age", greatest("to_age", bucket_min_age))
        .hint("rebalance", "span")
    )


def _explode_snapshot_ages(beyond: Column | int = 0) -> Column:
    return explode(sequence("from_age", col("to_age") - beyond, lit(-1)))
