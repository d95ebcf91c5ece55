"""Sessionize each customer's lines into shopping trips using a 30-minute inactivity gap.

Time is bucketed into slots the length of that gap. All of a customer's lines in a slot belong to
one trip, and a trip spans consecutive slots. Window functions therefore process one row per
customer and slot, even for high-volume house cards, and a late-arriving line can only affect
trips in its own or an adjacent slot.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    hour,
    isnotnull,
    lag,
    lit,
    make_dt_interval,
    minute,
    sequence,
    unix_date,
)

from tillhouse.functions.dates import collect_distinct_dates, is_in_dates
from tillhouse.functions.keys import RECEIPT, is_member
from tillhouse.functions.measures import distinct_count, line_totals, total_amount
from tillhouse.operators.joins import lookup

TRIP_GAP_MINUTES = 30
SLOT_KEY = ["customer_sk", "slot"]


def build_receipt_fragments(lines: DataFrame) -> DataFrame:
    """Aggregate timestamped member lines by customer, slot and receipt, and add ``day``."""
    return (
        lines.filter(is_member() & isnotnull("transaction_tm"))
        .groupBy("customer_sk", _time_to_slot("transaction_tm").alias("slot"), RECEIPT)
        .agg(
            F.min("transaction_tm").alias("first_tm"),
            F.max("transaction_tm").alias("last_tm"),
            *line_totals(),
        )
        .withColumn("day", _slot_to_date())
    )


def assemble_trips(fragments: DataFrame) -> DataFrame:
    """Sessionize receipt fragments into trips. A receipt may have several, even in one slot."""
    customer_window = Window.partitionBy("customer_sk").orderBy("slot")
    gap = col("first_tm") - lag("last_tm").over(customer_window)
    trip_numbers = (
        fragments.groupBy(*SLOT_KEY)
        .agg(F.min("first_tm").alias("first_tm"), F.max("last_tm").alias("last_tm"))
        .withColumn("starts", gap > make_dt_interval(mins=lit(TRIP_GAP_MINUTES)))
        .select(*SLOT_KEY, count_if("starts").over(customer_window).alias("trip_no"))
    )
    return (
        lookup(fragments, trip_numbers, SLOT_KEY, "inner")
        .groupBy("customer_sk", "trip_no")
        .agg(
            F.min("first_tm").alias("trip_start"),
            F.max("last_tm").alias("trip_end"),
            distinct_count(RECEIPT).alias("baskets"),
            F.sum("line_count").alias("line_count"),
            total_amount("sales_amt").alias("sales_amt"),
        )
        .drop("trip_no")
        .withColumn("trip_dt", col("trip_start").cast("date"))
    )


def find_adjacent_trips(
    trips: DataFrame, fragments: DataFrame, nights: int
) -> DataFrame:
    """Return trips that new fragments may extend or merge: those in the same or an adjacent slot.

    No trip crosses more than ``nights`` midnights, so only a few trip dates are scanned. Fragments
    later than every candidate trip, usually most of a load, are filtered out before the join shuffle.
    """
    slot = col("slot")
    adjacent_slots = explode(array(slot - 1, slot, slot + 1)).alias("slot")
    days = collect_distinct_dates(
        fragments.select("slot").distinct().select(adjacent_slots), _slot_to_date()
    )
    start_dates = {
        day - timedelta(days=offset) for day in days for offset in range(nights + 1)
    }
    candidates = trips.filter(is_in_dates(start_dates, "trip_dt"))
    last_slot = (
        candidates.agg(F.max("trip_end").alias("end"))
        .select(_time_to_slot("end"))
        .first()[0]
    )
    adjacent_keys = fragments.filter(slot - 1 <= lit(last_slot)).select(
        "customer_sk", adjacent_slots
    )
    return (
        _explode_slots(candidates)
        .join(adjacent_keys, SLOT_KEY, "semi")
        .select(*trips.columns)
        .distinct()
    )


def get_affected_fragments(
    all_fragments: DataFrame, trips: DataFrame, new_fragments: DataFrame
) -> DataFrame:
    """Return all fragments in the slots covered by the trips or the new fragments.

    ``all_fragments`` includes the new ones, and ``trips`` comes from :func:`find_adjacent_trips`.
    Outside these trips' slots, no existing fragment can share a slot with a new one, so only the
    trips' dates are reread and most of a load passes through unchanged.
    """
    slots = _explode_slots(trips).select(*SLOT_KEY)
    candidates = all_fragments.filter(
        is_in_dates(collect_distinct_dates(slots, _slot_to_date()), "day")
    )
    unmatched_fragments = lookup(new_fragments, slots, SLOT_KEY, "anti")
    return lookup(candidates, slots, SLOT_KEY, "semi").unionByName(unmatched_fragments)


def get_max_trip_nights(trips: DataFrame) -> int:
    """Return the maximum number of midnights crossed by any trip."""
    return (
        trips.agg(F.max(datediff(col("trip_end").cast("date"), "trip_dt"))).first()[0]
        or 0
    )


def _slot_to_date() -> Column:
    epoch_days = floor(col("slot") * TRIP_GAP_MINUTES / (24 * 60)).cast("int")
    return date_add(lit(date(1970, 1, 1)), epoch_days).alias("day")


def _explode_slots(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "slot",
        explode(sequence(_time_to_slot("trip_start"), _time_to_slot("trip_end"))),
    )


def _time_to_slot(time_col: str) -> Column:
    """Compute the slot index from store-local time, independent of the session time zone."""
    epoch_hours = unix_date(col(time_col).cast("date")).cast("long") * 24 + hour(
        time_col
    )
    return floor((epoch_hours * 60 + minute(time_col)) / TRIP_GAP_MINUTES)
