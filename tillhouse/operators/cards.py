"""Map loyalty cards to the customers who hold them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    isnull,
    lit,
    signum,
    struct,
    when,
)

from tillhouse.functions.dates import DateRange
from tillhouse.functions.keys import CUSTOMER, RECEIPT, card_key, is_member
from tillhouse.functions.measures import total_count, total_margin
from tillhouse.operators.joins import Lookup, lookup, repartition_by_size
from tillhouse.sources.schemas import require_columns

# Sort columns for a card's listings; the listing with the highest values is the latest.
_LISTING_ORDER = {"listed_dt": "date", "file_name": "string", "line_no": "int"}


def get_card_holders(card_map: DataFrame) -> DataFrame:
    """Return the distinct non-null (``card_key``, customer) pairs."""
    return card_map.select(card_key().alias("card_key"), CUSTOMER).dropna().distinct()


def attach_card_id(
    rows: DataFrame, card_map: DataFrame, join_fn: Lookup = lookup
) -> DataFrame:
    """Inner join to card holders, returning one row per input row and holder of its card."""
    require_columns(rows, ["customer_card_sk"], "the table of card keys")
    holders = get_card_holders(card_map).withColumnRenamed(
        "card_key", "customer_card_sk"
    )
    return join_fn(rows, holders, "customer_card_sk", "inner")


def get_member_lines(
    lines: DataFrame, card_map: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return member lines in the date range, with one row per line and card holder."""
    return attach_card_id(lines.filter(date_range.contains() & is_member()), card_map)


def aggregate_member_totals(
    lines: DataFrame, card_map: DataFrame, date_range: DateRange, *group_cols: str
) -> DataFrame:
    """Pre-aggregate member lines by card and ``group_cols``, then join to card holders.

    Purchases and returns are grouped separately, so the result can replace
    :func:`get_member_lines` in sums and distinct counts with a much smaller shuffle.
    ``line_count`` is the number of source lines in each row.
    """
    amount_col = "selling_retail_amt"
    totals = (
        lines.filter(date_range.contains() & is_member())
        .groupBy("customer_card_sk", *group_cols, signum(amount_col).alias("sign"))
        .agg(F.sum(amount_col).alias(amount_col), count("*").alias("line_count"))
    )
    return attach_card_id(totals, card_map)


def initialize_holders(card_map: DataFrame) -> DataFrame:
    """Build the initial holders table for :func:`merge_listings`, with null listing columns."""
    null_cols = {
        column: lit(None).cast(dtype) for column, dtype in _LISTING_ORDER.items()
    }
    return get_card_holders(card_map).withColumns({"origin": lit("kept"), **null_cols})


def merge_listings(holders: DataFrame, listings: DataFrame) -> DataFrame:
    """Upsert each card's latest listing, replacing all its holders and recording the ``origin``.

    Each pair tracks the listing that set it, so a late-arriving file cannot overwrite a newer one.
    """
    pair_keys = ["card_key", CUSTOMER]
    listing_cols = [*_LISTING_ORDER, CUSTOMER]
    latest_listings = (
        listings.select(card_key().alias("card_key"), *listing_cols)
        .unionByName(
            holders.dropna(subset="listed_dt").select("card_key", *listing_cols)
        )
        .groupBy("card_key")
        .agg(F.max(struct(*listing_cols)).alias("latest"))
        .select("card_key", "latest.*")
    )
    existing_cards = (
        holders.select("card_key").distinct().withColumn("known_card", lit(True))
    )
    existing_pairs = holders.select(*pair_keys, lit(True).alias("known_pair"))
    origin = (
        when(col("known_pair"), "confirmed")
        .when(col("known_card"), "reassigned")
        .otherwise("inserted")
    )
    upserts = (
        latest_listings.join(existing_cards, "card_key", "left")
        .join(existing_pairs, pair_keys, "left")
        .select(*pair_keys, origin.alias("origin"), *_LISTING_ORDER)
    )
    return upserts.unionByName(
        lookup(holders, latest_listings.select("card_key"), "card_key", "anti")
    )


def to_card_map(holders: DataFrame) -> DataFrame:
    """Convert (``card_key``, customer) pairs to the feed's schema, restoring the key prefix."""
    return holders.select(
        concat(lit("C"), "card_key").alias("customer_card_sk"), CUSTOMER
    )


def aggregate_card_holder_totals(core: DataFrame) -> DataFrame:
    """Return the row count and total margin per (``card_key``, customer) in a core table."""
    grouped = core.groupBy(col("customer_card_sk").alias("card_key"), CUSTOMER)
    return grouped.agg(count("*").alias("rows"), total_margin().alias("margin"))


def build_restatement_report(previous_totals: DataFrame, core: DataFrame) -> DataFrame:
    """Reconcile a restated core table with previous totals, per customer.

    ``previous_totals`` is an earlier output of :func:`aggregate_card_holder_totals`.
    """
    pair_keys = ["card_key", CUSTOMER]
    current_totals = aggregate_card_holder_totals(core).toDF(
        *pair_keys, "rows_now", "margin_now"
    )
    receipt_lines = repartition_by_size(
        core.select(CUSTOMER, RECEIPT, "line_no"), CUSTOMER, RECEIPT
    )
    line_counts = receipt_lines.groupBy(CUSTOMER).agg(
        count_distinct(RECEIPT, "line_no").alias("lines")
    )
    return (
        previous_totals.join(current_totals, pair_keys, "full")
        .unionByName(line_counts, allowMissingColumns=True)
        .groupBy(CUSTOMER)
        .agg(
            total_count("rows").alias("rows_before"),
            total_count("rows", isnull("rows_now")).alias("rows_removed"),
            total_count("rows_now", isnull("rows")).alias("rows_added"),
            total_count("rows_now").alias("rows_after"),
            total_count("lines").alias("lines_after"),
            total_margin("margin").alias("margin_before"),
            total_margin("margin_now").alias("margin_after"),
        )
    )
