"""Load tracking, deduplication, price outlier detection and return matching for receipt lines."""

from collections.abc import Iterable, Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, datediff, explode, floor, when

from tillhouse.functions.keys import RECEIPT, is_member
from tillhouse.functions.measures import is_purchase, is_return, price_units, units_sold
from tillhouse.functions.ordering import descending_time_key, min_row_by
from tillhouse.operators.joins import asof_join, lookup, repartition_by_size
from tillhouse.operators.products import get_item_attributes
from tillhouse.sources.schemas import LINE_COLUMNS

LINE_KEY = [RECEIPT, "line_no"]
_LINE_VALUE_COLUMNS = [name for name in LINE_COLUMNS if name not in LINE_KEY]
# Co-locating a receipt's lines improves shuffle compression. Very large receipts are split into
# pages of this many lines to limit skew.
_LINES_PER_PAGE = 1000


def count_lines_by_load_date(lines: DataFrame) -> dict[str, int]:
    """Return the line count per load date, used to track what a table has ingested."""
    return {
        str(load_date): count
        for load_date, count in lines.groupBy("load_dt").count().collect()
    }


def find_changed_load_dates(
    ingested_counts: Mapping[str, int], source_counts: Mapping[str, int]
) -> list[date]:
    """Return all load dates whose ingested and source counts differ, regardless of age."""
    changed_dates = (
        day
        for day in {*ingested_counts, *source_counts}
        if ingested_counts.get(day) != source_counts.get(day)
    )
    return sorted(map(date.fromisoformat, changed_dates))


def split_into_batches(dates: Iterable[date], num_batches: int) -> list[list[date]]:
    """Split dates into ``num_batches`` consecutive batches, or fewer if there are too few dates."""
    sorted_dates = sorted(dates)
    boundaries = sorted(
        {len(sorted_dates) * i // num_batches for i in range(num_batches + 1)}
    )
    return [sorted_dates[start:end] for start, end in pairwise(boundaries)]


def deduplicate_lines(lines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Deduplicate to one row per receipt line, merging with an ``existing`` result if given.

    Keeps the latest load, breaking ties by the minimum row. ``load_days`` lists every date on
    which the line was loaded, so merges are idempotent and independent of batch order.
    """
    versions = lines.withColumn("seen_dt", col("load_dt"))
    if existing is not None:
        existing_versions = existing.select(
            *LINE_COLUMNS, explode("load_days").alias("seen_dt")
        )
        versions = versions.unionByName(existing_versions)
    paged = versions.withColumn("page", floor(col("line_no") / _LINES_PER_PAGE))
    return (
        repartition_by_size(paged, RECEIPT, "page")
        .groupBy(*LINE_KEY, "page")
        .agg(
            min_row_by(descending_time_key("load_dt"), *_LINE_VALUE_COLUMNS).alias(
                "winner"
            ),
            collect_set("seen_dt").alias("load_days"),
            F.min("seen_dt").alias("first_load_dt"),
        )
        .select(
            *LINE_KEY,
            *(f"winner.{name}" for name in _LINE_VALUE_COLUMNS),
            "first_load_dt",
            "load_days",
        )
    )


def detect_price_outliers(
    lines: DataFrame,
    product_master: DataFrame,
    outlier_factor: int = 10,
    min_peers: int = 10,
) -> DataFrame:
    """Compare each purchase's unit price with the exact median for its article and pricing unit.

    ``excess_amt`` is the amount charged above the median for lines priced at ``outlier_factor``
    times the median or more, and 0 otherwise. Medians are computed from counts per price, so no
    window runs over individual lines.
    """
    group_cols = ["item_no", "price_units"]
    amount = col("selling_retail_amt")
    articles = get_item_attributes(
        product_master.dropna(subset="item_no"), "item_no", "item_uom_cd"
    )
    priced_lines = (
        lookup(lines.filter(is_purchase()), articles, "item_sk", "inner")
        .withColumn("price_units", price_units())
        .withColumn("units", units_sold())
        .filter(col("units") > 0)
        .withColumn(
            "unit_price", F.round(amount / col("units"), 2).cast("decimal(16,2)")
        )
    )
    peer_window = Window.partitionBy(*group_cols)
    medians = (
        priced_lines.groupBy(*group_cols, "unit_price")
        .count()
        .withColumn("reached", F.sum("count").over(peer_window.orderBy("unit_price")))
        .withColumn("peer_lines", F.sum("count").over(peer_window))
        .filter(2 * col("reached") >= col("peer_lines"))
        .groupBy(*group_cols, "peer_lines")
        .agg(F.min("unit_price").alias("median_price"))
    )
    price = col("unit_price")
    median = col("median_price")
    is_outlier = (
        (col("peer_lines") >= min_peers)
        & (median > 0)
        & (price >= outlier_factor * median)
    )
    excess = (
        when(is_outlier, amount - median * col("units"))
        .otherwise(0)
        .cast("decimal(22,5)")
    )
    return lookup(priced_lines, medians, group_cols).select(
        *(
            *LINE_KEY,
            "load_dt",
            "calendar_dt",
            "customer_sk",
            *group_cols,
            "units",
            amount,
        ),
        *("unit_price", "peer_lines", median, excess.alias("excess_amt")),
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each member's return to their most recent prior purchase of the item, if any."""
    join_keys = ["customer_sk", "item_sk"]
    time_col = "transaction_tm"
    amount_col = "selling_retail_amt"
    member_lines = lines.filter(is_member()).select(
        *LINE_KEY, *join_keys, time_col, amount_col
    )
    returns = member_lines.filter(is_return())
    purchases = member_lines.filter(is_purchase())
    sale = col("sale")
    return asof_join(returns, purchases, join_keys, time_col, "sale").select(
        *member_lines.columns,
        sale[RECEIPT].alias("sale_transaction_rk"),
        sale[time_col].alias("sale_tm"),
        sale[amount_col].alias("sale_amt"),
        datediff(time_col, sale[time_col]).alias("days_between"),
    )
