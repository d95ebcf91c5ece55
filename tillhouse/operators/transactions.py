"""Clean and enrich raw receipt lines to build the core table."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, when

from tillhouse.functions.dates import DateRange
from tillhouse.functions.keys import BANNER, CUSTOMER, STORE, is_member, outlet_number
from tillhouse.operators.blocks import BLOCK, WeekBlocks
from tillhouse.operators.cards import attach_card_id, get_card_holders
from tillhouse.operators.costs import attach_margin, repartition_by_article_week
from tillhouse.operators.joins import Lookup, lookup
from tillhouse.operators.products import LEVELS, get_item_attributes
from tillhouse.operators.stores import (
    attach_banner,
    attach_store_number,
    get_outlet_stores,
)
from tillhouse.sources.schemas import require_columns

# Lines rejected for these reasons can be recovered by fixing the line or the master data.
REPAIRABLE_OUTCOMES = ("no_date", "no_customer", "no_calendar", "no_store")

_PRODUCT_FIELDS = ("item_no", "item_uom_cd", *LEVELS)


class Dimensions(NamedTuple):
    """Dimension tables joined to the lines: the repaired calendar and the other, raw feeds."""

    calendar: DataFrame
    card_map: DataFrame
    product_master: DataFrame
    store_versions: DataFrame
    item_costs: DataFrame


def clean_lines(
    lines: DataFrame,
    card_map: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    *,
    columns: Sequence[str] = (),
    start: date | None = None,
    end: date | None = None,
    join: Lookup = lookup,
) -> DataFrame:
    """Filter to lines with a known customer and calendar date, and add week and product columns.

    ``calendar`` must have one row per date and ``products`` one per item. Lines with unknown items
    are kept because they are still sales. ``columns`` optionally selects a subset of the input
    columns; ``start`` and ``end`` are optional inclusive date bounds.
    """
    join_keys = ["customer_sk", "customer_card_sk", "calendar_dt", "item_sk"]
    require_columns(lines, [*join_keys, *columns], "the line table")
    predicate = is_member()
    if start:
        predicate &= col("calendar_dt") >= start
    if end:
        predicate &= col("calendar_dt") <= end

    # Broadcast the calendar: at one row per day, it stays small regardless of sales volume.
    with_customer = attach_card_id(lines.filter(predicate), card_map, join)
    enriched = join(with_customer, products, "item_sk").join(
        broadcast(calendar), "calendar_dt"
    )
    added_cols = [
        name for name in (*calendar.columns, *products.columns) if name not in join_keys
    ]
    return enriched.selectExpr(*(columns or lines.columns), CUSTOMER, *added_cols)


def clean_lines_by_week(
    lines: DataFrame, card_map: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Apply :func:`clean_lines` to all dates and columns, shuffling the lines only once."""
    blocks = WeekBlocks.of(lines.filter(is_member()), calendar)
    partitioned = blocks.gathered(blocks.keys)
    return clean_lines(
        partitioned, card_map, calendar, products, join=blocks.lookup
    ).drop(BLOCK)


def clean_window_lines(
    lines: DataFrame,
    dimensions: Dimensions,
    window: DateRange,
    columns: Sequence[str],
    join: Lookup = lookup,
) -> DataFrame:
    """Clean the lines in the date window, keeping ``columns``, without adding store or margin."""
    return clean_lines(
        lines,
        dimensions.card_map,
        dimensions.calendar,
        get_item_attributes(dimensions.product_master, *_PRODUCT_FIELDS),
        columns=columns,
        start=window.first,
        end=window.last,
        join=join,
    )


def clean_window_lines_by_week(
    lines: DataFrame, dimensions: Dimensions, window: DateRange, columns: Sequence[str]
) -> DataFrame:
    """Apply :func:`clean_window_lines`, shuffling the lines only once.

    Intended for jobs that use every column.
    """
    blocks = _partition_member_lines(lines, dimensions.calendar, window)
    partitioned = blocks.gathered(blocks.keys)
    columns = columns or lines.columns
    return clean_window_lines(partitioned, dimensions, window, columns, blocks.lookup)


def core_rows(
    lines: DataFrame,
    dimensions: Dimensions,
    window: DateRange,
    columns: Sequence[str],
    *,
    by_week: bool = False,
) -> DataFrame:
    """Clean the lines in the date window and add store, banner and margin.

    The result has one row per line, cardholder and store.

    Products, banners and costs are grouped by their join keys, so Spark eliminates those joins
    from queries that read none of their columns. Costs are filtered to the window's weeks before
    the shuffle. Only the calendar's week column is shuffled; its other columns are joined last.

    Use ``by_week`` when writing the result with all columns. The lines are then shuffled only
    once, into :class:`WeekBlocks`, and the output is ready for a date-partitioned write.
    """
    calendar = dimensions.calendar
    stores = dimensions.store_versions
    weeks = calendar.filter(window.contains()).select("calendar_dt", "year_wk")
    costs = dimensions.item_costs.join(broadcast(weeks), "year_wk", "semi")
    line_cols = columns
    join = lookup
    join_costs = lookup
    if by_week:
        blocks = _partition_member_lines(lines, weeks, window)
        lines = blocks.gathered(blocks.keys)
        costs = repartition_by_article_week(costs)
        line_cols, join = [*columns, BLOCK], blocks.lookup
        articles = (
            dimensions.product_master.select("item_sk", "item_no").dropna().distinct()
        )
        join_costs = partial(blocks.weekly_lookup, articles)
    cleaned = clean_window_lines(
        lines, dimensions._replace(calendar=weeks), window, line_cols, join
    )
    with_store = attach_banner(attach_store_number(cleaned, stores), stores)
    with_margin = attach_margin(with_store, costs, join_costs)
    enriched = with_margin.join(
        broadcast(calendar.drop("year_wk")), "calendar_dt", "left"
    )
    added_cols = [
        *_PRODUCT_FIELDS,
        STORE,
        BANNER,
        "price_units",
        "net_price",
        "e2e_margin",
    ]
    return enriched.selectExpr(
        *columns, CUSTOMER, *calendar.drop("calendar_dt").columns, *added_cols
    )


def build_incremental_core_rows(
    lines: DataFrame,
    dimensions: Dimensions,
    window: DateRange,
    columns: Sequence[str],
    *,
    by_week: bool = False,
) -> DataFrame:
    """Build core rows for a batch, first computing its date range to join only relevant costs."""
    window_lines = lines.filter(window.contains())
    min_date, max_date = window_lines.agg(
        F.min("calendar_dt"), F.max("calendar_dt")
    ).first()
    batch_window = DateRange(min_date or window.last, max_date or window.last)
    return core_rows(lines, dimensions, batch_window, columns, by_week=by_week)


def with_outcome(
    lines: DataFrame,
    card_map: DataFrame,
    calendar: DataFrame,
    store_versions: DataFrame,
    window: DateRange,
) -> DataFrame:
    """Add each line's ``outcome``: the first core table validation rule it fails, or 'kept'."""
    dimension_keys = {
        "customer_card_sk": get_card_holders(card_map).select("card_key"),
        "calendar_dt": calendar.select("calendar_dt"),
        "outlet_no": get_outlet_stores(store_versions).select("outlet_no"),
    }
    flagged = lines.withColumn("outlet_no", outlet_number())
    for key, values in dimension_keys.items():
        valid_keys = values.toDF(key).distinct().withColumn(f"known_{key}", lit(True))
        flagged = lookup(flagged, valid_keys, key)
    outcome = (
        when(isnull("calendar_dt"), "no_date")
        .when(~window.contains(), "outside_window")
        .when(~is_member(), "anonymous")
        .when(isnull("known_customer_card_sk"), "no_customer")
        .when(isnull("known_calendar_dt"), "no_calendar")
        .when(isnull("known_outlet_no"), "no_store")
        .otherwise("kept")
    )
    return flagged.select(*lines.columns, outcome.alias("outcome"))


def _partition_member_lines(
    lines: DataFrame, calendar: DataFrame, window: DateRange
) -> WeekBlocks:
    return WeekBlocks.of(lines.filter(is_member() & window.contains()), calendar)
