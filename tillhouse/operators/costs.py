"""Weekly prices and margins per article and banner."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    last,
    lit,
    min_by,
    struct,
)

from tillhouse.functions.keys import BANNER
from tillhouse.functions.measures import (
    MARGIN_TYPE,
    coalesce_zero,
    price_units,
    units_sold,
)
from tillhouse.operators.joins import Lookup, lookup, repartition_by_size
from tillhouse.sources.schemas import require_columns
from tillhouse.sources.scratch import materialized

COST_KEY = ["year_wk", "item_no", BANNER]

# Sentinels that sort nulls last: just above any decimal(10,2) price and decimal(10,4) margin.
_PRICE_CEILING, _MARGIN_CEILING = 10**8, 10**6
# Makes a one-cent price difference outweigh any margin difference in the sort key.
_PRICE_WEIGHT = 10**9


def repartition_by_article_week(rows: DataFrame) -> DataFrame:
    """Repartition costs or sales into bounded-size partitions for grouping by the cost key."""
    return repartition_by_size(rows, "item_no", "year_wk")


def deduplicate_costs(item_costs: DataFrame) -> DataFrame:
    """Keep one row per cost key, choosing the lowest price, then the lowest margin, nulls last."""
    return (
        item_costs.dropna(subset=COST_KEY)
        .groupBy(*COST_KEY)
        .agg(
            F.min("net_price").alias("net_price"),
            _margin_at_lowest_price().alias("e2e_margin"),
        )
    )


def find_cost_conflicts(item_costs: DataFrame) -> DataFrame:
    """Return cost keys with conflicting rows, along with the chosen values and margin range."""
    return (
        repartition_by_article_week(item_costs)
        .dropna(subset=COST_KEY)
        .groupBy(*COST_KEY, "net_price", "e2e_margin")
        .agg(count("*").alias("copies"))
        .groupBy(*COST_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("variants"),
            F.min("net_price").alias("chosen_net_price"),
            _margin_at_lowest_price().alias("chosen_margin"),
            F.min("e2e_margin").alias("min_margin"),
            F.max("e2e_margin").alias("max_margin"),
        )
        .filter(col("variants") > 1)
    )


def attach_margin(
    lines: DataFrame, item_costs: DataFrame, join_fn: Lookup = lookup
) -> DataFrame:
    """Add ``price_units``, the per-unit ``net_price`` and the line's total ``e2e_margin``.

    Lines without a matching cost row are kept with a null price and margin.
    """
    require_columns(
        lines, [*COST_KEY, "item_uom_cd", "item_qty", "item_weight"], "the line table"
    )
    # Put the highest-cardinality join key first to speed up the sort in a sort-merge join.
    return (
        join_fn(lines, deduplicate_costs(item_costs), ["item_no", "year_wk", BANNER])
        .withColumn("price_units", price_units())
        .withColumn("e2e_margin", col("e2e_margin") * units_sold())
    )


def compute_margin_with_last_known_cost(
    core: DataFrame, item_costs: DataFrame
) -> DataFrame:
    """Compute weekly margin per article and banner, forward-filling the last known unit margin.

    Sales and costs are unioned into one time series per article and banner, with at most two rows
    per week.
    """
    sales = materialized(
        core.select(*COST_KEY, units_sold().alias("sold")).dropna(subset=COST_KEY)
    )
    weekly_sales = (
        repartition_by_article_week(sales)
        .groupBy(*COST_KEY)
        .agg(count("*").alias("row_count"), coalesce_zero(F.sum("sold")).alias("units"))
    )
    weekly_costs = (
        deduplicate_costs(repartition_by_article_week(item_costs))
        .dropna(subset="e2e_margin")
        .select(*COST_KEY, struct("year_wk", "e2e_margin").alias("cost"))
    )
    forward_fill_window = (
        Window.partitionBy("item_no", BANNER)
        .orderBy("year_wk", isnull("cost"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = weekly_sales.unionByName(weekly_costs, allowMissingColumns=True)
    return (
        repartition_by_size(
            timeline, "item_no", BANNER, size=sales.count() + item_costs.count()
        )
        .withColumn("cost", last("cost", ignorenulls=True).over(forward_fill_window))
        .dropna(subset="row_count")
        .select(
            *COST_KEY,
            "row_count",
            col("cost.year_wk").alias("cost_year_wk"),
            col("cost.e2e_margin").alias("unit_margin"),
            (col("cost.e2e_margin") * col("units"))
            .cast(MARGIN_TYPE)
            .alias("margin_amt"),
        )
    )


def _margin_at_lowest_price() -> Column:
    """Return the margin of the lowest-priced row, breaking ties by lowest margin.

    Uses a single exact numeric sort key, because a struct key forces a sort-based aggregation.
    """
    price = coalesce("net_price", lit(_PRICE_CEILING))
    margin = coalesce("e2e_margin", lit(_MARGIN_CEILING))
    return min_by("e2e_margin", price * _PRICE_WEIGHT + margin)
