"""Transaction line predicates and aggregate expressions for sales metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

AMOUNT_TYPE = "decimal(22,2)"
MARGIN_TYPE = "decimal(30,7)"


def is_purchase() -> Column:
    """Check whether a line has a positive amount, excluding returns and zero or null amounts."""
    return col("selling_retail_amt") > 0


def is_return() -> Column:
    """Check whether a line has a negative amount."""
    return col("selling_retail_amt") < 0


def is_promoted() -> Column:
    """Check whether a line was sold on promotion."""
    return col("promo_sales_ind_cd").isin("Y", "y")


def price_units() -> Column:
    """Return 'KG' for items priced by weight and 'UNIT' otherwise."""
    return when(col("item_uom_cd") == "KG", "KG").otherwise("UNIT")


def units_sold() -> Column:
    """Return kilograms for lines priced by weight and item quantity otherwise."""
    is_priced_by_weight = col("price_units") == "KG"
    return when(is_priced_by_weight, col("item_weight")).otherwise(col("item_qty"))


def total_amount(
    column: str = "selling_retail_amt", where: Column | None = None
) -> Column:
    """Sum sales amounts as an exact decimal, returning 0 if there are none."""
    return _sum_or_zero(column, where).cast(AMOUNT_TYPE)


def total_margin(column: str = "e2e_margin", where: Column | None = None) -> Column:
    """Sum margins as an exact decimal, returning 0 if there are none."""
    return _sum_or_zero(column, where).cast(MARGIN_TYPE)


def total_count(column: str, where: Column | None = None) -> Column:
    """Sum pre-aggregated counts, returning 0 if there are none."""
    return _sum_or_zero(column, where)


def line_totals() -> list[Column]:
    """Return the ``line_count`` and ``sales_amt`` aggregates."""
    return [count("*").alias("line_count"), total_amount().alias("sales_amt")]


def money_totals() -> list[Column]:
    """Return the ``sales_amt`` and ``margin_amt`` aggregates, net of returns."""
    return [total_amount().alias("sales_amt"), total_margin().alias("margin_amt")]


def distinct_count(column: str, where: Column | None = None) -> Column:
    """Return the exact count of distinct non-null values."""
    return count_distinct(null_unless(column, where))


def conditional_mean(column: str, where: Column) -> Column:
    """Return the mean over rows matching ``where`` as a double, or null if none match."""
    return safe_divide(F.sum(null_unless(column, where)), count_if(where))


def mean_difference_stderr(column: str, split: Column) -> Column:
    """Return the standard error of the difference in means between ``split`` and ``~split``."""
    mean_variances = (
        safe_divide(var_samp(null_unless(column, group)), count_if(group))
        for group in (split, ~split)
    )
    return sqrt(sum(mean_variances))


def null_unless(column: str, where: Column | None) -> Column:
    """Set values to null in rows that do not match ``where``, so aggregates ignore them."""
    return col(column) if where is None else when(where, col(column))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0 or null."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def _sum_or_zero(column: str, where: Column | None) -> Column:
    return coalesce_zero(F.sum(null_unless(column, where)))


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
