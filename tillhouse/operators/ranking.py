"""Exact ranking without sorting an entire table or skewed group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
)

from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialized


class Ranking(NamedTuple):
    """Ranked rows with a zero-based ``position`` column, and the total row count."""

    rows: DataFrame
    size: int


def top_n_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per group in the given order, numbered from 1 in ``rank_col``.

    Spark applies the per-group limit in each task before the shuffle, so a skewed group is never
    shuffled in full to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, row_number.alias(rank_col), *other_cols).filter(
        col(rank_col) <= n
    )


def rank_rows(df: DataFrame, *order: Column | str) -> Ranking:
    """Assign global row positions in the given order, which must end in a unique key.

    The sort range-partitions the rows, and the unique key lets it split a skewed value across
    partitions. Rows are numbered within each partition, then offset by the row counts of the
    preceding partitions. The numbering is materialized first so task retries cannot change it.
    """
    index_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    indexed = materialized(df.orderBy(*order).withColumns(index_cols))
    partition_stats = (
        indexed.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets, total_rows = [], 0
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, total_rows - first_row_id))
        total_rows += row_count
    ranked = (
        indexed.join(
            create_literal_df(df.sparkSession, offsets, "_range int, _shift long"),
            "_range",
        )
        .withColumn("position", col("_serial") + col("_shift"))
        .drop("_range", "_serial", "_shift")
    )
    return Ranking(ranked, total_rows)


def position_to_band(position: Column, size: int, bands: int) -> Column:
    """Map a zero-based position to one of ``bands`` equal-sized bands, numbered from 1."""
    return (call_function("div", position * bands, lit(max(size, 1))) + 1).cast("int")


def with_quantile_bands(
    df: DataFrame, key_col: str, measures: Mapping[str, Column], bands: int
) -> DataFrame:
    """Add a quantile band column for each measure.

    The band is 1 + floor(bands * k / n), where k of the n rows are strictly lower, so equal values
    share a band. ``key_col`` must be unique and measures must be non-null. All measures are ranked
    together, and only each band's upper bound is collected to the driver. ``df`` is read more than
    once, so materialize it first.
    """
    unpivoted = df.select(
        key_col, posexplode(array(*measures.values())).alias("measure", "value")
    )
    ranking = rank_rows(unpivoted, "measure", "value", key_col)
    row_count = ranking.size // len(measures)
    band = position_to_band(
        col("position") - col("measure").cast("long") * row_count, row_count, bands
    )
    upper_bounds = ranking.rows.groupBy("measure", band).agg(F.max("value")).collect()

    def assign_band(index: int, value: Column) -> Column:
        # With fewer rows than bands, exceeding an upper bound skips to the next non-empty band.
        bounds = sorted(
            (band_id, bound)
            for measure, band_id, bound in upper_bounds
            if measure == index
        )
        increments = (
            (value > bound).cast("int") * (next_id - band_id)
            for (band_id, bound), (next_id, _) in pairwise(bounds)
        )
        return sum(increments, lit(1))

    return df.withColumns(
        {
            name: assign_band(index, value)
            for index, (name, value) in enumerate(measures.items())
        }
    )
