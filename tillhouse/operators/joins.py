"""Join helpers that tolerate skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    isnull,
    last,
    lit,
    struct,
    when,
)

from tillhouse.sources.scratch import materialized

# A join function with the same signature and results as :func:`lookup`.
type Lookup = Callable[..., DataFrame]

ROWS_PER_TASK = 400_000
_ANY_PARTITION_COUNT = 2**24


def repartition_by_size(
    rows: DataFrame, *keys: str, size: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the row count.

    Spark sizes partitions by compressed bytes, a poor estimate of the memory needed to group
    nearly distinct rows. A later grouping by these keys, or a superset, needs no extra shuffle.
    Triggers a count unless ``size`` provides an approximate row count.
    """
    num_partitions = ceil((rows.count() if size is None else size) / ROWS_PER_TASK)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join rows with hot keys, such as a house card or a top item, to a table of any size.

    No broadcast is forced: Spark broadcasts the table if it is under the session's threshold,
    and otherwise shuffles both sides and splits skewed partitions across tasks. This skew join
    optimization applies only when both sides come directly from a shuffle, which is not true of
    a table just grouped by the join key. The ``coalesce`` moves no rows; it only hides the
    table's existing partitioning from the planner.
    """
    return rows.join(table.coalesce(_ANY_PARTITION_COUNT), on, how)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each row twice in a single pass: once as is and once with the two columns swapped."""
    swapped = struct(col(right_col).alias(left_col), col(left_col).alias(right_col))
    other_cols = [name for name in pairs.columns if name not in (left_col, right_col)]
    return pairs.select(
        inline(array(struct(left_col, right_col), swapped)), *other_cols
    )


def with_linked_value(
    rows: DataFrame,
    partition_cols: Sequence[str],
    key_col: str,
    link_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``value_col`` of the row that each row links to.

    ``link_col`` references ``key_col``, which must be unique within each ``partition_cols`` group.
    Null is a group of its own. A self-join would compute the input twice, so each row is instead
    emitted under both its key and its link, and the two are matched in a window.
    """
    match_keys = array(
        struct(col(key_col).alias("_meeting"), lit(True).alias("_gives")),
        struct(col(link_col).alias("_meeting"), lit(False).alias("_gives")),
    )
    linked_value = F.max(when(col("_gives"), col(value_col)))
    return (
        rows.repartition(*partition_cols)
        .select("*", inline(match_keys))
        .withColumn(
            output_col,
            linked_value.over(Window.partitionBy(*partition_cols, "_meeting")),
        )
        .filter(~col("_gives"))
        .drop("_meeting", "_gives")
    )


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each probe row to the latest event with the same keys and a strictly earlier time.

    The event is added as the struct ``output_col``, or null if there is no match. It contains the
    time and the other non-key event columns, whose highest values break ties. Null keys and
    times never match.

    No task processes a key's full history. Rows are first aggregated to distinct timestamps; one
    window then looks back within a day, and another across days using a single row per day.
    """
    join_keys = [*keys, time_col]
    payload_cols = [column for column in events.columns if column not in join_keys]
    probe_times = probes.select(*join_keys).dropna()
    probe_keys = probe_times.select(*keys).distinct()
    candidate_events = lookup(
        events.dropna(subset=join_keys), probe_keys, [*keys], "semi"
    )
    timeline = materialized(
        candidate_events.select(
            *join_keys, struct(time_col, *payload_cols).alias("_event")
        )
        .unionByName(probe_times, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("_event").alias("_event"), bool_or(isnull("_event")).alias("_asked"))
        .withColumn("_day", col(time_col).cast("date"))
    )
    same_day_matches = timeline.withColumn(
        "_same_day", _previous_event([*keys, "_day"], time_col)
    )
    earlier_day_matches = (
        timeline.groupBy(*keys, "_day")
        .agg(F.max("_event").alias("_event"), bool_or("_asked").alias("_asked"))
        .withColumn("_earlier_day", _previous_event(keys, "_day"))
    )
    matches = (
        same_day_matches.filter("_asked")
        .join(earlier_day_matches.filter("_asked"), [*keys, "_day"])
        .select(*join_keys, coalesce("_same_day", "_earlier_day").alias(output_col))
    )
    return lookup(probes, matches, join_keys)


def _previous_event(partition_cols: Sequence[str], order: str) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last("_event", ignorenulls=True).over(preceding_window)
