"""Incremental nightly updates of the core table and the active customer history.

A core table's metadata records the number of lines in its window per load date. Comparing those
counts with the feed detects every line that has arrived since, regardless of its ``load_dt``.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tillhouse.errors import ConfigError
from tillhouse.functions.dates import Snapshots, collect_distinct_dates, is_in_dates
from tillhouse.operators import activity
from tillhouse.operators.lines import find_changed_load_dates
from tillhouse.plans.datasets import (
    ACTIVE_HISTORY,
    CORE,
    get_core_between,
    build_core_from_lines,
    build_load_metadata,
)
from tillhouse.session import override_settings
from tillhouse.sources.filesystem import Location
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.warehouse import Warehouse

# Core rows are many times larger in memory than on disk, so limit each copy task to eight files.
_FILE_COALESCE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "4m",
}


def advance_core(warehouse: Warehouse) -> StoredTable:
    """Return the run date's core table, building it if it is missing.

    The build is incremental from the latest earlier table, or a full load if there is none.
    """
    if not CORE.is_stored(warehouse):
        names = Location(warehouse.spark, warehouse.folder(CORE.name)).names()
        for name in reversed(names):
            if name[0].isdigit() and name < warehouse.stamp["run_date"]:
                previous = warehouse.with_settings(run_date=date.fromisoformat(name))
                if CORE.is_stored(previous):
                    return carry_core_forward(previous, warehouse)
    return CORE.ensure(warehouse)


def carry_core_forward(previous: Warehouse, current: Warehouse) -> StoredTable:
    """Build a run's core table incrementally from a previous run's, which is left unchanged."""
    source = CORE.table(previous)
    target = CORE.table(current)
    is_stale, needs_cleaning = _build_refresh_filters(
        previous, build_load_metadata(previous)["loads"]
    )
    is_new_date = col("calendar_dt") > previous.config.prior_day
    cleaned_df = build_core_from_lines(
        current,
        current.input("txn_lines").filter(needs_cleaning | is_new_date),
        by_week=True,
    )
    unchanged_df = source.read().filter(
        current.config.core_window.contains() & ~is_stale
    )
    metadata = CORE.stamp(current) | build_load_metadata(current)
    with override_settings(current.spark, _FILE_COALESCE_SETTINGS):
        target.replace(unchanged_df.unionByName(cleaned_df), arrange=False, **metadata)
    return target


def ingest_late_lines(warehouse: Warehouse) -> None:
    """Update the stored core table with the lines that have arrived since its last write."""
    table = CORE.table(warehouse)
    load_metadata = build_load_metadata(warehouse)
    if load_metadata["loads"] != table.notes()["loads"]:
        is_stale, needs_cleaning = _build_refresh_filters(
            warehouse, load_metadata["loads"]
        )
        stale_dates = table.read().filter(is_stale).select("calendar_dt").distinct()
        cleaned_df = build_core_from_lines(
            warehouse, warehouse.input("txn_lines").filter(needs_cleaning), by_week=True
        )
        table.swap(stale_dates, cleaned_df, arrange=False, **load_metadata)


def advance_history(warehouse: Warehouse) -> StoredTable:
    """Add missing snapshots through the prior day, or backfill the history on the first run.

    Snapshots keep the weekday of the initial load, and those from earlier run dates are immutable.
    The current run date's snapshots are recomputed if its core table has changed.
    """
    config = warehouse.config
    table = ACTIVE_HISTORY.table(warehouse)
    metadata = table.notes()
    is_rerun = metadata.get("run_date") == warehouse.stamp["run_date"]
    is_initial_load = not metadata or (
        is_rerun and metadata["added_from"] == metadata["first_snapshot"]
    )
    if is_initial_load or ACTIVE_HISTORY.is_stored(warehouse):
        return ACTIVE_HISTORY.ensure(warehouse)
    if (weeks := int(metadata["basis"]["active_weeks"])) != config.active_weeks:
        raise ConfigError(
            f"the history has active_weeks {weeks}; only a backfill can change that"
        )

    next_snapshot = date.fromisoformat(metadata["last_snapshot"]) + timedelta(weeks=1)
    start_date = (
        date.fromisoformat(metadata["added_from"]) if is_rerun else next_snapshot
    )
    pending = Snapshots.between(start_date, config.prior_day)
    if pending.weeks:
        history_df = activity.active_history(
            get_core_between(warehouse, pending.reach(weeks)), pending, weeks
        )
        snapshot_range = {"added_from": pending.first, "last_snapshot": pending.last}
        table.swap(
            pending.frame(warehouse.spark),
            history_df,
            **snapshot_range,
            **ACTIVE_HISTORY.stamp(warehouse),
        )
    return table


def _build_refresh_filters(
    warehouse: Warehouse, feed_counts: dict[str, int]
) -> tuple[Column, Column]:
    """Return predicates for the stale core rows and for the feed lines that need cleaning.

    Lines with a new load date are appended. Lines added to an existing load date cannot be
    distinguished from those already ingested, so that load's transaction dates are reprocessed.
    If lines were deleted, the affected dates are unknown, so all dates are reprocessed.
    """
    ingested_counts = CORE.table(warehouse).notes()["loads"]
    if any(feed_counts.get(day, 0) < count for day, count in ingested_counts.items()):
        return lit(True), lit(True)
    changed_load_dates = find_changed_load_dates(ingested_counts, feed_counts)
    in_updated_load = is_in_dates(
        [day for day in changed_load_dates if str(day) in ingested_counts], "load_dt"
    )
    is_stale = is_in_dates(
        collect_distinct_dates(warehouse.input("txn_lines").filter(in_updated_load))
    )
    return is_stale, is_stale | is_in_dates(changed_load_dates, "load_dt")
