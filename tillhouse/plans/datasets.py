"""Definitions of the five nightly tables, and shared loaders for downstream jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from time import perf_counter
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.config import RunConfig
from tillhouse.errors import DataCheckError
from tillhouse.functions.dates import DateRange
from tillhouse.operators import (
    activity,
    calendar,
    cards,
    products,
    status,
    transactions,
)
from tillhouse.operators.lines import count_lines_by_load_date
from tillhouse.sources.backup import back_up
from tillhouse.sources.literals import collect_as_literal_df
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DIMENSION_INPUTS = (
    "ad_calendar",
    "card_map",
    "product_master",
    "store_versions",
    "item_costs",
)
CORE_INPUTS = ("txn_lines", *DIMENSION_INPUTS)


@dataclass(frozen=True)
class Dataset:
    """A warehouse table and the logic that builds it.

    Attributes:
        name: The table's directory name.
        derive: Computes the rows from the inputs and upstream tables.
        partition_by: The date column to partition by, if any.
        dated: Whether a separate table is stored for each run date.
        settings: The config fields, besides the run date, that affect the output.
        follows: The upstream dataset; any change to it makes this one stale.
        notes: Returns table metadata for downstream jobs.
        derive_arranged: Computes the same rows pre-partitioned for writing, avoiding a shuffle.
    """

    name: str
    derive: Callable[[Warehouse], DataFrame]
    partition_by: str | None = None
    dated: bool = False
    settings: tuple[str, ...] = ()
    follows: "Dataset | None" = None
    notes: Callable[[Warehouse], dict[str, Any]] | None = None
    derive_arranged: Callable[[Warehouse], DataFrame] | None = None

    def table(self, warehouse: Warehouse) -> StoredTable:
        """Return a handle to the table, which may not exist yet."""
        get_table = warehouse.dated_table if self.dated else warehouse.table
        return get_table(self.name, self.partition_by)

    def basis(self, warehouse: Warehouse) -> dict[str, Any]:
        """Return the current lineage: config values and the upstream table's version."""
        setting_names = "run_date", *self.settings
        lineage = {name: str(getattr(warehouse.config, name)) for name in setting_names}
        if upstream := self.follows:
            lineage |= upstream.basis(warehouse) | {
                upstream.name: upstream.table(warehouse).version()
            }
        return lineage

    def stamp(self, warehouse: Warehouse) -> dict[str, Any]:
        """Return the run and lineage metadata that marks the table as complete."""
        return {**warehouse.stamp, "basis": self.basis(warehouse)}

    def is_stored(self, warehouse: Warehouse) -> bool:
        """Return whether the table is complete and its recorded lineage is still current."""
        return self.table(warehouse).notes().get("basis") == self.basis(warehouse)

    def store(self, warehouse: Warehouse) -> StoredTable:
        """Compute the dataset and overwrite the table."""
        start_time = perf_counter()
        table = self.table(warehouse)
        df = (self.derive_arranged or self.derive)(warehouse)
        metadata = self.stamp(warehouse) | (self.notes(warehouse) if self.notes else {})
        table.replace(df, arrange=not self.derive_arranged, **metadata)
        elapsed = perf_counter() - start_time
        log.info(
            "run %s stored %s in %.1f s at %s",
            warehouse.run_id,
            self.name,
            elapsed,
            table.path,
        )
        return table

    def ensure(self, warehouse: Warehouse) -> StoredTable:
        """Build and store the table unless it is already complete and up to date."""
        if not self.is_stored(warehouse):
            return self.store(warehouse)
        log.info("run %s found %s finished", warehouse.run_id, self.name)
        return self.table(warehouse)

    def rows(self, warehouse: Warehouse) -> DataFrame:
        """Read the stored table if it is up to date; otherwise compute it from the inputs."""
        return (
            self.table(warehouse).read()
            if self.is_stored(warehouse)
            else self.derive(warehouse)
        )

    def rebuild(self, warehouse: Warehouse, write: bool = True) -> DataFrame:
        """Recompute the dataset, store it and read it back. Pass ``write=False`` for a dry run."""
        return self.store(warehouse).read() if write else self.derive(warehouse)


def load_dimensions(warehouse: Warehouse) -> transactions.Dimensions:
    """Load the region's dimension tables. The calendar, one row per day, is computed only once."""
    _, *other_dimensions = warehouse.inputs(*DIMENSION_INPUTS)
    return transactions.Dimensions(
        collect_as_literal_df(CALENDAR.rows(warehouse)), *other_dimensions
    )


def get_core_between(warehouse: Warehouse, days: DateRange) -> DataFrame:
    """Return the core rows for a date range within the core window.

    If the table is missing or stale, only the lines and costs for that range are read.
    """
    warehouse.config.covered(days)
    if CORE.is_stored(warehouse):
        return CORE.table(warehouse).read().filter(days.contains())
    return _build_core(warehouse, days)


def build_core_from_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    *,
    by_week: bool = False,
    **overrides: DataFrame,
) -> DataFrame:
    """Build core rows from the given lines; ``overrides`` replace dimensions by name.

    With ``by_week``, the result can be written without repartitioning.
    """
    config = warehouse.config
    dimensions = load_dimensions(warehouse)._replace(**overrides)
    window = config.core_window
    columns = config.core_line_columns
    return transactions.build_incremental_core_rows(
        lines, dimensions, window, columns, by_week=by_week
    )


def load_member_lines(warehouse: Warehouse) -> DataFrame:
    """Load member lines in the core window, for jobs that need no calendar, store or margin data."""
    lines, card_map = warehouse.inputs("txn_lines", "card_map")
    return cards.get_member_lines(lines, card_map, warehouse.config.core_window)


def load_member_totals(warehouse: Warehouse, *group_cols: str) -> DataFrame:
    """Load core window totals by customer, day and ``group_cols``, for jobs that need no item data."""
    lines, card_map = warehouse.inputs("txn_lines", "card_map")
    return cards.aggregate_member_totals(
        lines, card_map, warehouse.config.core_window, "calendar_dt", *group_cols
    )


def load_region_items(warehouse: Warehouse) -> DataFrame:
    """Load the region's items with their original, unresolved hierarchy levels."""
    product_master, store_versions = warehouse.inputs(
        "product_master", "store_versions"
    )
    return products.get_region_items(
        product_master, store_versions, warehouse.config.region
    )


def counted_items(warehouse: Warehouse) -> DataFrame:
    """Load the region's items with master articles and recent basket counts for hierarchy resolution."""
    config = warehouse.config
    lines, price_family = warehouse.inputs("txn_lines", "price_family")
    items = products.attach_master_article(load_region_items(warehouse), price_family)
    return products.attach_basket_counts(
        items, lines, config.weeks_back(config.basket_weeks)
    )


def load_resolved_hierarchy(warehouse: Warehouse) -> DataFrame:
    """Read the stored hierarchy if it is up to date; otherwise compute it without writing a backup."""
    if HIERARCHY.is_stored(warehouse):
        return HIERARCHY.table(warehouse).read()
    return materialized(
        products.settle_hierarchy(materialized(counted_items(warehouse)))
    )


def get_status_rules(config: RunConfig) -> status.StatusRules:
    """Return the cutoff dates for classifying a customer as in scope, new and active."""
    lookback_weeks = (config.in_scope_weeks, config.new_weeks, config.active_weeks)
    return status.StatusRules(
        *(config.covered(config.weeks_back(weeks)).first for weeks in lookback_weeks)
    )


def build_load_metadata(warehouse: Warehouse) -> dict[str, Any]:
    """Return the core window's line counts by load date, as metadata for downstream jobs."""
    lines = warehouse.input("txn_lines").filter(warehouse.config.core_window.contains())
    return {"loads": count_lines_by_load_date(lines)}


def _build_calendar(warehouse: Warehouse) -> DataFrame:
    config = warehouse.config
    ad_calendar = warehouse.input("ad_calendar")
    return calendar.ad_week_calendar(
        ad_calendar, config.region, config.calendar_fix_date
    )


def _build_core(
    warehouse: Warehouse, days: DateRange | None = None, by_week: bool = False
) -> DataFrame:
    lines, *_ = warehouse.inputs(*CORE_INPUTS)
    window = days or warehouse.config.core_window
    columns = warehouse.config.core_line_columns
    return transactions.core_rows(
        lines, load_dimensions(warehouse), window, columns, by_week=by_week
    )


def _build_hierarchy(warehouse: Warehouse) -> DataFrame:
    expected_count = load_region_items(warehouse).count()
    if not expected_count:
        raise DataCheckError(f"region {warehouse.config.region!r} has no items")
    backup_dir = warehouse.folder("backups")
    items = back_up(
        counted_items(warehouse), backup_dir, "counted_items", warehouse.run_id
    )
    resolved_hierarchy = materialized(products.settle_hierarchy(items))
    if (actual_count := resolved_hierarchy.count()) != expected_count:
        raise DataCheckError(
            f"the hierarchy has {actual_count} rows for {expected_count} items"
        )
    return resolved_hierarchy


def _build_status(warehouse: Warehouse) -> DataFrame:
    return status.customer_status(
        CORE.rows(warehouse), get_status_rules(warehouse.config)
    )


def _build_active_history(warehouse: Warehouse, arranged: bool = False) -> DataFrame:
    config = warehouse.config
    core = CORE.rows(warehouse)
    return activity.active_history(
        core, config.snapshots, config.active_weeks, arranged=arranged
    )


def _build_cold_start_metadata(warehouse: Warehouse) -> dict[str, Any]:
    first = warehouse.config.snapshots.first
    last = warehouse.config.snapshots.last
    snapshot_range = {
        "first_snapshot": first,
        "cold_start_end": last,
        "last_snapshot": last,
    }
    return snapshot_range | {"added_from": first}


CALENDAR = Dataset("ad_week_calendar", _build_calendar, settings=("calendar_fix_date",))
CORE = Dataset(
    "core_transactions",
    _build_core,
    "calendar_dt",
    dated=True,
    settings=("calendar_fix_date", "core_weeks", "core_line_columns"),
    notes=build_load_metadata,
    derive_arranged=partial(_build_core, by_week=True),
)
HIERARCHY = Dataset(
    "prod_hier_dedup", _build_hierarchy, settings=("basket_weeks",), follows=CORE
)
STATUS = Dataset(
    "customer_status",
    _build_status,
    settings=("in_scope_weeks", "new_weeks", "active_weeks"),
    follows=CORE,
)
ACTIVE_HISTORY = Dataset(
    "active_history",
    _build_active_history,
    "snapshot_dt",
    settings=("active_weeks", "backfill_weeks"),
    follows=CORE,
    notes=_build_cold_start_metadata,
    derive_arranged=partial(_build_active_history, arranged=True),
)
