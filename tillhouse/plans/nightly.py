"""Entry points for the individual nightly jobs and the full nightly pipeline."""

import logging
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, lit

from tillhouse.config import DEFAULTS, RunConfig
from tillhouse.errors import ConfigError
from tillhouse.functions.keys import CUSTOMER
from tillhouse.functions.measures import AMOUNT_TYPE, coalesce_zero
from tillhouse.operators.joins import union_by_name
from tillhouse.plans import upkeep
from tillhouse.plans.datasets import (
    ACTIVE_HISTORY,
    CALENDAR,
    CORE,
    CORE_INPUTS,
    HIERARCHY,
    STATUS,
)
from tillhouse.sources.literals import collect_as_literal_df
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each job to the function that refreshes its table, in execution order.
_STEPS = {
    "ad_week_calendar": CALENDAR.ensure,
    "core_transactions": upkeep.advance_core,
    "product_hierarchy": HIERARCHY.ensure,
    "customer_status": STATUS.ensure,
    "active_customer_backfill": upkeep.advance_history,
}
# Maps each job to (dataset, key column to count, control total expression) for the run report.
_REPORT_METRICS = {
    "ad_week_calendar": (CALENDAR, "year_wk", "0"),
    "core_transactions": (CORE, CUSTOMER, "sum(selling_retail_amt)"),
    "product_hierarchy": (HIERARCHY, "master_article", "sum(baskets)"),
    "customer_status": (STATUS, CUSTOMER, "sum(is_active)"),
    "active_customer_backfill": (
        ACTIVE_HISTORY,
        CUSTOMER,
        "count(DISTINCT snapshot_dt)",
    ),
}


def ad_week_calendar(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    write: bool = True,
) -> DataFrame:
    """Clean the region's fiscal calendar and link each ad week to the previous one."""
    return CALENDAR.rebuild(Warehouse(spark, data_dir, config), write)


def core_transactions(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    write: bool = True,
) -> DataFrame:
    """Clean the window's receipt lines and add customer, ad week, product, store and margin.

    Each mode, region and run date has its own table, partitioned by ``calendar_dt``. A rerun
    overwrites the entire table.
    """
    return CORE.rebuild(Warehouse(spark, data_dir, config), write)


def product_hierarchy(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    write: bool = True,
) -> DataFrame:
    """Assign each regional item one hierarchy path, resolving conflicts by recent basket count.

    The items and their basket counts are backed up first. The job fails unless the result is
    non-empty and has exactly one row per item.
    """
    return HIERARCHY.rebuild(Warehouse(spark, data_dir, config), write)


def customer_status(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    write: bool = True,
) -> DataFrame:
    """Compute in-scope, new and active customer flags from the run date's stored core table.

    The core table is written first if it is missing, unless this is a dry run.
    """
    warehouse = Warehouse(spark, data_dir, config)
    if write:
        CORE.ensure(warehouse)
    return STATUS.rebuild(warehouse, write)


def active_customer_backfill(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    write: bool = True,
) -> DataFrame:
    """Backfill the weekly active customer snapshots from the stored core table."""
    warehouse = Warehouse(spark, data_dir, config)
    if write:
        CORE.ensure(warehouse)
    return ACTIVE_HISTORY.rebuild(warehouse, write)


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the five nightly jobs in order, skipping completed ones, and report table metrics.

    The first run is a full load. Later runs are incremental: they reuse the previous core table,
    clean only new dates and newly arrived lines, and add missing snapshots to the history.
    """
    warehouse = Warehouse(spark, data_dir, config)
    return _build_report(warehouse, _run_steps(warehouse, stop_after))


def restart_drill(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Test recovery by stopping the nightly run after the core table is written, then resuming."""
    warehouse = Warehouse(spark, data_dir, config)
    _run_steps(warehouse, stop_after="core_transactions")
    report = nightly_run(spark, data_dir, warehouse.with_settings().config)
    return report.select("dataset", "row_count", "key_count")


def _run_steps(warehouse: Warehouse, stop_after: str | None) -> list[str]:
    jobs = list(_STEPS)
    if stop_after:
        if stop_after not in jobs:
            raise ConfigError(
                f"cannot stop after {stop_after!r}; choose from {', '.join(jobs)}"
            )
        jobs = jobs[: jobs.index(stop_after) + 1]
    # Inputs are validated on load, so an invalid one fails the run before anything is written.
    warehouse.inputs(*CORE_INPUTS, "price_family")
    for job in jobs:
        start_time = perf_counter()
        _STEPS[job](warehouse)
        log.info(
            "run %s spent %.1f s on %s",
            warehouse.run_id,
            perf_counter() - start_time,
            job,
        )
    return jobs


def _build_report(warehouse: Warehouse, jobs: list[str]) -> DataFrame:
    """Eagerly compute one row of metrics per table, since the next run overwrites most tables."""

    def compute_metrics(job: str) -> DataFrame:
        dataset, key_column, total_expr = _REPORT_METRICS[job]
        df = dataset.table(warehouse).read()
        return df.select(
            lit(warehouse.config.run_date).alias("run_dt"),
            lit(job).alias("dataset"),
            count("*").alias("row_count"),
            count_distinct(key_column).alias("key_count"),
            coalesce_zero(expr(total_expr)).cast(AMOUNT_TYPE).alias("control_total"),
        )

    return collect_as_literal_df(union_by_name(map(compute_metrics, jobs)))
