"""Jobs that update the stored nightly tables incrementally, without a full rebuild.

The config identifies the base run, which is built first if it is missing.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tillhouse.config import DEFAULTS, RunConfig
from tillhouse.errors import ConfigError
from tillhouse.functions.dates import Snapshots, collect_distinct_dates
from tillhouse.functions.keys import CUSTOMER, RECEIPT
from tillhouse.functions.measures import distinct_count, money_totals, coalesce_zero
from tillhouse.operators import cards, status
from tillhouse.operators.joins import lookup
from tillhouse.plans import feeds, upkeep
from tillhouse.plans.datasets import ACTIVE_HISTORY, CORE, STATUS, build_core_from_lines
from tillhouse.sources.scratch import materialized
from tillhouse.sources.warehouse import Warehouse

# Default interval to advance the run date by when no target date is given.
QUARTER = timedelta(weeks=13)


def core_roll_forward(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    until: date | None = None,
) -> DataFrame:
    """Roll the stored core table forward to a later run date, and summarize it by date.

    Overlapping dates are copied as is, with no join or shuffle, so they retain the base run's
    master data. Only new dates and late-arriving lines are processed.
    """
    base_warehouse = Warehouse(spark, data_dir, config)
    target_warehouse = _advance_run_date(base_warehouse, until)
    CORE.ensure(base_warehouse)
    target_table = upkeep.carry_core_forward(base_warehouse, target_warehouse)
    counts = count("*").alias("row_count"), distinct_count(CUSTOMER).alias("customers")
    daily_totals = (
        target_table.read().groupBy("calendar_dt").agg(*counts, *money_totals())
    )
    return daily_totals.withColumn("carried", col("calendar_dt") <= config.prior_day)


def core_late_line_refresh(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Ingest late-arriving lines into the stored core table, and report the rows added per date.

    Only the affected dates change. Rows and their load metadata are committed atomically, so a
    restart neither loses nor duplicates rows.
    """
    warehouse = Warehouse(spark, data_dir, config)
    table = CORE.ensure(warehouse.with_settings(loads_through=config.run_date))
    counts = table.read().groupBy("calendar_dt").agg(count("*").alias("rows_before"))
    counts_before = materialized(counts)
    upkeep.ingest_late_lines(warehouse)

    totals_after = (
        table.read()
        .groupBy("calendar_dt")
        .agg(count("*").alias("rows"), *money_totals())
    )
    return totals_after.join(counts_before, "calendar_dt", "left").select(
        "calendar_dt",
        coalesce_zero("rows_before").alias("rows_before"),
        (col("rows") - coalesce_zero("rows_before")).alias("rows_added"),
        "sales_amt",
        "margin_amt",
    )


def core_card_restatement(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Upsert the card lists, restate the core table for new holders, and report reassigned rows.

    Only lines for cards with a new holder are reprocessed, and only partitions with deletes are
    rewritten. The table retains the line key so that the report can count lines.
    """
    columns = tuple(dict.fromkeys([*config.core_line_columns, RECEIPT, "line_no"]))
    warehouse = Warehouse(spark, data_dir, config).with_settings(
        core_line_columns=columns
    )
    table = CORE.ensure(warehouse)
    upkeep.ingest_late_lines(warehouse)
    totals_before = materialized(cards.aggregate_card_holder_totals(table.read()))

    join_keys = ["card_key", CUSTOMER]
    holders = feeds.card_map_upsert(spark, data_dir, warehouse.config)
    card_col = "customer_card_sk"
    removed_holders = materialized(
        totals_before.join(holders, join_keys, "anti")
        .select(join_keys)
        .toDF(card_col, CUSTOMER)
    )
    added_holders = materialized(
        holders.join(totals_before, join_keys, "anti").select(join_keys)
    )
    lines = lookup(
        warehouse.input("txn_lines"),
        added_holders.select("card_key").toDF(card_col),
        card_col,
        "semi",
    )
    card_map = cards.to_card_map(added_holders)
    added_rows = build_core_from_lines(
        warehouse, materialized(lines), by_week=True, card_map=card_map
    )
    dates_to_rewrite = collect_distinct_dates(
        lookup(table.read(), removed_holders, removed_holders.columns, "semi")
    )
    table.swap(removed_holders, added_rows, within=dates_to_rewrite, arrange=False)
    return cards.build_restatement_report(totals_before, table.read())


def customer_status_upsert(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    until: date | None = None,
) -> DataFrame:
    """Advance the status table to a later run date, and list each insert, update and delete.

    The change log is stored under the target run date, then applied atomically. A rerun that
    finds no further changes returns the existing change log.
    """
    base_warehouse = Warehouse(spark, data_dir, config)
    target_warehouse = _advance_run_date(base_warehouse, until)
    table = STATUS.table(base_warehouse)
    if not table.exists():
        STATUS.store(base_warehouse)
    if (stored_run_date := table.notes()["run_date"]) > target_warehouse.stamp[
        "run_date"
    ]:
        raise ConfigError(
            f"cannot move the status of {stored_run_date} back to {target_warehouse.config.run_date}"
        )
    changes = materialized(
        status.diff_status(table.read(), STATUS.derive(target_warehouse))
    )
    change_log = target_warehouse.dated_table("customer_status_changes")
    already_applied = (
        change_log.exists() and stored_run_date == target_warehouse.stamp["run_date"]
    )
    if not (already_applied and changes.filter(col("change_type") != "same").isEmpty()):
        change_log.replace(changes, **target_warehouse.stamp)
        table.replace(
            status.apply_status_changes(changes), **STATUS.stamp(target_warehouse)
        )
    return change_log.read()


def active_history_append(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    until: date | None = None,
) -> DataFrame:
    """Append missing weekly snapshots to the history, and count active customers per snapshot.

    Snapshots stay aligned to the cold start's weekday, regardless of the day the job runs.
    """
    base_warehouse = Warehouse(spark, data_dir, config)
    target_warehouse = _advance_run_date(base_warehouse, until)
    table = ACTIVE_HISTORY.table(base_warehouse)
    if not table.exists():
        ACTIVE_HISTORY.store(base_warehouse)
    upkeep.advance_history(target_warehouse)

    def get_metadata_date(key: str) -> date:
        return date.fromisoformat(table.notes()[key])

    is_cold_start = col("snapshot_dt") <= get_metadata_date("cold_start_end")
    counts = table.read().groupBy("snapshot_dt").count()
    return (
        Snapshots.between(
            get_metadata_date("first_snapshot"), get_metadata_date("last_snapshot")
        )
        .frame(spark)
        .join(counts, "snapshot_dt", "left")
        .select(
            "snapshot_dt",
            coalesce_zero("count").alias("active_customers"),
            when(is_cold_start, "cold_start").otherwise("appended").alias("origin"),
        )
    )


def _advance_run_date(warehouse: Warehouse, until: date | None) -> Warehouse:
    run_date = warehouse.config.run_date
    if until and until < run_date:
        raise ConfigError(f"cannot move the run of {run_date} back to {until}")
    return warehouse.with_settings(run_date=until or run_date + QUARTER)
