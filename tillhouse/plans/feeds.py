"""Source feed jobs: readiness checks, backups, ingestion and upserts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from tillhouse.config import DEFAULTS, RunConfig
from tillhouse.functions.dates import collect_distinct_dates, is_in_dates
from tillhouse.functions.keys import CUSTOMER
from tillhouse.operators import cards
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.lines import (
    LINE_KEY,
    find_changed_load_dates,
    split_into_batches,
    deduplicate_lines,
    count_lines_by_load_date,
)
from tillhouse.operators.listings import LISTING_FIELDS, LISTING_KEY, parse_listings
from tillhouse.sources.backup import back_up
from tillhouse.sources.probe import build_readiness_report
from tillhouse.sources.schemas import INPUT_COLUMNS, LINE_COLUMNS
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.warehouse import Warehouse


def input_readiness(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Report which of the run's inputs, or the given ``paths``, are readable, with row counts."""
    warehouse = Warehouse(spark, data_dir, config)
    paths = paths or {name: warehouse.input_path(name) for name in INPUT_COLUMNS}
    return build_readiness_report(spark, paths)


def dataset_backup(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Back up the lines to a new directory, partitioned by load date, and read them back."""
    warehouse = Warehouse(spark, data_dir, config)
    lines = warehouse.input("txn_lines")
    backup_dir = warehouse.folder("backups")
    return back_up(
        lines, backup_dir, "txn_lines", warehouse.run_id, partition_by=["load_dt"]
    )


def reachable_csv_load(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Load the manual card lists into a typed table, and quarantine invalid rows with a reason.

    Rows already in their target table are skipped, so reloading a file is idempotent.
    """
    warehouse = Warehouse(spark, data_dir, config)
    parsed = materialized(parse_listings(warehouse.input("reachable_drops")))
    is_valid = col("status") == "ok"
    valid_rows = parsed.filter(is_valid).select(*LISTING_KEY, *LISTING_FIELDS)
    invalid_rows = parsed.filter(~is_valid).select(
        *LISTING_KEY, "line_text", col("status").alias("reason")
    )
    loaded = _append_new_rows(warehouse.table("reachable_cards"), valid_rows)
    quarantined = _append_new_rows(
        warehouse.table("reachable_quarantine"), invalid_rows
    )
    status = coalesce("reason", lit("ok")).alias("status")
    return union_by_name([loaded, quarantined]).select(
        *LISTING_KEY, status, *LISTING_FIELDS
    )


def card_map_upsert(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Upsert the manual card lists into the stored card map, keeping each card's latest listing."""
    warehouse = Warehouse(spark, data_dir, config)
    card_map, raw_lines = warehouse.inputs("card_map", "reachable_drops")
    table = warehouse.table("card_holders")
    if not table.exists():
        table.replace(cards.initialize_holders(card_map))
    listings = materialized(parse_listings(raw_lines).drop("line_text", "note"))
    table.replace(
        cards.merge_listings(table.read(), listings.filter(col("status") == "ok"))
    )
    return table.read().select("card_key", CUSTOMER, "origin", "listed_dt")


def txn_line_upsert(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    batches: int = 3,
) -> DataFrame:
    """Upsert the latest version of each receipt line from loads with duplicates and corrections.

    Every load date whose line count has changed, however old, is reprocessed in batches. Each batch
    commits atomically with its load metadata, so a restart resumes from the next batch.
    """
    warehouse = Warehouse(spark, data_dir, config)
    table = warehouse.table("current_lines", partition_by="first_load_dt")
    lines = warehouse.input("txn_lines")
    ingested_counts = table.notes().get("loads", {})
    source_counts = ingested_counts | count_lines_by_load_date(lines)
    for load_dates in split_into_batches(
        find_changed_load_dates(ingested_counts, source_counts), batches
    ):
        ingested_counts |= {
            load_date: source_counts[load_date] for load_date in map(str, load_dates)
        }
        upsert_lines(
            table,
            lines.filter(is_in_dates(load_dates, "load_dt")),
            loads=ingested_counts,
        )
    current_lines = table.read_or_empty(like=deduplicate_lines(lines))
    load_count = size("load_days").cast("long").alias("loads")
    return current_lines.select(*LINE_COLUMNS, "first_load_dt", load_count)


def upsert_lines(table: StoredTable, batch: DataFrame, **notes: object) -> None:
    """Upsert an arbitrary batch of loads into the current lines table.

    The table is partitioned by each line's first load date. A scan of the key columns identifies
    the re-sent lines, and only their partitions are read in full and rewritten.
    """
    if not table.exists():
        table.replace(deduplicate_lines(batch), **notes)
        return
    existing = table.read()
    batch_keys = batch.select(*LINE_KEY).distinct()
    matched_keys = materialized(
        existing.select(*LINE_KEY, "first_load_dt").join(batch_keys, LINE_KEY, "semi")
    )
    affected_partitions = existing.filter(
        is_in_dates(
            collect_distinct_dates(matched_keys, "first_load_dt"), "first_load_dt"
        )
    )
    table.swap(
        matched_keys,
        deduplicate_lines(
            batch, affected_partitions.join(matched_keys, LINE_KEY, "semi")
        ),
        **notes,
    )


def _append_new_rows(table: StoredTable, df: DataFrame) -> DataFrame:
    table.append(df.join(table.read_or_empty(like=df), LISTING_KEY, "anti"))
    return table.read()
