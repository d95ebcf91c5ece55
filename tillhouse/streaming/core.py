"""Streaming jobs that incrementally build core transactions and customer status for a run date.

Joins run as batch queries on each micro-batch, so Spark can still split skewed keys at runtime.
Both tables end on the day before the run date, so these streams process available data and stop.
If left running, they would skip all sales from later dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tillhouse.config import DEFAULTS, RunConfig
from tillhouse.functions.keys import CUSTOMER, is_member
from tillhouse.operators import status
from tillhouse.plans.datasets import build_core_from_lines, get_status_rules
from tillhouse.sources.scratch import cached
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import (
    read_line_stream,
    run_streams,
    build_idempotent_writer,
)

_STATUS_BUCKET_COUNT = 64


def stream_core_transactions(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Clean and enrich each micro-batch, and append it to the core table exactly once."""
    warehouse = Warehouse(spark, data_dir, config)
    table = warehouse.dated_table("live_core_transactions", partition_by="calendar_dt")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            build_core_from_lines(warehouse, batch_df, by_week=True),
            arrange=False,
            batch_id=batch_id,
        )

    run_streams(
        build_idempotent_writer(
            table, _read_member_lines_stream(warehouse), append_batch
        )
    )
    return table.read()


def stream_customer_status(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Upsert each customer's first date, last purchase and status flags as new files arrive.

    Late data is always accepted, so state never expires. It is stored in the table itself,
    partitioned by customer hash bucket. Each micro-batch rewrites only buckets with changed dates.
    """
    warehouse = Warehouse(spark, data_dir, config)
    rules = get_status_rules(config)
    table = warehouse.dated_table("live_customer_status", partition_by="bucket")
    bucket = pmod(F.hash(CUSTOMER), _STATUS_BUCKET_COUNT).alias("bucket")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(
                status.aggregate_customer_dates(
                    build_core_from_lines(warehouse, batch_df)
                )
            ) as incoming_df,
            cached(
                status.get_changed_customer_dates(
                    table.read_or_empty(incoming_df), incoming_df
                )
            ) as changed_df,
        ):
            updates_df = status.with_status_flags(changed_df, rules).select("*", bucket)
            table.swap(
                changed_df.select(CUSTOMER, bucket), updates_df, batch_id=batch_id
            )

    run_streams(
        build_idempotent_writer(
            table, _read_member_lines_stream(warehouse), upsert_batch
        )
    )
    return table.read().drop("bucket")


def _read_member_lines_stream(warehouse: Warehouse) -> DataFrame:
    """Stream member transaction lines within the core window.

    Predicate pushdown only works when the filter is applied to the stream, not its micro-batches.
    """
    return read_line_stream(warehouse).filter(
        is_member() & warehouse.config.core_window.contains()
    )
