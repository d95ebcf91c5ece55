"""Daily store sales totals aggregated from the transaction line stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, lit

from tillhouse.config import DEFAULTS, RunConfig
from tillhouse.functions.dates import collect_distinct_dates, is_in_dates
from tillhouse.functions.keys import RECEIPT, STORE
from tillhouse.functions.measures import is_return, total_amount, total_count
from tillhouse.operators.joins import repartition_by_size, union_by_name
from tillhouse.operators.stores import attach_store_number
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import (
    read_line_stream,
    is_batch_committed,
    run_streams,
    build_idempotent_writer,
)

# A line is on time if it is loaded within this many days after the sale.
ALLOWED_LATENESS_DAYS = 14


def stream_store_daily_sales(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily totals per store, deduplicating lines and quarantining those that are too late.

    Processed lines are partitioned by date, and each micro-batch is deduplicated against only the
    dates it contains. This state never expires, so files may arrive in any order.
    """
    warehouse = Warehouse(spark, data_dir, config)
    totals_table = warehouse.table("store_daily_sales", partition_by="calendar_dt")
    processed_table = warehouse.table("lines_counted", partition_by="calendar_dt")
    lines = read_line_stream(warehouse)
    store_versions = warehouse.input("store_versions")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        date_filter = is_in_dates(collect_distinct_dates(batch_df))
        if not is_batch_committed(processed_table, batch_id):
            seen_lines = (
                processed_table.read_or_empty(like=batch_df)
                .filter(date_filter)
                .select(*batch_df.columns)
            )
            deduplicated_lines = _get_new_distinct_lines(batch_df, seen_lines)
            processed_table.append(
                deduplicated_lines.withColumn("batch_id", lit(batch_id)),
                batch_id=batch_id,
            )
        new_lines = processed_table.read().filter(
            date_filter & (col("batch_id") == batch_id)
        )
        new_metrics = _select_line_metrics(
            attach_store_number(new_lines, store_versions)
        )
        existing_totals = totals_table.read_or_empty(like=new_metrics).filter(
            date_filter
        )
        updated_totals = _aggregate_daily_totals(
            new_metrics.unionByName(existing_totals)
        )
        totals_table.swap(
            existing_totals.select("calendar_dt"), updated_totals, batch_id=batch_id
        )

    quarantine_path = warehouse.folder("lines_set_aside")
    quarantine_writer = lines.filter(~_is_on_time()).writeStream.format("parquet")
    on_time_lines = lines.filter(_is_on_time()).drop("load_dt")
    run_streams(
        quarantine_writer.options(
            path=quarantine_path, checkpointLocation=f"{quarantine_path}/_progress"
        ),
        build_idempotent_writer(totals_table, on_time_lines, upsert_batch),
        every=every,
    )
    return totals_table.read()


def _is_on_time() -> Column:
    delay_days = datediff("load_dt", "calendar_dt")
    return delay_days.isNotNull() & delay_days.between(0, ALLOWED_LATENESS_DAYS)


def _get_new_distinct_lines(lines: DataFrame, seen_lines: DataFrame) -> DataFrame:
    """Return the distinct lines that are not in ``seen_lines``, using null-safe equality."""
    combined_lines = union_by_name([lines, seen_lines.withColumn("seen", lit(True))])
    return (
        repartition_by_size(combined_lines, RECEIPT, "calendar_dt", "transaction_tm")
        .groupBy(*lines.columns)
        .agg(count("seen").alias("seen"))
        .filter(col("seen") == 0)
        .drop("seen")
    )


def _select_line_metrics(lines: DataFrame) -> DataFrame:
    return lines.select(
        STORE,
        "calendar_dt",
        lit(1).alias("line_count"),
        col("selling_retail_amt").alias("sales_amt"),
        is_return().cast("int").alias("return_lines"),
    )


def _aggregate_daily_totals(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(STORE, "calendar_dt").agg(
        total_count("line_count").alias("line_count"),
        total_amount("sales_amt").alias("sales_amt"),
        total_count("return_lines").alias("return_lines"),
    )
