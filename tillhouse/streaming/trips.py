"""Sessionization of the transaction line stream into shopping trips."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.config import DEFAULTS, RunConfig
from tillhouse.operators.trips import (
    assemble_trips,
    get_max_trip_nights,
    get_affected_fragments,
    build_receipt_fragments,
    find_adjacent_trips,
)
from tillhouse.sources.scratch import cached
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import (
    read_line_stream,
    is_batch_committed,
    run_streams,
    build_idempotent_writer,
)

_REQUIRED_COLUMNS = (
    "customer_sk",
    "transaction_rk",
    "transaction_tm",
    "selling_retail_amt",
)
_TRIP_SPAN_COLUMNS = ("customer_sk", "trip_start", "trip_end", "trip_dt")


def stream_shopping_trips(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    every: str | None = None,
) -> DataFrame:
    """Merge each customer's receipts into trips as they arrive, so a split payment is one visit.

    Late data is always accepted, which rules out session windows with a watermark. Instead,
    receipt fragments are stored and, like trips, partitioned by day. Each micro-batch reads and
    rewrites only the date partitions of trips adjacent to its lines.
    """
    warehouse = Warehouse(spark, data_dir, config)
    trips_table = warehouse.table("shopping_trips", partition_by="trip_dt")
    fragments_table = warehouse.table("shopping_trip_pieces", partition_by="day")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(build_receipt_fragments(batch_df)) as new_fragments:
            if not is_batch_committed(fragments_table, batch_id):
                fragments_table.append(new_fragments, batch_id=batch_id)
            existing_trips = trips_table.read_or_empty(
                like=assemble_trips(new_fragments)
            ).select(*_TRIP_SPAN_COLUMNS)
            max_nights = trips_table.notes().get("nights", 0)
            with (
                cached(
                    find_adjacent_trips(existing_trips, new_fragments, max_nights)
                ) as adjacent_trips,
                cached(
                    assemble_trips(
                        get_affected_fragments(
                            fragments_table.read(), adjacent_trips, new_fragments
                        )
                    )
                ) as rebuilt_trips,
            ):
                max_nights = max(max_nights, get_max_trip_nights(rebuilt_trips))
                trips_table.swap(
                    adjacent_trips, rebuilt_trips, batch_id=batch_id, nights=max_nights
                )

    run_streams(
        build_idempotent_writer(
            trips_table,
            read_line_stream(warehouse).select(*_REQUIRED_COLUMNS),
            merge_batch,
        ),
        every=every,
    )
    return trips_table.read().drop("trip_dt")
