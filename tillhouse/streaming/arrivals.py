"""Helpers for streaming input files into stored tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.errors import InputError
from tillhouse.sources.filesystem import Location
from tillhouse.sources.schemas import get_input_schema
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.warehouse import Warehouse

_POLL_INTERVAL_SECONDS = 10


def read_line_stream(warehouse: Warehouse) -> DataFrame:
    """Read the region's transaction line directory as a file stream."""
    spark = warehouse.spark
    path = warehouse.input_path("txn_lines")
    if not Location(spark, path).is_folder():
        raise InputError(
            f"a stream needs txn_lines to be a folder of deliveries, unlike {path}"
        )
    return spark.readStream.schema(get_input_schema("txn_lines")).parquet(path)


def build_idempotent_writer(
    table: StoredTable,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each uncommitted micro-batch and its ID to ``write_batch``.

    The callback must commit to the table once, recording ``batch_id`` in the commit metadata.
    After a crash, Spark replays the last batch, which is skipped if it was already committed.
    All state is kept in stored tables, so a backlog does not have to fit in executor memory.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            write_batch(batch_df, batch_id)

    checkpoint_path = f"{table.workspace}/progress"
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table's last committed ``batch_id`` is at or past this batch."""
    return table.notes().get("batch_id", -1) >= batch_id


def run_streams(*writers: DataStreamWriter, every: str | None = None) -> None:
    """Process available data and stop, or keep triggering at interval ``every``, e.g. '5 minutes'.

    If one stream fails, all are stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    active_queries: list[StreamingQuery] = []
    try:
        for writer in writers:
            active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                q
                for q in active_queries
                if not q.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
