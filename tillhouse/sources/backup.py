"""Verified table backups that jobs read back for downstream processing."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.errors import DataCheckError
from tillhouse.sources.filesystem import Location
from tillhouse.sources.schemas import require_columns

log = logging.getLogger(__name__)


def back_up(
    df: DataFrame, root: str, name: str, run_id: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Copy ``df`` to a new directory named by dataset, run ID and timestamp; return the copy."""
    path = f"{root}/{name}_{run_id}_{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    return write_verified_copy(df, path, partition_by)


def write_verified_copy(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write plain Parquet and read it back, failing if the path exists or the copy is empty."""
    spark = df.sparkSession
    require_columns(df, partition_by, "the table to back up")
    if Location(spark, path).exists():
        raise FileExistsError(f"refusing to overwrite the backup at {path}")

    # Partition paths conflate empty strings and nulls, so keep string columns in the files too.
    string_columns = {column for column, dtype in df.dtypes if dtype == "string"}
    partition_columns = {
        f"{name}_folder" if name in string_columns else name: col(name)
        for name in partition_by
    }
    output_df = (
        df.withColumns(partition_columns).hint("rebalance", *partition_columns)
        if partition_columns
        else df
    )
    output_df.write.parquet(
        path, mode="errorifexists", partitionBy=list(partition_columns)
    )

    backup_df = spark.read.schema(output_df.schema).parquet(path).select(*df.columns)
    if backup_df.isEmpty():
        raise DataCheckError(f"the backup at {path} is empty")
    log.info("backed up to %s", path)
    return backup_df
