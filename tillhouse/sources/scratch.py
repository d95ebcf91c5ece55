"""Scratch storage and caching helpers that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import ConfigError
from tillhouse.sources.filesystem import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, only local sessions fall back to a temporary directory. On a cluster, a
    node-local directory would be lost if the node failed.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ConfigError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialized(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet under the checkpoint directory and read it back.

    Like a checkpoint, this truncates lineage and survives executor loss. It also gives Spark
    accurate size statistics for planning downstream joins, which a checkpoint does not. The
    scratch directory is created here and deleted when the application exits.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "scratch")
    rows.write.parquet(scratch_path, mode="errorifexists")
    Location(spark, scratch_path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit, so long-running streams do not leak cache.

    Lineage is preserved, so partitions cached on a lost executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
