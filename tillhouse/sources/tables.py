"""Plain Parquet tables with crash-safe commits."""

import json
from collections.abc import Sequence
from threading import RLock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.errors import ConcurrentWriteError, InputError
from tillhouse.session import override_settings
from tillhouse.sources.filesystem import Location

_DONE, _PENDING = "_done.json", "pending.json"
_PUBLISH_LOCK = RLock()
# Every table partition needs a file regardless of row count, so parallelize even small writes.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"
}


class StoredTable:
    """A Parquet directory, readable by any tool, with only the current data and a commit marker.

    Each write is staged in the table's ``workspace``, a hidden sibling directory, and is committed
    once its marker is written there. The data files are then moved into place, followed by the
    marker. If the job is interrupted, the next access completes the moves. The marker stores job
    progress as metadata (``notes``), so a restart resumes exactly where the job left off. Only one
    job may use a table at a time.

    Superseded files are archived in the workspace under ``previous`` rather than deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        parent, _, name = path.rpartition("/")
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.workspace = Location(spark, f"{parent}/_{name}")
        self._folder = Location(spark, path)

    def version(self) -> str | None:
        """Return the unique ID of the latest commit, or None before the first write."""
        return self._marker().get("version")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() is not None

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata accumulated since the last replace, with dates as strings."""
        return self._marker().get("notes", {})

    def read(self) -> DataFrame:
        """Read the current data. The result is valid until a later commit removes any of it."""
        if not (marker := self._marker()):
            raise InputError(f"no finished table at {self.path}")
        schema = StructType.fromDDL(marker["schema"])
        return (
            self.spark.read.schema(schema).parquet(self.path).selectExpr(*schema.names)
        )

    def read_or_empty(self, like: DataFrame) -> DataFrame:
        """Read the table if it exists, or return an empty DataFrame with the schema of ``like``."""
        return self.read() if self.exists() else like.filter(lit(False))

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions produce one file each and skewed ones are split."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def replace(self, df: DataFrame, *, arrange: bool = True, **notes: Any) -> None:
        """Overwrite the table. Pass ``arrange=False`` if rows are already clustered by partition."""
        self._commit(self._marker(), self.arranged(df) if arrange else df, None, notes)

    def append(self, df: DataFrame, *, arrange: bool = True, **notes: Any) -> None:
        """Append rows without modifying existing data."""
        self._commit(self._marker(), self.arranged(df) if arrange else df, [], notes)

    def swap(
        self,
        delete_keys: DataFrame,
        df: DataFrame,
        *,
        within: Sequence[object] | None = None,
        arrange: bool = True,
        **notes: Any,
    ) -> None:
        """Delete rows that match ``delete_keys`` on all of its columns, and insert ``df``.

        ``delete_keys`` must include the partition column, a non-null date or number. Only
        partitions with deletes are rewritten. If ``within`` lists those partitions, ``delete_keys``
        may omit the partition column and need not repeat a key for each partition.
        """
        base_marker, df, partitions = (
            self._marker(),
            self.arranged(df) if arrange else df,
            within,
        )
        if partitions is None:
            partitions = [
                value
                for (value,) in delete_keys.select(self.partition_by)
                .distinct()
                .collect()
            ]
        if base_marker and partitions:
            affected_df = self.read().filter(col(self.partition_by).isin(*partitions))
            df = df.unionByName(
                affected_df.join(delete_keys, delete_keys.columns, "anti")
            )
        self._commit(
            base_marker,
            df,
            [f"{self.partition_by}={value}" for value in partitions],
            notes,
        )

    def _commit(
        self,
        base_marker: dict,
        df: DataFrame,
        replaced_partitions: list[str] | None,
        notes: dict,
    ) -> None:
        """Commit ``df``, overwriting ``replaced_partitions``, or the whole table if it is None."""
        schema, entries, retained = (
            df.schema.simpleString(),
            self._folder.names(),
            set(),
        )
        if base_marker and replaced_partitions is not None:
            if schema != base_marker["schema"]:
                raise InputError(
                    f"the new rows do not have the columns and types of {self.path}"
                )
            data_prefix = f"{self.partition_by}=" if self.partition_by else "part-"
            retained = {
                name for name in entries if name.startswith(data_prefix)
            }.difference(replaced_partitions)
            notes = base_marker["notes"] | notes

        version = uuid4().hex
        staging_dir = self.workspace / f"staged/{version}"
        with override_settings(
            df.sparkSession, _SMALL_PARTITION_SETTINGS if self.partition_by else {}
        ):
            df.write.parquet(
                str(staging_dir), partitionBy=self.partition_by, compression="zstd"
            )
        if not retained and all(name.startswith("_") for name in staging_dir.names()):
            # An empty partitioned write produces no data files, but path-based readers need a schema.
            df.limit(0).write.parquet(str(staging_dir), mode="append")
        if self.version() != base_marker.get("version"):
            raise ConcurrentWriteError(f"{self.path} was changed by another job")
        superseded = [name for name in entries if name not in retained]
        marker = {
            "version": version,
            "schema": schema,
            "notes": notes,
            "superseded": superseded,
        }
        (self.workspace / _PENDING).create_text(json.dumps(marker, default=str))
        self._marker()

    def _marker(self) -> dict[str, Any]:
        """Complete any pending commit and return the current commit marker."""
        pending_path = self.workspace / _PENDING
        done_path = self._folder / _DONE
        with _PUBLISH_LOCK:
            if pending_path.exists():
                commit = json.loads(pending_path.read_text())
                archive_dir = self.workspace / f"previous/{commit['version']}"
                # Sorting moves the old marker first, so a partial commit never looks complete to readers.
                for name in sorted(
                    {*commit["superseded"]}.difference(archive_dir.names())
                ):
                    (self._folder / name).move_to(archive_dir / name)
                (self.workspace / f"staged/{commit['version']}").merge_into(
                    self._folder
                )
                pending_path.move_to(done_path)
            return json.loads(done_path.read_text()) if done_path.exists() else {}
