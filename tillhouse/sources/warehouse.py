"""Access to the inputs and output tables of a run."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.config import DEFAULTS, RunConfig
from tillhouse.errors import ConfigError, InputError
from tillhouse.session import run_concurrently, apply_tuning_defaults
from tillhouse.sources.filesystem import Location
from tillhouse.sources.probe import READ_ERRORS
from tillhouse.sources.schemas import INPUT_COLUMNS, require_columns
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import StoredTable

REGIONAL_INPUTS = ("txn_lines", "item_costs")


class Warehouse:
    """The inputs and stored tables of one region, mode and run date.

    Each input's files are listed once, so every step of a job reads a consistent snapshot even
    while new files arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        config: RunConfig = DEFAULTS,
        run_id: str | None = None,
    ) -> None:
        if unknown_inputs := config.input_paths.keys() - INPUT_COLUMNS.keys():
            raise ConfigError(
                f"paths given for unknown inputs: {', '.join(sorted(unknown_inputs))}"
            )
        self.spark = apply_tuning_defaults(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self.config = config
        self.run_id = run_id or f"{datetime.now(UTC):%Y%m%d}-{uuid4().hex[:8]}"
        self._opened: dict[tuple[str, str], DataFrame] = {}

    def with_settings(self, **overrides: Any) -> "Warehouse":
        """Return a warehouse for the same run with config overrides, such as region or date."""
        config = replace(self.config, **{"output_root": self.output_root, **overrides})
        warehouse = Warehouse(self.spark, self.data_dir, config, self.run_id)
        warehouse._opened = self._opened
        return warehouse

    def input_path(self, name: str) -> str:
        """Return an input's configured path, or its default path under the data directory.

        Transaction lines and item costs are read from a per-region subdirectory. Only the home
        region may fall back to the top level, so a region never reads another region's feed.
        """
        region = self.config.region
        if name in self.config.input_paths:
            return self.config.input_paths[name].replace("{region}", region)
        if name in REGIONAL_INPUTS:
            regional_path = f"{self.data_dir}/{region}/{name}.parquet"
            if (
                region != self.config.home_region
                or Location(self.spark, regional_path).exists()
            ):
                return regional_path
        return f"{self.data_dir}/{name}.parquet"

    def input(self, name: str) -> DataFrame:
        """Read an input, selecting and casting columns to match its declared schema."""
        cache_key = (name, self.input_path(name))
        if cache_key not in self._opened:
            self._opened[cache_key] = self._open(*cache_key)
        df = self._opened[cache_key]
        if name == "txn_lines" and self.config.loads_through:
            return df.filter(col("load_dt") <= self.config.loads_through)
        return df

    def inputs(self, *names: str) -> list[DataFrame]:
        """Read several inputs, listing their files and validating their schemas concurrently."""
        opened_names = {name for name, _ in list(self._opened)}
        run_concurrently(
            self.spark, self.input, [name for name in names if name not in opened_names]
        )
        return [self.input(name) for name in names]

    @cached_property
    def output_root(self) -> str:
        """The configured output directory, or a new path under the checkpoint directory."""
        return (
            self.config.output_root or new_scratch_path(self.spark, "warehouse")
        ).rstrip("/")

    def folder(self, name: str) -> str:
        """Return the output path of ``name`` for this mode and region."""
        return f"{self.output_root}/{self.config.mode}/{self.config.region}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return a table that each run overwrites or updates."""
        return StoredTable(self.spark, self.folder(name), partition_by)

    def dated_table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return a table scoped to the run date."""
        return self.table(f"{name}/{self.config.run_date}", partition_by)

    @property
    def stamp(self) -> dict[str, str]:
        """The commit metadata that marks a table as completed by this run."""
        return {"run_date": self.config.run_date.isoformat(), "run_id": self.run_id}

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` under the run date, overwriting any earlier attempt, and read it back."""
        table = self.dated_table(name, partition_by)
        table.replace(df, **self.stamp)
        return table.read()

    def _open(self, name: str, path: str) -> DataFrame:
        try:
            df = self.spark.read.parquet(path)
        except READ_ERRORS as error:
            raise InputError(f"input {name} cannot be read at {path}") from error
        column_types = INPUT_COLUMNS[name]
        require_columns(df, column_types, f"input {name} at {path}")
        return df.selectExpr(
            *(
                f"CAST({column} AS {data_type}) AS {column}"
                for column, data_type in column_types.items()
            )
        )
