"""DataFrame helpers for running NumPy on Arrow batches, adding columns and materializing results."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, broadcast, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import slice_by_size
from tillhouse.session import override_settings, apply_tuning_defaults
from tillhouse.sources.scratch import materialized

Columns = Sequence[pa.Array | np.ndarray | list]

_SLICE_SIZE = 2**18
_MAX_BROADCAST_ROWS = 1_000_000
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared scratch directory and clean up its shuffle files."""
    with override_settings(
        _configure_arrow_batches(df.sparkSession), _MATERIALIZE_CONF
    ):
        return materialized(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most one million rows.

    Intended for a materialized table with a few numeric columns that is joined to text or other
    wide rows. Broadcasting avoids shuffling the wide side. Above the limit, both sides are shuffled.
    """
    return broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return all columns except ``names`` (case-insensitive), quoted to allow special characters."""
    excluded = {name.lower() for name in names}
    selected = (name for name in df.columns if name.lower() not in excluded)
    return [col("`" + name.replace("`", "``") + "`") for name in selected]


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    input_cols: Sequence[Column | str],
    schema: str,
    size: int = _SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``func`` receives the input columns as Arrow arrays and returns one value per row for each new
    column. Each call gets about ``size`` bytes of the first input, or a single oversized row.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (func(*chunk) for chunk in _slice_columns(columns, size))
        return pa.concat_batches(
            [_to_record_batch(result, arrow_schema) for result in results]
        ).to_struct_array()

    _configure_arrow_batches(df.sparkSession)
    result_col = arrow_udf(apply, spark_schema)(*input_cols)
    # Unpack the struct with a generator so that downstream filters do not re-evaluate the UDF.
    return df.select(*columns_except(df, spark_schema.names), inline(array(result_col)))


def map_batches(
    df: DataFrame, func: Callable[..., Columns], schema: str, size: int = _SLICE_SIZE
) -> DataFrame:
    """Map each batch of rows to new rows. A batch holds about ``size`` bytes of the first column."""
    return map_partitions(
        df, lambda chunks: (func(*chunk) for chunk in chunks), schema, size
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[Sequence[pa.Array]]], Iterator[Columns]],
    schema: str,
    size: int = _SLICE_SIZE,
) -> DataFrame:
    """Like ``map_batches``, but ``func`` iterates over a partition's batches and can keep state."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _slice_columns(batch.columns, size)
        )
        return (_to_record_batch(result, arrow_schema) for result in func(chunks))

    _configure_arrow_batches(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to new rows. The caller must ensure that every group fits in memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        result = func(pa.concat_batches(group.to_batches()))
        return pa.Table.from_batches([_to_record_batch(result, arrow_schema)])

    return df.groupBy(*keys).applyInArrow(apply, schema)


def _configure_arrow_batches(spark: SparkSession) -> SparkSession:
    """Cap Arrow batch bytes to keep batches of long texts small, unless already configured."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "4m")
    return apply_tuning_defaults(spark)


def _slice_columns(columns: Sequence[pa.Array], size: int) -> Iterator[list[pa.Array]]:
    for row_slice in slice_by_size(_row_sizes(columns[0]), size):
        yield [column[row_slice] for column in columns]


def _row_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.ones(len(column), int)
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
