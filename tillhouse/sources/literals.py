"""Helpers for building DataFrames from small driver-side results."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a local relation from rows, so Spark knows its size and starts no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_as_literal_df(df: DataFrame) -> DataFrame:
    """Collect ``df`` once into a local relation. Its size must not grow with sales volume."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)
