"""Read-only readiness checks that report unreadable inputs instead of raising."""

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.literals import create_literal_df

log = logging.getLogger(__name__)

READ_ERRORS = (PySparkException, Py4JJavaError)

# Standard CSV: a header, doubled quotes, and line breaks allowed inside quoted fields.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}


def open_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a path ending in .csv as CSV with a header, and any other path as Parquet."""
    if path.rstrip("/").endswith(".csv"):
        return spark.read.options(**CSV_OPTIONS).csv(path)
    return spark.read.parquet(path)


def is_readable(spark: SparkSession, path: str) -> bool:
    """Return whether the path can be opened as a dataset. Only its schema is read."""
    try:
        open_dataset(spark, path)
    except READ_ERRORS:
        return False
    return True


def build_readiness_report(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Report per dataset whether all its files are readable and, if so, row count and columns."""
    rows = [(dataset, *_probe_dataset(spark, path)) for dataset, path in paths.items()]
    schema = "dataset string, readable boolean, row_count bigint, column_names string"
    return create_literal_df(spark, rows, schema)


def _probe_dataset(
    spark: SparkSession, path: str
) -> tuple[bool, int | None, str | None]:
    try:
        df = open_dataset(spark, path)
        return True, df.count(), ",".join(df.columns)
    except READ_ERRORS as error:
        log.warning("cannot read %s: %s", path, str(error).partition("\n")[0])
        return False, None, None
