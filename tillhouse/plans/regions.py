"""Per-region pipeline runs from a single combined feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.config import DEFAULTS, REGIONS, RunConfig
from tillhouse.functions.measures import total_count, total_margin
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.stores import attach_region
from tillhouse.plans.datasets import CORE, STATUS
from tillhouse.session import run_concurrently
from tillhouse.sources.filesystem import Location
from tillhouse.sources.warehouse import Warehouse


def regional_runs(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    *,
    regions: Sequence[str] = REGIONS,
) -> DataFrame:
    """Partition the feed by outlet region and write each region's core and status tables.

    Regions run concurrently. Each has its own feed, calendar and output tables, so it can be
    rerun independently.
    """
    warehouse = Warehouse(spark, data_dir, config)
    lines_path = _partition_feed_by_region(warehouse, regions)
    costs_path = warehouse.input_path("item_costs")
    input_paths = {
        **config.input_paths,
        "txn_lines": lines_path,
        "item_costs": costs_path,
    }
    regional_warehouses = [
        warehouse.with_settings(region=name, input_paths=input_paths)
        for name in regions
    ]
    return union_by_name(run_concurrently(spark, _run_region, regional_warehouses))


def _partition_feed_by_region(warehouse: Warehouse, regions: Sequence[str]) -> str:
    """Write the given regions' feeds in one pass and return a ``{region}`` path template."""
    config = warehouse.config
    lines, store_versions = warehouse.inputs("txn_lines", "store_versions")
    output_dir = (
        f"{warehouse.output_root}/{config.mode}/regional_feeds/{warehouse.run_id}"
    )
    regional_lines = attach_region(
        lines, store_versions, REGIONS, fallback=config.home_region
    )
    regional_lines.filter(col("region").isin(*regions)).write.parquet(
        output_dir, partitionBy="region"
    )
    for path in (f"{output_dir}/region={region}" for region in regions):
        if not Location(warehouse.spark, path).exists():
            lines.filter(lit(False)).write.parquet(path)
    return f"{output_dir}/region={{region}}"


def _run_region(warehouse: Warehouse) -> DataFrame:
    dfs = [
        warehouse.input("txn_lines").select(lit(1).alias("feed_line")),
        CORE.rebuild(warehouse).select(lit(1).alias("core_row"), "e2e_margin"),
        STATUS.rebuild(warehouse),
    ]
    return union_by_name(dfs).select(
        lit(warehouse.config.region).alias("region"),
        count("feed_line").alias("feed_lines"),
        count("core_row").alias("core_rows"),
        total_margin().alias("margin_amt"),
        total_count("in_scope").alias("in_scope_customers"),
        total_count("is_new").alias("new_customers"),
        total_count("is_active").alias("active_customers"),
    )
