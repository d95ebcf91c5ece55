"""Lookups that map outlet keys to stores, banners and regions.

The store dimension does not grow with sales volume, so these lookups are always broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, isnotnull, lead

from tillhouse.functions.keys import BANNER, OUTLET, STORE, outlet_number, region_name
from tillhouse.functions.ordering import descending_time_key, min_row_by
from tillhouse.sources.schemas import require_columns


def get_outlet_stores(store_versions: DataFrame) -> DataFrame:
    """Return the distinct ``outlet_no`` and store pairs across all store versions."""
    return (
        store_versions.select(outlet_number().alias("outlet_no"), STORE)
        .dropna()
        .distinct()
    )


def attach_store_number(
    lines: DataFrame, store_versions: DataFrame, *, drop_outlet_key: bool = False
) -> DataFrame:
    """Left join store numbers by outlet, producing one row per line and matching store.

    Unmatched outlets get a null store. Input that already has the store column is returned
    unchanged.
    """
    if STORE in (column.lower() for column in lines.columns):
        return lines
    require_columns(lines, [OUTLET], f"a table without {STORE}")
    with_outlet = lines.withColumn("outlet_no", outlet_number())
    stores = broadcast(get_outlet_stores(store_versions))
    with_store = with_outlet.join(stores, "outlet_no", "left").drop("outlet_no")
    return with_store.drop(OUTLET) if drop_outlet_key else with_store


def get_latest_banners(store_versions: DataFrame) -> DataFrame:
    """Return each store's latest banner, breaking ties by smallest banner with nulls last."""
    latest = min_row_by(descending_time_key("valid_from_dttm"), BANNER)
    return (
        store_versions.dropna(subset=STORE)
        .groupBy(STORE)
        .agg(latest[BANNER].alias(BANNER))
    )


def attach_banner(lines: DataFrame, store_versions: DataFrame) -> DataFrame:
    """Add the latest banner of each line's store, and drop the lines without a store."""
    banners = broadcast(get_latest_banners(store_versions))
    return lines.filter(isnotnull(STORE)).join(banners, STORE, "left")


def build_banner_validity_intervals(store_versions: DataFrame) -> DataFrame:
    """Build each store's banner history as ``[valid_from_dttm, valid_until)`` intervals."""
    store_window = Window.partitionBy(STORE).orderBy("valid_from_dttm")
    return (
        store_versions.dropna(subset=[STORE, "valid_from_dttm"])
        .groupBy(STORE, "valid_from_dttm")
        .agg(F.min(BANNER).alias(BANNER))
        .withColumn("valid_until", lead("valid_from_dttm").over(store_window))
    )


def attach_region(
    lines: DataFrame, store_versions: DataFrame, regions: Sequence[str], fallback: str
) -> DataFrame:
    """Add exactly one ``region`` per line: its outlet's first alphabetically, or ``fallback``."""
    outlet_regions = (
        store_versions.filter(region_name().isin(*regions))
        .groupBy(outlet_number().alias("outlet_no"))
        .agg(F.min(region_name()).alias("region"))
    )
    with_outlet = lines.withColumn("outlet_no", outlet_number())
    with_region = with_outlet.join(broadcast(outlet_regions), "outlet_no", "left")
    return with_region.drop("outlet_no").fillna({"region": fallback})
