"""Product hierarchy transformations: item, article, master article and three parent levels."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, struct

from tillhouse.functions.dates import DateRange
from tillhouse.functions.keys import RECEIPT, region_name
from tillhouse.functions.measures import distinct_count
from tillhouse.operators.joins import lookup, union_by_name

LEVELS = ("lvl4_id", "lvl3_id", "lvl2_id")
HIERARCHY_PATH = ("item_no", "master_article", *LEVELS)


def get_item_attributes(product_master: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``item_sk``. Rows sharing a key are identical, so any one can be used."""
    return product_master.groupBy("item_sk").agg(
        *(first(name).alias(name) for name in columns)
    )


def attach_required_attribute(
    lines: DataFrame, product_master: DataFrame, column: str
) -> DataFrame:
    """Add one product column, keeping only lines whose item has a non-null value for it."""
    attributes = product_master.select("item_sk", column).dropna().distinct()
    return lookup(lines, attributes, "item_sk", "inner")


def drop_excluded_articles(
    df: DataFrame, excluded_articles: DataFrame, region: str
) -> DataFrame:
    """Drop the rows whose ``item_no`` must not be advertised in the region."""
    exclusions = (
        excluded_articles.filter(region_name() == region).select("item_no").distinct()
    )
    return lookup(df, exclusions, "item_no", "anti")


def get_region_items(
    product_master: DataFrame, store_versions: DataFrame, region: str
) -> DataFrame:
    """Return one row per item whose region code matches a store in the region."""
    region_codes = (
        store_versions.filter(region_name() == region).select("region_cd").distinct()
    )
    return get_item_attributes(
        lookup(product_master, region_codes, "region_cd", "semi"), "item_no", *LEVELS
    )


def get_article_masters(price_family: DataFrame) -> DataFrame:
    """Return the minimum ``master_article`` for each ``item_no`` in the price families."""
    mappings = price_family.dropna(subset=["item_no", "master_article"])
    return mappings.groupBy("item_no").agg(
        F.min("master_article").alias("master_article")
    )


def attach_master_article(items: DataFrame, price_family: DataFrame) -> DataFrame:
    """Add each article's direct ``master_article``, defaulting to its own ``item_no``."""
    with_master = lookup(items, get_article_masters(price_family), "item_no")
    return with_master.withColumn(
        "master_article", coalesce("master_article", "item_no")
    )


def attach_basket_counts(
    items: DataFrame, lines: DataFrame, window: DateRange
) -> DataFrame:
    """Add the number of ``baskets`` containing each item in the date window, defaulting to 0."""
    basket_counts = (
        lines.filter(window.contains())
        .groupBy("item_sk")
        .agg(distinct_count(RECEIPT).alias("baskets"))
    )
    return items.join(basket_counts, "item_sk", "left").fillna({"baskets": 0})


def settle_hierarchy(items: DataFrame) -> DataFrame:
    """Resolve each child to the parent with the most baskets, working bottom-up.

    Ties go to the smallest parent ID. Items under other parents are reassigned, not dropped.
    Items with a null child ID keep their parent.
    """
    *_, last_step = _iter_resolution_steps(items)
    return last_step.items.select("item_sk", *HIERARCHY_PATH, "baskets")


def find_hierarchy_conflicts(items: DataFrame) -> DataFrame:
    """Return candidate parents and counts for each conflict :func:`settle_hierarchy` resolves."""
    conflicts = (
        lookup(
            step.votes, step.winners.filter(col("parents") > 1), "child_id", "inner"
        ).select(
            lit(step.child_level).alias("child_level"),
            "child_id",
            "parent_id",
            "item_count",
            "baskets",
            (col("parent_id") == col("winner")).alias("chosen"),
        )
        for step in _iter_resolution_steps(items)
    )
    return union_by_name(conflicts)


class _ResolutionStep(NamedTuple):
    child_level: str
    votes: DataFrame
    winners: DataFrame
    items: DataFrame


def _iter_resolution_steps(items: DataFrame) -> Iterator[_ResolutionStep]:
    """Yield one resolution step per level, each using the items resolved at the level below."""
    top_parent = F.min(struct(-col("baskets"), "parent_id"))["parent_id"]
    for child, parent in pairwise(("master_article", *LEVELS)):
        votes = (
            items.dropna(subset=[child, parent])
            .groupBy(col(child).alias("child_id"), col(parent).alias("parent_id"))
            .agg(count("*").alias("item_count"), F.sum("baskets").alias("baskets"))
        )
        winners = votes.groupBy("child_id").agg(
            top_parent.alias("winner"), count("*").alias("parents")
        )
        items = (
            lookup(items, winners.select(col("child_id").alias(child), "winner"), child)
            .withColumn(parent, coalesce("winner", parent))
            .drop("winner")
        )
        yield _ResolutionStep(child, votes, winners, items)
