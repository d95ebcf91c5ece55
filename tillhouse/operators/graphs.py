"""Graph algorithms for grouping customers by shared cards and resolving article hierarchies.

Each iteration roughly halves the longest path and is materialized, so the query plan stays short
and a lost executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from tillhouse.functions.keys import CUSTOMER, is_member
from tillhouse.functions.measures import coalesce_zero, total_amount
from tillhouse.operators.cards import get_card_holders
from tillhouse.operators.joins import lookup
from tillhouse.operators.products import get_article_masters
from tillhouse.sources.scratch import materialized


def build_identity_groups(lines: DataFrame, card_map: DataFrame) -> DataFrame:
    """Group customers linked by shared cards, counting each group's sales once."""
    holders = get_card_holders(card_map)
    # Link every holder to the card's minimum customer ID to avoid generating all pairwise edges.
    first_holders = holders.groupBy("card_key").agg(
        F.min(CUSTOMER).alias("first_holder")
    )
    edges = lookup(holders, first_holders, "card_key", "inner").select(
        CUSTOMER, "first_holder"
    )
    components = connected_components(edges).toDF(CUSTOMER, "leader")

    def attach_group_id(rows: DataFrame) -> DataFrame:
        joined = lookup(rows, components, CUSTOMER)
        return joined.withColumn("group_id", coalesce("leader", CUSTOMER))

    card_sales = (
        lines.filter(is_member())
        .groupBy(col("customer_card_sk").alias("card_key"))
        .agg(total_amount().alias("sales_amt"))
    )
    cards = first_holders.toDF("card_key", CUSTOMER).join(
        card_sales, "card_key", "left"
    )
    members = attach_group_id(card_map.select(CUSTOMER).dropna().distinct())
    groups = (
        members.unionByName(attach_group_id(cards), allowMissingColumns=True)
        .groupBy("group_id")
        .agg(
            count_if(isnull("card_key")).alias("group_size"),
            count("card_key").alias("group_cards"),
            total_amount("sales_amt").alias("group_sales_amt"),
        )
    )
    return lookup(members, groups, "group_id").select(CUSTOMER, *groups.columns)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node, the ``leader``.

    Leaders have no row of their own. Uses the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never collects a node's neighbours.
    """
    endpoint_cols = edge_list.columns
    edges = materialized(
        edge_list.select(
            greatest(*endpoint_cols).alias("node"),
            least(*endpoint_cols).alias("leader"),
        ).filter(col("node") != col("leader"))
    )
    while not _is_star_forest(edges):
        edges = materialized(_small_star(_large_star(edges)))
    return edges


def find_article_roots(product_master: DataFrame, price_family: DataFrame) -> DataFrame:
    """Resolve each article to its root master article; a cycle's root is its minimum article."""
    parent_edges = get_article_masters(price_family).filter(
        col("item_no") != col("master_article")
    )
    paths = _resolve_roots(parent_edges)
    reaches_cycle = isnotnull("circle_root")
    # Cycles inflate hop counts, so break each cycle at its root and resolve its family again.
    acyclic_edges = paths.filter(col("item_no") != col("circle_root"))
    cycle_roots = paths.filter(col("item_no") == col("circle_root")).select("item_no")
    cycle_paths = _resolve_roots(acyclic_edges).unionByName(
        cycle_roots, allowMissingColumns=True
    )
    resolved_paths = paths.filter(~reaches_cycle).unionByName(
        cycle_paths.withColumn("via_circle", lit(True)), allowMissingColumns=True
    )
    articles = product_master.select("item_no").dropna().distinct()
    article_roots = articles.join(resolved_paths, "item_no", "left").select(
        "item_no",
        coalesce("target", "item_no").alias("root_article"),
        coalesce_zero("hops").cast("int").alias("hops"),
        isnotnull("via_circle").alias("via_circle"),
    )
    family_sizes = article_roots.groupBy("root_article").agg(
        count("*").alias("family_size")
    )
    return lookup(article_roots, family_sizes, "root_article").select(
        *article_roots.columns, "family_size"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the edges form a star forest: every node with a leader has degree one."""
    endpoints = edges.select(posexplode(array("node", "leader")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return not degrees.filter("side = 0 AND degree > 1").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("leader")).toDF("leader", "lowest")
    return lookup(edges, min_neighbours, "leader").select(
        "node", coalesce("lowest", "leader").alias("leader")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to the node's minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("leader").alias("lowest"))
    needs_rewiring = col("leader") != col("lowest")
    node = when(needs_rewiring, col("leader")).otherwise(col("node"))
    rewired_edges = lookup(edges, min_neighbours, "node", "inner").select(
        node, "lowest"
    )
    return rewired_edges.toDF("node", "leader").distinct()


def _resolve_roots(parent_edges: DataFrame) -> DataFrame:
    """Apply pointer jumping until each ``target`` is a root or a cycle is detected.

    Each path tracks its minimum article. If the path from its target has the same minimum, that
    article was visited twice, so it is the minimum of a cycle and becomes the ``circle_root``.
    """
    paths = materialized(
        parent_edges.selectExpr(
            "item_no",
            "master_article",
            "master_article AS target",
            "1L AS hops",
            "item_no AS least",
            "string(NULL) AS circle_root",
            "false AS ended",
        )
    )
    while not paths.filter("NOT ended").isEmpty():
        next_paths = paths.selectExpr("item_no AS target", "struct(*) AS next")
        paths = materialized(
            lookup(paths, next_paths, "target").selectExpr(
                "item_no",
                "master_article",
                "coalesce(next.target, target) AS target",
                "hops + coalesce(next.hops, 0) AS hops",
                "least(least, next.least) AS least",
                "coalesce(next.circle_root, if(least = next.least, least, NULL)) AS circle_root",
                "next IS NULL OR next.ended OR least = next.least AS ended",
            )
        )
    return paths
