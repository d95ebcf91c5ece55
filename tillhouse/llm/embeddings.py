"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Each node splits its vectors on its own random hyperplane through the centroid of their label.
Vectors close to the hyperplane go to both children, so near neighbors are rarely separated (Liu et
al., "An Investigation of Practical Approximate Nearest Neighbor Algorithms", 2004). Hyperplanes are
derived from a seed, so no tree is stored, and depth grows with the label's vector count.

Vectors within a leaf are compared exactly, in tiles of bounded size. Pairs are never emitted: each
edge is counted in the first leaf its endpoints share, and a tile returns one count and one edge per
vector. Trees are processed sequentially, so only one tree's shuffle files are on disk at a time,
regardless of forest size.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Ragged,
    min_id_per_component,
    mix64,
    concat_ranges,
    run_offsets,
)
from tillhouse.llm.frames import Columns, map_groups, materialize, with_arrow_columns
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup, union_by_name

_TREE_SHIFT = 56
_DIRECTIONS = 2**16


@dataclass(frozen=True)
class ForestConfig:
    """The near-duplicate similarity threshold and tree construction parameters.

    ``spill`` is the overlap margin, in standard deviations of the distance along a hyperplane's
    normal between two vectors at the threshold. A path forks at most ``max_forks`` times. With the
    defaults, recall for pairs at the threshold exceeds 99.5% even for trees of depth 24.
    """

    threshold: float = 0.98
    trees: int = 8
    leaf_size: int = 256
    spill: float = 0.5
    max_forks: int = 3
    tile_size: int = 1024
    seed: int = 0

    def route(self, vectors: pa.Array, centers: pa.Array, depths: pa.Array) -> Columns:
        """Return each vector's sorted leaf IDs across all trees."""
        data = Ragged.from_arrow(vectors)
        means = Ragged.from_arrow(centers).values
        rows, leaves = [], []
        for dim in np.unique(data.sizes):
            dim_rows = np.flatnonzero(data.sizes == dim)
            value_indices = data.offsets[dim_rows, None] + np.arange(dim)
            points = _l2_normalize(data.values[value_indices]) - means[value_indices]
            point_indices, leaf_ids = self._descend(points, depths.to_numpy()[dim_rows])
            rows.append(dim_rows[point_indices])
            leaves.append(leaf_ids)
        rows = np.concatenate(rows)
        leaves = np.concatenate(leaves)
        order = np.lexsort((leaves, rows))
        return [Ragged(leaves[order], run_offsets(rows[order])).to_arrow()]

    def compare(self, tile: pa.RecordBatch) -> Columns:
        """Find the edges in a tile that do not appear in an earlier leaf.

        For each vector with such edges, return their count and the minimum ID in its component.
        """
        unit_vectors = _l2_normalize(
            tile["vector"].flatten().to_numpy().reshape(len(tile), -1)
        )
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= self.threshold, 1)
        adjacency |= adjacency.T
        if tile["low"][0] != tile["high"][0]:
            blocks = tile["block"].to_numpy()
            adjacency &= blocks[:, None] != blocks
        matched = np.flatnonzero(adjacency.any(1))
        leaf = tile["leaf"][0].as_py()
        tile = tile.take(matched)
        adjacency = adjacency[np.ix_(matched, matched)]
        adjacency &= ~_shares_earlier_leaf(Ragged.from_arrow(tile["leaves"]), leaf)
        ids = tile["vec_id"].to_numpy()
        rows = np.flatnonzero(adjacency.any(1))
        counts = adjacency[rows] @ tile["copies"].to_numpy()
        return (
            tile["content"].take(rows),
            ids[rows],
            min_id_per_component(adjacency, ids)[rows],
            counts,
        )

    @cached_property
    def _noise(self) -> np.ndarray:
        return np.random.default_rng(self.seed).normal(size=_DIRECTIONS)

    def _descend(
        self, points: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse all trees at once. Node IDs are heap indices with the tree ID in the high bits."""
        rows, trees = np.divmod(np.arange(len(points) * self.trees), self.trees)
        nodes = np.ones_like(rows)
        forks = np.zeros_like(rows)
        margin = self.spill * np.sqrt(2 - 2 * self.threshold)
        for level in range(depths.max()):
            plane_offsets = mix64(trees << _TREE_SHIFT | nodes) % _DIRECTIONS
            indices = plane_offsets.astype(int)[:, None] + np.arange(points.shape[1])
            projections = np.einsum(
                "ij,ij->i", points[rows], self._noise.take(indices, mode="wrap")
            )
            is_internal = level < depths[rows]
            spills = (
                is_internal & (np.abs(projections) < margin) & (forks < self.max_forks)
            )
            paths = np.arange(len(rows)).repeat(1 + spills)
            first_child = np.where(
                is_internal, 2 * nodes + ((projections > 0) & ~spills), nodes
            )
            children = concat_ranges(first_child, 1 + spills)
            rows = rows[paths]
            trees = trees[paths]
            nodes = children
            forks = (forks + spills)[paths]
        return rows, trees << _TREE_SHIFT | nodes


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their
    ``embedding``, in double precision, is at least the threshold. ``n_links`` counts the other
    directly linked rows, including duplicates. ``component_id`` is the minimum ID in the connected
    component, and only that ID is marked ``kept``.

    A row has no links if its ID or label is null, or if its vector is null, empty, zero, or has a
    null or non-finite element. Vectors of different lengths are never linked. Rows with the same ID
    belong to the same component. No other columns are read, and empty input returns no rows.
    """
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    is_valid = (col("norm") > 0) & (col("norm") < float("inf")) & isnotnull("label")
    content_hash = array(
        xxhash64("label", "vector"), xxhash64(lit(1), "label", "vector")
    )
    vectors_df = (
        embeddings.select(
            col("vec_id").cast("long"), "label", col("embedding").alias("vector")
        )
        .withColumns(
            {"norm": sqrt(squared_norm), "space": struct("label", size("vector"))}
        )
        .withColumn("content", when(is_valid & isnotnull("vec_id"), content_hash))
    )
    distinct_df = materialize(
        vectors_df.filter(isnotnull("content"))
        .groupBy("content", "space", "vector", "norm")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
    )
    matches_df = _find_edges(distinct_df, config)

    exact_links_df = distinct_df.select(
        "content", "vec_id", (col("copies") - 1).alias("n_links")
    )
    totals_df = (
        exact_links_df.unionByName(matches_df.drop("least"))
        .groupBy("content")
        .agg(F.min("vec_id").alias("least"), F.sum("n_links").alias("n_links"))
    )
    counts_df = materialize(
        lookup(vectors_df, totals_df, "content").select("vec_id", "least", "n_links")
    )
    edges_df = (
        counts_df.select("vec_id", "least")
        .union(matches_df.select("vec_id", "least"))
        .dropna()
    )
    components_df = connected_components(edges_df).toDF("vec_id", "component_id")
    return lookup(counts_df, components_df, "vec_id").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
        isnull("component_id").alias("kept"),
    )


def _find_edges(distinct_df: DataFrame, config: ForestConfig) -> DataFrame:
    with_stats_df = lookup(
        distinct_df, _compute_space_stats(distinct_df, config), "space", "inner"
    )
    input_cols = ["vector", "center", "depth"]
    routed_df = with_arrow_columns(
        with_stats_df, config.route, input_cols, "leaves array<long>"
    )
    routed_df = materialize(routed_df.drop("norm", "center", "depth"))
    leaf_sizes_df = (
        routed_df.withColumn("leaf", explode("leaves")).groupBy("space", "leaf").count()
    )
    oversized_df = materialize(leaf_sizes_df.filter(col("count") > config.tile_size))
    return union_by_name(
        materialize(_find_tree_edges(tree, routed_df, oversized_df, config))
        for tree in range(config.trees)
    )


def _find_tree_edges(
    tree: int, routed_df: DataFrame, oversized_df: DataFrame, config: ForestConfig
) -> DataFrame:
    """Find edges within one tree's leaves. Rows retain leaf IDs from this and earlier trees only."""
    start = tree << _TREE_SHIFT
    end = (tree + 1) << _TREE_SHIFT
    members_df = routed_df.withColumn(
        "leaves", F.filter("leaves", lambda leaf: leaf < end)
    )
    members_df = members_df.withColumn(
        "leaf", explode(F.filter("leaves", lambda leaf: leaf >= start))
    )
    n_blocks = coalesce(ceil(col("count") / config.tile_size), lit(1))
    tiles_df = (
        lookup(members_df, oversized_df, ["space", "leaf"])
        .withColumn("block", pmod(get("content", 0), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("count", "partner")
    )
    schema = "content array<long>, vec_id long, least long, n_links long"
    return map_groups(
        tiles_df, ["space", "leaf", "low", "high"], config.compare, schema
    )


def _compute_space_stats(distinct_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Compute the mean unit vector and the depth for ``leaf_size``, per label and vector length."""
    # Integer sums are order-independent, so reruns build identical trees.
    scale = 2**20
    mean = F.sum((col("col") / col("norm") * scale).cast("long")) / count("*") / scale
    depth = greatest(ceil(log2(F.max("count") / config.leaf_size)), lit(0))
    return (
        distinct_df.select("space", "norm", posexplode("vector"))
        .groupBy("space", "pos")
        .agg(mean.alias("mean"), count("*").alias("count"))
        .groupBy("space")
        .agg(
            sort_array(collect_list(struct("pos", "mean")))["mean"].alias("center"),
            depth.alias("depth"),
        )
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _shares_earlier_leaf(leaves: Ragged, leaf: int) -> np.ndarray:
    """Return a boolean matrix of the row pairs that share a leaf with an ID below ``leaf``."""
    is_earlier = leaves.values < leaf
    _, inverse, counts = np.unique(
        leaves.values[is_earlier], return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    columns = np.where(is_shared, is_shared.cumsum(), 0)[inverse]
    membership = np.zeros((len(leaves.sizes), is_shared.sum() + 1), np.float32)
    membership[leaves.owners()[is_earlier], columns] = 1
    return membership[:, 1:] @ membership[:, 1:].T > 0
