"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding needs six minhashes for each of 256 hash tables. Here each document gets two
collections of 16 half keys, of three minhashes each, and every (left, right) pair forms the key
for one table: 96 minhashes instead of 1,536 (Christiani, "Fast Locality-Sensitive Hashing
Frameworks", 2019). A pair with similarity 0.75 shares a bucket with probability 0.9997.

Buckets are never expanded into all pairs. Identical shingle sets are deduplicated, and each bucket
member is compared with the bucket's first member. Pairwise comparison is limited to buckets that
still span several components. It runs after an exact overlap bound has pruned documents that
cannot match, in tiles that each emit at most one edge per document.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Ragged,
    min_id_per_component,
    mix64,
    run_offsets,
    to_utf8_bytes,
)
from tillhouse.llm.frames import (
    Columns,
    broadcast_if_small,
    columns_except,
    map_groups,
    materialize,
    with_arrow_columns,
)
from tillhouse.llm.words import ascii_lower, window_hashes, word_hashes
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup

# Target shingle count per tile side. The minimum weight limits a side to roughly 1,000 sets.
_TILE_SHINGLES = 500_000
_MIN_WEIGHT = 500
_MATRIX_CELLS = 2**23


@dataclass(frozen=True)
class LshConfig:
    """Shingling, similarity threshold and hashing parameters for MinHash LSH."""

    shingle_words: int = 5
    threshold: float = 0.75
    half_keys: int = 16
    hashes_per_half: int = 3
    seed: int = 0

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a bucket."""
        return (1 - (1 - similarity**self.hashes_per_half) ** self.half_keys) ** 2

    def links[T: (Column, np.ndarray)](self, overlap: T, size: T, other_size: T) -> T:
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return overlap * (denominator + numerator) >= (size + other_size) * numerator

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        shingles = window_hashes(
            word_hashes(ascii_lower(to_utf8_bytes(texts))), self.shingle_words
        )
        for row in np.split(shingles.values, shingles.offsets[1:-1]):
            row.sort()
        run_starts = run_offsets(shingles.values, shingles.owners())[:-1]
        offsets = np.searchsorted(run_starts, shingles.offsets)
        return Ragged(shingles.values[run_starts].view(np.int64), offsets)

    def sketch(self, texts: pa.Array) -> Columns:
        """Return each shingle set's size, digest and half keys (left keys, then right keys)."""
        sets = self.shingle_sets(texts)
        hashes = mix64(sets.values)
        hashes32 = hashes.astype(np.uint32)
        non_empty = sets.sizes > 0
        shape = 2 * self.half_keys, self.hashes_per_half
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )
        starts = sets.offsets[:-1][non_empty]
        minhashes = np.zeros((*shape, len(texts)), np.uint64)
        for index, multiplier in np.ndenumerate(multipliers | 1):
            minhashes[index][non_empty] = np.minimum.reduceat(
                hashes32 * multiplier, starts
            )
        half_keys = mix64(np.arange(shape[0]))[:, None].repeat(len(texts), axis=1)
        for minhash in minhashes.swapaxes(0, 1):
            half_keys = mix64(half_keys + minhash)
        keys = Ragged(
            half_keys.T.ravel().view(np.int64), shape[0] * np.arange(len(texts) + 1)
        )
        return sets.sizes, sets.sums(hashes).view(np.int64), keys.to_arrow()


def find_near_duplicate_groups(
    docs: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length
    forms a single shingle. Every match is verified on the full shingle sets. ``component_id`` is
    the smallest id in the connected component, and only that document is kept.

    Texts that are null or have no words never match. Rows with a null id never match either, and
    are kept with a null component. Rows sharing an id are treated as one document with several
    texts. Only ``doc_id`` and ``text`` are read, without truncation. Empty input returns no rows.
    """
    sketches = _compute_sketches(docs, banding)
    groups = lookup(sketches, _find_duplicates(docs, sketches, banding), "doc_id")
    return groups.select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        isnull("component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Return the distinct rows that ``find_near_duplicate_groups`` keeps, unchanged."""
    duplicates = materialize(
        _find_duplicates(docs, _compute_sketches(docs, banding), banding)
    )
    packed = docs.select("doc_id", struct(*columns_except(docs)).alias("row"))
    deduped = packed.join(broadcast_if_small(duplicates), "doc_id", "anti")
    if docs.groupBy("doc_id").count().filter("count > 1").count():
        row_hash = sha2(to_json("row"), 256)
        deduped = deduped.withColumn("content", row_hash).dropDuplicates(
            ["doc_id", "content"]
        )
    return deduped.select("row.*")


def _compute_sketches(docs: DataFrame, banding: LshConfig) -> DataFrame:
    schema = "n_shingles long, digest long, halves array<long>"
    sketches = with_arrow_columns(
        docs.select("doc_id", "text"), banding.sketch, ["text"], schema
    )
    return materialize(sketches.drop("text"))


def _find_duplicates(
    docs: DataFrame, sketches: DataFrame, banding: LshConfig
) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, excluding the smallest id in each component."""
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").withColumn(
        "digest", struct("digest", xxhash64("halves"))
    )
    canonical = materialize(
        eligible.groupBy("digest", "halves").agg(F.min("doc_id").alias("doc_id"))
    )
    canonical_ids = canonical.select("digest", col("doc_id").alias("other"))
    exact_matches = lookup(eligible, canonical_ids, "digest", "inner").select(
        "doc_id", "other"
    )

    half_keys = canonical.select("doc_id", posexplode("halves").alias("slot", "half"))
    half_keys = half_keys.withColumn("is_left", col("slot") < banding.half_keys)
    # Drop half keys that occur in only one set, since they cannot produce a bucket collision.
    doc_keys = materialize(
        _collect_half_keys(
            half_keys, half_keys.groupBy("half").count().filter("count > 1"), "doc_id"
        )
    )
    sets = materialize(_compute_shingle_sets(docs, doc_keys, banding))
    edges = _verify_pairs(
        _pair_with_first_member(_explode_buckets(doc_keys)), sets, banding
    ).union(exact_matches)
    components = connected_components(edges).toDF("doc_id", "component_id")

    unresolved = materialize(_find_mixed_bucket_docs(doc_keys, components))
    merged = connected_components(_find_cross_group_edges(unresolved, sets, banding))
    relabeled = lookup(
        components, merged.toDF("component_id", "merged_id"), "component_id"
    ).select("doc_id", coalesce("merged_id", "component_id").alias("component_id"))
    return relabeled.union(merged)


def _collect_half_keys(
    half_keys: DataFrame, allowed_keys: DataFrame, *group_cols: str
) -> DataFrame:
    """Collect allowed half keys into ``lefts`` and ``rights``, keeping groups that have both."""
    return (
        lookup(half_keys, allowed_keys, "half", "semi")
        .groupBy(*group_cols)
        .agg(
            collect_set(when(col("is_left"), col("half"))).alias("lefts"),
            collect_set(when(~col("is_left"), col("half"))).alias("rights"),
        )
        .filter("size(lefts) > 0 AND size(rights) > 0")
    )


def _explode_buckets(doc_keys: DataFrame) -> DataFrame:
    """Emit one bucket row per pair of left and right half keys (the tensor product)."""
    return (
        doc_keys.withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
        .withColumn("bucket", xxhash64("left", "right"))
    )


def _pair_with_first_member(members: DataFrame) -> DataFrame:
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("other"), count("*").alias("n")
    )
    pairs = lookup(members, buckets.filter("n > 1"), "bucket", "inner")
    return pairs.filter("doc_id != other").select("doc_id", "other").distinct()


def _compute_shingle_sets(
    docs: DataFrame, doc_keys: DataFrame, banding: LshConfig
) -> DataFrame:
    candidate_ids = broadcast_if_small(doc_keys.select("doc_id"))
    texts = (
        docs.select("doc_id", "text").join(candidate_ids, "doc_id", "semi").distinct()
    )

    def compute_shingles(column: pa.Array) -> Columns:
        return [banding.shingle_sets(column).to_arrow()]

    sets = with_arrow_columns(texts, compute_shingles, ["text"], "shingles array<long>")
    return sets.filter("size(shingles) > 0").drop("text")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, banding: LshConfig) -> DataFrame:
    joined = lookup(
        lookup(pairs, sets, "doc_id"), sets.toDF("other", "theirs"), "other"
    )
    overlap = F.size(array_intersect("shingles", "theirs")).cast("long")
    is_match = banding.links(overlap, F.size("shingles").cast("long"), F.size("theirs"))
    return joined.filter(is_match).select("doc_id", "other")


def _find_mixed_bucket_docs(doc_keys: DataFrame, components: DataFrame) -> DataFrame:
    """Return component ids and half keys of documents whose buckets may span several components."""
    labeled = lookup(doc_keys, components, "doc_id").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    mixed_buckets = _find_multi_group_keys(_explode_buckets(labeled), "left", "right")
    mixed_keys = mixed_buckets.select(
        explode(array("left", "right")).alias("half")
    ).distinct()
    half_keys = labeled.select(
        "*", posexplode(concat("lefts", "rights")).alias("slot", "half")
    )
    half_keys = half_keys.withColumn("is_left", col("slot") < F.size("lefts"))
    return _collect_half_keys(half_keys, mixed_keys, "doc_id", "component_id")


def _find_multi_group_keys(df: DataFrame, *key: str) -> DataFrame:
    spans_components = F.min("component_id") < F.max("component_id")
    return df.groupBy(*key).agg(spans_components.alias("crosses")).filter("crosses")


def _find_cross_group_edges(
    unresolved: DataFrame, sets: DataFrame, banding: LshConfig
) -> DataFrame:
    """Return edges connecting the components of matching documents that share a left half key."""
    labeled_sets = sets.join(
        broadcast_if_small(unresolved.select("doc_id", "component_id")), "doc_id"
    )
    candidates = materialize(
        unresolved.join(_prune_by_overlap_bound(labeled_sets, banding), "doc_id")
    )
    tiled = lookup(
        _assign_tiles(candidates), labeled_sets.drop("component_id"), "doc_id", "inner"
    )
    compare = partial(_compare_tile, banding=banding)
    return map_groups(
        tiled, ["meeting", "row", "column"], compare, "one long, other long"
    )


def _prune_by_overlap_bound(labeled_sets: DataFrame, banding: LshConfig) -> DataFrame:
    """Keep sets that share enough shingles with other components to reach the threshold.

    The shared count is an upper bound on any cross-component overlap. This prunes, in linear time,
    the many documents that collide only because of a common passage.
    """
    shingles = labeled_sets.withColumn("size", F.size("shingles").cast("long")).select(
        "doc_id", "component_id", "size", explode("shingles").alias("shingle")
    )
    max_overlap = least("count", "size")
    return (
        lookup(shingles, _find_multi_group_keys(shingles, "shingle"), "shingle", "semi")
        .groupBy("doc_id", "size")
        .count()
        .filter(banding.links(max_overlap, col("size"), max_overlap))
        .drop("count")
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Partition each left half key's documents into a grid of tiles for pairwise comparison.

    Half keys with the same documents share a grid. Every document is assigned a column, and those
    outside the largest component are also assigned a row, marked ``probing``. Members of the
    largest component are therefore never compared with each other.
    """
    members = candidates.withColumn("left", explode("lefts"))
    weight = col("weight")
    component_id = col("component_id")
    grids = (
        members.groupBy("left", component_id)
        .agg(
            F.sum(greatest("size", lit(_MIN_WEIGHT))).alias("weight"),
            bit_xor(xxhash64("doc_id", "size")).alias("meeting"),
        )
        .groupBy("left")
        .agg(
            bit_xor("meeting").alias("meeting"),
            max_by(component_id, struct(weight, component_id)).alias("largest"),
            ceil((F.sum(weight) - F.max(weight)) / _TILE_SHINGLES).alias("rows"),
            ceil(F.sum(weight) / _TILE_SHINGLES).alias("columns"),
        )
        .filter("rows > 0")
    )
    probe_flags = when(component_id == col("largest"), lit([False])).otherwise(
        lit([False, True])
    )

    def explode_tile_indices(count_col: str, is_hashed: Column) -> Column:
        index = array(pmod(xxhash64("doc_id"), count_col))
        return explode(
            when(is_hashed, index).otherwise(sequence(lit(0), col(count_col) - 1))
        )

    return (
        lookup(members, grids, "left", "inner")
        .select("doc_id", component_id, "meeting", "largest", "rows", "columns")
        .distinct()
        .withColumn("probing", explode(probe_flags))
        .withColumn("row", explode_tile_indices("rows", col("probing")))
        .withColumn("column", explode_tile_indices("columns", ~col("probing")))
    )


def _compare_tile(tile: pa.RecordBatch, banding: LshConfig) -> Columns:
    """Compute exact overlaps with binary matrix products; return a spanning forest of matches."""
    sets = Ragged.from_arrow(tile["shingles"])
    is_probe = np.asarray(tile["probing"])
    distinct, codes = np.unique(sets.values, return_inverse=True)
    row_indices = sets.owners()
    chunk_size = min(len(distinct), _MATRIX_CELLS // len(tile))
    overlaps = np.zeros((is_probe.sum(), (~is_probe).sum()), np.int64)
    for chunk in range(-(-len(distinct) // chunk_size)):
        in_chunk = codes // chunk_size == chunk
        incidence = np.zeros((len(tile), chunk_size), np.float32)
        incidence[row_indices[in_chunk], codes[in_chunk] % chunk_size] = 1
        overlaps += (incidence[is_probe] @ incidence[~is_probe].T).astype(np.int64)

    adjacency = np.zeros((len(tile), len(tile)), bool)
    sizes = sets.sizes
    matches = banding.links(overlaps, sizes[is_probe, None], sizes[~is_probe])
    adjacency[np.ix_(is_probe, ~is_probe)] = matches
    component_ids = tile["component_id"].to_numpy()
    min_ids = min_id_per_component(adjacency | adjacency.T, component_ids)
    return component_ids[min_ids < component_ids], min_ids[min_ids < component_ids]
