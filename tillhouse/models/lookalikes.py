"""Approximate nearest-neighbor search for customers who buy from similar sets of subcategories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from tillhouse.functions.keys import CUSTOMER
from tillhouse.functions.measures import is_purchase
from tillhouse.operators.joins import symmetrize_pairs, lookup
from tillhouse.operators.products import attach_required_attribute
from tillhouse.operators.ranking import rank_rows
from tillhouse.sources.scratch import materialized

MIN_SUBCATEGORIES = 5

_SIGNATURE_LENGTH = 8
# Sorted customers are compared in overlapping blocks of this size, small enough for a single task.
_BLOCK_ROWS = 10_000


def lookalikes(
    member_lines: DataFrame,
    product_master: DataFrame,
    k: int = 5,
    orderings: int = 16,
    refinements: int = 2,
) -> DataFrame:
    """Find each customer's top ``k`` neighbors, scored by exact Jaccard index of subcategories.

    Customers are sorted by MinHash signature, which tends to make similar customers adjacent,
    and each is compared with ``k`` customers on either side in each of the ``orderings``.
    Unlike hash bucketing, the cost per customer is constant even if a third of them are similar.
    Each of the ``refinements`` then adds two-hop neighbors as candidates.
    """
    subcategories = rank_rows(
        product_master.select("lvl4_id").dropna().distinct(), "lvl4_id"
    )
    num_words = subcategories.size // 64 + 1
    purchases = attach_required_attribute(
        member_lines.filter(is_purchase()), product_master, "lvl4_id"
    )
    bitsets = materialized(
        _encode_bitsets(lookup(purchases, subcategories.rows, "lvl4_id"), num_words)
    )

    ordered = rank_rows(
        _add_minhash_signatures(bitsets, orderings), "ordering", "signature", "own.id"
    ).rows
    top_neighbors = _get_top_neighbors(
        _compute_similarities(_pair_adjacent_customers(ordered, k), num_words), k
    )
    for _ in range(refinements):
        neighbors = materialized(top_neighbors).drop("neighbor_rank")
        top_neighbors = _get_top_neighbors(
            neighbors.unionByName(
                _compute_similarities(_get_two_hop_pairs(neighbors, bitsets), num_words)
            ),
            k,
        )
    return top_neighbors


def _pair_adjacent_customers(ordered: DataFrame, k: int) -> DataFrame:
    """Pair each customer with the next ``k`` in order. Blocks overlap to keep boundary pairs."""
    position = col("position")
    primary_block = floor(position / _BLOCK_ROWS)
    blocks = sequence(floor((position - k) / _BLOCK_ROWS), primary_block)
    block_window = Window.partitionBy("ordering", "block").orderBy(position)
    next_customers = array(*(lead("own", n + 1).over(block_window) for n in range(k)))
    return (
        ordered.withColumn("block", explode(blocks))
        .withColumn("following", next_customers)
        .filter(col("block") == primary_block)
        .select("own", explode("following").alias("other"))
    )


def _get_two_hop_pairs(neighbors: DataFrame, bitsets: DataFrame) -> DataFrame:
    """Pair each customer with their neighbors' neighbors, and their neighbors with each other."""
    out_edges = neighbors.select(CUSTOMER, "neighbor_id").toDF("via", "other_id")
    edges = symmetrize_pairs(out_edges.toDF(CUSTOMER, "via"), CUSTOMER, "via")
    pair_cols = least(CUSTOMER, "other_id").alias("id"), greatest(
        CUSTOMER, "other_id"
    ).alias("peer")
    pairs = (
        lookup(edges, out_edges, "via", "inner")
        .select(*pair_cols)
        .filter("id != peer")
        .distinct()
    )
    packed = bitsets.select("id", struct("id", "size", "bits").alias("own"))
    return lookup(lookup(pairs, packed, "id"), packed.toDF("peer", "other"), "peer")


def _compute_similarities(pairs: DataFrame, num_words: int) -> DataFrame:
    intersection = expr(
        " + ".join(
            f"bit_count(own.bits[{n}] & other.bits[{n}])" for n in range(num_words)
        )
    )
    scored = pairs.select(
        col("own.id").alias(CUSTOMER),
        col("other.id").alias("neighbor_id"),
        (intersection / (col("own.size") + col("other.size") - intersection)).alias(
            "similarity"
        ),
    )
    return symmetrize_pairs(
        scored.filter(col("similarity") > 0), CUSTOMER, "neighbor_id"
    )


def _get_top_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    """Return each customer's top ``k`` neighbors. Dense ranking counts duplicate pairs once."""
    rank_window = Window.partitionBy(CUSTOMER).orderBy(
        desc("similarity"), "neighbor_id"
    )
    rank = dense_rank().over(rank_window).alias("neighbor_rank")
    ranked = pairs.select(CUSTOMER, "neighbor_id", rank, "similarity")
    return ranked.filter(col("neighbor_rank") <= k).distinct()


def _encode_bitsets(purchases: DataFrame, num_words: int) -> DataFrame:
    """Encode each customer's subcategories as a bitset of 64-bit words, indexed by position."""

    def build_word(index: int) -> Column:
        return expr(
            f"bit_or(if(position div 64 = {index}, 1L << int(position % 64), 0))"
        )

    bits = [build_word(index) for index in range(num_words)]
    return (
        purchases.groupBy(col(CUSTOMER).alias("id"))
        .agg(array(*bits).alias("bits"), sum(map(bit_count, bits)).alias("size"))
        .filter(col("size") >= MIN_SUBCATEGORIES)
    )


def _add_minhash_signatures(bitsets: DataFrame, orderings: int) -> DataFrame:
    """Return one ``signature`` per customer and ordering: the smallest subcategory hashes."""
    set_bits_sql = "filter(sequence(0, 64 * size(bits) - 1), n -> getbit(bits[int(n / 64)], n % 64) = 1)"
    hashes = transform("held", lambda position: F.hash(position, "ordering"))
    return (
        bitsets.select(
            struct("id", "size", "bits").alias("own"), expr(set_bits_sql).alias("held")
        )
        .withColumn("ordering", explode(sequence(lit(1), lit(orderings))))
        .withColumn("signature", F.slice(sort_array(hashes), 1, _SIGNATURE_LENGTH))
        .drop("held")
    )
