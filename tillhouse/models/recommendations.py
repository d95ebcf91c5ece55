"""Recommendations of articles that a customer is likely to try next.

An article's score is its number of buyers, boosted by the customer's affinity for its department.
For customers with little purchase history, the affinity is shrunk towards the population average.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tillhouse.functions.keys import CUSTOMER
from tillhouse.functions.measures import is_purchase, coalesce_zero, safe_divide
from tillhouse.operators.joins import lookup, repartition_by_size
from tillhouse.operators.products import (
    attach_required_attribute,
    drop_excluded_articles,
)
from tillhouse.operators.ranking import top_n_per_group, rank_rows
from tillhouse.sources.scratch import materialized

# Prior weight of the population's department mix, as an equivalent number of purchased articles.
_PRIOR_ARTICLES = 15
# Global candidate pool ("shelf"). Each article is in it, and in its department's pool if any.
_ALL_DEPARTMENTS = "all"
# Salt buckets for the candidate join, which is skewed because all customers hit the top positions.
_LANES = 8


def recommend_articles(
    member_lines: DataFrame,
    product_master: DataFrame,
    excluded_articles: DataFrame,
    region: str,
    cutoff: date,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` advertisable articles that each customer had not bought by the cutoff.

    ``hit`` indicates whether the customer bought the article later. Customers are not scored
    against the full catalog. Within a candidate pool, scores follow popularity, so the first ``k``
    articles, plus one for each already purchased from it, must contain the customer's top ``k``.
    """
    purchase_date = col("calendar_dt")
    purchases = attach_required_attribute(
        member_lines.filter(is_purchase()), product_master, "item_no"
    )
    flagged_purchases = materialized(
        purchases.select(CUSTOMER, "item_no", (purchase_date <= cutoff).alias("early"))
    )
    interactions = materialized(
        repartition_by_size(flagged_purchases, CUSTOMER, "item_no")
        .groupBy(CUSTOMER, "item_no")
        .agg(bool_or("early").alias("owned"), bool_or(~col("early")).alias("hit"))
    )
    past_purchases = _assign_candidate_pools(
        interactions.filter("owned"), product_master
    )
    popularity = past_purchases.groupBy("shelf", "item_no").agg(
        count("*").alias("buyers")
    )
    advertisable = drop_excluded_articles(popularity, excluded_articles, region)
    candidates = rank_rows(advertisable, "shelf", desc("buyers"), "item_no").rows

    ranges = materialized(_get_candidate_ranges(past_purchases, candidates, k))
    size = ranges.agg(coalesce_zero(F.sum(col("deepest") - col("start") + 1))).first()[
        0
    ]
    scored = (
        repartition_by_size(
            _expand_candidate_ranges(ranges, candidates, size),
            CUSTOMER,
            "item_no",
            size=size,
        )
        .groupBy(CUSTOMER, "item_no")
        .agg(F.max(col("leaning") * col("buyers")).alias("score"))
        .join(interactions, [CUSTOMER, "item_no"], "left")
        .fillna(False)
        .filter("NOT owned")
    )
    recommendations = top_n_per_group(
        scored, CUSTOMER, [desc("score"), "item_no"], k, "rec_rank"
    )
    return recommendations.select(CUSTOMER, "rec_rank", "item_no", "hit")


def _assign_candidate_pools(
    articles: DataFrame, product_master: DataFrame
) -> DataFrame:
    departments = product_master.groupBy("item_no").agg(
        F.min("lvl2_id").alias("department")
    )
    pools = array(lit(_ALL_DEPARTMENTS), concat(lit("department "), "department"))
    return (
        lookup(articles, departments, "item_no")
        .withColumn("shelf", explode(pools))
        .filter(isnotnull("shelf"))
    )


def _expand_candidate_ranges(
    ranges: DataFrame, candidates: DataFrame, size: int
) -> DataFrame:
    """Expand each customer's position ranges to one row per candidate, ``size`` rows in total."""
    salted_positions = (
        repartition_by_size(ranges, CUSTOMER, "start", size=size)
        .withColumn("lane", pmod(F.hash(CUSTOMER), _LANES))
        .withColumn("position", explode(sequence("start", "deepest")))
    )
    salted_candidates = candidates.withColumn(
        "lane", explode(sequence(lit(0), lit(_LANES - 1)))
    )
    join_keys = ["position", "lane"]
    return repartition_by_size(salted_positions, *join_keys, size=size).join(
        repartition_by_size(salted_candidates, *join_keys, size=size), join_keys
    )


def _get_candidate_ranges(
    past_purchases: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the affinity and the first and last position to score for each customer and pool."""
    is_global_pool = col("shelf") == _ALL_DEPARTMENTS
    total_buyers = candidates.filter(is_global_pool).agg(F.sum("buyers")).scalar()
    pool_stats = candidates.groupBy("shelf").agg(
        F.min("position").alias("start"),
        F.max("position").alias("end"),
        F.sum("buyers").alias("buyers"),
    )
    prior_count = _PRIOR_ARTICLES * safe_divide("buyers", total_buyers)
    affinity = when(is_global_pool, 1.0).otherwise(1 + col("tried") / prior_count)
    last_position = least("end", col("start") + col("tried") + k - 1)
    purchase_counts = past_purchases.groupBy(CUSTOMER, "shelf").agg(
        count("*").alias("tried")
    )
    return lookup(purchase_counts, pool_stats, "shelf", "inner").select(
        CUSTOMER, affinity.alias("leaning"), "start", last_position.alias("deepest")
    )
