"""Item category prediction from the words in item descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    mode,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from tillhouse.functions.keys import is_holdout
from tillhouse.functions.measures import total_count
from tillhouse.operators.joins import lookup
from tillhouse.operators.products import get_item_attributes
from tillhouse.sources.scratch import materialized


def propose_categories(product_master: DataFrame) -> DataFrame:
    """Predict categories for uncategorized items and for a 25% holdout of the articles.

    Each word of an item votes for the category it occurs in most often. The vote is weighted by
    that category's squared share of the items containing the word, so one discriminative word
    outweighs many common ones. Items with no votes fall back to the most frequent category.
    """
    role = (
        when(isnull("lvl3_id"), "missing")
        .when(is_holdout("item_no"), "held_out")
        .otherwise("training")
    )
    text = upper(concat_ws(" ", "item_desc", "long_desc"))
    words = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), lit(0)))
    items = materialized(
        get_item_attributes(
            product_master, "item_no", "lvl3_id", "item_desc", "long_desc"
        ).select("item_sk", role.alias("item_role"), "lvl3_id", words.alias("words"))
    )
    is_training = col("item_role") == "training"
    training_df = items.filter(is_training)
    scoring_df = items.filter(~is_training)

    scoring_words = scoring_df.select("item_sk", explode("words").alias("word"))
    top_categories = (
        lookup(scoring_words, materialized(_compute_word_votes(training_df)), "word")
        .groupBy("item_sk", "category")
        .agg(total_count("vote").alias("votes"))
        .groupBy("item_sk")
        .agg(_top_category_by("votes").alias("category"))
    )
    fallback_category = training_df.agg(mode("lvl3_id", deterministic=True)).scalar()
    predicted = coalesce("category", fallback_category).alias("predicted_lvl3_id")
    scored = scoring_df.join(top_categories, "item_sk", "left")
    return scored.select("item_sk", "item_role", "lvl3_id", predicted)


def _compute_word_votes(training_df: DataFrame) -> DataFrame:
    """Compute each word's vote in integer millionths, so that sums do not depend on row order."""
    # Smooth the denominator so that a word seen only once does not get full weight.
    share = F.max("items") / (F.sum("items") + 1)
    return (
        training_df.select(
            explode("words").alias("word"), col("lvl3_id").alias("category")
        )
        .groupBy("word", "category")
        .agg(count("*").alias("items"))
        .groupBy("word")
        .agg(
            _top_category_by("items").alias("category"),
            ceil(share**2 * 1e6).alias("vote"),
        )
    )


def _top_category_by(count_col: str) -> Column:
    return F.min(struct(-col(count_col), "category"))["category"]
