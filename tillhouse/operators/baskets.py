"""Market basket analysis: co-occurring article pairs and frequent category itemsets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
)

from tillhouse.functions.keys import RECEIPT
from tillhouse.functions.measures import is_purchase, coalesce_zero, safe_divide
from tillhouse.operators.joins import (
    symmetrize_pairs,
    lookup,
    repartition_by_size,
    union_by_name,
)
from tillhouse.operators.products import attach_required_attribute
from tillhouse.operators.ranking import top_n_per_group, rank_rows
from tillhouse.sources.scratch import materialized

# Number of article ID pairs that use about as much memory as one typical row.
_PAIRS_PER_ROW = 4


def find_halo_pairs(
    lines: DataFrame,
    product_master: DataFrame,
    min_baskets: int = 5,
    partners: int = 10,
    chunk_size: int = 100,
) -> DataFrame:
    """Return each article's top co-purchased partners, ranked by lift.

    Counts are exact, yet very large baskets, such as placeholder receipt numbers, stay cheap.
    Infrequent articles are dropped first, and the rest get integer IDs. A pair needs
    ``min_baskets`` baskets, so it must also occur outside either article's ``min_baskets - 1``
    largest. Each article is therefore pruned from those baskets if they have over ``chunk_size``
    articles, and they are checked only for candidate pairs found elsewhere. The remainder of a
    large basket is split into chunks, and chunk pairs are counted in separate tasks.

    To avoid skew, IDs increase with frequency and each pair is keyed by its rarer article, so no
    single task receives all the partners of a top seller.
    """
    line_count = lines.count()
    purchases = attach_required_attribute(
        lines.filter(is_purchase()), product_master, "item_no"
    )
    partitioned = repartition_by_size(
        purchases.select(RECEIPT, "item_no"), RECEIPT, "item_no", size=line_count
    )
    basket_items = materialized(partitioned.distinct())
    total_baskets = basket_items.agg(count_distinct(RECEIPT)).scalar()
    frequent_items = materialized(
        basket_items.groupBy("item_no")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    ranked = rank_rows(frequent_items, "baskets", "item_no").rows
    articles = materialized(
        ranked.select("item_no", "baskets", col("position").alias("article"))
    )
    encoded_items = lookup(basket_items, articles, "item_no", "inner").select(
        RECEIPT, "article"
    )
    large_baskets = materialized(
        encoded_items.groupBy(RECEIPT).count().filter(col("count") > chunk_size)
    )
    large_basket_items = materialized(
        lookup(encoded_items, large_baskets, RECEIPT, "inner")
    )
    pruned_items = top_n_per_group(
        large_basket_items, "article", [desc("count"), RECEIPT], min_baskets - 1, "n"
    )
    remaining_items = lookup(encoded_items, large_baskets, RECEIPT, "anti").unionByName(
        large_basket_items.join(pruned_items, [RECEIPT, "article"], "anti"),
        allowMissingColumns=True,
    )
    chunks = materialized(
        remaining_items.withColumn(
            "chunks", coalesce(ceil(col("count") / chunk_size), lit(1))
        )
        .withColumn("chunk", pmod(F.hash("article"), "chunks"))
        .transform(repartition_by_size, RECEIPT, "chunk", size=line_count)
        .groupBy(RECEIPT, "chunks", "chunk")
        .agg(sort_array(collect_set("article")).alias("articles"))
    )
    pairs = _add_pruned_basket_counts(
        _count_cooccurrences(chunks), pruned_items, large_basket_items, min_baskets
    )
    partner_articles = articles.toDF("partner_item_no", "partner_baskets", "partner")
    enriched_pairs = (
        symmetrize_pairs(pairs, "article", "partner")
        .transform(lookup, articles, "article", "inner")
        .transform(lookup, partner_articles, "partner", "inner")
    )
    # With 25 decimal places, distinct ratios stay distinct for up to 10**12 baskets.
    exact_lift = expr(
        "CAST(pair_baskets AS decimal(13)) / CAST(partner_baskets AS decimal(24))"
    )
    sort_order = [exact_lift.desc(), desc("pair_baskets"), "partner_item_no"]
    confidence = safe_divide("pair_baskets", "baskets")
    return top_n_per_group(
        enriched_pairs, "item_no", sort_order, partners, "partner_rank"
    ).select(
        "item_no",
        "partner_rank",
        "partner_item_no",
        "pair_baskets",
        confidence.alias("confidence"),
        (confidence * safe_divide(total_baskets, "partner_baskets")).alias("lift"),
    )


def find_frequent_category_sets(
    lines: DataFrame, product_master: DataFrame, one_in: int = 200
) -> DataFrame:
    """Find all category itemsets, of any size, with a support of at least ``1 / one_in``.

    Identical baskets are collapsed into one weighted row. Itemsets then grow by one category per
    pass, and each basket extends only its frequent itemsets, using only frequent categories. Each
    pass is materialized. Only counts are shuffled, whereas FP-growth would send all baskets of a
    popular category to one task.
    """
    baskets = materialized(
        attach_required_attribute(
            lines.filter(is_purchase()), product_master, "lvl3_id"
        )
        .groupBy(RECEIPT)
        .agg(sort_array(collect_set("lvl3_id")).alias("rest"))
        .groupBy("rest")
        .agg(count("*").alias("copies"))
    )
    total_baskets = baskets.agg(coalesce_zero(F.sum("copies"))).first()[0]

    # An itemset can only be extended by a later category that is also frequent with its prefix.
    last_sibling = F.max("category").over(Window.partitionBy("stem_id"))
    levels: list[DataFrame] = []
    frontier = baskets.withColumn("set_id", lit(-1).cast("long"))
    while not levels or not levels[-1].filter("may_grow").isEmpty():
        candidates = _generate_candidate_itemsets(frontier)
        frequent_itemsets = (
            candidates.groupBy("stem_id", "category")
            .agg(F.sum("copies").alias("baskets"))
            .filter(col("baskets") * one_in >= total_baskets)
            .withColumn("support", safe_divide("baskets", lit(total_baskets)))
            .withColumn("may_grow", col("category") < last_sibling)
        )
        levels.append(materialized(_add_itemset_details(frequent_itemsets, levels)))
        if len(levels) == 1:
            singletons = levels[0].agg(collect_list("category")).scalar()
            candidates = _generate_candidate_itemsets(
                frontier.withColumn("rest", array_intersect("rest", singletons))
            )
        set_ids = levels[-1].filter("may_grow").select("stem_id", "category", "set_id")
        suffix = F.slice("rest", col("place") + 2, size("rest")).alias("rest")
        extended = lookup(candidates, set_ids, ["stem_id", "category"], "inner")
        frontier = materialized(
            extended.select("set_id", "copies", suffix).filter("size(rest) > 0")
        )
    return union_by_name(levels).select(
        array_join("members", ",").alias("categories"),
        size("members").alias("set_size"),
        "baskets",
        "support",
        safe_divide("support", "chance").alias("lift"),
    )


def _add_pruned_basket_counts(
    pair_counts: DataFrame,
    pruned_items: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Add co-occurrences from pruned baskets and keep the pairs that reach ``min_baskets``."""
    pruned_baskets = pruned_items.groupBy("article").agg(
        collect_list(RECEIPT).alias("mine")
    )
    # An article with no pruned baskets is in no large basket, so a null union is correct.
    baskets_to_check = array_union("mine", "theirs").alias("to_check")
    candidates = materialized(
        lookup(
            lookup(pair_counts, pruned_baskets, "article"),
            pruned_baskets.toDF("partner", "theirs"),
            "partner",
        )
        .select("article", "partner", "together", baskets_to_check)
        .filter(col("together") + coalesce_zero(array_size("to_check")) >= min_baskets)
    )
    large_basket_partners = large_basket_items.withColumnRenamed("article", "partner")
    pruned_matches = (
        candidates.select("article", "partner", explode("to_check").alias(RECEIPT))
        .transform(lookup, large_basket_items, [RECEIPT, "article"], "semi")
        .transform(lookup, large_basket_partners, [RECEIPT, "partner"], "semi")
        .withColumn("together", lit(1))
    )
    return (
        repartition_by_size(
            union_by_name([candidates, pruned_matches]),
            "article",
            "partner",
            size=candidates.count(),
        )
        .groupBy("article", "partner")
        .agg(F.sum("together").alias("pair_baskets"))
        .filter(col("pair_baskets") >= min_baskets)
    )


def _count_cooccurrences(chunks: DataFrame) -> DataFrame:
    """Count the baskets containing each unordered pair, scaling partitions to the pair count."""
    chunk_length = size("articles").cast("long")
    estimated_pairs = (
        chunks.agg(
            coalesce_zero(F.sum(chunk_length * (chunk_length * col("chunks") - 1)))
        ).first()[0]
        // 2
    )
    estimated_rows = estimated_pairs // _PAIRS_PER_ROW
    later_articles = F.slice("articles", col("place") + 2, size("articles"))
    within_chunk = (
        repartition_by_size(chunks, RECEIPT, "chunk", size=estimated_rows)
        .select("articles", posexplode("articles").alias("place", "article"))
        .select("article", later_articles.alias("others"))
    )
    cross_chunk_partners = F.filter(
        get("sides", 1 - col("side")), lambda partner: partner > col("article")
    )
    chunk = col("chunk")
    other_chunk = col("other_chunk")
    cross_chunk = (
        chunks.filter(col("chunks") > 1)
        .withColumn("other_chunk", explode(sequence(lit(0), col("chunks") - 1)))
        .filter(chunk != other_chunk)
        .withColumns(
            {"low": least(chunk, other_chunk), "high": greatest(chunk, other_chunk)}
        )
        .transform(repartition_by_size, RECEIPT, "low", "high", size=estimated_rows)
        .groupBy(RECEIPT, "low", "high")
        .agg(collect_list("articles").alias("sides"))
        .select("sides", posexplode("sides").alias("side", "articles"))
        .withColumn("article", explode("articles"))
        .select("article", cross_chunk_partners.alias("others"))
    )
    return (
        repartition_by_size(
            within_chunk.unionByName(cross_chunk).filter(size("others") > 0),
            "article",
            size=estimated_rows,
        )
        .select("article", explode("others").alias("partner"))
        .groupBy("article", "partner")
        .agg(count("*").alias("together"))
    )


def _generate_candidate_itemsets(frontier: DataFrame) -> DataFrame:
    """Pair each basket's itemsets, as prefixes, with every category that can extend them."""
    prefixes = frontier.withColumnRenamed("set_id", "stem_id")
    return prefixes.select("*", posexplode("rest").alias("place", "category"))


def _add_itemset_details(
    itemsets: DataFrame, previous_levels: list[DataFrame]
) -> DataFrame:
    """Add each itemset's ID, ``members`` and expected support under independence (``chance``)."""
    members = array("category")
    expected_support = col("support")
    enriched = itemsets
    if previous_levels:
        prefixes = previous_levels[-1].select(
            col("set_id").alias("stem_id"), "members", "chance"
        )
        singletons = previous_levels[0].select(
            "category", col("support").alias("own_support")
        )
        enriched = itemsets.join(prefixes, "stem_id").join(singletons, "category")
        members = concat("members", members)
        expected_support = col("chance") * col("own_support")
    return enriched.select(
        *itemsets.columns,
        members.alias("members"),
        expected_support.alias("chance"),
        monotonically_increasing_id().alias("set_id"),
    )
