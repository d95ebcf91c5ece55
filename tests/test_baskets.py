from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations
from math import prod
from random import Random

import pytest

from tests.support.feeds import frame, make_line, make_product
from tests.support.results import collect_by_key, rows
from tillhouse.operators.baskets import find_frequent_category_sets, find_halo_pairs

pytestmark = pytest.mark.usefixtures("spark")


def make_basket_tables(baskets):
    """Build line and product DataFrames, including duplicates, returns and unknown items.

    Each name is used as both an article and a category.
    """
    item_ids = {
        name: item_id for item_id, name in enumerate(sorted(set().union(*baskets)))
    }
    lines = [
        make_line(receipt, item=item_ids[name])
        for receipt, names in enumerate(baskets)
        for name in names
    ]
    lines += [
        *lines[::7],
        make_line(0, item=404),
        make_line(-1, item=404),
        make_line(-2, item=0, amount=-1),
    ]
    products = [
        make_product(item_id, name, ("S", name, "D"))
        for name, item_id in item_ids.items()
    ]
    return frame("txn_lines", lines), frame("product_master", products + products[:3])


@pytest.mark.parametrize("chunk_size", [500, 8])
def test_halo_pairs_match_brute_force_counts(chunk_size):
    rng = Random(1)
    articles = [f"a{number:02}" for number in range(40)]
    sizes = [40, 39, 35, 30, 30, 25, 20, *(rng.randint(1, 6) for _ in range(150))]
    baskets = [rng.sample(articles, size) for size in sizes]
    article_counts = Counter(article for basket in baskets for article in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for article in articles:
        ranked_pairs = sorted(
            (
                -Fraction(
                    count * len(baskets),
                    article_counts[article] * article_counts[consequent],
                ),
                -count,
                consequent,
            )
            for (antecedent, consequent), count in pair_counts.items()
            if antecedent == article and count >= 5
        )
        expected += [
            pytest.approx(
                (
                    article,
                    rank,
                    consequent,
                    -count,
                    -count / article_counts[article],
                    float(-lift),
                )
            )
            for rank, (lift, count, consequent) in enumerate(ranked_pairs[:10], 1)
        ]
    assert (
        rows(find_halo_pairs(*make_basket_tables(baskets), chunk_size=chunk_size))
        == expected
    )


def test_full_catalogue_basket_is_counted_without_enumerating_pairs(spark):
    # Enumerating every pair in this basket would produce five billion rows.
    products_df = spark.range(100_000).selectExpr(
        "id AS item_sk", "string(id) AS item_no"
    )
    large_basket_df = products_df.selectExpr(
        "0L AS transaction_rk", "item_sk", "1 AS selling_retail_amt"
    )
    small_baskets_df = spark.range(2, 10).selectExpr("id div 2", "id % 2", "1")
    assert rows(
        find_halo_pairs(large_basket_df.union(small_baskets_df), products_df)
    ) == [
        ("0", 1, "1", 5, 1.0, 1.0),
        ("1", 1, "0", 5, 1.0, 1.0),
    ]


def test_halo_pairs_scale_to_many_large_baskets_of_low_support_articles(spark):
    products_df = spark.range(200_000).selectExpr(
        "id AS item_sk", "string(id) AS item_no"
    )
    duplicated_items_df = products_df.selectExpr(
        "item_sk", "explode(array(0, 10)) AS shift"
    )
    large_baskets_df = duplicated_items_df.selectExpr(
        "-(item_sk div 20000 + shift) AS transaction_rk", "item_sk"
    )
    single_item_baskets_df = products_df.selectExpr("item_sk + 100", "item_sk")
    lines_df = large_baskets_df.union(single_item_baskets_df).union(
        spark.range(2, 10).selectExpr("id div 2", "id % 2")
    )
    result_df = find_halo_pairs(
        lines_df.selectExpr("*", "1 AS selling_retail_amt"), products_df, min_baskets=3
    )
    assert rows(result_df, "item_no", "pair_baskets") == [("0", 6), ("1", 6)]


def test_frequent_sets_match_brute_force_counts():
    rng = Random(2)
    baskets = [sorted(rng.sample("abcdefghi", rng.randint(1, 4))) for _ in range(76)]
    baskets += [list("abcde")] * 4
    itemset_counts = Counter(
        s for basket in baskets for n in range(1, 6) for s in combinations(basket, n)
    )
    expected = {
        ",".join(itemset): (
            count,
            pytest.approx(
                count / 80 / prod(itemset_counts[(name,)] / 80 for name in itemset)
            ),
        )
        for itemset, count in itemset_counts.items()
        if count >= 4
    }
    result_df = find_frequent_category_sets(*make_basket_tables(baskets), one_in=20)
    assert "a,b,c,d,e" in expected
    assert collect_by_key(result_df, "categories", "baskets", "lift") == expected


@pytest.mark.parametrize("mine", [find_halo_pairs, find_frequent_category_sets])
def test_returns_no_rows_without_baskets(mine):
    assert rows(mine(*make_basket_tables([]))) == []
