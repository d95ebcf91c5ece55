"""Test the segment, lookalike, recommendation and category models against brute-force baselines."""

from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from tests.support.feeds import (
    days_ago,
    frame,
    make_line,
    make_member_lines_df,
    make_product,
)
from tests.support.results import run_dependent_sql, collect_by_key, rows, values
from tillhouse.functions.keys import CUSTOMER
from tillhouse.models.categories import propose_categories
from tillhouse.models.lookalikes import lookalikes
from tillhouse.models.recommendations import recommend_articles
from tillhouse.models.segments import cluster_customers_by_spend
from tillhouse.plans import models

pytestmark = pytest.mark.usefixtures("spark")


def make_products_df(count):
    items = [make_product(n, f"a{n:02}", (f"S{n}", "C", f"D{n}")) for n in range(count)]
    return frame("product_master", items)


def best_kmeans_cost(points, num_runs=10):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = rng.choice(points, 8, replace=False)
        for _ in range(60):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points).groupby(sq_distances.argmin(axis=1)).mean().values
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_segment_cost_is_close_to_best_of_ten_kmeans_runs(spark, data_root):
    data_dir = data_root / "sf0.01"
    query = """SELECT customer_card_id, lvl2_id, sum(selling_retail_amt)::DOUBLE AS amount
              FROM member_purchases WHERE lvl2_id IS NOT NULL GROUP BY ALL"""
    amounts = run_dependent_sql(data_dir, "member_purchases", query)
    spend = amounts.pivot(index=CUSTOMER, columns="lvl2_id").fillna(0)
    result_pdf = (
        models.customer_segments(spark, data_dir)
        .toPandas()
        .set_index(CUSTOMER)
        .sort_index()
    )
    assert result_pdf.spend_amt.astype(float).to_dict() == pytest.approx(
        spend.sum(axis=1).to_dict()
    )

    profiles = spend.div(spend.sum(axis=1), axis=0)
    centroids = profiles.groupby(result_pdf.segment).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == list(range(8))
    assigned_distances = distances[range(len(result_pdf)), result_pdf.segment]
    assert result_pdf.distance.values == pytest.approx(assigned_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.95
    assert (result_pdf.distance**2).sum() <= 1.1 * best_kmeans_cost(profiles.values)


@pytest.mark.parametrize("distinct", [0, 3, 8, 9])
def test_duplicate_profiles_do_not_cause_empty_segments(distinct):
    items = [0] * 200 * bool(distinct) + list(range(distinct))
    lines_df = make_member_lines_df(
        [make_line(card=str(number), item=item) for number, item in enumerate(items)]
    )
    segments = values(
        cluster_customers_by_spend(lines_df, make_products_df(9)), "segment"
    )
    assert len(segments) == len(items)
    assert set(segments) == set(range(min(distinct, 8)))


def test_lookalikes_approximate_exact_jaccard_top_five(spark, data_root):
    data_dir = data_root / "sf0.1"
    query = "SELECT DISTINCT customer_card_id, lvl4_id FROM member_purchases"
    pairs = run_dependent_sql(data_dir, "member_purchases", query)
    incidence = pairs.dropna().value_counts().unstack(fill_value=0)
    incidence = incidence[incidence.sum(axis=1) >= 5].astype(float)
    intersections = incidence.values @ incidence.values.T
    set_sizes = incidence.values.sum(axis=1)
    jaccard = intersections / (set_sizes[:, None] + set_sizes - intersections)
    np.fill_diagonal(jaccard, 0)

    result_pdf = models.lookalike_customers(spark, data_dir).toPandas()
    customer_idx, neighbor_idx = (
        incidence.index.get_indexer(result_pdf[column])
        for column in (CUSTOMER, "neighbor_id")
    )
    assert result_pdf.similarity.values == pytest.approx(
        jaccard[customer_idx, neighbor_idx]
    )
    assert not result_pdf.duplicated([CUSTOMER, "neighbor_id"]).any()
    sorted_pdf = result_pdf.sort_values(
        ["similarity", "neighbor_id"], ascending=[False, True]
    )
    assert (
        sorted_pdf.groupby(CUSTOMER).cumcount() + 1 == sorted_pdf.neighbor_rank
    ).all()
    assert result_pdf.neighbor_rank.max() == 5
    assert result_pdf.similarity.sum() >= 0.9 * np.sort(jaccard, axis=1)[:, -5:].sum()


def test_identical_customers_get_neighbors_and_disjoint_customers_get_none():
    items_by_card = {f"twin{number}": range(5) for number in range(60)}
    items_by_card |= {"stranger": range(60, 70), "narrow": range(4)}
    lines_df = make_member_lines_df(
        [
            make_line(card=name, item=item)
            for name in items_by_card
            for item in items_by_card[name]
        ]
    )
    result_df = (
        lookalikes(lines_df, make_products_df(70)).groupBy(CUSTOMER).sum("similarity")
    )
    assert dict(rows(result_df)) == {
        name: 5 for name in items_by_card if name.startswith("twin")
    }


def test_neighbors_are_compared_across_block_boundaries(monkeypatch):
    lines_df = make_member_lines_df(
        [make_line(card=f"twin{n}", item=item) for n in range(9) for item in range(5)]
    )

    def collect_lookalikes():
        return rows(
            lookalikes(lines_df, make_products_df(5), orderings=1, refinements=0)
        )

    single_block_rows = collect_lookalikes()
    monkeypatch.setattr("tillhouse.models.lookalikes._BLOCK_ROWS", 2)
    assert collect_lookalikes() == single_block_rows


def test_recommendations_are_personalized_and_reach_popularity_baseline_hit_rate(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    query = """
        SELECT customer_card_id, item_no, bool_or(calendar_dt <= '2021-05-06') AS owned,
               bool_or(calendar_dt > '2021-05-06') AS later,
               coalesce(item_no IN (SELECT item_no FROM excluded_articles
                                    WHERE lower(region_desc) = 'atlantic'), false) AS banned
        FROM member_purchases WHERE item_no IS NOT NULL GROUP BY customer_card_id, item_no"""
    purchases = run_dependent_sql(data_dir, "member_purchases", query)
    buyer_counts = (
        purchases[purchases.owned & ~purchases.banned].item_no.value_counts().to_dict()
    )
    popular_articles = sorted(
        buyer_counts, key=lambda article: (-buyer_counts[article], article)
    )
    past_purchases = (
        purchases[purchases.owned].groupby(CUSTOMER).item_no.agg(set).to_dict()
    )
    holdout_pairs = set(
        purchases[purchases.later].set_index([CUSTOMER, "item_no"]).index
    )
    baseline = {
        (customer, article)
        for customer, purchased in past_purchases.items()
        for article in [
            candidate for candidate in popular_articles if candidate not in purchased
        ][:10]
    }

    result_pdf = models.article_recommendations(spark, data_dir).toPandas()
    hits = result_pdf.set_index([CUSTOMER, "item_no"]).hit.to_dict()
    assert len(hits) == len(result_pdf)
    assert sorted(result_pdf[CUSTOMER]) == sorted(customer for customer, _ in baseline)
    assert all(
        article in buyer_counts and article not in past_purchases[customer]
        for customer, article in hits
    )
    assert all(hit == (pair in holdout_pairs) for pair, hit in hits.items())
    assert sum(hits.values()) >= len(baseline & holdout_pairs)
    assert len(hits.keys() - baseline) >= len(hits) / 4


def test_customer_who_bought_most_articles_is_recommended_only_the_remainder():
    lines = [make_line(day=days_ago(9), card="house", item=item) for item in range(30)]
    lines += [make_line(day=days_ago(9), item=item) for item in (30, 31)]
    lines += [make_line(card="house", item=30), make_line(card="newcomer", item=32)]
    exclusions = [
        {"item_no": name, "region_desc": "ATLANTIC"} for name in ("a31", None)
    ]
    article_dfs = make_products_df(33), frame("excluded_articles", exclusions)
    assert rows(
        recommend_articles(
            make_member_lines_df(lines), *article_dfs, "atlantic", days_ago(9)
        )
    ) == [
        *(("ann", n + 1, f"a{n:02}", False) for n in range(10)),
        ("house", 1, "a30", True),
    ]


def test_category_model_meets_holdout_accuracy_threshold(spark, data_root):
    result_pdf = models.missing_category_model(spark, data_root / "sf0.1").toPandas()
    held_out_pdf = result_pdf[result_pdf.item_role == "held_out"]
    assert result_pdf.item_sk.is_unique
    assert result_pdf.predicted_lvl3_id.notna().all()
    assert (held_out_pdf.predicted_lvl3_id == held_out_pdf.lvl3_id).mean() >= 0.6


def test_categories_are_predicted_from_training_tokens_anywhere_in_description():
    held_out_article = next(
        name for name in "abcdefgh" if sha256(name.encode()).hexdigest() < "4"
    )

    def make_item(item_sk, category, description, article=None, **overrides):
        return make_product(
            item_sk, article, ("S", category, "D"), item_desc=description, **overrides
        )

    training_items = [
        make_item(1, "fruit", "Pomme rouge"),
        make_item(2, "drink", "Thé vert"),
        make_item(3, "fruit", None),
    ]
    items_to_predict = [
        make_item(4, "secret", "  THÉ   noir", held_out_article),
        make_item(5, None, None, long_desc="blah " * 5000 + "thé"),
        make_item(6, None, "noir"),
    ]
    result_df = propose_categories(
        frame("product_master", training_items + items_to_predict * 2)
    )
    assert collect_by_key(result_df, "item_sk", "item_role", "predicted_lvl3_id") == {
        4: ("held_out", "drink"),
        5: ("missing", "drink"),
        6: ("missing", "fruit"),
    }
    untrained_df = propose_categories(frame("product_master", items_to_predict))
    assert values(untrained_df, "predicted_lvl3_id") == [None] * 3
