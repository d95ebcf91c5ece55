from random import Random

import pytest
from pyspark.sql.functions import col, desc

from tests.support.results import collect_by_key, rows
from tillhouse.operators.joins import with_linked_value
from tillhouse.operators.ranking import rank_rows, with_quantile_bands
from tillhouse.sources.literals import create_literal_df

# Skewed data: a third of the rows share one value.
SCORES = dict(enumerate(Random(4).sample([50] * 333 + list(range(667)), 1000)))


@pytest.fixture
def scores(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return create_literal_df(spark, SCORES.items(), "id int, score int")


def test_ranking_is_global_across_range_partitions_and_splits_skewed_values(scores):
    ranking = rank_rows(scores, desc("score"), "id")
    sorted_ids = sorted(SCORES, key=lambda key: (-SCORES[key], key))
    assert ranking.size == 1000
    assert rows(ranking.rows, "position", "id") == list(enumerate(sorted_ids))
    assert len(ranking.rows.inputFiles()) == 8


@pytest.mark.parametrize("size", [0, 1, 3, 1000])
def test_quantile_bands_use_count_of_strictly_lower_rows(scores, size):
    score_subset = {key: SCORES[key] for key in range(size)}
    measures = {"up": col("score"), "down": -col("score")}
    banded_df = with_quantile_bands(scores.filter(col("id") < size), "id", measures, 5)

    def compute_band(score, sign):
        return (
            1
            + 5
            * sum(sign * other < sign * score for other in score_subset.values())
            // size
        )

    expected = {
        key: (compute_band(score, 1), compute_band(score, -1))
        for key, score in score_subset.items()
    }
    assert collect_by_key(banded_df, "id", *measures) == expected


def test_linked_value_is_looked_up_within_same_group_only(spark):
    weekly_sales = [("a", 1, None, 10), ("a", 2, 1, 20), ("a", 4, 3, 40)]
    weekly_sales += [(None, 1, None, 7), (None, 2, 1, 8), ("b", 2, 1, 9)]
    sales_df = create_literal_df(
        spark, weekly_sales, "shop string, week int, before int, sales int"
    )
    linked_df = with_linked_value(
        sales_df, ["shop"], "week", "before", "sales", "sales_before"
    )
    expected = {10: None, 20: 10, 40: None, 7: None, 8: 7, 9: None}
    assert collect_by_key(linked_df, "sales", "sales_before") == expected
