"""Sketch estimates stay within their error bounds of the exact results."""

import pytest

from tests.support.feeds import frame, make_line
from tests.support.results import run_dependent_sql, rows, run_sql
from tillhouse.operators.sketches import (
    PERCENTILES,
    estimate_basket_quantiles,
    find_heavy_hitters,
)
from tillhouse.plans.audits import approx_heavy_keys
from tillhouse.plans.customers import approx_active_customers
from tillhouse.plans.trading import approx_basket_quantiles

pytestmark = pytest.mark.usefixtures("spark")


def test_active_customer_estimates_are_within_five_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    query = """
        SELECT snapshot_dt, lvl2_id, count(DISTINCT customer_card_id) FROM snapshots
        JOIN member_purchases ON calendar_dt > snapshot_dt - 84 AND calendar_dt <= snapshot_dt
        WHERE lvl2_id IS NOT NULL GROUP BY ALL"""
    counts = run_dependent_sql(data_dir, "snapshots, member_purchases", query)
    exact = {(day, department): n for day, department, n in counts.values}
    estimates = {
        (day, department): n
        for day, department, n in rows(approx_active_customers(spark, data_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_basket_percentile_rank_error_is_within_half_a_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    query = """
        SELECT date_trunc('month', min(calendar_dt))::DATE AS basket_month,
               count(*) FILTER (customer_sk NOT IN (1, -1)) = 0 AS anonymous,
               (100 * coalesce(sum(selling_retail_amt), 0))::BIGINT AS cents
        FROM txn_lines GROUP BY transaction_rk"""
    groups = (
        run_sql(data_dir, query)
        .to_pandas()
        .groupby(["basket_month", "anonymous"])
        .cents
    )
    estimates = rows(approx_basket_quantiles(spark, data_dir))
    assert len(estimates) == len(PERCENTILES) * len(groups.size())
    for month, anonymous, percentile, basket_count, amount in estimates:
        cents = groups.get_group((month, anonymous))
        estimate = int(100 * amount)
        assert basket_count == len(cents)
        assert (cents == estimate).any()
        assert (cents < estimate).mean() <= percentile / 100 + 0.005
        assert (cents <= estimate).mean() >= percentile / 100 - 0.005


def test_any_identified_line_identifies_basket_and_undated_baskets_are_excluded():
    lines = [make_line(1, customer_sk=1), make_line(1, None, amount=None)]
    lines += [make_line(2, None), make_line(3, customer_sk=None, amount=-2)]
    medians = estimate_basket_quantiles(frame("txn_lines", lines), [50])
    assert rows(medians, "anonymous", "baskets", "basket_amt") == [
        (False, 1, 1),
        (True, 1, -2),
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 1000 < 300 THEN NULL WHEN id % 1000 < 305 THEN ''
                  WHEN id % 1000 < 330 THEN 'hot' WHEN id % 1000 < 333 THEN 'warm'
                  ELSE string(id) END"""
    df = spark.range(0, 500_000, numPartitions=7).selectExpr(f"{key_expr} AS key", "id")
    assert rows(find_heavy_hitters(df, ["key", "id"])) == [
        ("key", "", pytest.approx(2_500, abs=500), 500_000),
        ("key", "hot", pytest.approx(12_500, abs=500), 500_000),
    ]


def test_heavy_keys_handles_single_row_and_empty_feeds(spark, inputs):
    assert rows(
        approx_heavy_keys(
            spark, inputs(txn_lines=[make_line(card=None, customer_sk=-1)])
        )
    ) == [
        ("customer_sk", "-1", 1, 1),
        ("item_sk", "1", 1, 1),
    ]
    assert rows(approx_heavy_keys(spark, inputs(txn_lines=[]))) == []
