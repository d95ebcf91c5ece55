"""Check the physical plan properties that the jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support.feeds import days_ago, frame, make_line, make_product
from tillhouse import Warehouse
from tillhouse.functions.keys import STORE
from tillhouse.operators import baskets
from tillhouse.operators.joins import lookup
from tillhouse.plans import customers, nightly
from tillhouse.plans.datasets import get_core_between
from tillhouse.session import apply_tuning_defaults
from tillhouse.sources.scratch import materialized


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})

    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def get_scanned_tables(plan):
    return re.findall(r"/(\w+)\.parquet\]", plan)


def test_core_job_scans_lines_once_with_date_predicate_pushdown(spark, inputs, plan_of):
    plan = plan_of(nightly.core_transactions(spark, inputs(), write=False))
    assert get_scanned_tables(plan).count("txn_lines") == 1
    assert "GreaterThanOrEqual(calendar_dt,2019-05-09)" in plan
    assert not re.search("long_desc|NestedLoop|Cartesian|SinglePartition|Python", plan)


def test_status_job_does_not_scan_products_or_costs(spark, inputs, plan_of):
    plan = plan_of(nightly.customer_status(spark, inputs(), write=False))
    assert sorted(get_scanned_tables(plan)) == [
        "card_map",
        "store_versions",
        "txn_lines",
    ]


def test_unbounded_tables_have_no_broadcast_hint(spark, inputs, plan_of, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(nightly.core_transactions(spark, inputs(), write=False))
    broadcast_keys = re.findall(r"BroadcastHashJoin \[(.*?)#\d+L?\]", plan)
    assert set(broadcast_keys) <= {"calendar_dt", "year_wk", "outlet_no", STORE}


def test_week_is_the_only_calendar_column_in_cost_join_shuffle(
    spark, inputs, plan_of, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    set_conf({"spark.sql.debug.maxToStringFields": "99"})
    plan = plan_of(nightly.core_transactions(spark, inputs(), write=False)).splitlines()
    depths = [len(node) - len(node.lstrip(" :+-")) for node in plan]
    join_start = next(
        i for i, node in enumerate(plan) if "SortMergeJoin [item_no" in node
    )
    join_end = next(
        i for i in range(join_start + 1, len(plan)) if depths[i] <= depths[join_start]
    )
    assert not re.search(
        "period|quarter|cal_year_no|year_wk_prev", "".join(plan[join_start:join_end])
    )
    assert "ad_calendar" not in get_scanned_tables("".join(plan))


def test_frequent_itemset_passes_do_not_recompute_earlier_passes(
    spark, plan_of, monkeypatch
):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(plan_of(df))
        return materialized(df)

    monkeypatch.setattr(baskets, "materialized", record_plan_and_materialize)
    products_df = frame(
        "product_master",
        [make_product(n, levels=("S", f"C{n}", "D")) for n in range(4)],
    )
    lines_df = frame("txn_lines", [make_line(item=n) for n in range(4)])
    assert baskets.find_frequent_category_sets(lines_df, products_df).count() == 15
    assert max(plan.count("Generate posexplode") for plan in plans) == 1


def test_core_table_read_prunes_date_partitions(spark, inputs, config, plan_of):
    data_dir = inputs(txn_lines=[make_line(), make_line(day=days_ago(500))])
    nightly.core_transactions(spark, data_dir, config)
    plan = plan_of(
        get_core_between(Warehouse(spark, data_dir, config), config.last_year)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*calendar_dt#\d+ >= 2020-07-31", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, inputs, plan_of):
    plan = plan_of(customers.customer_top_articles(spark, inputs()))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(
    spark, plan_of, set_conf, how
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    ids_df = spark.range(0, 90_000, numPartitions=8)
    facts_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load")
    lookup_df = ids_df.groupBy(F.abs("id").alias("key")).agg(F.max("id").alias("value"))
    totals_df = lookup(facts_df, lookup_df, "key", how).agg(
        count("value"), F.max("load")
    )
    assert totals_df.collect()[0][0] == 90_000
    assert "skew=true" in plan_of(totals_df)


def test_tuning_defaults_do_not_override_explicit_session_config(spark, set_conf):
    set_conf({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    assert (
        apply_tuning_defaults(spark).conf.get(
            "spark.sql.adaptive.forceOptimizeSkewedJoin"
        )
        == "false"
    )


def test_tuning_warns_when_skew_join_is_disabled(spark, set_conf):
    set_conf({"spark.sql.adaptive.skewJoin.enabled": "false"})
    with pytest.warns(UserWarning, match="skewJoin.enabled is off"):
        apply_tuning_defaults(spark)
