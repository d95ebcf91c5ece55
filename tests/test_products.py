from pathlib import Path

import pytest

from tests.support.feeds import days_ago, make_line, make_product
from tests.support.results import collect_by_key, rows
from tillhouse.errors import DataCheckError
from tillhouse.operators import products
from tillhouse.plans.audits import hierarchy_conflicts
from tillhouse.plans.nightly import product_hierarchy


@pytest.fixture
def tangled(inputs):
    items = [
        make_product(1, "a", ("S2", "C1", "D1")),
        make_product(1, "a", ("S2", "C1", "D1")),
        make_product(2, "b", ("S1", "C2", None)),
        make_product(3, "a", (None, None, None)),
        make_product(4, "c", ("S4", "C3", "D3")),
        make_product(5, "c", ("S3", "C3", "D2")),
        make_product(6, None, (None, None, "D9")),
        make_product(7, "a", region_cd="elsewhere"),
    ]
    price_family = [
        ("a", "m"),
        ("a", "z"),
        ("a", None),
        ("b", "m"),
        ("m", "top"),
        (None, "m"),
    ]
    lines = [
        make_line(1),
        make_line(1),
        make_line(2, days_ago(91), amount=-1),
        make_line(3, days_ago(92)),
        make_line(4, item=2),
    ]
    return inputs(
        product_master=items,
        price_family=[
            {"item_no": item, "master_article": master} for item, master in price_family
        ],
        txn_lines=lines,
    )


def test_hierarchy_levels_are_resolved_by_basket_count_then_smallest_id(
    spark, tangled, config
):
    assert rows(product_hierarchy(spark, tangled, config)) == [
        (1, "a", "m", "S2", "C1", "D1", 2),
        (2, "b", "m", "S2", "C1", "D1", 1),
        (3, "a", "m", "S2", "C1", "D1", 0),
        (4, "c", "c", "S3", "C3", "D2", 0),
        (5, "c", "c", "S3", "C3", "D2", 0),
        (6, None, None, None, None, "D9", 0),
    ]
    (backup_path,) = Path(config.output_root).glob("dev/atlantic/backups/*")
    assert (
        collect_by_key(spark.read.parquet(str(backup_path)), "item_sk", "lvl4_id")[2]
        == "S1"
    )


def test_conflict_report_lists_candidate_parents_with_counts(spark, tangled):
    assert rows(hierarchy_conflicts(spark, tangled)) == [
        ("lvl3_id", "C3", "D2", 1, 0, True),
        ("lvl3_id", "C3", "D3", 1, 0, False),
        ("lvl4_id", "S2", "C1", 1, 2, True),
        ("lvl4_id", "S2", "C2", 1, 1, False),
        ("master_article", "c", "S3", 1, 0, True),
        ("master_article", "c", "S4", 1, 0, False),
        ("master_article", "m", "S1", 1, 1, False),
        ("master_article", "m", "S2", 1, 2, True),
    ]


def test_empty_hierarchy_is_not_written(spark, inputs, config):
    with pytest.raises(DataCheckError):
        product_hierarchy(
            spark,
            inputs(product_master=[make_product(1, region_cd="elsewhere")]),
            config,
        )
    assert not list(Path(config.output_root).glob("**/prod_hier_dedup"))


def test_hierarchy_with_duplicate_items_is_not_written(
    spark, inputs, config, monkeypatch
):
    monkeypatch.setattr(products, "settle_hierarchy", lambda df: df.union(df))
    with pytest.raises(DataCheckError, match="2 rows for 1 items"):
        product_hierarchy(spark, inputs(), config)
    assert not list(Path(config.output_root).glob("**/prod_hier_dedup"))
