"""Full-width line rows are shuffled as rarely as possible, and task count, not size, grows with input."""

import re
from collections import Counter
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, when

from tests.support.feeds import (
    days_ago,
    make_card,
    make_item_cost,
    frame,
    make_line,
    make_member_lines_df,
    make_product,
    store,
)
from tests.support.results import collect_by_key, rows, values
from tillhouse.models.recommendations import recommend_articles
from tillhouse.operators import baskets, costs, trips
from tillhouse.operators.blocks import BLOCK, WeekBlocks
from tillhouse.plans import feeds, increments, nightly, regions, steps
from tillhouse.plans.datasets import CORE
from tillhouse.sources.scratch import materialized
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.core import stream_core_transactions
from tillhouse.streaming.store_sales import stream_store_daily_sales


@pytest.fixture
def written(monkeypatch, capsys, set_conf):
    """Capture the query plan of each Parquet write, with automatic broadcast joins disabled."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_parquet = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **options):
        capsys.readouterr()
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def two_rows_a_task(monkeypatch):
    monkeypatch.setattr("tillhouse.operators.joins.ROWS_PER_TASK", 2, raising=False)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 1)


@pytest.fixture
def delivered(spark, inputs, config, tmp_path):
    """Provide a function that appends lines to the stream source and returns (data_dir, config)."""

    def deliver(lines):
        data_dir = inputs()
        source_dir = str(tmp_path / "inbox")
        frame("txn_lines", lines).write.parquet(source_dir, mode="append")
        warehouse = Warehouse(spark, data_dir, config).with_settings(
            input_paths={"txn_lines": source_dir}
        )
        return data_dir, warehouse.config

    return deliver


def get_shuffle_partitionings(plans, column):
    """Return the partitioning of each shuffle whose input includes the column."""
    exchanges = re.findall(
        r"\) Exchange\nInput .*?: (.*)\nArguments: (.*)", "".join(plans)
    )
    return [
        re.sub(r"#\d+L?", "", partitioning)
        for columns, partitioning in exchanges
        if f"{column}#" in columns
    ]


def get_line_shuffles(plans):
    """Return the shuffles of full line rows, identified by a column no join or aggregation needs."""
    return get_shuffle_partitionings(plans, "promo_sales_ind_cd")


def test_regional_run_shuffles_lines_once(spark, inputs, config, written):
    report = regions.regional_runs(spark, inputs(), config, regions=["atlantic"])
    assert rows(report, "core_rows", "margin_amt") == [(1, Decimal("0.5"))]
    assert len(get_line_shuffles(written)) == 1


def test_week_block_joins_match_plain_joins(spark, inputs, config, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.blocks.LINES_PER_BLOCK", 8)
    cards = ("ann", "bob", "lost", None)
    items = (1, 2, 3, 4, 9, None)
    days = (days_ago(0), days_ago(7))
    sales = [
        make_line(day=day, card=key, item=item)
        for day in days
        for key in cards
        for item in items
    ]
    data_dir = inputs(
        txn_lines=[*sales, make_line()],
        card_map=[
            make_card("Cann", "Ann"),
            make_card("Cann", "Cy"),
            make_card("Cbob", "Bob"),
        ],
        product_master=[
            make_product(1),
            make_product(1),
            make_product(2),
            make_product(3, "figs"),
            make_product(4, None),
        ],
        store_versions=[store(), store(number=71, banner=None)],
        item_costs=[
            make_item_cost(),
            make_item_cost(price="1.00"),
            make_item_cost("202213", "figs"),
            make_item_cost(banner=None),
        ],
    )
    stored_df = nightly.core_transactions(spark, data_dir, config)
    assert rows(stored_df) == rows(
        nightly.core_transactions(spark, data_dir, write=False)
    )
    assert Counter(values(stored_df, "net_price")) == {1: 8, 2: 3, None: 65}


def test_incremental_nightly_run_shuffles_new_lines_once(
    spark, inputs, config, written
):
    data_dir = inputs(txn_lines=[make_line(), make_line(2, days_ago(-1))])
    nightly.core_transactions(spark, data_dir, config)
    written.clear()
    next_config = (
        Warehouse(spark, data_dir, config).with_settings(run_date=days_ago(-2)).config
    )
    report = nightly.nightly_run(
        spark, data_dir, next_config, stop_after="core_transactions"
    )
    assert collect_by_key(report, "dataset", "row_count")["core_transactions"] == 2
    assert len(get_line_shuffles(written)) == 1


def test_halo_partitions_scale_with_pair_count(spark, written, two_rows_a_task):
    products = frame("product_master", [make_product(n, f"A{n}") for n in range(9)])
    lines = frame(
        "txn_lines",
        [make_line(receipt, item=n) for receipt in (1, 2) for n in range(9)],
    )
    pairs = baskets.find_halo_pairs(lines, products, min_baskets=2)
    expected = [
        (f"A{item}", f"A{partner}", 2) for item, partner in permutations(range(9), 2)
    ]
    assert rows(pairs, "item_no", "partner_item_no", "pair_baskets") == expected
    assert "hashpartitioning(article, 9)" in "".join(
        get_shuffle_partitionings(written, "others")
    )


def test_restatement_removes_rows_by_card_pair_without_date_key(
    spark, inputs, config, written
):
    csv_lines = (
        "customer_card_sk,customer_card_id,listed_dt,note",
        "Cann,Bob,2021-07-01,",
    )
    drop_rows = [
        {"file_name": "a", "line_no": n, "line_text": t}
        for n, t in enumerate(csv_lines, 1)
    ]
    sales = [make_line(1), make_line(2, days_ago(9)), make_line(3, card="cy")]
    data_dir = inputs(txn_lines=sales, reachable_drops=drop_rows)
    report = increments.core_card_restatement(spark, data_dir, config)
    row_counts = collect_by_key(
        report, "customer_card_id", "rows_before", "lines_after"
    )
    assert row_counts == {"Ann": (2, 0), "Bob": (0, 2), "Cy": (1, 1)}
    assert "calendar_dt" not in "".join(get_line_shuffles(written))


def test_deduplication_partitions_scale_with_batch_size(
    spark, delivered, written, two_rows_a_task
):
    stream_store_daily_sales(spark, *delivered([make_line(n) for n in range(6)]))
    written.clear()
    totals = stream_store_daily_sales(
        spark, *delivered([make_line(n // 2) for n in range(20)])
    )
    assert values(totals, "line_count") == [10]
    dedup_shuffle, _ = get_line_shuffles(written)
    assert "transaction_tm, 13)" in dedup_shuffle


def test_roll_forward_shuffles_each_line_once(spark, inputs, config, written):
    report = increments.core_roll_forward(
        spark, inputs(txn_lines=[make_line(), make_line(2, days_ago(-9))]), config
    )
    assert rows(report, "row_count", "carried") == [(1, False), (1, True)]
    assert len(get_line_shuffles(written)) == 2


def test_core_stream_shuffles_batch_once(spark, delivered, written):
    assert (
        stream_core_transactions(spark, *delivered([make_line(), make_line()])).count()
        == 2
    )
    assert len(get_line_shuffles(written)) == 1


def test_core_job_shuffles_lines_once(spark, inputs, config, written):
    assert nightly.core_transactions(spark, inputs(), config).count() == 1
    assert len(get_line_shuffles(written)) == 1
    broadcasts = re.findall(r"\) BroadcastExchange\nInput .*", "".join(written))
    assert not re.search("customer_card_id|item_no", "".join(broadcasts))


def test_resumed_nightly_run_shuffles_lines_once(spark, inputs, config, written):
    report = nightly.restart_drill(spark, inputs(), config)
    assert collect_by_key(report, "dataset", "row_count")["core_transactions"] == 1
    assert len(get_line_shuffles(written)) == 1


def test_backfill_shuffles_lines_once(spark, inputs, config, written):
    history = nightly.active_customer_backfill(spark, inputs(), config)
    assert rows(history) == [(days_ago(0), "Ann", days_ago(0))]
    assert len(get_line_shuffles(written)) == 1


def test_late_lines_are_shuffled_once(spark, inputs, config, written):
    data_dir = inputs(txn_lines=[make_line(), make_line(2, load_dt=days_ago(-20))])
    report = increments.core_late_line_refresh(spark, data_dir, config)
    assert rows(report, "rows_before", "rows_added") == [(1, 1)]
    assert len(get_line_shuffles(written)) == 2


def test_status_job_shuffles_lines_once(spark, inputs, config, written):
    assert rows(nightly.customer_status(spark, inputs(), config)) == [("Ann", 1, 1, 1)]
    assert len(get_line_shuffles(written)) == 1


def test_cost_audit_partitions_scale_with_row_count(spark, two_rows_a_task):
    cost_rows = [
        make_item_cost(article=f"A{n}", price=price)
        for n in range(11)
        for price in ("1.00", "2.00")
    ]
    conflicts = costs.find_cost_conflicts(frame("item_costs", cost_rows))
    assert rows(conflicts, "variants", "chosen_net_price") == [(2, 1)] * 11
    assert conflicts.rdd.getNumPartitions() == 11


def test_scoring_partitions_scale_with_candidate_count(
    spark, tmp_path, written, two_rows_a_task
):
    products = frame("product_master", [make_product(n, f"A{n}") for n in range(3)])
    lines = make_member_lines_df([make_line(card=f"c{n}", item=n) for n in range(3)])
    recommendations = recommend_articles(
        lines, products, frame("excluded_articles"), "atlantic", days_ago(0)
    )
    recommendations.write.parquet(str(tmp_path / "advice"))
    actual = rows(
        spark.read.parquet(str(tmp_path / "advice")), "customer_card_id", "item_no"
    )
    assert actual == [
        (f"c{customer}", f"A{item}") for customer, item in permutations(range(3), 2)
    ]
    assert "(customer_card_id, item_no, 9)" in "".join(
        get_shuffle_partitionings(written, "leaning")
    )


def test_clean_transactions_shuffles_lines_once(spark, inputs, tmp_path, written):
    steps.clean_transactions(spark, inputs()).write.parquet(str(tmp_path / "clean"))
    cleaned_df = spark.read.parquet(str(tmp_path / "clean"))
    assert rows(cleaned_df, "customer_card_id", "item_no") == [("Ann", "apples")]
    assert len(get_line_shuffles(written)) == 1


def test_clean_full_history_shuffles_lines_once(spark, inputs, tmp_path, written):
    data_dir = inputs(txn_lines=[make_line(), make_line(2, days_ago(-9), item=99)])
    steps.clean_full_history(spark, data_dir).write.parquet(str(tmp_path / "clean"))
    cleaned_df = spark.read.parquet(str(tmp_path / "clean"))
    assert collect_by_key(cleaned_df, "transaction_rk", "item_no") == {
        1: "apples",
        2: None,
    }
    assert len(get_line_shuffles(written)) == 1


def test_upsert_shuffles_raw_lines_by_receipt(spark, inputs, config, written):
    lines = [
        make_line(),
        make_line(line_no=2500),
        make_line(line_no=2500, amount="3.00", load_dt=days_ago(-1)),
    ]
    current_df = feeds.txn_line_upsert(spark, inputs(txn_lines=lines), config)
    assert rows(current_df, "line_no", "selling_retail_amt", "loads") == [
        (1, 1, 1),
        (2500, 3, 2),
    ]
    assert "hashpartitioning(transaction_rk, page," in get_line_shuffles(written)[0]


def test_margin_partitions_scale_with_cost_timeline_size(spark, two_rows_a_task):
    costs_df = frame(
        "item_costs", [make_item_cost("202201", f"A{n}") for n in range(11)]
    )
    sale_exprs = (
        "'202214' AS year_wk",
        "'UNIT' AS price_units",
        "2 AS item_qty",
        "0 AS item_weight",
    )
    core_df = costs_df.selectExpr("item_no", "national_banner_desc", *sale_exprs)
    margins = costs.compute_margin_with_last_known_cost(core_df, costs_df)
    assert rows(margins, "cost_year_wk", "margin_amt") == [("202201", 1)] * 11
    assert margins.rdd.getNumPartitions() == 11


def test_trip_lookup_skips_fragments_later_than_all_trips(spark, capsys):
    def make_fragments(*times):
        sales = [make_line(transaction_tm=f"{days_ago(0)} {time}") for time in times]
        return materialized(trips.build_receipt_fragments(frame("txn_lines", sales)))

    existing_trips = trips.assemble_trips(make_fragments("08:00", "12:00"))
    adjacent_trips = trips.find_adjacent_trips(
        existing_trips, make_fragments("12:30", "18:00"), nights=0
    )
    assert [start.hour for start in values(adjacent_trips, "trip_start")] == [12]
    adjacent_trips.explain()
    assert f"<= {make_fragments('12:00').first().slot}" in capsys.readouterr().out


def test_fragment_scan_is_pruned_to_days_of_adjacent_trips(spark, tmp_path):
    def make_fragments(*times):
        return trips.build_receipt_fragments(
            frame("txn_lines", [make_line(transaction_tm=ts) for ts in times])
        )

    existing_df = make_fragments(f"{days_ago(5)} 08:00", f"{days_ago(5)} 12:00")
    incoming_df = make_fragments(
        f"{days_ago(5)} 12:10", f"{days_ago(5)} 12:40", f"{days_ago(0)} 09:00"
    )
    fragments_dir = str(tmp_path / "pieces")
    existing_df.union(incoming_df).write.parquet(fragments_dir, partitionBy="day")
    slot_or_error = when(col("day") == days_ago(5), col("slot")).otherwise(
        raise_error("read back")
    )
    stored_df = spark.read.parquet(fragments_dir).withColumn("slot", slot_or_error)
    adjacent_trips = trips.find_adjacent_trips(
        trips.assemble_trips(existing_df), incoming_df, nights=0
    )
    start_times = values(
        trips.get_affected_fragments(
            stored_df, materialized(adjacent_trips), incoming_df
        ),
        "first_tm",
    )
    assert [f"{time:%H:%M}" for time in sorted(start_times)] == [
        "12:00",
        "12:10",
        "12:40",
        "09:00",
    ]


def test_roll_forward_limits_dates_per_task(spark, inputs, config, request):
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.minPartitionNum"))
    data_dir = inputs(txn_lines=[make_line(n, days_ago(n)) for n in range(20)])
    report = increments.core_roll_forward(spark, data_dir, config, until=days_ago(-2))
    assert rows(report, "row_count", "carried") == [(1, True)] * 20
    next_warehouse = Warehouse(spark, data_dir, config).with_settings(
        run_date=days_ago(-2)
    )
    task_ids = re.findall(
        r"/part-(\d+)", " ".join(CORE.table(next_warehouse).read().inputFiles())
    )
    assert sorted(Counter(task_ids).values()) == [4, 8, 8]


def test_core_write_requires_no_sort(spark, inputs, config):
    data_dir = inputs(txn_lines=[make_line(n, days_ago(n % 7)) for n in range(21)])
    stored_df = nightly.core_transactions(spark, data_dir, config)
    assert collect_by_key(stored_df, "transaction_rk", "calendar_dt") == {
        n: days_ago(n % 7) for n in range(21)
    }
    assert len(stored_df.inputFiles()) == 7
    core_df = spark.read.parquet(CORE.table(Warehouse(spark, data_dir, config)).path)
    (plan,) = spark.sql(
        "EXPLAIN INSERT INTO {core} SELECT * FROM {core}", core=core_df
    ).first()
    assert "WriteFiles" in plan and "Sort [" not in plan


def test_lookup_key_is_shared_across_blocks(spark):
    sales = [
        make_line(n, days_ago(7 * n), item=item)
        for n in range(66)
        for item in (1, None)
    ]
    lines = frame("txn_lines", [*sales, make_line(item=2)])
    weeks = lines.selectExpr("calendar_dt", "string(calendar_dt) AS year_wk").distinct()
    blocks = WeekBlocks.of(lines, weeks)
    assert values(blocks.wanted("item_sk"), "item_sk") == [1, 1, 2]
    products = frame(
        "product_master",
        [make_product(1), make_product(2, "figs"), make_product(3, "kale")],
    )
    joined_df = blocks.lookup(blocks.gathered(blocks.keys), products, "item_sk")
    assert Counter(values(joined_df, "item_no")) == {"apples": 66, "figs": 1, None: 66}


def test_backfill_shuffles_before_exploding_snapshots(spark, inputs, config, written):
    sales = [make_line(n, days_ago(days)) for n, days in enumerate((0, 30, 200, 750))]
    data_dir = inputs(txn_lines=[*sales, make_line(9, days_ago(56), card="bob")])
    history = nightly.active_customer_backfill(spark, data_dir, config)
    assert rows(history) == rows(
        nightly.active_customer_backfill(spark, data_dir, write=False)
    )
    assert Counter(values(history, "customer_card_id")) == {"Ann": 25, "Bob": 9}
    assert len(history.inputFiles()) == len(set(values(history, "snapshot_dt")))
    assert not get_shuffle_partitionings(written, "snapshot_dt")


def test_article_weeks_are_shuffled_only_for_cost_join(spark, inputs, config, written):
    data_dir = inputs(
        txn_lines=[make_line(), make_line(item=2)],
        product_master=[make_product(1), make_product(2)],
    )
    assert rows(nightly.customer_status(spark, data_dir, config)) == [("Ann", 1, 1, 1)]
    assert values(CORE.rows(Warehouse(spark, data_dir, config)), "net_price") == [2, 2]
    assert (
        sum(
            "item_no" in partitioning
            for partitioning in get_shuffle_partitionings(written, BLOCK)
        )
        == 1
    )
