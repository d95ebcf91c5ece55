"""End-to-end tests of full and incremental runs on small inputs, including crash recovery."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support.crashes import crash_before_commit
from tests.support.feeds import days_ago, make_line, store
from tests.support.results import collect_by_key, rows, values
from tillhouse import Warehouse
from tillhouse.errors import ConfigError, InputError
from tillhouse.functions.keys import CUSTOMER, OUTLET, RECEIPT
from tillhouse.plans import audits, increments, nightly, regions
from tillhouse.plans.datasets import ACTIVE_HISTORY, CORE, STATUS

LATER_RUN = date(2021, 10, 29)
LINES = [
    make_line(1, days_ago(812)),
    make_line(2, days_ago(700), card="bob"),
    make_line(3, days_ago(1)),
    make_line(3, days_ago(1)),
    make_line(4, days_ago(1), load_dt=days_ago(-20)),
    make_line(5, days_ago(2), load_dt=days_ago(-20)),
    make_line(6, days_ago(-91), card="cy"),
]


def list_output_files(config):
    return sorted(Path(config.output_root).rglob("*.parquet"))


def test_nightly_run_resumes_after_crash_and_is_idempotent(
    spark, inputs, config, caplog
):
    data_dir = inputs(txn_lines=LINES)
    with crash_before_commit("customer_status"):
        nightly.nightly_run(spark, data_dir, config)
    # Downstream jobs read the committed tables, so emptying the source feed does not affect them.
    inputs(txn_lines=[])
    with caplog.at_level("INFO", "tillhouse"):
        resumed_df = nightly.nightly_run(spark, data_dir, config)
    report = rows(resumed_df, "dataset", "row_count", "key_count")
    assert report == [
        ("active_customer_backfill", 13, 2),
        ("ad_week_calendar", 1020, 147),
        ("core_transactions", 6, 2),
        ("customer_status", 2, 2),
        ("product_hierarchy", 1, 1),
    ]
    assert "found core_transactions finished" in caplog.text
    assert "stored customer_status in" in caplog.text
    files_before = list_output_files(config)
    assert rows(nightly.restart_drill(spark, data_dir, config)) == report
    assert list_output_files(config) == files_before


def test_unreadable_input_fails_run_before_any_write(spark, inputs, config, tmp_path):
    bad_path_config = replace(
        config, input_paths={"price_family": str(tmp_path / "absent")}
    )
    with pytest.raises(InputError, match="price_family"):
        nightly.nightly_run(spark, inputs(), bad_path_config)
    with pytest.raises(ConfigError, match="lunch"):
        nightly.nightly_run(spark, inputs(), config, stop_after="lunch")
    assert not Path(config.output_root).exists()


def test_rerun_overwrites_core_table_for_same_mode_only(spark, inputs, config):
    prod_config = replace(config, mode="prod")
    for run_config in (config, prod_config):
        nightly.core_transactions(
            spark, inputs(txn_lines=[make_line(1, days_ago(5))]), run_config
        )
    data_dir = inputs(txn_lines=[make_line(2)])
    (file,) = nightly.core_transactions(spark, data_dir, config).inputFiles()
    assert "/dev/atlantic/core_transactions/2021-07-30/" in file
    assert "/calendar_dt=2021-07-29/" in file
    table_path = f"{config.output_root}/dev/atlantic/core_transactions/2021-07-30"
    assert values(spark.read.parquet(table_path), RECEIPT) == [2]
    assert values(CORE.rows(Warehouse(spark, data_dir, prod_config)), RECEIPT) == [1]


def test_roll_forward_matches_full_rebuild_with_late_arriving_lines(
    spark, inputs, config
):
    data_dir = inputs(txn_lines=LINES)
    later_config = replace(config, run_date=LATER_RUN)
    as_of_config = replace(config, loads_through=config.run_date)
    initial_rows = rows(nightly.core_transactions(spark, data_dir, as_of_config))
    with crash_before_commit(str(LATER_RUN)):
        increments.core_roll_forward(spark, data_dir, config)
    report_df = increments.core_roll_forward(spark, data_dir, config)
    assert rows(report_df, "row_count", "carried") == [
        (1, False),
        (1, True),
        (1, True),
        (3, True),
    ]
    rebuilt_df = nightly.core_transactions(spark, data_dir, later_config, write=False)
    assert rows(CORE.table(Warehouse(spark, data_dir, later_config)).read()) == rows(
        rebuilt_df
    )
    assert rows(CORE.table(Warehouse(spark, data_dir, config)).read()) == initial_rows
    with pytest.raises(ConfigError, match="back"):
        increments.core_roll_forward(
            spark, data_dir, later_config, until=config.run_date
        )


def test_late_arriving_lines_are_ingested_exactly_once(spark, inputs, config):
    data_dir = inputs(txn_lines=LINES)
    columns = ("calendar_dt", "rows_before", "rows_added")
    with crash_before_commit("core_transactions", skip=1):
        increments.core_late_line_refresh(spark, data_dir, config)
    table = CORE.table(Warehouse(spark, data_dir, config))
    files_before = set(table.read().inputFiles())
    counts_by_date = collect_by_key(
        increments.core_late_line_refresh(spark, data_dir, config), *columns
    )
    assert counts_by_date == {
        days_ago(812): (1, 0),
        days_ago(700): (1, 0),
        days_ago(2): (0, 1),
        days_ago(1): (2, 1),
    }
    assert files_before < set(table.read().inputFiles())
    rerun_df = increments.core_late_line_refresh(spark, data_dir, config)
    assert values(rerun_df, "rows_added") == [0] * 4
    assert values(table.read(), RECEIPT) == [1, 2, 3, 3, 4, 5]


def test_lookback_settings_cannot_shrink_or_exceed_core_window(spark, inputs, config):
    lines = [
        make_line(1, days_ago(200)),
        make_line(2, days_ago(300), card="bob"),
        make_line(3, card="bob"),
    ]
    data_dir = inputs(txn_lines=lines)
    status_df = nightly.customer_status(
        spark, data_dir, replace(config, backfill_weeks=4)
    )
    assert rows(status_df) == [("Ann", 1, 0, 0), ("Bob", 1, 0, 1)]
    with pytest.raises(ConfigError, match="core_weeks to 130"):
        nightly.customer_status(spark, data_dir, replace(config, in_scope_weeks=130))
    with pytest.raises(ConfigError, match="core_weeks to 126"):
        nightly.active_customer_backfill(
            spark, data_dir, replace(config, backfill_weeks=115)
        )

    data_dir = inputs(txn_lines=[*lines, make_line(4, days_ago(880), card="cy")])
    extended_config = replace(config, in_scope_weeks=130, core_weeks=130)
    assert (
        values(nightly.customer_status(spark, data_dir, extended_config), CUSTOMER)[-1]
        == "Cy"
    )


def test_late_files_with_same_or_earlier_load_date_are_ingested_exactly_once(
    spark, inputs, config
):
    initial_lines = [
        make_line(1, days_ago(3), load_dt=days_ago(1)),
        make_line(2, days_ago(9)),
    ]
    nightly.core_transactions(spark, inputs(txn_lines=initial_lines), config)
    late_lines = [
        make_line(3, days_ago(2), load_dt=days_ago(1)),
        make_line(4, days_ago(9), load_dt=days_ago(8)),
    ]
    data_dir = inputs(txn_lines=initial_lines + late_lines)
    assert values(
        increments.core_roll_forward(spark, data_dir, config), "row_count"
    ) == [1, 1, 2]
    with crash_before_commit("core_transactions"):
        increments.core_late_line_refresh(spark, data_dir, config)
    report_df = increments.core_late_line_refresh(spark, data_dir, config)
    assert collect_by_key(report_df, "calendar_dt", "rows_added") == {
        days_ago(9): 1,
        days_ago(3): 0,
        days_ago(2): 1,
    }
    increments.core_late_line_refresh(spark, inputs(txn_lines=late_lines), config)
    assert values(CORE.table(Warehouse(spark, data_dir, config)).read(), RECEIPT) == [
        3,
        4,
    ]


def test_nightly_run_propagates_core_table_changes_and_preserves_history(
    spark, inputs, config
):
    def run_nightly(run_date, lines):
        run_config = replace(config, run_date=run_date)
        report_df = nightly.nightly_run(spark, inputs(txn_lines=lines), run_config)
        return collect_by_key(report_df, "dataset", "key_count", "control_total")

    lines = [make_line(1)]
    run_nightly(config.run_date, lines)
    lines.append(make_line(2, card="bob", load_dt=days_ago(-5)))
    increments.core_late_line_refresh(spark, inputs(txn_lines=lines), config)
    rerun_report = run_nightly(config.run_date, lines)
    assert rerun_report["customer_status"] == (2, 2) and rerun_report[
        "active_customer_backfill"
    ] == (2, 1)

    # Rows carried forward are not reprocessed, so the new amount on line 1 is not picked up.
    lines = [
        make_line(1, amount=50),
        lines[1],
        make_line(3, days_ago(1), card="cy"),
        make_line(4, days_ago(-80)),
    ]
    later_report = run_nightly(LATER_RUN, lines)
    assert later_report["core_transactions"] == (3, 4)
    history_df = spark.read.parquet(f"{config.output_root}/dev/atlantic/active_history")
    assert sorted({*values(history_df, "snapshot_dt")}) == [
        days_ago(-7 * week) for week in range(14)
    ]
    assert values(
        history_df.filter(history_df.snapshot_dt == days_ago(0)), CUSTOMER
    ) == ["Ann", "Bob"]
    assert (
        increments.active_history_append(spark, inputs(txn_lines=lines), config).count()
        == 117
    )


def test_restatement_reassigns_rows_to_new_cardholders(spark, inputs, config):
    csv_lines = ["header", "Cann,Cy,2021-07-01,", "Cdee,Dee,2021-07-01,"]
    drop_records = [
        {"file_name": "a", "line_no": n, "line_text": row}
        for n, row in enumerate(csv_lines, 1)
    ]
    lines = [
        make_line(1),
        make_line(1),
        make_line(2, days_ago(1), card="bob"),
        make_line(3, days_ago(2), card="dee"),
    ]
    data_dir = inputs(txn_lines=lines, reachable_drops=drop_records)
    with crash_before_commit("core_transactions", skip=1):
        increments.core_card_restatement(spark, data_dir, config)
    assert rows(increments.core_card_restatement(spark, data_dir, config)) == [
        ("Ann", 2, 2, 0, 0, 0, 1, 0),
        ("Bob", 1, 0, 0, 1, 1, 0, 0),
        ("Cy", 0, 0, 2, 2, 1, 0, 1),
        ("Dee", 0, 0, 1, 1, 1, 0, 0),
    ]
    increments.core_card_restatement(spark, data_dir, config)
    core_df = spark.read.parquet(
        f"{config.output_root}/dev/atlantic/core_transactions/2021-07-30"
    )
    assert rows(core_df, CUSTOMER, "line_no") == [
        ("Bob", 1),
        ("Cy", 1),
        ("Cy", 1),
        ("Dee", 1),
    ]


def test_status_upsert_is_atomic_and_idempotent(spark, inputs, config):
    data_dir = inputs(txn_lines=LINES)
    table = STATUS.table(Warehouse(spark, data_dir, config))
    with crash_before_commit("customer_status", skip=1):
        increments.customer_status_upsert(spark, data_dir, config)
    assert rows(table.read()) == [("Ann", 1, 0, 1), ("Bob", 1, 0, 0)]
    changes_df = increments.customer_status_upsert(spark, data_dir, config)
    change_types = collect_by_key(changes_df, CUSTOMER, "change_type")
    assert change_types == {"Ann": "update", "Bob": "delete", "Cy": "insert"}
    assert rows(table.read()) == [("Ann", 1, 0, 0), ("Cy", 1, 1, 1)]
    rerun_df = increments.customer_status_upsert(spark, data_dir, config)
    assert collect_by_key(rerun_df, CUSTOMER, "change_type") == change_types
    assert rows(table.read()) == [("Ann", 1, 0, 0), ("Cy", 1, 1, 1)]
    with pytest.raises(ConfigError, match="back"):
        increments.customer_status_upsert(
            spark, data_dir, config, until=config.run_date
        )


def test_missing_snapshots_are_appended_once_and_aligned_to_same_weekday(
    spark, inputs, config
):
    data_dir = inputs(txn_lines=LINES)
    increments.active_history_append(spark, data_dir, config, until=date(2021, 8, 17))
    with crash_before_commit("active_history"):
        increments.active_history_append(spark, data_dir, config)
    report = rows(increments.active_history_append(spark, data_dir, config))
    assert [day for day, _, _ in report] == [
        days_ago(7 * weeks_ago) for weeks_ago in range(103, -14, -1)
    ]
    assert [count for _, count, origin in report if origin == "appended"] == [
        1
    ] * 11 + [0, 1]
    files_before = list_output_files(config)
    assert rows(increments.active_history_append(spark, data_dir, config)) == report
    assert list_output_files(config) == files_before
    assert ACTIVE_HISTORY.table(Warehouse(spark, data_dir, config)).read().count() == 25


def test_regions_are_partitioned_by_outlet_and_written_separately(
    spark, inputs, config
):
    stores = [
        store("7"),
        store("8", 80, region="WEST"),
        store("9", 90, region="West"),
        store("9", 91, region="Ontario"),
    ]
    lines = [make_line(**{OUTLET: outlet}) for outlet in ("7", "unknown", "08", "9")]
    data_dir = inputs(txn_lines=lines, store_versions=stores)
    report_df = regions.regional_runs(spark, data_dir, config)
    assert collect_by_key(
        report_df, "region", "feed_lines", "core_rows", "in_scope_customers"
    ) == {
        "atlantic": (2, 1, 1),
        "ontario": (1, 2, 1),
        "quebec": (0, 0, 0),
        "west": (1, 1, 1),
    }
    assert len(list(Path(config.output_root).glob("dev/*/customer_status"))) == 4
    files_before = set(list_output_files(config))
    regions.regional_runs(spark, data_dir, config, regions=["west"])
    new_files = set(list_output_files(config)) - files_before
    output_dirs = {file.relative_to(config.output_root).parts[1] for file in new_files}
    assert output_dirs == {"regional_feeds", "west"}
    assert all(
        "west" in str(file.relative_to(config.output_root)) for file in new_files
    )


def test_only_repairable_lines_are_quarantined(spark, inputs, config):
    data_dir = inputs(
        txn_lines=[
            make_line(1),
            make_line(2, customer_sk=1),
            make_line(3, card="unknown"),
        ]
    )
    audit_df = audits.dropped_line_audit(spark, data_dir, config)
    assert collect_by_key(audit_df, "outcome", "line_count") == {
        "kept": 1,
        "anonymous": 1,
        "no_customer": 1,
    }
    quarantine_df = (
        Warehouse(spark, data_dir, config).dated_table("line_quarantine").read()
    )
    assert rows(quarantine_df, RECEIPT, "reason") == [(3, "no_customer")]
