from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.crashes import crash_before_commit
from tests.support.feeds import days_ago, make_card, frame, make_line
from tests.support.results import collect_by_key, rows, values
from tillhouse import Warehouse
from tillhouse.functions.keys import RECEIPT
from tillhouse.operators.lines import match_returns
from tillhouse.operators.listings import LISTING_FIELDS, parse_listings
from tillhouse.plans import feeds

pytestmark = pytest.mark.usefixtures("spark")

DELIVERIES = [
    make_line(1, amount=5, load_dt="2021-05-01"),
    make_line(1, amount=5, load_dt="2021-05-01"),
    make_line(2, amount=9, load_dt="2021-05-01"),
    make_line(1, amount=6, load_dt="2021-06-01"),
    make_line(3, amount=9, load_dt="2021-06-01"),
    make_line(1, amount=None, load_dt="2021-07-01"),
    make_line(1, amount=8, load_dt="2021-07-01"),
    make_line(1, amount=7, load_dt="2021-07-01"),
]
EXPECTED_CURRENT_LINES = {
    1: (7, date(2021, 5, 1), 3),
    2: (9, date(2021, 5, 1), 1),
    3: (9, date(2021, 6, 1), 1),
}


def make_listing_rows(*csv_lines, name="a.csv"):
    numbered_lines = enumerate([",".join(LISTING_FIELDS), *csv_lines], 1)
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def test_parse_listings_validates_each_line_independently():
    # Synthetic CSV lines, most of which are intentionally invalid.
    expected = {
        None: "blank",
        "   ": "blank",
        'C1,Ann,2021-01-01,"open': "malformed",
        'C1,Ann,2021-01-01,a"b': "malformed",
        'C1,Ann,2021-01-01, "padded"': "malformed",
        'C1,Ann,2021-01-01,"a"b"': "malformed",
        "C1,Ann,2021-01-01": "malformed",
        "C1,Ann,2021-01-01,,": "malformed",
        '" ",Ann,never,': "no_key",
        "C1,,2021-01-01,": "no_key",
        "C1,Ann,,": "bad_date",
        "C1,Ann,2021-02-29,": "bad_date",
        "C1,Ann,2021-1-1,": "bad_date",
        "C1,Ann,0000-01-01,": "bad_date",
        "C1,Ann,01-02-2021,": "bad_date",
        "C1,Ann,2020-02-29,": "ok",
    }
    parsed_df = parse_listings(frame("reachable_drops", make_listing_rows(*expected)))
    assert collect_by_key(parsed_df, "line_text", "status") == expected
    assert rows(
        parsed_df.filter("status != 'ok'").select(*LISTING_FIELDS).distinct()
    ) == [(None,) * 4]


def test_parse_listings_unquotes_and_trims_fields_of_any_length():
    note = 'a, "b"' * 20_000
    escaped_note = note.replace('"', '""')
    csv_lines = [
        f' c1 ," Ann ",2021-01-01 ,"{escaped_note}"',
        'C2,Bob,"2021-01-02",""',
        'C3,Cy,2021-01-03,""""',
    ]
    parsed_df = parse_listings(frame("reachable_drops", make_listing_rows(*csv_lines)))
    assert rows(parsed_df, *LISTING_FIELDS) == [
        ("C2", "Bob", date(2021, 1, 2), None),
        ("C3", "Cy", date(2021, 1, 3), '"'),
        ("c1", "Ann", date(2021, 1, 1), note),
    ]


def test_csv_load_is_idempotent_after_crash(spark, inputs, config):
    data_dir = inputs(
        reachable_drops=make_listing_rows(
            "C1,Ann,2021-01-01,", "C1,Ann,2021-01-01,", "x"
        )
    )
    with crash_before_commit("reachable_quarantine"):
        feeds.reachable_csv_load(spark, data_dir, config)
    for _ in range(2):
        loaded_df = feeds.reachable_csv_load(spark, data_dir, config)
        assert rows(loaded_df, "line_no", "status") == [
            (2, "ok"),
            (3, "ok"),
            (4, "malformed"),
        ]
    quarantine_df = (
        Warehouse(spark, data_dir, config).table("reachable_quarantine").read()
    )
    assert rows(quarantine_df) == [("a.csv", 4, "x", "malformed")]


def test_card_map_upsert_uses_latest_listing_regardless_of_load_order(
    spark, inputs, config
):
    card_map = [
        make_card("C1", "Ann"),
        make_card("C2", "Ann"),
        make_card("C2", "Bob"),
        make_card("C3", "Cy"),
    ]
    first_batch = make_listing_rows(
        "X2,Ann,2021-01-01,", "C2,Bob,2021-01-01,", "C3,Eve,2021-02-01,"
    )
    second_batch = make_listing_rows(
        "C3,Dee,2021-02-01,", "C4,Dee,2021-03-01,", name="b.csv"
    )
    data_dir = inputs(card_map=card_map, reachable_drops=first_batch + second_batch)
    merged_df = feeds.card_map_upsert(spark, data_dir, config)
    expected = [
        ("1", "Ann", "kept", None),
        ("2", "Bob", "confirmed", date(2021, 1, 1)),
        ("3", "Dee", "reassigned", date(2021, 2, 1)),
        ("4", "Dee", "inserted", date(2021, 3, 1)),
    ]
    assert rows(merged_df) == expected
    replayed_df = feeds.card_map_upsert(
        spark, inputs(card_map=card_map, reachable_drops=first_batch), config
    )
    assert [row[:2] for row in rows(replayed_df)] == [row[:2] for row in expected]


def test_line_upsert_resumes_after_crash(spark, inputs, config):
    data_dir = inputs(txn_lines=DELIVERIES)
    with crash_before_commit("current_lines", skip=1):
        feeds.txn_line_upsert(spark, data_dir, config)
    table = Warehouse(spark, data_dir, config).table("current_lines")
    assert table.notes() == {"loads": {"2021-05-01": 3}}
    current_df = feeds.txn_line_upsert(spark, data_dir, config)
    assert (
        collect_by_key(
            current_df, RECEIPT, "selling_retail_amt", "first_load_dt", "loads"
        )
        == EXPECTED_CURRENT_LINES
    )


def test_line_upsert_handles_late_files_for_same_and_earlier_load_dates(
    spark, inputs, config
):
    unchanged_line = make_line(9, load_dt="2021-05-02")
    first_batch = [unchanged_line, DELIVERIES[4], DELIVERIES[6]]
    initial_files = set(
        feeds.txn_line_upsert(spark, inputs(txn_lines=first_batch), config).inputFiles()
    )
    data_dir = inputs(txn_lines=[unchanged_line, *DELIVERIES])
    with crash_before_commit("current_lines", skip=1):
        feeds.txn_line_upsert(spark, data_dir, config)
    current_df = feeds.txn_line_upsert(spark, data_dir, config)
    actual = collect_by_key(
        current_df, RECEIPT, "selling_retail_amt", "first_load_dt", "loads"
    )
    assert actual == EXPECTED_CURRENT_LINES | {9: (1, date(2021, 5, 2), 1)}
    (unchanged_file,) = initial_files & set(current_df.inputFiles())
    assert "first_load_dt=2021-05-02" in unchanged_file


def test_line_upsert_handles_replayed_and_out_of_order_batches(spark, config):
    table = Warehouse(spark, "unused", config).table("current_lines", "first_load_dt")
    for batch in (DELIVERIES[3:], DELIVERIES[:4], DELIVERIES[:4]):
        feeds.upsert_lines(table, frame("txn_lines", batch))
    current_df = table.read().selectExpr("*", "size(load_days) AS loads")
    assert (
        collect_by_key(
            current_df, RECEIPT, "selling_retail_amt", "first_load_dt", "loads"
        )
        == EXPECTED_CURRENT_LINES
    )


def test_return_matches_latest_strictly_earlier_purchase():
    def make_line_at(timestamp, receipt, amount, **overrides):
        return make_line(receipt, amount=amount, transaction_tm=timestamp, **overrides)

    # Daylight saving time starts on 14 March in the session time zone: 02:00 skips to 03:00.
    lines = [
        make_line_at("2021-03-01 23:59", 1, 3),
        make_line_at("2021-03-01 23:59", 2, 2),
        make_line_at("2021-03-01 23:59", 2, 1),
        make_line_at("2021-03-14 02:30", 3, 4),
        make_line_at("2021-03-14 03:00", 4, 5, customer_sk=200),
        make_line_at("2021-03-01 23:59", 10, -1),
        make_line_at("2021-03-14 02:30", 11, -1),
        make_line_at("2021-03-14 03:10", 12, -1),
        make_line_at("2021-03-14 03:10", 12, -1),
        make_line_at("2021-03-14 03:10", 13, -1, item=None),
        make_line_at(None, 14, -1),
        make_line_at("2021-03-14 03:10", 15, -1, customer_sk=1),
    ]
    matched_df = match_returns(frame("txn_lines", lines))
    assert rows(
        matched_df, RECEIPT, "sale_transaction_rk", "sale_amt", "days_between"
    ) == [
        (10, None, None, None),
        (11, 2, 2, 13),
        (12, 3, 4, 0),
        (12, 3, 4, 0),
        (13, None, None, None),
        (14, None, None, None),
    ]
    assert datetime(2021, 3, 14, 2, 30) in values(matched_df, "sale_tm")


def test_backup_preserves_rows_exactly(spark, inputs, config):
    lines = [
        make_line(card=""),
        make_line(card=""),
        make_line(card=" 007", day=None),
        make_line(1, days_ago(9), None),
    ]
    backup_df = feeds.dataset_backup(spark, inputs(txn_lines=lines), config)
    assert rows(backup_df) == rows(frame("txn_lines", lines))
    assert values(backup_df, "item_qty") == [Decimal("1.000")] * 4
    assert all(
        "/backups/txn_lines_" in file and "/load_dt=" in file
        for file in backup_df.inputFiles()
    )
