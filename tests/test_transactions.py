from decimal import Decimal

import pytest

from tests.support.feeds import (
    days_ago,
    make_card,
    make_item_cost,
    frame,
    make_line,
    make_product,
    store,
)
from tests.support.results import collect_by_key, rows, values
from tillhouse.config import DEFAULTS
from tillhouse.errors import InputError
from tillhouse.functions.keys import BANNER, CUSTOMER, OUTLET, RECEIPT, STORE
from tillhouse.operators.cards import attach_card_id
from tillhouse.operators.costs import (
    attach_margin,
    deduplicate_costs,
    compute_margin_with_last_known_cost,
)
from tillhouse.operators.stores import attach_banner, attach_store_number
from tillhouse.operators.transactions import clean_lines, with_outcome

pytestmark = pytest.mark.usefixtures("spark")


def make_dates_df(*days):
    return frame("txn_lines", [make_line(day=day) for day in days]).select(
        "calendar_dt"
    )


def test_attach_card_id_returns_all_cardholders_on_exact_key_match():
    card_map = [
        *(make_card(key, "Ann") for key in ("C1", "C1", "É1", "😀1")),
        make_card("C2", "Ann"),
        make_card("C2", "Bob"),
        make_card("C3", None),
        make_card(None, "Cy"),
        make_card("C" + "9" * 20, "Dee"),
    ]
    keys = ["1", "2", "3", "01", "1 ", None, "9" * 20]
    lines_df = frame(
        "txn_lines",
        [make_line(receipt_id, card=key) for receipt_id, key in enumerate(keys)],
    )
    result_df = attach_card_id(lines_df, frame("card_map", card_map))
    assert rows(result_df, RECEIPT, CUSTOMER) == [
        (0, "Ann"),
        (1, "Ann"),
        (1, "Bob"),
        (6, "Dee"),
    ]


def test_outlet_keys_join_as_integers_and_invalid_keys_are_unmatched():
    valid_keys = ["7", " 007", "+7 "]
    invalid_keys = ["x7", "7.0", "7e0", "", "4294967303", None]
    lines_df = frame(
        "txn_lines", [make_line(**{OUTLET: key}) for key in valid_keys + invalid_keys]
    )
    versions_df = frame(
        "store_versions", [store("07"), store("7"), store("x7"), store("7", None)]
    )
    expected = dict.fromkeys(valid_keys, 70) | dict.fromkeys(invalid_keys)
    assert (
        collect_by_key(attach_store_number(lines_df, versions_df), OUTLET, STORE)
        == expected
    )


def test_attach_store_number_fans_out_and_can_drop_outlet_key():
    versions_df = frame("store_versions", [store(number=70), store(number=71)])
    result_df = attach_store_number(
        frame("txn_lines"), versions_df, drop_outlet_key=True
    )
    assert values(result_df, STORE) == [70, 71]
    assert OUTLET not in result_df.columns
    assert attach_store_number(result_df, versions_df) is result_df


def test_attach_store_number_raises_without_store_or_outlet_column():
    with pytest.raises(InputError, match=OUTLET):
        attach_store_number(frame("txn_lines").drop(OUTLET), frame("store_versions"))


def test_attach_banner_uses_latest_store_version(spark):
    versions = [
        store(number=1, banner="Old", since="2010-01-01"),
        store(number=1, banner="Renamed", since="2020-01-01"),
        store(number=1, banner="Ageless", since=None),
        *(store(number=2, banner=banner) for banner in ("B", None, "A")),
        store(number=3, banner="Ageless", since=None),
    ]
    lines_df = spark.sql(f"SELECT explode(array(1L, 2L, 3L, 4L, NULL)) AS {STORE}")
    actual = collect_by_key(
        attach_banner(lines_df, frame("store_versions", versions)), STORE, BANNER
    )
    assert actual == {1: "Renamed", 2: "A", 3: "Ageless", 4: None}


def test_deduplicate_costs_keeps_cheapest_row_at_decimal_limits():
    max_price = "99999999.99"
    max_margin = "999999.9999"
    ranked_costs = {
        "price first": [("1.00", max_margin), ("1.01", f"-{max_margin}")],
        "then margin": [("1.00", "0.1000"), ("1.00", "0.1001")],
        "null price last": [(max_price, None), (None, f"-{max_margin}")],
        "null margin last": [(None, max_margin), (None, None)],
        "cheap null margin": [(f"-{max_price}", None), ("0.00", "1.0000")],
    }
    costs = [
        make_item_cost(article=article, price=price, margin=margin)
        for article, pairs in ranked_costs.items()
        for price, margin in reversed(pairs)
    ]
    actual = collect_by_key(
        deduplicate_costs(frame("item_costs", costs)),
        "item_no",
        "net_price",
        "e2e_margin",
    )
    assert actual == {
        article: tuple(text and Decimal(text) for text in pairs[0])
        for article, pairs in ranked_costs.items()
    }


def test_attach_margin_uses_weight_only_for_kg_items(spark):
    lines_df = spark.sql(f"""
        SELECT *, '202214' AS year_wk, 'Fresh' AS {BANNER}, 2.000 AS item_qty FROM VALUES
            (1, 'apples', 'KG', 0.500), (2, 'apples', 'kg', 0.500), (3, 'apples', NULL, 0.500),
            (4, 'apples', 'KG', NULL), (5, 'pears', 'EA', NULL), (6, NULL, 'EA', NULL)
        AS lines(id, item_no, item_uom_cd, item_weight)""")
    result_df = attach_margin(
        lines_df,
        frame(
            "item_costs",
            [make_item_cost(), make_item_cost(), make_item_cost(article=None)],
        ),
    )
    assert collect_by_key(
        result_df, "id", "price_units", "net_price", "e2e_margin"
    ) == {
        1: ("KG", 2, Decimal("0.25")),
        2: ("UNIT", 2, 1),
        3: ("UNIT", 2, 1),
        4: ("KG", 2, None),
        5: ("UNIT", None, None),
        6: ("UNIT", None, None),
    }


def test_last_known_cost_ignores_future_weeks(spark):
    core_df = spark.sql(f"""
        SELECT explode(array('202101', '202102', '202104', '202104')) AS year_wk,
               'apples' AS item_no, 'Fresh' AS {BANNER},
               'UNIT' AS price_units, 1.000 AS item_qty, 9.000 AS item_weight""")
    costs = [
        make_item_cost("202102", margin="2"),
        make_item_cost("202103", margin=None),
        make_item_cost("202105", margin="5"),
    ]
    result_df = compute_margin_with_last_known_cost(core_df, frame("item_costs", costs))
    assert collect_by_key(result_df, "year_wk", "cost_year_wk", "margin_amt") == {
        "202101": (None, None),
        "202102": ("202102", 2),
        "202104": ("202102", 4),
    }


def test_clean_lines_keeps_boundary_dates_and_unmatched_items():
    lines = [
        *(make_line(days, days_ago(days)) for days in (0, 1, 2, 3, 4)),
        *(make_line(9, days_ago(1), customer_sk=key) for key in (1, -1, None)),
        make_line(10, days_ago(1), item=404),
    ]
    input_dfs = (
        frame("txn_lines", lines),
        frame("card_map"),
        make_dates_df(days_ago(0), days_ago(1), days_ago(3), days_ago(4)),
        frame("product_master", [make_product(1)]).select("item_sk", "item_no"),
    )
    bounded_df = clean_lines(
        *input_dfs, columns=[RECEIPT], start=days_ago(3), end=days_ago(1)
    )
    assert rows(bounded_df) == [
        (1, "Ann", "apples"),
        (3, "Ann", "apples"),
        (10, "Ann", None),
    ]
    assert values(clean_lines(*input_dfs), RECEIPT) == [0, 1, 3, 4, 10]


def test_with_outcome_assigns_first_match_without_duplicating_lines():
    unknown_outlet = {OUTLET: "404"}
    lines = [
        make_line(1, None, card="unknown", customer_sk=1, **unknown_outlet),
        make_line(2, days_ago(-1), card="unknown", customer_sk=1, **unknown_outlet),
        make_line(3, days_ago(1), card="unknown", customer_sk=None, **unknown_outlet),
        make_line(4, days_ago(1), card="unknown", **unknown_outlet),
        make_line(5, days_ago(1), **unknown_outlet),
        make_line(6, **unknown_outlet),
        make_line(7),
    ]
    classified_df = with_outcome(
        frame("txn_lines", lines),
        frame("card_map", [make_card("Cann", "Ann"), make_card("Cann", "Bob")]),
        make_dates_df(days_ago(0)),
        frame("store_versions", [store(number=70), store(number=71)]),
        DEFAULTS.core_window,
    )
    assert collect_by_key(classified_df, RECEIPT, "outcome") == {
        1: "no_date",
        2: "outside_window",
        3: "anonymous",
        4: "no_customer",
        5: "no_calendar",
        6: "no_store",
        7: "kept",
    }
