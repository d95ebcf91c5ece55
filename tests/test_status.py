import hashlib
from datetime import datetime

import pytest

from tests.support.feeds import (
    PRIOR_DAY,
    days_ago,
    frame,
    make_line,
    make_member_lines_df,
)
from tests.support.results import collect_by_key, rows, values
from tillhouse.config import DEFAULTS
from tillhouse.functions.dates import Snapshots
from tillhouse.functions.keys import CUSTOMER
from tillhouse.operators import activity, campaigns, status
from tillhouse.plans.datasets import get_status_rules
from tillhouse.sources.schemas import INPUT_COLUMNS

pytestmark = pytest.mark.usefixtures("spark")

RULES = get_status_rules(DEFAULTS)


def make_purchase_history(**visits):
    """Build lines from each customer's visits, given as days before the prior day or (days, amount)."""
    purchases = (
        (name, v if isinstance(v, tuple) else (v, 1))
        for name in visits
        for v in visits[name]
    )
    return make_member_lines_df(
        [
            make_line(1, days_ago(days), amount, name)
            for name, (days, amount) in purchases
        ]
    )


def test_status_boundaries_are_inclusive_and_scope_requires_purchase():
    lines = make_purchase_history(
        just_in_scope=[728],
        just_out=[729],
        just_new=[56],
        just_old=[57],
        just_active=[84],
        just_inactive=[85, (0, -1)],
        early_return=[(57, -1), 0],
        no_purchase=[(0, -1), (0, 0), (0, None)],
    )
    assert collect_by_key(
        status.customer_status(lines, RULES), CUSTOMER, *status.FLAGS
    ) == {
        "just_in_scope": (1, 0, 0),
        "just_new": (1, 1, 1),
        "just_old": (1, 0, 1),
        "just_active": (1, 0, 1),
        "just_inactive": (1, 0, 0),
        "early_return": (1, 0, 1),
    }
    active_df = status.get_buyers_since(lines, RULES.active_from, "is_active")
    assert values(active_df, CUSTOMER) == [
        "early_return",
        "just_active",
        "just_new",
        "just_old",
    ]


def test_flag_new_customers_preserves_input_customers():
    customers = make_purchase_history(recent=[0], old=[0], unseen=[0]).select(CUSTOMER)
    lines = make_purchase_history(recent=[(3, -1)], old=[3, 99], unlisted=[3])
    flagged_df = status.flag_new_customers(customers, lines, RULES.new_from)
    assert rows(flagged_df) == [("old", 0), ("recent", 1), ("unseen", 0)]


def test_diff_status_labels_each_change_type():
    old_df = status.customer_status(
        make_purchase_history(same=[0], moved=[0], gone=[0]), RULES
    )
    new_df = status.customer_status(
        make_purchase_history(same=[1], moved=[99], came=[0]), RULES
    )
    changes = collect_by_key(
        status.diff_status(old_df, new_df), CUSTOMER, "change_type"
    )
    assert changes == {
        "same": "same",
        "moved": "update",
        "gone": "delete",
        "came": "insert",
    }


def test_active_history_and_flows_match_reference_implementation():
    visits = {
        "on_snapshots": [0, 84, 168],
        "one_week_out": [7, 98],
        "before_the_first": [216, 217, 140],
        "daily": list(range(30, 60)),
        "after_the_last": [-1],
    }
    snapshots = Snapshots(PRIOR_DAY, 20)
    lines = make_purchase_history(**visits, returner=[(5, -1)])
    latest_visits = {
        (weeks_ago, name): min(days_in_window)
        for weeks_ago in range(20)
        for name, days in visits.items()
        if (
            days_in_window := [
                day for day in days if 7 * weeks_ago <= day < 7 * weeks_ago + 84
            ]
        )
    }
    expected = sorted(
        (days_ago(7 * weeks_ago), name, days_ago(day))
        for (weeks_ago, name), day in latest_visits.items()
    )
    assert rows(activity.active_history(lines, snapshots, 12)) == expected

    def compute_expected_flows(weeks_ago):
        current, previous = (
            {name for n, name in latest_visits if n == week}
            for week in (weeks_ago, weeks_ago + 1)
        )
        ever_active = {name for n, name in latest_visits if n > weeks_ago}
        groups = (
            current,
            current & previous,
            current - ever_active,
            current & ever_active - previous,
            previous - current,
        )
        return (days_ago(7 * weeks_ago), *map(len, groups))

    flows = activity.compute_active_flows(lines, snapshots, 12).drop("lapse_rate")
    assert rows(flows) == sorted(map(compute_expected_flows, range(19)))


def test_flows_include_every_snapshot_for_empty_input():
    flows = activity.compute_active_flows(
        make_purchase_history(), Snapshots(PRIOR_DAY, 3), 12
    )
    assert rows(flows) == [(days_ago(days), 0, 0, 0, 0, 0, None) for days in (7, 0)]


def test_spell_continues_after_84_day_gap_and_ends_after_85():
    spells = activity.build_active_spells(
        make_purchase_history(ann=[253, 169, 169, 84], bob=[83]), PRIOR_DAY, 12
    )
    assert rows(spells) == [
        ("ann", 1, days_ago(253), days_ago(169), 2, 3, None, True),
        ("ann", 2, days_ago(84), days_ago(84), 1, 1, 85, True),
        ("bob", 1, days_ago(83), days_ago(83), 1, 1, None, False),
    ]


def test_survival_curve_censors_active_customers():
    spells = activity.build_active_spells(
        make_purchase_history(gone=[300], young=[7], loyal=[95, 20]), PRIOR_DAY, 12
    )
    curve = rows(activity.estimate_survival_curve(spells, PRIOR_DAY, 12))
    assert curve[:3] == [(0, 3, 0, 0, 1.0), (1, 3, 0, 1, 1.0), (2, 2, 0, 0, 1.0)]
    assert curve[12:] == [(12, 2, 1, 0, 0.5), (13, 1, 0, 1, 0.5)]


def test_control_group_is_lowest_hash_decile_of_each_existing_customer_stratum(spark):
    customers = spark.range(79).selectExpr(
        f"concat('é', id) AS {CUSTOMER}",
        "int(id < 30) AS is_new",
        "int(id < 59) AS is_active",
    )

    def select_by_lowest_hash(ids, count):
        customers_by_hash = {
            hashlib.sha256(f"control:é{n}".encode()).hexdigest(): f"é{n}" for n in ids
        }
        return [
            customers_by_hash[digest] for digest in sorted(customers_by_hash)[:count]
        ]

    control_df = campaigns.assign_control_group(customers).filter("is_control")
    assert values(control_df, CUSTOMER) == sorted(
        select_by_lowest_hash(range(30, 59), 2)
        + select_by_lowest_hash(range(59, 79), 2)
    )


def test_consent_uses_latest_response_before_run_date():
    responses = [
        ("ann", "email ", "N", "2021-01-01"),
        ("ann", "EMAIL", "y", "2021-07-29 23:59:59"),
        ("ann", "EMAIL", "N", "2021-07-30"),
        ("ann", "SMS", "Y", "2021-01-01"),
        ("ann", "sms", None, "2021-01-01"),
        ("ann", "PUSH", "Y", None),
        ("ann", "MAIL", "N", "2021-01-01"),
        ("ann", None, "Y", "2021-01-01"),
        ("away", "EMAIL", "Y", "2021-01-01"),
    ]
    columns = INPUT_COLUMNS["contact_channels"]
    channels_df = frame(
        "contact_channels", [dict(zip(columns, row, strict=True)) for row in responses]
    )
    status_df = status.customer_status(
        make_purchase_history(ann=[0], away=[200]), RULES
    )
    audience = campaigns.get_contactable_audience(
        status_df, channels_df, DEFAULTS.run_date
    )
    assert rows(audience) == [("ann", "EMAIL", datetime(2021, 7, 29, 23, 59, 59), 1)]
