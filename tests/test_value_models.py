"""Test that the value and lapse models outperform their baselines on holdout customers."""

from dataclasses import replace
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from tests.support.feeds import (
    DEFAULT_INPUTS,
    days_ago,
    make_card,
    make_item_cost,
    make_line,
)
from tests.support.results import run_dependent_sql, collect_by_key, values
from tillhouse import Warehouse
from tillhouse.errors import DataCheckError, InputError
from tillhouse.functions.keys import CUSTOMER
from tillhouse.models.value import CANDIDATES
from tillhouse.plans.models import lapse_risk_model, lapse_risk_scoring
from tillhouse.plans.value import (
    customer_lifetime_value,
    customer_value_model,
    customer_value_scoring,
    value_model_tuning,
)

CUSTOMER_IDS = [f"shopper{i}" for i in range(40)]
HOLDOUT_IDS = [
    customer
    for customer in CUSTOMER_IDS
    if sha256(customer.encode()).hexdigest()[0] in "0123"
]


def spearman(left, right):
    return left.astype(float).rank().corr(right.astype(float).rank())


def roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def index_by_customer(pdf):
    return pdf.set_index(CUSTOMER).sort_index()


def get_past_and_future_margins(data_dir):
    """Return each in-scope customer's margin for the year before and the quarter after the run."""
    query = """
        SELECT customer_card_id,
               coalesce(sum(e2e_margin) FILTER (ahead BETWEEN -363 AND 0), 0) AS past,
               coalesce(sum(e2e_margin) FILTER (ahead BETWEEN 1 AND 91), 0) AS later
        FROM (SELECT *, calendar_dt - DATE '2021-07-29' AS ahead FROM enriched_lines)
        JOIN customer_status USING (customer_card_id) GROUP BY ALL"""
    return index_by_customer(
        run_dependent_sql(data_dir, "customer_status, enriched_lines", query)
    )


@pytest.fixture
def shop(inputs):
    """Return an input factory: 40 customers, random visits, weekly costs, optional extra lines."""
    rng = Random(9)
    visits = [
        (customer, rng.randrange(800))
        for customer in CUSTOMER_IDS
        for _ in range(rng.randint(1, 30))
    ]
    calendar = DEFAULT_INPUTS["ad_calendar"]
    weeks = {f"{day['fiscal_year_no'].year}{day['ad_week_no']:02}" for day in calendar}
    return lambda *extra_lines: inputs(
        txn_lines=[
            *(
                make_line(day=days_ago(days), card=customer)
                for customer, days in visits
            ),
            *extra_lines,
        ],
        card_map=[make_card(f"C{customer}", customer) for customer in CUSTOMER_IDS],
        item_costs=[make_item_cost(week) for week in weeks],
    )


def test_value_model_ranks_better_than_past_margin_baseline(spark, data_root, config):
    data_dir = data_root / "sf0.1"
    result = index_by_customer(customer_value_model(spark, data_dir, config).toPandas())
    query = """
        SELECT customer_card_id, margin_amt AS past_margin, label_margin_amt AS actual_margin
        FROM value_training_set WHERE cutoff_dt = '2020-07-30' AND sha256(customer_card_id) < '4'"""
    ground_truth = index_by_customer(
        run_dependent_sql(data_dir, "value_training_set", query)
    )
    assert result.drop(columns="predicted_margin").equals(ground_truth)

    past, actual, predicted = (result[column].astype(float) for column in result)
    is_inlier = past <= past.quantile(0.99)
    assert spearman(predicted, actual) >= spearman(past, actual) + 0.02
    assert (predicted - actual)[is_inlier].abs().mean() <= (past - actual)[
        is_inlier
    ].abs().mean()
    metrics_table = Warehouse(spark, data_dir, config).dated_table("value_model_test")
    assert values(metrics_table.read(), "customers") == [len(result)]
    assert "log_past_value" in metrics_table.notes()["features"]


def test_value_scores_predict_next_quarter_better_than_past_margin(spark, data_root):
    data_dir = data_root / "sf0.1"
    result = index_by_customer(customer_value_scoring(spark, data_dir).toPandas())
    ground_truth = get_past_and_future_margins(data_dir)
    assert result.past_margin.to_dict() == ground_truth.past.to_dict()
    assert np.isfinite(result.predicted_margin).all()
    assert spearman(result.predicted_margin, ground_truth.later) >= spearman(
        ground_truth.past, ground_truth.later
    )
    zero_based_rank = result.predicted_margin.rank(method="min", ascending=False) - 1
    assert (result.value_decile == 1 + 10 * zero_based_rank // len(result)).all()


def test_lifetime_value_predicts_next_quarter_ranking_and_total(
    spark, data_root, config
):
    data_dir = data_root / "sf0.01"
    result_df = customer_lifetime_value(
        spark, data_dir, replace(config, horizon_weeks=13)
    )
    ground_truth = get_past_and_future_margins(data_dir)
    predicted = index_by_customer(result_df.toPandas()).expected_margin[
        ground_truth.index
    ]
    assert spearman(predicted, ground_truth.later) > spearman(
        ground_truth.past, ground_truth.later
    )
    assert predicted.sum() == pytest.approx(float(ground_truth.later.sum()), rel=0.25)


def test_lapse_model_beats_recency_baseline_and_is_calibrated(spark, data_root):
    data_dir = data_root / "sf0.1"
    result = index_by_customer(lapse_risk_model(spark, data_dir).toPandas())
    query = """
        SELECT customer_card_id, (min(age) FILTER (age >= 0))::INTEGER AS recency_days,
               (min(age) >= 0)::INTEGER AS lapsed
        FROM (SELECT *, DATE '2021-05-06' - calendar_dt AS age FROM member_purchases)
        WHERE sha256(customer_card_id) < '4' GROUP BY ALL HAVING recency_days < 84"""
    ground_truth = index_by_customer(
        run_dependent_sql(data_dir, "member_purchases", query)
    )
    assert result.drop(columns="lapse_probability").equals(ground_truth)
    baseline_auc = roc_auc(result.recency_days, result.lapsed)
    assert roc_auc(result.lapse_probability, result.lapsed) >= baseline_auc + 0.03
    assert result.lapse_probability.mean() == pytest.approx(
        result.lapsed.mean(), abs=0.07
    )


def test_lapse_scores_predict_lapses_after_run_date(spark, data_root):
    data_dir = data_root / "sf0.1"
    result = index_by_customer(lapse_risk_scoring(spark, data_dir).toPandas())
    query = """
        SELECT customer_card_id, (NOT bool_or(ahead BETWEEN 1 AND 84))::INTEGER AS lapsed
        FROM (SELECT *, calendar_dt - DATE '2021-07-29' AS ahead FROM attach_card_id)
        WHERE selling_retail_amt > 0 AND customer_sk NOT IN (1, -1)
        GROUP BY ALL HAVING bool_or(ahead BETWEEN -83 AND 0)"""
    lapsed = index_by_customer(
        run_dependent_sql(data_dir, "attach_card_id", query)
    ).lapsed
    assert result.index.equals(lapsed.index)
    baseline_auc = roc_auc(result.recency_days, lapsed)
    assert roc_auc(result.lapse_probability, lapsed) >= baseline_auc + 0.03
    assert result.lapse_probability.mean() == pytest.approx(lapsed.mean(), abs=0.07)


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (customer_value_model, "predicted_margin"),
        (lapse_risk_model, "lapse_probability"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, shop, job, column):
    baseline = collect_by_key(job(spark, shop()), CUSTOMER, column)
    holdout_lines = [
        make_line(day=days_ago(10), card=customer, amount=900, item_qty=900)
        for customer in HOLDOUT_IDS
    ]
    assert baseline
    assert collect_by_key(
        job(spark, shop(*holdout_lines)), CUSTOMER, column
    ) == pytest.approx(baseline, rel=1e-9)


def test_holdout_labels_do_not_leak_into_tuning(spark, shop, config):
    def tune_and_predict(*extra_lines):
        data_dir = shop(*extra_lines)
        fast_config = replace(config, feature_limit=3, training_iterations=3)
        errors = values(value_model_tuning(spark, data_dir, fast_config), "mean_error")
        return errors + values(
            customer_value_model(spark, data_dir, fast_config), "predicted_margin"
        )

    holdout_lines = [
        make_line(day=days_ago(100), card=customer, amount=900, item_qty=900)
        for customer in HOLDOUT_IDS
    ]
    assert tune_and_predict(*holdout_lines) == pytest.approx(
        tune_and_predict(), rel=1e-6
    )


def test_scoring_uses_best_candidate_and_rejects_feature_mismatch(spark, shop, config):
    config = replace(config, feature_limit=3, training_iterations=5)
    with pytest.raises(InputError, match="no finished model"):
        customer_value_scoring(spark, shop(), config, retrain=False)

    trials = value_model_tuning(spark, shop(), config).toPandas()
    best_candidate = trials.groupby("candidate").mean_error.mean().idxmin()
    assert trials.candidate.value_counts().to_dict() == dict.fromkeys(CANDIDATES, 2)
    assert set(trials.cutoff_dt) == {days_ago(364), days_ago(392)}
    assert set(trials.candidate[trials.is_best]) == {best_candidate}

    scores = collect_by_key(
        customer_value_scoring(spark, shop(), config), CUSTOMER, "predicted_margin"
    )
    metadata = Warehouse(spark, shop(), config).table("value_model").notes()
    assert (metadata["candidate"], len(metadata["features"])) == (best_candidate, 3)
    future_data_dir = shop(make_line(day=days_ago(-1), card=CUSTOMER_IDS[0]))
    rescored_df = customer_value_scoring(spark, future_data_dir, config, retrain=False)
    assert collect_by_key(rescored_df, CUSTOMER, "predicted_margin") == scores
    with pytest.raises(InputError, match="was trained on"):
        customer_value_scoring(
            spark, shop(), replace(config, feature_limit=4), retrain=False
        )


@pytest.mark.parametrize("job", [customer_value_model, lapse_risk_model])
def test_empty_training_set_raises_clear_error(spark, inputs, job):
    with pytest.raises(DataCheckError, match="to learn from"):
        job(spark, inputs())


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (customer_value_model, "predicted_margin", 0),
        (lapse_risk_model, "lapse_probability", 1),
    ],
)
def test_predicts_constant_label_for_identical_customers(
    spark, inputs, job, column, expected
):
    lines = [
        make_line(day=days_ago(days), card=customer)
        for customer in CUSTOMER_IDS
        for days in (100, 400)
    ]
    data_dir = inputs(
        txn_lines=lines,
        card_map=[make_card(f"C{customer}", customer) for customer in CUSTOMER_IDS],
    )
    predictions = collect_by_key(job(spark, data_dir), CUSTOMER, column)
    assert predictions == pytest.approx(dict.fromkeys(HOLDOUT_IDS, expected), abs=0.01)
