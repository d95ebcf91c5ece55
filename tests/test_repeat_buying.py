"""Test the BG/NBD fit and forecasts against direct implementations of the published formulas."""

from math import exp, isfinite, lgamma, log

import numpy as np
import pytest

from tests.support.feeds import PRIOR_DAY, days_ago, make_line, make_member_lines_df
from tests.support.results import run_dependent_sql, rows
from tillhouse.errors import DataCheckError
from tillhouse.models.repeat_buying import (
    PARAMETERS,
    fit,
    forecast_purchases,
    repeat_buying,
)
from tillhouse.plans.models import repeat_purchase_model
from tillhouse.sources.literals import create_literal_df

HISTORY_SCHEMA = "repeat_days long, recency_weeks double, age_weeks double"


def log_likelihood(histories, r, alpha, a, b):
    total = 0.0
    for x, recency, age in histories:
        total += lgamma(r + x) - lgamma(r) + r * log(alpha)
        total += lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
        dropout_term = (
            log(a / (b + x - 1)) - (r + x) * log(alpha + recency) if x else -np.inf
        )
        total += np.logaddexp(-(r + x) * log(alpha + age), dropout_term)
    return total


def reference_forecast(x, recency, age, r, alpha, a, b):
    p_alive = (
        1 / (1 + a / (b + x - 1) * ((alpha + age) / (alpha + recency)) ** (r + x))
        if x
        else 1
    )
    z, c = 52 / (alpha + age + 52), a + b + x - 1
    term, series = exp((r + x) * log(1 - z)), 0.0
    for n in range(20_000):
        series += term
        term *= (r + x + n) * (b + x + n) / (c + n) / (n + 1) * z
    return p_alive, p_alive * c / (a - 1) * (1 - series)


def test_fit_maximizes_likelihood_over_all_customers(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = repeat_purchase_model(spark, data_dir)
    query = """
        SELECT count(DISTINCT calendar_dt) - 1, (max(calendar_dt) - min(calendar_dt)) / 7,
               (DATE '2021-07-29' - min(calendar_dt)) / 7
        FROM member_purchases GROUP BY customer_card_id ORDER BY ALL"""
    histories = list(
        run_dependent_sql(data_dir, "member_purchases", query).itertuples(index=False)
    )
    assert rows(result_df, "repeat_days", "recency_weeks", "age_weeks") == histories
    (fitted_params,) = rows(result_df.select(*PARAMETERS).distinct())
    fitted_loglik = log_likelihood(histories, *fitted_params)
    rng = np.random.default_rng(1)
    for stddev in np.repeat([0.003, 0.03, 0.3, 2], 40):
        perturbed_params = fitted_params * np.exp(rng.normal(0, stddev, 4))
        assert log_likelihood(
            histories, *perturbed_params
        ) <= fitted_loglik + 1e-6 * abs(fitted_loglik)


def test_fit_recovers_parameters_from_simulated_customers(spark):
    rng, histories = np.random.default_rng(2), []
    for age in rng.uniform(20, 116, 8000):
        purchase_rate = rng.gamma(0.6, 1 / 3)
        p_dropout = rng.beta(0.8, 6)
        frequency = 0
        recency = 0.0
        while (purchase_time := recency + rng.exponential(1 / purchase_rate)) < age:
            frequency, recency = frequency + 1, purchase_time
            if rng.random() < p_dropout:
                break
        histories.append((frequency, recency, age))
    fitted_params = fit(create_literal_df(spark, histories, HISTORY_SCHEMA))
    assert fitted_params == pytest.approx(
        {"r": 0.6, "alpha": 3, "a": 0.8, "b": 6}, rel=0.2
    )


@pytest.mark.parametrize(
    "point", [(0.24, 4.4, 0.79, 2.4), (2, 0.3, 0.2, 0.4), (1, 9, 3, 90)]
)
def test_forecasts_match_the_published_formulas(spark, point):
    histories = [(0, 0, 0), (0, 0, 116), (1, 0.2, 0.2), (30, 20, 116), (812, 116, 116)]
    params = dict(zip(PARAMETERS, point, strict=True))
    result_df = forecast_purchases(
        create_literal_df(spark, histories, HISTORY_SCHEMA), params, 52
    )
    for row in result_df.collect():
        expected = reference_forecast(
            row.repeat_days, row.recency_weeks, row.age_weeks, *point
        )
        assert (row.p_alive, row.expected_days_52w) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize(
    "visits",
    [
        {},
        {"once": [0]},
        {"once": [9], "too": [99]},
        {"daily": range(813), "gone": range(500, 813)},
    ],
    ids=["nobody", "no time", "no repeats", "daily buyers"],
)
def test_degenerate_purchase_histories_produce_finite_values(spark, visits):
    lines_df = make_member_lines_df(
        [
            make_line(day=days_ago(days), card=name)
            for name in visits
            for days in visits[name]
        ]
    )
    result_rows = repeat_buying(lines_df, PRIOR_DAY, 52).collect()
    assert len(result_rows) == len(visits)
    for row in result_rows:
        assert all(isfinite(row[name]) and row[name] > 0 for name in PARAMETERS)
        assert 0 <= row.p_alive <= 1
        assert 0 <= row.expected_days_52w <= 365


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.models.repeat_buying._MAX_PASSES", 1)
    lines_df = make_member_lines_df(
        [
            make_line(day=days_ago(days), card=f"c{days % 7}")
            for days in range(0, 400, 9)
        ]
    )
    with pytest.raises(DataCheckError, match="not converged"):
        repeat_buying(lines_df, PRIOR_DAY, 52)
