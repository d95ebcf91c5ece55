"""The BG/NBD model of Fader, Hardie and Lee, "Counting Your Customers the Easy Way" (2005).

While alive, a customer buys at a rate drawn from Gamma(r, alpha). After each repeat purchase
they churn permanently with a probability drawn from Beta(a, b).
"""

from collections.abc import Callable
from datetime import date
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sequence,
    sqrt,
    when,
)

from tillhouse.errors import DataCheckError
from tillhouse.functions.keys import CUSTOMER
from tillhouse.functions.measures import is_purchase, null_unless, total_margin
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialized

PARAMETERS = ("r", "alpha", "a", "b")
_PURCHASE_HISTORY_COLUMNS = ["repeat_days", "recency_weeks", "age_weeks"]

# Weight of the prior (the median customer's margin per day), in purchase days.
_PRIOR_DAYS = 3

_MAX_PASSES = 80
# Fitting stops once a step's predicted gain is below this fraction of the log-likelihood.
_TOLERANCE = 1e-7


class _LogLikelihood(NamedTuple):
    """The log-likelihood and its derivatives with respect to the log-parameters."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def repeat_buying(lines: DataFrame, prior_day: date, horizon_weeks: int) -> DataFrame:
    """Fit the model to all buyers and return each one's ``p_alive`` and expected purchase days."""
    return _fit_and_forecast(_summarize_buyers(lines, prior_day), horizon_weeks)


def estimate_lifetime_value(
    core: DataFrame, prior_day: date, horizon_weeks: int
) -> DataFrame:
    """Multiply each buyer's expected purchase days in the horizon by their margin per purchase day.

    That margin is noisy for buyers with few purchase days, so it is shrunk towards the median.
    """
    buyers = _fit_and_forecast(
        _summarize_buyers(core, prior_day, total_margin().alias("margin_amt")),
        horizon_weeks,
    )
    days = col("repeat_days") + 1
    margin = col("margin_amt").cast("double")
    median_daily_margin = buyers.agg(percentile_approx(margin / days, 0.5)).scalar()
    return buyers.select(
        CUSTOMER,
        days.alias("purchase_days"),
        "margin_amt",
        "p_alive",
        col(f"expected_days_{horizon_weeks}w").alias("expected_days"),
        ((margin + _PRIOR_DAYS * median_daily_margin) / (days + _PRIOR_DAYS)).alias(
            "margin_per_day"
        ),
    ).withColumn("expected_margin", col("expected_days") * col("margin_per_day"))


def fit(buyers: DataFrame) -> dict[str, float]:
    """Find the maximum likelihood parameters by Newton's method, one Spark aggregation per step.

    Customers with identical histories are collapsed into one weighted row, so the cost of a step
    is bounded by the length of the window rather than the number of customers.
    """
    histories = materialized(
        buyers.groupBy(*_PURCHASE_HISTORY_COLUMNS).agg(count("*").alias("customers"))
    )
    counts_by_repeats = dict(
        histories.groupBy("repeat_days").agg(F.sum("customers")).collect()
    )
    counts = np.array(
        [
            counts_by_repeats.get(n, 0)
            for n in range(max(counts_by_repeats, default=0) + 1)
        ]
    )
    tail_counts = counts.sum() - counts.cumsum()
    weighted_sums = [
        coalesce(F.sum(col("customers") * term), lit(0.0))
        for term in _timing_likelihood_terms()
    ]

    def objective(log_params: np.ndarray) -> _LogLikelihood:
        params = np.exp(log_params)
        timing_sums = (
            _with_parameters(histories, _to_parameter_dict(params))
            .agg(*weighted_sums)
            .first()
        )
        return _compute_log_likelihood(params, np.array(timing_sums), tail_counts)

    return _to_parameter_dict(
        np.exp(_maximise(objective, start=np.log([1.0, 4.0, 0.5, 4.0])))
    )


def forecast_purchases(
    buyers: DataFrame, parameters: dict[str, float], horizon_weeks: int
) -> DataFrame:
    """Add the model parameters, ``p_alive`` and the expected purchase days in the horizon."""
    scored = _with_parameters(buyers, parameters)
    join_keys = ["repeat_days", "age_weeks"]
    forecasts = (
        scored.select(*join_keys, *PARAMETERS)
        .distinct()
        .select(
            *join_keys,
            _expected_purchase_days_if_alive(horizon_weeks).alias("if_alive"),
        )
    )
    expected_days = (col("p_alive") * col("if_alive")).alias(
        f"expected_days_{horizon_weeks}w"
    )
    return lookup(scored, forecasts, join_keys).select(*scored.columns, expected_days)


def _summarize_buyers(
    lines: DataFrame, prior_day: date, *extra_aggs: Column
) -> DataFrame:
    purchase_date = null_unless("calendar_dt", is_purchase())
    return (
        lines.groupBy(CUSTOMER)
        .agg(
            (count_distinct(purchase_date) - 1).alias("repeat_days"),
            (datediff(F.max(purchase_date), F.min(purchase_date)) / 7).alias(
                "recency_weeks"
            ),
            (datediff(lit(prior_day), F.min(purchase_date)) / 7).alias("age_weeks"),
            *extra_aggs,
        )
        .filter(col("repeat_days") >= 0)
    )


def _fit_and_forecast(buyers: DataFrame, horizon_weeks: int) -> DataFrame:
    materialized_buyers = materialized(buyers)
    return forecast_purchases(
        materialized_buyers, fit(materialized_buyers), horizon_weeks
    )


def _to_parameter_dict(params: np.ndarray) -> dict[str, float]:
    return dict(zip(PARAMETERS, params.tolist(), strict=True))


def _with_parameters(buyers: DataFrame, parameters: dict[str, float]) -> DataFrame:
    """Add the model parameters and derive ``p_alive`` from the churn odds at the last purchase."""
    inactivity_term = (
        "(r + repeat_days) * ln((alpha + age_weeks) / (alpha + recency_weeks))"
    )
    churn_odds = f"a / (b + (repeat_days - 1)) * exp({inactivity_term})"
    literals = (f"{value!r}D AS {name}" for name, value in parameters.items())
    return buyers.selectExpr("*", *literals).selectExpr(
        "*", f"if(repeat_days = 0, 1D, 1 / (1 + {churn_odds})) AS p_alive"
    )


def _timing_likelihood_terms() -> list[Column]:
    """Return the date-dependent part of a customer's log-likelihood and its derivatives.

    It is the log of a sum of two cases, still alive or churned at the last purchase, so its
    derivatives are the probability-weighted derivatives of the cases, plus their covariance.
    The order is: value, gradient, upper triangle of the Hessian.
    """
    r, alpha, a, b = map(col, PARAMETERS)
    repeats = col("repeat_days")
    p_alive = col("p_alive")
    shape = r + repeats
    p_churned = 1 - p_alive
    posterior_b = b + greatest(repeats - 1, lit(0))
    alpha_age = alpha + col("age_weeks")
    alpha_recency = alpha + col("recency_weeks")

    def weighted_mean(if_alive: Column, if_churned: Column) -> Column:
        return p_alive * if_alive + p_churned * if_churned

    log_mixture = when(
        p_alive >= 0.5, -shape * log(alpha_age) - log(p_alive)
    ).otherwise(log(a / posterior_b) - shape * log(alpha_recency) - log(p_churned))
    gradient = [
        log(alpha) - weighted_mean(log(alpha_age), log(alpha_recency)),
        r / alpha - shape * weighted_mean(1 / alpha_age, 1 / alpha_recency),
        p_churned / a,
        -p_churned / posterior_b,
    ]
    curvature = {
        (0, 1): 1 / alpha - weighted_mean(1 / alpha_age, 1 / alpha_recency),
        (1, 1): shape * weighted_mean(alpha_age**-2, alpha_recency**-2) - r / alpha**2,
        (2, 2): -p_churned / a**2,
        (3, 3): p_churned / posterior_b**2,
    }
    gradient_diff = [
        log(alpha_age / alpha_recency),
        shape / alpha_age - shape / alpha_recency,
        1 / a,
        -1 / posterior_b,
    ]
    hessian = [
        p_alive * p_churned * gradient_diff[i] * gradient_diff[j]
        + curvature.get((i, j), 0)
        for i, j in combinations_with_replacement(range(len(PARAMETERS)), 2)
    ]
    return [r * log(alpha) + log_mixture, *gradient, *hessian]


def _compute_log_likelihood(
    params: np.ndarray, timing_sums: np.ndarray, tail_counts: np.ndarray
) -> _LogLikelihood:
    """Combine the timing sums with the repeat purchase factors (r + n)(b + n) / (a + b + n).

    Each factor is weighted by ``tail_counts[n]``, the number of customers with over n repeats.
    """
    num_params = len(PARAMETERS)
    value = timing_sums[0]
    gradient = timing_sums[1 : num_params + 1]
    hessian = np.zeros((num_params, num_params))
    hessian[np.triu_indices(num_params)] = timing_sums[num_params + 1 :]
    hessian += np.triu(hessian, 1).T
    for sign, param_names in ((1, {"r"}), (1, {"b"}), (-1, {"a", "b"})):
        mask = np.array([name in param_names for name in PARAMETERS], dtype=float)
        factors = mask @ params + np.arange(len(tail_counts))
        value += sign * tail_counts @ np.log(factors)
        gradient += sign * (tail_counts @ factors**-1) * mask
        hessian -= sign * (tail_counts @ factors**-2) * np.outer(mask, mask)
    log_space_hessian = hessian * np.outer(params, params) + np.diag(gradient * params)
    return _LogLikelihood(value, gradient * params, log_space_hessian)


def _maximise(
    objective: Callable[[np.ndarray], _LogLikelihood], start: np.ndarray
) -> np.ndarray:
    """Maximise the objective by Newton steps in a trust region that shrinks on a rejected step."""
    point = start
    best = objective(start)
    trust_radius = 1.0
    for _ in range(_MAX_PASSES):
        eigenvalues, eigenvectors = np.linalg.eigh(best.hessian)
        slopes = eigenvectors.T @ best.gradient
        step = eigenvectors @ np.clip(
            slopes / np.maximum(np.abs(eigenvalues), 1e-12), -trust_radius, trust_radius
        )
        if best.gradient @ step <= _TOLERANCE * max(abs(best.value), 1):
            return point
        trial = objective(point + step)
        if trial.value > best.value:
            point = point + step
            best = trial
            trust_radius = min(2 * trust_radius, 2.0)
        else:
            trust_radius = np.abs(step).max() / 4
    raise DataCheckError(
        f"the repeat-buying model has not converged in {_MAX_PASSES} passes"
    )


def _expected_purchase_days_if_alive(horizon_weeks: int) -> Column:
    """Return the expected purchase days in the horizon, given that the customer is alive.

    The paper's hypergeometric form overflows for frequent buyers and fails at a = 1. This sums
    positive terms instead: the negative binomial probability of n purchase opportunities, times
    the expected number of those before churn. The series is truncated where the tail probability
    is negligible.
    """
    r, alpha, a, b = map(col, PARAMETERS)
    shape = r + col("repeat_days")
    posterior_b = b + col("repeat_days")
    scale = horizon_weeks / (alpha + col("age_weeks"))
    max_n = ceil(
        shape * scale + 8 * sqrt(shape * scale * (1 + scale)) + 16 * (1 + scale)
    )

    def pack_state(
        log_prob: Column, p_survival: Column, expected_purchases: Column, total: Column
    ) -> Column:
        return array(log_prob, p_survival, expected_purchases, total)

    def add_term(acc: Column, n: Column) -> Column:
        log_prob, p_survival, expected_purchases, total = (acc[i] for i in range(4))
        return pack_state(
            log_prob + log((shape + n) / (n + 1) * scale / (1 + scale)),
            p_survival * (posterior_b + n) / (a + posterior_b + n),
            expected_purchases + p_survival,
            total + exp(log_prob) * expected_purchases,
        )

    initial_state = pack_state(-shape * log1p(scale), lit(1.0), lit(0.0), lit(0.0))
    return aggregate(
        sequence(lit(0), max_n), initial_state, add_term, lambda acc: acc[3]
    )
