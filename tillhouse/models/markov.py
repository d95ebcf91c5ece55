"""Customer lifetime value by recency, using a Markov chain over periods since the last purchase."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    get,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
)

from tillhouse.functions.dates import DateRange
from tillhouse.functions.fiscal import DAYS_PER_PERIOD
from tillhouse.functions.keys import CUSTOMER
from tillhouse.functions.measures import (
    is_purchase,
    null_unless,
    safe_divide,
    total_count,
    total_margin,
)
from tillhouse.sources.scratch import materialized


def compute_recency_state_values(
    core: DataFrame,
    window: DateRange,
    num_states: int = 7,
    discount_factor: float = 0.99,
) -> DataFrame:
    """Compute the purchase rate and discounted future margin of each recency state.

    The window is split into complete four-week periods aligned to its end. The last state also
    covers all longer periods of inactivity. Spark counts the transitions; only the linear system,
    with one equation per state, is solved on the driver.
    """
    num_periods = ((window.last - window.first).days + 1) // DAYS_PER_PERIOD
    date_range = DateRange(
        window.last - timedelta(days=num_periods * DAYS_PER_PERIOD - 1), window.last
    )
    period = col("period")
    has_next_period = period < num_periods
    is_active_next = period == col("next_seen") - 1
    transitions = total_count("customers", has_next_period)
    state_stats = (
        _count_period_transitions(core, date_range)
        .withColumn("until", coalesce(col("next_seen") - 1, lit(num_periods)))
        .withColumn("period", explode(sequence("seen", "until")))
        .groupBy(least(period - col("last_bought"), lit(num_states - 1)).alias("state"))
        .agg(
            transitions.alias("transitions"),
            safe_divide(
                total_count("customers", is_active_next & col("buys")), transitions
            ).alias("buy_rate"),
            safe_divide(total_margin("earns", is_active_next), transitions).alias(
                "next_margin"
            ),
            total_count("customers", ~has_next_period).alias("customers_now"),
        )
    )
    all_states = core.sparkSession.range(num_states, numPartitions=1).selectExpr(
        "int(id) AS state"
    )
    chain = materialized(all_states.join(state_stats, "state", "left").fillna(0))
    values = _solve_state_values(chain.take(num_states), discount_factor)
    return chain.withColumn("future_value", get(lit(values), "state"))


def _count_period_transitions(core: DataFrame, date_range: DateRange) -> DataFrame:
    """Count customers by active period (``seen``) and the next (``next_seen``, null if none)."""
    customer_window = Window.partitionBy(CUSTOMER).orderBy("seen")
    period = (
        floor(datediff("calendar_dt", lit(date_range.first)) / DAYS_PER_PERIOD).cast(
            "int"
        )
        + 1
    )
    return (
        core.filter(date_range.contains())
        .groupBy(CUSTOMER, period.alias("seen"))
        .agg(bool_or(is_purchase()).alias("bought"), total_margin().alias("margin"))
        .select(
            "seen",
            F.max(null_unless("seen", col("bought")))
            .over(customer_window)
            .alias("last_bought"),
            lead("seen").over(customer_window).alias("next_seen"),
            lead("bought").over(customer_window).alias("buys"),
            lead("margin").over(customer_window).alias("earns"),
        )
        .filter(isnotnull("last_bought"))
        .groupBy("seen", "last_bought", "next_seen", "buys")
        .agg(count("*").alias("customers"), total_margin("earns").alias("earns"))
    )


def _solve_state_values(chain: list[Row], discount_factor: float) -> list[float]:
    num_states = len(chain)
    transition_matrix = np.zeros((num_states, num_states))
    margins = np.zeros(num_states)
    for row in chain:
        if row.transitions:
            transition_matrix[row.state, 0] += row.buy_rate
            transition_matrix[row.state, min(row.state + 1, num_states - 1)] += (
                1 - row.buy_rate
            )
            margins[row.state] = row.next_margin
    return np.linalg.solve(
        np.eye(num_states) - discount_factor * transition_matrix, margins
    ).tolist()
