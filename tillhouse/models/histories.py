"""Customer features from the year before a cutoff date, and labels from the period after it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
)

from tillhouse.functions.dates import WEEKS_PER_YEAR
from tillhouse.functions.keys import CUSTOMER, is_holdout
from tillhouse.functions.measures import (
    is_promoted,
    is_purchase,
    null_unless,
    total_amount,
    total_count,
    total_margin,
)

_YEAR_DAYS = 7 * WEEKS_PER_YEAR
# Prior added to the days between purchases, so that one-time buyers also get a purchase interval.
_PRIOR_GAP_DAYS = 30


def build_customer_histories(
    lines: DataFrame, cutoffs: Sequence[date], horizon_weeks: int, value_col: str
) -> DataFrame:
    """Build one row of :func:`features` per cutoff and customer with a purchase by that cutoff.

    ``past_value`` sums ``value_col`` over the year ending on the cutoff. Only ``future_value`` and
    ``future_days`` use data after the cutoff: they hold the sum of ``value_col`` and the number of
    purchase days within the horizon.
    """
    age = col("age")
    has_purchase = col("purchases") > 0
    in_horizon = age.between(-7 * horizon_weeks, -1)

    def in_last_weeks(weeks: int) -> Column:
        return age.between(0, 7 * weeks - 1)

    in_last_year = in_last_weeks(WEEKS_PER_YEAR)
    return (
        lines.groupBy(CUSTOMER, "calendar_dt")
        .agg(
            count_if(is_purchase()).alias("purchases"),
            count_if(is_purchase() & is_promoted()).alias("promoted"),
            total_amount(where=is_purchase()).alias("spend"),
            total_margin(value_col).alias("value"),
        )
        .withColumn("cutoff_dt", explode(lit(list(cutoffs))))
        .withColumn("age", datediff("cutoff_dt", "calendar_dt"))
        .groupBy("cutoff_dt", CUSTOMER)
        .agg(
            F.min(null_unless("age", has_purchase & (age >= 0))).alias("recency_days"),
            F.max(null_unless("age", has_purchase & in_last_year)).alias("tenure_days"),
            *(
                count_if(has_purchase & in_last_weeks(n)).alias(f"days_{n}w")
                for n in (52, 26, 12, 4)
            ),
            total_count("purchases", in_last_year).alias("purchases"),
            total_count("promoted", in_last_year).alias("promoted"),
            total_amount("spend", in_last_year).alias("spend_52w"),
            total_amount("spend", in_last_weeks(12)).alias("spend_12w"),
            total_margin("value", in_last_year).alias("past_value"),
            total_margin("value", in_horizon).alias("future_value"),
            count_if(has_purchase & in_horizon).alias("future_days"),
        )
        .filter(isnotnull("recency_days"))
        .withColumns({**features(), "held_out": is_holdout(CUSTOMER)})
    )


def features() -> dict[str, Column]:
    """Return the features, most predictive first. Logs dampen outliers such as house cards."""
    recency = least("recency_days", lit(_YEAR_DAYS))
    tenure = coalesce("tenure_days", lit(_YEAR_DAYS))
    visits = greatest("days_52w", lit(1))
    avg_gap_days = (tenure - recency + _PRIOR_GAP_DAYS) / visits
    return {
        "log_past_value": asinh("past_value"),
        "log_gaps_missed": log1p(recency / avg_gap_days),
        "log_usual_gap": log(avg_gap_days),
        "log_days_26w": log1p("days_26w"),
        "log_spend_12w": log1p("spend_12w"),
        "years_away": recency / _YEAR_DAYS,
        "log_spend_52w": log1p("spend_52w"),
        "log_days_52w": log1p("days_52w"),
        "log_recency": log1p(recency),
        "log_tenure": log1p(tenure),
        "log_days_12w": log1p("days_12w"),
        "log_days_4w": log1p("days_4w"),
        "log_lines_per_day": log1p(col("purchases") / visits),
        "promo_share": col("promoted") / greatest("purchases", lit(1)),
    }
