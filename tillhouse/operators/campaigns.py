"""Campaign audience selection and control group assignment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    sha2,
    trim,
    upper,
    when,
)

from tillhouse.functions.keys import CUSTOMER
from tillhouse.functions.measures import (
    mean_difference_stderr,
    conditional_mean,
    null_unless,
    coalesce_zero,
    total_margin,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import rank_rows


def assign_control_group(
    status: DataFrame, holdout_one_in: int = 10, salt: str = "control:"
) -> DataFrame:
    """Assign exactly one in ``holdout_one_in`` customers per stratum to the control group.

    Active and inactive customers are sampled separately; new customers are never controls.
    Customers are ranked by a salted hash of their ID, so the assignment is deterministic.
    """
    stratum = (
        when(col("is_new") == 1, "new")
        .when(col("is_active") == 1, "active")
        .otherwise("inactive")
    )
    customer_hash = sha2(concat(lit(salt), CUSTOMER), 256)
    hashed = status.select(
        CUSTOMER, stratum.alias("stratum"), customer_hash.alias("lot")
    )
    ranked = rank_rows(hashed, "stratum", "lot").rows
    stratum_stats = ranked.groupBy("stratum").agg(
        F.min("position").alias("first_position"), count("*").alias("members")
    )
    stratum_rank = col("position") - col("first_position") + 1
    is_control = (col("stratum") != "new") & (
        stratum_rank * holdout_one_in <= col("members")
    )
    # Safe to broadcast: there are only three strata.
    return ranked.join(broadcast(stratum_stats), "stratum").select(
        CUSTOMER, "stratum", is_control.alias("is_control")
    )


def compute_control_balance(assignment: DataFrame, core: DataFrame) -> DataFrame:
    """Compare the mean margin of the treatment and control groups in each stratum with controls.

    Before a campaign, ``difference`` should be within about twice its ``standard_error``.
    When ``core`` covers the campaign weeks instead, it measures the treatment effect.
    """
    margins = core.groupBy(CUSTOMER).agg(total_margin().alias("margin"))
    is_control = col("is_control")
    treated_mean = conditional_mean("margin", ~is_control)
    control_mean = conditional_mean("margin", is_control)
    return (
        assignment.join(margins, CUSTOMER, "left")
        .withColumn("margin", coalesce_zero("margin"))
        .groupBy("stratum")
        .agg(
            count_if(~is_control).alias("treated"),
            count_if(is_control).alias("controls"),
            treated_mean.alias("treated_margin"),
            control_mean.alias("control_margin"),
            (treated_mean - control_mean).alias("difference"),
            mean_difference_stderr("margin", is_control).alias("standard_error"),
        )
        .filter(col("controls") > 0)
    )


def get_contactable_audience(
    status: DataFrame, consent_events: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per active customer and channel they are opted in to.

    The latest consent event before ``run_date`` applies. On a timestamp tie, any other response
    takes precedence over an opt-in.
    """
    is_opt_in = coalesce(col("opt_in_ind").isin("Y", "y"), lit(False))
    last_opt_in = col("consent_dttm")
    last_opt_out = col("refusal_dttm")
    consents = (
        consent_events.filter(col("updated_dttm") < lit(run_date).cast("timestamp_ntz"))
        .filter(isnotnull("channel_cd"))
        .groupBy(CUSTOMER, upper(trim("channel_cd")).alias("channel"))
        .agg(
            F.max(null_unless("updated_dttm", is_opt_in)).alias("consent_dttm"),
            F.max(null_unless("updated_dttm", ~is_opt_in)).alias("refusal_dttm"),
        )
        .filter(last_opt_out.isNull() | (last_opt_in > last_opt_out))
    )
    audience = lookup(consents, status.filter(col("is_active") == 1), CUSTOMER, "inner")
    return audience.select(CUSTOMER, "channel", "consent_dttm", "is_new")
