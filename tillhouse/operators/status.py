"""Customer status flags: in scope, new and active."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, isnull, least, lit, struct, when

from tillhouse.functions.keys import CUSTOMER
from tillhouse.functions.measures import is_purchase, null_unless, coalesce_zero

FLAGS = ("in_scope", "is_new", "is_active")


class StatusRules(NamedTuple):
    """Inclusive start date for each status flag."""

    in_scope_from: date
    new_from: date
    active_from: date


def get_buyers_since(lines: DataFrame, start_date: date, flag_col: str) -> DataFrame:
    """Return distinct buyers on or after ``start_date``, with ``flag_col`` set to 1."""
    recent_purchases = lines.filter(is_purchase() & (col("calendar_dt") >= start_date))
    return recent_purchases.select(CUSTOMER).distinct().withColumn(flag_col, lit(1))


def flag_new_customers(
    customers: DataFrame, lines: DataFrame, new_from: date
) -> DataFrame:
    """Add ``is_new``: 1 if a customer's first line, of any amount, is on or after ``new_from``."""
    first_dates = aggregate_customer_dates(lines).select(CUSTOMER, "first_dt")
    with_first_date = customers.join(first_dates, CUSTOMER, "left")
    return with_first_date.select(
        *customers.columns, _flag_on_or_after("first_dt", new_from).alias("is_new")
    )


def aggregate_customer_dates(lines: DataFrame) -> DataFrame:
    """Return the first transaction and last purchase dates that determine customer status."""
    return lines.groupBy(CUSTOMER).agg(
        F.min("calendar_dt").alias("first_dt"),
        F.max(null_unless("calendar_dt", is_purchase())).alias("last_purchase_dt"),
    )


def get_changed_customer_dates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two :func:`aggregate_customer_dates` results, returning only new or changed rows."""
    before = existing.select(
        CUSTOMER, struct("first_dt", "last_purchase_dt").alias("before")
    )
    after = struct(
        least("first_dt", "before.first_dt").alias("first_dt"),
        greatest("last_purchase_dt", "before.last_purchase_dt").alias(
            "last_purchase_dt"
        ),
    )
    return (
        incoming.join(before.join(incoming, CUSTOMER, "semi"), CUSTOMER, "left")
        .withColumn("after", after)
        .filter(~col("after").eqNullSafe(col("before")))
        .select(CUSTOMER, "after.*")
    )


def with_status_flags(customer_dates: DataFrame, rules: StatusRules) -> DataFrame:
    """Add the status flags to the output of :func:`aggregate_customer_dates`.

    Only in-scope customers can be flagged as new.
    """
    in_scope = _flag_on_or_after("last_purchase_dt", rules.in_scope_from)
    return customer_dates.withColumns(
        {
            "in_scope": in_scope,
            "is_new": in_scope * _flag_on_or_after("first_dt", rules.new_from),
            "is_active": _flag_on_or_after("last_purchase_dt", rules.active_from),
        }
    )


def customer_status(core: DataFrame, rules: StatusRules) -> DataFrame:
    """Compute status flags for all in-scope customers in a single pass over the lines.

    A return never brings a customer into scope, but one before ``new_from`` sets ``is_new`` to 0.
    """
    flagged = with_status_flags(aggregate_customer_dates(core), rules)
    return flagged.filter(col("in_scope") == 1).select(CUSTOMER, *FLAGS)


def diff_status(old_status: DataFrame, new_status: DataFrame) -> DataFrame:
    """Classify each customer as 'insert', 'update', 'delete' or 'same', with old and new flags."""
    before = old_status.select(
        CUSTOMER,
        col("is_new").alias("old_is_new"),
        col("is_active").alias("old_is_active"),
    )
    flag_cols = ["old_is_new", "old_is_active", "is_new", "is_active"]
    change_type = (
        when(isnull("old_is_new"), "insert")
        .when(isnull("is_new"), "delete")
        .when(array(*flag_cols[:2]) != array(*flag_cols[2:]), "update")
        .otherwise("same")
    )
    return before.join(new_status, CUSTOMER, "full").select(
        CUSTOMER, change_type.alias("change_type"), *flag_cols
    )


def apply_status_changes(changes: DataFrame) -> DataFrame:
    """Return the status table after the inserts, updates and deletes from :func:`diff_status`."""
    remaining = changes.filter(col("change_type") != "delete")
    return remaining.withColumn("in_scope", lit(1)).select(CUSTOMER, *FLAGS)


def _flag_on_or_after(date_col: str, start_date: date) -> Column:
    return coalesce_zero((col(date_col) >= start_date).cast("int"))
