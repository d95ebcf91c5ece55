"""Deterministic ordering and tie-breaking for deduplication."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct


def min_row_by(*order: Column | str) -> Column:
    """Return the first row of each group, ordered by the given keys ascending with nulls last.

    The result is a struct with a field for each column passed by name. Partial aggregation
    reduces each group before the shuffle, regardless of how many duplicates it contains.
    """
    struct_fields = []
    for position, sort_key in enumerate(order):
        name, value = (
            (sort_key, col(sort_key))
            if isinstance(sort_key, str)
            else (f"_key{position}", sort_key)
        )
        struct_fields += [value.isNull().alias(f"_null{position}"), value.alias(name)]
    return F.min(struct(*struct_fields))


def descending_time_key(column: str) -> Column:
    """Return a sort key that orders dates or timestamps from latest to earliest."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return epoch - col(column).cast("timestamp_ntz")
