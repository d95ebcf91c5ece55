"""Date ranges, weekly snapshots and strict date parsing."""

from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, datediff, expr, floor, lit, trunc, when

WEEKS_PER_YEAR = 52


class DateRange(NamedTuple):
    """A date range with inclusive bounds."""

    first: date
    last: date

    @classmethod
    def weeks_ending(cls, end_date: date, weeks: int) -> Self:
        """Return a range of exactly ``7 * weeks`` days ending on ``end_date``."""
        return cls(end_date - timedelta(weeks=weeks, days=-1), end_date)

    @classmethod
    def weeks_after(cls, day: date, weeks: int) -> Self:
        """Return a range of exactly ``7 * weeks`` days starting the day after ``day``."""
        return cls(day + timedelta(days=1), day + timedelta(weeks=weeks))

    def contains(self, column: str = "calendar_dt") -> Column:
        """Return a filter for dates in this range that supports predicate pushdown."""
        return col(column).between(self.first, self.last)


class Snapshots(NamedTuple):
    """A series of ``weeks`` weekly snapshot dates ending on ``last``.

    A snapshot's age is the number of weeks before ``last``.
    """

    last: date
    weeks: int

    @classmethod
    def between(cls, start_date: date, end_date: date) -> Self:
        """Return weekly snapshots starting on ``start_date`` and ending by ``end_date``."""
        weeks = max((end_date - start_date).days // 7 + 1, 0)
        return cls(start_date + timedelta(weeks=weeks - 1), weeks)

    @property
    def first(self) -> date:
        """The earliest snapshot date."""
        return self.last - timedelta(weeks=self.weeks - 1)

    def reach(self, trailing_weeks: int) -> DateRange:
        """Return the date range spanning the trailing windows of all snapshots."""
        return DateRange.weeks_ending(self.last, self.weeks + trailing_weeks - 1)

    def age_of(self, day: Column | str) -> Column:
        """Return the age in weeks of the first weekly date on or after ``day``."""
        return floor(datediff(lit(self.last), day) / 7).cast("int")

    def date_at(self, age: Column) -> Column:
        """Return the date ``age`` weeks before the last snapshot."""
        return date_sub(lit(self.last), age * 7)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Build a ``snapshot_dt`` date spine, so reports can include weeks without data."""
        ages_df = spark.range(self.weeks, numPartitions=1)
        return ages_df.select(self.date_at(col("id").cast("int")).alias("snapshot_dt"))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def truncate_to_month(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(col(column).cast("date"), "month")


def collect_distinct_dates(
    df: DataFrame, column: Column | str = "calendar_dt"
) -> list[date]:
    """Collect a column's distinct non-null dates in ascending order."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def is_in_dates(dates: Iterable[date], column: str = "calendar_dt") -> Column:
    """Return an IN filter for the given dates that supports predicate pushdown."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{column} IN ({date_literals})") if date_literals else lit(False)
