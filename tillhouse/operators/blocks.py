"""Join wide receipt lines to several large tables while shuffling the lines only once."""

from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
)

from tillhouse.sources.literals import create_literal_df

BLOCK = "_block"
LINES_PER_BLOCK = 500_000

# One row per week: its dates, first block ID and number of blocks.
_LAYOUT_SCHEMA = "year_wk string, days array<date>, _from int, _of int"
# Block sets are encoded as paged bitmaps: a page's first block ID, plus one bit per block in it.
_FIRST, _BITS, _PAGE = "_first", "_bits", 64


class WeekBlocks(NamedTuple):
    """Lines partitioned into single-task blocks: one per ad week, or several by item hash if large.

    A shuffle join moves every column of every line, once per table. Here only each block's
    distinct join keys are joined to the table, and the matching rows are shuffled to the block.

    Attributes:
        keys: The unshuffled lines with their block IDs, used to find each block's join keys.
        weeks: The ``year_wk`` of each block.
        blocks: The number of blocks.
    """

    keys: DataFrame
    weeks: DataFrame
    blocks: int

    @classmethod
    def of(cls, lines: DataFrame, calendar: DataFrame) -> Self:
        """Assign lines to blocks based on weekly counts, dropping lines outside the calendar."""
        daily_counts = (
            lines.groupBy("calendar_dt")
            .count()
            .join(broadcast(calendar), "calendar_dt")
        )
        weekly_counts = daily_counts.groupBy("year_wk").agg(
            collect_set("calendar_dt"), F.sum("count")
        )
        layout_rows, num_blocks = [], 0
        for year_wk, days, line_count in weekly_counts.collect():
            blocks_in_week = ceil(line_count / LINES_PER_BLOCK)
            layout_rows.append((year_wk, days, num_blocks, blocks_in_week))
            num_blocks += blocks_in_week

        layout = create_literal_df(lines.sparkSession, layout_rows, _LAYOUT_SCHEMA)
        daily_layout = layout.select(
            explode("days").alias("calendar_dt"), "_from", "_of"
        )
        block_id = col("_from") + pmod(F.hash("item_sk"), "_of")
        lines_with_layout = lines.join(broadcast(daily_layout), "calendar_dt")
        week_block_ids = explode(sequence("_from", col("_from") + col("_of") - 1))
        return cls(
            lines_with_layout.select(*lines.columns, block_id.alias(BLOCK)),
            layout.select("year_wk", week_block_ids.alias(BLOCK)),
            # Use at least two blocks: Spark would reshuffle a single partition for every later join.
            max(num_blocks, 2),
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition the rows by block ID."""
        return df.repartitionById(self.blocks, BLOCK)

    def wanted(self, *columns: str) -> DataFrame:
        """Return the distinct non-null values of ``columns`` with paged bitmaps of their blocks."""
        offset = col(BLOCK) % _PAGE
        bitmask = call_function("shiftleft", lit(1).cast("long"), offset)
        bitmaps = self.keys.withColumns({_FIRST: col(BLOCK) - offset, _BITS: bitmask})
        return _merge_block_bitmaps(bitmaps, *columns)

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str | list[str],
        how: str = "left",
    ) -> DataFrame:
        """Join block-partitioned rows to a lookup table of any size without reshuffling them.

        Each task holds only its block's matches. A key is looked up once per page of blocks, so
        hot keys do not skew the join with the table.
        """
        on = [on] if isinstance(on, str) else on
        return self._joined(
            df, _replicate_per_block(self.wanted(*on).join(lookup_df, on)), on, how
        )

    def weekly_lookup(
        self, articles: DataFrame, df: DataFrame, lookup_df: DataFrame, on: list[str]
    ) -> DataFrame:
        """Like :meth:`lookup`, but keyed by article and week; ``articles`` maps item to article."""
        article_bitmaps = _merge_block_bitmaps(
            self.wanted("item_sk").join(articles, "item_sk"), "item_no"
        )
        lookup_keys = _replicate_per_block(article_bitmaps).join(
            broadcast(self.weeks), BLOCK
        )
        # Force a sort-merge join: Spark uses the pre-explode size and might broadcast these rows.
        matches = lookup_keys.hint("merge").join(lookup_df, ["item_no", "year_wk"])
        return self._joined(df, matches, on, "left")

    def _joined(
        self, df: DataFrame, matches: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        return df.join(self.gathered(matches).hint("shuffle_hash"), [*on, BLOCK], how)


def _replicate_per_block(bitmaps: DataFrame) -> DataFrame:
    """Replicate each row for every block set in its bitmap."""
    offsets = bitmaps.withColumn(BLOCK, explode(sequence(lit(0), lit(_PAGE - 1))))
    set_bits = offsets.filter(getbit(_BITS, BLOCK) == 1)
    return set_bits.withColumn(BLOCK, col(_FIRST) + col(BLOCK)).drop(_FIRST, _BITS)


def _merge_block_bitmaps(bitmaps: DataFrame, *keys: str) -> DataFrame:
    return (
        bitmaps.dropna(subset=keys)
        .groupBy(*keys, _FIRST)
        .agg(bit_or(_BITS).alias(_BITS))
    )
