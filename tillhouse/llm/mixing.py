"""Mix sources to target weights with capped water-filling, using only DataFrame functions.

A plan has one row per source, holding the number of full epochs and the seeded hash cutoff up to
which a document is sampled once more. The plan is applied with a join on source, so texts are
never sorted or grouped and a skewed source is not forced into a single task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from tillhouse.llm.frames import columns_except, materialize
from tillhouse.llm.words import WORD_PATTERN
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import rank_rows

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_RANGE_BITS = 12


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key None matches documents with a null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def round_robin_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_rows(sources, asc_nulls_last("source")).rows
        index = (col("position") % len(pattern)).cast("int")
        return ranked.withColumn("weight", get(lit([*pattern]), index)).drop("position")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0
) -> DataFrame:
    """Allocate ``budget`` times the corpus word count across sources by weight.

    Each ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is
    redistributed to the other sources by weight. If they are capped too, the mix is under budget.
    Null is treated as its own source. Sources with no words or no positive weight get nothing.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    doc_sizes = materialize(
        docs.select(
            "source",
            _sampling_hash(lit(seed)).alias("draw"),
            _word_count().alias("size"),
        )
    )
    sources = materialize(
        weight_fn(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    size = col("source_size")
    epochs = floor(coalesce(try_divide("target", size), lit(0)))
    targets = sources.select(
        "source", size, _water_fill(sources, budget, max_epochs).alias("target")
    ).withColumns({"whole_epochs": epochs, "remainder": col("target") - epochs * size})
    plan = _with_null_safe_key(targets).join(
        _find_sampling_cutoffs(doc_sizes, targets), "key", "left"
    )
    return materialize(
        plan.select(
            "key.source",
            size,
            "target",
            "whole_epochs",
            "last_draw",
            lit(seed).alias("seed"),
        )
    )


def with_repetitions(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (sampled words).

    Existing columns with these names are replaced. Each source's sampled word count is within half
    a document of its target. Rows with the same ``doc_id`` and ``text``, including nulls, are
    counted separately but sampled together. Null or empty texts have size 0, and long texts are
    never truncated. Sources missing from the plan get zero copies. Empty input returns no rows.
    """
    new_cols = ["size", "source_size", "target", "copies", "taken"]
    planned = _apply_plan(docs, plan, columns_except(docs, new_cols))
    return planned.withColumn("taken", col("copies") * col("size")).select(
        "row.*", *new_cols
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row, unchanged, as many times as the plan specifies."""
    copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        _apply_plan(docs, plan, columns_except(docs))
        .select("row", copies)
        .select("row.*")
    )


def _word_count() -> Column:
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def _sampling_hash(seed: Column) -> Column:
    return xxhash64(seed, "doc_id", "text")


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return df.withColumn("key", struct("source")).drop("source")


def _water_fill(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute targets by raising the words per unit of weight until no more sources hit the cap."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = (col("source_size") * max_epochs).cast("double")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return least(cap, weight * level)
        level = next_level


def _find_sampling_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash cutoff per source whose cumulative word count is closest to the remainder.

    A running total over 4,096 hash ranges locates the range containing the cutoff, so only the
    documents in that range need to be sorted.
    """

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("size").over(Window.partitionBy("key").orderBy(order_col)) - col(
            "size"
        )

    bucketed = _with_null_safe_key(doc_sizes).withColumn(
        "range", shiftright("draw", 64 - _RANGE_BITS)
    )
    cutoff_ranges = (
        bucketed.groupBy("key", "range")
        .agg(F.sum("size").alias("size"))
        .join(_with_null_safe_key(targets), "key")
        .withColumn("wanted", col("remainder") - sum_preceding_words("range"))
        .filter("wanted > 0 AND wanted <= size")
        .select("key", "range", "wanted")
    )
    prev_range_end = try_subtract(shiftleft("range", 64 - _RANGE_BITS), lit(1))
    return (
        lookup(bucketed, cutoff_ranges, ["key", "range"], "inner")
        .groupBy("key", "range", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "fits", sum_preceding_words("draw") + col("size") / 2 <= col("wanted")
        )
        .groupBy("key")
        .agg(
            F.max(when(col("fits"), col("draw")).otherwise(prev_range_end)).alias(
                "last_draw"
            )
        )
    )


def _apply_plan(
    docs: DataFrame, plan: DataFrame, passthrough_cols: list[Column]
) -> DataFrame:
    packed = docs.select("source", struct(*passthrough_cols).alias("row"))
    joined = lookup(
        _with_null_safe_key(packed), _with_null_safe_key(plan), "key"
    ).select("*", "row.doc_id", "row.text")
    extra_copy = when(_sampling_hash(col("seed")) <= col("last_draw"), 1).otherwise(0)
    copies = coalesce("whole_epochs", lit(0)) + extra_copy
    return joined.withColumns({"size": _word_count(), "copies": copies})
