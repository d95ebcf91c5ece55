"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing.

Spark counts every n-gram in the corpus and applies the smoothing of Chen and Goodman, "An Empirical
Study of Smoothing Techniques for Language Modeling" (1998), without pruning. Bytes need no
tokenizer for any script, and a context has at most 257 continuations, so no context is a hot key.

The model is stored as sorted arrays of hashes and weights. The weights are additive: a log
probability is their sum over the matching n-grams and contexts of every order. A model of any
size can therefore be applied one bounded-size shard at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Ragged,
    find_sorted,
    mix64,
    sizes_to_offsets,
    run_offsets,
    to_utf8_bytes,
)
from tillhouse.llm.frames import (
    Columns,
    map_groups,
    map_partitions,
    materialize,
    with_arrow_columns,
)
from tillhouse.operators.joins import lookup, union_by_name

# An n-gram is packed into an integer, nine bits per symbol, with the last symbol in the low bits.
# Byte b is encoded as b + 1 so that n-grams of different orders never collide.
_BITS_PER_SYMBOL = 9
_END, _START = 257, 258
_VOCAB_SIZE = 257

_ARRAYS_SCHEMA = "part int, hashes array<long>, weights array<int>"
_WEIGHT_UNIT = 2**-20
_ENTRIES_PER_ARRAY = 2**17
_COUNTS_PER_TASK = 2**21
_TEXT_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model.

    ``arrays`` is a materialized DataFrame of ``part``, ``hashes`` and ``weights``, sorted by hash
    within each part.
    """

    order: int
    arrays: DataFrame
    parts: int


def fit_ngram_model(docs: DataFrame, order: int = 5) -> NgramModel:
    """Fit a model per ``lang`` on the full ``text`` of every document.

    A null text is treated as empty, and a null ``lang`` as its own language.
    """
    if not 1 <= order <= 7:
        raise ValueError("order must be from 1 to 7")
    texts = docs.select("text", _language_hash())
    schema = "language long, gram long, count long"
    partial_counts = map_partitions(
        texts, partial(_count, order=order), schema, _TEXT_BATCH_BYTES
    )
    counts = partial_counts.groupBy("language", "gram").agg(
        F.sum("count").alias("count")
    )
    ngrams = materialize(
        _apply_discounts(materialize(_add_lower_order_counts(counts, order)))
    )

    # Each context is an n-gram or a run of start symbols, so 2x is an approximate upper bound.
    num_parts = 2 * ngrams.count() // _ENTRIES_PER_ARRAY + 1
    weight = F.round(col("weight") / _WEIGHT_UNIT).cast("int")
    part = pmod(F.hash("language", "gram"), num_parts)
    entries = _compute_weights(ngrams, order).withColumns(
        {"weight": weight, "part": part}
    )
    arrays = map_groups(entries, ["part"], _pack_weights, _ARRAYS_SCHEMA)
    return NgramModel(order, materialize(arrays), num_parts)


def text_key() -> Column:
    """Build a null-safe join key that covers everything a row's probability depends on."""
    return struct("doc_id", "lang", xxhash64("text").alias("digest")).alias("key")


def log_probabilities(
    docs: DataFrame, model: NgramModel, parts_per_pass: int = 64
) -> DataFrame:
    """Compute the natural ``log_probability`` of the full text and end symbol per ``text_key``.

    Each pass over the texts broadcasts ``parts_per_pass`` arrays of up to about 1.5 MB each. Null
    texts are treated as empty, and languages missing from the model get a uniform distribution.
    """
    keyed = docs.select(text_key(), "text", _language_hash())
    partial_sums = []
    for first_part in range(0, model.parts, parts_per_pass):
        shard_df = model.arrays.where(
            col("part").between(first_part, first_part + parts_per_pass - 1)
        )
        arrays = shard_df.select("hashes", "weights").toArrow().columns
        hashes, weights = (
            column.combine_chunks().flatten().to_numpy() for column in arrays
        )
        sort_idx = np.argsort(hashes, stable=True)
        shard = docs.sparkSession.sparkContext.broadcast(
            (hashes[sort_idx], weights[sort_idx])
        )
        score_fn = partial(_sum_weights, order=model.order, shard=shard)
        schema = "n_predicted long, total long"
        scored = with_arrow_columns(
            keyed, score_fn, ["text", "language"], schema, _TEXT_BATCH_BYTES
        )
        partial_sums.append(
            materialize(scored.select("key", "n_predicted", "total").distinct())
        )
        shard.unpersist()
    uniform_log_prob = F.max("n_predicted") * log(lit(1 / _VOCAB_SIZE))
    log_prob = uniform_log_prob + F.sum("total") * _WEIGHT_UNIT
    return (
        union_by_name(partial_sums)
        .groupBy("key")
        .agg(log_prob.alias("log_probability"))
    )


def _language_hash() -> Column:
    return xxhash64("lang").alias("language")


def _suffix(order: int | str) -> Column:
    return expr(f"gram & ~shiftleft(-1L, {_BITS_PER_SYMBOL} * {order})").alias("gram")


def _add_lower_order_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add continuation counts (number of distinct preceding symbols) for lower-order n-grams."""
    length = col("length")
    is_max_order = col("length") == order
    # Each distinct n-gram adds 1 to its suffix; highest-order n-grams also keep their raw counts.
    orders = when(is_max_order, array(length, length - 1)).otherwise(array(length - 1))
    contribution = when(col("order") == order, col("count")).otherwise(1)
    return (
        counts.withColumn("length", explode(sequence(lit(1), lit(order))))
        .groupBy("language", "length", _suffix("length"))
        .agg(F.sum("count").alias("count"))
        .withColumn("order", explode(orders))
        .where("order > 0")
        .groupBy("language", "order", _suffix("order"))
        .agg(F.sum(contribution).alias("count"))
    )


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability ``own`` and its context's ``backoff`` weight."""
    count = col("count")
    count_of_counts = {k: count_if(count == k) for k in (1, 2, 3, 4)}
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * scale * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    discounts = counts.groupBy("language", "order").agg(
        array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )
    context_window = Window.partitionBy(
        "language", shiftright("gram", _BITS_PER_SYMBOL)
    )
    discount = get("discounts", (least(count, lit(3)) - 1).cast("int"))
    total = F.sum(count).over(context_window)
    return lookup(counts, discounts, ["language", "order"]).select(
        "language",
        "order",
        "gram",
        ((count - discount) / total).alias("own"),
        (F.sum(discount).over(context_window) / total).alias("backoff"),
    )


def _compute_weights(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute additive weights: log backoff for contexts, log gain over backing off for n-grams.

    Context keys are bitwise inverted to distinguish them from n-gram keys.
    """
    context = bitwise_not(shiftright("gram", _BITS_PER_SYMBOL)).alias("gram")
    entries = [
        ngrams.groupBy("language", context).agg(log(F.max("backoff")).alias("weight"))
    ]
    level = ngrams.where("order = 1").withColumn("lower", lit(1 / _VOCAB_SIZE))
    backoff_prob = col("backoff") * col("lower")
    gain = log1p(col("own") / backoff_prob).alias("weight")
    entries.append(level.select("language", "gram", gain))
    for lower_order in range(1, order):
        shorter = level.select("language", "gram", col("own") + backoff_prob)
        longer = ngrams.where(col("order") == lower_order + 1).withColumn(
            "suffix", _suffix(lower_order)
        )
        level = longer.join(
            shorter.toDF("language", "suffix", "lower"), ["language", "suffix"]
        )
        entries.append(level.select("language", "gram", gain))
    return union_by_name(entries)


def _hash_ngrams(ngrams: np.ndarray, languages: np.ndarray | int) -> np.ndarray:
    return mix64(mix64(ngrams).view(np.int64) ^ languages).view(np.int64)


def _pack_weights(entries: pa.RecordBatch) -> Columns:
    hashes = _hash_ngrams(entries["gram"].to_numpy(), entries["language"].to_numpy())
    sort_idx = np.argsort(hashes)
    return (
        entries["part"][:1],
        [hashes[sort_idx]],
        [entries["weight"].to_numpy()[sort_idx]],
    )


def _iter_ngrams_by_language(
    texts: pa.Array, languages: pa.Array, order: int
) -> Iterator[tuple[int, np.ndarray, Ragged]]:
    """Yield each language, its row indices, and the n-grams ending at each byte and end symbol."""
    for language in np.unique(languages):
        row_indices = np.flatnonzero(languages.to_numpy() == language)
        data = to_utf8_bytes(texts.take(row_indices))
        offsets = sizes_to_offsets(data.sizes + 1)
        symbols = np.insert(data.values.astype(np.int64) + 1, data.offsets[1:], _END)
        ngrams, start_padding = symbols, 0
        for _ in range(1, order):
            ngrams = np.roll(ngrams, 1)
            start_padding = start_padding << _BITS_PER_SYMBOL | _START
            ngrams[offsets[:-1]] = start_padding
            ngrams = ngrams << _BITS_PER_SYMBOL | symbols
        yield language, row_indices, Ragged(ngrams, offsets)


def _count(parts: Iterator[Sequence[pa.Array]], order: int) -> Iterator[Columns]:
    """Pre-aggregate n-gram counts within a task, flushing whenever the buffer exceeds its limit."""
    buffer, buffer_size = {}, 0
    for texts, languages in parts:
        for language, _, ngrams in _iter_ngrams_by_language(texts, languages, order):
            buffer.setdefault(language, []).append(
                np.unique(ngrams.values, return_counts=True)
            )
            buffer_size += len(buffer[language][-1][0])
        if buffer_size > _COUNTS_PER_TASK:
            yield from _merge_counts(buffer)
            buffer, buffer_size = {}, 0
    yield from _merge_counts(buffer)


def _merge_counts(
    buffer: dict[int, list[tuple[np.ndarray, np.ndarray]]],
) -> Iterator[Columns]:
    for language, partial_counts in buffer.items():
        ngrams, counts = map(np.concatenate, zip(*partial_counts))
        sort_idx = np.argsort(ngrams)
        run_starts = run_offsets(ngrams[sort_idx])[:-1]
        totals = np.add.reduceat(counts[sort_idx], run_starts)
        yield np.full(len(run_starts), language), ngrams[sort_idx[run_starts]], totals


def _sum_weights(
    texts: pa.Array, languages: pa.Array, order: int, shard: Broadcast
) -> Columns:
    hashes, weights = shard.value
    sizes, totals = np.zeros((2, len(texts)), np.int64)
    for language, row_indices, ngrams in _iter_ngrams_by_language(
        texts, languages, order
    ):
        # Look up only the distinct n-grams of each order, and propagate sums to the next order up.
        levels, distinct = [], ngrams.values
        for length in range(order, 0, -1):
            codes, distinct = pd.factorize(
                distinct & 2 ** (_BITS_PER_SYMBOL * length) - 1
            )
            levels.append((codes, distinct))
        sums = np.zeros(len(distinct), np.int64)
        for codes, distinct in reversed(levels):
            for entries in distinct, ~(distinct >> _BITS_PER_SYMBOL):
                # Search in hash order so that memory access is sequential rather than random.
                query_hashes = _hash_ngrams(entries, language)
                sort_idx = np.argsort(query_hashes)
                match_idx = find_sorted(hashes, query_hashes[sort_idx])
                sums[sort_idx[match_idx >= 0]] += weights[match_idx[match_idx >= 0]]
            sums = sums[codes]
        sizes[row_indices], totals[row_indices] = ngrams.sizes, ngrams.sums(sums)
    return sizes, totals
