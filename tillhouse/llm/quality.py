"""Quality filters based on word count, repetition and per-language perplexity bounds.

Under a language model, garbled text has higher perplexity than prose, while boilerplate and keyword
stuffing have lower perplexity. Perplexity is normalized by the number of words containing a letter
or digit, so stray symbols raise it instead of diluting it. Each language's bounds come from the
median and quartiles of its documents, so the filter rejects outliers rather than a fixed fraction.

A model fitted on the corpus it scores has seen every text, so a long text in a foreign script gets
an artificially low perplexity. To catch those as well, fit the model on trusted documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    median,
    percentile,
    sqrt,
    struct,
)

from tillhouse.llm.arrays import (
    Ragged,
    mix64,
    concat_ranges,
    run_offsets,
    to_utf8_bytes,
)
from tillhouse.llm.frames import Columns, materialize, with_arrow_columns
from tillhouse.llm.ngrams import NgramModel, log_probabilities, text_key
from tillhouse.llm.words import IS_WORD_BYTE, span_hashes, window_hashes, word_spans
from tillhouse.operators.joins import lookup

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_REPEAT_WINDOW = 5
_IS_SYMBOL = np.isin(np.arange(256), [*b"#*$%&|<>"])
_IS_WORD_CHAR_START = IS_WORD_BYTE & (np.arange(256) >> 6 != 2)
_IS_LEXICAL = np.array([bytes([byte]).isalnum() or byte > 127 for byte in range(256)])
# Kana and ideographs (U+3000 to U+9FFF) are written without spaces, so each counts as a word.
_IS_IDEOGRAPH_START = np.isin(np.arange(256), range(0xE3, 0xEA))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.1


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel,
    *,
    below: float = 5.0,
    above: float = 5.0,
    min_documents: int = 20,
) -> DataFrame:
    """Return quality metrics and a pass/fail flag for every row of ``docs``.

    Reads ``doc_id``, ``text`` and ``lang``. The metrics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines that duplicate an earlier line) and ``n_repeat_words``
    (words in 5-grams that occur more than once). ``base_failed`` flags rows with fewer than 10
    words or more than 20% repeated words. Any other row is ``kept`` if its ``log_perplexity`` is
    between ``band_low`` and ``band_high``, inclusive.

    ``below`` and ``above`` set the bounds in robust standard deviations from the language's median.
    The band widens for shorter-than-typical texts, whose perplexity is noisier. A language with
    fewer than ``min_documents`` rows passing the base checks has null bounds, which reject nothing.

    A null text has no words, and a null language forms its own group. Rows with null or duplicate
    ids are each evaluated and each contribute to the bands. Empty input returns no rows.
    """
    schema = ", ".join(f"{name} long" for name in (*_COUNT_COLUMNS, "length"))
    counts = with_arrow_columns(
        docs.select(text_key(), "text"), _count, ["text"], schema
    ).drop("text")
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    derived_columns = {
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        "log_perplexity": -col("log_probability") / col("length"),
        "language": struct("key.lang"),
    }
    scored = materialize(
        lookup(counts, log_probabilities(docs, model), "key").withColumns(
            derived_columns
        )
    )
    spread = col("spread") * sqrt(greatest(col("usual_length") / col("length"), lit(1)))
    low = col("median") - below * spread
    high = col("median") + above * spread
    in_band = coalesce(col("log_perplexity").between(low, high), lit(True))
    return lookup(
        scored, _compute_perplexity_bands(scored, min_documents), "language"
    ).select(
        "key.doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & in_band).alias("kept"),
        "log_perplexity",
        low.alias("band_low"),
        high.alias("band_high"),
    )


def _compute_perplexity_bands(scored: DataFrame, min_documents: int) -> DataFrame:
    """Compute each language's median log perplexity, robust spread and typical text length.

    Rounding the logarithms keeps cardinality low, so exact percentiles need only a histogram.
    """
    quartiles = percentile(F.round("log_perplexity", 2), [0.25, 0.5, 0.75])
    spread = greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(_MIN_SPREAD))
    return (
        scored.filter(~col("base_failed"))
        .groupBy("language")
        .agg(
            count("*").alias("documents"),
            quartiles[1].alias("median"),
            spread.alias("spread"),
            exp(median(F.round(log("length"), 1))).alias("usual_length"),
        )
        .filter(col("documents") >= min_documents)
    )


def _count(texts: pa.Array) -> Columns:
    data = to_utf8_bytes(texts)
    starts, lengths = word_spans(data)
    word_hashes = Ragged(
        span_hashes(data.values, starts.values, lengths), starts.offsets
    )
    is_lexical = np.logical_or.reduceat(_IS_LEXICAL.take(data.values), starts.values)
    return (
        word_hashes.sizes,
        data.sums(_IS_WORD_CHAR_START.take(data.values)),
        data.sums(_IS_SYMBOL.take(data.values)),
        [
            _count_duplicate_lines(text or b"")
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        _count_repeated_words(word_hashes),
        word_hashes.sums(is_lexical)
        + data.sums(_IS_IDEOGRAPH_START.take(data.values))
        + 1,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    windows = window_hashes(word_hashes, _REPEAT_WINDOW)
    window_rows = windows.owners()
    keys = windows.values + mix64(window_rows)
    order = np.argsort(keys)
    counts = np.diff(run_offsets(keys[order]))
    starts = concat_ranges(word_hashes.offsets[:-1], windows.sizes)[
        order[(counts > 1).repeat(counts)]
    ]
    is_repeated = np.zeros(len(word_hashes.values), bool)
    is_repeated[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return word_hashes.sums(is_repeated)
