"""Language identification with a byte-level recurrent network, mean-pooled per document.

Each text is processed in full, in consecutive windows of the training sequence length. Windows
from multiple texts are batched together, so the cost per byte is no higher for very long texts
than for short ones. Inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    to_utf8_bytes,
)
from tillhouse.llm.frames import Columns, columns_except, with_arrow_columns
from tillhouse.llm.recurrent import PADDING, ByteTagger, train
from tillhouse.operators.ranking import top_n_per_group

UNDETERMINED = "und"

_WINDOW = 64
_EXCERPT_BYTES = 512
# Hash buckets per language when sampling, so that a common language does not skew a single task.
_STRATA = 128
_WINDOWS_PER_UPDATE = 48
_WINDOWS_PER_PASS = 384


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: the language labels and the byte-level tagger."""

    languages: tuple[str, ...]
    tagger: ByteTagger

    def pooled(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language and its score, the mean per-byte probability."""
        data = to_utf8_bytes(texts)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for row_ids, mask, probs in self._read(data):
            np.add.at(prob_sums, row_ids, (probs * mask[:, None]).sum(0).T)
        labels = np.where(data.sizes > 0, prob_sums.argmax(1), len(self.languages))
        scores = prob_sums.max(1) / data.sizes.clip(min=1)
        return pa.array([*self.languages, UNDETERMINED]).take(labels), scores.round(
            5
        ).clip(0, 1)

    def spans(self, texts: pa.Array) -> Columns:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        data = to_utf8_bytes(texts)
        batch_labels = [
            probs.argmax(1).T[mask.T] for _, mask, probs in self._read(data)
        ]
        labels = np.concatenate([np.zeros(0, int), *batch_labels])
        row_ids = data.owners()
        boundaries = run_offsets(labels, row_ids)
        starts = boundaries[:-1]
        span_languages = pa.array(self.languages, pa.string()).take(labels[starts])
        spans = pa.StructArray.from_arrays(
            [
                starts - data.offsets[row_ids[starts]],
                np.diff(boundaries),
                span_languages,
            ],
            ["start", "length", "lang"],
        )
        return [Ragged(spans, np.searchsorted(starts, data.offsets)).to_arrow()]

    def _read(
        self, data: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        window_counts = -(-data.sizes // _WINDOW)
        row_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = data.offsets[row_ids] + _WINDOW * concat_ranges(0, window_counts)
        for batch_start in range(0, len(starts), _WINDOWS_PER_PASS):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_PASS)
            windows = _extract_windows(
                data.values, starts[batch], data.offsets[row_ids[batch] + 1]
            )
            yield row_ids[batch], windows != PADDING, self.tagger.probabilities(windows)


def fit_language_model(
    docs: DataFrame,
    *,
    per_language: int = 1024,
    max_examples: int = 50_000,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no language or no letters.

    The training sample takes one 512-byte excerpt from each of up to ``per_language`` texts per
    language (rounded up to a multiple of 128), capped at ``max_examples`` in total. Texts and
    excerpts are selected by a hash of the text, independent of row order, and identical excerpts
    are deduplicated. With no training examples, the model has no languages.
    Increase ``units`` and ``steps`` for more than about ten languages.
    """
    data = col("text").cast("binary")
    text_hash = xxhash64(lit(seed), "text")
    start = pmod(text_hash, greatest(length(data) - _EXCERPT_BYTES + 1, lit(1))).cast(
        "int"
    )
    excerpts_df = docs.filter(isnotnull("lang") & _has_letter()).select(
        struct("lang", pmod(text_hash, _STRATA)).alias("stratum"),
        text_hash.alias("draw"),
        substring(data, start + 1, _EXCERPT_BYTES).alias("excerpt"),
    )
    ranked_df = top_n_per_group(
        excerpts_df, "stratum", ["draw"], -(-per_language // _STRATA), "rank"
    )
    sample_df = ranked_df.orderBy("rank", "draw", "stratum").limit(max_examples)
    sample = sorted(set(sample_df.select("stratum.lang", "excerpt").collect()))

    languages, counts = np.unique([row.lang for row in sample], return_counts=True)
    rng = np.random.default_rng(seed)
    tagger = ByteTagger.initial(units, len(languages), rng)
    if len(languages) > 1:
        examples = to_utf8_bytes(pa.array([row.excerpt for row in sample], pa.binary()))
        train(tagger, _sample_batches(examples, counts, rng), steps, rate=0.03)
    return LanguageModel(tuple(languages.tolist()), tagger)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``, replacing any columns with those names.

    Each row is classified on its ``text`` alone and yields one output row; ties are broken
    alphabetically by language. Texts that are null or have no letters get ``und`` and a score of 0,
    as do all texts if the model has no languages. Long texts are not truncated, and empty input
    returns no rows.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    return with_arrow_columns(
        docs,
        model.pooled,
        [_classifiable_text(model)],
        "lang_pred string, score double",
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, the byte ranges of each language. It is empty for ``und`` texts."""
    schema = "lang_spans array<struct<start: long, length: long, lang: string>>"
    return with_arrow_columns(docs, model.spans, [_classifiable_text(model)], schema)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose text contains a letter and has a language score of at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only the letter check applies.
    """
    classifiable_df = docs.filter(_has_letter())
    if not model.languages:
        return classifiable_df
    packed_df = classifiable_df.select(
        "text", struct(*columns_except(classifiable_df)).alias("row")
    )
    return (
        identify_languages(packed_df, model)
        .filter(col("score") >= min_score)
        .select("row.*")
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _classifiable_text(model: LanguageModel) -> Column:
    return when(_has_letter() & lit(bool(model.languages)), col("text"))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(_WINDOW)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )


def _sample_batches(
    examples: Ragged, class_counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random windows, uniform over languages; a quarter are truncated to mimic short texts."""
    class_offsets = sizes_to_offsets(class_counts)
    sizes = examples.sizes
    while True:
        labels = rng.integers(len(class_counts), size=_WINDOWS_PER_UPDATE)
        rows = class_offsets[labels] + rng.integers(class_counts[labels])
        lengths = rng.integers(4, 4 * _WINDOW, len(rows)).clip(
            max=sizes[rows].clip(max=_WINDOW)
        )
        starts = examples.offsets[rows] + rng.integers(sizes[rows] - lengths + 1)
        yield _extract_windows(examples.values, starts, starts + lengths), labels
