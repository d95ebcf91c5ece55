"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The features are lexicon match densities (for a built-in list of insults, and for words and stems
learned from the labels), the proximity of matches to second-person words, and the rates of
uppercase letters, punctuation and obfuscation. Words are deobfuscated before matching.

Training is cross-fitted: each row's features come from an out-of-fold lexicon, and calibration
uses only out-of-fold margins. Scoring requires no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    sqrt,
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
from tillhouse.llm.boosting import BoostedTrees, Calibration, fit_isotonic, fit_trees
from tillhouse.llm.frames import Columns, map_batches, materialize, with_arrow_columns
from tillhouse.llm.words import span_hashes, word_spans
from tillhouse.operators.joins import lookup

# Common insults and second-person words in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch cretin dumb dumbass fuck fucking idiot idiots imbecile jerk loser losers
    moron morons pathetic scum scumbag stupid worthless
    abschaum arschloch dummkopf trottel vollidiot
    abruti connard crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil
"""
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    dein deine dich dir euch
    toi tu vous votre
    contigo eres tú usted ustedes
"""

# Leetspeak symbols and the letters they represent.
_SIGNS = b"013457@$!*"
_LETTERS_MEANT = b"oieastasiu"

_FOLDS = 5
_STEM_BYTES = (5, 7)
_NEAR_WORDS = 4
_PEAK_WORDS = 100

_IS_LETTER = np.array([bytes([byte]).isalpha() or byte > 127 for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), [*punctuation.encode()])
_DEOBFUSCATION_TABLE = np.frombuffer(bytes.maketrans(_SIGNS, _LETTERS_MEANT), np.uint8)


class Lexicon(NamedTuple):
    """Sorted hashes of words and stems, each with its weight of evidence for toxicity."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Return the weight of each term, or 0 if it is not in the lexicon."""
        return np.append(self.weights, 0)[find_sorted(self.terms, terms)]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier consisting of a learned lexicon, boosted trees and a calibrator."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def scores(self, texts: pa.Array) -> Columns:
        """Return the probability that each text is toxic."""
        return [
            self.calibration(
                self.trees.margins(extract_text_features(texts, self.lexicon))
            )
        ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` labelled documents, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Null ids and labels are skipped, null text is
    treated as empty, and identical texts are deduplicated. A document or text with conflicting
    labels is treated as toxic. The lexicon is built from the ``max_terms`` most predictive terms.
    With no training examples, every score is 0.
    """
    examples = materialize(_sample_examples(docs, labels, max_examples))
    terms, counts, totals = _count_terms(examples, max_terms)
    lexicons = [
        _build_lexicon(
            terms, counts.sum(1) - counts[:, fold], totals.sum(0) - totals[fold]
        )
        for fold in range(_FOLDS)
    ]
    featurize = partial(_out_of_fold_features, lexicons=lexicons)
    table = with_arrow_columns(
        examples, featurize, ["text", "fold"], "features array<double>"
    )
    table = table.drop("text").toArrow().sort_by("draw")
    features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(len(table), len(FEATURES))
    )
    targets = table["toxic"].to_numpy()
    folds = table["fold"].to_numpy()

    margins = np.zeros(len(features))
    for is_holdout in folds == np.arange(_FOLDS)[:, None]:
        margins[is_holdout] = fit_trees(
            features[~is_holdout], targets[~is_holdout]
        ).margins(features[is_holdout])
    lexicon = _build_lexicon(terms, counts.sum(1), totals.sum(0))
    return ToxicityModel(
        lexicon, fit_trees(features, targets), fit_isotonic(margins, targets)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``score`` and ``predicted``, which is 1 when ``score >= threshold``.

    Each score depends only on the row's full ``text``, so duplicate rows get the same score. Null
    text is treated as empty, and empty input produces empty output.
    """
    scored = with_arrow_columns(docs, model.scores, ["text"], "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


FEATURES = (
    "insult_density",
    "word_density",
    "short_stem_density",
    "long_stem_density",
    "evidence_density",
    "hit_density",
    "peak_hits",
    "distinct_hits",
    "second_person_density",
    "aimed_hit_density",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "words",
)


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    words, stems, obfuscation_counts = _extract_terms(texts)
    is_insult, is_second_person = (
        np.isin(words.values, hashes) for hashes in _WORD_LIST_HASHES
    )
    weights = [is_insult, *map(lexicon.weigh, (words.values, *stems))]
    is_hit = is_insult | (weights[1] > 0)

    # Pad the word positions between texts so that no window spans two texts.
    text_ids = words.owners()
    positions = np.arange(len(text_ids)) + text_ids * _PEAK_WORDS
    hit_pos = positions[is_hit]
    second_person_pos = positions[is_second_person]
    num_texts = len(texts)
    bounds = [
        np.searchsorted(second_person_pos, hit_pos + offset)
        for offset in (-_NEAR_WORDS, _NEAR_WORDS + 1)
    ]
    peak_hits = np.zeros(num_texts, int)
    np.maximum.at(
        peak_hits,
        text_ids[is_hit],
        hit_pos.searchsorted(hit_pos + _PEAK_WORDS) - np.arange(len(hit_pos)),
    )
    unique_indices = np.unique(
        words.values[is_hit] + mix64(text_ids[is_hit]), return_index=True
    )[1]

    raw = to_utf8_bytes(texts)
    smoothed_word_counts = words.sizes + 10
    smoothed_byte_counts = raw.sizes + 10
    densities = [words.sums(weight) / smoothed_word_counts for weight in weights]
    columns = (
        *densities,
        sum(densities),
        words.sums(is_hit) / smoothed_word_counts,
        peak_hits,
        np.bincount(text_ids[is_hit][unique_indices], minlength=num_texts),
        words.sums(is_second_person) / smoothed_word_counts,
        np.bincount(text_ids[is_hit], bounds[0] < bounds[1], num_texts)
        / smoothed_word_counts,
        raw.sums(raw.values - ord("A") < 26) / smoothed_byte_counts,
        raw.sums(_IS_PUNCTUATION.take(raw.values)) / smoothed_byte_counts,
        raw.sums(raw.values == ord("!")) / smoothed_byte_counts,
        obfuscation_counts / smoothed_word_counts,
        words.sizes,
    )
    return np.stack(columns, axis=1)


def _extract_terms(texts: pa.Array) -> tuple[Ragged, list[np.ndarray], np.ndarray]:
    """Return each text's normalized word hashes, stem hashes and obfuscated letter count."""
    text = to_utf8_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    data = text.values.copy()
    # Typographic quotes and dashes (U+2000 to U+203F) separate words, as their ASCII forms do.
    lead_indices = np.flatnonzero(data == 0xE2)
    data[lead_indices[data[lead_indices + 1] == 0x80, None] + np.arange(3)] = ord(" ")

    # A run of symbols followed by a letter is obfuscation, unless it is a mention or emphasis mark.
    symbol_indices = np.flatnonzero(_DEOBFUSCATION_TABLE.take(data) != data)
    runs = run_offsets(symbol_indices - np.arange(len(symbol_indices)))
    run_starts = symbol_indices[runs[:-1]]
    run_ends = symbol_indices[runs[1:] - 1]
    is_markup = ~_IS_LETTER[data[run_starts - 1]] & np.isin(data[run_starts], [*b"@!*"])
    symbol_indices = symbol_indices[
        (_IS_LETTER[data[run_ends + 1]] & ~is_markup).repeat(np.diff(runs))
    ]
    data[symbol_indices] = _DEOBFUSCATION_TABLE[data[symbol_indices]]
    triples = np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    repeat_indices = np.unique(
        triples[_IS_LETTER[data[triples]] & (data[triples] < 128), None] + [1, 2]
    )
    offset_shifts = np.searchsorted(repeat_indices, text.offsets)
    normalized = Ragged(np.delete(data, repeat_indices), text.offsets - offset_shifts)

    starts, lengths = word_spans(normalized, _IS_LETTER)
    words = span_hashes(normalized.values, starts.values, lengths)
    stems = [
        span_hashes(normalized.values, starts.values, lengths.clip(max=size)) + size
        for size in _STEM_BYTES
    ]
    obfuscation_counts = np.diff(
        np.searchsorted(symbol_indices, text.offsets) + offset_shifts
    )
    return Ragged(words, starts.offsets), stems, obfuscation_counts


_WORD_LIST_HASHES = [
    _extract_terms(pa.array([word_list]))[0].values
    for word_list in (INSULTS, SECOND_PERSON)
]


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    binary_label = (col("toxic").cast("int") > 0).cast("int")
    doc_labels = (
        labels.dropna(subset=["toxic"])
        .groupBy("doc_id")
        .agg(F.max(binary_label).alias("toxic"))
    )
    matched_labels = lookup(
        doc_labels, docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    return (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64("text"))
        .withColumn("fold", pmod("draw", _FOLDS))
    )


def _count_terms(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top terms, their document counts by fold and label, and totals over all terms."""
    cell = (2 * col("fold") + col("toxic")).alias("cell")
    postings = map_batches(
        examples.select("text", cell), _build_postings, "term long, cell int", 2**20
    )
    cells = [f"cell_{i}" for i in range(2 * _FOLDS)]
    count_exprs = (
        count_if(col("cell") == i).alias(name) for i, name in enumerate(cells)
    )
    term_counts = materialize(postings.groupBy("term").agg(*count_exprs))
    totals = np.array(
        [total or 0 for total in term_counts.agg(*map(F.sum, cells)).first()]
    )

    clean_count, toxic_count = (
        sum(map(col, cells[label::2]), lit(0)) for label in (0, 1)
    )
    expected = (clean_count + toxic_count) * float(
        totals[1::2].sum() / max(totals.sum(), 1)
    )
    residual = (toxic_count - expected) / sqrt(expected + 1)
    ranked_terms = term_counts.filter((toxic_count > 1) & (residual > 0)).orderBy(
        -residual, "term"
    )
    table = ranked_terms.limit(limit).toArrow()
    terms = table["term"].to_numpy().view(np.uint64)
    counts = np.stack([table[name].to_numpy() for name in cells], axis=1)
    order = np.argsort(terms)
    return terms[order], counts[order].reshape(-1, _FOLDS, 2), totals.reshape(_FOLDS, 2)


def _build_postings(texts: pa.Array, cells: pa.Array) -> Columns:
    """Return a (term, cell) posting for each distinct word and stem in each text."""
    words, stems, _ = _extract_terms(texts)
    terms = np.concatenate([words.values, *stems])
    text_ids = np.tile(words.owners(), 1 + len(stems))
    order = np.argsort(terms + mix64(text_ids))
    order = order[run_offsets(terms[order], text_ids[order])[:-1]]
    return terms[order].view(np.int64), cells.take(text_ids[order])


def _build_lexicon(
    terms: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Select terms that, with high confidence, are over 3x as frequent in toxic as in clean texts.

    A term's odds are derived from the Wilson lower bound of its toxic share. Its weight is the log
    of the factor by which its odds ratio, relative to all terms, exceeds that threshold.
    """
    doc_freq, z = counts.sum(1).clip(min=1), 2.0
    toxic_share = counts[:, 1] / doc_freq
    error_margin = z * np.sqrt(toxic_share * (1 - toxic_share) * doc_freq + z**2 / 4)
    lower_bound = (counts[:, 1] + z**2 / 2 - error_margin) / (doc_freq + z**2)
    odds_ratios = lower_bound / (1 - lower_bound) * (totals[0] + 1) / (totals[1] + 1)
    return Lexicon(terms[odds_ratios > 3], np.log(odds_ratios[odds_ratios > 3] / 3))


def _out_of_fold_features(
    texts: pa.Array, folds: pa.Array, lexicons: list[Lexicon]
) -> Columns:
    features = np.zeros((len(texts), len(FEATURES)))
    for fold in np.unique(folds):
        fold_indices = np.flatnonzero(folds.to_numpy() == fold)
        features[fold_indices] = extract_text_features(
            texts.take(fold_indices), lexicons[fold]
        )
    return [
        Ragged(
            features.ravel(), sizes_to_offsets([len(FEATURES)] * len(features))
        ).to_arrow()
    ]
