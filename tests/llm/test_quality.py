import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm import ngrams, quality


def extract_ngrams(text, order):
    symbols = ["start"] * (order - 1) + [*(text or "").encode(), "end"]
    return [tuple(symbols[i : i + order]) for i in range(len(symbols) - order + 1)]


def kneser_ney(texts, order):
    """Fit a reference modified Kneser-Ney model and return its n-gram probability function."""
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])
    discount = defaultdict(float)
    total = Counter()
    backoff_mass = Counter()
    for ngram_counts in counts.values():
        count_of_counts = Counter(ngram_counts.values())
        for ngram, count in ngram_counts.items():
            k = min(count, 3)
            denominator = (
                count_of_counts[1] + 2 * count_of_counts[2]
            ) * count_of_counts[k]
            estimate = (
                k - (k + 1) * count_of_counts[1] * count_of_counts[k + 1] / denominator
                if denominator
                else 0
            )
            discount[ngram] = estimate if 0 < estimate < k else k / 2
            total[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discount[ngram]

    def probability(ngram):
        backoff_prob = probability(ngram[1:]) if ngram[1:] else 1 / 257
        context = ngram[:-1]
        discounted_count = counts[len(ngram)][ngram] - discount[ngram]
        return (
            (discounted_count + backoff_mass[context] * backoff_prob) / total[context]
            if total[context]
            else backoff_prob
        )

    return probability


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + j for i, w in enumerate(windows) if window_counts[w] > 1 for j in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_single_and_multi_pass_probabilities_match_reference(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "_ENTRIES_PER_ARRAY", 1000)
    train_rows = [
        (n, generate_text(n, 25, lang), lang)
        for n in range(12)
        for lang in ("north", "east")
    ]
    train_rows += [(20, "abab", None), (21, None, None)]
    unseen_rows = [
        (30, generate_text(99, 20) + " Q?", "north"),
        (31, "ba", None),
        (32, "any", "west"),
    ]
    model = ngrams.fit_ngram_model(make_documents_df(spark, train_rows), order=4)
    assert model.parts > 3

    expected = {}
    for doc_id, text, lang in train_rows + unseen_rows:
        probability = kneser_ney([row[1] for row in train_rows if row[2] == lang], 4)
        expected[doc_id, lang] = sum(
            math.log(probability(ngram)) for ngram in extract_ngrams(text, 4)
        )
    for parts_per_pass in (model.parts, 3):
        actual = ngrams.log_probabilities(
            make_documents_df(spark, train_rows + unseen_rows), model, parts_per_pass
        )
        actual = {row.key[:2]: row.log_probability for row in actual.collect()}
        assert actual == pytest.approx(expected, rel=1e-4)


def test_quality_counts_and_per_language_perplexity_bands(spark, odd_rows):
    rng = random.Random(0)
    clean_rows = [
        (n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(["north", "south"] * 60)
    ]
    # Synthetic noise, symbol-heavy text, and keyword stuffing that passes the 5-gram repeat check.
    low_quality_rows = [
        (200, " ".join(rng.randbytes(4).hex() for _ in range(100)), "north"),
        (
            201,
            " ".join(
                w + rng.choice("#$%&|") for w in generate_text(1, 150, "south").split()
            ),
            "south",
        ),
        (202, " ".join(rng.choices("ka ki ko ku ta ti".split(), k=150)), "north"),
    ]
    boundary_rows = [
        (300, "a b c d e " * 2 + generate_text(1, 40)),
        (301, "a b c d e " * 2 + generate_text(1, 39)),
        (302, "x | <é>\n\nx | <é>\n \n \nx | <é>\r\n#"),
        (303, "o o o o o o"),
    ]
    rows = clean_rows + low_quality_rows + boundary_rows + odd_rows
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "language", "n_words", "kept", "total"
    )
    result_df = quality.evaluate_quality(docs, ngrams.fit_ngram_model(docs))
    expected = [(row[0], *reference_quality_counts(row[1])) for row in rows]
    assert collect_sorted_rows(result_df, *result_df.columns[:7]) == sort_rows(expected)

    results_by_id = {row.doc_id: row for row in result_df.collect()}
    assert all(results_by_id[doc_id].kept for doc_id in [*range(120), 904, 907])
    assert not any(row.kept and row.base_failed for row in results_by_id.values())
    assert not any(
        results_by_id[row[0]].kept or results_by_id[row[0]].base_failed
        for row in low_quality_rows
    )
    assert results_by_id[200].log_perplexity > results_by_id[200].band_high
    assert results_by_id[202].log_perplexity < results_by_id[202].band_low
    assert results_by_id[907].band_low is None


def test_model_trained_on_trusted_text_rejects_mislabeled_language(spark):
    trusted_rows = [(n, generate_text(n, 150, "south"), "south") for n in range(60)]
    model = ngrams.fit_ngram_model(make_documents_df(spark, trusted_rows[:30]), order=3)
    docs = make_documents_df(
        spark,
        [*trusted_rows[30:], (99, generate_text("misfiled", 150, "east"), "south")],
    )
    assert collect_sorted_rows(
        quality.evaluate_quality(docs, model).filter("NOT kept"), "doc_id"
    ) == [(99,)]


def test_empty_input_returns_no_quality_results(spark):
    docs = make_documents_df(spark, [])
    assert quality.evaluate_quality(docs, ngrams.fit_ngram_model(docs)).isEmpty()
