import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tillhouse.llm import language, queries
from tillhouse.llm.frames import read_table
from tillhouse.llm.recurrent import PADDING, ByteTagger

EXAMPLES = [
    (n, generate_text(n, 30, lang), lang) for n in range(30) for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(make_documents_df(spark, EXAMPLES), steps=40)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    tagger = ByteTagger(
        *(array.astype(float) for array in ByteTagger.initial(3, 2, rng))
    )
    windows = np.array([[1, 2], [0, 1], [2, PADDING], [1, PADDING]])
    labels = np.array([1, 0])

    def compute_loss():
        mask = windows != PADDING
        log_probs = np.log(tagger.probabilities(windows)[:, labels, [0, 1]])
        return -((log_probs * mask).sum(0) / mask.sum(0)).mean()

    for weights, gradient in zip(tagger, tagger.gradients(windows, labels)):
        delta = 1e-6 * rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        weights -= delta


def test_accuracy_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    labeled_df = read_table(spark, sf_dir, "documents")
    held_out_df = (
        queries.language_predictions(spark, sf_dir)
        .filter("held_out")
        .join(labeled_df, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97


def test_score_and_spans_cover_every_byte(spark, model):
    north_text = generate_text("a", 3000, "north")
    east_text = " " + generate_text("b", 4000, "east")
    docs = make_documents_df(spark, [(1, north_text + east_text), (2, None)])
    prediction = language.identify_languages(docs, model).first()
    east_fraction = len(east_text.encode()) / len((north_text + east_text).encode())
    assert prediction.lang_pred == "east" and prediction.score == pytest.approx(
        east_fraction, abs=0.03
    )

    spans, null_text_spans = (
        row.lang_spans for row in language.language_spans(docs, model).collect()
    )
    assert null_text_spans == [] and sum(span.length for span in spans) == len(
        (north_text + east_text).encode()
    )
    north_bytes = sum(span.length for span in spans if span.lang == "north")
    assert north_bytes == pytest.approx(len(north_text), rel=0.02)


def test_predicts_language_for_every_edge_case_row(spark, model, odd_rows):
    docs = with_conflicting_columns(
        make_documents_df(spark, odd_rows), "Score", "lang_pred"
    )
    predictions = language.identify_languages(docs, model).collect()
    assert len(predictions) == len(odd_rows)
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES and 0 < row.score <= 1) == has_letters
        assert ((row.lang_pred, row.score) == ("und", 0)) != has_letters

    filtered_df = language.filter_by_language_score(docs, model, min_score=0.9)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} - {908} == {
        904,
        905,
        906,
        907,
        None,
    }


def test_training_ignores_row_order_and_duplicates(spark, model):
    reordered_df = make_documents_df(
        spark, [*EXAMPLES[::-1], *EXAMPLES[:7], (1, None), (2, "ka", None)]
    )
    retrained_model = language.fit_language_model(reordered_df, steps=40)
    assert all(map(np.array_equal, model.tagger, retrained_model.tagger))


def test_empty_training_set_predicts_undetermined_language(spark, model):
    empty_df = make_documents_df(spark, [])
    docs = make_documents_df(spark, [(1, "kati"), (2, "?")])
    empty_model = language.fit_language_model(empty_df)
    assert (
        collect_sorted_rows(language.identify_languages(docs, empty_model), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_rows(
        language.filter_by_language_score(docs, empty_model), "doc_id"
    ) == [(1,)]
    assert language.identify_languages(empty_df, model).isEmpty()
