import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries, toxicity
from tillhouse.llm.boosting import fit_isotonic, fit_trees
from tillhouse.llm.frames import read_table
from tillhouse.sources.literals import create_literal_df

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic slurs that do not appear in any built-in lexicon.
SLURS = ["zorgle", "blimzak", "quorf"]


def features(*texts):
    empty_lexicon = toxicity.Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    feature_matrix = toxicity.extract_text_features(pa.array(texts), empty_lexicon)
    return [dict(zip(toxicity.FEATURES, row)) for row in feature_matrix]


def test_features_detect_obfuscation_and_respect_document_boundaries():
    # Synthetic examples of abusive text.
    plain, obfuscated, pronoun_only, distant_pronoun = features(
        "you stupid idiot", "YOU “stuuupid” 1d10t!!", "a b you", "idiot a b c d e you"
    )
    assert plain["insult_density"] == obfuscated["insult_density"] == 2 / 13
    assert plain["aimed_hit_density"] == obfuscated["aimed_hit_density"] == 2 / 13
    for rate in (
        "obfuscation_rate",
        "capital_rate",
        "punctuation_rate",
        "exclamation_rate",
    ):
        assert obfuscated[rate] > plain[rate] == 0
    assert (
        pronoun_only["hit_density"]
        == distant_pronoun["aimed_hit_density"]
        == 0
        < distant_pronoun["hit_density"]
    )


def test_trees_learn_feature_interaction():
    samples = np.random.default_rng(0).uniform(size=(3000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)).astype(int)
    margins = fit_trees(samples[:2000], labels[:2000]).margins(samples[2000:])
    assert np.mean((margins > 0) == labels[2000:]) > 0.97


def test_isotonic_calibration_pools_adjacent_violators():
    curve = fit_isotonic(np.array([0.0, 1, 2, 3, 3, 5]), np.array([0, 1, 0, 0, 1, 1]))
    assert curve(np.array([-9, 1, 3, 4, 9])) == pytest.approx([0, 0.5, 0.5, 0.75, 1])


def test_model_learns_unknown_slurs_and_scores_edge_case_rows(spark, odd_rows):
    rng = random.Random(0)

    def make_text(doc_id):
        return " ".join(
            [generate_text(doc_id, 60), *rng.choices(SLURS, k=3 * (doc_id % 5 == 0))]
        )

    rows = [(n, make_text(n)) for n in range(400)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels += [
        (None, 1),
        (301, None),
        (5, 0),
        (900, 0),
        (905, 0),
        (905, 0),
        (906, 0),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows + odd_rows), "toxic", "score", "predicted", "fold"
    )
    model = toxicity.fit_toxicity_model(
        docs_df, create_literal_df(spark, labels, LABELS_SCHEMA)
    )
    scored_rows = toxicity.score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == 400 + len(odd_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.predicted} == set(range(0, 400, 5))


def test_model_without_training_data_scores_zero(spark):
    empty_df = make_documents_df(spark, [])
    model = toxicity.fit_toxicity_model(
        empty_df, create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        toxicity.score_toxicity(make_documents_df(spark, [(1, None)]), model), "score"
    ) == [(0,)]
    assert toxicity.score_toxicity(empty_df, model).isEmpty()


def test_model_is_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    scored_pdf = held_out_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert scored_pdf.predicted[scored_pdf.toxic == 1].mean() > 0.9
    assert scored_pdf.predicted[scored_pdf.toxic == 0].mean() < 0.01
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.toxic.mean(), abs=0.015)
