import os
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tillhouse.llm import pieces, queries

TEXTS = st.lists(
    st.text() | st.text("ab  the\n=-é▁梦1", max_size=200), min_size=1, max_size=5
)


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def encode(model, texts, dropout):
    return model.encode(pa.array(texts), pa.array(range(len(texts))), dropout)[0]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_token_ids_match_sentencepiece_without_dropout(model, library, texts):
    texts = [text.replace("▁", "") for text in texts]
    texts += [" " * 99 + "the" * 70, generate_text(1, 50, "east")]
    assert encode(model, texts, 0).to_pylist() == library.encode(texts, num_threads=1)


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from([0.1, 0.6, 1]))
def test_round_trip_is_lossless_with_dropout(model, library, texts, dropout):
    ids = encode(model, texts, dropout)
    assert (
        model.decode(ids)[0].to_pylist()
        == texts
        == [*map(library.decode, ids.to_pylist())]
    )


def test_short_and_long_units_skip_the_same_merges(model, monkeypatch):
    texts = [
        generate_text(1, 300, "south"),
        "a" * 60 + " " * 40 + "internationalization",
    ]
    expected = encode(model, texts, 0.3)
    monkeypatch.setattr(pieces, "_UNIT_WIDTHS", (1,))
    assert encode(model, texts, 0.3) == expected


def test_dropout_token_count_matches_sentencepiece_sampling(model, library):
    text = (
        "The international committee published another recommendation yesterday. "
        * 2000
    )
    sampled_ids = library.encode(text, enable_sampling=True, alpha=0.2)
    assert len(encode(model, [text], 0.2)[0]) == pytest.approx(
        len(sampled_ids), rel=0.03
    )
    assert len(encode(model, [text], 1)[0]) == len(text) + 1


def test_segmentation_depends_on_seed_and_doc_id_not_partitioning(spark, model):
    docs = make_documents_df(spark, [(n, generate_text(0, 80)) for n in range(6)])

    def collect_token_ids(df, seed):
        return collect_sorted_rows(
            pieces.encode_pieces(df, model, seed=seed), "doc_id", "token_ids"
        )

    baseline = collect_token_ids(docs, 0)
    assert len({tuple(ids) for _, ids in baseline}) == 6
    assert (
        baseline
        == collect_token_ids(docs.repartition(2), 0)
        != collect_token_ids(docs, 1)
    )


def test_round_trip_preserves_edge_case_rows(spark, model, odd_rows):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*odd_rows, (1, "a" * 50_000)]), "token_ids", "decoded"
    )
    actual = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    assert len(actual) == len(odd_rows) + 1
    assert all(row.decoded == row.text for row in actual)
    assert {row.text: row.token_ids for row in actual if not row.text} == {
        None: None,
        "": [],
    }
    assert pieces.encode_pieces(make_documents_df(spark, []), model).isEmpty()


def test_sample_corpus_round_trip_is_lossless(spark, data_root):
    result_df = queries.piece_round_trips(spark, str(data_root / "sf0.001"))
    assert collect_sorted_rows(result_df, "lossless") == [(True,)] * 200


def test_round_trip_uses_one_python_worker_per_task(spark, tmp_path):
    make_documents_df(spark, [(1, generate_text(1, 30))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.piece_round_trips(spark, str(tmp_path))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"\w+EvalPython|\w+In(?:Arrow|Pandas)", plan) == [
        "ArrowEvalPython"
    ]
    assert collect_sorted_rows(result_df, "lossless") == [(True,)]


def test_dataframe_decoding_matches_arrow_batch_decoding(spark, model):
    # Synthetic input covering invalid UTF-8, control IDs, nulls and every ID in the vocabulary.
    boundary_bytes = (
        b" \n\0a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    )
    candidate_ids = [None, 0, 1, 2, *model.byte_ids[[*boundary_bytes]].tolist()]
    rng = random.Random(0)
    ids = [None, [], [*range(len(model.surfaces))]]
    ids += [rng.choices(candidate_ids, k=rng.randint(1, 12)) for _ in range(3000)]
    df = spark.createDataFrame(enumerate(ids), "row long, token_ids array<int>")
    expected = enumerate(model.decode(pa.array(ids))[0].to_pylist())
    assert collect_sorted_rows(
        pieces.decode_pieces(df, model), "row", "decoded"
    ) == sort_rows(expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_out_of_vocabulary_id_raises(spark, model, set_conf, ansi):
    set_conf({"spark.sql.ansi.enabled": ansi})
    for token_id in (-1, len(model.surfaces), 2**32 + 500):
        df = spark.range(1).selectExpr(f"array({token_id}) AS token_ids")
        with pytest.raises(
            SparkRuntimeException, match=f"no piece has the id {token_id}"
        ):
            pieces.decode_pieces(df, model).collect()
