import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tillhouse.llm import token_counts
from tillhouse.llm.frames import materialize
from tillhouse.llm.token_counts import (
    PRE_TOKEN_PATTERN,
    TokenCounter,
    apply_edits,
    index_tokens,
)
from tillhouse.sources.literals import create_literal_df

EDITS_SCHEMA = "doc_id long, seq int, start long, deleted int, inserted string"
SNIPPETS = st.text("ab's l  \n\t1,.é中。\x1c ", max_size=40)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.load()


@pytest.fixture(scope="module")
def fine_counter(counter):
    return TokenCounter(counter.ranks, segment_chars=2)


@pytest.fixture(scope="module")
def count(counter):
    ranks = counter.ranks
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@settings(deadline=None, database=None, max_examples=400)
@given(
    SNIPPETS,
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 15), SNIPPETS), max_size=8),
)
def test_incremental_count_matches_full_recount_after_each_edit(
    fine_counter, count, text, edits
):
    total, *tree = token_counts._build_token_trees(pa.array([text]), fine_counter)
    assert total[0] == count(text)
    for start, deleted, inserted in edits:
        edit = [[{"start": start, "deleted": deleted, "inserted": inserted}]]
        columns = map(pa.array, ([text], *tree, edit))
        edited, total, *tree, _ = token_counts._apply_batch_edits(
            *columns, counter=fine_counter
        )
        text = text[:start] + inserted + text[start + deleted :]
        assert (edited[0], total[0]) == (text, count(text))


def test_counts_tokens_in_long_whitespace_runs(counter, count):
    texts = [
        "a" + " " * 3000 + "b" + " \n" * 900 + "c",
        "\n" * 1000 + "d",
        "\x1c" + "\n" * 1001,
    ]
    totals, *_ = token_counts._build_token_trees(
        pa.array([*texts, " " * 1_200_000]), counter
    )
    assert totals == (*map(count, texts), 1_200_000)


def test_materialized_index_reencodes_only_edited_segments(spark, counter, count):
    text = generate_text(0, 20_000)
    index_df = index_tokens(make_documents_df(spark, [(1, text), (2, text)]), counter)
    for start in (50_000, 7):
        edits_df = create_literal_df(
            spark, [(1, 0, start, 9, "<|endoftext|>")], EDITS_SCHEMA
        )
        index_df = apply_edits(materialize(index_df), edits_df, counter)
        edited, unchanged = index_df.orderBy("doc_id").collect()
        assert edited.text[start:].startswith("<|endoftext|>")
        assert edited.n_tokens == count(edited.text) and 0 < edited.n_reencoded < 600
        assert (unchanged.text, unchanged.n_tokens, unchanged.n_reencoded) == (
            text,
            count(text),
            0,
        )


def test_handles_edge_case_rows_and_edits(spark, counter, count, odd_rows):
    edits = [
        (900, 1, 5, 5, "new"),
        (900, 1, 5, 5, "new"),
        (900, None, None, None, "old "),
        (901, 1, -4, -1, "b"),
        (901, 1, -4, -1, "a"),
        (903, 0, 2, 999, None),
        (905, 0, 0, 9999, "both"),
        (None, 0, 0, 9, "lost"),
        (77, 0, 0, 0, "unknown"),
    ]
    docs_df = make_documents_df(spark, [*odd_rows, (1, "a" * 100_000)])
    index_df = index_tokens(
        with_conflicting_columns(docs_df, "edits", "n_tokens", "n_reencoded"), counter
    )
    result_rows = apply_edits(
        index_df, create_literal_df(spark, edits, EDITS_SCHEMA), counter
    ).collect()
    edited_texts = {900: "old new", 901: "ba", 903: "12", 905: "both"}
    expected = [
        (n, edited_texts.get(n, text))
        for n, text in collect_sorted_rows(docs_df, "doc_id", "text")
    ]
    assert sorted(((row.doc_id, row.text) for row in result_rows), key=repr) == expected
    assert all(row.n_tokens == count(row.text) for row in result_rows)


def test_applies_large_edit_log_in_multiple_passes(spark, counter, count):
    rng = random.Random(0)
    texts = {doc_id: generate_text(doc_id, 300) for doc_id in (1, 2, 3, 4, None)}
    index_df = index_tokens(
        with_conflicting_columns(
            make_documents_df(spark, texts.items()), "edit", "portion"
        ),
        counter,
    )
    edits = [
        (doc_id, seq, rng.randrange(1000), rng.randrange(9), generate_text(seq, 2))
        for doc_id, n_edits in ((1, 101), (2, 51), (3, 7))
        for seq in range(n_edits)
    ]
    for doc_id, _, start, deleted, inserted in edits:
        texts[doc_id] = (
            texts[doc_id][:start] + inserted + texts[doc_id][start + deleted :]
        )
    edits_df = create_literal_df(spark, edits[::-1] + edits[45:55], EDITS_SCHEMA)

    result_df = apply_edits(index_df, edits_df, counter, edits_per_pass=50)
    assert {row.doc_id: (row.text, row.n_tokens) for row in result_df.collect()} == {
        doc_id: (text, count(text)) for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        apply_edits(index_df, edits_df, counter)
    )


def test_empty_input_returns_no_counts(spark, counter):
    index_df = index_tokens(make_documents_df(spark, []), counter)
    assert apply_edits(
        index_df, create_literal_df(spark, [], EDITS_SCHEMA), counter
    ).isEmpty()
