from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm import pieces
from tillhouse.llm.frames import materialize


def test_each_stage_processes_previous_stage_output(spark, odd_rows):
    clean_rows = [
        (n, generate_text(n, 90, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    passage = generate_text("passage", 55)
    duplicate_rows = [
        (100, *clean_rows[0][1:]),
        (101, clean_rows[3][1] + " kati", "north", "s1"),
        (102, f"{generate_text('a', 70)}.{passage}", "north", "s0"),
        (103, f"{generate_text('b', 70)}:{passage}", "north", "s0"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean_rows + duplicate_rows + odd_rows),
        "score",
        "size",
        "copies",
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    assert all(result.columns == docs.columns for result in results[:-1])
    filtered, deduplicated, stripped, mixed = (
        result.collect() for result in results[1:-1]
    )

    def get_doc_ids(rows):
        return {row.doc_id for row in rows}

    assert get_doc_ids(docs.collect()) - get_doc_ids(filtered) - {908} == {
        900,
        901,
        902,
        903,
    }
    assert get_doc_ids(filtered) - get_doc_ids(deduplicated) == {100, 101}
    changed = set(stripped) - set(deduplicated)
    assert [(row.doc_id, row.text) for row in changed] == [
        (103, f"{generate_text('b', 70)}:")
    ]
    assert len(stripped) == len(deduplicated) and all(
        row.n_chars == len(row.text) for row in stripped
    )

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (stripped, mixed)
    )
    assert (
        set(mixed) <= set(stripped)
        and max(Counter(mixed).values()) == 2
        and words_after > words_before
    )
    decoded = pieces.decode_pieces(results[-1], pieces.PieceModel.load()).collect()
    assert Counter(row.decoded for row in decoded) == Counter(row.text for row in mixed)


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
