import random
import re

import pytest

from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tillhouse.llm import licenses


def tokens(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(25)]

    def sample_text(n_words):
        return " ".join(rng.choices(vocabulary, range(25, 0, -1), k=n_words))

    templates = [
        (f"t{n_words}", sample_text(n_words)) for n_words in (1, 2, 4, 6, 7, 10)
    ]
    rows = [(n, sample_text(n % 50)) for n in range(150)]
    expected = []
    for doc_id, content in rows:
        for start in range(0, max(len(tokens(content)) - 10, 1), 10):
            for index, (label, template) in enumerate(templates):
                template_tokens = set(tokens(template))
                containment = len(
                    template_tokens & set(tokens(content)[start : start + 20])
                ) / len(template_tokens)
                expected += [(doc_id, start, index, label, containment)] * (
                    containment >= threshold
                )
    result_df = licenses.match_templates(
        make_documents_df(spark, rows), templates, threshold
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_labels_license_phrases_and_notices(spark):
    wrapped_notice = """Permission is hereby granted, free of charge, to ANYONE obtaining a copy
        # of this software and associated documentation files"""
    rows = [
        (1, "CC_BY cc-by-NC. All  Rights\nReserved; cc"),
        (2, f"{generate_text(0, 5000)}\n{wrapped_notice} {generate_text(1, 100)}"),
        (3, "under the GNU General Public License, version 3."),
        (4, "Released under the license of ÉCC by all rights, not reserved"),
    ]
    assert collect_sorted_rows(
        licenses.scan_licenses(make_documents_df(spark, rows), threshold=0.85)
    ) == [
        (1, 9, 3, 0, 5, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (2, 5119, 0, None, None, "", "mit", 17 / 19),
        (3, 8, 1, 3, 3, "gpl", "gpl,gpl-3.0", 1.0),
        (4, 11, 0, None, None, "", "", 0.0),
    ]


def test_scans_every_edge_case_row(spark, odd_rows):
    notice = "Apache License, Version 2.0"
    rows = [*odd_rows, (None, notice), (906, notice), (906, notice)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "words", "labels", "tokens"
    )
    expected = [
        (row[0], len(tokens(row[1])), "apache-2.0" * (row[1] == notice)) for row in rows
    ]
    result_df = licenses.scan_licenses(docs)
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "labels") == sort_rows(
        expected
    )
    assert licenses.scan_licenses(make_documents_df(spark, [])).isEmpty()
