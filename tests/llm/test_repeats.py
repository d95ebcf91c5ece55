import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries, repeats
from tillhouse.llm.arrays import to_utf8_bytes
from tillhouse.llm.frames import read_table
from tillhouse.llm.suffixes import extract_anchored_fragments, find_maximal_repeats


def brute_force_remove_repeats(rows, width=50):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(text for text in texts if text[0] is not None):
        for i in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[i : i + width], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if doc_id is not None and first_doc_by_window[data[i : i + width]] < doc_id:
                removal_mask[i : i + width] = b"\1" * width
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


def make_overlapping_texts(count):
    """Generate texts by concatenating slices of shared passages, periodic runs and random words."""
    rng = random.Random(5)
    passages = [
        generate_text(0, 60),
        generate_text(1, 40, "east"),
        "ab" * 150,
        "\0" * 200,
        generate_text(2, 50, "south"),
    ]

    def sample_substring():
        passage = rng.choice([*passages, generate_text(rng.random(), 30)])
        return passage[rng.randrange(80) :][: rng.randint(20, 160)]

    return [
        (rng.randrange(-9, 500), "".join(sample_substring() for _ in range(n % 6)))
        for n in range(count)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=14), min_size=1, max_size=6))
def test_maximal_repeats_match_brute_force(strings):
    occurrences = defaultdict(set)
    for row, text in enumerate(strings):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                occurrences[text[start:end]].add((row, start))

    def is_repeat_boundary(positions, shift):
        adjacent_chars = {
            f"^{strings[row]}$"[start + shift] for row, start in positions
        }
        return len(positions) > 1 and (
            len(adjacent_chars) > 1 or adjacent_chars <= set("^$")
        )

    expected = [
        (len(text), sorted(positions))
        for text, positions in occurrences.items()
        if is_repeat_boundary(positions, 0)
        and is_repeat_boundary(positions, len(text) + 1)
    ]
    is_duplicated = np.zeros(len(strings), bool)
    lengths, rows, offsets = find_maximal_repeats(
        to_utf8_bytes(pa.array(strings)), is_duplicated, 3
    )
    members = list(zip(rows.values.tolist(), offsets.tolist()))
    groups = (sorted(members[a:b]) for a, b in zip(rows.offsets, rows.offsets[1:]))
    assert sorted(zip(lengths.tolist(), groups)) == sorted(expected)


@pytest.mark.parametrize("width", [8, 21, 50])
def test_fragments_cover_each_window_once_with_consistent_anchor(width):
    texts = [text for _, text in make_overlapping_texts(150)] + [
        generate_text(3, 9000)
    ] * 2
    data = to_utf8_bytes(pa.array(texts))
    anchors, covered = {}, []
    for row, start, length, anchor in zip(*extract_anchored_fragments(data, width)):
        assert width <= length < 2 * width
        for i in range(start, start + length - width + 1):
            assert (
                anchors.setdefault(data.values[i : i + width].tobytes(), anchor)
                == anchor
            )
            covered.append((row, i - data.offsets[row]))
    window_counts = data.sizes - width + 1
    assert covered == [
        (row, i) for row, count in enumerate(window_counts) for i in range(count)
    ]


@pytest.mark.parametrize("bucket_size", [10_000, 2])
def test_repeat_removal_matches_brute_force(spark, odd_rows, bucket_size, monkeypatch):
    monkeypatch.setattr(repeats, "_TEXT_PER_SHARD", 20_000)
    boundary_text = generate_text("edge", 20)
    rows = [
        *make_overlapping_texts(200),
        *odd_rows,
        (None, generate_text(0, 60)),
        (950, generate_text("long", 40_000)),
    ]
    rows += [
        (600, boundary_text),
        (601, f"<{boundary_text[:49]}>"),
        (602, f"<{boundary_text[3:53]}>"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "spans", "kept_bytes", "prints"
    )
    result_rows = repeats.remove_repeats(docs, bucket_size=bucket_size).collect()
    actual = [
        (row.doc_id, [*map(tuple, row.removed_spans)], row.kept_bytes)
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows))


def test_group_lists_all_substring_occurrences(spark):
    passage = generate_text("shared", 40)
    texts = {n: f"{generate_text(n, n)} {passage[n * 9 :]} {n}" for n in range(1, 7)}
    groups = defaultdict(list)
    for row in repeats.find_repeat_groups(
        make_documents_df(spark, texts.items())
    ).collect():
        groups[row.group_id].append(row)
    assert max(map(len, groups.values())) == 6
    for members in groups.values():
        (substring,) = {texts[row.doc_id][row.start :][: row.length] for row in members}
        matching_doc_ids = [
            doc_id for doc_id, text in texts.items() if substring in text
        ]
        assert sorted(row.doc_id for row in members) == matching_doc_ids
        assert {row.first_doc_id for row in members} == {matching_doc_ids[0]}


def test_long_passage_forms_one_maximal_group(spark):
    passage = generate_text("shared", 200)
    rows = [(n, f"{'#' * n}{n}{passage}{n}") for n in range(3, 9)] + [
        (9, f"<{passage}|{passage}>")
    ]
    result_df = repeats.find_repeat_groups(
        make_documents_df(spark, rows), bucket_size=3
    )
    positions = [(n, n + 1) for n in range(3, 9)] + [(9, 1), (9, len(passage) + 2)]
    expected = [(3, len(passage), *position) for position in positions]
    assert (
        collect_sorted_rows(result_df, "first_doc_id", "length", "doc_id", "start")
        == expected
    )
    assert len(set(collect_sorted_rows(result_df, "group_id"))) == 1


def test_strip_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text("shared", 20)
    rows = [(1, f"ä{passage}é"), (2, f"one Ĥ{passage}è two"), (3, f" {passage}\n")]
    rows += [(4, None), (5, "")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "rest", "removed_spans"
    )
    stripped_df = repeats.strip_repeats(docs)
    assert stripped_df.columns == docs.columns
    assert collect_sorted_rows(stripped_df, "doc_id", "text") == [
        rows[0],
        (2, "one  two"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_repeats(spark):
    assert repeats.remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    rows = read_table(spark, sf_dir, "documents").collect()
    sizes = [len(row.text.encode()) for row in rows]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for size, (doc_id, spans, kept_bytes) in zip(
            sizes, brute_force_remove_repeats(rows)
        )
    ]
    assert collect_sorted_rows(queries.repeat_removal(spark, sf_dir)) == sort_rows(
        expected
    )
