from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm import mixing


def water_fill(sizes, weights, budget):
    targets, remaining_sources = {}, set(sizes)
    while remaining_sources:
        level = (budget - sum(targets.values())) / sum(
            weights[s] for s in remaining_sources
        )
        capped = {s for s in remaining_sources if level * weights[s] > 2 * sizes[s]}
        targets |= {
            s: min(level * weights[s], 2 * sizes[s])
            for s in capped or remaining_sources
        }
        remaining_sources -= targets.keys()
    return targets


def test_sources_meet_water_filling_targets(spark, odd_rows):
    doc_counts = {
        "Zed": 40,
        "big": 900,
        "mid": 260,
        "é": 120,
        "￮": 70,
        "\U0001f600": 200,
    }
    rows = [
        (n, generate_text((source, n), 5 + n % 40), "north", source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    docs = make_documents_df(spark, [*rows, *odd_rows, (1, "", "north", "void")])
    docs = with_conflicting_columns(docs, "size", "Target", "seed", "draw", "last_draw")
    plan = mixing.plan_mix(docs, mixing.round_robin_weights([5, 2, 1]))
    repetitions_df = mixing.with_repetitions(docs, plan)
    assert (
        "Python" not in repetitions_df._jdf.queryExecution().executedPlan().toString()
    )

    rows_by_source = defaultdict(list)
    for row in repetitions_df.collect():
        assert (
            row.size == len(split_words(row.text))
            and row.taken == row.copies * row.size
        )
        rows_by_source[row.source].append(row)
    sources = [*sorted(rows_by_source.keys() - {None}), None]
    sizes = {name: sum(row.size for row in rows_by_source[name]) for name in sources}
    targets = water_fill(
        sizes, dict(zip(sources, [5, 2, 1] * 3)), 1.5 * sum(sizes.values())
    )
    for name, source_rows in rows_by_source.items():
        assert source_rows[0].source_size == sizes[name]
        assert source_rows[0].target == pytest.approx(targets[name])
        assert (
            abs(sum(r.taken for r in source_rows) - targets[name])
            <= max(r.size for r in source_rows) / 2
        )
        copies = [row.copies for row in source_rows]
        assert max(copies) <= 2 and max(copies) - min(copies) <= 1

    mixed_df = mixing.mix_documents(docs, plan)
    assert mixed_df.columns == docs.columns
    expected = Counter(
        r.text
        for group in rows_by_source.values()
        for r in group
        for _ in range(r.copies)
    )
    assert Counter(row.text for row in mixed_df.collect()) == expected


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 9), "north", "ab"[n % 2]) for n in range(200)]
    )

    def sample_documents(df, seed):
        plan = mixing.plan_mix(
            df, mixing.named_weights({"a": 1}), budget=0.25, seed=seed
        )
        return collect_sorted_rows(mixing.mix_documents(df, plan), "source", "doc_id")

    baseline = sample_documents(docs, 0)
    assert [source for source, _ in baseline] == ["a"] * 50
    assert (
        baseline
        == sample_documents(docs.repartition(5), 0)
        != sample_documents(docs, 1)
    )


def test_unreachable_budget_is_capped_at_max_epochs(spark):
    docs = make_documents_df(spark, [(1, "a b", "north", "x"), (2, "c", "north", None)])
    plan = mixing.plan_mix(
        docs, mixing.named_weights({"x": 1, None: 9}), budget=5, max_epochs=3
    )
    assert collect_sorted_rows(
        mixing.with_repetitions(docs, plan), "doc_id", "taken"
    ) == [(1, 6), (2, 3)]


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents_df(spark, [])
    plan = mixing.plan_mix(docs, mixing.round_robin_weights([1]))
    assert mixing.mix_documents(docs, plan).isEmpty()
