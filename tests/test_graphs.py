from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from tests.support.feeds import make_card, frame, make_line, make_product
from tests.support.results import collect_by_key, rows
from tillhouse.operators.graphs import (
    find_article_roots,
    connected_components,
    build_identity_groups,
)
from tillhouse.sources.literals import create_literal_df

pytestmark = pytest.mark.usefixtures("spark")


def make_shuffled_names(count):
    return Random(5).sample([f"n{number:03}" for number in range(count)], count)


def test_connected_components_match_naive_set_merging(spark):
    names, rng = make_shuffled_names(400), Random(6)
    edges = [
        *pairwise(names[:150]),
        *((names[150], other) for other in names[150:250]),
        *(rng.sample(names[250:], 2) for _ in range(90)),
    ]
    components = {name: {name} for name in names}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    expected = {
        name: min(members)
        for name, members in components.items()
        if name != min(members)
    }
    result_df = connected_components(
        create_literal_df(spark, edges * 2, "one string, other string")
    )
    assert collect_by_key(result_df, "node", "leader") == expected


def test_identity_group_sales_are_not_double_counted():
    pairs = [("C1", "Bob"), ("X1", "Cy"), ("C2", "Cy"), ("C2", "Ann"), ("C3", "Dee")]
    pairs += [(None, "Eve"), (None, "Dee"), ("C4", None)]
    lines = [
        make_line(card="1"),
        make_line(card="2"),
        make_line(card="2"),
        make_line(card="3", customer_sk=-1),
    ]
    card_map_df = frame("card_map", [make_card(*pair) for pair in pairs])
    groups_df = build_identity_groups(frame("txn_lines", lines), card_map_df)
    assert rows(groups_df) == [
        *((name, "Ann", 3, 2, 3) for name in ("Ann", "Bob", "Cy")),
        ("Dee", "Dee", 1, 1, 0),
        ("Eve", "Eve", 1, 0, 0),
    ]


def test_article_roots_match_naive_traversal():
    names, rng = make_shuffled_names(300), Random(8)
    parents = dict(pairwise(names[:70])) | {names[70]: names[70]}
    for cycle in (names[71:73], names[73:76], names[76:84], names[84:105]):
        parents |= dict(pairwise([*cycle, cycle[0]]))
    parents |= {names[n]: names[rng.randrange(60, n)] for n in range(105, 290)}

    def walk_to_root(article):
        path = [article]
        while parents.get(path[-1], path[-1]) not in path:
            path.append(parents[path[-1]])
        cycle = path[path.index(parents.get(path[-1], path[-1])) :]
        return min(cycle), path.index(min(cycle)), len(cycle) > 1

    articles = names[::2] + names[70:105]
    traversals = {article: walk_to_root(article) for article in articles}
    family_sizes = Counter(root for root, _, _ in traversals.values())
    edges = [*parents.items(), (names[0], "z"), (names[0], None), (None, names[0])]
    result_df = find_article_roots(
        frame(
            "product_master",
            [make_product(n, name) for n, name in enumerate([*articles, None])],
        ),
        frame(
            "price_family",
            [{"item_no": child, "master_article": parent} for child, parent in edges],
        ),
    )
    assert rows(result_df) == sorted(
        (name, *root_info, family_sizes[root_info[0]])
        for name, root_info in traversals.items()
    )


def test_without_price_families_every_article_is_a_root():
    result_df = find_article_roots(frame("product_master"), frame("price_family"))
    assert rows(result_df) == [("apples", "apples", 0, False, 1)]
