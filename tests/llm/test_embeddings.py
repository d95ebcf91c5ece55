import numpy as np
import pyarrow as pa

from tests.llm.support import sort_rows, collect_sorted_rows, with_conflicting_columns
from tillhouse.llm.embeddings import ForestConfig, find_near_duplicate_vectors
from tillhouse.sources.literals import create_literal_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    """Return random vectors with the given cosine similarities to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(noise - (noise * vectors).sum(1, keepdims=True) * vectors)
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_neighbor_counts_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(500, 24)) + 0.5)
    neighbors = rotate_vectors(base[:200], rng.uniform(0.97, 1, (200, 1)), rng)
    dense_cluster = rotate_vectors(
        base[[0] * 300], rng.uniform(0.985, 1, (300, 1)), rng
    )
    chained = rotate_vectors(neighbors[:60], 0.985, rng)
    vectors = np.vstack(
        [base, 3 * neighbors, dense_cluster, chained, base[[1] * 40]]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors))
    labels = np.arange(len(vectors)) % 2

    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    group_ids = ids
    for _ in range(20):
        group_ids = np.where(adjacency, group_ids, len(ids)).min(1)
    expected = zip(
        *(c.tolist() for c in (ids, adjacency.sum(1) - 1, group_ids, group_ids == ids))
    )

    df = create_literal_df(spark, zip(ids, vectors, labels), EMBEDDINGS_SCHEMA)
    result_df = find_near_duplicate_vectors(
        df, ForestConfig(leaf_size=32, tile_size=50)
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_pairs_at_threshold_share_a_leaf_in_deep_trees():
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1000, 64)))
    centers = pa.array([*np.zeros_like(base)])
    depths = pa.array([24] * 1000)
    base_leaves, rotated_leaves = (
        ForestConfig().route(pa.array([*vectors]), centers, depths)[0].to_pylist()
        for vectors in (base, rotate_vectors(base, 0.98, rng))
    )
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(base_leaves, rotated_leaves)])
        > 0.995
    )
    assert not any(set(a) & set(b) for a, b in zip(base_leaves, rotated_leaves[1:]))
    assert max(map(len, base_leaves)) <= 8 * 2**3


def test_invalid_rows_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 1.0], None), (31, [1.0, 1.0], None), (32, [1.0, 1.0, 0.0], 0)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (None, [1.0, 1.0], 0),
        (2, [1.0, 1.0], 0),
        (2, [1.0, 1.0], 0),
        (1, [5.0, 5.1], 0),
    ]
    df = with_conflicting_columns(
        create_literal_df(spark, rows, EMBEDDINGS_SCHEMA), "vector", "norm", "kept"
    )
    expected_similar = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (None, 0, None, True),
    ]
    assert collect_sorted_rows(find_near_duplicate_vectors(df)) == sort_rows(
        expected_singletons + expected_similar
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vectors(
        create_literal_df(spark, [], EMBEDDINGS_SCHEMA)
    ).isEmpty()
