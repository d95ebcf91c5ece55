import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm import minhash, queries
from tillhouse.llm.frames import read_table


def shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicate_groups(rows):
    doc_shingles = [(row[0], shingles(row[1])) for row in rows]
    groups = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (id_a, set_a), (id_b, set_b) in combinations(doc_shingles, 2):
        overlap = len(set_a & set_b)
        if (
            None not in (id_a, id_b)
            and 0 < 3 * (len(set_a) + len(set_b) - overlap) <= 4 * overlap
        ):
            low, high = sorted([groups[id_a], groups[id_b]])
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return sort_rows(
        (n, len(shingle_set), groups[n], groups[n] == n)
        for n, shingle_set in doc_shingles
    )


def make_near_duplicate_rows():
    """Generate near duplicates with shuffled IDs and similarities around the threshold."""
    rng, texts = random.Random(3), []
    for seed in range(6):
        versions = [generate_text(seed, 110).split()]
        for _ in range(25):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = generate_text(
                    rng.random(), 1, "south"
                )
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        f"{generate_text('passage', 60)} {generate_text(('own', n), 12)}"
        for n in range(40)
    ]
    return list(zip(rng.sample(range(-50, 800), len(texts)), texts))


@pytest.mark.parametrize(
    "banding", [minhash.LshConfig(), minhash.LshConfig(hashes_per_half=1)]
)
def test_groups_match_brute_force(spark, odd_rows, banding, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_SHINGLES", 5000)
    rows = [
        *make_near_duplicate_rows(),
        *odd_rows,
        (910, ""),
        (None, generate_text(0, 110)),
        (911, generate_text("other", 30)),
    ]
    rows += [
        (920, "Two Words"),
        (921, "two\twords "),
        (922, "two words É"),
        (923, "two words é"),
    ]
    rows += [
        (930, generate_text("edge", 44)),
        (931, generate_text("edge", 34)),
        (932, generate_text("edge", 26)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "halves", "component_id"
    )
    assert collect_sorted_rows(
        minhash.find_near_duplicate_groups(docs, banding)
    ) == brute_force_duplicate_groups(rows)


def test_finds_pairs_not_involving_first_bucket_member(spark):
    single_bucket_config = minhash.LshConfig(half_keys=1, hashes_per_half=0)
    docs = make_documents_df(spark, make_near_duplicate_rows())
    assert collect_sorted_rows(
        minhash.find_near_duplicate_groups(docs, single_bucket_config)
    ) == brute_force_duplicate_groups(make_near_duplicate_rows())


def test_half_key_collision_rate_matches_independent_hashes():
    banding = minhash.LshConfig()
    keys = [
        np.array(
            banding.sketch(pa.array([generate_text(n, n_words) for n in range(3000)]))[
                2
            ].to_pylist()
        )
        for n_words in (44, 34)
    ]
    collisions = (keys[0] == keys[1]).reshape(3000, 2, banding.half_keys)
    assert collisions.mean() == pytest.approx(0.75**3, abs=0.01)
    assert collisions.any(2).all(1).mean() > 0.998 and banding.recall(0.75) > 0.9996


def test_keeps_one_row_per_duplicate_group(spark):
    duplicates = [
        (n, generate_text("hot", 80) + " again" * (n % 2)) for n in range(5, 400)
    ]
    docs = make_documents_df(
        spark,
        [*duplicates, duplicates[0], (1, None), (2, None), (3, generate_text(1, 9))],
    )
    docs = with_conflicting_columns(docs, "content", "component_id")
    deduplicated_df = minhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(1,), (2,), (3,), (5,)]


def test_empty_input_returns_no_groups(spark):
    assert minhash.find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    rows = read_table(spark, sf_dir, "documents").collect()
    assert collect_sorted_rows(
        queries.document_groups(spark, sf_dir)
    ) == brute_force_duplicate_groups(rows)
