import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from adloom.llm import jaccard, queries
from adloom.llm.components import connected_components
from adloom.llm.jaccard import SimilarityConfig
from adloom.sinks.scratch import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    collect_sorted,
    ngrams,
    find_near_duplicate_groups,
)


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate clusters of synthetic texts by applying successive small edits. Many share a common passage."""
    rng, texts = random.Random(seed), []
    shared_passage = [f"p{i}" for i in range(40)]
    for cluster_id in range(40):
        base_words = [
            f"w{rng.randrange(10**6)}"
            for _ in range(rng.choice([1, 4, 7, 12, 30, 66, 130]))
        ]
        variants = [base_words + shared_passage * (cluster_id % 2)]
        for _ in range(rng.choice([0, 2, 20])):
            words = list(rng.choice(variants))
            offset = rng.choice([0, 0, rng.randrange(len(base_words))])
            words[offset : offset + rng.randrange(8)] = [
                f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(8))
            ]
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


def test_sketch_distance_never_exceeds_symmetric_difference():
    rng = np.random.default_rng(0)
    hash_pool = rng.integers(2**64, size=300, dtype=np.uint64)
    for num_cells in (1, 3, 40) * 30:
        left, right = (rng.choice(hash_pool, 200, replace=False) for _ in range(2))
        distance = np.bitwise_count(
            jaccard.parity_sketch(left, num_cells)
            ^ jaccard.parity_sketch(right, num_cells)
        ).sum()

        assert distance <= len(np.setxor1d(left, right))


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_compatible_set_sizes_share_a_band_with_sufficient_max_distance(percent):
    config = SimilarityConfig(5, percent)
    for small_size in range(1, 150):
        for large_size in range(small_size, small_size * 100 // percent + 1):
            for size in (small_size, large_size):
                [(num_cells, max_distance)] = [
                    rest
                    for band, *rest in config.bands(size)
                    if band == small_size.bit_length()
                ]

                assert (
                    config.distance(small_size, large_size) <= max_distance < num_cells
                )


def test_grouping_handles_threshold_boundary_and_short_or_empty_texts(documents):
    texts = [
        "a b c d e f g",
        "A b\tc d e f g h",
        "a b c d e f",
        "é f",
        "É f",
        "é  F",
        "",
        "",
        None,
    ]

    rows = collect_sorted(jaccard.find_similar_groups(documents(texts)))

    assert [row[1:] for row in rows] == [
        (3, 0),
        (4, 0),
        (2, 2),
        (1, 3),
        (1, 4),
        (1, 3),
        (0, 6),
        (0, 7),
        (0, 8),
    ]


@pytest.mark.parametrize(
    "seed, width, percent, tile_shingles",
    [(0, 5, 75, 500_000), (1, 5, 75, 2000), (2, 2, 50, 3000)],
)
def test_groups_match_brute_force(documents, seed, width, percent, tile_shingles):
    texts = [*make_near_duplicate_texts(seed), *EDGE_CASE_TEXTS]

    groups_df = jaccard.find_similar_groups(
        documents(texts), SimilarityConfig(width, percent), tile_shingles
    )

    assert collect_sorted(groups_df) == find_near_duplicate_groups(
        texts, width, percent
    )


def test_finds_all_similar_pairs_and_links_duplicates_to_first_occurrence(documents):
    texts = [text for text in make_near_duplicate_texts(3) if len(text.split()) >= 5]
    shingle_sets = [frozenset(ngrams(text.split(), 5)) for text in texts]
    canonical_ids = sorted({shingle_sets.index(shingles) for shingles in shingle_sets})
    all_pairs = [
        (
            b,
            a,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(canonical_ids, 2)
    ]
    duplicate_pairs = [
        (doc_id, shingle_sets.index(shingles), 1.0)
        for doc_id, shingles in enumerate(shingle_sets)
        if doc_id not in canonical_ids
    ]

    actual = jaccard.find_similar_pairs(documents(texts), tile_shingles=5000).collect()

    assert sorted(actual) == sorted(
        duplicate_pairs + [pair for pair in all_pairs if pair[2] >= 0.75]
    )


def test_deduplication_preserves_extra_columns_repeated_rows_and_null_ids(spark):
    rows = [(5, "a b"), (5, "a b"), (7, "A B"), (None, "a b"), (-1, "c"), (-2, "c")]
    docs_df = make_df(spark, rows, "doc_id long, text string").withColumns(
        {"component_id": lit(1), "size": lit(2)}
    )

    assert collect_sorted(jaccard.drop_near_duplicates(docs_df)) == [
        (*row, 1, 2) for row in (rows[5], rows[0], rows[1], rows[3])
    ]


def test_empty_input_returns_no_groups(documents):
    assert jaccard.find_similar_groups(documents([])).collect() == []


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    chain = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    edges_df = make_df(spark, [*chain, (201, 200)], "node long, root long")

    with Scratch(spark) as scratch:
        roots = dict(connected_components(edges_df, scratch).collect())

    assert roots == {**dict.fromkeys(range(1, 100), 0), 201: 200}


def test_sample_document_groups_match_brute_force(spark, data_dir, sample):
    texts = [document["text"] for document in sample("documents")]

    assert collect_sorted(
        queries.near_copy_groups(spark, data_dir)
    ) == find_near_duplicate_groups(texts)
