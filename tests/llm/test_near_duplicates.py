from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from growthloom.llm.components import connected_components
from growthloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    similarity_join,
)
from growthloom.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    find_connected_components,
    generate_words,
)


def get_shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(
    shingle_sets: list[set], config: SimilarityConfig
) -> dict[tuple[int, int], float]:
    return {
        (a, b): overlap / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap >= config.fraction * len(shingle_sets[a] | shingle_sets[b])
    }


def brute_force_duplicate_clusters(
    texts: list[str | None], config: SimilarityConfig
) -> list[tuple[int, int, int]]:
    shingle_sets = [get_shingles(text, config.shingle_words) for text in texts]
    cluster_ids = find_connected_components(
        range(len(shingle_sets)), list(brute_force_similar_pairs(shingle_sets, config))
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    ]


def test_clusters_of_edited_copies_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tb",
        "a B",
        "É",
        "é",
        "a a a a a",
        "a a a a",
    ]
    for seed in range(12):
        versions = [generate_words(seed, rng.randint(20, 150))]
        for edit in range(150 if seed == 0 else 15):
            edited = list(rng.choice(versions))
            for i in rng.sample(range(len(edited)), rng.randint(0, 4)):
                edited[i : i + rng.randint(0, 2)] = generate_words(
                    (seed, edit, i), rng.randint(0, 2)
                )
            versions.append(edited)
        texts += map(" ".join, versions)
    texts += [
        f"{generate_text('passage', 60)} {generate_text(f'own {i}', i % 15)}"
        for i in range(45)
    ]
    # Sharing 17 of 20 shingles is exactly at the Jaccard threshold; 16 of 20 is below it.
    texts += [
        generate_text("on", 23),
        generate_text("on", 20),
        generate_text("off", 23),
        generate_text("off", 19),
    ]
    texts += [generate_text("long", 50_000), generate_text("long", 48_000)]
    rng.shuffle(texts)
    config = SimilarityConfig(4, 0.85)
    clusters_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), config, block_bytes=50_000
    )
    assert sorted(clusters_df.collect()) == brute_force_duplicate_clusters(
        texts, config
    )


def test_clusters_with_non_hub_edges_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = generate_words(0, 22)
    texts = [" ".join(rng.sample(vocabulary, rng.randint(5, 11))) for _ in range(400)]
    config = SimilarityConfig(1, 0.65)
    expected = brute_force_duplicate_clusters(texts, config)
    assert 50 < len({cluster_id for _, _, cluster_id in expected}) < 350
    assert (
        sorted(
            find_near_duplicate_groups(
                create_documents_df(spark, texts), config
            ).collect()
        )
        == expected
    )


def test_similarity_join_pairs_representatives_and_counts_exact_duplicate_matches(
    spark,
):
    rng = random.Random(2)
    vocabulary = generate_words(0, 22)
    texts = [" ".join(rng.sample(vocabulary, rng.randint(5, 11))) for _ in range(200)]
    # Add a prefix group large enough to trigger salting.
    texts += [f"{generate_text('form letter', 30)} name{i}" for i in range(70)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *rng.choices(texts, k=60)]
    config = SimilarityConfig(1, 0.65)
    shingle_sets = [get_shingles(text, 1) for text in texts]
    similar_pairs = brute_force_similar_pairs(shingle_sets, config)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    match_counts = Counter(doc_id for pair in similar_pairs for doc_id in pair)

    pairs_df, members_df = similarity_join(create_documents_df(spark, texts), config)
    expected_pairs = [
        (a, b, jaccard)
        for (a, b), jaccard in similar_pairs.items()
        if (a, b) == (canonical_ids[a], canonical_ids[b])
    ]
    assert sorted(pairs_df.collect()) == expected_pairs
    assert sorted(members_df.collect()) == [
        (doc_id, canonical_id, match_counts[doc_id])
        for doc_id, canonical_id in enumerate(canonical_ids)
    ]


def test_deduplication_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    base_text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    expected = [
        (3, base_text + " more", "a"),
        (3, other_text, "b"),
        (None, "lone", None),
        (8, None, "c"),
        (9, "", "d"),
    ]
    rows = [
        *expected,
        (5, base_text, "e"),
        (None, base_text, "f"),
        expected[0],
        expected[3],
    ]
    docs_df = create_local_df(
        spark, rows, "doc_id bigint, text string, identity string"
    )
    assert Counter(map(tuple, drop_near_duplicates(docs_df).collect())) == Counter(
        expected
    )


def test_empty_input_returns_no_clusters_or_pairs(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
    assert [df.collect() for df in similarity_join(create_documents_df(spark, []))] == [
        [],
        [],
    ]


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(200)] + [
        (1000, leaf) for leaf in range(1001, 1500)
    ]
    edges += [tuple(rng.sample(range(-400, 0), 2)) for _ in range(180)]
    edges_df = create_local_df(spark, [*edges, (5, 5), edges[0]], "a bigint, b bigint")
    actual = connected_components(edges_df, edges_per_task).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(node for node, _ in actual) == sorted(expected)
    assert all(expected[node] == expected[component] for node, component in actual)
    assert len({component for _, component in actual}) == len(set(expected.values()))
