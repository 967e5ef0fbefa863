"""Tests for connected components and near-duplicate grouping by SimHash and cosine similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from onceward.llm import CellIndex, drop_near_duplicates, embedding_groups
from onceward.llm.components import EDGE_SCHEMA, connected_components
from onceward.llm.simhash import build_band_masks, iter_near_pairs
from onceward.runtime.session import create_local_dataframe
from tests.comparing import to_tuples
from tests.llm import brute_force


def group_nodes_by_label(labels: dict) -> set[frozenset]:
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }


def collect_embedding_groups(
    spark, vectors: np.ndarray, index: CellIndex
) -> np.ndarray:
    df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    return np.array(
        sorted(
            to_tuples(
                embedding_groups(df, index=index).select(
                    "vec_id", "n_links", "component_id"
                )
            )
        )
    ).T


@pytest.mark.parametrize("task_links", [0, 1000])
def test_connected_components_of_chain_star_and_cycle(spark, task_links):
    edges = [(node, node + 1) for node in range(60)] + [
        (100, leaf) for leaf in range(101, 400)
    ]
    edges += [(500, 501), (501, 502), (502, 500), (500, 501), (600, 600)]
    labels = dict(
        to_tuples(
            connected_components(
                create_local_dataframe(spark, edges, EDGE_SCHEMA), task_links
            )
        )
    )
    assert group_nodes_by_label(labels) == set(
        map(frozenset, [range(61), range(100, 400), range(500, 503), [600]])
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_near_pairs_match_brute_force(radius):
    rng = random.Random(radius)
    base_hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    fingerprints = [
        rng.choice(base_hashes) ^ sum(1 << bit for bit in rng.sample(range(64), i % 6))
        for i in range(333)
    ]
    starts = np.array([rng.randint(i + 1, 333) for i in range(333)])
    stops = np.array([rng.randint(start, 333) for start in starts])
    actual = [
        pair
        for batch in iter_near_pairs(
            np.array(fingerprints, np.uint64), starts, stops, radius
        )
        for pair in zip(*batch)
    ]
    near_pairs = brute_force.find_near_fingerprint_pairs(fingerprints, radius)
    expected = [
        (left, right)
        for left, right in near_pairs
        if starts[left] <= right < stops[left]
    ]
    assert expected and sorted(actual) == expected


@pytest.mark.parametrize("fingerprints, tables", [(0, 4), (10**9, 10), (10**11, 20)])
def test_any_three_bit_flips_leave_at_least_one_band_unchanged(fingerprints, tables):
    masks = build_band_masks(fingerprints, 3)
    assert len(masks) == tables
    for flipped_bits in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert not all(mask & flipped_bits for mask in masks)


def test_texts_are_not_shuffled_when_few_duplicates_are_dropped(docs_of):
    deduplicated_df = drop_near_duplicates(
        docs_of(["one two three four", "ONE two  three four", "something else again"])
    )
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]


@pytest.mark.parametrize(
    "index", [CellIndex(), CellIndex(cell_rows=32), CellIndex(cell_rows=16, fan_out=24)]
)
def test_recall_of_pairs_just_above_cosine_threshold(spark, index):
    rng = np.random.default_rng(0)
    base, orthogonal = rng.normal(size=(2, 3000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= (orthogonal * base).sum(axis=1, keepdims=True) * base
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosine = np.where(np.arange(3000) < 2000, 0.950_000_1, 0.949_999_9)[:, None]
    vectors = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])

    _, link_counts, _ = collect_embedding_groups(spark, vectors, index)
    expected = brute_force.cosine_adjacency_matrix(vectors, 0.95).sum(axis=1)
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.97 * expected.sum() == 0.97 * 4000


def test_links_are_counted_once_in_large_clusters_of_identical_and_similar_vectors(
    spark,
):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(700, 32))
    vectors = np.vstack(
        [base, base[0] + 0.1 * rng.normal(size=(700, 32)), np.tile(base[1], (700, 1))]
    )
    adjacency = brute_force.cosine_adjacency_matrix(vectors, 0.95)

    _, link_counts, component_ids = collect_embedding_groups(
        spark, vectors, CellIndex(cell_rows=16, block_rows=100)
    )
    assert link_counts.tolist() == adjacency.sum(axis=1).tolist()
    assert component_ids.tolist() == [*range(700), *[0] * 700, *[1] * 700]
