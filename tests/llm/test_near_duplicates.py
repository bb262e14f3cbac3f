"""Test MinHash, NN-descent and connected components against brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import nn_descent, plans
from skyledger.llm.components import connected_components
from skyledger.llm.minhash import (
    JaccardMatcher,
    find_near_duplicates,
    compute_signatures,
)
from skyledger.llm.nn_descent import NNDescentConfig, find_similar_vectors
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    load_sample_rows,
    with_edge_case_rows,
)
from tests.support import data_dir, make_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_document_groups(rows, threshold_pct):
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    edges = [
        (left, right)
        for left, right in combinations(
            [doc_id for doc_id in shingles if doc_id is not None and shingles[doc_id]],
            2,
        )
        if 100 * (overlap := len(shingles[left] & shingles[right]))
        >= threshold_pct * (len(shingles[left]) + len(shingles[right]) - overlap)
    ]
    groups = reference_connected_components(shingles, edges)
    return Counter(
        (doc_id, len(shingles[doc_id]), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id, _ in rows
    )


def brute_force_vector_groups(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    groups = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), group_id, group_id == vec_id)
        for vec_id, group_id in groups.items()
    ]


def make_cluster_with_near_duplicates(n_vectors, n_pairs):
    """Generate vectors with pairwise cosine similarity near 0.8, plus a near-duplicate (0.905) of each of the first `n_pairs`."""
    rng = np.random.default_rng(7)
    cluster = np.eye(256)[0] + rng.standard_normal((n_vectors, 256)) / 32
    cluster /= np.linalg.norm(cluster, axis=1, keepdims=True)
    base_vectors = cluster[:n_pairs]
    orthogonal = rng.standard_normal((n_pairs, 256))
    orthogonal -= (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.vstack(
        [cluster, 0.905 * base_vectors + np.sqrt(1 - 0.905**2) * orthogonal]
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def test_connected_components_handles_chains_and_stars_with_few_edges_per_task(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        make_df(spark, "node long, other long", edges), links_at_once=4
    )
    assert collect_tuples(result_df) == sorted(
        (node, root) for node, root in components.items() if node != root
    )


@pytest.mark.parametrize("n_words", [12, 60, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(n_words):
    matcher = JaccardMatcher(Fraction(4, 5), 5)
    errors = []
    for seed in range(40):
        texts = [
            random_text(seed, n_words),
            f"{random_text(seed, n_words)} {random_text(-seed - 1, n_words // 2)}",
        ]
        left_sig, right_sig = compute_signatures(*matcher.sets(pa.array(texts)))
        errors.append(
            (left_sig == right_sig).mean()
            - len(shingle_set(texts[0])) / len(shingle_set(texts[1]))
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


@pytest.mark.parametrize(("percent", "tile_shingles"), [(80, 500_000), (85, 16_000)])
def test_groups_match_brute_force_when_star_edges_are_insufficient(
    spark, percent, tile_shingles
):
    rng = random.Random(2)
    base = random_text("base", 200)
    chain = [random_text("chain", 150)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    variants = [apply_random_edits(base, rng.randint(2, 6), rng) for _ in range(60)]
    texts = [
        base,
        base.upper(),
        *chain,
        *variants,
        *(apply_random_edits(variant, 2, rng) for variant in variants),
        "A b",
        "a  B",
        "a b c",
    ]
    # These pairs share 17/20 and 16/20 shingles, putting them exactly at the two Jaccard thresholds.
    texts += [
        random_text("tie", 24),
        random_text("tie", 21),
        random_text("edge", 24),
        random_text("edge", 20),
    ]
    texts += [
        random_text("long", 60_000),
        random_text("long", 58_000),
        f"{random_text('long', 20_000)} {random_text('other', 20_000)}",
    ]
    rows = with_edge_case_rows(rng.sample(texts, len(texts)))
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), percent / 100, tile_shingles=tile_shingles
    )
    assert Counter(collect_tuples(result_df)) == brute_force_document_groups(
        rows, percent
    )


def test_sample_document_groups_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    result_df = plans.near_duplicate_documents(spark, data_dir("sf0.01"))
    assert Counter(collect_tuples(result_df)) == brute_force_document_groups(rows, 85)


def test_nn_descent_expands_saturated_neighbour_lists_and_finds_isolated_pairs(spark):
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((900, 32))
    cluster = base_vectors[0] + 0.1 * rng.standard_normal((150, 32))
    matrix = np.vstack(
        [
            base_vectors,
            cluster,
            base_vectors[1:60] + 0.2 * rng.standard_normal((59, 32)),
            base_vectors[[5] * 40],
        ]
    )
    matrix = rng.permutation(matrix)
    config = NNDescentConfig(neighbours=6, growth=8, leaf_size=64, tile_size=64)
    result = find_similar_vectors(
        make_documents_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA), config
    )
    assert (
        collect_tuples(result.groups) == brute_force_vector_groups(matrix)
        and result.recall == 1
    )


def test_large_near_duplicate_group_is_counted_without_materializing_pairs(spark):
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((2000, 32))
    noise_scales = np.append(np.full(1000, 0.05), np.linspace(0.2, 0.7, 12))[:, None]
    matrix = np.vstack(
        [
            base_vectors,
            base_vectors[0]
            + noise_scales * rng.standard_normal((len(noise_scales), 32)),
            base_vectors[[0] * 5],
        ]
    )
    result = find_similar_vectors(
        make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist())),
        NNDescentConfig(tile_size=64, max_passes=1),
    )
    assert (
        collect_tuples(result.groups) == brute_force_vector_groups(matrix)
        and result.recall == 1
    )
    assert result.links.count() < 2 * 12 * 1012


def test_detects_cliques_in_loose_clusters_and_chained_tight_clusters(spark):
    rng, basis = np.random.default_rng(6), np.eye(64)
    loose_cluster = basis[0] + 0.021 * rng.standard_normal((600, 64))
    # Adjacent clusters have cosine similarity 0.96, so only the middle one is close to the mean of all three.
    centroids = [
        np.cos(angle) * basis[1] + np.sin(angle) * basis[2] for angle in (0, 0.28, 0.56)
    ]
    matrix = np.vstack(
        [
            loose_cluster,
            *(
                centroid + 0.001 * rng.standard_normal((12, 64))
                for centroid in centroids
            ),
        ]
    )
    result = find_similar_vectors(
        make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist())),
        NNDescentConfig(clique_size=10),
    )
    assert (
        collect_tuples(result.groups) == brute_force_vector_groups(matrix)
        and result.recall == 1
    )
    assert Counter(collect_tuples(result.cliques, "clique")) == {
        (0,): 600,
        (600,): 12,
        (612,): 12,
        (624,): 12,
    }
    assert result.links.count() == 4 * 12 * 12


def test_audit_reports_true_recall_for_pairs_near_threshold(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.standard_normal((400, 64))
    matrix = np.vstack(
        [base_vectors, base_vectors + 0.46 * rng.standard_normal((400, 64))]
    )
    result = find_similar_vectors(
        make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist())),
        NNDescentConfig(leaf_size=16),
    )
    degrees = [
        (actual[1], expected[1])
        for actual, expected in zip(
            collect_tuples(result.groups), brute_force_vector_groups(matrix)
        )
    ]
    assert all(actual <= expected for actual, expected in degrees)
    assert result.recall == pytest.approx(
        np.mean([actual / expected for actual, expected in degrees if expected])
    )
    assert result.recall >= 0.99


def test_trees_find_pairs_in_dense_leaves_without_nn_descent(
    spark, monkeypatch, caplog
):
    # Disable NN-descent: on a table this small, it would recover any pairs missed in the leaves.
    monkeypatch.setattr(nn_descent, "_descend", lambda graph, *_: graph)
    matrix = make_cluster_with_near_duplicates(300, 100)
    result = find_similar_vectors(
        make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist())),
        NNDescentConfig(tile_size=32, max_passes=1),
    )
    assert result.links.count() == 200 and "all pairs" not in caplog.text
    assert (
        collect_tuples(result.groups) == brute_force_vector_groups(matrix)
        and result.recall == 1
    )


def test_search_continues_when_tree_recall_is_below_target(spark, monkeypatch):
    monkeypatch.setattr(NNDescentConfig, "trees_for", lambda self, depth: 1)
    rng = np.random.default_rng(8)
    base_vectors = rng.standard_normal((150, 64))
    matrix = np.vstack(
        [base_vectors, base_vectors + 0.35 * rng.standard_normal((150, 64))]
    )
    config = NNDescentConfig(leaf_size=8, tile_size=64, max_passes=1)
    result = find_similar_vectors(
        make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist())), config
    )
    assert result.recall == 1 and collect_tuples(
        result.groups
    ) == brute_force_vector_groups(matrix)


def test_recall_is_none_when_audit_sample_has_no_edges(spark):
    matrix = np.random.default_rng(9).standard_normal((200, 64))
    matrix[7] = 2 * matrix[3]
    result = find_similar_vectors(
        make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist())),
        NNDescentConfig(audit_size=5, max_passes=2),
    )
    assert result.recall is None and collect_tuples(
        result.groups
    ) == brute_force_vector_groups(matrix)


def test_audit_includes_every_fiftieth_id_in_addition_to_random_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(NNDescentConfig, "trees_for", lambda self, depth: 1)
    rng = np.random.default_rng(10)
    matrix = rng.standard_normal((5000, 64))
    matrix[1::50] = matrix[::50] + 0.3 * rng.standard_normal((100, 64))
    result = find_similar_vectors(
        make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist())),
        NNDescentConfig(audit_size=1, max_passes=1),
    )
    assert result.recall == 1 and result.links.count() == 200


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (10, None),
        (11, [1e300, 1e299]),
    ]
    rows += [
        (12, [1e-300, 0.0]),
        (13, [-1.0, 0.0]),
        (14, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    assert collect_tuples(
        find_similar_vectors(make_documents_df(spark, rows, VECTOR_SCHEMA)).groups
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *((vec_id, 2, 10, vec_id == 10) for vec_id in (10, 11, 12)),
        *((vec_id, 0, vec_id, True) for vec_id in (13, 14)),
    ]


def test_sample_embedding_groups_match_brute_force(spark):
    matrix = np.array(
        [
            row["embedding"]
            for row in sorted(
                load_sample_rows("embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    result_df = plans.near_duplicate_embeddings(spark, data_dir("sf0.01")).drop(
        "audited_recall"
    )
    assert collect_tuples(result_df) == brute_force_vector_groups(matrix)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
    assert (
        find_similar_vectors(make_documents_df(spark, [], VECTOR_SCHEMA)).groups.count()
        == 0
    )
