"""Test pivot-index deduplication against a brute-force comparison of all vector pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import row_multiset
from tillwatch.llm import embedding_duplicates, queries
from tillwatch.llm.embedding_duplicates import (
    MAX_PIVOTS,
    MIN_PIVOTS,
    PivotIndex,
    embedding_duplicate_groups,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, generate another with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = reference_connected_components(ids[np.argwhere(adjacency)].tolist())
    degrees = zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist())
    return [(n, degree, components[n], components[n] == n) for n, degree in degrees]


@pytest.mark.parametrize("dimension", [2, 64])
@pytest.mark.parametrize("pivots", [MIN_PIVOTS, MAX_PIVOTS])
def test_retrieves_pairs_at_threshold_with_min_and_max_pivots(pivots, dimension):
    rng = np.random.default_rng(0)
    index = PivotIndex(pivots=pivots)
    vectors = normalize_vectors(rng.normal(size=(500, dimension)))
    left_pivots, right_pivots = (
        index.describe(pa.array(batch.tolist())).to_pylist()
        for batch in (vectors, make_vectors_with_cosine(rng, vectors, 0.93))
    )
    prefix = slice(index.listed_under)
    retrieved = [
        len(set(a) & set(b)) >= index.min_shared
        and not set(a[prefix]).isdisjoint(b[prefix])
        for a, b in zip(left_pivots, right_pivots)
    ]
    assert np.mean(retrieved) >= 0.95


def test_high_recall_and_no_false_positives_near_threshold(table):
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.normal(size=(2_000, 64)))
    above_threshold = make_vectors_with_cosine(rng, vectors[:1_000], 0.93001)
    below_threshold = make_vectors_with_cosine(rng, vectors[1_000:], 0.92999)
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(
            np.vstack([vectors, above_threshold, below_threshold]).tolist()
        )
    ]
    duplicates = (
        embedding_duplicate_groups(table(rows, SCHEMA)).filter("n_links > 0").collect()
    )
    assert set(map(tuple, duplicates)) <= set(brute_force_groups(rows))
    assert len(duplicates) >= 0.98 * 2_000


def test_large_duplicate_cluster_has_exact_counts_across_tiles(table, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.normal(size=(900, 32)))
    vectors[::3] = make_vectors_with_cosine(rng, np.tile(vectors[1], (300, 1)), 0.995)
    vectors[::12] = vectors[0]
    rows = [(n, vector, n % 2) for n, vector in enumerate(vectors.tolist())]
    assert row_multiset(
        embedding_duplicate_groups(table(rows, SCHEMA))
    ) == row_multiset(brute_force_groups(rows))


def test_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    singletons += [(23, [1.0, 2.0, 0.0], 1), (None, [1.0, 2.0], 1)]
    duplicates = [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (31, [1e300, 2e300], 1)]
    duplicates += [(32, [1e-300, 2e-300], 1)]
    actual = embedding_duplicate_groups(
        with_conflicting_columns(table(singletons + duplicates, SCHEMA))
    )
    expected = [(n, 0, n, True) for n, *_ in singletons] + [
        (n, 3, 30, n == 30) for n, *_ in duplicates
    ]
    assert row_multiset(actual) == row_multiset(expected)


def test_sample_embeddings_match_brute_force(spark, corpus, corpus_dir):
    expected = brute_force_groups(corpus("embeddings", "vec_id", "embedding", "label"))
    assert row_multiset(
        queries.embedding_duplicates(spark, corpus_dir)
    ) == row_multiset(expected)


def test_empty_input(table):
    assert not embedding_duplicate_groups(table([], SCHEMA)).collect()
