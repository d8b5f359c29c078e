"""Tests for near-duplicate vector detection, checked against all-pairs cosine similarity."""

import numpy as np
import pytest

from brickbeta.llm import embeddings, queries, queries_sql, tables
from brickbeta.llm.embeddings import group_similar_vectors
from tests.llm.support import find_connected_components
from tests.support import INF, NAN, assert_rows_equal, frame, run_sql


def expected_rows(rows):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    vectors = vectors.astype(np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (node, degree, components[node], components[node] == node)
        for node, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def rotate_vectors(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * np.vecdot(orthogonal, unit_vectors)[:, None]
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_invalid_or_incompatible_vectors_have_no_neighbors(spark):
    connected_rows = [
        (1, [1, 0], 0),
        (2, [3e38, 0], 0),
        (3, [1, 0.2], 0),
        (4, [1, 0.4], 0),
        (5, [0, 1], 0),
        (5, [0, 1], 0),
    ]
    edge_case_vectors = [
        [0, 0],
        [0, 0],
        None,
        None,
        [],
        [1, None],
        [1, None],
        [1, NAN],
        [INF, 0],
        [1, 0, 0],
    ]
    isolated_rows = [(10 + n, vector, 0) for n, vector in enumerate(edge_case_vectors)]
    isolated_rows += [(6, [1, 0], 1), (7, [1, 0], None), (8, [1, 0], None)]
    result = group_similar_vectors(
        frame(
            spark,
            [*connected_rows, *isolated_rows, (None, [1, 0], 0)],
            tables.EMBEDDINGS_SCHEMA,
        )
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 3, 1, False),
        (4, 1, 1, False),
        *[(5, 1, 5, True)] * 2,
    ]
    assert_rows_equal(
        result,
        [
            *expected,
            *((row[0], 0, row[0], True) for row in isolated_rows),
            (None, 0, None, True),
        ],
    )


def test_dense_cluster_neighbor_counts_are_exact_across_small_blocks(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(embeddings, "MAX_BLOCK_VECTORS", 60)
    monkeypatch.setattr(embeddings, "_ROWS_AT_ONCE", 25)
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(400, 32))
    cluster = rotate_vectors(np.tile(random_vectors[0], (200, 1)), 0.989, rng)
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(
            np.vstack([random_vectors, cluster, *[cluster[:3]] * 20]).tolist()
        )
    ]
    assert_rows_equal(
        group_similar_vectors(frame(spark, rows, tables.EMBEDDINGS_SCHEMA)),
        expected_rows(rows),
    )


@pytest.mark.parametrize("common_direction", [0, 1.5])
def test_recall_of_pairs_just_above_the_threshold(spark, common_direction):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 64)) + common_direction
    vectors = np.vstack(
        [
            vectors,
            rotate_vectors(vectors[:1500], 0.9801, rng),
            rotate_vectors(vectors[1500:], 0.9799, rng),
        ]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    actual = dict(
        group_similar_vectors(frame(spark, rows, tables.EMBEDDINGS_SCHEMA))
        .select("vec_id", "n_links")
        .collect()
    )
    expected = {row[0]: row[1] for row in expected_rows(rows)}
    assert all(actual[node] <= expected[node] for node in expected)
    assert sum(actual.values()) >= 0.97 * sum(expected.values())


def test_near_duplicate_vectors_query_matches_sql(spark, sample_tables):
    expected = run_sql(sample_tables, queries_sql.NEAR_DUPLICATE_VECTORS)
    assert_rows_equal(queries.near_duplicate_vectors(spark, sample_tables), expected)
