"""Test embedding deduplication against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import embedding_dedup
from martwright.llm.embedding_dedup import group_similar_vectors
from tests.llm.corpora import CONFLICTING_COLUMNS, compute_component_ids
from tests.support import make_df, collect_row_counts


def create_embeddings_df(spark, rows):
    df = make_df(
        spark, "vec_id long, embedding array<double>, label int", rows
    ).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def matrix_to_rows(matrix, labels=1):
    return [
        (vec_id, vector, vec_id % labels)
        for vec_id, vector in enumerate(matrix.tolist())
    ]


def brute_force_dedup(rows):
    ids, matrix, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = np.array(
        compute_component_ids(ids.tolist(), zip(*np.nonzero(adjacency)))
    )
    return Counter(
        zip(
            ids.tolist(),
            adjacency.sum(axis=1).tolist(),
            component_ids.tolist(),
            (ids == component_ids).tolist(),
        )
    )


def test_clusters_larger_than_window_and_tile_match_brute_force(spark):
    randn = np.random.default_rng(1).standard_normal
    dense_center, sparse_center = randn(24), randn(24)
    clusters = [
        dense_center + 0.02 * randn((300, 24)),
        dense_center + 0.3 * randn((40, 24)),
        sparse_center + 0.27 * randn((200, 24)),
    ]
    rows = matrix_to_rows(
        np.vstack([*clusters, np.tile(sparse_center, (30, 1)), randn((200, 24))]),
        labels=2,
    )
    result_df = group_similar_vectors(
        create_embeddings_df(spark, rows),
        label_column="label",
        window=8,
        recall=1 - 1e-9,
        tile_size=64,
    )
    assert collect_row_counts(result_df) == brute_force_dedup(rows)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    randn = np.random.default_rng(2).standard_normal
    matrix = []
    for cosine in [0.9301] * 400 + [0.9299] * 400:
        base, orthogonal = np.linalg.qr(randn((64, 2)))[0].T
        matrix += [base, 3 * (cosine * base + math.sqrt(1 - cosine**2) * orthogonal)]
    result_df = group_similar_vectors(
        create_embeddings_df(spark, matrix_to_rows(np.array(matrix)))
    )
    link_counts = dict(result_df.select("vec_id", "n_links").collect())
    assert Counter(link_counts[vec_id] for vec_id in range(800))[1] >= 0.99 * 800
    assert not any(link_counts[vec_id] for vec_id in range(800, 1600))


def test_dense_cluster_scales_linearly(spark, monkeypatch):
    def spy_tiles(signatures_df, search, tile_size):
        tiles_df = original_tiles(signatures_df, search, tile_size)
        replication_factors.append(tiles_df.count() / search.passes / 2000)
        return tiles_df

    replication_factors = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    randn = np.random.default_rng(3).standard_normal
    rows = matrix_to_rows(randn(16) + 0.01 * randn((2000, 16)))
    result_df = group_similar_vectors(
        create_embeddings_df(spark, rows), window=4, recall=0.5, tile_size=32
    )
    assert collect_row_counts(result_df, "n_links", "component_id") == {(1999, 0): 2000}
    assert replication_factors[0] < 1.5


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e300, 2e300], 0),
        (None, [1e-300, 2e-300], 0),
        (3, [1.0, 2.0], 1),
        (4, [1.0, 2.0, 0.0], 0),
        *((5 + i, [1.0, 2.0], None) for i in range(2)),
        (7, [-1.0, -2.0], 0),
        (8, [1.0] * 5000, 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows += [(9 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    assert collect_row_counts(
        group_similar_vectors(create_embeddings_df(spark, rows), label_column="label")
    ) == Counter(
        [(1, 3, 1, True)] * 2
        + [(2, 3, 1, False), (None, 3, 1, False)]
        + [(n, 0, n, True) for n in range(3, 23)]
    )


def test_handles_empty_input(spark):
    assert group_similar_vectors(
        create_embeddings_df(spark, []), label_column="label"
    ).isEmpty()


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        group_similar_vectors(create_embeddings_df(spark, []), threshold=1.5)
