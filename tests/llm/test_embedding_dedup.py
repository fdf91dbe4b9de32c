import math

import numpy as np
import pytest

from hirelake.llm import queries
from hirelake.llm.embedding_dedup import (
    IndexSettings,
    find_embedding_groups,
    measure_recall,
)
from hirelake.llm.product_quantiser import ProductQuantiser
from hirelake.sources.scratch import materialize
from tests.comparing import assert_same_rows, make_df
from tests.llm.corpus import min_reachable_ids, collect_records, read_sample_table

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, seed: int = 1
) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    component_ids = min_reachable_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_approximate_distance_is_within_quantisation_error():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(2000, 30)))
    quantiser = ProductQuantiser.fit(vectors, lists=4, subspace_width=4)
    members = vectors[quantiser.nearest_lists(vectors, 1)[:, 0] == 2]
    codes, errors = quantiser.encode(members, np.full(len(members), 2))
    approx_distances = np.sqrt(
        quantiser.squared_distances(codes, 2, vectors[:50]).clip(0)
    )
    exact_distances = np.linalg.norm(members[:, None] - vectors[:50], axis=2)
    assert codes.shape == (len(members), 8) and errors.mean() < 0.35
    assert (np.abs(approx_distances - exact_distances) <= errors[:, None] + 1e-4).all()


def test_distance_lookup_supports_multiple_inverted_lists():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(2000, 30)))
    quantiser = ProductQuantiser.fit(vectors, lists=9, subspace_width=4)
    list_ids = quantiser.nearest_lists(vectors, 1)[:, 0]
    codes, errors = quantiser.encode(vectors, list_ids)
    approx_distances = np.sqrt(
        quantiser.squared_distances(codes, list_ids, vectors[:50]).clip(0)
    )
    exact_distances = np.linalg.norm(vectors[:, None] - vectors[:50], axis=2)
    assert (
        len(set(list_ids)) == 9
        and (np.abs(approx_distances - exact_distances) <= errors[:, None] + 1e-4).all()
    )


def test_finds_all_pairs_when_inverted_list_spans_multiple_lookups(spark):
    base_vectors = l2_normalize(np.random.default_rng(0).normal(size=(1200, 24)))
    vectors = np.vstack([base_vectors, make_vectors_at_cosine(base_vectors, 0.9501)])
    df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    assert_same_rows(
        find_embedding_groups(df, settings=IndexSettings(lists_per_root=0.01)),
        brute_force_dedup(vectors),
    )


def test_signed_zeros_are_treated_as_equal(spark):
    df = make_df(spark, [(1, [1.0, 0.0]), (2, [1.0, -0.0])], SCHEMA)
    assert_same_rows(find_embedding_groups(df), [(1, 1, 1, True), (2, 1, 1, False)])


def test_dense_clusters_duplicates_and_near_misses_match_brute_force(spark):
    base_vectors = l2_normalize(np.random.default_rng(0).normal(size=(150, 16)))
    cluster = make_vectors_at_cosine(base_vectors[[0] * 200], 0.975)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            cluster[:30],
            3 * base_vectors[[5, 5, 6]],
            make_vectors_at_cosine(base_vectors[10:40], 0.9499),
        ]
    )
    df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    settings = IndexSettings(probes=99, lookup_tile_size=3, tile_size=40)
    assert_same_rows(
        find_embedding_groups(df, settings=settings), brute_force_dedup(vectors)
    )


def test_recall_is_high_for_pairs_just_above_threshold(spark):
    base_vectors = l2_normalize(np.random.default_rng(0).normal(size=(4000, 64)))
    df = make_df(
        spark,
        list(
            enumerate(
                np.vstack(
                    [base_vectors, make_vectors_at_cosine(base_vectors, 0.9501)]
                ).tolist()
            )
        ),
        SCHEMA,
    )
    groups_df = materialize(find_embedding_groups(df))
    link_counts = np.array(
        [row["n_links"] for row in collect_records(groups_df, "vec_id")]
    )
    assert link_counts.max() == 1 and link_counts.mean() > 0.98
    assert measure_recall(df, groups_df) == pytest.approx(link_counts[::50].mean())


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1e200, 0.0]),
        (21, [1e-200, 1e-202]),
        (21, [1e-200, 1e-202]),
        (None, [1.0, 0.0]),
    ]
    rows += [(30, [1.0, 0.0, 0.0]), *enumerate(invalid_vectors)]
    df = make_df(spark, rows, SCHEMA).selectExpr("*", "1 AS vector", "2 AS n_links")
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (None, 0, None, False),
        (30, 0, 30, True),
    ]
    assert_same_rows(
        find_embedding_groups(df),
        expected + [(i, 0, i, True) for i in range(len(invalid_vectors))],
    )


def test_empty_input_returns_empty_result(spark):
    assert find_embedding_groups(make_df(spark, [], SCHEMA)).count() == 0


def test_embedding_duplicates_query_matches_brute_force(spark, small_export):
    vectors = np.array(
        [row["embedding"] for row in read_sample_table(small_export, "embeddings")]
    )
    assert_same_rows(
        queries.embedding_duplicates(spark, small_export), brute_force_dedup(vectors)
    )
