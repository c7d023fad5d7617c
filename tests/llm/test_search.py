"""Test ball-tree search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitmetry.llm import queries, search, sql
from pitmetry.llm.ball_tree import NO_SCORE, BallTree
from pitmetry.llm.search import quantize, top_k
from tests.llm.corpus import assert_equals_sql, make_df, with_colliding_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize("scale", [1, 100_001])
def test_ball_tree_is_exact_and_prunes_more_with_shared_lower_bound(scale):
    rng = np.random.default_rng(1)
    ids = np.arange(3000)
    vectors = rng.integers(-1000, 1000, (30, 6))[ids % 30] * scale + rng.integers(
        -40, 40, (len(ids), 6)
    )
    rows = list(enumerate(vectors.tolist()))
    tree = BallTree(ids, vectors, leaf_rows=16)
    scores, neighbor_ids = tree.search(
        ids[:20], vectors[:20], np.full(20, NO_SCORE), k=5
    )
    assert list(zip(neighbor_ids.ravel(), scores.ravel())) == [
        row[2:] for row in brute_force_top_k(rows[:20], rows, 5)
    ]
    baseline_products = tree.products
    assert np.array_equal(
        tree.search(ids[:20], vectors[:20], scores[:, -1], k=5)[1], neighbor_ids
    )
    assert tree.products - baseline_products < baseline_products < 0.3 * 20 * len(ids)


def test_duplicate_vectors_are_pruned_by_id():
    ids = np.random.default_rng(3).permutation(5000)
    duplicate_vectors = np.tile([700, -300, 500], (5000, 1))
    tree = BallTree(ids, duplicate_vectors, leaf_rows=16)
    query_id = np.array([2])
    scores, neighbor_ids = tree.search(
        query_id, duplicate_vectors[:1], np.full(1, NO_SCORE), k=5
    )
    assert neighbor_ids.tolist() == [[0, 1, 3, 4, 5]] and tree.products <= 16

    higher_id_tree = BallTree(ids + 6, duplicate_vectors, leaf_rows=16)
    assert (
        higher_id_tree.search(
            query_id,
            duplicate_vectors[:1],
            scores[:, -1],
            k=5,
            last_ids=neighbor_ids[:, -1],
        )[0]
        == NO_SCORE
    ).all()
    assert higher_id_tree.products == 0


def test_shard_size_is_bounded_with_skewed_ids_and_duplicate_rows(spark, monkeypatch):
    def build_size_limited_tree(ids, vectors):
        if len(ids) > 120:
            raise MemoryError(f"a shard of {len(ids)} vectors")
        return BallTree(ids, vectors)

    monkeypatch.setattr(search, "BallTree", build_size_limited_tree)
    vectors = np.random.default_rng(4).integers(-50, 50, (600, 3)).tolist()
    rows = [
        *((min(n, 300), vector) for n, vector in enumerate(vectors)),
        *[(7, [60, 60, 60])] * 300,
    ]
    result_df = top_k(
        make_df(spark, rows[:20], SCHEMA),
        make_df(spark, rows, SCHEMA),
        k=4,
        shard_rows=80,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows[:20], rows, 4
    )


def test_sharded_search_handles_ties_and_edge_case_rows(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(2).integers(-2, 3, (300, 3)).tolist())
    )
    valid_rows += [
        *((n, [2, 2, 2]) for n in range(300, 450)),
        (450, []),
        (460, [3]),
        (470, [0, 0, 3, 9]),
        valid_rows[0],
    ]
    vectors_df = with_colliding_columns(
        make_df(
            spark,
            [*valid_rows, (None, [9, 9, 9]), (480, None), (490, [9, None, 9])],
            SCHEMA,
        )
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        k=4,
        shard_rows=40,
        block_rows=20,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        [r for r in valid_rows[:-1] if r[0] % 10 == 0], valid_rows, 4
    )


@pytest.mark.parametrize("rows", [[], [(1, [1])], [(1, [1]), (2, [-2]), (3, [3])]])
def test_handles_fewer_than_k_vectors(spark, rows):
    vectors_df = make_df(spark, rows, SCHEMA)
    assert sorted(
        map(tuple, top_k(vectors_df, vectors_df, shard_rows=2).collect())
    ) == brute_force_top_k(rows, rows, 10)


def test_quantizes_only_finite_vectors(spark):
    embeddings = [[0.5, -0.0001], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = make_df(
        spark, list(enumerate(embeddings)), "vec_id long, embedding array<float>"
    ).orderBy("vec_id")
    assert [
        row[0] for row in vectors_df.select(quantize(F.col("embedding"))).collect()
    ] == [[512, -1], *[None] * 4]


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        queries.nearest_embeddings(spark, sample_dir),
        sample_dir,
        sql.NEAREST_EMBEDDINGS,
    )
