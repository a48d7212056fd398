"""Tests for the permutation index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from oddsmith.llm import neighbours
from oddsmith.llm.neighbours import PermutationIndex, _Shard
from oddsmith.runtime import create_small_df


def table(spark, rows):
    return create_small_df(spark, rows, "vec_id long, embedding array<double>")


def test_inverted_index_computes_footrule_distance():
    rng, prefix = np.random.default_rng(0), 6
    pivots, rows, queries = (rng.normal(size=(n, 5)) for n in (20, 30, 4))

    def rank_pivots(vectors):
        return np.minimum((-vectors @ pivots.T).argsort(axis=1).argsort(axis=1), prefix)

    shard, query_block = (
        _Shard.posting(np.arange(len(x)), x, pivots, prefix) for x in (rows, queries)
    )
    expected = np.abs(rank_pivots(queries)[:, None] - rank_pivots(rows)).sum(axis=2)
    assert (2 * shard.footrule(query_block, prefix) == expected).all()


def test_recall_on_random_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9_000, 64)) * rng.uniform(0.1, 10, size=(9_000, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = PermutationIndex.build(vectors_df)
    results = index.search(vectors_df.filter("vec_id < 200"), block_rows=64).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors[:200] @ unit_vectors.T
    ground_truth = (-cosines).argsort(axis=1)[:, 1:6]
    assert index.n_shards == 3 and len(results) == 1_000
    assert (
        np.mean([row.vec_id in ground_truth[row.query_id] for row in results]) >= 0.95
    )
    assert [x.score for x in results] == approx(
        [cosines[x.query_id, x.vec_id] for x in results], 1e-12
    )


def test_duplicate_vectors_break_ties_by_lowest_id_and_spread_across_shards(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = PermutationIndex.build(vectors_df, n_pivots=64, prefix=16, shard_rows=200)
    results = sorted(
        index.search(vectors_df.filter("vec_id = 3"), k=4, rerank=10).collect()
    )
    assert [(row.rank, row.vec_id) for row in results] == [
        (1, 0),
        (2, 6),
        (3, 9),
        (4, 12),
    ]
    assert (
        max(len(_Shard.from_bytes(row.content).ids) for row in index.shards.collect())
        < 250
    )


def test_results_are_independent_of_shard_grouping_and_float_precision(
    spark, monkeypatch
):
    vectors = np.random.default_rng(4).normal(size=(600, 8)).astype(np.float32)
    double_df = table(spark, enumerate(vectors.tolist()))
    options = {"prefix": 200, "shard_rows": 100}
    float_df = double_df.withColumn("embedding", col("embedding").cast("array<float>"))
    double_index, float_index = (
        PermutationIndex.build(df, **options) for df in (double_df, float_df)
    )
    monkeypatch.setattr(neighbours, "stage_width", lambda _: 1)
    per_shard_results = double_index.search(
        double_df, rerank=10, rack_bytes=1
    ).collect()
    single_group_results = float_index.search(
        float_df, rerank=10, block_rows=200
    ).collect()
    assert len(single_group_results) == 3_000 and sorted(
        single_group_results
    ) == sorted(per_shard_results)
    assert double_index.n_bytes - float_index.n_bytes == vectors.nbytes


def test_duplicate_vectors_do_not_reduce_recall(spark):
    vectors = np.random.default_rng(3).normal(size=(3_000, 16))
    vectors[2_000:] = vectors[-1]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    results = (
        PermutationIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id < 200"), rerank=30)
        .collect()
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    fifth_best = np.sort(unit_vectors[:200] @ unit_vectors.T)[:, -6]
    assert (
        np.mean([row.score > fifth_best[row.query_id] - 1e-12 for row in results])
        >= 0.98
    )


def test_ignores_invalid_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["id", "vector", "shard", "score"], lit("mine"))
    )
    results = sorted(PermutationIndex.build(vectors_df).search(vectors_df).collect())
    assert [row.query_id for row in results] == [1, 1, 2, 2, 3, 3]
    assert [row.vec_id for row in results] == [2, 3, 1, 3, 2, 1]
    assert [x.score for x in results] == approx([0.6, -1, 0.6, -0.6, -0.6, -1])


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [1.0])]], ids=["empty", "null", "alone"]
)
def test_search_returns_empty_without_neighbours(spark, rows):
    assert (
        PermutationIndex.build(table(spark, rows)).search(table(spark, rows)).collect()
        == []
    )
