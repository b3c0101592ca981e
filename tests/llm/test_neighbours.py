import math

import numpy as np
import pytest

from tests.llm.support import make_df, read_rows, write_table
from tests.support import assert_same_rows, final_plan
from tillwatch.llm.neighbours import nearest_neighbours, recall
from tillwatch.llm.queries import embedding_neighbours
from tillwatch.llm.vantage_tree import NearestNeighbourSearch, build_tree

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows = []
    for query_id in query_ids:
        scores = (
            (matrix * np.array(vectors[query_id], np.float32))
            .cumsum(axis=1)[:, -1]
            .tolist()
        )
        top_k = sorted(
            (-score, vec_id)
            for score, vec_id in zip(scores, vectors)
            if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def test_factor_one_is_exact_across_shards_with_varying_norms_and_duplicate_vectors(
    spark,
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 5)) * rng.lognormal(size=(1500, 1))
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -700))
    df = make_df(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = nearest_neighbours(
        df,
        df.filter("vec_id % 5 = 0"),
        count=7,
        factor=1,
        shard_values=1000,
        leaf_rows=4,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_neighbours(
        vectors, [key for key in vectors if key % 5 == 0], 7
    )
    assert "Cartesian" not in final_plan(result_df) and "NestedLoop" not in final_plan(
        result_df
    )


def test_sample_meets_recall_target_with_exact_scores(spark, sample):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample, "embeddings")
    }
    exact = brute_force_neighbours(
        vectors, [key for key in vectors if key % 20 == 0], 20
    )
    actual = embedding_neighbours(spark, sample).collect()
    assert (
        len(actual) == len(exact)
        and recall(
            make_df(spark, actual, NEIGHBOURS_SCHEMA),
            make_df(spark, exact, NEIGHBOURS_SCHEMA),
        )
        >= 0.9
    )
    assert all(
        row.score == pytest.approx(np.dot(vectors[row.query_id], vectors[row.vec_id]))
        for row in actual
    )
    assert (
        recall(
            make_df(spark, exact[::2], NEIGHBOURS_SCHEMA),
            make_df(spark, exact, NEIGHBOURS_SCHEMA),
        )
        == 0.5
    )


def test_high_norm_outliers_do_not_reduce_recall(spark, tmp_path):
    matrix = np.random.default_rng(3).normal(size=(4000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[[7, 1234, 2345]] *= 4
    vectors = dict(enumerate(matrix.tolist()))
    actual = embedding_neighbours(
        spark, write_table(tmp_path, "embeddings", vectors.items(), VECTORS_SCHEMA)
    ).collect()
    exact = brute_force_neighbours(vectors, list(range(0, 4000, 20)), 20)
    assert (
        recall(
            make_df(spark, actual, NEIGHBOURS_SCHEMA),
            make_df(spark, exact, NEIGHBOURS_SCHEMA),
        )
        == 1
    )
    assert sorted(map(tuple, actual)) == exact


def test_larger_approximation_factors_reduce_comparisons():
    points = np.random.default_rng(2).normal(size=(8000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = build_tree(np.arange(8000), points, 16)
    exact, relaxed, loose = (
        NearestNeighbourSearch(tree, np.arange(100), points[:100], 10, factor)
        for factor in (1, 1.5, 8)
    )
    assert loose.compared < relaxed.compared < exact.compared < 100 * 8000 / 2
    recalls = [
        np.mean([np.isin(*id_lists) for id_lists in zip(exact.ids, search.ids)])
        for search in (loose, relaxed)
    ]
    assert recalls[0] < 0.9 < recalls[1]


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 9])
def test_small_trees_index_every_row(rows):
    points = np.random.default_rng(rows).normal(size=(rows, 3))
    search = NearestNeighbourSearch(
        build_tree(np.arange(rows), points, 1), np.array([-1]), points[:1], rows, 1
    )
    assert sorted(search.ids[0]) == list(range(rows))


def test_handles_invalid_vectors_duplicate_rows_and_column_collisions(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [5.0, 0.0]),
        (3, [-1.0, 1.0]),
        (4, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    df = make_df(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
        extra=("score", "shard"),
    )
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -2.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -2.0),
    ]
    assert_same_rows(nearest_neighbours(df, df), expected)
    assert (
        nearest_neighbours(df.limit(0), df).collect()
        == nearest_neighbours(df, df.limit(0)).collect()
        == []
    )
    with pytest.raises(ValueError, match="factor"):
        nearest_neighbours(df, df, factor=0.5)
