import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cursus.llm.frames import read_table
from cursus.llm.hilbert import hilbert_keys
from cursus.llm.neighbours import embedding_neighbours, nearest_neighbours
from cursus.sources.tables import create_literal_table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, queries, k=10):
    neighbours = []
    for query_id, query_vector in sorted(queries.items()):
        ranked = sorted(
            (math.dist(query_vector, v), n) for n, v in vectors.items() if n != query_id
        )
        neighbours += [
            (query_id, rank, n, score) for rank, (score, n) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def recall(actual, expected):
    pairs = {(row.query_id, row.vec_id) for row in actual}
    return np.mean([(query_id, vec_id) in pairs for query_id, _, vec_id, _ in expected])


def assert_exact(actual, expected):
    assert [row[:3] for row in sorted(actual)] == [row[:3] for row in expected]
    assert [row.score for row in sorted(actual)] == pytest.approx(
        [r[3] for r in expected], rel=1e-12
    )


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_axes))).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_small_window_has_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 32))[np.arange(6000) % 200]
    vectors = dict(enumerate((points + 0.1 * rng.normal(size=points.shape)).tolist()))
    df = create_literal_table(spark, vectors.items(), SCHEMA)
    actual = nearest_neighbours(
        df, df.filter("vec_id % 61 = 0"), window=30, rows_per_block=500
    )
    queries = {n: vector for n, vector in vectors.items() if n % 61 == 0}
    assert recall(actual.collect(), brute_force_neighbours(vectors, queries)) >= 0.95


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark, as_on_a_cluster):
    points = np.random.default_rng(1).normal(size=(600, 6))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = create_literal_table(spark, vectors.items(), SCHEMA)
    actual = nearest_neighbours(
        df, df.filter("vec_id % 3 = 0"), window=12, rows_per_block=40
    )
    assert_exact(
        actual.collect(),
        brute_force_neighbours(vectors, {n: vectors[n] for n in range(0, 600, 3)}),
    )


def test_handles_invalid_rows_duplicates_column_name_collisions_and_external_queries(
    spark,
):
    valid_vectors = {1: [1e9, 1.0], 2: [1e9, 1.5], 3: [1e9, 0.5], 4: [-3.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (4, [5.0, 5.0]),
    ]
    colliding_columns = dict.fromkeys(
        ("id", "vector", "score", "places"), F.lit("mine")
    )
    df = create_literal_table(spark, rows * 2, SCHEMA).withColumns(colliding_columns)
    queries = create_literal_table(spark, [*rows, (99, [2.0, 2.0])], SCHEMA)
    actual = nearest_neighbours(df, queries, k=3).collect()
    assert_exact(
        actual,
        brute_force_neighbours(valid_vectors, valid_vectors | {99: [2.0, 2.0]}, k=3),
    )


def test_empty_vectors_or_queries_return_no_rows(spark):
    df = create_literal_table(spark, [(1, [1.0])], SCHEMA)
    assert nearest_neighbours(df.limit(0), df).collect() == []
    assert nearest_neighbours(df, df.limit(0)).collect() == []


def test_recall_holds_for_queries_outside_the_calibration_sample(spark, medium_tables):
    df = read_table(spark, medium_tables, "embeddings")
    vectors = dict(df.select("vec_id", "embedding").collect())
    assert (
        recall(
            nearest_neighbours(df, df).collect(),
            brute_force_neighbours(vectors, vectors),
        )
        >= 0.95
    )


def test_finds_neighbours_of_every_hundredth_embedding(spark, small_tables):
    vectors = dict(
        read_table(spark, small_tables, "embeddings").drop("label").collect()
    )
    actual = embedding_neighbours(spark, small_tables).collect()
    expected = brute_force_neighbours(
        vectors, {n: vector for n, vector in vectors.items() if n % 100 == 0}
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id])
        )
