import itertools

import numpy as np
import pyarrow as pa
import pytest

from dashledger.llm.neighbours import find_nearest_neighbours
from dashledger.llm.pstable import HashTables
from dashledger.llm.queries import embedding_neighbours
from tests.llm import plain
from tests.llm.corpus import sample, twice, add_conflicting_columns


def embeddings(spark, vectors):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return add_conflicting_columns(
        spark.createDataFrame(
            pa.table([list(vectors), list(vectors.values())], schema=schema)
        )
    )


def collect_neighbours(df):
    neighbours_by_query = {}
    for query_id, rank, vec_id, score in sorted(df.collect()):
        neighbours_by_query.setdefault(query_id, []).append((vec_id, score))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


def compute_recall(actual, vectors, k):
    expected = plain.top_inner_products(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], k
    )
    assert actual.keys() == expected.keys()
    for query_id, neighbours in actual.items():
        assert len(dict(neighbours)) == k
        assert neighbours == sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))
        inner_products = [
            np.dot(vectors[query_id], vectors[vec_id])
            for vec_id, _ in neighbours
            if vec_id != query_id
        ]
        assert [score for _, score in neighbours] == pytest.approx(
            inner_products, rel=1e-12
        )
    return np.mean(
        [
            vec_id in dict(actual[query_id])
            for query_id in expected
            for vec_id, _ in expected[query_id]
        ]
    )


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in sample(large_sample_dir, "embeddings")
    }
    assert (
        compute_recall(
            collect_neighbours(embedding_neighbours(spark, large_sample_dir)),
            vectors,
            20,
        )
        >= 0.9
    )


def test_recall_with_varying_norms_hot_vector_small_tiles_and_untuned_queries(spark):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((3000, 12)) * rng.uniform(0.2, 3, (3000, 1))
    matrix[::3] = 4
    vectors = dict(enumerate(matrix))
    embeddings_df = embeddings(spark, vectors)
    actual = collect_neighbours(
        find_nearest_neighbours(
            embeddings_df,
            embeddings_df.filter("vec_id % 20 = 0"),
            10,
            tuning_queries=60,
            tile_values=3000,
        )
    )
    assert compute_recall(actual, vectors, 10) >= 0.9
    assert [vec_id for vec_id, _ in actual[0]] == list(range(3, 31, 3))


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    embeddings_df = twice(
        embeddings(
            spark,
            dict(
                enumerate(
                    [[1.0, 0.0], [-3.0, 1.0], [2.0], [2.0, 5.0], *invalid_vectors]
                )
            ),
        )
    )
    actual = collect_neighbours(find_nearest_neighbours(embeddings_df, embeddings_df))
    assert actual.keys() == {0, 1, 2, 3}
    assert actual[0] == [(2, 2.0), (3, 2.0), (1, -3.0)]


@pytest.mark.parametrize("vectors", [{}, {0: [1.0]}])
def test_returns_no_rows_without_candidates(spark, vectors):
    assert find_nearest_neighbours(
        embeddings(spark, vectors), embeddings(spark, vectors)
    ).isEmpty()


def test_probes_start_at_query_bucket_and_are_ordered_by_distance():
    hash_tables = HashTables.draw(dimension=5, tables=1, hashes=3, width=1.0, seed=1)
    query = np.random.default_rng(1).standard_normal((1, 5))
    bucket_offsets = (hash_tables.directions[0] @ query[0] + hash_tables.shifts[0]) % 1

    def squared_distance(perturbation):
        return sum(
            {-1: offset, 0: 0, 1: 1 - offset}[delta] ** 2
            for delta, offset in zip(perturbation, bucket_offsets)
        )

    sorted_perturbations = np.array(
        sorted(itertools.product((-1, 0, 1), repeat=3), key=squared_distance)
    )
    expected = (
        hash_tables.buckets(query)[0]
        + sorted_perturbations @ hash_tables.key_factors[0]
    )
    assert (
        hash_tables.probes(query, hash_tables.perturbations(27), 27)[0, 0].tolist()
        == expected.tolist()
    )
