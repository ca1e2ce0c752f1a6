from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthline.llm.multiprobe import (
    sample_hash_family,
    perturbations,
    tune_hash_family,
)
from hearthline.llm.neighbours import (
    TILE_ROWS,
    exact_neighbours,
    nearest_neighbours,
    shortlist_candidates,
)
from hearthline.llm.queries import embedding_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, settings


def create_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def reference_neighbours(vectors, query_ids, k=10):
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        distances = np.linalg.norm(
            matrix - np.array(vectors[query_id], float), axis=1
        ).tolist()
        nearest = sorted(pair for pair in zip(distances, ids) if pair[1] != query_id)[
            :k
        ]
        for rank, (score, vec_id) in enumerate(nearest, 1):
            yield {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}


def assert_neighbour_recall(actual, vectors, query_ids):
    expected = list(reference_neighbours(vectors, query_ids))
    actual = sorted(
        actual, key=lambda row: (row["query_id"], row["score"], row["vec_id"])
    )
    assert [(row["query_id"], row["rank"]) for row in actual] == [
        (row["query_id"], row["rank"]) for row in expected
    ]
    for row in actual:
        exact_distance = np.linalg.norm(
            np.subtract(vectors[row["query_id"]], vectors[row["vec_id"]])
        )
        assert row["score"] == pytest.approx(exact_distance, rel=1e-12)
    actual_pairs, expected_pairs = (
        {(row["query_id"], row["vec_id"]) for row in rows}
        for rows in (actual, expected)
    )
    assert len(actual_pairs & expected_pairs) >= 0.9 * len(expected_pairs)


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count // 30, 24)).repeat(30, axis=0) + 0.15 * rng.normal(
        size=(count, 24)
    )


def test_perturbations_cover_all_valid_sets_in_expected_score_order():
    perturbation_sets = perturbations(projections=3, count=100)
    assert sorted(
        map(tuple, perturbation_sets[:, :3] - perturbation_sets[:, :2:-1])
    ) == list(product((-1, 0, 1), repeat=3))
    assert np.all(np.diff(perturbation_sets @ np.arange(1, 7) ** 2) >= 0)


def test_probes_query_buckets_first_then_others_by_hit_probability():
    family = sample_hash_family(24, tables=2, projections=8, width=3.0, probes=64)
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(2_000, 24))
    sequence = family.probe_sequence(queries)
    assert np.array_equal(np.sort(sequence[:, :2]), np.sort(family.buckets(queries)))
    neighbour_buckets = family.buckets(queries + 0.15 * rng.normal(size=queries.shape))
    hits_per_probe = (sequence[:, :, None] == neighbour_buckets[:, None, :]).sum(
        axis=(0, 2)
    )
    assert np.all(
        np.diff(
            [hits_per_probe[start : 2 * start].mean() for start in (1, 2, 4, 8, 16, 32)]
        )
        < 0
    )


def test_index_scans_small_fraction_of_clustered_vectors():
    matrix = generate_clustered_vectors(3_000)
    queries = matrix[::50]
    ground_truth = [
        matrix[np.argsort(np.linalg.norm(matrix - query, axis=1))[1:11]]
        for query in queries
    ]
    family = tune_hash_family(
        queries,
        ground_truth,
        matrix[::6],
        len(matrix),
        tables=6,
        recall=0.96,
        max_probes=256,
    )
    buckets = family.buckets(matrix)
    assert (
        np.mean(
            [
                np.isin(buckets, probes).any(axis=1).mean()
                for probes in family.probe_sequence(queries)
            ]
        )
        < 0.05
    )


@pytest.mark.parametrize(
    ("centre", "spread"), [(0, 1), (1e7, 1), (1, 1e-9), (0, 1e-160), (1e160, 1e150)]
)
def test_shortlist_retains_true_neighbours_despite_rounding_error(centre, spread):
    matrix = centre + spread * generate_clustered_vectors(300)
    for query, shortlist in zip(
        matrix,
        shortlist_candidates(matrix, matrix[:20], [np.arange(100, 300)] * 20, 10),
    ):
        squared_distances = np.square(matrix[100:] - query).sum(axis=1)
        assert set(
            100 + np.flatnonzero(squared_distances <= np.sort(squared_distances)[9])
        ) <= set(shortlist)
        assert len(shortlist) == 10 or (centre, spread) != (0, 1)


def test_neighbours_are_deduplicated_by_vector_id(spark):
    duplicate_id_rows = [(1, [1.0, step / 100]) for step in range(1, 30)]
    vectors_df = create_vectors_df(
        spark,
        [
            (0, [1.0, 0.0]),
            *duplicate_id_rows,
            *[(vec_id, [1.0, vec_id]) for vec_id in range(2, 40)],
        ],
    )
    neighbours_df = (
        exact_neighbours(vectors_df, vectors_df.where("vec_id = 0"), k=3)
        .orderBy("rank")
        .select("vec_id", "score")
    )
    assert neighbours_df.collect() == [(1, 0.01), (2, 2.0), (3, 3.0)]


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    table = pq.read_table(f"{large_sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    assert_neighbour_recall(
        collect_rows(embedding_neighbours(spark, large_sample_dir)), vectors, query_ids
    )


def test_handles_small_tiles_and_heavily_duplicated_vector(spark):
    matrix = generate_clustered_vectors(900)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    query_ids = range(0, 900, 20)
    vectors_df = create_vectors_df(spark, vectors.items())
    queries_df = vectors_df.where("vec_id % 20 = 0")
    with settings(spark, {TILE_ROWS.key: 40}):
        approximate = collect_rows(nearest_neighbours(vectors_df, queries_df))
        exact = collect_rows(exact_neighbours(vectors_df, queries_df))
    assert_same_rows(exact, list(reference_neighbours(vectors, query_ids)))
    assert_neighbour_recall(approximate, vectors, query_ids)
    assert sorted(
        row["vec_id"] for row in approximate if row["query_id"] == 60
    ) == list(range(0, 30, 3))


def test_returns_all_valid_vectors_when_fewer_than_k(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [0.0, 1.0], 2: [0.0, -1.0], 3: [1e6, 1e6]}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = create_vectors_df(
        spark,
        [
            *valid_vectors.items(),
            (1, valid_vectors[1]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert_same_rows(
        collect_rows(nearest_neighbours(vectors_df, vectors_df)),
        list(reference_neighbours(valid_vectors, valid_vectors)),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        collect_rows(
            nearest_neighbours(
                create_vectors_df(spark, rows), create_vectors_df(spark, rows)
            )
        )
        == []
    )
