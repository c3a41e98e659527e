"""Test cross-polytope LSH nearest-neighbour search against brute force."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, DoubleType

from tallyhour.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from tallyhour.llm.neighbours import build_index
from tallyhour.llm.queries import nearest_embeddings, read_table
from tallyhour.schemas import BIGINT
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_row_counts


def embeddings(spark, rows):
    return table(
        spark, rows, vec_id=BIGINT, embedding=ArrayType(DoubleType())
    ).repartition(3)


def brute_force_neighbours(vectors, query_ids, k=5):
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = Counter()
    for query_id in query_ids:
        scores = (unit_vectors @ unit_vectors[query_id]).round(12)
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours.update(
            (query_id, rank, vec_id, round(float(scores[vec_id]), 9))
            for rank, vec_id in enumerate(nearest, 1)
        )
    return neighbours


def test_hadamard_transform_matches_orthonormal_matrix():
    matrix = (
        np.kron(np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]])
        / 8**0.5
    )
    assert np.allclose(hadamard_transform(np.eye(8)), matrix)


def test_probe_sequence_starts_at_query_buckets_and_has_stable_prefix():
    tables = CrossPolytopeTables.draw(dimensions=20, tables=3, bits=9, seed=1)
    vectors = np.random.default_rng(1).normal(size=(30, 20))
    all_probes = tables.probes(vectors, tables.total_buckets)

    assert (np.sort(all_probes) == np.arange(3 * 2**9)).all()
    assert (all_probes[:, :3] == tables.buckets(vectors)).all()
    assert (all_probes[:, :40] == tables.probes(vectors, 40)).all()


def test_query_reaches_90_percent_recall_with_exact_scores(spark, large_extract):
    vectors = [
        row.embedding
        for row in read_table(spark, large_extract, "embeddings")
        .orderBy("vec_id")
        .collect()
    ]
    expected = {
        (query_id, *rest)
        for query_id, _, *rest in brute_force_neighbours(
            vectors, range(0, len(vectors), 50)
        )
    }
    result = nearest_embeddings(spark, large_extract)

    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    pairs = collect_row_counts(result, "query_id", "vec_id", "score")
    assert pairs.total() == len(expected) and len(expected & set(pairs)) >= 0.9 * len(
        expected
    )


def test_clustered_vectors_need_few_probes_and_skewed_buckets_are_fully_searched(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(41, 24))[[0] * 200 + [1 + i // 10 for i in range(400)]]
    vectors = (centres + rng.normal(size=centres.shape) * 0.02).tolist()
    embeddings_df = embeddings(spark, list(enumerate(vectors)))
    index = build_index(embeddings_df, tables=8, bucket_rows=2)

    assert (index.probes, index.sample_recall) == (8, 1.0)
    assert collect_row_counts(
        index.search(embeddings_df.filter("vec_id % 2 = 0"), block_rows=80)
    ) == brute_force_neighbours(vectors, range(0, 600, 2))


def test_falls_back_to_exact_search_with_too_few_candidates(spark):
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.normal(size=(20, 24)), 10, axis=0)
    vectors = np.vstack(
        [centres + rng.normal(size=centres.shape) * 0.001, rng.normal(size=(30, 24))]
    )
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df.filter("vec_id < 202"), tables=2, bucket_rows=1)
    buckets = index.tables.buckets(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    isolated_ids = [
        n
        for n in range(200, 230)
        if (buckets[:202] == buckets[n]).any(axis=1).sum() < 5
    ]
    assert index.probes == 2 and len(isolated_ids) > 10

    actual = collect_row_counts(index.search(embeddings_df, block_rows=40))
    assert Counter(row[0] for row in actual.elements()) == dict.fromkeys(range(230), 5)
    for query_id in isolated_ids:
        expected = brute_force_neighbours(
            vectors[sorted({*range(202), query_id})], [min(query_id, 202)]
        )
        assert {row[1:] for row in actual if row[0] == query_id} == {
            row[1:] for row in expected
        }


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        *[(vec_id, [3.0, 4.0]) for vec_id in (*range(10, 40), 10, 11)],
    ]
    rows += [(50, [1e300]), (51, [1e-300, 0.0])]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, rows), "vector", "rank", "query_id", "place"
    )
    index = build_index(embeddings_df, k=2)
    exhaustive_index = replace(index, probes=index.tables.total_buckets)

    assert sorted(
        collect_row_counts(
            exhaustive_index.search(
                embeddings_df.filter("vec_id < 11 OR vec_id IN (39, 50)")
            )
        ).elements()
    ) == [
        (10, 1, 11, 1.0),
        (10, 2, 12, 1.0),
        (39, 1, 10, 1.0),
        (39, 2, 11, 1.0),
        (50, 1, 51, 1.0),
        (50, 2, 10, 0.6),
    ]


@pytest.mark.parametrize(
    "vectors",
    [[], [[1.0, 2.0]], [[1.0, 0.0], [-1.0, 0.0]]],
    ids=["none", "one", "opposite"],
)
def test_returns_all_other_vectors_when_fewer_than_k(spark, vectors):
    embeddings_df = embeddings(spark, list(enumerate(vectors)))
    assert collect_row_counts(build_index(embeddings_df).search(embeddings_df)) == (
        brute_force_neighbours(vectors, range(len(vectors))) if vectors else {}
    )
