import math
from collections import defaultdict

import numpy as np
import pytest

from regulars.llm.dimension_scan import BlockTests, TopKCandidates
from regulars.llm.neighbours import SearchSettings, nearest_neighbours
from regulars.llm.queries import embedding_neighbours
from regulars.llm.tables import read_corpus_table
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(rows: list, vectors: dict[int, list[float]], k: int) -> float:
    """Return recall@k against exact search, also asserting that ordering and scores are correct."""
    ids = np.array([*vectors])
    matrix = np.array([*vectors.values()])
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert set(neighbours_by_query) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = dict(zip(ids.tolist(), (matrix * vectors[query_id]).sum(axis=1)))
        del scores[query_id]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(scores, key=lambda i: (-scores[i], i))[:k])
        )
    return hits / (k * len(neighbours_by_query))


def test_sample_embeddings(spark, medium_dir):
    vectors = dict(read_corpus_table(spark, medium_dir, "embeddings").collect())
    assert (
        compute_recall(embedding_neighbours(spark, medium_dir).collect(), vectors, 20)
        >= 0.93
    )


def test_recall_with_varying_norms_duplicates_and_small_tiles(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(12, 40))[rng.integers(12, size=2400)]
    matrix += rng.normal(size=(2400, 40))
    matrix *= rng.lognormal(0, 0.5, (2400, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame([*vectors.items()], VECTORS_SCHEMA)
    settings = SearchSettings(
        sample_rows=600, calibration_queries=60, tile_cells=40 * 100
    )
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, settings
    )
    assert compute_recall(neighbours.collect(), vectors, 10) >= 0.9


def test_most_candidates_are_pruned_before_last_block():
    matrix = np.random.default_rng(1).normal(size=(4000, 64))
    block_tests = BlockTests.draw(64, 16, 0.005, seed=0)
    tests_without_last_block = BlockTests(
        block_tests.rotations, [*block_tests.shares[:-1], math.inf]
    )
    queries = block_tests.prepare(np.arange(30), matrix[:30])
    candidates = block_tests.prepare(np.arange(4000), matrix)
    top_k = TopKCandidates(queries, candidates, 10, tests_without_last_block)
    top_k.scan(np.arange(30), np.arange(2000))
    query_indices, candidate_indices = top_k.survivors(
        np.arange(30), np.arange(2000, 4000)
    )
    assert len(query_indices) < 0.15 * 30 * 2000

    expected_pairs = np.argwhere(
        matrix[:30] @ matrix[2000:].T > top_k.scores[:, -1:]
    ) + (0, 2000)
    unpruned_pairs = set(zip(query_indices, candidate_indices))
    assert np.mean([tuple(pair) in unpruned_pairs for pair in expected_pairs]) > 0.98


def test_edge_case_vectors_ties_and_fewer_than_k_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(20 * (i + 1), vector) for i, vector in enumerate(invalid_vectors)] + [
        (None, [9.0, 9.0])
    ]
    rows += [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (2, [0.0, 1.0]),
        (1, [-4.0]),
    ]
    rows += [(4, [5.0, 0.0]), (4, [7.0, 0.0])]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20
    ).collect()
    assert sorted(neighbours) == [
        (0, 1, 4, 5.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
        (0, 4, 1, -4.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20
    )
    assert (
        neighbours.columns == ["query_id", "rank", "vec_id", "score"]
        and neighbours.collect() == []
    )
