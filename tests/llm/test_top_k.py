"""Tests that top-k search matches brute-force scoring of every candidate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bunchwatch.llm import jobs, top_k
from tests.builders import make_df
from tests.compare import assert_matches_sql, to_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize("magnitude", [1, 40, 10**5, 10**9])
def test_single_shard_matches_brute_force(magnitude):
    rng = np.random.default_rng(magnitude)
    for n_vectors, dim in [(1, 1), (2, 3), (7, 2), (301, 8)]:
        samples = rng.integers(-magnitude, magnitude + 1, (20 + n_vectors, dim))
        queries, vectors = samples[:20], samples[20:]
        queries[0] = 0
        indices, scores = top_k.best_candidates(queries, vectors, min(5, n_vectors))
        exact_scores = queries @ vectors.T
        assert (
            indices == np.argsort(-exact_scores, axis=1, kind="stable")[:, :5]
        ).all()
        assert (scores == np.take_along_axis(exact_scores, indices, axis=1)).all()


def test_scan_terminates_early_when_remaining_candidates_cannot_reach_top_k(
    monkeypatch,
):
    vectors = np.random.default_rng(0).integers(-10, 11, (4000, 8))
    vectors[:5] += 100
    unresolved_fractions = []
    read_lists = top_k.read_lists

    def spy_read_lists(values):
        for lower, upper in read_lists(values):
            assert (lower <= values).all() and (values <= upper).all()
            unresolved_fractions.append((lower < upper).mean())
            yield lower, upper

    monkeypatch.setattr(top_k, "read_lists", spy_read_lists)
    indices, _ = top_k.best_candidates(np.ones((1, 8), np.int64), vectors, 5)
    assert sorted(indices[0]) == [0, 1, 2, 3, 4] and unresolved_fractions == [0.5]


def test_sharded_and_blocked_search_matches_brute_force_with_ties(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, (150, 4))
    vectors[::3] = 2
    df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA).withColumn(
        "cell", F.lit("mine")
    )
    result_df = top_k.search_top_k(
        df.where("vec_id < 30"), df, 7, shard_rows=40, block_rows=12
    )
    expected = []
    for query_id, scores in enumerate((vectors[:30] @ vectors.T).tolist()):
        neighbors = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:7]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(neighbors, 1)
        ]
    assert to_sorted_rows(result_df) == expected


def test_handles_edge_case_vectors(spark):
    nan, infinity = float("nan"), float("inf")
    rows = [(0, [0.5, -0.01]), (1, [1.0]), (1, [1.0]), (2, []), (3, [1e30, 0.0])]
    rows += [
        (None, [1.0]),
        (4, None),
        (5, [None, 1.0]),
        (6, [nan, 1.0]),
        (7, [-infinity, 1.0]),
    ]
    vectors = top_k.quantize(
        make_df(spark, rows, "vec_id long, embedding array<float>")
    )
    result_df = top_k.search_top_k(vectors.where("vec_id IN (0, 4, 6)"), vectors, 20)
    assert to_sorted_rows(result_df) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 1, 32 * 64),
        (0, 3, 2, 0),
    ]


def test_no_queries_or_no_candidates(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_df = make_df(spark, [(1, [1])], VECTORS_SCHEMA)
    for queries, candidates in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert top_k.search_top_k(queries, candidates, 3).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.nearest_vectors(spark, sample_dir)
    assert_matches_sql(result_df, jobs.NEAREST_VECTORS_SQL, sample_dir)
