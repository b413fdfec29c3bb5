import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerclose.llm.neighbours import nearest_neighbours
from ledgerclose.llm.queries import embedding_neighbours
from ledgerclose.session import temporary_settings
from tests.llm.support import with_conflicting_columns
from tests.support.results import rows


def make_vectors_df(spark, records):
    return spark.createDataFrame(list(records), "vec_id long, embedding array<double>")


def recall_against_brute_force(results, matrix, query_ids, k):
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    assert len(results) == k * len(query_ids)
    assert all(
        score == pytest.approx(scores[query, neighbour])
        for query, _, neighbour, score in results
    )
    exact_top_k = {
        (query, neighbour)
        for query in query_ids
        for neighbour in np.argsort(-scores[query])[:k]
    }
    return len(
        exact_top_k & {(query, neighbour) for query, _, neighbour, _ in results}
    ) / len(exact_top_k)


def test_recall_on_sample_corpus(spark, sample_corpus):
    table = pq.read_table(f"{sample_corpus}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    results = rows(embedding_neighbours(spark, sample_corpus))
    assert (
        recall_against_brute_force(results, matrix, range(0, len(matrix), 20), 20)
        >= 0.95
    )


def test_recall_with_varying_norms_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 16)) * rng.lognormal(0, 0.7, (3000, 1))
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id < 60")
    result_df = nearest_neighbours(
        vectors_df, queries_df, 10, shard_rows=1000, block_rows=25
    )
    assert recall_against_brute_force(rows(result_df), matrix, range(60), 10) >= 0.95


def test_handles_duplicate_queries_small_batches_and_more_shards_than_tasks(spark):
    matrix = np.random.default_rng(3).standard_normal((300, 8))
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    mismatched_dim_df = make_vectors_df(spark, [(300, [1.0, 2.0])])
    queries_df = (
        vectors_df.union(vectors_df).filter("vec_id < 30").union(mismatched_dim_df)
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        results = rows(
            nearest_neighbours(
                vectors_df, queries_df, 5, recall=1, trees=4, shard_rows=15
            )
        )
    assert recall_against_brute_force(results, matrix, range(30), 5) == 1


def test_low_recall_target_stops_search_early(spark):
    matrix = np.random.default_rng(2).standard_normal((2000, 32))
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 40"), 10, recall=0.3
    )
    assert (
        0.3 <= recall_against_brute_force(rows(result_df), matrix, range(40), 10) < 0.9
    )


def test_breaks_ties_by_lowest_id(spark):
    vectors_df = make_vectors_df(
        spark, ((vec_id, [0.3, -0.7, 0.1]) for vec_id in range(200))
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, shard_rows=50
    )
    assert rows(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    valid_records = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [0.0, 1e-30]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_records, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 3)]
    )
    vectors_df = with_conflicting_columns(vectors_df, "shard", "block", "rank", "score")
    assert rows(nearest_neighbours(vectors_df, vectors_df)) == [
        (0, 1, 2, 0.0),
        (0, 2, 1, -2.0),
        (1, 1, 2, 0.0),
        (1, 2, 0, -2.0),
        (2, 1, 0, 0.0),
        (2, 2, 1, 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert (
        rows(nearest_neighbours(non_empty_df, empty_df))
        == rows(nearest_neighbours(empty_df, non_empty_df))
        == []
    )
