import numpy as np
import pyarrow as pa
import pytest

from ledgerclose.llm.line_dedup import LineIndexShard, drop_repeated_lines
from ledgerclose.llm.queries import line_dedup, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.results import executed_plan, rows

parametrize_broadcast = pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, -1], ids=["in_place", "at_shards"]
)


def test_sample_corpus_matches_reference_sql(spark, sample_corpus):
    assert_query_matches_sql(spark, line_dedup, sample_corpus)


def test_edge_case_texts_match_reference_sql(spark, corpus):
    edge_cases = [
        "123456789\nééééééééé\n1234567890",
        "École normale",
        " a shared line",
        generate_prose(0, 9000),
    ]
    variants = ["\x0b A SHARED line\r\na shared line\n", "école normale"]
    texts = [*EDGE_CASE_TEXTS * 2, *edge_cases, *variants * 2, *edge_cases]
    assert_query_matches_sql(spark, line_dedup, corpus(texts))


def test_sharded_lookup_matches_broadcast_lookup(spark, sample_corpus, as_if_large):
    docs = read_table(spark, sample_corpus, "documents")
    broadcast_df = drop_repeated_lines(docs, shard_lines=40)
    assert "Exchange" not in executed_plan(broadcast_df)
    assert rows(drop_repeated_lines(docs, shard_lines=20, broadcast_bytes=0)) == rows(
        broadcast_df
    )


@parametrize_broadcast
def test_handles_duplicate_rows_null_ids_and_extra_columns(spark, broadcast_bytes):
    unique_line = "only in one document"
    shared_line = "in two documents"
    records = [
        (1, unique_line),
        (1, unique_line),
        (2, shared_line),
        (3, f"a\n{shared_line}\nb"),
        (None, shared_line),
        (4, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, records), "n_lines", "lost", "loser", "hash"
    )
    result = drop_repeated_lines(docs, broadcast_bytes=broadcast_bytes)
    assert set(result.columns) == {*docs.columns, "n_dropped"}
    assert rows(result, "doc_id", "text", "n_lines", "n_dropped", "lost") == [
        (None, "", 1, 1, None),
        *[(1, unique_line, 1, 0, "1")] * 2,
        (2, shared_line, 1, 0, "2"),
        (3, "a\nb", 3, 1, "3"),
        (4, "", 1, 0, "4"),
    ]


@parametrize_broadcast
def test_empty_input_returns_no_rows(spark, broadcast_bytes):
    assert (
        drop_repeated_lines(
            documents(spark, []), broadcast_bytes=broadcast_bytes
        ).count()
        == 0
    )


def test_keeps_lines_below_min_documents_threshold(spark):
    docs = documents(
        spark, [*["in three documents\nin two documents"] * 2, "in three documents"]
    )
    assert rows(drop_repeated_lines(docs, min_documents=3), "doc_id", "text")[1:] == [
        (1, "in two documents"),
        (2, ""),
    ]


@pytest.mark.parametrize("size", [1, 2, 65, 20_000])
def test_index_is_minimal_perfect_hash_and_rejects_unknown_keys(size):
    rng = np.random.default_rng(size)
    hashes, fingerprints, unknown_fingerprints = rng.integers(
        -(2**63), 2**63, (3, size)
    )
    hashes[: size // 2] = hashes[-1]
    shard = LineIndexShard(
        hashes, fingerprints, np.full(size, 2), np.zeros(size, np.int64)
    )
    assert sorted(shard.slots(hashes, fingerprints)) == list(range(size))
    assert shard.drops(hashes, fingerprints, pa.array([1] * size), 2).all()
    assert not shard.drops(hashes, unknown_fingerprints, pa.array([1] * size), 2).any()
