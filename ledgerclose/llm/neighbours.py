"""Approximate nearest neighbour search by inner product, using an LSH forest.

The index follows Bawa, Condie and Ganesan, "LSH Forest" (2005). Searches use the stopping rule from
Aumüller et al., "PUFFINN" (2019), which needs no dataset-specific tuning.
"""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.llm.arrays import concat_ranges
from ledgerclose.llm.tasks import ship_library
from ledgerclose.operators.generic.joins import spread
from ledgerclose.operators.generic.running import top_n_per_group

HASH_BITS = 48

# Sorting by these columns puts each shard replica's vectors right before the queries that probe it.
_PROBE_GROUP_COLUMNS = ["width", "shard", "block", "asks"]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    recall: float = 0.95,
    trees: int = 128,
    shard_rows: int = 32_768,
    block_rows: int = 2_048,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top ``count`` vectors by inner product: query_id, rank, vec_id, score.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Vectors are sharded by
    a hash of their id, so identical embeddings do not cause skew. Each task builds a shard's forest
    once and streams queries through it. Shards are replicated once per ``block_rows`` queries, but
    only as far as there are idle tasks. Each true neighbour is found with probability at least
    ``recall``, and scores are exact in double precision.

    A query never matches its own id, and ties are broken by the smaller id. Rows are dropped if the
    id is null or the vector is null, empty, zero or has a null or non-finite component. Only
    vectors of the same dimension are compared. Rows are deduplicated by id.
    """
    if count < 1 or not 0 < recall <= 1 or not 0 < trees < 2 ** (64 - HASH_BITS) - 1:
        raise ValueError("Expected count >= 1, 0 < recall <= 1 and 0 < trees < 65535")
    ship_library(vectors.sparkSession)
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    n_blocks = max(1, min(n_tasks // n_shards, math.ceil(queries.count() / block_rows)))
    bucket_counts = {"shard": n_shards, "block": n_blocks}
    queries = (
        spread(queries, "vec_id")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )

    def assign_buckets(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        return df.select(
            "*",
            F.size("embedding").alias("width"),
            F.lit(hash_col == "block").alias("asks"),
            F.pmod(F.xxhash64("vec_id"), F.lit(bucket_counts[hash_col])).alias(
                hash_col
            ),
            F.explode(
                F.sequence(F.lit(0), F.lit(bucket_counts[replica_col] - 1))
            ).alias(replica_col),
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_key = forest = None
        for (*key, is_query), group in groupby(
            _split_by_probe_group(batches), _get_probe_group_key
        ):
            if not is_query:
                shard = pa.Table.from_batches(group)
                indexed_key = key
                forest = _LshForestIndex(*_deduplicate_vectors(shard), trees, seed)
            elif key == indexed_key:
                for batch in group:
                    yield forest.search(
                        *_deduplicate_vectors(pa.table(batch)), count, recall
                    )

    bucketed_df = assign_buckets(vectors, "shard", "block").unionByName(
        assign_buckets(queries, "block", "shard")
    )
    candidates_df = (
        spread(bucketed_df, "width", "shard", "block")
        .sortWithinPartitions(_PROBE_GROUP_COLUMNS)
        .mapInArrow(search_partition, "query_id long, vec_id long, score double")
    )
    top_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return top_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _split_by_probe_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever a value in ``_PROBE_GROUP_COLUMNS`` changes."""
    for batch in batches:
        group_keys = np.column_stack([batch[name] for name in _PROBE_GROUP_COLUMNS])
        starts = np.flatnonzero(np.diff(group_keys, axis=0, prepend=-1).any(axis=1))
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def _get_probe_group_key(piece: pa.RecordBatch) -> list:
    return [piece[name][0].as_py() for name in _PROBE_GROUP_COLUMNS]


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a matrix with the first vector for each id."""
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return ids, values.reshape(table.num_rows, -1)[first_indices].astype(np.float64)


class _LshForestIndex:
    """LSH forest for one shard, stored as a single sorted array of (tree number, hash) keys."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int
    ) -> None:
        self._ids, self._vectors = ids, vectors
        shape = (trees, vectors.shape[1] + 1, HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        # Add a coordinate that equalises the norms, so ranking by angle ranks by inner product.
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._radius = norms.max(initial=np.finfo(float).tiny)
        extra_coordinate = np.sqrt(1 - (norms / self._radius) ** 2)
        self._rough = (vectors / self._radius).astype(np.float32)
        keys = self._hashed(np.column_stack([self._rough, extra_coordinate]))
        # Pad both ends with sentinel keys, so every position has a left and a right neighbour.
        self._rows = np.pad(keys.argsort(axis=1).astype(np.int32).ravel(), 1)
        keys.sort(axis=1)
        self._keys = np.pad(keys.ravel(), 1)
        self._keys[-1] = np.iinfo(np.uint64).max

    def search(
        self, ids: np.ndarray, queries: np.ndarray, count: int, recall: float
    ) -> pa.RecordBatch:
        norms = np.hypot.reduce(queries, axis=1, initial=0)
        keys = self._hashed(np.pad(queries / norms[:, None], [(0, 0), (0, 1)])).T.copy()
        query_ids, vec_ids, scores = [], [], []
        for query_id, query, norm, query_keys in zip(ids, queries, norms, keys):
            rows, row_scores = self._ascend(
                query_id, query, norm, query_keys, count, recall
            )
            query_ids += [query_id] * len(rows)
            vec_ids += self._ids[rows].tolist()
            scores += row_scores.tolist()
        columns = [
            np.array(query_ids, np.int64),
            np.array(vec_ids, np.int64),
            np.array(scores),
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _hashed(self, points: np.ndarray) -> np.ndarray:
        points = points.astype(np.float32)
        packed = np.zeros((len(self._planes), len(points), 8), np.uint8)
        for tree, planes in enumerate(self._planes):
            packed[tree, :, : HASH_BITS // 8] = np.packbits(points @ planes > 0, axis=1)
        keys = packed.view("<u8")[:, :, 0]
        keys |= np.arange(1, len(keys) + 1, dtype=np.uint64)[:, None] << HASH_BITS
        return keys

    def _ascend(
        self,
        query_id: int,
        query: np.ndarray,
        norm: float,
        keys: np.ndarray,
        count: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one query's top rows and scores, shortening the hash prefix in all trees at once."""
        low = high = np.searchsorted(self._keys, keys)
        unvisited = self._ids != query_id
        unit_query = (query / norm).astype(np.float32)
        tolerance = 2 * (len(query) + 2) * np.finfo(np.float32).eps
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        cosine = -1.0
        while True:
            xor_distances = np.minimum(
                self._keys[low - 1] ^ keys, self._keys[high] ^ keys
            )
            # Start from the longest prefix that matches in half of the trees.
            xor_distance = (
                xor_distances.min()
                if len(rows)
                else np.sort(xor_distances)[len(xor_distances) // 2]
            )
            prefix_len = HASH_BITS - int(xor_distance).bit_length()
            # Minimum per-bit collision probability of any vector that beats the worst result.
            collision_prob = 1 - math.acos(cosine) / math.pi
            if (
                prefix_len < 0
                or (1 - collision_prob ** (prefix_len + 1)) ** len(keys) < 1 - recall
            ):
                return rows, scores
            suffix_mask = np.uint64((1 << HASH_BITS - prefix_len) - 1)
            next_low = np.searchsorted(self._keys, keys & ~suffix_mask)
            next_high = np.searchsorted(self._keys, keys | suffix_mask, "right")
            starts = np.concatenate([next_low, high])
            new_positions = concat_ranges(
                starts, np.concatenate([low, next_high]) - starts
            )
            low, high = next_low, next_high

            probed = np.zeros_like(unvisited)
            probed[self._rows.take(new_positions).astype(np.intp)] = True
            new_rows = np.flatnonzero(probed & unvisited)
            unvisited &= ~probed
            # Prune most candidates in single precision, then score the rest exactly.
            new_rows = new_rows[
                self._rough.take(new_rows, axis=0) @ unit_query >= cosine - tolerance
            ]
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate(
                [scores, np.einsum("ij,j->i", self._vectors[new_rows], query)]
            )
            top_indices = np.lexsort((rows, -scores))[:count]
            rows = rows[top_indices]
            scores = scores[top_indices]
            if len(rows) == count:
                cosine = min(1, max(-1, scores[-1] / norm / self._radius))
