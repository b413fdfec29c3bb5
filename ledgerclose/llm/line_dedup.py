"""Deduplicate lines across documents by probing a sharded minimal perfect hash index.

Lines are shuffled only as 128-bit hashes. Lines that occur in a single document are not indexed:
their lookup fails the fingerprint check, which is equivalent to a document count of one.
"""

import math
import pickle
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.llm.arrays import to_list_array, parent_indices, splitmix64
from ledgerclose.llm.columns import unique_column_name
from ledgerclose.llm.tasks import map_texts
from ledgerclose.operators.generic.joins import broadcast_if_small
from ledgerclose.sources.folders import materialize


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 10,
    min_documents: int = 2,
    with_counts: bool = True,
    shard_lines: int = 100_000,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove each duplicate line from all but the smallest ``doc_id`` that contains it.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    A normalized line is a duplicate if it has at least ``min_length`` code points and occurs in at
    least ``min_documents`` documents. ``with_counts`` adds ``n_lines`` (before removal) and
    ``n_dropped``, replacing any columns with those names; all other columns pass through.

    If the index fits in ``broadcast_bytes``, it is broadcast and no text is shuffled. Otherwise,
    line hashes are shuffled to the shards and the results are joined back to the documents.

    A null or empty text counts as one empty line and is returned as an empty string. Rows with the
    same id count as one document and are all returned. Rows with a null id do not contribute to
    document counts, but still have duplicate lines removed.
    """
    if min_documents < 2:
        raise ValueError("A shared line stands in at least two documents")
    index, n_shards = _build_index(docs, min_length, shard_lines)
    if (index.agg(F.sum("bytes")).first()[0] or 0) <= broadcast_bytes:
        prober = _probe_broadcast(docs, index, n_shards, min_documents)
    else:
        prober = _probe_partitioned(
            docs, index, n_shards, min_documents, min_length, 10 * shard_lines
        )
    input_df, probe_col, get_drop_mask = prober

    def remove_lines(texts: pa.Array, probe_values: pa.Array) -> tuple:
        lines = _Lines.of(texts, min_length)
        keep_mask = np.ones(len(lines.rows), bool)
        keep_mask[lines.keyed] = ~get_drop_mask(lines, probe_values)
        n_lines = np.bincount(lines.rows, minlength=len(texts))
        n_kept = np.bincount(lines.rows[keep_mask], minlength=len(texts))
        kept_lines = to_list_array(
            lines.values.filter(keep_mask).cast(pa.string()), n_kept
        )
        return pc.binary_join(kept_lines, "\n"), n_lines, n_lines - n_kept

    output_fields = ["text string", "n_lines long", "n_dropped long"][
        : 3 if with_counts else 1
    ]
    passthrough_cols = docs.drop(*(field.split()[0] for field in output_fields)).columns
    return map_texts(
        input_df, remove_lines, ", ".join(output_fields), passthrough_cols, [probe_col]
    )


@dataclass(frozen=True)
class _Lines:
    """A batch's lines and row indices, with both hash halves of lines that meet ``min_length``."""

    values: pa.Array
    rows: np.ndarray
    keyed: np.ndarray
    hashes: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_length: int) -> "_Lines":
        lines = pc.split_pattern(texts, "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        key_bytes = (
            keys.take(eligible_indices)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        hash_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<i8"
        )
        return cls(
            lines.flatten(),
            parent_indices(lines),
            eligible_indices,
            hash_halves[::2],
            hash_halves[1::2],
        )


class LineIndexShard:
    """Dense arrays of each indexed line's fingerprint, document count and smallest ``doc_id``.

    Uses the perfect hash of Limasset et al., "Fast and scalable minimal perfect hashing for
    massive key sets" (2017): a key sets its bit in the first level where it has no collision, and
    its slot is the rank of that bit (the number of set bits before it).
    """

    def __init__(
        self,
        hashes: np.ndarray,
        fingerprints: np.ndarray,
        doc_counts: np.ndarray,
        first_doc_ids: np.ndarray,
    ) -> None:
        levels, pending = [], np.arange(len(hashes))
        while len(pending):
            n_bits = 64 * math.ceil(len(pending) / 32)
            positions = self._bit(
                hashes[pending], fingerprints[pending], len(levels), n_bits
            )
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            pending = pending[~levels[-1][positions]]
        self._bounds = np.cumsum([0, *map(len, levels)]).tolist()
        self._bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._bits)
        self._taken_before = np.cumsum(popcounts, dtype=np.uint32) - popcounts

        slot_order = np.argsort(self.slots(hashes, fingerprints))
        self._fingerprints = fingerprints[slot_order]
        self._firsts = first_doc_ids[slot_order]
        self._counts = doc_counts[slot_order].astype(
            np.min_scalar_type(doc_counts.max())
        )

    def slots(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys not in the index get an arbitrary slot."""
        slots = np.zeros(len(hashes), np.int64)
        pending = np.arange(len(hashes))
        for level, (start, stop) in enumerate(pairwise(self._bounds)):
            bit = start + self._bit(
                hashes[pending], fingerprints[pending], level, stop - start
            )
            word = self._bits[bit >> 6]
            mask = np.uint64(1) << (bit & 63).astype(np.uint64)
            rank = self._taken_before[bit >> 6] + np.bitwise_count(word & (mask - 1))
            is_set = word & mask > 0
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        return slots

    def drops(
        self,
        hashes: np.ndarray,
        fingerprints: np.ndarray,
        doc_ids: pa.Array,
        min_documents: int,
    ) -> np.ndarray:
        """Return a mask of the lines to drop: duplicates that are kept in a different document."""
        slots = self.slots(hashes, fingerprints)
        kept_elsewhere = np.asarray(
            pc.not_equal(doc_ids, self._firsts[slots]).fill_null(True)
        )
        is_indexed = self._fingerprints[slots] == fingerprints
        return is_indexed & (self._counts[slots] >= min_documents) & kept_elsewhere

    @staticmethod
    def _bit(
        hashes: np.ndarray, fingerprints: np.ndarray, level: int, n_bits: int
    ) -> np.ndarray:
        mixed = splitmix64(
            hashes.view(np.uint64) ^ splitmix64(fingerprints.view(np.uint64) + level)
        )
        return (mixed % n_bits).astype(np.int64)


# The DataFrame to rewrite, its probe column, and a function that computes a drop mask from it.
_Prober = tuple[DataFrame, Column, Callable[[_Lines, pa.Array], np.ndarray]]


def _line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    def hash_lines(texts: pa.Array, doc_ids: pa.Array) -> tuple:
        lines = _Lines.of(texts, min_length)
        return doc_ids.take(lines.rows[lines.keyed]), lines.hashes, lines.fingerprints

    schema = "doc_id long, hash long, fingerprint long"
    return map_texts(
        docs, hash_lines, schema, keep=(), arguments=[F.col("doc_id")]
    ).distinct()


def _build_index(
    docs: DataFrame, min_length: int, shard_lines: int
) -> tuple[DataFrame, int]:
    """Return the materialized shards and ``n_shards``. A line's shard is ``hash % n_shards``."""
    duplicate_lines = materialize(
        _line_hashes(docs, min_length)
        .groupBy("hash", "fingerprint")
        .agg(F.count("doc_id").alias("documents"), F.min("doc_id").alias("first"))
        .filter("documents > 1")
    )
    n_shards = max(1, math.ceil(duplicate_lines.count() / shard_lines))

    def build_shard(key: tuple, lines: pa.Table) -> pa.Table:
        columns = (
            lines[name].to_numpy()
            for name in ("hash", "fingerprint", "documents", "first")
        )
        serialized = pickle.dumps(LineIndexShard(*columns))
        return pa.table(
            {
                "shard": [key[0].as_py()],
                "bytes": [len(serialized)],
                "arrays": [serialized],
            }
        )

    index = (
        duplicate_lines.withColumn("shard", F.pmod("hash", F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(build_shard, "shard long, bytes long, arrays binary")
    )
    return materialize(index), n_shards


def _probe_broadcast(
    docs: DataFrame, index: DataFrame, n_shards: int, min_documents: int
) -> _Prober:
    collected_shards = {row.shard: pickle.loads(row.arrays) for row in index.collect()}
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(collected_shards)

    def get_drop_mask(lines: _Lines, doc_ids: pa.Array) -> np.ndarray:
        shards: Mapping[int, LineIndexShard] = broadcast_shards.value
        drop_mask = np.zeros(len(lines.keyed), bool)
        shard_ids = lines.hashes % n_shards
        for shard_id, shard in shards.items():
            line_indices = np.flatnonzero(shard_ids == shard_id)
            line_doc_ids = doc_ids.take(lines.rows[lines.keyed[line_indices]])
            keys = lines.hashes[line_indices], lines.fingerprints[line_indices]
            drop_mask[line_indices] = shard.drops(*keys, line_doc_ids, min_documents)
        return drop_mask

    return docs, F.col("doc_id").cast("long"), get_drop_mask


def _probe_partitioned(
    docs: DataFrame,
    index: DataFrame,
    n_shards: int,
    min_documents: int,
    min_length: int,
    probes_per_task: int,
) -> _Prober:
    """Salt the probes and replicate each shard by probe count, so frequent lines cause no skew."""
    probes = materialize(
        _line_hashes(docs, min_length).withColumn(
            "shard", F.pmod("hash", F.lit(n_shards))
        )
    )
    replica_counts = broadcast_if_small(
        materialize(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / probes_per_task).alias("copies")
            )
        )
    )

    def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = np.zeros(probe_table.num_rows, bool)
        for serialized in shard_table["arrays"].to_pylist():
            keys = probe_table["hash"].to_numpy(), probe_table["fingerprint"].to_numpy()
            drop_mask = pickle.loads(serialized).drops(
                *keys, probe_table["doc_id"], min_documents
            )
        return probe_table.filter(drop_mask).select(["doc_id", "fingerprint"])

    salted_probes = probes.join(replica_counts, "shard").selectExpr(
        *probes.columns, "pmod(xxhash64(doc_id, hash), copies) as copy"
    )
    replicated_index = index.join(replica_counts, "shard").selectExpr(
        "shard as number", "arrays", "explode(sequence(0, copies - 1)) as copy"
    )
    doc_id_col = unique_column_name(docs, "loser")
    dropped_col = unique_column_name(docs, "lost")
    drops_by_doc = (
        salted_probes.groupBy("shard", "copy")
        .cogroup(replicated_index.groupBy("number", "copy"))
        .applyInArrow(probe_shard, "doc_id long, fingerprint long")
        .groupBy(F.col("doc_id").alias(doc_id_col))
        .agg(F.collect_list("fingerprint").alias(dropped_col))
    )

    def get_drop_mask(lines: _Lines, dropped_fingerprints: pa.Array) -> np.ndarray:
        # Add the row index to the fingerprint to form a composite key.
        dropped_keys = dropped_fingerprints.flatten().to_numpy() + parent_indices(
            dropped_fingerprints
        )
        return np.isin(lines.fingerprints + lines.rows[lines.keyed], dropped_keys)

    joined = docs.join(
        drops_by_doc, F.col("doc_id").eqNullSafe(F.col(doc_id_col)), "left"
    )
    return joined, F.coalesce(dropped_col, F.array().cast("array<long>")), get_drop_mask
