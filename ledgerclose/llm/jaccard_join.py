"""A self-join on the Jaccard similarity of word shingles, using a MinHash LSH forest.

Texts with identical shingle sets are deduplicated first. Each set then gets a label in each tree
of the forest, and the sorted labels form the tree's prefix trie. A set's prefixes are shortened
until all its matches are expected to collide with it. Candidates are verified exactly, in blocks
of bounded size, and tasks emit only counts and a spanning forest, never the pairs.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.llm.arrays import utf8_bytes
from ledgerclose.llm.columns import unique_column_name
from ledgerclose.llm.shingles import ShingleSets
from ledgerclose.llm.tasks import map_texts
from ledgerclose.operators.generic.graphs import connected_components
from ledgerclose.operators.generic.joins import (
    broadcast_if_small,
    join_aggregated,
    spread,
)
from ledgerclose.sources.folders import materialize

_DIGIT_BYTES = 2

# Splitting a block below this size costs more in replication than it gains in load balancing.
_MIN_BLOCK_SETS = 50


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    ``recall`` is the minimum probability of finding a pair exactly at the threshold, and the target
    for finding all of a text's estimated matches. Prefixes are never shorter than ``min_depth``,
    where by default such a pair is missed once in ten billion times. A block holds about
    ``block_sets`` sets of a thousand shingles.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    min_depth: int = 3
    block_sets: int = 500
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.trees <= 256 and self.width > 0):
            raise ValueError(
                "Expected 0 < threshold <= 1, 0 < trees <= 256 and width > 0"
            )
        if (
            not 0 < self.min_depth <= self.depth
            or self.miss(self.min_depth) > 1 - self.recall
        ):
            raise ValueError("This recall needs more trees or a smaller min_depth")

    def miss(self, prefix_length: int) -> float:
        """Return the false negative rate at this prefix length for a pair at the threshold."""
        return (1 - self.threshold**prefix_length) ** self.trees


def cluster_near_duplicates(
    docs: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, ``n_links`` and ``n_shingles``.

    Two documents are linked if their similarity is at or above the threshold. A cluster is a
    connected component of these links, and its ``class_id`` is its smallest id. Words are split
    on ASCII whitespace and lowercased, and texts are not truncated.

    Null and empty texts have no shingles and no links. Rows with a null id are excluded. Rows with
    the same id are one document; if their texts differ, one is chosen by hash. Other columns are
    ignored.
    """
    sketches = materialize(_compute_sketches(docs, config))
    chosen_sketch = F.min(F.struct("text_hash", "n_shingles", "digest")).alias("chosen")
    unique_docs = materialize(
        sketches.groupBy("doc_id").agg(chosen_sketch).select("doc_id", "chosen.*")
    )
    sets = materialize(
        unique_docs.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "text_hash", "n_shingles")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("digest", "copies", "first.*")
        .withColumnRenamed("doc_id", "set")
    )
    signatures = sketches.dropDuplicates(["digest"]).join(
        sets.select("digest", "set"), "digest"
    )
    collisions = materialize(_find_node_collisions(signatures, config))
    candidates = materialize(
        _add_candidate_blocks(
            collisions, materialize(_assign_blocks(collisions, sets, config))
        )
    )
    verified = materialize(_verified(docs, candidates, config))
    clusters = connected_components(verified.select("set", "anchor")).toDF(
        "set", "least"
    )
    link_counts = verified.groupBy("set").agg(F.sum("partners").alias("partners"))
    clustered_sets = (
        sets.select("digest", "set", "copies")
        .join(clusters, "set", "left")
        .join(link_counts, "set", "left")
    )
    return unique_docs.join(clustered_sets, "digest", "left").selectExpr(
        "doc_id",
        "coalesce(least, set, doc_id) as class_id",
        "nvl(copies - 1, 0) + nvl(partners, 0) as n_links",
        "n_shingles",
    )


def drop_near_duplicates(
    docs: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return the rows with each cluster's smallest ``doc_id`` or a null id, unchanged."""
    duplicate_col = unique_column_name(docs, "duplicate")
    clusters = cluster_near_duplicates(docs, config)
    duplicates = materialize(
        clusters.filter("doc_id != class_id").selectExpr(f"doc_id as {duplicate_col}")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        F.col("doc_id") == F.col(duplicate_col),
        "left_anti",
    )


def _select_docs_with_id(docs: DataFrame) -> DataFrame:
    return docs.filter("doc_id is not null").selectExpr(
        "bigint(doc_id) as doc_id", "xxhash64(text) as text_hash", "text"
    )


def _compute_sketches(docs: DataFrame, config: LshForestConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> tuple:
        sets = ShingleSets.of(texts, config.width)
        digits = sets.minhash_digits(config.trees * config.depth, config.seed)
        return sets.sizes, sets.digests(), [row.tobytes() for row in digits]

    schema = "n_shingles long, digest binary, signature binary"
    return map_texts(
        _select_docs_with_id(docs), sketch_batch, schema, keep=["doc_id", "text_hash"]
    )


def _prefix_node(n_digits: Column) -> Column:
    """Return the trie node identified by the first ``n_digits`` digits of ``label``."""
    return F.substring("label", F.lit(1), 1 + _DIGIT_BYTES * n_digits).alias("node")


def _longest_prefix_matches(
    signatures: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Return each ``label`` with its longest common prefix length in digits, as ``matched``.

    A label is a tree's index byte followed by its digits. In sorted order, its longest common
    prefix is with an adjacent label. Range partitioning by label and set splits even the most
    skewed node evenly. A label at a batch boundary is treated as a full match.
    """
    bytes_per_tree = _DIGIT_BYTES * config.depth
    labels = [
        F.concat(
            F.lit(bytes([tree])),
            F.substring("signature", 1 + tree * bytes_per_tree, bytes_per_tree),
        )
        for tree in range(config.trees)
    ]

    def match_adjacent_labels(batches):
        for batch in batches:
            label_bytes = utf8_bytes(batch["label"])[0].reshape(-1, 1 + bytes_per_tree)
            common_bytes = np.logical_and.accumulate(
                label_bytes[1:] == label_bytes[:-1], axis=1
            ).sum(axis=1)
            common_digits = np.pad(
                (common_bytes - 1) // _DIGIT_BYTES, 1, constant_values=config.depth
            )
            match_lengths = np.maximum(common_digits[:-1], common_digits[1:]).astype(
                np.int32
            )
            yield batch.append_column("matched", pa.array(match_lengths)).filter(
                match_lengths >= config.min_depth
            )

    return (
        signatures.select("set", F.explode(F.array(labels)).alias("label"))
        .repartitionByRange("label", "set")
        .sortWithinPartitions("label")
        .mapInArrow(match_adjacent_labels, "set long, label binary, matched int")
    )


def _find_node_collisions(signatures: DataFrame, config: LshForestConfig) -> DataFrame:
    """Return each ``set`` under every shared trie ``node`` that at least one set queries.

    ``climbed`` marks the sets that query the node, i.e. whose chosen prefix ends there.
    """
    matches = materialize(_longest_prefix_matches(signatures, config))
    full_matches = matches.filter(F.col("matched") == config.depth)
    # Near duplicates share a leaf in several trees; a common passage collides in at most one.
    min_trees = math.ceil(config.trees * config.threshold**config.depth / 2)
    neighbor_count = (
        F.get(F.sort_array(F.collect_list("count"), asc=False), min_trees - 1) - 1
    )
    neighbor_estimates = (
        join_aggregated(full_matches, full_matches.groupBy("label").count(), ["label"])
        .groupBy("set")
        .agg(neighbor_count.alias("partners"))
    )
    # Sets with more estimated neighbors need shorter prefixes to meet the recall target.
    prefix_lengths = [
        length
        for length in range(config.depth, config.min_depth - 1, -1)
        if config.miss(length) <= 1 - config.recall
    ]
    expected_neighbors = F.greatest("partners", F.lit(1))
    query_depth = F.coalesce(
        *(
            F.when(
                expected_neighbors * config.miss(length) <= 1 - config.recall, length
            )
            for length in prefix_lengths
        ),
        F.lit(config.min_depth),
    )
    depths = F.sequence(
        F.lit(config.min_depth), F.least("matched", F.lit(prefix_lengths[0]))
    )
    paths = (
        matches.join(neighbor_estimates, "set", "left")
        .withColumn("digits", F.explode(depths))
        .select(
            "set",
            _prefix_node(F.col("digits")),
            (F.col("digits") == query_depth).alias("climbed"),
        )
    )
    nodes = paths.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("set").alias("least"),
        F.some("climbed").alias("reached"),
    )
    return join_aggregated(
        paths, nodes.filter("reached and size > 1").drop("reached"), ["node"]
    )


def _assign_blocks(
    collisions: DataFrame, sets: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Assign a ``block`` to each set that has a collision.

    The blocking key (``home``) is based on the smallest set id in the set's largest node, so near
    duplicates usually share one. A large group is split into blocks of bounded size, and into
    enough of them for the block pairs to keep every task busy.
    """
    blocking_key = F.min_by(
        F.struct("climbed", "least"), F.expr("(-size, not climbed, least)")
    )
    keyed_sets = (
        collisions.groupBy("set")
        .agg(blocking_key.alias("home"))
        .join(sets.select("set", "text_hash", "copies", "n_shingles"), "set")
    )
    load = (F.count("*") + F.sum("n_shingles") / 1000) / 2
    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks_for_parallelism = F.least(
        load / _MIN_BLOCK_SETS, F.lit(2 * math.sqrt(n_partitions))
    )
    n_blocks = F.ceil(F.greatest(load / config.block_sets, blocks_for_parallelism))
    block_counts = keyed_sets.groupBy("home").agg(n_blocks.alias("pieces"))
    return join_aggregated(keyed_sets, block_counts, ["home"]).selectExpr(
        "set",
        "text_hash",
        "copies",
        "xxhash64(home, pmod(xxhash64(set), pieces)) as block",
    )


def _add_candidate_blocks(
    collisions: DataFrame, block_assignments: DataFrame
) -> DataFrame:
    """Add the ``blocks`` that contain each set's candidates.

    Two sets under the same node are a candidate pair if either of them queries that node.
    """
    # Collapse the sets that share a node and block into a single row before the join.
    grouped_sets = materialize(
        collisions.join(block_assignments.select("set", "block"), "set")
        .groupBy("node", "block", "climbed")
        .agg(F.collect_list("set").alias("sets"))
    )
    node_blocks = grouped_sets.groupBy("node").agg(
        F.expr("sort_array(collect_set(block)) as all_below"),
        F.expr("sort_array(collect_set(block) filter (where climbed)) as climbers"),
    )
    return (
        join_aggregated(grouped_sets, node_blocks, ["node"])
        .selectExpr("explode(sets) as set", "if(climbed, all_below, climbers) as met")
        .groupBy("set")
        .agg(F.array_distinct(F.flatten(F.collect_set("met"))).alias("blocks"))
        .join(block_assignments, "set")
    )


def _verified(
    docs: DataFrame, candidates: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity within each pair of blocks.

    Returns one row per block pair and linked ``set``, with the number of documents it links to
    there (``partners``) and the smallest set id in its local connected component (``anchor``).
    """
    threshold = Fraction(str(config.threshold))

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        ids, first_indices = np.unique(block_pair["set"].to_numpy(), return_index=True)
        block_pair = block_pair.take(first_indices)
        blocks = block_pair["block"].to_numpy()
        copies = block_pair["copies"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == block_pair[side][0].as_py())
            for side in ("low", "high")
        )
        sets = ShingleSets.of(block_pair["text"].combine_chunks(), config.width)
        intersection = sets.overlaps(left, right)
        union = sets.sizes[left, None] + sets.sizes[right] - intersection
        adjacency = np.zeros((len(ids), len(ids)), bool)
        adjacency[np.ix_(left, right)] = (
            intersection * threshold.denominator >= union * threshold.numerator
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        link_counts = adjacency @ copies
        result = {
            "set": ids,
            "partners": link_counts,
            "anchor": ids[_label_components(adjacency)],
        }
        return pa.table(result).filter(link_counts > 0)

    candidate_keys = broadcast_if_small(candidates.select("set", "text_hash"))
    texts = (
        _select_docs_with_id(docs)
        .withColumnRenamed("doc_id", "set")
        .join(candidate_keys, candidate_keys.columns)
    )
    block_pairs = (
        texts.dropDuplicates(["set"])
        .join(candidates, candidate_keys.columns)
        .withColumn("other", F.explode("blocks"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("low", "high", "set", "block", "copies", "text")
    )
    return (
        spread(block_pairs, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(compare_blocks, "set long, partners long, anchor long")
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex of a symmetric adjacency matrix with its component's smallest index."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
