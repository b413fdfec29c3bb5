"""Mix sources with temperature sampling: upsample small sources and downsample large ones."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.llm.columns import unique_column_name, text_or_empty
from ledgerclose.operators.generic.joins import broadcast_if_small
from ledgerclose.operators.generic.running import with_running_aggregates
from ledgerclose.sources.folders import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. Weights are the sources' token shares raised to a common exponent.

    ``evenness`` sets the target entropy, from that of the original shares at 0 to that of uniform
    weights at 1. The exponent is the largest that meets the target, increased if needed so that no
    source exceeds ``max_epochs``. ``size`` is the token budget as a multiple of the corpus size.
    """

    evenness: float = 0.75
    max_epochs: float = 4.0
    size: float = 1.0
    block_tokens: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.evenness <= 1 and 0 < self.size <= self.max_epochs):
            raise ValueError("Expected 0 <= evenness <= 1 and 0 < size <= max_epochs")

    def exponent(self, shares: np.ndarray, source_counts: np.ndarray) -> float:
        """Solve for the exponent, where ``source_counts[i]`` sources each have ``shares[i]``."""

        def weights(exponent: float) -> np.ndarray:
            return shares**exponent / (source_counts @ shares**exponent)

        def entropy(exponent: float) -> float:
            return -source_counts @ (weights(exponent) * np.log(weights(exponent)))

        def meets_entropy_target(exponent: float) -> bool:
            return entropy(exponent) >= entropy(1) + self.evenness * (
                entropy(0) - entropy(1)
            )

        def within_epoch_limit(exponent: float) -> bool:
            return (self.size * weights(exponent) / shares).max() <= self.max_epochs

        return _bisect(
            within_epoch_limit,
            safe=1.0,
            wanted=_bisect(meets_entropy_target, safe=0.0, wanted=1.0),
        )


def plan_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per sampled occurrence of a document, with its position in the mixture.

    The columns are ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (from 0), ``block``,
    ``progress``, the source's ``weight`` and the ``exponent``. Sorting by ``progress``, which runs
    from 0 to 1, interleaves the sources by weight. ``token_count`` defaults to the word count.

    Each source is hash-partitioned into blocks, which are read in a new permutation every epoch
    until its token budget is reached, to within half a document. Larger sources get more blocks
    rather than larger ones.

    Null sources and ids are treated like any other value. Rows with the same id and source are
    sampled together and their token counts are summed. Documents without tokens, such as null and
    empty texts, are never sampled. Other columns are ignored, and the result does not depend on
    row order or partitioning.
    """
    if token_count is None:
        token_count = F.regexp_count(text_or_empty(), F.lit(r"\S+"))
    doc_sizes = materialize(
        # Wrap the source in a struct to make the join key null-safe.
        docs.groupBy("doc_id", F.struct("source").alias("origin"))
        .agg(F.sum(token_count).alias("n_tokens"))
        .filter("n_tokens > 0")
    )
    source_weights = broadcast_if_small(_compute_source_weights(doc_sizes, config))
    seed = F.lit(config.seed)
    doc_blocks = doc_sizes.join(source_weights, "origin").withColumn(
        "block",
        F.pmod(
            F.xxhash64(seed, "doc_id"), F.ceil(F.col("supply") / config.block_tokens)
        ),
    )
    block_epochs = (
        doc_blocks.groupBy("origin", "block", "supply", "budget")
        .agg(F.sum("n_tokens").alias("block_size"))
        .selectExpr(
            "origin",
            "block",
            "block_size",
            "explode(sequence(0, int(ceil(budget / supply)) - 1)) as epoch",
        )
    )
    permuted_blocks = with_running_aggregates(
        block_epochs,
        ["origin"],
        ["epoch", F.xxhash64(seed, "origin", "epoch", "block"), "block"],
        {"block_end": F.col("block_size")},
    )
    block_window = Window.partitionBy("origin", "block", "epoch").orderBy(
        F.xxhash64(seed, "epoch", "doc_id"), "doc_id"
    )
    end_offset = (
        F.col("block_end") - F.col("block_size") + F.sum("n_tokens").over(block_window)
    )
    return (
        doc_blocks.join(permuted_blocks, ["origin", "block"])
        .filter("block_end - block_size < budget")
        .withColumn("progress", (end_offset - F.col("n_tokens") / 2) / F.col("budget"))
        .filter("progress < 1")
        .withColumn("source", F.col("origin.source"))
        .select(
            "doc_id",
            "source",
            "n_tokens",
            "epoch",
            "block",
            "progress",
            "weight",
            "exponent",
        )
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`plan_mixture` samples it.

    With ``ordered``, rows are also sorted in mixture order, which requires shuffling the texts.
    """
    plan_col = unique_column_name(docs, "reading")
    join_key = F.struct("doc_id", "source").alias("document")
    plan = plan_mixture(docs, config, token_count).select(
        F.struct(join_key, "progress").alias(plan_col)
    )
    mixed = docs.join(
        broadcast_if_small(materialize(plan)), join_key == F.col(plan_col).document
    )
    return (mixed.orderBy(F.col(plan_col).progress) if ordered else mixed).drop(
        plan_col
    )


def _compute_source_weights(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    sources = materialize(
        doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("supply"))
    )
    # Safe to collect: n tokens allow fewer than sqrt(2 n) distinct source sizes.
    size_histogram = sources.groupBy("supply").count().toArrow().sort_by("supply")
    source_sizes = size_histogram["supply"].to_numpy()
    counts = size_histogram["count"].to_numpy()
    total_tokens = float(counts @ source_sizes)
    exponent = (
        config.exponent(source_sizes / total_tokens, counts) if total_tokens else 1.0
    )
    weight = F.pow("supply", exponent) / float(counts @ source_sizes**exponent or 1)
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": weight * config.size * total_tokens,
        }
    )


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Find the value closest to ``wanted`` satisfying ``predicate``, which must hold at ``safe``."""
    if predicate(wanted):
        return wanted
    while abs(wanted - safe) > 1e-12:
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe
