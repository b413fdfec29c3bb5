"""Shared utilities for text classifiers: bounded sampling, sparse features and gradient descent."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.llm.arrays import to_list_array, parent_indices
from ledgerclose.sources.folders import materialize

_HASH_BUCKETS = 2**53


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def sample_ids(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows deterministically, using a hash of ``doc_id``."""
    df = df.filter("doc_id is not null")
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_BUCKETS))
    # Prefilter so that only about 2 * max_rows are sorted, regardless of row and partition counts.
    fraction = (
        2 * max_rows / max(df.agg(F.approx_count_distinct("doc_id")).first()[0], 1)
    )
    return (
        df.filter(bucket < fraction * _HASH_BUCKETS)
        .distinct()
        .orderBy(bucket, *df.columns)
        .limit(max_rows)
    )


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join one ``text`` to each row of a bounded sample, without shuffling unsampled texts."""
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(materialize(sample)), "doc_id")
        .groupBy(sample.columns)
        .agg(F.max("text").alias("text"))
    )


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Spark schema of the matrix, with one record per row.
    LISTS: ClassVar[str] = "columns array<int>, values array<float>"

    @classmethod
    def from_lists(cls, table: pa.Table, n_columns: int) -> "SparseRows":
        columns = table["columns"].combine_chunks()
        values = table["values"].combine_chunks()
        entries = (
            parent_indices(columns),
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )
        return cls(*entries, (table.num_rows, n_columns))

    def to_lists(self) -> tuple[pa.ListArray, pa.ListArray]:
        order = np.argsort(self.rows, kind="stable")
        lengths = np.bincount(self.rows, minlength=self.shape[0])
        return to_list_array(self.columns[order], lengths), to_list_array(
            self.values[order], lengths
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, gradients: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * gradients[self.rows], self.shape[1]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run full-batch Adam with a learning rate that decays linearly to zero."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params -= rate * (1 - step / (steps + 1)) * direction
    return params
