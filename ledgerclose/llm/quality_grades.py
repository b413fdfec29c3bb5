"""Ordinal regression of graded quality ratings on hashed text features.

Implements the cumulative-link model of McCullagh, "Regression Models for Ordinal Data" (1980). A
single weight vector gives each text a latent score, and the probability of a given grade or higher
is the sigmoid of that score minus the grade's threshold.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.llm.arrays import Words, hash_strings, splitmix64, utf8_bytes
from ledgerclose.llm.learning import (
    SparseRows,
    minimize_adam,
    sample_ids,
    sigmoid,
    join_texts,
)
from ledgerclose.llm.tasks import map_texts


@dataclass(frozen=True)
class GradeModel:
    """Fitted model: sorted grades, a threshold for each but the lowest, and the shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def score(
        self, docs: DataFrame, pass_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` per input row.

        ``tail_probability`` is the probability of ``pass_grade`` or higher, and a text is kept if
        that is at least ``min_probability``. A model fitted without ratings returns nulls and keeps
        every row. Texts are not truncated, and null is treated as empty. Null ids and duplicate
        rows pass through, and other columns are ignored.
        """

        def score_batch(texts: pa.Array) -> list:
            if not len(self.grades):
                return [pa.nulls(len(texts))] * 2
            scores = _extract_features(texts, len(self.weights)).times(self.weights)
            tail_probs = sigmoid(
                scores[:, None] - np.r_[-np.inf, self.thresholds, np.inf]
            )
            pass_probs = tail_probs[:, self.grades.searchsorted(pass_grade)]
            return [-np.diff(tail_probs) @ self.grades, pass_probs]

        scored_df = map_texts(
            docs, score_batch, "expected_grade double, tail_probability double"
        )
        is_kept = F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
        return scored_df.withColumn("kept", is_kept)


def fit_grades(
    docs: DataFrame,
    ratings: DataFrame,
    max_ratings: int = 10_000,
    buckets: int = 4_096,
    penalty: float = 0.1,
) -> GradeModel:
    """Fit a model on ``ratings`` of ``doc_id`` and numeric ``grade``, with any number of levels.

    At most ``max_ratings`` are used, each with at most ``buckets`` features, which bounds the data
    collected to the driver. Ratings without an id, a grade or a matching document are dropped.
    Duplicate ratings count once, while different ratings of the same document each count.
    """

    def featurise(texts: pa.Array) -> tuple:
        return _extract_features(texts, buckets).to_lists()

    valid_df = ratings.select("doc_id", F.col("grade").cast("double")).dropna()
    sample_df = join_texts(sample_ids(valid_df, max_ratings), docs)
    table = map_texts(
        sample_df, featurise, SparseRows.LISTS, valid_df.columns
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in valid_df.columns])
    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(grades, np.empty(0), np.zeros(buckets))
    return GradeModel(
        grades, *_fit(SparseRows.from_lists(table, buckets), levels, penalty)
    )


def _extract_features(texts: pa.Array, buckets: int) -> SparseRows:
    """Hash words, word shapes and repeat counts (as sqrt frequencies), plus a text length bin."""
    words = Words.of(texts)
    vocabulary = words.vocabulary
    word_counts = words.counts()
    byte_values, byte_lengths = utf8_bytes(vocabulary)
    is_alnum = np.asarray(pc.utf8_is_alnum(vocabulary))
    shapes = np.where(is_alnum, 0, byte_values[np.cumsum(byte_lengths) - 1]).astype(
        np.uint64
    )
    for predicate in (pc.utf8_is_upper, pc.utf8_is_lower, pc.utf8_is_alpha):
        shapes = 2 * shapes + np.asarray(predicate(vocabulary))

    # Repeat count: 0 if a word equals the previous one, else its bigram's capped count in the text.
    radix = len(vocabulary) + 1
    is_first = np.diff(words.rows, prepend=-1) > 0
    prev_codes = np.where(is_first, radix - 1, np.roll(words.codes, 1))
    bigrams, _ = pd.factorize((words.rows * radix + prev_codes) * radix + words.codes)
    repeats = np.where(
        prev_codes == words.codes, 0, np.bincount(bigrams)[bigrams].clip(max=3)
    )

    word_weights = 1 / word_counts[words.rows]
    feature_groups = [
        (
            words.rows,
            hash_strings(pc.utf8_lower(vocabulary))[words.codes],
            word_weights,
        ),
        (words.rows, shapes[words.codes], word_weights),
        (words.rows, repeats, word_weights),
        (np.arange(len(texts)), np.log2(word_counts + 1), np.ones(len(texts))),
    ]
    flat_indices, group_values = [], []
    for group_id, (rows, keys, values) in enumerate(feature_groups):
        columns = (
            splitmix64(keys.astype(np.uint64) * len(feature_groups) + group_id)
            % buckets
        )
        flat_indices.append(rows * buckets + columns.astype(np.int64))
        group_values.append(values)
    inverse, flat_indices = pd.factorize(np.concatenate(flat_indices))
    values = np.sqrt(np.bincount(inverse, np.concatenate(group_values)))
    return SparseRows(*np.divmod(flat_indices, buckets), values, (len(texts), buckets))


def _fit(
    features: SparseRows, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the thresholds and weights that maximise the L2-penalised likelihood."""
    buckets = features.shape[1]
    n_levels = levels.max() + 1

    def get_increments(params: np.ndarray) -> np.ndarray:
        """Return the first threshold and the increments, kept positive so thresholds stay sorted."""
        return np.append(params[buckets], np.exp(params[buckets + 1 :]))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:buckets]
        increments = get_increments(params)
        cutpoints = np.r_[-np.inf, np.cumsum(increments), np.inf]
        scores = features.times(weights)
        p_at_least = sigmoid(scores - cutpoints[levels])
        p_above = sigmoid(scores - cutpoints[levels + 1])
        interval_term = 1 / np.expm1(np.diff(cutpoints))[levels]
        grad_lower = np.bincount(levels, 1 - p_at_least + interval_term, n_levels)[1:]
        grad_upper = np.bincount(levels, -p_above - interval_term, n_levels)[:-1]
        grad_increments = np.cumsum((grad_lower + grad_upper)[::-1])[::-1] * np.append(
            1, increments[1:]
        )
        grad_weights = (
            features.transposed_times(p_at_least + p_above - 1) + penalty * weights
        )
        return np.append(grad_weights, grad_increments)

    empirical_cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    cutpoints = np.log(empirical_cdf / (1 - empirical_cdf))
    initial_params = np.r_[np.zeros(buckets), cutpoints[0], np.log(np.diff(cutpoints))]
    fitted_params = minimize_adam(compute_gradient, initial_params, steps=120, rate=0.3)
    return np.cumsum(get_increments(fitted_params)), fitted_params[:buckets]
