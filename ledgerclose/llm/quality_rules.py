"""Filter out documents whose text statistics are outliers for their language and source."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.llm.arrays import Words, parent_indices
from ledgerclose.llm.columns import unique_column_name
from ledgerclose.llm.robust_covariance import fit_per_group, squared_distance
from ledgerclose.llm.tasks import map_texts
from ledgerclose.operators.generic.joins import broadcast_if_small
from ledgerclose.sources.folders import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Outlier detection features, each with a floor on its standard deviation. Without the floor, a
# group in which almost no text has a symbol would reject a text for containing just one.
# Proportions use the arcsine square root transform to stabilise their variance.
MIN_FEATURE_SPREAD = {
    "log of the mean word length": 0.06,
    "symbols among the characters": 0.03,
    "capitals among the characters": 0.05,
    "other characters than letters": 0.05,
    "words in repeated windows": 0.15,
    "repeated lines": 0.18,
}

# Texts are grouped by (language, source), with language alone as the fallback.
_GROUP_COLUMNS = ("own_group", "wider_group")


def evaluate_quality(
    docs: DataFrame, max_distance: float = 7.0, min_group: int = 50
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance`` per row.

    A text fails the base rules if it has fewer than 50 words, or if over half of its words are in
    repeated trigrams. The remaining texts are used to fit a minimum covariance determinant estimate
    per language and source, and are kept if their Mahalanobis ``distance`` is at most
    ``max_distance``. A source with fewer than ``min_group`` texts falls back to the estimate for
    its language. If that group is also too small, the distance is null and the text is kept.

    Null and empty texts have no words and fail; long texts are not truncated. A null language or
    source is treated as a regular value. Duplicates count once in an estimate and get the same
    result. Null ids pass through, and other columns are ignored.
    """
    return _evaluate_rules(docs, max_distance, min_group).drop("content")


def filter_by_quality(
    docs: DataFrame, max_distance: float = 7.0, min_group: int = 50
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` keeps, with all columns unchanged."""
    key_col = unique_column_name(docs, "rejected")
    results_df = _evaluate_rules(docs, max_distance, min_group)
    rejected_df = results_df.where("not kept").select(
        F.struct("doc_id", "content").alias(key_col)
    )
    join_condition = F.struct("doc_id", _content_hash()) == F.col(key_col)
    return docs.join(
        broadcast_if_small(materialize(rejected_df)), join_condition, "left_anti"
    )


def _content_hash() -> Column:
    """Hash the text, language and source to distinguish rows with duplicate or null ids."""
    return F.xxhash64("text", "lang", "source").alias("content")


def _evaluate_rules(docs: DataFrame, max_distance: float, min_group: int) -> DataFrame:
    keyed_df = docs.select(
        "doc_id",
        "text",
        _content_hash(),
        F.to_json(F.struct("lang", "source")).alias("own_group"),
        F.to_json(F.array("lang")).alias("wider_group"),
    )
    schema = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "point array<double>"]
    )
    metrics_df = materialize(
        map_texts(
            keyed_df, _compute_text_metrics, schema, keyed_df.drop("text").columns
        )
    )
    metrics_df = metrics_df.withColumn(
        "base_failed",
        F.expr(
            f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )
    passing_df = metrics_df.where("not base_failed").select(
        "content", *_GROUP_COLUMNS, "point"
    )
    points_df = materialize(passing_df.distinct()).select(
        F.explode(F.array(*_GROUP_COLUMNS)).alias("group"), "point"
    )
    estimates_df = fit_per_group(
        points_df, list(MIN_FEATURE_SPREAD.values()), min_group
    )

    for group_col in _GROUP_COLUMNS:
        metrics_df = (
            metrics_df.join(
                estimates_df.withColumnRenamed("group", group_col), group_col, "left"
            )
            .withColumn(f"from_{group_col}", squared_distance(len(MIN_FEATURE_SPREAD)))
            .drop("centre", "whitening")
        )
    distance = F.sqrt(F.coalesce("from_own_group", "from_wider_group"))
    is_kept = ~F.col("base_failed") & F.coalesce(distance <= max_distance, F.lit(True))
    return metrics_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        F.round(distance, 6).alias("distance"),
        "content",
    )


def _compute_text_metrics(texts: pa.Array) -> tuple:
    words = Words.of(texts)
    n_words = words.counts()
    n_chars = words.total(pc.utf8_length(words.vocabulary))
    # Most words contain only lowercase letters, so skip the regex search for them.
    is_lower_alpha = pc.and_(
        pc.utf8_is_lower(words.vocabulary), pc.utf8_is_alpha(words.vocabulary)
    )
    words_to_search = pc.if_else(is_lower_alpha, None, words.vocabulary)
    n_symbols, n_uppercase, n_non_letters = (
        words.total(pc.count_substring_regex(words_to_search, pattern).fill_null(0))
        for pattern in ("[#*$%&|<>]", r"\p{Lu}", r"[^\p{L}\p{M}]")
    )
    n_lines, n_dup_lines = _count_lines(texts)
    n_repeat_words = _count_repeated_words(words)

    def arcsine_transform(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    features = np.column_stack(
        [
            np.log((n_chars + 1) / (n_words + 1)),
            arcsine_transform(n_symbols, n_chars),
            arcsine_transform(n_uppercase, n_chars),
            arcsine_transform(n_non_letters, n_chars),
            arcsine_transform(n_repeat_words, n_words),
            arcsine_transform(n_dup_lines, n_lines),
        ]
    )
    points = pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1])
    return n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words, points


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    rows = parent_indices(lines)[non_blank]
    codes = lines.flatten().dictionary_encode().indices.to_numpy()
    is_dup = pd.Index(rows * len(codes) + codes[non_blank]).duplicated()
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        rows[is_dup], minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words that belong to a trigram occurring more than once in that text."""
    codes = words.codes
    rows = words.rows
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    bigrams, _ = pd.factorize(
        (rows[starts] * vocab_size + codes[starts]) * vocab_size + codes[starts + 1]
    )
    is_repeated = np.bincount(bigrams)[bigrams] > 1
    starts = starts[is_repeated]
    bigrams = bigrams[is_repeated]
    starts = starts[
        pd.Index(bigrams * vocab_size + codes[starts + 2]).duplicated(keep=False)
    ]
    covered = np.zeros(len(codes), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(rows[covered], minlength=words.n_rows)
