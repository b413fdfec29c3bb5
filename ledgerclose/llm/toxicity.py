"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Uses the risk estimator from Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). Spark selects the words, prefixes and suffixes that are overrepresented in toxic
texts, then a linear model is fitted on those features with NumPy.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.llm.arrays import Words, hash_strings
from ledgerclose.llm.learning import (
    SparseRows,
    minimize_adam,
    sample_ids,
    sigmoid,
    join_texts,
)
from ledgerclose.llm.tasks import map_texts
from ledgerclose.sources.folders import materialize

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…"

# Subword terms extracted in addition to the full word: four prefixes and one suffix.
_SUBWORD_SLICES = [(0, 3), (0, 4), (0, 5), (0, 6), (-4, None)]

# Length normalisation: a term's count is scaled by 1 in a text with this many distinct words, and
# by at most 2 in shorter texts.
_TYPICAL_WORD_COUNT = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over hashed terms. A text's logit is its weighted feature sum plus the bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each input row.

        The score depends only on the text, which is never truncated. Null and empty texts score
        the same as a text with no known terms. Null IDs and duplicate rows pass through, and other
        columns are ignored.
        """

        def score_batch(texts: pa.Array) -> list:
            return [
                sigmoid(
                    _extract_features(texts, self.terms).times(self.weights) + self.bias
                )
            ]

        return map_texts(docs, score_batch, "score double")


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 20_000,
    max_terms: int = 2_000,
    l2_penalty: float = 1e-5,
) -> ToxicityModel:
    """Fit a model with the IDs in ``confirmed`` as positives and all ``docs`` as unlabelled data.

    ``prior`` is the fraction of toxic texts in ``docs``. Training samples at most ``max_confirmed``
    positive and ``max_unlabelled`` unlabelled texts, and collects at most ``max_terms`` features
    per text to the driver. Each ``doc_id`` counts once, and rows with a null ID are dropped. If
    there are no confirmed texts, or the prior is 0 or 1, the model always predicts the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share from 0 to 1")
    log_odds = np.log((prior + 1e-9) / (1 - prior + 1e-9))
    sampled_ids = [
        sample_ids(df.select("doc_id"), limit).withColumn("toxic", F.lit(is_toxic))
        for df, limit, is_toxic in (
            (confirmed, max_confirmed, True),
            (docs, max_unlabelled, False),
        )
    ]
    # Deduplicate so that repeated texts do not inflate their term frequencies.
    sample = materialize(
        join_texts(sampled_ids[0].union(sampled_ids[1]), docs).drop("doc_id").distinct()
    )
    label_counts = dict(sample.groupBy("toxic").count().collect())
    if len(label_counts) < 2 or prior in (0, 1):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), log_odds)
    terms = _select_terms(
        sample, label_counts[True], label_counts[False], prior, max_terms
    )

    def featurise(texts: pa.Array) -> tuple:
        return _extract_features(texts, terms).to_lists()

    table = map_texts(sample, featurise, SparseRows.LISTS, keep=["toxic"]).toArrow()
    features = SparseRows.from_lists(table, len(terms))
    params = _minimise_risk(
        features, table["toxic"].to_numpy(), prior, log_odds, l2_penalty
    )
    return ToxicityModel(terms, params[:-1], params[-1])


def _term_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of word and subword hashes per vocabulary entry."""
    words = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    columns = [hash_strings(words)]
    for salt, bounds in enumerate(_SUBWORD_SLICES, 1):
        encoded = pc.utf8_slice_codeunits(words, *bounds).dictionary_encode()
        columns.append(
            (hash_strings(encoded.dictionary) + salt)[encoded.indices.to_numpy()]
        )
    return np.column_stack(columns).view(np.int64)


def _build_term_matrix(
    words: Words, term_indices: np.ndarray, n_terms: int
) -> SparseRows:
    """Build a sparse document-term matrix.

    ``term_indices`` maps each vocabulary entry to its term columns (-1 for an unknown term). Values
    grow logarithmically with the number of distinct words containing the term and are normalised
    for text length.
    """
    codes, rows = np.divmod(
        pd.unique(words.codes * words.n_rows + words.rows), words.n_rows
    )
    n_distinct = np.bincount(rows, minlength=words.n_rows).clip(
        min=_TYPICAL_WORD_COUNT / 4
    )
    columns = term_indices[codes]
    cell_codes, cells = pd.factorize(
        (columns * words.n_rows + rows[:, None])[columns >= 0]
    )
    columns, rows = np.divmod(cells, words.n_rows)
    values = np.log2(
        1 + np.bincount(cell_codes) * np.sqrt(_TYPICAL_WORD_COUNT / n_distinct)[rows]
    )
    return SparseRows(rows, columns, values, (words.n_rows, n_terms))


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    words = Words.of(texts)
    hashes = _term_hashes(words.vocabulary)
    term_indices = pd.Index(terms).get_indexer(hashes.ravel()).reshape(hashes.shape)
    return _build_term_matrix(words, term_indices, len(terms))


def _select_terms(
    sample: DataFrame, n_confirmed: int, n_unlabelled: int, prior: float, max_terms: int
) -> np.ndarray:
    """Select up to ``max_terms`` terms that are overrepresented in toxic texts, ranked by z-score.

    A term needs a z-score of at least 1.5 and an estimated precision of at least
    ``prior + (1 - prior) / 4``.
    """

    def compute_term_stats(texts: pa.Array, is_toxic: pa.Array) -> tuple:
        words = Words.of(texts)
        hashes = _term_hashes(words.vocabulary)
        term_indices, terms = pd.factorize(hashes.ravel())
        matrix = _build_term_matrix(
            words, term_indices.reshape(hashes.shape), len(terms)
        )
        is_toxic = np.asarray(is_toxic)
        sum_squares = np.bincount(
            matrix.columns, matrix.values**2 * is_toxic[matrix.rows], len(terms)
        )
        return (
            terms,
            matrix.transposed_times(is_toxic),
            matrix.transposed_times(~is_toxic),
            sum_squares,
        )

    expected = (F.col("unlabelled") + 1) * (n_confirmed / n_unlabelled)
    # Estimate P(toxic | term) with Bayes' rule.
    precision = prior * F.col("confirmed") / expected
    z_score = F.try_divide(F.col("confirmed") - expected, F.sqrt("squares"))
    stat_cols = ("confirmed", "unlabelled", "squares")
    schema = ", ".join(["term long", *(f"{name} double" for name in stat_cols)])
    selected_terms = (
        map_texts(
            sample, compute_term_stats, schema, keep=(), arguments=[F.col("toxic")]
        )
        .groupBy("term")
        .agg(*(F.round(F.sum(name), 6).alias(name) for name in stat_cols))
        .where((precision >= prior + (1 - prior) / 4) & (z_score >= 1.5))
        .orderBy(z_score.desc(), "term")
        .limit(max_terms)
    )
    return selected_terms.toArrow()["term"].to_numpy()


def _minimise_risk(
    features: SparseRows,
    is_positive: np.ndarray,
    prior: float,
    log_odds: float,
    l2_penalty: float,
) -> np.ndarray:
    """Minimise the non-negative PU risk under sigmoid loss and return ``[*weights, bias]``."""
    pos_weights = is_positive * prior / is_positive.sum()
    # Treat unlabelled texts as negatives, then subtract the expected loss of the toxic ones.
    neg_weights = ~is_positive / (~is_positive).sum() - pos_weights

    def gradient(params: np.ndarray) -> np.ndarray:
        scores = sigmoid(features.times(params[:-1]) + params[-1])
        # A negative-class risk below zero indicates overfitting, so use gradient ascent on it.
        score_grads = (
            neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights
        )
        logit_grads = score_grads * scores * (1 - scores)
        return np.append(
            features.transposed_times(logit_grads) + l2_penalty * params[:-1],
            logit_grads.sum(),
        )

    return minimize_adam(
        gradient, np.append(np.zeros(features.shape[1]), log_odds), steps=400, rate=0.1
    )
