import re
from collections import Counter

import numpy as np
import pytest

from ledgerclose.llm.quality_rules import evaluate_quality, filter_by_quality
from ledgerclose.llm.queries import quality_verdicts
from ledgerclose.llm.robust_covariance import fit_per_group
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    load_sample_labels,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support.results import rows


def brute_force(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def generate_corrupted_text(seed):
    """Return prose deliberately corrupted with symbols for the tests."""
    return generate_prose(seed).replace(" ", "### ")


def test_counts_match_brute_force(spark, corpus, sample_corpus):
    half_repeated = " ".join(map(str, [*range(25), *range(100, 150), *range(25)]))
    edge_cases = [
        "a a a a",
        "a b c",
        "a b c",
        "x\nx\n \n \nx \nx",
        "é<b>% z",
        half_repeated,
        f"{half_repeated} 0 1 2",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edge_cases,
        generate_prose(0, 49),
        generate_prose(0, 50),
        *load_sample_texts(sample_corpus).values(),
    ]
    results = collect_by_id(quality_verdicts(spark, corpus(texts)))
    for doc_id, text in enumerate(texts):
        assert tuple(results[doc_id])[1:7] == brute_force(text or "")
        assert not (results[doc_id].base_failed and results[doc_id].kept)


def test_predictions_match_sample_labels(spark, sample_corpus):
    results = collect_by_id(quality_verdicts(spark, sample_corpus))
    kept_by_label = {0: [], 1: []}
    for doc_id, label in load_sample_labels(sample_corpus, "quality").items():
        if not results[doc_id].base_failed:
            kept_by_label[label].append(results[doc_id].kept)
    assert np.mean(kept_by_label[1]) >= 0.99 and np.mean(kept_by_label[0]) <= 0.05


def test_detects_outliers_per_source(spark, as_if_large):
    records = [
        *((doc_id, generate_prose(doc_id), "en", "news") for doc_id in range(80)),
        *(
            (doc_id, generate_prose(doc_id).upper(), "en", None)
            for doc_id in range(100, 160)
        ),
        *(
            (doc_id, generate_prose(doc_id), "en", "books")
            for doc_id in range(200, 400)
        ),
        *(
            (doc_id, generate_corrupted_text(doc_id), "en", "news")
            for doc_id in range(1000, 1015)
        ),
        *(
            (doc_id, generate_corrupted_text(0), "en", "books")
            for doc_id in range(1100, 1400)
        ),
        (1500, generate_prose(1500).upper(), "en", "news"),
        (
            1501,
            generate_corrupted_text(1501),
            "en",
            "a source too small for an estimate",
        ),
        (500, generate_prose(500, 30_000), "en", "news"),
        (501, generate_corrupted_text(501), None, "news"),
    ]
    results = collect_by_id(evaluate_quality(documents(spark, records)))
    assert {doc_id for doc_id in results if results[doc_id].kept} == {
        doc_id for doc_id in results if doc_id < 1000
    }
    assert results[501].distance is None


def test_covariance_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    inliers = rng.multivariate_normal([1, 2], covariance, 4000)
    groups = {
        "clean": inliers,
        "dirty": np.vstack([inliers, rng.normal([6, -3], 0.2, (1000, 2))]),
    }
    records = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = spark.createDataFrame(records, ["group", "point"])
    for estimate in fit_per_group(points_df, [0.01, 0.01], min_group=10).collect():
        whitening = np.reshape(estimate.whitening, (2, 2))
        fitted_covariance = np.linalg.inv(whitening.T @ whitening)
        assert estimate.centre == pytest.approx([1, 2], abs=0.1)
        scale = 1 if estimate.group == "clean" else fitted_covariance[0, 0]
        assert fitted_covariance / scale == pytest.approx(covariance, abs=0.12)


def test_filter_preserves_valid_rows_regardless_of_ids_and_extra_columns(spark):
    valid_records = [
        (1, generate_prose(1)),
        (1, generate_prose(1)),
        (None, generate_prose(2), None, None),
    ]
    docs = documents(spark, [*valid_records, (1, "short"), (None, None), (3, "")])
    docs = with_conflicting_columns(
        docs, "rejected", "content", "kept", "point", "n_words"
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df) == rows(docs.filter("length(text) > 5"))
    assert filter_by_quality(documents(spark, [])).count() == 0
