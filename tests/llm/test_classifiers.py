import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerclose.llm.quality_grades import fit_grades
from ledgerclose.llm.queries import quality_grades, toxicity_scores
from ledgerclose.llm.toxicity import fit_toxicity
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

# These insults are made up for the tests.
INSULTS = ["Zorkwit", "blarghead!", "snurfle", "quagmuppet,"]

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id", None, None),
    (50, "twice"),
    (50, "twice"),
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def held_out_accuracy(predictions, labels, column):
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    return np.mean(
        [
            predictions[doc_id][column] == label
            for doc_id, label in labels.items()
            if is_held_out(doc_id)
        ]
    )


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def make_ratings_df(spark, records):
    return spark.createDataFrame(records, "doc_id long, grade int")


def test_toxicity_accuracy_on_held_out_documents(spark, sample_corpus):
    larger_corpus = sample_corpus.replace("sf0.01", "sf0.1")
    predictions = collect_by_id(toxicity_scores(spark, larger_corpus))
    assert (
        held_out_accuracy(
            predictions, load_sample_labels(larger_corpus, "toxic"), "predicted"
        )
        >= 0.98
    )


def test_quality_accuracy_on_held_out_documents(spark, sample_corpus):
    predictions = collect_by_id(quality_grades(spark, sample_corpus))
    assert (
        held_out_accuracy(
            predictions, load_sample_labels(sample_corpus, "quality"), "kept"
        )
        >= 0.97
    )


@pytest.mark.parametrize("query", [toxicity_scores, quality_grades])
def test_held_out_labels_do_not_leak_into_training(spark, sample_corpus, corpus, query):
    data_dir = corpus(list(load_sample_texts(sample_corpus).items()))
    labels = pq.read_table(f"{sample_corpus}/labels.parquet")
    altered_labels = [
        row | {"toxic": 1, "quality": None} if is_held_out(row["doc_id"]) else row
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(altered_labels, labels.schema),
        f"{data_dir}/labels.parquet",
    )
    assert np.allclose(rows(query(spark, data_dir)), rows(query(spark, sample_corpus)))


def test_detects_unlabeled_toxic_documents(spark):
    rng = random.Random(0)
    texts = [
        " ".join(
            [generate_prose(doc_id, 40), *rng.sample(INSULTS, 2 * (doc_id % 5 == 0))]
        )
        for doc_id in range(1000)
    ]
    docs = documents(spark, texts)
    model = fit_toxicity(
        docs.filter("doc_id < 800"), ids(spark, range(0, 300, 5)), prior=0.2
    )
    flagged = [doc_id for doc_id, score in rows(model.score(docs)) if score >= 0.5]
    assert flagged == list(range(0, 1000, 5))

    edge_case_scores = rows(
        model.score(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "score"))
    )
    assert len(edge_case_scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score in edge_case_scores
    )
    [(_, score)] = rows(
        model.score(documents(spark, ["zz " * 100_000 + " ".join(INSULTS)]))
    )
    assert score > 0.5


def test_scores_equal_prior_without_positive_labels(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "toxic")
    scores = rows(
        fit_toxicity(docs, ids(spark, [None, 999]), prior=0.1).score(docs), "score"
    )
    assert np.allclose(scores, 0.1)
    empty_docs = documents(spark, [])
    assert (
        fit_toxicity(empty_docs, ids(spark, []), prior=0.1).score(empty_docs).count()
        == 0
    )


def test_training_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "toxic", "grade", "kept"
    )
    toxicity = fit_toxicity(docs, ids(spark, [0, 50, 50]), prior=0.3).score(docs)
    ratings = make_ratings_df(
        spark, [(0, 0), (1, 0), (8, 1), (50, 2), (50, 2), (None, 1), (2, None)]
    )
    grades = fit_grades(docs, ratings).score(docs, pass_grade=1)
    for values in (rows(toxicity, "score"), rows(grades, "tail_probability")):
        assert len(values) == len(EDGE_CASE_ROWS) and all(
            0 <= value <= 1 for (value,) in values
        )


def test_learns_four_ordinal_grades(spark):
    def make_noisy_text(doc_id):
        """Generate deliberately corrupted prose, with more noise for lower grades."""
        rng = random.Random(doc_id)
        noise = [0.7, 0.35, 0.12, 0][doc_id % 4]
        return " ".join(
            word + "#" * (rng.random() < noise)
            for word in generate_prose(doc_id).split()
        )

    grades = [1, 2, 3, 5]
    docs = documents(spark, [make_noisy_text(doc_id) for doc_id in range(800)])
    model = fit_grades(
        docs, make_ratings_df(spark, [(n, grades[n % 4]) for n in range(600)])
    )
    assert model.grades.tolist() == grades and (np.diff(model.thresholds) > 0).all()

    held_out = docs.filter("doc_id >= 600")
    doc_ids, predicted_grades, pass_probs, passed = np.array(
        rows(model.score(held_out, pass_grade=3))
    ).T
    true_grades = np.take(grades, doc_ids.astype(int) % 4)
    assert (
        np.abs(predicted_grades - true_grades).mean() < 0.3
        and np.mean(passed == (true_grades >= 3)) > 0.95
    )
    top_grade_probs = np.array(rows(model.score(held_out, pass_grade=5)))[:, 2]
    assert (top_grade_probs <= pass_probs).all()


def test_handles_fewer_than_two_distinct_grades(spark):
    docs = documents(spark, ["a", "b"])
    single_grade_model = fit_grades(docs, make_ratings_df(spark, [(0, 4)]))
    assert rows(single_grade_model.score(docs, 4)) == [(0, 4, 1, True), (1, 4, 1, True)]
    assert rows(single_grade_model.score(docs, 5), "kept") == [(False,), (False,)]
    empty_model = fit_grades(docs, make_ratings_df(spark, []))
    assert rows(empty_model.score(docs, 1)) == [
        (0, None, None, True),
        (1, None, None, True),
    ]
    assert empty_model.score(documents(spark, []), 1).count() == 0
