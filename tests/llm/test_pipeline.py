import pytest

import corpus_pipeline
from ledgerclose.sources.folders import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.results import rows

FOOTER = "Subscribe to our made-up newsletter."


@pytest.fixture(scope="module")
def stages(spark):
    """Run the stages in order and return the input and each stage's output, keyed by name."""
    records = [
        *(
            (
                n,
                f"{generate_prose(n)}\n{FOOTER}",
                "en",
                "small" if n % 8 == 0 else "big",
            )
            for n in range(120)
        ),
        # Deliberately corrupted prose, and a near-duplicate with different line breaks.
        (200, generate_prose(200).replace(" ", "$$$ "), "en", "big"),
        (201, generate_prose(1).replace("\n", " ") + " again", "en", "big"),
        (None, generate_prose(202), None, None),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    docs = with_conflicting_columns(
        documents(spark, records), "n_lines", "rejected", "duplicate", "reading"
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, "unused"))
    return results


def ids(df):
    return {doc_id for (doc_id,) in rows(df, "doc_id")}


def test_schema_is_preserved_until_final_stage(stages):
    *upstream_dfs, _ = stages.values()
    assert all(df.dtypes == stages["input"].dtypes for df in upstream_dfs)


def test_quality_rules_keep_only_clean_documents(stages):
    assert ids(stages["quality_rules"]) == {*range(120), 201, None}


def test_line_dedup_keeps_footer_only_in_first_document(stages):
    deduped_df = stages["line_dedup"]
    assert ids(deduped_df) == ids(stages["quality_rules"])
    assert ids(deduped_df.filter(deduped_df.text.contains(FOOTER))) == {0}
    assert deduped_df.filter("n_chars != length(text)").isEmpty()


def test_removes_near_duplicates(stages):
    assert ids(stages["near_duplicates"]) == {*range(120), None}


def test_upsamples_small_source_and_downsamples_big_source(stages):
    counts = dict(rows(stages["source_mixing"].groupBy("source").count()))
    assert counts["small"] > 15 and counts["big"] < 105


def test_encodes_every_sampled_row(stages):
    assert rows(stages["bpe_encoding"], "doc_id") == rows(
        stages["source_mixing"], "doc_id"
    )
    assert (
        stages["bpe_encoding"]
        .filter("n_tokens < 120 or n_tokens != size(ids)")
        .isEmpty()
    )


def test_empty_corpus_returns_empty_result(spark, corpus):
    result = corpus_pipeline.run(spark, corpus([]))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result.isEmpty()
    )
