from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerclose.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from tests.llm.support import documents, with_conflicting_columns
from tests.support.results import rows, rows_in_order

SOURCES = ["big"] * 900 + ["middle"] * 150 + [None] * 30
RECORDS = [
    (doc_id, "w " * (5 + doc_id % 11), "en", source)
    for doc_id, source in enumerate(SOURCES)
]
TOKENS_BY_SOURCE = Counter(
    source for _, text, _, source in RECORDS for _ in text.split()
)


def entropy(weights):
    probabilities = np.array(list(weights)) / sum(weights)
    return -probabilities @ np.log(probabilities)


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mixture(
        documents(spark, RECORDS), MixtureConfig(max_epochs=20, block_tokens=200)
    )


def test_weights_are_temperature_scaled_to_target_entropy(plan):
    weights, [(exponent,)] = dict(rows(plan, "source", "weight")), set(
        rows(plan, "exponent")
    )
    total = sum(tokens**exponent for tokens in TOKENS_BY_SOURCE.values())
    assert weights == pytest.approx(
        {
            source: TOKENS_BY_SOURCE[source] ** exponent / total
            for source in TOKENS_BY_SOURCE
        }
    )
    target_entropy = 0.25 * entropy(TOKENS_BY_SOURCE.values()) + 0.75 * np.log(3)
    assert entropy(weights.values()) == pytest.approx(target_entropy)


def test_samples_each_source_in_blocks_up_to_token_budget(plan):
    for source, available_tokens in TOKENS_BY_SOURCE.items():
        samples = (
            plan.filter(F.col("source").eqNullSafe(source))
            .orderBy("progress")
            .collect()
        )
        budget = samples[0].weight * TOKENS_BY_SOURCE.total()
        token_counts = np.array([row.n_tokens for row in samples])
        assert token_counts.sum() == pytest.approx(budget, abs=7.5)
        midpoints = token_counts.cumsum() - token_counts / 2
        assert [row.progress for row in samples] == pytest.approx(midpoints / budget)
        repeat_counts = Counter(row.doc_id for row in samples)
        assert set(repeat_counts.values()) <= {
            budget // available_tokens,
            budget // available_tokens + 1,
        }
        blocks = [(row.epoch, row.block) for row in samples]
        assert blocks == sorted(blocks, key=blocks.index)


def test_reshuffles_each_epoch(plan):
    samples = plan.filter("source = 'middle'").orderBy("progress").collect()
    first_epoch, second_epoch = (
        [row.doc_id for row in samples if row.epoch == epoch] for epoch in (0, 1)
    )
    assert len(second_epoch) > 100 and first_epoch[: len(second_epoch)] != second_epoch


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    capped_plan = plan_mixture(
        documents(spark, RECORDS), MixtureConfig(evenness=1, max_epochs=2)
    )
    assert Counter(rows(capped_plan.filter("source is null"), "epoch")) == {
        (0,): 30,
        (1,): 30,
    }
    assert capped_plan.agg(F.max("epoch")).first()[0] == 1


def test_plan_is_independent_of_partitioning(spark, plan, as_if_large):
    docs = documents(spark, RECORDS[::-1]).repartition(7)
    assert rows(
        plan_mixture(docs, MixtureConfig(max_epochs=20, block_tokens=200))
    ) == rows(plan)


def test_ordered_output_follows_plan_order(spark, plan):
    config = MixtureConfig(max_epochs=20, block_tokens=200)
    mixed_df = mix_sources(documents(spark, RECORDS), config, ordered=True)
    assert rows_in_order(mixed_df, "doc_id") == rows_in_order(
        plan.orderBy("progress"), "doc_id"
    )


def test_upsamples_edge_case_rows_unchanged(spark):
    records = [(1, "a b"), (1, "a b"), (None, "c", None, None), (4, "d " * 100_000)]
    records += [(2, None), (3, "")]
    docs = with_conflicting_columns(
        documents(spark, records), "reading", "origin", "n_tokens", "epoch"
    )
    mixed_df = mix_sources(docs, MixtureConfig(evenness=0, size=2))
    assert mixed_df.columns == docs.columns
    assert rows(mixed_df, "doc_id") == [*[(None,)] * 2, *[(1,)] * 4, *[(4,)] * 2]
    assert mix_sources(documents(spark, [])).count() == 0


def test_rejects_size_above_max_epochs():
    with pytest.raises(ValueError):
        MixtureConfig(size=5, max_epochs=4)
