import random
from itertools import combinations

import pyarrow as pa
import pytest

from ledgerclose.llm.jaccard_join import (
    LshForestConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ledgerclose.llm.queries import near_duplicate_classes
from ledgerclose.llm.shingles import ShingleSets
from tests.llm.support import (
    assert_query_matches_sql,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.results import rows


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def brute_force(texts):
    tokenized = [(text or "").lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, degrees, map(len, shingles)))


def test_sample_corpus_matches_reference_sql(spark, sample_corpus):
    assert_query_matches_sql(spark, near_duplicate_classes, sample_corpus)


def test_dense_clusters_chains_and_threshold_cases_match_brute_force(
    spark, as_if_large
):
    passage = generate_prose("passage", 90)
    long_text = generate_prose("long", 8_000)
    texts = [
        *(
            apply_random_edits(generate_prose("crowd", 150), seed, seed % 4)
            for seed in range(160)
        ),
        *(f"{passage} {generate_prose(seed, 25)}" for seed in range(60)),
        *(make_numbered_words("chain", 8 * step, 8 * step + 100) for step in range(12)),
        *(
            make_numbered_words(f"at{pair}-", 0, size)
            for pair in range(30)
            for size in (84, 104)
        ),
        *(make_numbered_words("below", 0, size) for size in (83, 104)),
        *(long_text, apply_random_edits(long_text, 0, 20), long_text.upper()),
        *(None, "", " ", "two words", "Two\n words", "two"),
    ]
    random.Random(0).shuffle(texts)
    clusters = cluster_near_duplicates(
        documents(spark, texts), LshForestConfig(block_sets=20)
    )
    assert rows(clusters) == brute_force(texts)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_prose(1)
    records = [
        (5, text),
        (2, apply_random_edits(text, 0, 1), None, None),
        (9, generate_prose(2)),
        (9, generate_prose(2)),
    ]
    docs = documents(spark, [*records, (None, text), (7, None), (8, None), (5, text)])
    docs = with_conflicting_columns(docs, "duplicate", "set", "class_id", "text_hash")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id") == [(None,), (2,), (7,), (8,), (9,), (9,)]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_minhash_collision_rate_approximates_jaccard_similarity():
    shingles = ShingleSets.of(
        pa.array([make_numbered_words("w", 0, 804), make_numbered_words("w", 0, 1004)]),
        5,
    )
    signature_a, signature_b = shingles.minhash_digits(8000, seed=0)
    assert (signature_a == signature_b).mean() == pytest.approx(0.8, abs=0.02)


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="more trees"):
        LshForestConfig(threshold=0.3)
