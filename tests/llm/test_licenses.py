import random
import re

import pytest

from ledgerclose.llm.licenses import LicensePattern, scan_licenses
from ledgerclose.llm.queries import license_scan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support.results import rows

BASE_LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def brute_force_base_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_exact_matches_agree_with_brute_force(spark, corpus, sample_corpus):
    rng = random.Random(0)
    fragments = [
        "MIT",
        "mit",
        "License",
        "apache",
        "general public",
        "licenseé",
        "permit",
        "K",
        "é",
    ]
    separators = [" ", " ", "\n", "_-", "", " "]
    random_texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(40))
        for _ in range(300)
    ]
    long_text = generate_prose(0, 50_000) + " MIT license" * 500
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        long_text,
        *load_sample_texts(sample_corpus).values(),
    ]
    results = collect_by_id(license_scan(spark, corpus(texts)))
    for doc_id, text in enumerate(texts):
        row = results[doc_id]
        assert tuple(row)[1:6] == brute_force_base_matches(text)
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_finds_fuzzy_matches_within_max_edit_distance(spark):
    # The notices are deliberately corrupted for this test.
    rng = random.Random(1)
    pattern = LicensePattern("gpl", "General Public License", 2)
    texts = []
    for _ in range(400):
        chars = list(pattern.wording)
        for _ in range(pattern.max_edits):
            pos = rng.randrange(len(chars))
            chars[pos : pos + 1] = rng.choice([[], ["x"], ["x", chars[pos]]])
        texts.append(f"under the {''.join(chars)} only")
    for row in scan_licenses(documents(spark, texts), [pattern]).collect():
        [match] = row.notices
        assert (match.start, match.end) == (10, len(texts[row.doc_id]) - 5)
        assert match.edits <= 2


def test_reports_spans_and_edit_distances_and_ignores_near_misses(spark):
    # The misspellings are made up for this test.
    texts = [
        "😀é: the  Apache\n Licence!",
        "Apxchx Licxnse",
        "a bit license",
        "All rihgts reserved",
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts)))
    [match] = results[0].notices
    assert (match.label, match.edits, match.word) == ("apache", 1, 2)
    assert texts[0][match.start : match.end] == "Apache\n Licence"
    assert results[1].notices == results[2].notices == []
    assert [(match.label, match.edits) for match in results[3].notices] == [
        ("proprietary", 2)
    ]


def test_scan_handles_duplicates_null_ids_extra_columns_and_empty_input(spark):
    docs = documents(
        spark, [(1, "MIT License"), (1, "MIT License"), (None, None, None, None)]
    )
    scanned = scan_licenses(with_conflicting_columns(docs, "n_words", "notices"))
    assert rows(scanned, "doc_id", "notices.label") == [
        (None, []),
        (1, ["mit"]),
        (1, ["mit"]),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_pattern_too_short_for_max_edits():
    with pytest.raises(ValueError, match="too short"):
        LicensePattern("mit", "MIT", 2)
