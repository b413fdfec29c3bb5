"""All addresses, numbers, names and credentials in these tests are synthetic."""

import random
import re
from hashlib import sha256

from ledgerclose.llm.personal_data import BootstrapConfig, find_personal_data, redact
from ledgerclose.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support.results import rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(digit) for digit in re.sub("[^0-9]", "", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def brute_force(text):
    spans = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern) in enumerate(PII_PATTERNS.items())
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if passes(kind, match[0])
    ]
    return [span for *_, span in sorted(spans)]


def detect_identifiers(spark, texts, **options):
    results = find_personal_data(documents(spark, texts), **options).collect()
    return {
        texts[row.doc_id][span.start : span.end]: span.resembles
        for row in results
        for span in row.spans
        if span.kind == "identifier"
    }


def test_seed_spans_match_brute_force(spark, corpus, sample_corpus):
    rng = random.Random(0)
    fragments = [
        *"@@..-+( )\n_%aé😀0159",
        *("a@b.example", "10.0.0.255", "1.2.3.256", "0001.2.3.4", "+1 (555) 010-0199"),
        *("4111 1111 1111 1111", "4111111111111112", "+4222222222222 2"),
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    long_texts = [
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "x@y.example " * 5_000,
        "+1" + "(" * 50_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        *long_texts,
        *load_sample_texts(sample_corpus).values(),
    ]
    results = collect_by_id(personal_data_spans(spark, corpus(texts)))
    for doc_id, text in enumerate(texts):
        expected, row = brute_force(text or ""), results[doc_id]
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in PII_PATTERNS
        ] == expected
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected) for kind in PII_PATTERNS
        ]


def test_scans_long_character_runs_in_linear_time(spark):
    texts = [f"{fragment * 400_000} 1 @" for fragment in ("a", "7", "a.", "é-")]
    result_df = find_personal_data(documents(spark, texts))
    assert rows(result_df) == [(doc_id, []) for doc_id in range(4)]


def test_bootstrapping_finds_new_identifiers_across_iterations(spark):
    texts = [
        *(f"Please ring +1 555 010 01{i:02} today" for i in range(30)),
        *(f"Please ring 555-02{i:02}." for i in range(20)),
        *(f"Pager: 555-02{i:02}" for i in range(20)),
        "Pager: X77-0300",
        "Please ring 2024-05-06, please ring soon. Order 99887766 left.",
        generate_prose(0),
    ]
    first_iteration = {f"555-02{i:02}": "phone" for i in range(20)}
    assert (
        detect_identifiers(spark, texts, bootstrap=BootstrapConfig(iterations=1))
        == first_iteration
    )
    assert detect_identifiers(spark, texts) == first_iteration | {"X77-0300": "phone"}


def test_learns_no_patterns_from_duplicates_or_generic_contexts(spark):
    texts = [
        *["write to ann@mail.example"] * 50,
        "write to room1234",
        *(f"seen at 10.0.0.{octet}" for octet in range(10)),
        *(f"seen at 2024-01-{day:02}" for day in range(1, 11)),
        "seen at gate12345",
    ]
    assert detect_identifiers(spark, texts) == {}


def test_custom_seeds_bootstrap_new_identifier_kind(spark):
    texts = [f"Staff number E{i:06} signed." for i in range(12)]
    seed_records = [(f"E{i:06}", "staff") for i in range(6)]
    seeds_df = spark.createDataFrame(seed_records, ["value", "kind"])
    assert detect_identifiers(spark, texts, seeds=seeds_df) == {
        f"E{i:06}": "staff" for i in range(12)
    }


def test_named_field_values_seed_bootstrapping(spark):
    texts = [
        *(f'access_token = "madeup{i}key"' for i in range(8)),
        '{"IBAN": "XX00MADEUP0001"} and Passport number: Z0000001',
        "The token madeup9key has no sign before it, but XX00MADEUP0001 is known by now.",
        "Token: 2024-05-06, password: forgotten, subtoken = part0001, secret:\nchapter12",
    ]
    assert detect_identifiers(spark, texts) == {
        **{f"madeup{i}key": "credential" for i in (*range(8), 9)},
        "XX00MADEUP0001": "bank_account",
        "Z0000001": "official_id",
    }


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark):
    text = "a@b.example c@d.example"
    docs = documents(spark, [(1, text), (1, text), (None, " 1.2.3.4"), (None, None)])
    result_df = find_personal_data(
        with_conflicting_columns(docs, "row", "kind", "value", "spans")
    )
    assert rows(result_df, "doc_id", "spans.start") == [
        (None, []),
        (None, [1]),
        *[(1, [0, 12])] * 2,
    ]
    assert find_personal_data(documents(spark, [])).count() == 0


def test_redact_masks_overlapping_spans_once_and_preserves_other_text(spark):
    texts = ["😀 ann@10.0.0.1, +1 555 010 0199!", "nothing here", "", None]
    docs = with_conflicting_columns(
        documents(spark, [*texts, (0, texts[0])]), "found", "spans"
    )
    redacted_df = redact(docs)
    assert redacted_df.columns == docs.columns
    assert [text for _, text in rows(redacted_df, "doc_id", "text")] == [
        *["😀 <email>, <phone>!"] * 2,
        *texts[1:],
    ]
