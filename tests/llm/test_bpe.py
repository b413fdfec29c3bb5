import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerclose.llm import bpe
from ledgerclose.llm.arrays import to_list_array, utf8_bytes
from ledgerclose.llm.lexicon import Lexicon, compile_lexicon
from ledgerclose.llm.queries import TOKENIZER_FILE, bpe_round_trip, load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support.results import rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return load_tokenizer()


def make_edge_case_texts():
    rng = random.Random(0)
    fragments = [
        *"aA'sStdé.!1²½ΣσİẞſĶ́가\u0085  ​\x1c\x7f 日😀\n",
        *(
            "'ll",
            "'RE",
            "<|endoftext|>",
            "<|startoftext|>",
            "<|ENDOFTEXT|>",
            "</w>",
            "aaaa",
            "the",
        ),
    ]
    return [
        *EDGE_CASE_TEXTS,
        " ".join(
            f"{chr(codepoint)} a{chr(codepoint)}B .{chr(codepoint)}'s"
            for codepoint in range(0x3000)
        ),
        "".join(generate_prose(1, 400).split()).replace(".", ""),
        " ".join("a" * length + " " + "!" * length for length in range(1, 70)),
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)),
    ]


@pytest.mark.parametrize("size", [0, 300])
def test_encode_and_decode_match_reference_tokenizer_for_any_lexicon_size(
    spark, library, model, size
):
    texts = make_edge_case_texts()
    docs = documents(spark, texts)
    encoded = bpe.encode(docs, model, bpe.build_lexicon(docs, model, size))
    encoded_by_id = collect_by_id(encoded)
    decoded_by_id = collect_by_id(bpe.decode(encoded, model))
    for doc_id, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert encoded_by_id[doc_id].ids == expected
        assert decoded_by_id[doc_id].decoded == library.decode(
            expected, skip_special_tokens=False
        )


def test_sample_corpus_digests_match_reference_tokenizer(spark, library, sample_corpus):
    results = collect_by_id(bpe_round_trip(spark, sample_corpus))
    for doc_id, text in load_sample_texts(sample_corpus).items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert tuple(results[doc_id])[1:] == (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest(),
        )


def test_lexicon_shares_suffixes_and_matches_only_known_words(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"": [], b"ed": [8], b"ing": [9]}
    words = {
        stem + suffix: [stems[stem], *ids]
        for stem in stems
        for suffix, ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(compile_lexicon(words))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    # Arcs: two initial letters, the shared "alk", "ed" and "ing", and two end-of-word arcs.
    assert lexicon.n_arcs == 2 + 3 + 2 + 3 + 2
    inputs = pa.array([*words, b"wal", b"walks", b"", b"talkinged"])
    assert to_list_array(*lexicon.transduce(*utf8_bytes(inputs))).tolist() == [
        *words.values(),
        *[[]] * 4,
    ]


def test_encode_handles_duplicates_null_ids_extra_columns_and_empty_input(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a"), (None, None)]), "ids", "word", "uses"
    )
    assert rows(bpe.encode(docs, model)) == [(None, []), (1, [320]), (1, [320])]
    assert bpe.encode(documents(spark, []), model).count() == 0


def test_decode_skips_null_and_unknown_ids(spark, model):
    encoded = spark.createDataFrame(
        [(1, [None, 320, -1, 10**6]), (2, None)], ["doc_id", "ids"]
    )
    assert rows(bpe.decode(encoded, model)) == [(1, "a</w>"), (2, "")]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
