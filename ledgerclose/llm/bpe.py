"""BPE encoding and decoding. Encoding uses a compiled lexicon of frequent words as a cache."""

from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.llm.arrays import Words, to_list_array, concat_ranges, utf8_bytes
from ledgerclose.llm.bpe_model import BpeModel
from ledgerclose.llm.lexicon import MAX_WORD_BYTES, Lexicon, compile_lexicon
from ledgerclose.llm.tasks import map_texts
from ledgerclose.sources.folders import materialize, create_scratch_folder


def build_lexicon(docs: DataFrame, model: BpeModel, max_words: int = 50_000) -> str:
    """Compile up to ``max_words`` of the most frequent words and distribute the file to executors.

    Returns the file name to pass to :func:`encode`. Words tied on frequency are included or
    excluded together, and words that occur only once are excluded.
    """

    def count_words(texts: pa.Array) -> tuple:
        chunks = Words.of(texts)
        words = model.split(chunks.vocabulary)
        frequencies = np.bincount(words.codes, np.bincount(chunks.codes)[words.rows])
        return words.vocabulary, frequencies.astype(np.int64)

    word_counts_df = materialize(
        map_texts(docs, count_words, "word string, uses long", keep=())
        .filter(
            (F.octet_length("word") <= MAX_WORD_BYTES)
            & ~F.col("word").isin(*model.specials)
        )
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    # Safe to collect: a corpus of n words has fewer than sqrt(2 n) distinct frequencies.
    histogram = (
        word_counts_df.groupBy("uses")
        .count()
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    excluded_freqs = histogram["uses"].to_numpy()[
        histogram["count"].to_numpy().cumsum() > max_words
    ]
    top_words_df = word_counts_df.filter(
        F.col("uses") > int(excluded_freqs.max(initial=0))
    )
    top_words = top_words_df.toArrow()["word"].combine_chunks()
    encodings = to_list_array(*model.merge(*utf8_bytes(top_words)))
    entries = dict(zip(top_words.to_pylist(), encodings.to_pylist()))
    entries |= {token: [token_id] for token, token_id in model.specials.items()}
    lexicon_bytes = compile_lexicon(
        {word.encode(): ids for word, ids in entries.items()}
    )
    file_name = f"lexicon-{uuid4().hex}"
    spark = docs.sparkSession
    spark.sparkContext.addFile(
        create_scratch_folder(spark).create_file(file_name, lexicon_bytes)
    )
    return file_name


def encode(
    docs: DataFrame,
    model: BpeModel,
    lexicon_name: str | None = None,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each input row, matching the tokenizers library.

    Words are looked up in the lexicon, which is built from ``docs`` unless ``lexicon_name`` is
    given. Misses fall back to byte-level BPE merging, so the lexicon affects only speed. No text is
    shuffled or truncated, and special tokens in the text map to their ids. ``packed`` returns the
    ids as one binary value of little-endian 32-bit integers, and ``round_trip`` adds a ``decoded``
    column with the text decoded from them.

    Null and empty texts produce no tokens. Rows with a null ``doc_id`` and duplicate rows are
    preserved, and other columns are ignored.
    """
    lexicon_name = lexicon_name or build_lexicon(docs, model)

    def encode_batch(texts: pa.Array) -> list:
        chunks = Words.of(texts)
        words = model.split(chunks.vocabulary)
        word_encodings = _encode_words(
            words.vocabulary, model, Lexicon(SparkFiles.get(lexicon_name))
        )
        ids = to_list_array(
            *_gather_row_ids(chunks, *_gather_row_ids(words, *word_encodings))
        )
        return [
            _pack_ids(ids) if packed else ids,
            *([model.decode(ids)] if round_trip else []),
        ]

    schema = f"ids {'binary' if packed else 'array<int>'}{', decoded string' if round_trip else ''}"
    return map_texts(docs, encode_batch, schema)


def decode(encoded_df: DataFrame, model: BpeModel) -> DataFrame:
    """Return ``doc_id`` and the text ``decoded`` from the ``ids`` array for each input row.

    As in the tokenizers library, tokens keep their end-of-word suffix and are joined by spaces, and
    unknown ids are skipped. Null ids are also skipped, and a null array decodes to an empty string.
    """
    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array())
    input_df = encoded_df.select("doc_id", "ids", F.lit("").alias("text"))
    return map_texts(
        input_df,
        lambda _, id_lists: [model.decode(id_lists)],
        "decoded string",
        arguments=[ids],
    )


def _encode_words(
    words: pa.Array, model: BpeModel, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of the words and the token count per word."""
    lexicon_ids, counts = lexicon.transduce(*utf8_bytes(words))
    is_miss = counts == 0
    merged_ids, counts[is_miss] = model.merge(*utf8_bytes(words.filter(is_miss)))
    is_merged = np.repeat(is_miss, counts)
    ids = np.empty(len(is_merged), "<i4")
    ids[is_merged], ids[~is_merged] = merged_ids, lexicon_ids
    return ids, counts


def _gather_row_ids(
    words: Words, ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand token ids and counts per vocabulary entry into token ids and counts per row."""
    starts = np.cumsum(counts) - counts
    return ids[concat_ranges(starts[words.codes], counts[words.codes])], words.total(
        counts
    )


def _pack_ids(ids: pa.ListArray) -> list[bytes]:
    return [row.tobytes() for row in ids.to_numpy(zero_copy_only=False)]
