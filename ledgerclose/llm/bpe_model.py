"""Pre-tokenisation, merging and decoding for a BPE tokenizer with an end-of-word suffix."""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

from ledgerclose.llm.arrays import Words, concat_ranges

# The only supported tokenizer configuration.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Visible Latin characters that Arrow and tokenizers normalise, lower-case and classify identically.
_NORMALIZATION_SAFE_CHARS = r"\x{21}-\x{7E}\x{A1}-\x{12F}\x{131}-\x{17F}"

# Vectorised merging is quadratic in word length, so longer words are merged with a heap.
_SHORT_WORD_BYTES = 48


class BpeModel:
    """A lower-casing, byte-level BPE with an end-of-word suffix, loaded from a tokenizers file."""

    def __init__(self, path: str) -> None:
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        if not _is_supported(spec):
            raise ValueError(f"{path} is not a lower-casing BPE with word ends")
        vocabulary = spec["model"]["vocab"]
        eow_suffix = spec["model"]["end_of_word_suffix"]
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self.specials).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._normalizer = Tokenizer.from_str(content).normalizer

        self._byte_ids, self._last_byte_ids = (
            np.array([vocabulary[char + suffix] for char in _bytes_to_unicode()])
            for suffix in ("", eow_suffix)
        )
        merges = spec["model"]["merges"]
        self._pairs = pd.Index([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        self._merged = np.array([vocabulary[a + b] for a, b in merges])

    def split(self, chunks: pa.Array) -> Words:
        """Split chunks of text free of ASCII whitespace into normalised words and special tokens."""
        special_pattern = "|".join(
            map(regex.escape, sorted(self.specials, key=len, reverse=True))
        )
        needs_fallback = pc.match_substring_regex(
            chunks, f"[^{_NORMALIZATION_SAFE_CHARS}]|{special_pattern}"
        )
        splitter = pre_tokenizers.Split(Regex(_WORD_PATTERN), "removed", invert=True)

        def pre_tokenize_fallback(chunk: str) -> str:
            parts = regex.split(f"({special_pattern})", chunk)
            for i in range(0, len(parts), 2):
                words = splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(parts[i])
                )
                parts[i] = " ".join(word for word, _ in words)
            return " ".join(parts)

        normalized = pc.utf8_lower(chunks)
        has_non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
        regex_splits = pc.replace_substring_regex(
            normalized.filter(has_non_alpha), _WORD_PATTERN, r"\0 "
        )
        fallback_splits = pa.array(
            map(pre_tokenize_fallback, chunks.filter(needs_fallback).to_pylist()),
            chunks.type,
        )
        normalized = pc.replace_with_mask(normalized, has_non_alpha, regex_splits)
        return Words.of(
            pc.replace_with_mask(normalized, needs_fallback, fallback_splits)
        )

    def merge(
        self, content: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges, lowest rank first; return flattened token ids and the count per word."""
        ends = np.cumsum(lengths)
        symbols = self._byte_ids[content]
        symbols[ends - 1] = self._last_byte_ids[content[ends - 1]]
        is_short = lengths <= _SHORT_WORD_BYTES
        self._merge_in_step(symbols, (ends - lengths)[is_short], lengths[is_short])
        for word_idx in np.flatnonzero(~is_short):
            self._merge_by_heap(
                symbols[ends[word_idx] - lengths[word_idx] : ends[word_idx]]
            )
        keep_mask = symbols >= 0
        return symbols[keep_mask], np.diff(np.cumsum(keep_mask)[ends - 1], prepend=0)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._tokens))
        tokens = self._tokens.take(pa.array(flat_ids, mask=is_unknown))
        valid_prefix_sum = np.append(0, np.cumsum(tokens.is_valid()))
        offsets = valid_prefix_sum[
            ids.offsets.to_numpy() - ids.offsets[0].as_py()
        ].astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), " "
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``len(self._pairs)`` if it has no merge rule."""
        return self._pairs.get_indexer(left << 32 | right) % (len(self._pairs) + 1)

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge all words in place, one merge per word per pass; removed symbols are set to -1."""
        positions = concat_ranges(starts, lengths)
        no_merge_rank = len(self._pairs)
        while len(lengths):
            ends = np.cumsum(lengths)
            active_symbols = symbols[positions]
            ranks = self._ranks(active_symbols, np.roll(active_symbols, -1))
            ranks[ends - 1] = no_merge_rank
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), ends - lengths
            )
            has_merge = best_pairs >> 32 < no_merge_rank
            rank, merge_idx = np.divmod(best_pairs[has_merge], 1 << 32)
            symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
                self._merged[rank],
                -1,
            )
            is_active = np.repeat(has_merge, lengths)
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, word: np.ndarray) -> None:
        """Apply all merges to one word in place using a heap; removed symbols are set to -1."""
        symbols = [*word.tolist(), -1]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))
        heap = []

        def push_candidate(pos: int) -> None:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            if pair in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(len(word) - 1):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if symbols[pos] << 32 | symbols[right_pos] == pair:
                symbols[pos], symbols[right_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(pos)
                if pos:
                    push_candidate(prev_pos[pos])
        word[:] = symbols[:-1]


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and spec["decoder"] is None
        and bool(model.get("end_of_word_suffix") and spec["added_tokens"])
        and not any(map(model.get, unsupported_model_options))
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible_bytes else next(unused_code_points))
        for byte in range(256)
    ]
