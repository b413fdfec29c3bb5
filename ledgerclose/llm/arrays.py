"""Dictionary-encoded words for a batch of texts, and helpers for flattened list arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in order, each as a ``vocabulary`` index and a row index."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space, tab, LF, FF, VT and CR)."""
        parts = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.binary_length(parts.flatten()).to_numpy() > 0
        words = parts.flatten().filter(is_non_empty).dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)
        return cls(
            words.dictionary, codes, parent_indices(parts)[is_non_empty], len(texts)
        )

    def counts(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.n_rows)

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Given one integer per vocabulary entry, sum the values over each row's words."""
        word_values = np.asarray(vocab_values, np.float64)[self.codes]
        return np.bincount(self.rows, word_values, self.n_rows).astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list of each flattened element."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(lengths.sum())


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and the byte length of each."""
    _, offsets_buffer, data_buffer = (
        strings := strings.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)
