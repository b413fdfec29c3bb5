"""Word shingling for batches of texts: shingle sets, MinHash signatures and intersection sizes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerclose.llm.arrays import Words, hash_strings, concat_ranges, splitmix64

_CHUNK_COLUMNS = 2048


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes of each text, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build each text's set of shingles of ``shingle_size`` consecutive lowercased words.

        A text with fewer words yields a single shingle, and an empty text yields none.
        """
        words = Words.of(texts)
        word_counts = words.counts()
        # Zero-pad each text so that shingles never cross text boundaries.
        padded = np.zeros(len(words.codes) + shingle_size * len(texts), np.uint64)
        vocab_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
        padded[np.arange(len(words.codes)) + shingle_size * words.rows] = vocab_hashes[
            words.codes
        ]
        window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            window_hashes = splitmix64(
                window_hashes + padded[offset : offset + len(window_hashes)]
            )

        shingle_counts = np.where(
            word_counts, np.maximum(word_counts - shingle_size + 1, 1), 0
        )
        hashes = window_hashes[
            concat_ranges(
                np.cumsum(word_counts + shingle_size) - word_counts - shingle_size,
                shingle_counts,
            )
        ]
        for start, stop in pairwise(np.append(0, np.cumsum(shingle_counts))):
            hashes[start:stop].sort()
        rows = np.repeat(np.arange(len(texts)), shingle_counts)
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        return cls(hashes[is_first], np.bincount(rows[is_first], minlength=len(texts)))

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Identical sets have identical digests."""
        shingle_sets = np.split(self.hashes, np.cumsum(self.sizes)[:-1])
        return [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]

    def minhash_digits(self, num_permutations: int, seed: int) -> np.ndarray:
        """Return each set's MinHash signature, keeping 16 bits of the minimum per permutation."""
        signatures = np.zeros((num_permutations, len(self.sizes)), "<u2")
        non_empty = self.sizes > 0
        offsets = (np.cumsum(self.sizes) - self.sizes)[non_empty]
        # Multiplying by an odd number permutes the odd 32-bit integers.
        odd_hashes = self.hashes.astype(np.uint32) | 1
        permuted = np.empty_like(odd_hashes)
        multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=num_permutations, dtype=np.uint32
            )
            | 1
        )
        for i, multiplier in enumerate(multipliers):
            np.multiply(odd_hashes, multiplier, out=permuted)
            signatures[i, non_empty] = np.minimum.reduceat(permuted, offsets) >> 1
        return np.ascontiguousarray(signatures.T)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the matrix of intersection sizes between the ``left`` and ``right`` sets."""
        codes, _ = pd.factorize(self.hashes)
        is_shared = np.bincount(codes) > 1
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)[is_shared[codes]]
        columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
        order = np.argsort(columns)
        rows, columns = rows[order], columns[order]

        intersection_sizes = np.zeros((len(left), len(right)))
        for start in range(0, is_shared.sum(), _CHUNK_COLUMNS):
            chunk = slice(*np.searchsorted(columns, [start, start + _CHUNK_COLUMNS]))
            incidence = np.zeros(
                (len(self.sizes), columns[chunk][-1] - start + 1), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start] = 1
            intersection_sizes += incidence[left] @ incidence[right].T
        return intersection_sizes
