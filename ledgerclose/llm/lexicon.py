"""A minimal acyclic transducer from words to token ids, stored as one memory-mappable array.

Each arc emits ids as soon as they are a common prefix of the outputs of all words that use it.
Equivalent states are then merged, as in Mihov and Maurel, "Direct Construction of Minimal Acyclic
Subsequential Transducers" (2001).
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np

from ledgerclose.llm.arrays import concat_ranges

MAX_WORD_BYTES = 64

# An arc's label is a byte or the end-of-word marker, and its key is state * _LABELS + label.
_END_OF_WORD, _LABELS = 256, 257


def compile_lexicon(words: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize a lexicon: start state, arc count, then four arrays of arc data."""
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[tuple], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            group = list(group)
            common_prefix = (
                commonprefix([ids for _, ids in group]) if group[1:] else group[0][1]
            )
            target = (
                0
                if label == _END_OF_WORD
                else build_state(group, depth + 1, len(common_prefix))
            )
            arcs.append((label, target, common_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(((*word, _END_OF_WORD), tuple(ids)) for word, ids in words.items()), 0, 0
    )
    keys, targets, offsets, outputs = [], [], [0], []
    for arcs, state_id in states.items():
        for label, target, ids in arcs:
            keys.append(state_id * _LABELS + label)
            targets.append(target)
            outputs += ids
            offsets.append(len(outputs))
    # A sentinel key keeps every binary search result in bounds.
    keys.append(len(states) * _LABELS)
    return np.array(
        [start, len(targets), *keys, *targets, *offsets, *outputs], "<i4"
    ).tobytes()


class Lexicon:
    """A memory-mapped lexicon file whose pages are shared by all tasks on a machine."""

    def __init__(self, path: str) -> None:
        data = np.asarray(np.memmap(path, "<i4", "r"))
        self._start, n_arcs = data[:2]
        self._keys, self._targets, self._bounds, self._outputs = np.split(
            data[2:], np.cumsum([n_arcs + 1, n_arcs, n_arcs + 1])
        )

    @property
    def n_arcs(self) -> int:
        return len(self._targets)

    def transduce(
        self, word_bytes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up all words in one vectorized traversal.

        Returns the concatenated token ids and the number of ids per word (0 for unknown words).
        """
        word_indices = np.arange(len(lengths))
        labels = np.insert(
            word_bytes.astype(np.int32), np.cumsum(lengths), _END_OF_WORD
        )
        positions = np.cumsum(lengths + 1) - lengths - 1
        states = np.full(len(word_indices), self._start)
        is_known = np.zeros(len(word_indices), bool)
        path_words = [word_indices[:0]]
        path_arcs = [word_indices[:0]]
        while len(word_indices):
            keys = states * _LABELS + labels[positions]
            arcs = np.searchsorted(self._keys, keys)
            has_arc = self._keys[arcs] == keys
            word_indices = word_indices[has_arc]
            positions = positions[has_arc]
            arcs = arcs[has_arc]
            path_words.append(word_indices)
            path_arcs.append(arcs)
            at_end = labels[positions] == _END_OF_WORD
            is_known[word_indices[at_end]] = True
            word_indices = word_indices[~at_end]
            positions = positions[~at_end] + 1
            states = self._targets[arcs[~at_end]]

        word_indices = np.concatenate(path_words)
        arcs = np.concatenate(path_arcs)
        output_sizes = self._bounds[arcs + 1] - self._bounds[arcs]
        emitting = np.flatnonzero(is_known[word_indices] & (output_sizes > 0))
        emitting = emitting[np.argsort(word_indices[emitting], kind="stable")]
        ids = self._outputs[
            concat_ranges(self._bounds[arcs[emitting]], output_sizes[emitting])
        ]
        return ids, np.bincount(
            word_indices[emitting], output_sizes[emitting], len(lengths)
        ).astype(np.int64)
