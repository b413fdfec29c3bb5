"""Detect short license notices in texts, including misspelled ones.

A pattern that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
Exact search finds the seeds, and fuzzy matching then checks only the text around them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ledgerclose.llm.tasks import map_texts

# Non-alphanumeric ASCII characters separate words.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_WORD = regex.compile(f"[^{_SEPARATORS}]+")
_WORD_BYTES = bytes(bool(_WORD.match(chr(byte))) for byte in range(256))

_SCHEMA = """n_words long, notices array<struct<
    label string, phrase string, start long, end long, word long, edits int, similarity double>>"""


@dataclass(frozen=True)
class LicensePattern:
    """A phrase that identifies a license. Uppercase words are names and must match exactly."""

    label: str
    wording: str
    max_edits: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < len(self.phrase) // 2:
            raise ValueError(
                f"{self.wording!r} is too short for {self.max_edits} edits"
            )

    @cached_property
    def phrase(self) -> str:
        return " ".join(_WORD.findall(self.wording.encode().lower().decode()))

    @cached_property
    def seeds(self) -> list[tuple[int, str]]:
        """The phrase split into ``max_edits + 1`` seeds, as (offset, substring) pairs."""
        boundaries = (
            np.linspace(0, len(self.phrase), self.max_edits + 2).astype(int).tolist()
        )
        return [
            (start, self.phrase[start:stop]) for start, stop in pairwise(boundaries)
        ]

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, edits) for each match in space-delimited, space-padded text."""
        starts = {
            start - offset
            for offset, seed in self.seeds
            for start in _find_offsets(seed, text)
        }
        best_match = None
        for match in sorted({self._verified(text, start) for start in starts} - {None}):
            if best_match and match[0] < best_match[1] and (match[2] or best_match[2]):
                best_match = min(best_match, match, key=lambda candidate: candidate[2])
                continue
            if best_match:
                yield best_match
            best_match = match
        if best_match:
            yield best_match

    def _verified(self, text: str, start: int) -> tuple[int, int, int] | None:
        end = start + len(self.phrase)
        margin = self.max_edits + 1
        if start > 0 and text.startswith(f" {self.phrase} ", start - 1):
            return start, end, 0
        match = self._pattern.search(text, max(0, start - margin), end + margin)
        if match and self._names <= set(match[0].split()):
            return *match.span(), sum(match.fuzzy_counts)
        return None

    @cached_property
    def _pattern(self) -> regex.Pattern:
        body = f"(?:{regex.escape(self.phrase)}){{e<={self.max_edits}}}"
        return regex.compile(f"(?<= ){body}(?= )", regex.BESTMATCH)

    @cached_property
    def _names(self) -> set[str]:
        return {
            name.lower() for name in regex.findall(r"\b[A-Z][A-Z0-9]+\b", self.wording)
        }


# Names and opening phrases of common licenses, allowing about one edit per ten characters.
LICENSE_PATTERNS = (
    LicensePattern("agpl", "Affero General Public License", 2),
    LicensePattern("apache", "Apache License", 1),
    LicensePattern("apache", "Licensed under the Apache License, Version 2.0", 4),
    LicensePattern("bsd", "BSD License", 1),
    LicensePattern("bsd", "BSD 3-Clause", 1),
    LicensePattern("bsd", "Redistribution and use in source and binary forms", 4),
    LicensePattern("cc-by", "CC BY 4.0", 1),
    LicensePattern("cc-by", "Creative Commons Attribution 4.0", 3),
    LicensePattern("cc-by-nc", "CC BY-NC", 0),
    LicensePattern("cc-by-nc", "Creative Commons Attribution-NonCommercial", 4),
    LicensePattern("cc-by-nd", "CC BY-ND", 0),
    LicensePattern("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 4),
    LicensePattern("cc-by-sa", "CC BY-SA", 0),
    LicensePattern("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    LicensePattern("cc0", "CC0 1.0 Universal", 1),
    LicensePattern("epl", "Eclipse Public License", 2),
    LicensePattern("gfdl", "GNU Free Documentation License", 3),
    LicensePattern("gpl", "General Public License", 2),
    LicensePattern("isc", "ISC License", 1),
    LicensePattern("lgpl", "Lesser General Public License", 2),
    LicensePattern("mit", "MIT License", 1),
    LicensePattern("mit", "Released under the MIT License", 3),
    LicensePattern("mit", "Permission is hereby granted, free of charge", 4),
    LicensePattern("mpl", "Mozilla Public License", 2),
    LicensePattern("proprietary", "All rights reserved", 2),
    LicensePattern(
        "unlicense", "free and unencumbered software released into the public domain", 6
    ),
)


def scan_licenses(
    docs: DataFrame, patterns: Sequence[LicensePattern] = LICENSE_PATTERNS
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``notices`` found, in text order, for each input row.

    Matching ignores ASCII case and word separators. A match covers whole words and includes its
    label and phrase, its span in code points (end exclusive), the index of its first word, its
    edit count and a similarity of ``1 - edits / len(phrase)``. Every exact match is reported; among
    overlapping fuzzy matches of one pattern, the first with the fewest edits is kept.

    Texts are scanned in full, without a shuffle. Null and empty texts have no words and no
    notices, null ids and duplicate rows pass through, and other columns are ignored.
    """
    seeds = sorted({seed for pattern in patterns for _, seed in pattern.seeds})
    seed_regex = "|".join(seed.replace(" ", f"[{_SEPARATORS}]+") for seed in seeds)

    def scan_batch(texts: pa.Array) -> tuple[list, list]:
        texts = pc.ascii_lower(texts)
        notices = [[]] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, seed_regex)):
            notices[row] = _find_notices(texts[row].as_py(), patterns)
        return [
            _count_words(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ], notices

    return map_texts(docs, scan_batch, _SCHEMA)


def _count_words(text: bytes) -> int:
    return (text.translate(_WORD_BYTES) + b"\0").count(b"\1\0")


def _find_notices(text: str, patterns: Sequence[LicensePattern]) -> list[tuple]:
    normalized = f" {' '.join(_WORD.findall(text))} "
    matches = [
        (*match, pattern)
        for pattern in patterns
        for match in pattern.matches(normalized)
    ]
    if not matches:
        return []
    spans = np.array([word.span() for word in _WORD.finditer(text)])
    normalized_ends = np.cumsum(spans[:, 1] - spans[:, 0] + 1)
    notices = []
    for start, end, edits, pattern in sorted(matches, key=lambda match: match[:3]):
        first_word, last_word = np.searchsorted(normalized_ends, [start, end])
        location = spans[first_word, 0], spans[last_word, 1], first_word
        notices.append(
            (
                pattern.label,
                pattern.phrase,
                *location,
                edits,
                1 - edits / len(pattern.phrase),
            )
        )
    return notices


def _find_offsets(seed: str, text: str) -> Iterator[int]:
    offset = -1
    while (offset := text.find(seed, offset + 1)) >= 0:
        yield offset
