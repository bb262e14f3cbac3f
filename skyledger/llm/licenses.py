"""License text and notice detection using winnowing fingerprints and banded sequence alignment.

A template's fingerprints are the minimum hash in each window of `WINNOW_WINDOW_SIZE` word trigrams (Schleimer,
Wilkerson and Aiken 2003), so any six consecutive words contain one. An inverted index maps document trigrams to
candidate templates and their start positions, and banded alignment runs only on those candidates.
A short notice may have no intact trigram, so its fingerprint is the longest word that identifies its license.
The index size depends only on the templates, so it is broadcast and the scan is one narrow pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from skyledger.llm.arrays import (
    HashIndex,
    concat_ranges,
    offsets_to_row_ids,
    run_offsets,
)
from skyledger.llm.license_texts import BOILERPLATE_WORDS, TEMPLATES
from skyledger.llm.tables import repartition_if_small, select_texts
from skyledger.llm.tasks import map_slices
from skyledger.llm.words import PUNCTUATION_TRANSLATION, Words

NGRAM_WORDS = 3
WINNOW_WINDOW_SIZE = 4
MATCH, MISMATCH, GAP = 2, -1, -1
# Below this word count a single word can distinguish two licenses, so every identifying word is required to match.
SHORT_TEMPLATE_WORDS = 20
# Each alignment cell packs three bit fields into one integer: score, matched word count and start position.
_FIELD_BITS = 20
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_POINT = 1 << 2 * _FIELD_BITS
_MATCHED = 1 << _FIELD_BITS
_MATCHES_TYPE = "array<struct<license string, start int, end int, coverage double>>"


@dataclass(frozen=True, order=True)
class _Alignment:
    """An alignment of a template to the word range [`first`, `end`). Better alignments sort first."""

    cost: int
    missing: float
    template: int
    row: int
    first: int
    end: int


class LicenseIndex:
    """Tokenized templates and an inverted index from fingerprints to (template, position) postings."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], band: int, min_coverage: float
    ):
        self._licenses = [name for name, _ in templates]
        self._band = band
        self._min_coverage = min_coverage
        words = Words.of(
            pa.array([text for _, text in templates], pa.string()),
            PUNCTUATION_TRANSLATION,
        )
        self._templates = np.split(words.hashes, words.offsets[1:-1])
        if not all(
            NGRAM_WORDS <= len(template) < _FIELD_MASK - 2 * band
            for template in self._templates
        ):
            raise ValueError(
                f"There must be templates, each of {NGRAM_WORDS} to a million words."
            )
        is_short = (np.diff(words.offsets) < SHORT_TEMPLATE_WORDS)[
            offsets_to_row_ids(words.offsets)
        ]
        is_required = is_short & ~np.isin(
            words.hashes,
            Words.of(pa.array([BOILERPLATE_WORDS]), PUNCTUATION_TRANSLATION).hashes,
        )
        self._naming = np.split(is_required, words.offsets[1:-1])
        (ngrams, offsets), postings = words.shingles(NGRAM_WORDS), []
        for template_id, (start, end) in enumerate(pairwise(words.offsets)):
            if is_required[start:end].any():
                keys = self._templates[template_id]
                selected = (
                    is_required[start:end]
                    * (words.ends[start:end] - words.starts[start:end])
                ).argmax(keepdims=True)
            else:
                selected = winnow(
                    keys := ngrams[offsets[template_id] : offsets[template_id + 1]]
                )
            postings.append(
                (keys[selected], np.full(len(selected), template_id), selected)
            )
        keys, template_ids, positions = map(np.concatenate, zip(*postings))
        order = np.argsort(keys, kind="stable")
        self._lists = run_offsets(keys[order])
        self._fingerprints = HashIndex(keys[order[self._lists[:-1]]])
        self._owners = template_ids[order]
        self._positions = positions[order]

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the license matches for each text, ordered by position."""
        words = Words.of(texts, PUNCTUATION_TRANSLATION)
        template_ids, rows, starts = self._candidates(words)
        alignments = []
        for template_id in np.unique(template_ids).tolist():
            alignments += self._align(
                template_id,
                words,
                rows[template_ids == template_id],
                starts[template_ids == template_id],
            )
        is_covered = np.zeros(len(words.hashes), bool)
        matches = {}
        for alignment in sorted(alignments):
            if not is_covered[alignment.first : alignment.end].any():
                is_covered[alignment.first : alignment.end] = True
                matches.setdefault(alignment.row, []).append(alignment)
        return [
            self._describe(matches[row], words) if row in matches else []
            for row in range(len(texts))
        ]

    def _candidates(self, words: Words) -> np.ndarray:
        """Return the distinct (template id, row, start word position) candidates."""
        probes = (words.hashes, words.offsets), words.shingles(NGRAM_WORDS)
        return np.unique(
            np.hstack([self._look_up(words, *probe) for probe in probes]), axis=1
        )

    def _look_up(
        self, words: Words, ngrams: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        list_ids = self._fingerprints.find(ngrams)
        hits = np.flatnonzero(list_ids >= 0)
        lengths = np.diff(self._lists)[list_ids[hits]]
        postings = concat_ranges(self._lists[list_ids[hits]], lengths)
        hits = np.repeat(hits, lengths)
        rows = np.searchsorted(offsets, hits, "right") - 1
        starts = words.offsets[rows] + hits - offsets[rows] - self._positions[postings]
        return np.array([self._owners[postings], rows, starts])

    def _align(
        self, template_id: int, words: Words, rows: np.ndarray, starts: np.ndarray
    ) -> list[_Alignment]:
        """Run Smith-Waterman for one template, vectorized over its candidates, one template word per step."""
        template = self._templates[template_id]
        band_offsets = np.arange(2 * self._band + 1)
        band_starts = starts - self._band
        row_starts = words.offsets[rows, None]
        row_ends = words.offsets[rows + 1, None]
        cells = np.zeros((len(rows), len(band_offsets)), np.int64)
        best, ends = np.zeros((2, len(rows)), np.int64)
        # Each required word's bonus exceeds the template length, so missing one makes the coverage negative.
        bonuses = SHORT_TEMPLATE_WORDS * self._naming[template_id]
        for step, word in enumerate(template):
            positions = band_starts[:, None] + step + band_offsets
            is_match = (
                (words.hashes.take(positions, mode="clip") == word)
                & (positions >= row_starts)
                & (positions < row_ends)
            )
            diagonal = np.where(cells >= _POINT, cells, step + band_offsets)
            diagonal += np.where(
                is_match,
                MATCH * _POINT + (1 + bonuses[step]) * _MATCHED,
                MISMATCH * _POINT,
            )
            diagonal[:, :-1] = np.maximum(diagonal[:, :-1], cells[:, 1:] + GAP * _POINT)
            cells = (
                np.maximum.accumulate(diagonal - GAP * _POINT * band_offsets, axis=1)
                + GAP * _POINT * band_offsets
            )
            improved = (step_best := cells.max(axis=1)) > best
            best[improved], ends[improved] = (
                step_best[improved],
                step + cells[improved].argmax(axis=1) + 1,
            )
        coverage = ((best >> _FIELD_BITS & _FIELD_MASK) - bonuses.sum()) / len(template)
        accepted = coverage >= self._min_coverage
        columns = (
            -(best // _POINT),
            1 - coverage,
            rows,
            band_starts + (best & _FIELD_MASK),
            band_starts + ends,
        )
        return [
            _Alignment(cost, missing, template_id, row, first, end)
            for cost, missing, row, first, end in zip(
                *(column[accepted].tolist() for column in columns)
            )
        ]

    def _describe(self, alignments: list[_Alignment], words: Words) -> list[dict]:
        text_start, text_end = words.text_starts[
            alignments[0].row : alignments[0].row + 2
        ]
        # Skip UTF-8 continuation bytes to get the byte offset of each code point.
        char_offsets = text_start + np.flatnonzero(
            words.data[text_start:text_end] & 0xC0 != 0x80
        )
        return [
            {
                "license": self._licenses[alignment.template],
                "start": np.searchsorted(char_offsets, words.starts[alignment.first]),
                "end": np.searchsorted(char_offsets, words.ends[alignment.end - 1]),
                "coverage": round(1 - alignment.missing, 6),
            }
            for alignment in sorted(alignments, key=lambda alignment: alignment.first)
        ]


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash. Input shorter than a window counts as one."""
    windows = sliding_window_view(hashes, min(WINNOW_WINDOW_SIZE, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.7,
    band: int = 16,
) -> DataFrame:
    """Return `doc_id` and `matches` (`license`, `start`, `end`, `coverage`) for each (`doc_id`, `text`) row.

    Matching ignores case and ASCII punctuation, and the text may be offset from the template by up to `band`
    words in either direction. `coverage` is the fraction of template words matched and is at least
    `min_coverage`. For templates under 20 words, every word that identifies the license or its version (any word
    not in `BOILERPLATE_WORDS`) must match. Spans are in code points, end exclusive. When matches overlap, the
    best alignment is kept, with ties going to the earlier template. Null and empty texts have no matches.
    Texts are never truncated, duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    index = docs.sparkSession.sparkContext.broadcast(
        LicenseIndex(templates, band, min_coverage)
    )
    return map_slices(
        repartition_if_small(select_texts(docs)),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "matches": index.value.scan(batch["text"]),
        },
        f"doc_id long, matches {_MATCHES_TYPE}",
        max_bytes=4 << 20,
    )
