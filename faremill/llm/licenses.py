"""Detect license texts and notices in documents, even when reworded, rewrapped or embedded in comments.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects template fingerprints for an inverted index. When enough
of a template's fingerprints match at roughly the same document offset, a banded local alignment around that
offset determines the coverage and span of the match.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.llm.arrays import (
    HashTable,
    from_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    window_hashes,
)
from faremill.llm.corpus import select_texts
from faremill.llm.license_templates import TEMPLATES
from faremill.llm.pieces import TextSpans, terms
from faremill.llm.tasks import CachedBroadcast, map_texts

# Two texts that share GRAM_TERMS + WINNOW_GRAMS - 1 consecutive terms (the length of the shortest notice) are
# guaranteed to share a fingerprint.
GRAM_TERMS = 2
WINNOW_GRAMS = 2
MIN_FINGERPRINT_SHARE = 1 / 3
MIN_COVERAGE = 0.8
MAX_TEMPLATE_BYTES = 32 * 2**20
# Alignment scoring: the reward for a matching term, and the penalty for a substitution, deletion or insertion.
_MATCH, _PENALTY = 2, 1
_MATCHES_SCHEMA = "doc_id long, matches array<struct<license: string, coverage: double, start: long, end: long>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's `doc_id`, sorted distinct `licenses`, and `matches` ordered by position.

    Each match has a `license`, a `coverage` (the fraction of template terms matched in order), and zero-based
    `start` and `end` code point offsets (end exclusive). Matching ignores case, punctuation and line breaks. When
    matches overlap, the best alignment is kept, with ties broken by template order. Null or empty texts have no
    matches. Rows are scanned independently, so null and duplicate ids are preserved.
    """
    if sum(len(template_text) for _, template_text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            "The templates are too large to broadcast; scan with a part of them at a time."
        )
    index = CachedBroadcast(docs.sparkSession, TemplateIndex(templates))
    matches_df = map_texts(
        select_texts(docs),
        lambda batch: (
            batch["doc_id"],
            index.get().matches(batch["text"], min_coverage),
        ),
        _MATCHES_SCHEMA,
    )
    return matches_df.select(
        "doc_id",
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def winnow(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum n-gram hash in each window of `WINNOW_GRAMS` n-grams of a text, and its first term's index."""
    ngram_hashes, ngram_starts = window_hashes(hashes, offsets, GRAM_TERMS)
    max_step = WINNOW_GRAMS - 1
    min_indices = window_starts = np.flatnonzero(
        ngram_starts[max_step:] - ngram_starts[: max(len(ngram_starts) - max_step, 0)]
        == max_step
    )
    for step in range(1, WINNOW_GRAMS):
        min_indices = np.where(
            ngram_hashes[window_starts + step] <= ngram_hashes[min_indices],
            window_starts + step,
            min_indices,
        )
    selected = min_indices[np.diff(min_indices, prepend=-1) > 0]
    return ngram_hashes[selected], ngram_starts[selected]


def align(
    template: np.ndarray, text: np.ndarray, offset: int, band: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the score and matched template and text indices of the best local alignment within `band` of `offset`."""
    width = 2 * band + 1
    positions = sliding_window_view(
        np.arange(offset - band, offset + band + len(template)), width
    )
    is_match = (
        (text.take(positions, mode="clip") == template[:, None])
        & (positions >= 0)
        & (positions < len(text))
    )
    match_scores = np.where(is_match, _MATCH, -_PENALTY)
    gap_costs = _PENALTY * np.arange(width)
    # Row r + 1 corresponds to template term r, and each column to an offset. The last column is outside the band.
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        candidate_scores = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] - _PENALTY), 0
        )
        row[:-1] = np.maximum.accumulate(candidate_scores + gap_costs) - gap_costs

    row, column = divmod(int(scores.argmax()), width + 1)
    matched_pairs = []
    while scores[row, column] > 0:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                matched_pairs.append((row, positions[row, column]))
        elif scores[row, column] == scores[row - 1, column + 1] - _PENALTY:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return int(scores.max()), *np.array(matched_pairs[::-1], np.int64).reshape(-1, 2).T


@dataclass(frozen=True)
class _Template:
    license: str
    terms: np.ndarray
    key_places: frozenset[int]
    needed_fingerprints: int

    @property
    def band(self) -> int:
        return min(len(self.terms) - 1, max(4, len(self.terms) // 4))


class TemplateIndex:
    """Inverted index mapping each fingerprint to the templates and positions where it occurs."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        term_spans = _lowercase_terms(
            pa.array([template_text for _, template_text in templates], pa.string())
        )
        hashes = term_spans.hashes()
        fingerprints, ngram_starts = winnow(hashes, term_spans.offsets)
        order = np.argsort(fingerprints)
        unique_fingerprints, counts = np.unique(fingerprints, return_counts=True)
        self._table = HashTable.of(unique_fingerprints)
        self._postings = lengths_to_offsets(counts)
        self._template_nos = offsets_to_row_indices(term_spans.offsets)[
            ngram_starts[order]
        ]
        self._places = ngram_starts[order] - term_spans.offsets[self._template_nos]

        in_brackets = np.zeros(len(term_spans.data), bool)
        for match in re.finditer(rb"\[[^\[\]]*\]", term_spans.data.tobytes()):
            in_brackets[match.start() : match.end()] = True
        self._templates = []
        for template_idx, fingerprint_count in enumerate(
            np.bincount(self._template_nos, minlength=len(templates))
        ):
            if not fingerprint_count:
                raise ValueError(
                    f"A template needs {GRAM_TERMS + WINNOW_GRAMS - 1} terms: {templates[template_idx]}"
                )
            term_slice = slice(*term_spans.offsets[template_idx : template_idx + 2])
            required_positions = frozenset(
                np.flatnonzero(in_brackets[term_spans.starts[term_slice]]).tolist()
            )
            min_fingerprints = math.ceil(MIN_FINGERPRINT_SHARE * fingerprint_count)
            self._templates.append(
                _Template(
                    templates[template_idx][0],
                    hashes[term_slice],
                    required_positions,
                    min_fingerprints,
                )
            )
        self._bands = np.array(
            [template.band for template in self._templates], np.int64
        )
        self._needed = np.array(
            [template.needed_fingerprints for template in self._templates], np.int64
        )

    def matches(self, texts: pa.Array, min_coverage: float) -> list[list[dict]]:
        """Return the license matches for each text, as described in `scan_licenses`."""
        term_spans = _lowercase_terms(texts)
        hashes = term_spans.hashes()
        byte_offsets = from_binary_array(texts)[1]
        matches_by_text = [[] for _ in range(len(texts))]
        for text_idx, candidates in groupby(
            self._candidates(hashes, term_spans.offsets), key=lambda row: row[0]
        ):
            term_slice = slice(*term_spans.offsets[text_idx : text_idx + 2])
            alignments = [
                match
                for _, *candidate in candidates
                if (
                    match := self._aligned(hashes[term_slice], *candidate, min_coverage)
                )
            ]
            start, end = byte_offsets[text_idx : text_idx + 2]
            char_starts = start + np.flatnonzero(
                term_spans.data[start:end] >> 6 != 0b10
            )
            for first, last, license_name, coverage in _drop_overlapping_matches(
                alignments
            ):
                span = np.searchsorted(
                    char_starts,
                    [
                        term_spans.starts[term_slice][first],
                        term_spans.ends[term_slice][last],
                    ],
                ).tolist()
                matches_by_text[text_idx].append(
                    {
                        "license": license_name,
                        "coverage": coverage,
                        "start": span[0],
                        "end": span[1],
                    }
                )
        return matches_by_text

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each (text index, template index, offset) with enough nearby fingerprint hits, ordered by text."""
        fingerprints, ngram_starts = winnow(hashes, offsets)
        entries = self._table.find(fingerprints)
        entries, ngram_starts = entries[entries >= 0], ngram_starts[entries >= 0]
        counts = self._postings[entries + 1] - self._postings[entries]
        postings = concat_ranges(self._postings[entries], counts)
        ngram_starts = np.repeat(ngram_starts, counts)
        text_indices = np.searchsorted(offsets, ngram_starts, "right") - 1

        # Pack each hit into a single integer that sorts by text, then template, then offset.
        pair_keys = text_indices * len(self._templates) + self._template_nos[postings]
        hits = np.sort(
            (pair_keys << 32)
            + 2**31
            + ngram_starts
            - offsets[text_indices]
            - self._places[postings]
        )
        template_indices = (hits >> 32) % max(len(self._templates), 1)
        ends = np.searchsorted(hits, hits + self._bands[template_indices], "right")
        window_end = 0
        for start in np.flatnonzero(
            ends - np.arange(len(hits)) >= self._needed[template_indices]
        ):
            if start >= window_end:
                window_end = ends[start]
                pair_key, offset = divmod(int(hits[(start + window_end) // 2]), 2**32)
                yield *divmod(pair_key, len(self._templates)), offset - 2**31

    def _aligned(
        self, text: np.ndarray, template_idx: int, offset: int, min_coverage: float
    ) -> tuple | None:
        """Align a candidate and return (sort key, first term, last term, license, coverage), or None if rejected."""
        template = self._templates[template_idx]
        nearby_terms = set(
            text[
                max(offset - template.band, 0) : offset
                + len(template.terms)
                + template.band
            ].tolist()
        )
        if any(
            template.terms[position] not in nearby_terms
            for position in template.key_places
        ):
            return None
        score, template_positions, text_positions = align(
            template.terms, text, offset, template.band
        )
        coverage = len(template_positions) / len(template.terms)
        if coverage < min_coverage or not template.key_places <= set(
            template_positions.tolist()
        ):
            return None
        return (
            (-score, -coverage, template_idx),
            int(text_positions[0]),
            int(text_positions[-1]),
            template.license,
            coverage,
        )


def _lowercase_terms(texts: pa.Array) -> TextSpans:
    return terms(pc.ascii_lower(texts))


def _drop_overlapping_matches(alignments: list[tuple]) -> list[tuple]:
    covered_positions, selected = set(), []
    for _, first, last, *rest in sorted(alignments):
        if covered_positions.isdisjoint(range(first, last + 1)):
            covered_positions.update(range(first, last + 1))
            selected.append((first, last, *rest))
    return sorted(selected)
