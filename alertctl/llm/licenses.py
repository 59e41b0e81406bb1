"""Licence detection using word-level patience alignment.

Words that occur exactly once in both a text window and a template serve as anchors. The longest sequence of anchors
in the same order on both sides is kept, and the gaps between them are aligned recursively, using the words that are
unique within each gap. A template's coverage is the fraction of its words that are aligned.

Only windows that contain enough of a template's words can reach the minimum coverage. A word-count prefilter finds
them with no false negatives, so the cost is linear in the text length, and a word repeated elsewhere in a long text
can still anchor its own window. A full licence produces thousands of nearly identical windows, so only the best
candidate in each neighbourhood is aligned.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, lit, struct, transform

from alertctl.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TERMS,
    LicenseTemplate,
    load_catalogue,
)
from alertctl.llm.tasks import annotate_texts
from alertctl.llm.words import Words, split_words

# Maximum length of a text window, as a multiple of the template length.
_WINDOW_LENGTH_FACTOR = 1.5

# For templates of at least this many words, windows starting within this fraction of the template length are neighbours.
_LONG_TEMPLATE_WORDS = 200
_NEIGHBOURHOOD_FRACTION = 1 / 8


class LicenseMatch(NamedTuple):
    """A licence match between the character offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    license: str
    terms: str
    coverage: float
    start: int
    end: int


_MATCH_TYPE = pa.struct(
    zip(
        LicenseMatch._fields,
        (pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64()),
    )
)
_MATCHES_SCHEMA = pa.schema({"matches": pa.list_(_MATCH_TYPE)})


def align(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Return the (text, template) index pairs of aligned words, increasing on both sides."""
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_start, text_stop, template_start, template_stop = gaps.pop()
        if text_start == text_stop or template_start == template_stop:
            continue
        relative_anchors = _anchors(
            text[text_start:text_stop], template[template_start:template_stop]
        )
        anchors = [(text_start + i, template_start + j) for i, j in relative_anchors]
        if anchors:
            boundaries = [
                (text_start - 1, template_start - 1),
                *anchors,
                (text_stop, template_stop),
            ]
            gaps += [
                (a + 1, b, c + 1, d)
                for (a, c), (b, d) in zip(boundaries, boundaries[1:])
            ]
            pairs += anchors
    return sorted(pairs)


def _anchors(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Anchor on the longest ordered sequence of words unique in both, or else the rarest shared word's first occurrence."""
    text_counts = Counter(text)
    template_counts = Counter(template)
    unique_positions = {
        word: i
        for i, word in enumerate(template)
        if template_counts[word] == 1 == text_counts[word]
    }
    if unique_positions:
        return _longest_increasing_subsequence(
            [
                (i, unique_positions[word])
                for i, word in enumerate(text)
                if word in unique_positions
            ]
        )
    rarest = min(
        (word for word in template_counts if word in text_counts),
        key=lambda word: text_counts[word] + template_counts[word],
        default=None,
    )
    return [] if rarest is None else [(text.index(rarest), template.index(rarest))]


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence, link = [], chains[-1]
    while link:
        pair, link = link
        subsequence.append(pair)
    return subsequence[::-1]


class _Pattern(NamedTuple):
    """A template encoded as word ids. A match must align at least ``needed`` words, including all ``required`` ones."""

    template: LicenseTemplate
    words: list[int]
    required: set[int]
    needed: int

    @property
    def neighbourhood(self) -> int:
        """The maximum distance in words between the starts of neighbouring windows; 0 for a short template."""
        return (
            int(_NEIGHBOURHOOD_FRACTION * len(self.words))
            if len(self.words) >= _LONG_TEMPLATE_WORDS
            else 0
        )


class LicenseScanner:
    """Finds text spans that cover at least ``min_coverage`` of any of the ``templates``."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        if not 0 < min_coverage <= 1:
            raise ValueError("The coverage must be above 0 and at most 1.")
        self._vocabulary = np.unique(
            split_words([template.text for template in templates]).hashes
        )
        self._patterns = []
        for template in templates:
            word_ids, required_ids = (
                np.searchsorted(self._vocabulary, split_words(parts).hashes).tolist()
                for parts in ([template.text], re.findall(r"\[(.*?)]", template.text))
            )
            if not word_ids or template.terms not in TERMS:
                raise ValueError(
                    f"The template of {template.license} needs words, and terms out of {TERMS}."
                )
            self._patterns.append(
                _Pattern(
                    template,
                    word_ids,
                    set(required_ids),
                    ceil(min_coverage * len(word_ids) - 1e-9),
                )
            )
        self._counts = [
            np.unique(pattern.words, return_counts=True) for pattern in self._patterns
        ]

    def scan(self, texts: Sequence[str]) -> list[list[LicenseMatch]]:
        """Return each text's matches sorted by start offset. Where matches overlap, keep the best-scoring one."""
        words = split_words(texts)
        word_ids = (
            pc.index_in(words.hashes, pa.array(self._vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        known_positions = np.flatnonzero(word_ids >= 0)
        known_positions = known_positions[
            np.argsort(word_ids[known_positions], kind="stable")
        ]
        word_positions = np.split(
            known_positions,
            np.searchsorted(
                word_ids[known_positions], np.arange(1, len(self._vocabulary))
            ),
        )

        candidates = []
        batch_counts = np.bincount(
            word_ids[known_positions], minlength=len(self._vocabulary)
        )
        for pattern_index, (pattern, (distinct_ids, template_counts)) in enumerate(
            zip(self._patterns, self._counts)
        ):
            if (
                np.minimum(batch_counts[distinct_ids], template_counts).sum()
                < pattern.needed
            ):
                continue
            windows = _find_candidate_windows(pattern, word_ids, word_positions, words)
            for text_index, first, last, num_aligned in _find_alignments(
                pattern, word_ids, windows
            ):
                deletions = len(pattern.words) - num_aligned
                insertions = last + 1 - first - num_aligned
                candidates.append(
                    (
                        deletions + insertions - 2 * num_aligned,
                        first,
                        pattern_index,
                        last,
                        text_index,
                        num_aligned,
                    )
                )

        matches = [[] for _ in texts]
        is_matched = np.zeros(len(word_ids), bool)
        for _, first, pattern_index, last, text_index, num_aligned in sorted(
            candidates
        ):
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                (license, terms, _), template_words, *_ = self._patterns[pattern_index]
                span = int(words.starts[first]), int(words.ends[last])
                matches[text_index].append(
                    LicenseMatch(
                        license, terms, num_aligned / len(template_words), *span
                    )
                )
        return [
            sorted(text_matches, key=lambda match: match.start)
            for text_matches in matches
        ]


def _find_alignments(
    pattern: _Pattern, word_ids: np.ndarray, windows: list[list]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the text index, first and last word positions, and aligned word count for each match of ``pattern``.

    A match that reaches its window's upper bound is optimal, so windows that depend on its words are skipped.
    """
    finalized, visited = np.zeros((2, len(word_ids)), bool)
    for upper_bound, first, stop, text_index in windows:
        if (
            visited[first]
            or stop - first - np.count_nonzero(finalized[first:stop]) < pattern.needed
        ):
            continue
        visited[
            max(0, first - pattern.neighbourhood) : first + pattern.neighbourhood
        ] = True
        pairs = align(word_ids[first:stop].tolist(), pattern.words)
        if len(pairs) >= pattern.needed and pattern.required <= {
            pattern.words[position] for _, position in pairs
        }:
            first, last = first + pairs[0][0], first + pairs[-1][0]
            finalized[first : last + 1] |= len(pairs) == upper_bound
            yield text_index, first, last, len(pairs)


def _filter_by_neighbourhood_coverage(
    pattern: _Pattern, word_ids: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Keep the ``starts`` whose window, combined with its neighbours, contains enough of a long pattern's words."""
    template_counts = np.bincount(np.add(pattern.words, 1))
    step = pattern.neighbourhood

    def has_enough_words(bucket: int) -> bool:
        bucket_counts = np.bincount(
            word_ids[bucket * step : (bucket + 1) * step + length] + 1,
            minlength=len(template_counts),
        )
        return (
            np.minimum(bucket_counts[: len(template_counts)], template_counts).sum()
            >= pattern.needed
        )

    return starts[
        np.isin(
            starts // step, list(filter(has_enough_words, np.unique(starts // step)))
        )
    ]


def _find_candidate_windows(
    pattern: _Pattern,
    word_ids: np.ndarray,
    word_positions: list[np.ndarray],
    words: Words,
) -> list[list]:
    """Return the windows that start with a word of ``pattern`` and could match it, best candidate first.

    Each window is a list of [upper bound on aligned words, start position, stop position, text index].
    """
    if not all(len(word_positions[word]) for word in pattern.required):
        return []
    template_counts = Counter(pattern.words)
    starts = np.sort(np.concatenate([word_positions[word] for word in template_counts]))
    length = int(_WINDOW_LENGTH_FACTOR * len(pattern.words))
    earliest_ends = starts[pattern.needed - 1 :]
    starts = starts[: len(earliest_ends)][
        earliest_ends - starts[: len(earliest_ends)] < length
    ]
    if pattern.neighbourhood:
        starts = _filter_by_neighbourhood_coverage(pattern, word_ids, starts, length)
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    stops = np.minimum(starts + length, words.bounds[text_indices + 1])
    slack = np.full(len(starts), len(pattern.words) - pattern.needed)
    for word in sorted(template_counts, key=lambda word: len(word_positions[word])):
        if not len(starts):
            break
        occurrences = np.searchsorted(word_positions[word], stops) - np.searchsorted(
            word_positions[word], starts
        )
        slack -= np.maximum(template_counts[word] - occurrences, 0)
        feasible = (slack >= 0) & (occurrences >= (word in pattern.required))
        text_indices = text_indices[feasible]
        starts = starts[feasible]
        stops = stops[feasible]
        slack = slack[feasible]
    best_first = np.lexsort(
        (starts, np.isin(starts, word_positions[pattern.words[0]]), slack)
    )[::-1]
    return np.column_stack([pattern.needed + slack, starts, stops, text_indices])[
        best_first
    ].tolist()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add a ``matches`` column, plus the ``license``, ``terms`` and ``coverage`` of each text's strictest match.

    ``templates`` defaults to ``load_catalogue()``. "All rights reserved" precedes most licence grants, so it is
    reported as the licence only if nothing else matches.

    Matching ignores case, punctuation and line breaks, and needs no shuffle. Ties in strictness are broken by highest
    coverage, then earliest position. Texts with no match, including null or empty ones, get an empty list and three
    nulls. Texts are not truncated. Duplicate rows are preserved, and empty input returns an empty DataFrame. Existing
    columns with the output names are overwritten; all other columns are preserved.
    """
    scanner = LicenseScanner(
        load_catalogue() if templates is None else templates, min_coverage
    )

    def build_sort_key(match: Column) -> Column:
        strictness = array_position(lit(list(TERMS)), match.terms)
        return struct(
            match.license != ALL_RIGHTS_RESERVED,
            strictness,
            match.coverage,
            -match.start,
            match.alias("match"),
        )

    scanned_df = annotate_texts(
        docs, text, _MATCHES_SCHEMA, lambda texts: [scanner.scan(texts.to_pylist())]
    )
    strictest_match = array_max(transform("matches", build_sort_key)).match
    return scanned_df.withColumns(
        {name: strictest_match[name] for name in ("license", "terms", "coverage")}
    )
