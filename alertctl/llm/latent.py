"""Latent semantic analysis of overlapping passages (Deerwester et al., 1990), with a distributed randomised SVD.

Each text is split into 16-word blocks, and each pair of adjacent blocks forms a passage, so any 17 consecutive words
fall within one passage. A passage's term counts are the sum of its blocks' counts, so each word is processed once.
Terms are deduplicated within a block, so a heavily repeated word cannot dominate a passage.

The TF-IDF matrix A of all passages is never materialized. Each task multiplies its rows by a random matrix and then
by their transpose. The partial products are summed into a single sketch of A'A, which yields the right singular
vectors (Tropp, Yurtsever, Udell and Cevher, 2017). The sketch size depends only on the vocabulary, not on the corpus.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertctl.llm.tasks import aggregate_texts
from alertctl.llm.words import (
    Words,
    lengths_to_bounds,
    bounds_to_segment_ids,
    split_words,
)

BLOCK_WORDS = 16
TERM_BITS = 18

# Padding term for unused slots in a block. Its weight is zero.
_NO_TERM = 1 << TERM_BITS

_OVERSAMPLING = 16
_ROWS_PER_BATCH = 256
_DENSE_ROWS = 16

# A term is rare if it occurs at most once per this many query passages.
_RARE_TERM_RATIO = 128

# Safety margin larger than the float32 rounding error in a cosine similarity.
_ROUNDING_TOLERANCE = 1e-4


class Passages(NamedTuple):
    """The passages of a batch of texts.

    ``blocks`` has one row of term IDs per block. Passage ``i`` consists of row ``first_blocks[i]`` and the next row.
    It belongs to text ``texts[i]`` and spans ``words`` from ``starts[i]`` to ``stops[i]`` (exclusive).
    """

    words: Words
    blocks: np.ndarray
    first_blocks: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def sorted_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a sorted row of term IDs per passage, and a mask marking the duplicates within each row."""
        terms = np.hstack(
            [self.blocks[self.first_blocks], self.blocks[self.first_blocks + 1]]
        )
        terms.sort(axis=1)
        return terms, _find_repeats(terms)


def _find_repeats(rows: np.ndarray) -> np.ndarray:
    is_duplicate = np.zeros(rows.shape, bool)
    is_duplicate[:, 1:] = rows[:, 1:] == rows[:, :-1]
    return is_duplicate


def spread(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges ``[starts, stops)`` into parallel arrays of range indices and values."""
    bounds = lengths_to_bounds(np.maximum(stops - starts, 0))
    range_ids = bounds_to_segment_ids(bounds)
    return range_ids, np.arange(len(range_ids)) + (starts - bounds[:-1])[range_ids]


def split_passages(texts: Sequence[str]) -> Passages:
    """Split ``texts`` into overlapping passages. A short text yields one passage; a text without words yields none."""
    return words_to_passages(split_words(texts, unspaced=True))


def words_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term ID."""
    return word_hashes >> (64 - TERM_BITS)


def words_to_passages(words: Words) -> Passages:
    """Build passages from already tokenized texts. See ``split_passages``."""
    lengths = np.diff(words.bounds)
    passage_counts = np.where(
        lengths > 0, np.maximum(1, (lengths - 1) // BLOCK_WORDS), 0
    )
    block_bounds = lengths_to_bounds(passage_counts + (passage_counts > 0))
    padded_terms = np.full(block_bounds[-1] * BLOCK_WORDS, _NO_TERM, np.int32)
    offsets = block_bounds[:-1] * BLOCK_WORDS - words.bounds[:-1]
    padded_terms[np.arange(len(words.hashes)) + np.repeat(offsets, lengths)] = (
        words_to_terms(words.hashes)
    )
    blocks = np.sort(padded_terms.reshape(-1, BLOCK_WORDS), axis=1)
    blocks[_find_repeats(blocks)] = _NO_TERM
    passage_bounds = lengths_to_bounds(passage_counts)
    text_ids = bounds_to_segment_ids(passage_bounds)
    first_blocks = np.arange(len(text_ids)) + (block_bounds - passage_bounds)[text_ids]
    starts = first_blocks * BLOCK_WORDS - offsets[text_ids]
    stops = np.minimum(starts + 2 * BLOCK_WORDS, words.bounds[text_ids + 1])
    return Passages(words, blocks, first_blocks, text_ids, starts, stops)


def compute_idf_weights(docs: DataFrame, text_col: str) -> np.ndarray:
    """Compute the smoothed inverse document frequency (IDF) of each term, treating each passage as a document."""

    def update_counts(counts: np.ndarray, texts: pa.Array) -> None:
        terms, is_duplicate = split_passages(texts.to_pylist()).sorted_terms()
        counts[:-1] += np.bincount(terms[~is_duplicate], minlength=_NO_TERM + 1)
        counts[-1] += len(terms)

    counts = aggregate_texts(docs, text_col, (_NO_TERM + 2,), update_counts)
    weights = np.log((counts[-1] + 2 * BLOCK_WORDS) / (counts[:-1] + 1))
    weights[_NO_TERM] = 0
    return weights.astype(np.float32)


class TermMatrix:
    """An L2-normalized TF-IDF matrix with one row per passage and columns restricted to a ``Vocabulary``."""

    def __init__(self, passages: Passages, vocabulary: "Vocabulary") -> None:
        terms, is_duplicate = passages.sorted_terms()
        weights = vocabulary.weights.take(terms)
        # A term in both blocks adds 4x its squared weight: 1x for the first occurrence and 3x for the second.
        self.scales = (
            1
            / np.sqrt(
                np.einsum(
                    "ij,ij->i", np.where(is_duplicate, 3 * weights, weights), weights
                )
            )[:, None]
        )
        self.column_weights = vocabulary.weights[vocabulary.terms][:, None]
        self._cells = vocabulary.columns.take(passages.blocks)
        self._first_blocks = passages.first_blocks

    def sparse_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of each passage. A term that occurs in both blocks appears twice."""
        columns = np.hstack(
            [self._cells[self._first_blocks], self._cells[self._first_blocks + 1]]
        )
        return columns, self.column_weights.take(columns) * self.scales

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A @ matrix``, where ``matrix`` has one row per vocabulary column."""
        block_sums = _row_sums(matrix * self.column_weights, self._cells)
        return (block_sums[:-1] + block_sums[1:])[self._first_blocks] * self.scales

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ matrix``, where ``matrix`` has one row per passage."""
        block_sums = np.zeros((len(self._cells) + 1, matrix.shape[1]), np.float32)
        block_sums[self._first_blocks] = matrix * self.scales
        block_sums[1:] += block_sums[:-1].copy()
        positions = np.flatnonzero(self._cells.ravel() < len(self.column_weights) - 1)
        sums = _sums_by_key(
            block_sums,
            positions // BLOCK_WORDS,
            self._cells.take(positions),
            len(self.column_weights),
        )
        return sums * self.column_weights


class ExactCosines:
    """Exact cosine similarities between selected passages and query passages, using 32 lookups per pair."""

    def __init__(self, queries: TermMatrix) -> None:
        self._columns, self._values = queries.sparse_rows()
        self._width = len(queries.column_weights)

    def of(
        self,
        rows: tuple[np.ndarray, np.ndarray],
        row_ids: np.ndarray,
        query_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the cosine of each (row, query) pair. ``row_ids`` must be ascending indices into ``sparse_rows``."""
        cosines = np.empty(len(row_ids), np.float32)
        unique_ids, first_idx, inverse = np.unique(
            row_ids, return_index=True, return_inverse=True
        )
        dense = np.zeros(min(len(unique_ids), _DENSE_ROWS) * self._width, np.float32)
        for batch_idx, (start, stop) in enumerate(
            pairwise([*first_idx[::_DENSE_ROWS], len(row_ids)])
        ):
            columns, values = (
                array[unique_ids[batch_idx * _DENSE_ROWS :][:_DENSE_ROWS]]
                for array in rows
            )
            scatter_idx = columns + self._width * np.arange(len(columns))[:, None]
            np.add.at(dense, scatter_idx, values)
            gather_idx = self._columns[query_ids[start:stop]] + self._width * (
                inverse[start:stop, None] % _DENSE_ROWS
            )
            cosines[start:stop] = np.einsum(
                "ij,ij->i", dense.take(gather_idx), self._values[query_ids[start:stop]]
            )
            dense[scatter_idx] = 0
        return cosines


class CosineCeilings:
    """Upper bounds on cosine similarity to the query passages, used to prune most pairs before ``ExactCosines``.

    Rare terms contribute exact products, using the short posting lists of an inverted index. Common terms contribute
    at most the product of the two rows' norms over those terms (Anastasiu and Karypis, 2014), which is small because
    their weights are low.
    """

    def __init__(self, queries: TermMatrix) -> None:
        columns, values = queries.sparse_rows()
        counts = np.bincount(columns.ravel(), minlength=len(queries.column_weights))
        self._is_rare = counts * _RARE_TERM_RATIO <= len(columns)
        self._bounds = lengths_to_bounds(counts * self._is_rare)
        rare_idx = np.flatnonzero(self._is_rare[columns])
        rare_idx = rare_idx[np.argsort(columns.take(rare_idx))]
        self._holders = rare_idx // columns.shape[1]
        self._values = values.take(rare_idx)
        self._lengths = self._common_lengths(columns, values)

    def of(
        self, rows: tuple[np.ndarray, np.ndarray], row_ids: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound for every selected row and query. ``row_ids`` are indices into ``sparse_rows``."""
        columns, values = (array[row_ids] for array in rows)
        upper_bounds = np.outer(self._common_lengths(columns, values), self._lengths)
        entry_idx, posting_idx = spread(
            self._bounds[columns.ravel()], self._bounds[columns.ravel() + 1]
        )
        pair_idx = (
            entry_idx // columns.shape[1] * len(self._lengths)
            + self._holders[posting_idx]
        )
        np.add.at(
            upper_bounds.ravel(),
            pair_idx,
            values.take(entry_idx) * self._values[posting_idx],
        )
        upper_bounds += _ROUNDING_TOLERANCE
        return upper_bounds

    def _common_lengths(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        sort_idx = np.argsort(columns, axis=1)
        columns, values = (
            np.take_along_axis(array, sort_idx, axis=1) for array in (columns, values)
        )
        squares = np.square(values) * ~self._is_rare[columns]
        return np.sqrt(
            np.where(_find_repeats(columns), 3 * squares, squares).sum(axis=1)
        )


def _row_sums(matrix: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` indexed by each row of ``row_ids``, in small batches for CPU cache locality."""
    sums = np.zeros((len(row_ids), matrix.shape[1]), np.float32)
    for start in range(0, len(row_ids), _ROWS_PER_BATCH):
        batch_sums = sums[start : start + _ROWS_PER_BATCH]
        for indices in row_ids[start : start + _ROWS_PER_BATCH].T:
            batch_sums += matrix.take(indices, axis=0)
    return sums


def _sums_by_key(
    matrix: np.ndarray, row_ids: np.ndarray, keys: np.ndarray, num_keys: int
) -> np.ndarray:
    """Sum ``matrix[row_ids]`` by key, for each key below ``num_keys``. The last row of ``matrix`` must be zero.

    Uses a tree reduction with a fan-in of four, so all work is vectorized over whole rows.
    """
    keys, row_ids = np.divmod(
        np.sort(keys.astype(np.int64) * len(matrix) + row_ids), len(matrix)
    )
    sums = np.zeros((num_keys, matrix.shape[1]), np.float32)
    while len(keys):
        counts = np.bincount(keys, minlength=num_keys)
        num_groups = (counts + 3) // 4
        padded_ids = np.full(4 * (num_groups.sum() + 1), -1)
        padded_ids[
            np.arange(len(keys))
            + (4 * lengths_to_bounds(num_groups) - lengths_to_bounds(counts))[keys]
        ] = row_ids
        matrix = _row_sums(matrix, padded_ids.reshape(-1, 4))
        keys = np.repeat(np.arange(num_keys), num_groups)
        is_reduced = num_groups[keys] == 1
        sums[keys[is_reduced]] = matrix[:-1][is_reduced]
        keys = keys[~is_reduced]
        row_ids = np.flatnonzero(~is_reduced)
    return sums


class Vocabulary:
    """A term-to-column mapping for the given passages, with the ``weights`` of all terms.

    Out-of-vocabulary terms map to the last column. They cannot contribute to a dot product with these passages, so
    they only affect a row's norm.
    """

    def __init__(self, passages: Passages, weights: np.ndarray) -> None:
        self.weights = weights
        self.terms = np.union1d(passages.blocks, [_NO_TERM])
        self.columns = np.full(_NO_TERM + 1, len(self.terms) - 1, np.int32)
        self.columns[self.terms] = np.arange(len(self.terms))


def fit_latent_basis(
    docs: DataFrame,
    text_col: str,
    queries: Passages,
    vocabulary: Vocabulary,
    rank: int,
    seed: int = 0,
) -> np.ndarray:
    """Compute up to ``rank`` leading right singular vectors of the passages in ``docs`` and ``queries``.

    The query passages are scaled to the same total weight as the corpus, which would otherwise dominate the basis.
    """
    shape = (len(vocabulary.terms), min(rank + _OVERSAMPLING, len(vocabulary.terms)))
    projection = np.linalg.qr(np.random.default_rng(seed).standard_normal(shape))[
        0
    ].astype(np.float32)

    def compute_sketch(passages: Passages) -> np.ndarray:
        term_matrix = TermMatrix(passages, vocabulary)
        return term_matrix.transposed_times(term_matrix.times(projection))

    def update_sketch(sketch: np.ndarray, texts: pa.Array) -> None:
        sketch += compute_sketch(split_passages(texts.to_pylist()))

    sketches = (
        aggregate_texts(docs, text_col, shape, update_sketch),
        compute_sketch(queries).astype(np.float64),
    )
    sketch = sum(part / np.vdot(projection, part) for part in sketches if part.any())
    eigenvalues, eigenvectors = np.linalg.eigh(projection.T @ sketch)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    nystrom_factor = sketch @ (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    )
    return np.linalg.svd(nystrom_factor, full_matrices=False)[0][:, :rank].astype(
        np.float32, order="C"
    )
