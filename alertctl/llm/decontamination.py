"""Benchmark decontamination using latent semantic retrieval, which detects paraphrases as well as exact copies.

1. Fit TF-IDF weights and a latent basis on all corpus passages (see ``latent``).
2. Compare every corpus passage with every benchmark passage in that basis. The low-rank dot product captures only
   part of the cosine similarity, so it is divided by the squared norm of the benchmark passage's projection.
3. That estimate is noisy, so check retrieved pairs against the exact cosine. A cheap upper bound prunes most of them.
   Passages that share a verbatim n-gram are found by hash lookup and are candidates regardless of cosine.
4. Verify that each candidate has a long enough longest common subsequence (LCS) of words with the benchmark passage.
   A looser paraphrase counts if the item's answer appears nearby, and a shorter excerpt counts if it is verbatim.

The benchmark is sent to the executors in blocks of bounded size. With a single block, the corpus is never shuffled.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    sort_array,
)

from alertctl.llm.benchmark_items import (
    iter_item_blocks,
    extract_unshared_words,
    hash_ngrams,
    filter_distinctive_texts,
)
from alertctl.llm.columns import text_digest, unique_column_name, with_text_result
from alertctl.llm.latent import (
    BLOCK_WORDS,
    CosineCeilings,
    ExactCosines,
    Passages,
    TermMatrix,
    Vocabulary,
    compute_idf_weights,
    fit_latent_basis,
    words_to_passages,
    split_passages,
    spread,
)
from alertctl.llm.tasks import annotate_texts
from alertctl.llm.words import (
    Words,
    lengths_to_bounds,
    bounds_to_segment_ids,
    lookup_indices,
    split_words,
)
from alertctl.operators.columns import union_by_name
from alertctl.scratch import materialize_as_table

_log = logging.getLogger(__name__)

# Matching words must fit in a window of this many times the benchmark passage's length.
_WINDOW_LENGTH_FACTOR = 1.5

_COSINES_PER_BATCH = 1 << 21
_BLOCK_BYTES = 1 << 21
_MIN_RANK = 128


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a corpus passage leaks a benchmark passage.

    The latent cosine must reach ``min_cosine`` and the exact cosine ``min_exact_cosine``; both are scaled down for
    short benchmark passages. The corpus passage must then contain, in order, the fraction ``min_overlap`` of the
    benchmark passage's words, and at least ``min_words`` of them (or all, if there are fewer). If the item's answer
    appears within ``answer_reach`` words, each threshold is multiplied by ``with_answer``. A shared n-gram of
    ``verbatim_words`` words is a leak regardless of cosine.

    Such an n-gram is excluded as instruction boilerplate if it occurs in more than ``most_holders`` distinct items.
    An item shorter than ``min_words`` is only searched for if the sum of its words' IDF weights exceeds the weight
    of an unseen word by ``min_surprise``.
    """

    min_cosine: float = 0.35
    min_exact_cosine: float = 0.25
    min_overlap: float = 0.6
    min_words: int = 12
    verbatim_words: int = 13
    with_answer: float = 2 / 3
    answer_reach: int = 64
    most_holders: int = 20
    min_surprise: float = 10


class Leak(NamedTuple):
    """A document's best match for a benchmark item. ``start`` is the character offset of the matching passage."""

    item_id: int | None
    overlap: float
    cosine: float
    answer_found: bool
    start: int


_LEAK_TYPE = pa.struct(
    zip(Leak._fields, (pa.int64(), pa.float64(), pa.float64(), pa.bool_(), pa.int64()))
)
_LEAKS_SCHEMA = pa.schema({"leaks": pa.list_(_LEAK_TYPE)})


def lcs_length(pattern: Sequence, words: Sequence) -> int:
    """Return the LCS length using a bit-parallel algorithm with one bit per word of ``pattern`` (Hyyrö, 2004)."""
    return _lcs_length_from_masks(_build_position_masks(pattern), len(pattern), words)


def _build_position_masks(pattern: Sequence) -> dict:
    masks = {}
    for position, word in enumerate(pattern):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def _lcs_length_from_masks(masks: dict, length: int, words: Sequence) -> int:
    unmatched = full_mask = (1 << length) - 1
    for word in words:
        if word in masks:
            matched = unmatched & masks[word]
            unmatched = (unmatched + matched) | (unmatched - matched)
    return length - (unmatched & full_mask).bit_count()


def _max_window_lcs_length(pattern: Sequence, words: Sequence, min_length: int) -> int:
    """Return the maximum LCS length over sliding windows of ``words``, or 0 if it is below ``min_length``."""
    masks = _build_position_masks(pattern)
    window_size = int(_WINDOW_LENGTH_FACTOR * len(pattern))
    best = 0
    upper_bound = _lcs_length_from_masks(masks, len(pattern), words)
    for start, word in enumerate(words):
        if upper_bound < min_length or best == upper_bound:
            break
        if word in masks:
            best = max(
                best,
                _lcs_length_from_masks(
                    masks, len(pattern), words[start : start + window_size]
                ),
            )
    return best if best >= min_length else 0


class _NgramIndex:
    """An inverted index from n-grams of ``length`` words to the benchmark passages that contain them."""

    def __init__(self, passages: Passages, length: int) -> None:
        passage_ids, positions = spread(passages.starts, passages.stops - length + 1)
        self._length = length
        self._keys, ngrams = np.unique(
            hash_ngrams(passages.words.hashes, length)[positions], return_inverse=True
        )
        ngrams, self._holders = np.divmod(
            np.unique(ngrams * len(passages.starts) + passage_ids), len(passages.starts)
        )
        self._bounds = lengths_to_bounds(np.bincount(ngrams))

    def found_in(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """For each n-gram match, in order, return the last passage containing its first word and the n-gram id."""
        ngrams = lookup_indices(
            self._keys, hash_ngrams(passages.words.hashes, self._length)
        )
        positions = np.flatnonzero(ngrams < len(self._keys))
        corpus_idx = np.searchsorted(passages.starts, positions, "right") - 1
        within_text = (
            positions + self._length
            <= passages.words.bounds[passages.texts[corpus_idx] + 1]
        )
        return corpus_idx[within_text], ngrams[positions[within_text]]

    def pairs(
        self, corpus_idx: np.ndarray, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each passage in ``corpus_idx`` with every benchmark passage that contains its n-gram."""
        occurrences, positions = spread(self._bounds[ngrams], self._bounds[ngrams + 1])
        return corpus_idx[occurrences], self._holders[positions]


class BenchmarkIndex:
    """A search index over a block of benchmark ``items``, with their ``words`` projected into a corpus's latent space.

    By default, the ``rank`` of that space grows with the square root of the number of benchmark passages.
    """

    def __init__(
        self,
        items: list[Row],
        words: Words,
        texts: DataFrame,
        weights: np.ndarray,
        rules: LeakRules,
        rank: int | None,
    ) -> None:
        self._ids = [item.id for item in items]
        self._answers = split_words([item.answer for item in items], unspaced=True)
        self._sought = words_to_passages(words)
        self._verbatim = _NgramIndex(self._sought, rules.verbatim_words)
        self._vocabulary = Vocabulary(self._sought, weights)
        rank = rank or max(_MIN_RANK, 2 * isqrt(len(self._sought.texts)))
        self._basis = fit_latent_basis(
            texts, "text", self._sought, self._vocabulary, rank
        )
        matrix = TermMatrix(self._sought, self._vocabulary)
        self._ceilings, self._exact, projected = (
            CosineCeilings(matrix),
            ExactCosines(matrix),
            matrix.times(self._basis),
        )
        self._directions = projected / np.maximum(
            np.square(projected).sum(axis=1, keepdims=True), 1e-12
        )

    def leaks(self, texts: Sequence[str], rules: LeakRules) -> list[list[Leak]]:
        """For each text, return the best match for every benchmark item it leaks."""
        passages = split_passages(texts)
        best_by_text = [{} for _ in texts]
        for corpus_idx, bench_idx, cosine in self.candidates(passages, rules):
            best_by_item, item_idx = (
                best_by_text[passages.texts[corpus_idx]],
                self._sought.texts[bench_idx],
            )
            best = best_by_item.get(item_idx)
            if (
                best
                and best.overlap == 1
                and (best.answer_found or not self._answer(item_idx))
            ):
                continue
            leak = self._verified(passages, corpus_idx, bench_idx, cosine, rules)
            if leak and (
                not best
                or (leak.overlap, leak.answer_found) > (best.overlap, best.answer_found)
            ):
                best_by_item[item_idx] = leak
        return [list(best_by_item.values()) for best_by_item in best_by_text]

    def candidates(
        self, passages: Passages, rules: LeakRules
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (corpus index, benchmark index, cosine) for passage pairs that are similar enough or share an n-gram."""
        matrix = TermMatrix(passages, self._vocabulary)
        projected = matrix.times(self._basis)
        sparse = matrix.sparse_rows()
        # Scale thresholds down for short passages, since even an exact copy fills only part of a full-length passage.
        length_factor = np.sqrt(
            (self._sought.stops - self._sought.starts) / (2 * BLOCK_WORDS)
        )
        answer_factor = np.where(
            np.diff(self._answers.bounds)[self._sought.texts] > 0, rules.with_answer, 1
        )
        scales = (length_factor * answer_factor).astype(np.float32)
        batch_size = max(1, _COSINES_PER_BATCH // len(scales))
        hits, ngrams = self._verbatim.found_in(passages)
        for start in range(0, len(projected), batch_size):
            retrieved = (
                projected[start : start + batch_size] @ self._directions.T
                >= rules.min_cosine * scales
            )
            active_rows = np.flatnonzero(retrieved.any(axis=1))
            retrieved[active_rows] &= (
                self._ceilings.of(sparse, start + active_rows)
                >= rules.min_exact_cosine * scales
            )
            batch = slice(*np.searchsorted(hits, [start, start + batch_size]))
            verbatim = np.ravel_multi_index(
                self._verbatim.pairs(hits[batch] - start, ngrams[batch]),
                retrieved.shape,
            )
            retrieved.flat[verbatim] = True
            pairs = np.flatnonzero(retrieved)
            corpus_idx = start + pairs // len(scales)
            bench_idx = pairs % len(scales)
            cosines = self._exact.of(sparse, corpus_idx, bench_idx)
            selected = cosines >= rules.min_exact_cosine * scales[bench_idx]
            selected[np.searchsorted(pairs, verbatim)] = True
            yield from zip(
                corpus_idx[selected].tolist(),
                bench_idx[selected].tolist(),
                cosines[selected].tolist(),
            )

    def _answer(self, item_idx: int) -> list[int]:
        return self._answers.hashes[
            self._answers.bounds[item_idx] : self._answers.bounds[item_idx + 1]
        ].tolist()

    def _verified(
        self,
        passages: Passages,
        corpus_idx: int,
        bench_idx: int,
        cosine: float,
        rules: LeakRules,
    ) -> Leak | None:
        def get_context(margin: int) -> list[int]:
            text_start, text_stop = passages.words.bounds[passages.texts[corpus_idx] :][
                :2
            ]
            start = max(text_start, passages.starts[corpus_idx] - margin)
            return passages.words.hashes[
                start : min(text_stop, passages.stops[corpus_idx] + margin)
            ].tolist()

        item_idx = self._sought.texts[bench_idx]
        pattern = self._sought.words.hashes[
            self._sought.starts[bench_idx] : self._sought.stops[bench_idx]
        ].tolist()
        answer = self._answer(item_idx)
        has_answer = bool(answer) and _has_shared_ngram(
            answer, get_context(rules.answer_reach + len(answer)), len(answer)
        )
        base_threshold = max(
            rules.min_overlap * len(pattern), min(rules.min_words, len(pattern))
        )
        min_length = ceil(
            base_threshold * (rules.with_answer if has_answer else 1) - 1e-9
        )
        context = get_context(2 * BLOCK_WORDS)
        lcs_len = _max_window_lcs_length(
            pattern, context, min(min_length, rules.verbatim_words)
        )
        if not lcs_len or (
            lcs_len < min_length
            and not _has_shared_ngram(pattern, context, rules.verbatim_words)
        ):
            return None
        start = int(passages.words.starts[passages.starts[corpus_idx]])
        return Leak(
            self._ids[item_idx],
            lcs_len / len(pattern),
            round(min(cosine, 1.0), 3),
            has_answer,
            start,
        )


def _has_shared_ngram(left: list[int], right: list[int], length: int) -> bool:
    left_ngrams, right_ngrams = (
        zip(*(words[offset:] for offset in range(length))) for words in (left, right)
    )
    return not set(left_ngrams).isdisjoint(right_ngrams)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    text_col: str = "text",
    answer: str | None = None,
    rank: int | None = None,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column with one ``Leak`` per benchmark item found in the text, sorted by item id.

    ``benchmark`` has an integer ``item_id``, a ``text`` and optionally the column named by ``answer``. It is sent to
    the Spark driver and the tasks in blocks of about ``block_bytes``; each block costs two passes over the corpus.

    Case and punctuation are ignored. Texts and items that are null, empty or have no words never match. Items too
    short to match reliably are also skipped; their count is logged, and ``find_unsearchable_items`` lists them.
    In scripts that are written without spaces, every character counts as a word.
    An item's id or answer may be null, and duplicate items count once. Long texts and items are searched in full, and
    one matching passage of an item is enough. Ties go to the first match. Duplicate documents are kept, and empty
    input returns an empty DataFrame. An existing ``leaks`` column is replaced, and all other columns are preserved.
    """
    indexes = build_benchmark_indexes(
        docs, benchmark, rules, text_col, answer, rank, block_bytes
    )

    def search_block(index: BenchmarkIndex | None) -> DataFrame:
        def search_batch(texts: pa.Array) -> list:
            return [
                index.leaks(texts.to_pylist(), rules) if index else [[]] * len(texts)
            ]

        return annotate_texts(docs, text_col, _LEAKS_SCHEMA, search_batch)

    # A task may hold only one block, so search each additional block separately and materialize just its matches.
    result = search_block(next(indexes, None))
    leak_cols = (text_digest(text_col), explode("leaks").alias("leak"))
    if extra := [
        materialize_as_table(search_block(index).select(*leak_cols))
        for index in indexes
    ]:
        hits = materialize_as_table(
            union_by_name(extra)
            .groupBy("digest")
            .agg(collect_set("leak").alias("result"))
        )
        tmp_col = unique_column_name(docs, "_more")
        merged = coalesce(concat("leaks", tmp_col), "leaks")
        result = (
            with_text_result(result, text_col, hits, tmp_col, like=docs)
            .withColumn("leaks", merged)
            .drop(tmp_col)
        )
    return result.withColumn("leaks", sort_array("leaks"))


def build_benchmark_indexes(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    text_col: str = "text",
    answer: str | None = None,
    rank: int | None = None,
    block_bytes: int = _BLOCK_BYTES,
) -> Iterator[BenchmarkIndex]:
    """Yield the indexes used by ``find_leaks``, one per benchmark block."""
    texts = docs.select(col(text_col).alias("text"))
    weights = compute_idf_weights(docs, text_col)
    for items, words in _sought(benchmark, weights, rules, answer, block_bytes):
        if num_unsearchable := np.count_nonzero(np.diff(words.bounds) == 0):
            _log.warning(
                "%d of %d benchmark items are too short to be judged.",
                num_unsearchable,
                len(items),
            )
        if len(words.hashes):
            yield BenchmarkIndex(items, words, texts, weights, rules, rank)


def find_unsearchable_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    text_col: str = "text",
) -> Iterator[int | None]:
    """Yield the ids of items that ``find_leaks`` skips because their words could appear in any text in ``docs``."""
    for items, words in _sought(
        benchmark, compute_idf_weights(docs, text_col), rules, None, _BLOCK_BYTES
    ):
        yield from (
            item.id for item, length in zip(items, np.diff(words.bounds)) if not length
        )


def _sought(
    benchmark: DataFrame,
    weights: np.ndarray,
    rules: LeakRules,
    answer: str | None,
    block_bytes: int,
) -> Iterator[tuple[list[Row], Words]]:
    for items in iter_item_blocks(
        benchmark, answer, rules.verbatim_words, rules.most_holders, block_bytes
    ):
        words = extract_unshared_words(items, rules.verbatim_words, rules.min_words)
        yield items, filter_distinctive_texts(
            words, weights, rules.min_words, rules.min_surprise
        )
