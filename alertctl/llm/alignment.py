"""Byte-level token alignment between two tokenizers, for cross-tokenizer distillation.

Both tokenizers encode the full text. An anchor is a byte offset where both start a token with a leading space, so
the preceding tokens end at the same offset. Anchors split a document into windows of roughly one word. A window's
alignment depends only on its two token ID sequences, so it is computed once and cached with those as the key.

An alignment is encoded as a byte string of steps, one per link (a pair of overlapping tokens). Each step flags which
of the two tokens ends there. A step where both end closes a group.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    get,
    length,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from alertctl.llm.columns import unique_column_name, sanitize_text
from alertctl.llm.spellings import binary_runs, load_tokenizer
from alertctl.llm.tasks import cache_per_worker, iter_text_slices, get_utf8_buffers
from alertctl.llm.words import lengths_to_bounds, bounds_to_segment_ids
from alertctl.operators.columns import with_column_no_pushdown
from alertctl.scratch import materialize_as_table

ALIGNMENT_SCHEMA = pa.schema(
    {
        "a_ids": pa.list_(pa.int32()),
        "b_ids": pa.list_(pa.int32()),
        "groups": pa.list_(pa.struct({"a_stop": pa.int32(), "b_stop": pa.int32()})),
        "links": pa.list_(pa.struct({"a": pa.int32(), "b": pa.int32()})),
        "pairs": pa.list_(pa.int64()),
        "pair_links": pa.list_(pa.int32()),
    }
)

MAX_BROADCAST_PAIRS = 1 << 20

_A_ENDS, _B_ENDS = 1, 2
_ID_BITS = 32
_SLICE_BYTES = 1 << 20
_CACHE_BYTES = 48 << 20
_BYTES_PER_ENTRY = 120


def _compute_alignment_steps(
    a_lengths: pa.ListArray, b_lengths: pa.ListArray
) -> pa.Array:
    """Compute each window's alignment steps from its token byte lengths under both tokenizers."""
    a_ends, b_ends = (
        lengths_to_bounds(lengths.values.to_numpy())
        for lengths in (a_lengths, b_lengths)
    )
    end_flags = np.zeros(a_ends[-1] + 1, np.uint8)
    end_flags[a_ends[1:]] = _A_ENDS
    end_flags[b_ends[1:]] |= _B_ENDS
    end_offsets = np.flatnonzero(end_flags)
    return binary_runs(
        end_flags[end_offsets],
        np.searchsorted(end_offsets, a_ends[a_lengths.offsets.to_numpy()], "right"),
    )


def _to_list_array(
    bounds: np.ndarray, values: np.ndarray | dict[str, np.ndarray]
) -> pa.ListArray:
    items = (
        pa.StructArray.from_arrays(values.values(), list(values))
        if isinstance(values, dict)
        else values
    )
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


class TokenAligner:
    """Aligns the output of two tokenizers, each loaded from the contents of its definition file."""

    def __init__(
        self, a_definition: bytes, b_definition: bytes, memo_bytes: int = _CACHE_BYTES
    ) -> None:
        self._sides = [
            load_tokenizer(definition, memo_bytes)
            for definition in (a_definition, b_definition)
        ]
        self._known: dict[bytes, bytes] = {}
        self._capacity = self._room = memo_bytes
        self.windows_aligned = 0

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Return one ``ALIGNMENT_SCHEMA`` struct per text. ``texts`` must not contain nulls."""
        (a_ids, a_bounds), (b_ids, b_bounds) = self._tokens(texts)
        steps = self._steps_by_window(a_ids, b_ids)
        a_pos, b_pos = (
            np.cumsum(ends, dtype=np.int32) - ends
            for ends in (steps & _A_ENDS, steps // _B_ENDS)
        )
        link_bounds = np.searchsorted(a_pos, a_bounds)
        text_indices = bounds_to_segment_ids(link_bounds)
        pair_columns = self._distinct_pairs(
            text_indices, a_ids[a_pos], b_ids[b_pos], len(texts)
        )
        a_pos = a_pos - a_bounds[text_indices]
        b_pos = b_pos - b_bounds[text_indices]
        group_ends = np.flatnonzero(steps == _A_ENDS | _B_ENDS)
        groups = _to_list_array(
            np.searchsorted(group_ends, link_bounds),
            {"a_stop": a_pos[group_ends] + 1, "b_stop": b_pos[group_ends] + 1},
        )
        columns = [
            _to_list_array(a_bounds, a_ids),
            _to_list_array(b_bounds, b_ids),
            groups,
            _to_list_array(link_bounds, {"a": a_pos, "b": b_pos}),
        ]
        return pa.StructArray.from_arrays(
            [*columns, *pair_columns], fields=list(ALIGNMENT_SCHEMA)
        )

    def _tokens(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each tokenizer's IDs and bounds. Texts that are empty or fail either round trip get no tokens."""
        space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
        prefixed_texts = pc.binary_join_element_wise(space, texts, empty)
        encodings = [tokenizer.encode(prefixed_texts) for tokenizer in self._sides]
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for tokenizer, (ids, bounds) in zip(self._sides, encodings):
            is_valid &= tokenizer.spells(ids, bounds, prefixed_texts)
        return [
            (
                ids[np.repeat(is_valid, np.diff(bounds))],
                lengths_to_bounds(np.diff(bounds) * is_valid).astype(np.int32),
            )
            for ids, bounds in encodings
        ]

    def _anchors(self, *id_arrays: np.ndarray) -> list[np.ndarray]:
        """Return, per tokenizer, the token index of each window start, followed by the end index.

        Every text has a leading space, so it always starts a new window.
        """
        byte_offsets = [
            lengths_to_bounds(tokenizer.lengths[ids])
            for tokenizer, ids in zip(self._sides, id_arrays)
        ]
        boundary_counts = np.zeros(byte_offsets[0][-1] + 1, np.uint8)
        for tokenizer, ids, offsets in zip(self._sides, id_arrays, byte_offsets):
            boundary_counts[offsets[np.append(tokenizer.opens_word[ids], True)]] += 1
        return [
            np.flatnonzero(boundary_counts[offsets] == len(id_arrays))
            for offsets in byte_offsets
        ]

    def _steps_by_window(self, *id_arrays: np.ndarray) -> np.ndarray:
        anchors = self._anchors(*id_arrays)
        separator = pa.scalar(np.int32(-1).tobytes(), pa.large_binary())
        windows = pc.binary_join_element_wise(
            *map(binary_runs, id_arrays, anchors), separator
        ).dictionary_encode()
        keys = windows.dictionary.to_numpy(zero_copy_only=False)
        cached_steps = pa.array(list(map(self._known.get, keys)), pa.large_binary())
        is_cache_miss = cached_steps.is_null().to_numpy(zero_copy_only=False)
        window_index_by_key = np.empty(len(keys), np.int64)
        window_index_by_key[windows.indices.to_numpy()] = np.arange(len(windows))
        token_lengths = (
            _to_list_array(bounds, tokenizer.lengths[ids])
            for tokenizer, ids, bounds in zip(self._sides, id_arrays, anchors)
        )
        new_steps = _compute_alignment_steps(
            *(
                lengths.take(window_index_by_key[is_cache_miss])
                for lengths in token_lengths
            )
        )
        self._remember(keys[is_cache_miss], new_steps)
        return get_utf8_buffers(
            pc.replace_with_mask(cached_steps, is_cache_miss, new_steps).take(
                windows.indices
            )
        )[0]

    def _remember(self, keys: np.ndarray, steps: pa.Array) -> None:
        """Cache window alignments, clearing the cache first if full. Frequent windows are re-cached after one slice."""
        if self._room < 0:
            self._known, self._room = {}, self._capacity
        self._known.update(zip(keys, steps.to_numpy(zero_copy_only=False)))
        self._room -= _BYTES_PER_ENTRY * len(keys) + sum(map(len, keys)) + steps.nbytes
        self.windows_aligned += len(keys)

    def _distinct_pairs(
        self,
        text_indices: np.ndarray,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        num_texts: int,
    ) -> list[pa.Array]:
        """Return each text's distinct ID pairs and their link counts, given every link's text index and token IDs."""
        a_vocab_size, b_vocab_size = (
            len(tokenizer.lengths) for tokenizer in self._sides
        )
        unique_keys, link_counts = np.unique(
            (text_indices * a_vocab_size + a_ids) * b_vocab_size + b_ids,
            return_counts=True,
        )
        bounds = np.searchsorted(
            unique_keys, np.arange(num_texts + 1) * (a_vocab_size * b_vocab_size)
        )
        a_pair_ids, b_pair_ids = np.divmod(
            unique_keys
            - np.repeat(
                np.arange(num_texts) * (a_vocab_size * b_vocab_size), np.diff(bounds)
            ),
            b_vocab_size,
        )
        return [
            _to_list_array(bounds, a_pair_ids << _ID_BITS | b_pair_ids),
            _to_list_array(bounds, link_counts.astype(np.int32)),
        ]


class AlignmentFormatter:
    """Formats alignments as groups of decimal token IDs, such as ``11,12|21;13|22,23``."""

    _MARKS = ",|;"

    def __init__(self) -> None:
        self._labels = pa.array([], pa.large_binary())

    def __call__(self, alignments: pa.StructArray) -> pa.Array:
        a_ids, b_ids, groups = map(alignments.field, ("a_ids", "b_ids", "groups"))
        a_bounds, b_bounds, group_bounds = (
            lengths_to_bounds(lists.value_lengths().to_numpy())
            for lists in (a_ids, b_ids, groups)
        )
        text_indices = bounds_to_segment_ids(group_bounds)
        a_stops = groups.flatten().field("a_stop").to_numpy() + a_bounds[text_indices]
        b_stops = groups.flatten().field("b_stop").to_numpy() + b_bounds[text_indices]
        span_lengths = np.column_stack(
            [np.diff(stops, prepend=0) for stops in (a_stops, b_stops)]
        ).ravel()
        is_b_token = np.repeat(np.arange(len(span_lengths)) % 2 == 1, span_lengths)
        label_indices = np.empty(len(is_b_token), np.int32)
        label_indices[~is_b_token], label_indices[is_b_token] = (
            ids.flatten().to_numpy() * len(self._MARKS) for ids in (a_ids, b_ids)
        )
        span_ends = np.cumsum(span_lengths) - 1
        label_indices[span_ends[0::2]] += self._MARKS.index("|")
        label_indices[span_ends[1::2]] += self._MARKS.index(";")
        data, offsets = get_utf8_buffers(
            self._up_to(label_indices.max(initial=0)).take(label_indices)
        )
        return pc.binary_slice(binary_runs(data, offsets[a_bounds + b_bounds]), 0, -1)

    def _up_to(self, max_index: int) -> pa.Array:
        """Return the lookup table of all ID and delimiter combinations, grown if needed to cover ``max_index``."""
        if max_index >= len(self._labels):
            ids = range(max_index // 2 + 1)
            self._labels = pa.array(
                [
                    f"{token_id}{delimiter}"
                    for token_id in ids
                    for delimiter in self._MARKS
                ],
                pa.large_binary(),
            )
        return self._labels


def align_tokens(
    docs_df: DataFrame,
    a_file: str,
    b_file: str,
    text_col: str = "text",
    then: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add columns aligning two tokenizers' encodings of each text, which is first prefixed with a space.

    Each file is a byte-level ``tokenizers`` definition or a SentencePiece model. No shuffle is required.

    ``a_ids``, ``b_ids``  the two encodings, with special-token strings treated as ordinary text
    ``groups``            the exclusive end index in each encoding at every shared token boundary
    ``links``             the positions of every pair of tokens whose byte ranges overlap
    ``pairs``             the distinct linked ID pairs in ascending order, packed as ``a_id << 32 | b_id``
    ``pair_links``        the number of links for each entry in ``pairs``

    These columns are ten times the size of the text. ``then``, an iterator Arrow UDF, can reduce their struct to
    a smaller one before it leaves the Python worker; its fields are then added instead.

    All lists are empty if the text is null or empty, or if either tokenizer fails to round-trip it byte for byte.
    Invalid UTF-8 is treated as U+FFFD. Long texts are aligned in full, even if they contain no spaces. Duplicate
    rows are kept, and empty input gives empty output. Existing columns with an output name are overwritten, and
    all others are preserved.
    """
    get_aligner = cache_per_worker(
        docs_df.sparkSession,
        TokenAligner,
        *(Path(file).read_bytes() for file in (a_file, b_file)),
    )

    @arrow_udf(from_arrow_schema(ALIGNMENT_SCHEMA))
    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts, _SLICE_BYTES):
                yield get_aligner().align(texts[text_slice])

    struct_col = unique_column_name(docs_df, "alignment")
    alignment_expr = align_batches(sanitize_text(text_col))
    aligned_df = with_column_no_pushdown(
        docs_df, struct_col, then(alignment_expr) if then else alignment_expr
    )
    return aligned_df.withColumns(
        {
            name: col(struct_col)[name]
            for name in aligned_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` (rows) in which each ``pair`` of ``a_id`` and ``b_id`` is linked.

    ``is_best`` flags the most frequent pairs for each ``a_id``, including ties. These map one vocabulary to the other.
    """
    counts_df = (
        aligned_df.select(explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(count("*").alias("documents"))
    )
    id_columns = {
        "a_id": shiftright("pair", _ID_BITS),
        "b_id": col("pair") % (1 << _ID_BITS),
    }
    # Each window partition has at most one row per token in B's vocabulary, however frequent its a_id is.
    max_doc_count = F.max("documents").over(Window.partitionBy("a_id"))
    return counts_df.withColumns(id_columns).withColumn(
        "is_best", col("documents") == max_doc_count
    )


def _get_broadcast_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two document count that at most ``max_pairs`` pairs meet or exceed."""
    histogram = dict(counts_df.groupBy(length(F.bin("documents"))).count().collect())
    bit_lengths = sorted(histogram, reverse=True)
    cumulative_counts = accumulate(histogram[bit_length] for bit_length in bit_lengths)
    return next(
        (
            1 << bit_length
            for bit_length, num_pairs in zip(bit_lengths, cumulative_counts)
            if num_pairs > max_pairs
        ),
        1,
    )


def with_link_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``pairs`` and ``pair_links`` with corpus-wide support metrics for each row's links.

    ``n_best`` counts the links whose pair ``is_best``, and ``count_sum`` sums ``documents`` over all links; see
    ``count_pairs``. Both are 0 for rows without links, and duplicate rows count as separate documents. Other columns
    are preserved through a join, so drop large ones first.

    Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast. Only the rest are shuffled, which avoids
    skew from hot keys. The limit does not affect the result.
    """
    row_id_col = unique_column_name(aligned_df, "row")
    indexed_df = aligned_df.drop("n_best", "count_sum").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    materialized_df = materialize_as_table(indexed_df, codec="zstd")
    counts_df = materialize_as_table(
        count_pairs(materialized_df).select("pair", "documents", "is_best")
    )
    doc_pairs_df = materialized_df.select(
        row_id_col, "pair_links", posexplode("pairs").alias("place", "pair")
    )
    doc_pairs_df = doc_pairs_df.select(
        row_id_col, "pair", get("pair_links", "place").cast("bigint").alias("links")
    )

    threshold = _get_broadcast_threshold(counts_df, max_broadcast_pairs)
    frequent_df = broadcast(counts_df.where(col("documents") >= threshold))
    joined_df = doc_pairs_df.join(frequent_df, "pair")
    if threshold > 1:
        rare_df = counts_df.where(col("documents") < threshold)
        joined_df = joined_df.unionByName(
            doc_pairs_df.join(frequent_df, "pair", "left_anti").join(rare_df, "pair")
        )
    support_df = joined_df.groupBy(row_id_col).agg(
        F.sum(when(col("is_best"), col("links"))).alias("n_best"),
        F.sum(col("links") * col("documents")).alias("count_sum"),
    )
    result_df = (
        materialized_df.drop("pairs", "pair_links")
        .join(support_df, row_id_col, "left")
        .drop(row_id_col)
    )
    return result_df.withColumns(
        {name: zeroifnull(name) for name in ("n_best", "count_sum")}
    )
