"""Prepare benchmark items for corpus search by deduplicating them and removing shared instruction boilerplate."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from alertctl.llm.columns import text_digest, sanitize_text
from alertctl.llm.latent import words_to_terms
from alertctl.llm.tasks import annotate_texts
from alertctl.llm.words import (
    HASH_MULTIPLIER,
    Words,
    bounds_to_segment_ids,
    split_words,
)
from alertctl.operators.skew import lookup_join
from alertctl.scratch import materialize_as_table

_NGRAMS_SCHEMA = pa.schema({"runs": pa.list_(pa.int64())})


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``ngram_size`` consecutive word hashes."""
    ngram_hashes = np.zeros(max(0, len(word_hashes) - ngram_size + 1), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= np.uint64(HASH_MULTIPLIER)
    return ngram_hashes


def _find_shared_ngrams(
    items_df: DataFrame, ngram_size: int, max_doc_freq: int
) -> DataFrame:
    """Return, per text ``digest``, the start positions of n-grams ``shared`` by more than ``max_doc_freq`` texts."""

    def hash_text_ngrams(texts: pa.Array) -> list:
        words = split_words(texts.to_pylist(), unspaced=True)
        return [
            [
                hash_ngrams(word_hashes, ngram_size).view(np.int64)
                for word_hashes in np.split(words.hashes, words.bounds[1:-1])
            ]
        ]

    hashed_df = annotate_texts(
        items_df.select("digest", "text").distinct(),
        "text",
        _NGRAMS_SCHEMA,
        hash_text_ngrams,
    )
    ngrams_df = materialize_as_table(
        hashed_df.select("digest", posexplode("runs").alias("place", "run"))
    )
    frequent_df = (
        ngrams_df.groupBy("run")
        .agg(count_distinct("digest").alias("holders"))
        .filter(col("holders") > max_doc_freq)
    )
    return (
        lookup_join(ngrams_df, frequent_df, ["run"])
        .groupBy("digest")
        .agg(collect_list("place").alias("shared"))
    )


def iter_item_blocks(
    benchmark_df: DataFrame,
    answer_col: str | None,
    ngram_size: int,
    max_doc_freq: int,
    block_bytes: int,
) -> Iterator[list[Row]]:
    """Yield distinct items (``id``, ``text``, ``answer``, ``shared`` positions) in blocks of about ``block_bytes``."""
    answer_expr = sanitize_text(answer_col) if answer_col else lit("")
    columns = (
        col("item_id").cast("bigint").alias("id"),
        sanitize_text("text").alias("text"),
        answer_expr.alias("answer"),
    )
    items_df = benchmark_df.select(*columns, text_digest("text")).distinct()
    items_df = materialize_as_table(
        items_df.join(
            _find_shared_ngrams(items_df, ngram_size, max_doc_freq), "digest", "left"
        )
    )
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + octet_length("answer") + 1)).first()[
            0
        ]
        or 0
    )
    num_blocks = ceil(total_bytes / block_bytes)
    for block_index in range(num_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("id", "digest", "answer"), lit(num_blocks)) == block_index
        ).drop("digest")
        if rows := sorted(
            block_df.collect(), key=lambda item: (item.text, item.answer, item.id or 0)
        ):
            yield rows


def extract_unshared_words(items: list[Row], ngram_size: int, min_words: int) -> Words:
    """Return each item's words, excluding those in shared n-grams.

    If some words remain but fewer than ``min_words``, restore the nearest excluded words up to that minimum.
    """
    words = split_words([item.text for item in items], unspaced=True)
    keep_mask = np.ones(len(words.hashes), bool)
    for item, item_mask in zip(items, np.split(keep_mask, words.bounds[1:-1])):
        if item.shared:
            item_mask[np.add.outer(item.shared, np.arange(ngram_size))] = False
            if 0 < item_mask.sum() < min_words:
                distances = np.abs(
                    np.subtract.outer(
                        np.arange(len(item_mask)), np.flatnonzero(item_mask)
                    )
                ).min(axis=1)
                item_mask[np.argsort(distances, kind="stable")[:min_words]] = True
    return words.only(keep_mask)


def filter_distinctive_texts(
    words: Words, term_weights: np.ndarray, min_words: int, margin: float
) -> Words:
    """Drop texts from ``words`` that could plausibly occur by chance in a corpus with these ``term_weights``.

    A text is dropped if it has fewer than ``min_words`` words and its total term weight is less than the weight of
    an unseen word plus ``margin``.
    """
    text_indices = bounds_to_segment_ids(words.bounds)
    lengths = np.diff(words.bounds)
    rarity_scores = np.bincount(
        text_indices, term_weights[words_to_terms(words.hashes)], len(lengths)
    )
    return words.only(
        ((lengths >= min_words) | (rarity_scores >= term_weights.max() + margin))[
            text_indices
        ]
    )
