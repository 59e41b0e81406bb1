"""Language identification with one interpolated Kneser-Ney character model per language (Chen and Goodman, 1998).

Texts are normalized to lower-case words separated by single spaces. Spark counts the n-grams of all labelled texts
and derives the lower-order continuation counts. Each model stores two sorted hash arrays per order, one for n-grams
and one for contexts. The predicted language is the one with the lowest cross-entropy, in bits per character.

A prediction is rejected if its cross-entropy exceeds the language's threshold. Thresholds are calibrated on a
held-out eighth of the texts. Each is the midpoint between the model's mean cross-entropy on its own language and on
the nearest other language (a proxy for an unknown one), raised if needed to cap the false rejection rate.

N-grams are never pruned. At 12 bytes per weight, models for a hundred languages can be broadcast and applied in a
single pass. Models too large for one task are stored in a table and applied block by block.
A block holds several languages, or a pivot range of one language. An n-gram's pivot is its second-to-last character,
which is shared by its whole backoff chain except the unigram. Cross-entropy is therefore additive across blocks.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    get,
    left,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from alertctl.llm.columns import (
    text_digest,
    unique_column_name,
    sanitize_text,
    with_text_result,
)
from alertctl.llm.tasks import annotate_texts, cache_per_worker, iter_text_slices
from alertctl.llm.words import (
    LETTERS,
    HASH_MULTIPLIER,
    to_code_points,
    normalize_code_points,
    bounds_to_segment_ids,
    lookup_indices,
)
from alertctl.operators.columns import union_by_name
from alertctl.scratch import materialize_as_table

UNDETERMINED = "und"

_DISCOUNT = 0.75
_CALIBRATION_ONE_IN = 8
_MAX_LANGUAGES = 1000
_BINS_PER_BIT = 256
_ALL_PIVOTS = range(0x110000)

_MEASURES_SCHEMA = pa.schema({"bits": pa.list_(pa.float64()), "length": pa.int64()})
_PREDICTION_SCHEMA = pa.schema(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "cross_entropy": pa.float64(),
        "rejected": pa.bool_(),
    }
)


class _Ngrams(NamedTuple):
    """Dictionary-encoded n-grams for a batch of texts. ``distinct`` has one row of code points per unique n-gram,
    and ``codes`` maps each occurrence to its row. The codes for text ``i`` are at ``bounds[i]:bounds[i + 1]``.
    """

    distinct: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


class _LookupTable(NamedTuple):
    """Sorted ``hashes`` and their ``values`` per language. An extra trailing value is the default for unseen hashes."""

    hashes: list[np.ndarray]
    values: list[np.ndarray]

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Append the hashes and values for the next language."""
        self.hashes.append(hashes)
        self.values.append(values.astype(np.float32))

    def of(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Look up each row of ``code_points``, yielding one array of values per language."""
        keys, inverse = np.unique(_hash_rows(code_points), return_inverse=True)
        return (
            values[lookup_indices(hashes, keys)].astype(np.float64).take(inverse)
            for hashes, values in zip(*self)
        )


class _ModelBlock(NamedTuple):
    """A model shard holding the unigrams of ``languages`` and their higher-order n-grams with a pivot in ``pivots``."""

    languages: tuple[str, ...]
    pivots: range = _ALL_PIVOTS


@dataclass(frozen=True)
class LanguageModels:
    """In-memory models with discounted n-gram probabilities (``shares``) and context ``backoffs`` per order, from 1 up.

    ``alphabet_size`` is the number of distinct characters across all trained languages, plus one for unseen characters.
    Only n-grams with a pivot in ``pivots`` contribute to the cross-entropy.
    """

    languages: tuple[str, ...]
    shares: tuple[_LookupTable, ...]
    backoffs: tuple[_LookupTable, ...]
    limits: np.ndarray
    alphabet_size: int
    pivots: range

    def broadcast(self, spark: SparkSession) -> Callable[[], "LanguageModels"]:
        """Broadcast the models as plain arrays, once per Python worker, and return a getter for use in tasks."""

        def rebuild_models(
            languages: tuple, shares: list, backoffs: list, *rest: object
        ) -> LanguageModels:
            return LanguageModels(
                languages,
                *(tuple(map(_LookupTable._make, raw)) for raw in (shares, backoffs)),
                *rest,
            )

        raw_tables = (
            list(map(tuple, tables)) for tables in (self.shares, self.backoffs)
        )
        return cache_per_worker(
            spark,
            rebuild_models,
            self.languages,
            *raw_tables,
            self.limits,
            self.alphabet_size,
            self.pivots,
        )

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the probability of each n-gram's last character given its context."""
        levels = [
            zip(shares.of(ngrams[:, -length:]), backoffs.of(ngrams[:, -length:-1]))
            for length, (shares, backoffs) in enumerate(
                zip(self.shares, self.backoffs), 1
            )
        ]
        for language_levels in zip(*levels):
            probability = 1 / self.alphabet_size
            for discounted_prob, backoff in language_levels:
                probability = discounted_prob + backoff * probability
            yield probability

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per character for each text and language, and the normalized length of each text."""
        ngrams = _extract_ngrams(texts, len(self.shares))
        lengths = np.diff(ngrams.bounds)
        total_bits = np.zeros((len(texts), len(self.languages)))
        pivots = ngrams.distinct[:, -2] if len(self.shares) > 1 else 0
        in_pivot_range = (self.pivots.start <= pivots) & (pivots < self.pivots.stop)
        for language_idx, probability in enumerate(self.probabilities(ngrams.distinct)):
            bits = np.where(in_pivot_range, -np.log2(probability), 0).take(ngrams.codes)
            total_bits[lengths > 0, language_idx] = np.add.reduceat(
                bits, ngrams.bounds[:-1][lengths > 0]
            )
        return total_bits / np.maximum(lengths, 1)[:, None], lengths


@dataclass(frozen=True)
class StoredModels:
    """Models backed by the ``entries`` table, which the Spark driver and tasks load one block at a time.

    The table is in the application's shared directory, so the models are only valid in the session that fitted them.
    """

    languages: tuple[str, ...]
    entries: DataFrame
    blocks: tuple[_ModelBlock, ...]
    limits: np.ndarray
    alphabet_size: int
    order: int

    def loaded(self, block: _ModelBlock) -> LanguageModels:
        """Load the models for one block into memory."""
        in_block = (F.length("gram") == 1) | _pivot_code_point().between(
            block.pivots.start, block.pivots.stop - 1
        )
        entries = self.entries.where(col("lang").isin(list(block.languages)) & in_block)
        language_idx = (
            array_position(
                lit(list(block.languages)).cast("array<string>"), col("lang")
            )
            - 1
        )
        level = (
            (language_idx * self.order + F.length("gram") - 1)
            .cast("int")
            .alias("level")
        )
        discounted_prob = ((col("count") - _DISCOUNT) / col("total")).alias("share")
        entries = (
            entries.select(level, "gram", discounted_prob).toArrow().sort_by("level")
        )
        bounds = np.searchsorted(
            entries["level"].to_numpy(),
            np.arange(len(block.languages) * self.order + 1),
        )
        shares, backoffs = (
            [_LookupTable([], []) for _ in range(self.order)] for _ in range(2)
        )
        for context_len, start, stop in zip(
            cycle(range(self.order)), bounds, bounds[1:]
        ):
            level_entries = entries[start:stop].sort_by("gram")
            ngrams = (
                np.array(level_entries["gram"].to_pylist(), f"U{context_len + 1}")
                .view(np.uint32)
                .reshape(-1, context_len + 1)
            )
            shares[context_len].add(
                *_sum_by_hash(ngrams, level_entries["share"].to_numpy())
            )
            context_hashes, prob_mass = _sum_by_hash(
                ngrams[:, :-1], level_entries["share"].to_numpy()
            )
            backoffs[context_len].add(context_hashes, 1 - prob_mass)
        thresholds = self.limits[
            [self.languages.index(language) for language in block.languages]
        ]
        return LanguageModels(
            block.languages,
            tuple(shares),
            tuple(backoffs),
            thresholds,
            self.alphabet_size,
            block.pivots,
        )


Models = LanguageModels | StoredModels


def _pivot_code_point() -> Column:
    """Return the code point of the second-to-last character of ``gram``, or 0 for a unigram."""
    return when(F.length("gram") > 1, F.ascii(substring("gram", -2, 1))).otherwise(0)


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row."""
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T:
        hashes += column
        hashes *= np.uint64(HASH_MULTIPLIER)
    return hashes


def _extract_ngrams(texts: Sequence[str], order: int) -> _Ngrams:
    """Extract one n-gram per letter and word end. Texts are left-padded with spaces; those without letters get none."""
    texts = [text if any(map(str.isalpha, text)) else "" for text in texts]
    code_points, bounds = to_code_points(texts)
    code_points = normalize_code_points(code_points, LETTERS)
    is_letter = code_points != 0
    keep_idx = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    code_points = np.maximum(code_points.take(keep_idx), ord(" "))
    bounds = np.searchsorted(keep_idx, bounds)
    padded = np.insert(code_points, np.repeat(bounds, order), ord(" "))
    windows = sliding_window_view(padded, order)
    window_idx = np.arange(1, len(code_points) + 1) + order * bounds_to_segment_ids(
        bounds
    )
    encoded = pa.array(_hash_rows(windows).take(window_idx)).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    window_idx_by_code = np.empty(len(encoded.dictionary), np.intp)
    window_idx_by_code[codes] = window_idx
    return _Ngrams(windows[window_idx_by_code], codes, bounds)


def fit_language_models(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    order: int = 4,
    false_rejection_rate: float = 0.001,
    max_weights: int = 1 << 24,
) -> Models:
    """Fit a character n-gram model of the given ``order`` for each value of ``label_col``, using all labelled texts.

    ``false_rejection_rate`` is the maximum fraction of a language's calibration texts that may exceed its rejection
    threshold. A language without calibration texts rejects nothing.

    ``max_weights`` bounds memory without pruning n-grams: larger models are applied in blocks of at most that many
    weights, with one pass over the texts per block. N-grams with the same language and pivot are never split, so
    their block may exceed the limit.

    Rows with a null label or no letters are ignored; if no rows remain, the result has no languages.
    Rows are not deduplicated, long texts are not truncated, and other columns are ignored.
    """
    if order < 1:
        raise ValueError("A model needs n-grams of at least one character.")
    labelled_df = docs.select(
        col(label_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).dropna()
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_ONE_IN)) == 0
    counts_df = materialize_as_table(
        _kneser_ney_counts(_count_ngrams(labelled_df, is_holdout, order), order)
    )

    model_sizes = dict(
        sorted(counts_df.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
    )
    if len(model_sizes) > _MAX_LANGUAGES:
        raise ValueError(
            f"The column {label_col} has over {_MAX_LANGUAGES} values, so it cannot name languages."
        )
    blocks = tuple(_plan_model_blocks(counts_df, model_sizes, max_weights))

    def build_models(count_col: str, total_col: str, thresholds: np.ndarray) -> Models:
        entries_df = (
            counts_df.select("lang", "gram", count_col, total_col)
            .toDF("lang", "gram", "count", "total")
            .where("count > 0")
        )
        alphabet_size = (
            entries_df.where(F.length("gram") == 1).select("gram").distinct().count()
            + 1
        )
        stored = StoredModels(
            tuple(model_sizes), entries_df, blocks, thresholds, alphabet_size, order
        )
        return (
            stored if len(blocks) > 1 else stored.loaded(_ModelBlock(stored.languages))
        )

    trial_models = build_models(
        "trial_count", "trial_total", np.full(len(model_sizes), np.inf)
    )
    return build_models(
        "count",
        "total",
        _calibrate_rejection_thresholds(
            trial_models, labelled_df.where(is_holdout), false_rejection_rate
        ),
    )


def _count_ngrams(labelled_df: DataFrame, is_holdout: Column, order: int) -> DataFrame:
    """Count n-grams by ``lang`` and ``gram``, in all texts (``count``) and excluding the holdout (``trial_count``)."""

    def count_slice(texts: pa.Array, lang: str, held_out: bool) -> pa.RecordBatch:
        ngrams = _extract_ngrams(texts.to_pylist(), order)
        counts = np.bincount(ngrams.codes, minlength=len(ngrams.distinct))
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(counts)),
                "gram": pa.array(
                    ngrams.distinct.view(f"U{order}").ravel(), pa.string()
                ),
                "count": counts,
                "trial_count": counts * (not held_out),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices_by_key = defaultdict(list)
            for row_idx, group_key in enumerate(
                zip(batch["lang"].to_pylist(), batch["calibrates"].to_pylist())
            ):
                indices_by_key[group_key].append(row_idx)
            for group_key, row_indices in indices_by_key.items():
                group_texts = batch["text"].take(row_indices)
                yield from (
                    count_slice(group_texts[chunk], *group_key)
                    for chunk in iter_text_slices(group_texts)
                )

    partial_counts_df = labelled_df.withColumn("calibrates", is_holdout).mapInArrow(
        count_partition, "lang string, gram string, count bigint, trial_count bigint"
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("count", "trial_count")]
    return materialize_as_table(
        partial_counts_df.groupBy("lang", "gram").agg(*sum_aggs)
    )


def _kneser_ney_counts(highest_order_df: DataFrame, order: int) -> DataFrame:
    """Derive the n-grams of every order, with their raw ``occurrences`` and per-context totals.

    For lower-order n-grams, ``count`` is the continuation count: the number of distinct preceding characters.
    """
    level_dfs = [highest_order_df.withColumn("occurrences", col("count"))]
    continuation_aggs = (
        count("*").alias("count"),
        count_if(col("trial_count") > 0).alias("trial_count"),
        F.sum("occurrences").alias("occurrences"),
    )
    for _ in range(order - 1):
        level_dfs.append(
            level_dfs[-1]
            .groupBy("lang", substring("gram", 2, order).alias("gram"))
            .agg(*continuation_aggs)
        )
    context_window = Window.partitionBy("lang", left("gram", F.length("gram") - 1))
    return union_by_name(level_dfs).withColumns(
        {
            "total": F.sum("count").over(context_window),
            "trial_total": F.sum("trial_count").over(context_window),
        }
    )


def _plan_model_blocks(
    counts_df: DataFrame, model_sizes: dict[str, int], max_weights: int
) -> Iterator[_ModelBlock]:
    """Yield blocks covering ``counts_df`` in language order. ``model_sizes`` maps each language to its n-gram count."""
    # Each n-gram adds at most two weights to its block: a discounted probability and a backoff.
    max_ngrams = max_weights // 2
    block_languages = []
    block_size = 0
    for language, size in model_sizes.items():
        if block_languages and block_size + size > max_ngrams:
            yield _ModelBlock(tuple(block_languages))
            block_languages, block_size = [], 0
        if size > max_ngrams:
            ranges = _pivot_ranges(counts_df.where(col("lang") == language), max_ngrams)
            yield from (_ModelBlock((language,), pivots) for pivots in ranges)
        else:
            block_languages = [*block_languages, language]
            block_size = block_size + size
    if block_languages:
        yield _ModelBlock(tuple(block_languages))


def _pivot_ranges(counts_df: DataFrame, max_ngrams: int) -> Iterator[range]:
    """Partition all possible pivots into ranges with at most ``max_ngrams`` n-grams or a single observed pivot."""
    pivot_sizes = dict(counts_df.groupBy(_pivot_code_point()).count().collect())
    num_unigrams = pivot_sizes.pop(0)
    start = 0
    range_size = 0
    for pivot, size in sorted(pivot_sizes.items()):
        if range_size and num_unigrams + range_size + size > max_ngrams:
            yield range(start, pivot)
            start, range_size = pivot, 0
        range_size += size
    yield range(start, _ALL_PIVOTS.stop)


def _sum_by_hash(
    code_points: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``values`` by row hash of ``code_points``. Return the sorted hashes and their sums, plus a trailing zero."""
    hashes, inverse = np.unique(_hash_rows(code_points), return_inverse=True)
    return hashes, np.bincount(inverse, values, len(hashes) + 1)


def upper_quantile(bits: str, tail_fraction: float) -> Column:
    """Return an aggregate for the ``1 - tail_fraction`` quantile of the ``bits`` column, rounded up to a bin edge.

    Rows are counted per bin, so memory use is low and, unlike a sketch, the result does not depend on partitioning.
    """
    bin_expr = f"ceil({bits} * {_BINS_PER_BIT})"
    return (
        expr(f"percentile_disc({1 - tail_fraction}) within group (order by {bin_expr})")
        / _BINS_PER_BIT
    )


def _judged(
    df: DataFrame,
    text_col: str,
    models: Models,
    schema: pa.Schema,
    score_fn: Callable[[np.ndarray, np.ndarray], Iterable],
) -> DataFrame:
    """Add the ``schema`` columns to ``df`` by applying ``score_fn`` to the ``cross_entropies`` of each text batch."""
    if isinstance(models, LanguageModels):
        get_models = models.broadcast(df.sparkSession)
        return annotate_texts(
            df,
            text_col,
            schema,
            lambda texts: score_fn(*get_models().cross_entropies(texts.to_pylist())),
        )

    texts_df = materialize_as_table(
        df.select(
            text_digest(text_col), sanitize_text(text_col).alias("text")
        ).distinct()
    )
    column_languages = [
        language for block in models.blocks for language in block.languages
    ]
    language_offsets = [
        column_languages.index(language) for language in models.languages
    ]

    def score_block(block_idx: int, block: _ModelBlock) -> DataFrame:
        entropies_df = _judged(
            texts_df,
            "text",
            models.loaded(block),
            _MEASURES_SCHEMA,
            _to_measure_columns,
        )
        block_bits = struct(lit(block_idx).alias("block"), "bits").alias("part")
        return materialize_as_table(entropies_df.select("digest", "length", block_bits))

    def sum_and_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_bits = (
                batch["bits"].flatten().to_numpy().reshape(-1, len(column_languages))
            )
            outputs = score_fn(
                np.add.reduceat(partial_bits, language_offsets, axis=1),
                batch["length"].to_numpy(),
            )
            arrays = [
                pa.array(values, field.type) for values, field in zip(outputs, schema)
            ]
            yield pa.record_batch([*arrays, batch["digest"]], [*schema.names, "digest"])

    partials_df = union_by_name(
        [score_block(block_idx, block) for block_idx, block in enumerate(models.blocks)]
    )
    merged_df = partials_df.groupBy("digest", "length").agg(
        flatten(sort_array(collect_list("part"))["bits"]).alias("bits")
    )
    scored_df = merged_df.mapInArrow(
        sum_and_score, from_arrow_schema(schema).add("digest", "string")
    )
    results_df = materialize_as_table(
        scored_df.select("digest", struct(*schema.names).alias("result"))
    )
    struct_col = unique_column_name(df, "_judged")
    output_cols = {name: col(struct_col)[name] for name in schema.names}
    return (
        with_text_result(df, text_col, results_df, struct_col, like=df)
        .withColumns(output_cols)
        .drop(struct_col)
    )


def _to_measure_columns(
    bits: np.ndarray, lengths: np.ndarray
) -> tuple[list, np.ndarray]:
    return bits.tolist(), lengths


def _calibrate_rejection_thresholds(
    models: Models, holdout_df: DataFrame, false_rejection_rate: float
) -> np.ndarray:
    """Compute the maximum accepted cross-entropy for each language, in bits per character."""
    entropies_df = _judged(
        holdout_df, "text", models, _MEASURES_SCHEMA, _to_measure_columns
    )
    scores_df = entropies_df.where(col("length") > 0).select(
        "lang", posexplode("bits").alias("model", "bits")
    )
    is_same_lang = col("lang") == get(
        lit(list(models.languages)).cast("array<string>"), "model"
    )
    scores_df = scores_df.withColumn("own_bits", when(is_same_lang, col("bits")))
    quantile = upper_quantile("own_bits", false_rejection_rate)
    summary = (
        scores_df.groupBy("model", "lang")
        .agg(avg("bits").alias("mean"), quantile.alias("high"))
        .collect()
    )

    nearest_other_means: dict[int, float] = {}
    for row in summary:
        if row.high is None:
            nearest_other_means[row.model] = min(
                row.mean, nearest_other_means.get(row.model, np.inf)
            )
    thresholds = models.limits.copy()
    for row in summary:
        if row.high is not None:
            other_mean = nearest_other_means.get(
                row.model, np.log2(models.alphabet_size)
            )
            thresholds[row.model] = max((row.mean + other_mean) / 2, row.high)
    return thresholds


def identify_language(
    docs: DataFrame, models: Models, text_col: str = "text"
) -> DataFrame:
    """Add the columns ``lang_pred``, ``score``, ``cross_entropy`` (in bits per character) and ``rejected``.

    No shuffle is needed if the models fit in one block. Otherwise distinct texts are scored and joined back.

    ``score`` is the posterior of the predicted language, over the trained languages plus an unknown one whose
    cross-entropy equals the rejection threshold. Characters are strongly correlated, so the square root of the text
    length is used as the effective sample size.

    Null texts, texts without letters, and all texts if no language was trained are labelled ``und`` and rejected,
    with score 0 and null cross-entropy. Texts are not truncated, and ties go to the first language by name.
    Duplicate rows are preserved, and empty input gives empty output. Existing columns with the output names are
    overwritten; all others are kept.
    """
    languages = models.languages
    thresholds = models.limits

    def predict(bits: np.ndarray, lengths: np.ndarray) -> tuple:
        if not languages:
            return (
                [UNDETERMINED] * len(bits),
                np.zeros(len(bits)),
                [None] * len(bits),
                np.ones(len(bits), bool),
            )
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        is_empty = lengths == 0
        excess_bits = np.column_stack([bits, thresholds[best_idx]]) - min_bits[:, None]
        score = np.exp2(
            -np.logaddexp2.reduce(
                -excess_bits * np.sqrt(np.maximum(lengths, 1))[:, None], axis=1
            )
        )
        return (
            np.where(is_empty, UNDETERMINED, np.array(languages, object)[best_idx]),
            np.where(is_empty, 0.0, score),
            pa.array(min_bits, mask=is_empty),
            is_empty | (min_bits > thresholds[best_idx]),
        )

    return _judged(docs, text_col, models, _PREDICTION_SCHEMA, predict)
