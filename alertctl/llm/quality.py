"""A quality classifier using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed features gives each text a score s. Ordered thresholds t map the score to grades:
the probability of at least the k-th grade is the logistic function of s - t[k]. The expected grade and all
tail probabilities therefore come from one model and are always consistent.

The features are the relative frequencies of a text's words, word stems and token shapes. A square-root transform
gives each of the three groups unit L2 norm, so text length alone carries no signal.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from alertctl.llm.tasks import annotate_texts
from alertctl.llm.words import (
    LETTERS_AND_DIGITS,
    HASH_MULTIPLIER,
    lengths_to_bounds,
    to_code_points,
    normalize_code_points,
    bounds_to_segment_ids,
    hash_runs,
    find_true_runs,
    mix64,
)
from alertctl.operators.ranking import first_per_key
from alertctl.scratch import materialize_as_table

FEATURE_BITS = 20

_STEM_LETTERS = 4

# Ratios of between-grade sum of squares to variance: the feature selection cutoff, and where relevance reaches 0.5.
_LEAST_RELEVANT, _HALF_RELEVANT = 3, 50

# Approximate loss curvature per well-fitted text. Used for preconditioning only; it does not change the optimum.
_CURVATURE = 0.01

_TEXTS_PER_BLOCK = 250
_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10

_FEATURES_SCHEMA = pa.schema(
    {"buckets": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)
_PREDICTION_SCHEMA = pa.schema(
    {
        "expected_grade": pa.float64(),
        "tail_probability": pa.float64(),
        "keep": pa.bool_(),
    }
)


class _Features(NamedTuple):
    """A sparse CSR matrix with one row per text; row ``i`` is stored at ``bounds[i]:bounds[i + 1]``."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = np.append(self.values * weights.take(self.buckets), 0)
        return np.where(
            np.diff(self.bounds) > 0, np.add.reduceat(products, self.bounds[:-1]), 0
        )

    def transposed_times(
        self, row_weights: np.ndarray, num_features: int
    ) -> np.ndarray:
        return np.bincount(
            self.buckets,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            num_features,
        )

    def narrowed(self, column_map: np.ndarray) -> "_Features":
        """Remap buckets to the columns in ``column_map``, dropping those mapped to a negative index."""
        indices = np.flatnonzero(column_map[self.buckets] >= 0)
        return _Features(
            column_map[self.buckets[indices]],
            self.values[indices],
            np.searchsorted(indices, self.bounds),
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal model: ascending ``grades``, ``thresholds`` for all but the lowest, and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Return P(grade >= g) for each score and grade g, with a trailing column of zeros."""
        return _logistic(
            scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _extract_features(texts: Sequence[str]) -> _Features:
    code_points, text_bounds = to_code_points(texts)
    normalized = normalize_code_points(code_points, LETTERS_AND_DIGITS)
    word_starts, word_ends = find_true_runs(normalized != 0)
    feature_groups = (
        (word_starts, hash_runs(normalized, word_starts)),
        (word_starts, _hash_stems(normalized, word_starts, word_ends)),
        _token_shapes(code_points, normalized, text_bounds),
    )
    flat_indices, values = [], []
    for starts, hashes in feature_groups:
        bounds = np.searchsorted(starts, text_bounds)
        buckets = (hashes >> (64 - FEATURE_BITS)).astype(np.int64)
        distinct, counts = np.unique(
            bounds_to_segment_ids(bounds) << FEATURE_BITS | buckets, return_counts=True
        )
        flat_indices.append(distinct)
        values.append(
            np.sqrt(
                counts / np.diff(bounds)[distinct >> FEATURE_BITS], dtype=np.float32
            )
        )
    order = np.argsort(np.concatenate(flat_indices), kind="stable")
    rows, buckets = np.divmod(np.concatenate(flat_indices)[order], 1 << FEATURE_BITS)
    return _Features(
        buckets,
        np.concatenate(values)[order],
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )


def _hash_stems(
    normalized: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each word's prefix, so that rare inflections share a feature with other forms of the word."""
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(_STEM_LETTERS):
        hashes = (
            hashes * np.uint64(HASH_MULTIPLIER)
            + normalized[np.minimum(starts + offset, ends)]
        )
    return mix64(hashes)


def _token_shapes(
    code_points: np.ndarray, normalized: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and shape hash of each token (a run of visible characters).

    The shape encodes the token's first and last characters, with letters reduced to their case and digits to a
    single class, and whether it repeats the previous token.
    """
    is_visible = code_points > ord(" ")
    starts, ends = find_true_runs(is_visible)
    hashes = hash_runs(code_points * is_visible, starts)
    shapes = np.zeros(len(starts), np.uint64)
    shapes[1:] = (np.diff(hashes) == 0) & (
        np.diff(bounds_to_segment_ids(np.searchsorted(starts, text_bounds))) == 0
    )
    for positions in (starts, ends - 1):
        raw = code_points[positions].astype(np.int64)
        lower = normalized[positions]
        char_class = np.select(
            [lower == 0, raw <= ord("9"), raw == lower],
            [raw, ord("0"), ord("a")],
            ord("A"),
        )
        shapes = shapes << 21 | char_class.astype(np.uint64)
    return starts, mix64(shapes)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
    max_ratings: int = 16_000,
    max_values: int = 10_000_000,
    l2_penalty: float = 0.001,
) -> QualityModel:
    """Fit a model to the numeric grades that ``ratings`` assign to a subset of ``docs``; higher is better.

    Ratings with a matching document are sampled in ascending hash order, up to ``max_ratings`` ratings and
    ``max_values`` feature values in total. Executors extract features from the full texts, and only the features
    are collected to the driver, which minimises the negative log-likelihood plus ``l2_penalty`` times half the
    squared weights. In the penalty, each weight is divided by its feature's relevance to the grades, so a few
    informative words are not outweighed by many noisy ones.

    Ratings with a null id or grade are dropped, and the rest are deduplicated. A document may have several grades.
    Only one document per id is used, and null text is treated as empty. With one distinct grade the model always
    predicts it, and with none it makes no predictions. Other columns are ignored.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    valid_ratings = ratings.select(
        col(id_column).alias("id"), col(grade_column).cast("double").alias("grade")
    ).dropna()
    matched_ratings = valid_ratings.distinct().join(texts.select("id").distinct(), "id")
    sample = (
        matched_ratings.withColumn("ticket", xxhash64("id", "grade"))
        .orderBy("ticket")
        .limit(max_ratings)
    )

    def featurize(batch: pa.Array) -> list[pa.ListArray]:
        buckets, values, bounds = _extract_features(batch.to_pylist())
        return [
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)
            for items in (buckets, values)
        ]

    features_df = annotate_texts(
        texts.join(broadcast(sample), "id"), "text", _FEATURES_SCHEMA, featurize
    ).drop("text")
    features_df = materialize_as_table(
        first_per_key(features_df, ["ticket"], [F.hash("buckets", "values")])
    )
    sizes = (
        features_df.select("ticket", size("values").alias("size"))
        .toArrow()
        .sort_by("ticket")
    )
    excess_hashes = sizes["ticket"].to_numpy()[np.cumsum(sizes["size"]) > max_values]
    train_df = (
        features_df.filter(col("ticket") < int(excess_hashes[0]))
        if len(excess_hashes)
        else features_df
    )
    return _fit(train_df.orderBy("grade", "ticket").toArrow(), l2_penalty)


def _iter_feature_blocks(examples: pa.Table) -> Iterator[_Features]:
    """Yield the features of ``examples`` in blocks to keep temporary arrays small."""
    for start in range(0, len(examples), _TEXTS_PER_BLOCK):
        buckets, values = (
            examples[name].slice(start, _TEXTS_PER_BLOCK).combine_chunks()
            for name in _FEATURES_SCHEMA.names
        )
        yield _Features(
            buckets.flatten().to_numpy(),
            values.flatten().to_numpy(),
            lengths_to_bounds(buckets.value_lengths()),
        )


def _fit(examples: pa.Table, l2_penalty: float) -> QualityModel:
    """Fit the model to ``examples``, which must be sorted by grade."""
    grades, labels, grade_counts = np.unique(
        examples["grade"].to_numpy(), return_inverse=True, return_counts=True
    )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    num_thresholds = max(0, len(grades) - 1)
    if not num_thresholds:
        return QualityModel(grades, np.empty(0), weights)
    is_selected, means, variances, relevance = _select_informative_features(
        examples, grade_counts
    )
    column_map = np.where(is_selected, np.cumsum(is_selected) - 1, -1)
    blocks = [block.narrowed(column_map) for block in _iter_feature_blocks(examples)]
    penalties = l2_penalty / relevance**2
    # Centring the features and preconditioning, so a step in any weight has a similar effect, speeds up convergence.
    scales = np.sqrt(len(labels) / (len(labels) * variances + penalties / _CURVATURE))

    def compute_thresholds(parameters: np.ndarray) -> np.ndarray:
        """Compute thresholds from the lowest threshold and the log gaps that follow it, which keeps them ordered."""
        return np.cumsum(np.append(parameters[0], np.exp(parameters[1:num_thresholds])))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = parameters[num_thresholds:] * scales
        scores = (
            np.concatenate([block.times(coefs) for block in blocks]) - means @ coefs
        )
        loss, score_grad, threshold_grad = ordinal_loss(
            scores, compute_thresholds(parameters), labels
        )
        weight_grad = penalties * coefs - means * score_grad.sum()
        for block, start in zip(blocks, range(0, len(labels), _TEXTS_PER_BLOCK)):
            weight_grad += block.transposed_times(
                score_grad[start : start + _TEXTS_PER_BLOCK], len(coefs)
            )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(parameters[1:num_thresholds])
        )
        return loss + penalties @ coefs**2 / 2, np.concatenate(
            [gap_grad, weight_grad * scales]
        )

    solution = _minimize(objective, np.zeros(num_thresholds + len(scales)))
    weights[is_selected] = solution[num_thresholds:] * scales
    return QualityModel(
        grades, compute_thresholds(solution) + means @ weights[is_selected], weights
    )


def _select_informative_features(
    examples: pa.Table, grade_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a mask of the features that differ between grades, and their means, variances and relevance (0 to 1).

    Selection uses the between-grade sum of squares, excluding each text's product with itself, so a word that
    occurs in only one text scores zero.
    """
    between_ss, sums, squares = np.zeros((3, 1 << FEATURE_BITS))
    for start, count in zip(lengths_to_bounds(grade_counts), grade_counts):
        grade_sums, grade_squares = np.zeros((2, 1 << FEATURE_BITS))
        for buckets, values, _ in _iter_feature_blocks(examples.slice(start, count)):
            np.add.at(grade_sums, buckets, values.astype(float))
            np.add.at(grade_squares, buckets, np.square(values, dtype=float))
        between_ss += (grade_sums**2 - grade_squares) / max(count - 1, 1)
        sums += grade_sums
        squares += grade_squares
    between_ss -= (sums**2 - squares) / (len(examples) - 1)
    means = sums / len(examples)
    variances = squares / len(examples) - means**2
    is_selected = between_ss > np.maximum(_LEAST_RELEVANT * variances, 1e-12)
    between_ss = between_ss[is_selected]
    variances = variances[is_selected]
    return (
        is_selected,
        means[is_selected],
        variances,
        between_ss / (between_ss + _HALF_RELEVANT * variances),
    )


def ordinal_loss(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of the grade indices ``labels``, and its score and threshold gradients."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_margin = scores - edges[labels]
    upper_margin = edges[labels + 1] - scores
    width = np.diff(edges)[labels]
    # The difference of two logistic functions factors into three terms that are numerically stable in the tails.
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(-np.expm1(-width))
    )
    lower_term = _logistic(-lower_margin)
    upper_term = _logistic(-upper_margin)
    width_term = np.exp(-width) / -np.expm1(-width)
    edge_grad = np.bincount(labels, lower_term + width_term, len(edges)) - np.bincount(
        labels + 1, upper_term + width_term, len(edges)
    )
    return loss.sum(), upper_term - lower_term, edge_grad[1:-1]


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search (Nocedal, 1980)."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    scale = 1 / (1 + np.linalg.norm(gradient))
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for prev_step, grad_delta, curvature in reversed(history):
            alphas.append(prev_step @ step / curvature)
            step -= alphas[-1] * grad_delta
        step *= scale
        for prev_step, grad_delta, curvature in history:
            step += (alphas.pop() - grad_delta @ step / curvature) * prev_step
        while (
            not (trial := objective(point + step))[0] <= value + 1e-4 * gradient @ step
        ):
            step /= 2
        improvement = value - trial[0]
        grad_delta = trial[1] - gradient
        point, (value, gradient) = point + step, trial
        if improvement <= 1e-5 * max(value, 1):
            break
        if (curvature := step @ grad_delta) > 0:
            history.append((step, grad_delta, curvature))
            scale = curvature / (grad_delta @ grad_delta)
    return point


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of at least ``min_grade``) and ``keep``, without a shuffle.

    ``keep`` is true if the tail probability is at least ``min_probability``. Null or blank texts get null predictions
    and a false ``keep``. A model fitted on no ratings predicts null and sets ``keep`` for every non-blank text.
    Texts are never truncated. Duplicate rows are preserved, and empty input gives empty output. Existing columns
    with the output names are overwritten; all others are preserved.
    """

    def predict(texts: pa.Array) -> tuple:
        features = _extract_features(texts.to_pylist())
        is_blank = np.diff(features.bounds) == 0
        if not len(model.grades):
            return [None] * len(texts), [None] * len(texts), ~is_blank
        tail_probs = model.tails(features.times(model.weights))
        min_grade_prob = tail_probs[:, np.searchsorted(model.grades, min_grade)]
        expected = (-np.diff(tail_probs) * model.grades).sum(axis=1)
        return (
            pa.array(expected, mask=is_blank),
            pa.array(min_grade_prob, mask=is_blank),
            ~is_blank & (min_grade_prob >= min_probability),
        )

    return annotate_texts(docs, text_column, _PREDICTION_SCHEMA, predict)
