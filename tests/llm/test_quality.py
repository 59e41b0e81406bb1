import math
import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from alertctl.llm.quality import (
    FEATURE_BITS,
    QualityModel,
    fit_quality_model,
    grade_documents,
    ordinal_loss,
)
from alertctl.llm.queries import document_grades, grade_with_labels, read_corpus_table
from alertctl.llm.words import HASH_MULTIPLIER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)

RATING_SCHEMA = "doc_id bigint, grade double"


def generate_graded_text(seed, grade):
    """Generate synthetic text whose spam rate rises by 20 percentage points per grade below 5."""
    rng = random.Random(seed)
    return " ".join(
        "BUY!!" if rng.random() < (5 - grade) / 5 else word
        for word in generate_text(seed, 200).split()
    )


def bucket(key: int) -> int:
    """Map a key to a feature bucket using the top bits of the SplitMix64 finalizer."""
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        key %= 1 << 64
        key = (key ^ key >> shift) * multiplier
    return key >> 64 - FEATURE_BITS


def reference_features(text: str) -> list[tuple[int, float]]:
    """Compute (bucket, value) for each distinct word, stem and token shape without vectorization."""

    def get_char_class(character: str) -> int:
        return ord(
            "0"
            if character.isdigit()
            else "aA"[character.isupper()] if character.isalpha() else character
        )

    def hash_stem(word: str) -> int:
        return reduce(
            lambda acc, char: acc * HASH_MULTIPLIER + ord(char),
            word[:4].ljust(4, "\0"),
            1,
        )

    words = re.findall(r"[^\W_]+", text.lower())
    tokens = text.split()
    feature_groups = (
        [
            sum(
                ord(char) * HASH_MULTIPLIER**position
                for position, char in enumerate(word, 1)
            )
            for word in words
        ],
        list(map(hash_stem, words)),
        [
            (token == prev) << 42
            | get_char_class(token[0]) << 21
            | get_char_class(token[-1])
            for prev, token in zip(["", *tokens], tokens)
        ],
    )
    return [
        (key, math.sqrt(count / len(keys)))
        for keys in feature_groups
        for key, count in Counter(map(bucket, keys)).items()
    ]


def test_grades_match_reference_implementation(spark):
    texts = [
        *(generate_graded_text(seed, 1 + seed % 5) for seed in range(20)),
        "Zö GRÄ, 12.5% a_b a_b (日本語)",
        "?!",
        "x",
    ]
    weights = np.random.default_rng(0).normal(size=1 << FEATURE_BITS)
    model = QualityModel(np.array([1.0, 2.0, 5.0]), np.array([-0.5, 1.0]), weights)
    for row in grade_documents(documents(spark, texts), model, min_grade=2).collect():
        score = sum(weights[key] * value for key, value in reference_features(row.text))
        p_at_least_2, p_at_least_5 = (
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        )
        assert row[2:] == pytest.approx(
            (1 + p_at_least_2 + 3 * p_at_least_5, p_at_least_2, p_at_least_2 >= 0.5),
            abs=1e-5,
        )


def test_ordinal_loss_and_gradients_match_reference_implementation():
    rng = np.random.default_rng(0)
    params = np.concatenate([rng.normal(size=12), [-1.0, 0.2, 1.5]])
    levels = np.arange(12) % 4

    def reference_loss(params):
        tail_probs = 1 / (1 + np.exp(params[12:] - params[:12, None]))
        return -np.log(
            -np.diff(tail_probs, prepend=1, append=0)[np.arange(12), levels]
        ).sum()

    loss, *gradients = ordinal_loss(params[:12], params[12:], levels)
    numerical_gradients = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(15)
    ]
    assert loss == pytest.approx(reference_loss(params))
    assert np.concatenate(gradients) == pytest.approx(numerical_gradients, abs=1e-6)


def test_model_learns_five_ordered_grades_regardless_of_partitioning(spark):
    grades = [1.0 + doc_id % 5 for doc_id in range(500)]
    docs = documents(
        spark,
        [generate_graded_text(doc_id, grade) for doc_id, grade in enumerate(grades)],
    )
    ratings = spark.createDataFrame(enumerate(grades[:400]), RATING_SCHEMA)
    model = fit_quality_model(docs, ratings, max_ratings=300)
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )
    assert np.array_equal(
        fit_quality_model(docs.repartition(5), ratings, max_ratings=300).weights,
        model.weights,
    )

    holdout_rows = collect_sorted(grade_documents(docs, model, min_grade=4))[400:]
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in holdout_rows])
        < 0.25
    )
    assert (
        np.mean([row.keep == (grades[row.doc_id] >= 4) for row in holdout_rows]) >= 0.95
    )
    assert all(row.keep == (row.tail_probability >= 0.5) for row in holdout_rows)


def test_training_sample_respects_feature_value_limit(spark):
    docs = documents(spark, [f"word{doc_id}" for doc_id in range(40)])
    ratings = spark.createDataFrame(
        [(doc_id, float(doc_id)) for doc_id in range(40)], RATING_SCHEMA
    )
    assert len(fit_quality_model(docs, ratings, max_values=3 * 7 + 2).grades) == 7


def test_filters_low_quality_and_toxic_documents_from_holdout_set(spark, medium_data):
    docs, labels = (
        read_corpus_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    graded_df = grade_with_labels(docs, labels.filter("doc_id % 4 != 0")).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    category = (
        when(col("quality") == 0, "junk")
        .when(col("toxic") == 1, "toxic")
        .otherwise("clean")
    )
    retention_rates = dict(
        graded_df.groupBy(category).agg(avg(col("keep").cast("int"))).collect()
    )
    assert (
        retention_rates["clean"] >= 0.99
        and retention_rates["junk"] <= 0.03
        and retention_rates["toxic"] <= 0.1
    )


def test_every_document_is_graded(spark, tiny_data):
    rows = document_grades(spark, tiny_data).collect()
    assert len(rows) == read_corpus_table(spark, tiny_data, "documents").count()
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade + 1e-12 <= 2 + 1e-9
        for row in rows
    )


def test_handles_edge_case_documents_and_ratings(any_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_graded_text(seed, 1 + 4 * (seed % 2)) for seed in range(40)),
        *[generate_text(1, 100_000)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(any_spark, texts, doc_id=range(-len(EDGE_CASE_TEXTS), 42)),
        "keep",
        "grade",
        "values",
    )
    edge_case_ratings = [(0, 0.0), (None, 7.0), (3, None), (999, 8.0), (-11, 0.0)]
    ratings = any_spark.createDataFrame(
        [(seed, float(seed % 2)) for seed in range(40)] + edge_case_ratings,
        RATING_SCHEMA,
    )
    model = fit_quality_model(
        docs.union(docs.limit(15)), with_conflicting_columns(ratings, "text")
    )
    rows = collect_sorted(grade_documents(docs, model, min_grade=1))
    assert model.grades.tolist() == [0, 1]
    assert [
        (row.expected_grade, row.tail_probability, row.keep) for row in rows[:3]
    ] == [(None, None, False)] * 3
    assert all(0 <= row.expected_grade <= 1 for row in rows[3:])
    assert rows[-1].keep and rows[-1].expected_grade == rows[-2].expected_grade


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, True)), ([(0, 2.0)], (2.0, 0.0, False))]
)
def test_handles_fewer_than_two_distinct_grades(spark, ratings, expected):
    docs = documents(spark, ["some text"])
    model = fit_quality_model(docs, spark.createDataFrame(ratings, RATING_SCHEMA))
    assert grade_documents(docs, model, min_grade=3).first()[2:] == expected
    assert grade_documents(documents(spark, []), model, min_grade=3).collect() == []
