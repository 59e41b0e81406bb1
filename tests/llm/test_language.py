import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from alertctl.llm.language import fit_language_models, identify_language, upper_quantile
from alertctl.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    documents,
    get_physical_plan,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

LABELLED_TEXTS = [
    (generate_text(seed, 40, language), language)
    for seed in range(60)
    for language in SYLLABLES
]


def make_training_documents(spark):
    rows = [
        *LABELLED_TEXTS,
        ("qqq xxx", None),
        (None, "none"),
        ("123", "digits"),
        ("", "ka"),
    ]
    return with_conflicting_columns(
        documents(spark, [text for text, _ in rows], lang=[lang for _, lang in rows]),
        "gram",
        "bits",
    )


@pytest.fixture(scope="module")
def models(spark):
    return fit_language_models(make_training_documents(spark), order=3)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def trigrams(text):
    padded = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_probability(counts, ngram, alphabet_size):
    if not ngram:
        return 1 / alphabet_size
    backoff_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:], alphabet_size
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    return (
        max(counts[ngram] - 0.75, 0) + 0.75 * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def test_cross_entropies_match_kneser_ney_reference(models):
    alphabet_size = len(set("".join(text for text, _ in LABELLED_TEXTS))) + 1
    text = "Karimo, zödorf 12 quux!"
    for language, cross_entropy in zip(
        models.languages, models.cross_entropies(["", text])[0][1], strict=True
    ):
        counts = Counter(
            ngram
            for text, label in LABELLED_TEXTS
            if label == language
            for ngram in trigrams(text)
        )
        assert cross_entropy == pytest.approx(
            np.mean(
                [
                    -math.log2(reference_probability(counts, ngram, alphabet_size))
                    for ngram in trigrams(text)
                ]
            )
        )


def test_probabilities_sum_to_one_and_models_predict_language(models):
    letters = sorted(set("".join(text for text, _ in LABELLED_TEXTS)))
    for context in ("ka", " z", "qq"):
        ngrams = np.array(
            [list(map(ord, context + letter)) for letter in [*letters, "ж"]], np.uint32
        )
        assert [sum(probs) for probs in models.probabilities(ngrams)] == pytest.approx(
            [1, 1]
        )
    cross_entropies, _ = models.cross_entropies(
        [generate_text(99, 30, language) for language in SYLLABLES]
    )
    assert cross_entropies.argmin(axis=1).tolist() == [0, 1]


def assert_same_predictions(actual, expected):
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        ]


def weights(loaded_models):
    return sum(
        len(values)
        for table in (*loaded_models.shares, *loaded_models.backoffs)
        for values in table.values
    )


def max_weights_per_block(stored_models):
    return max(weights(stored_models.loaded(block)) for block in stored_models.blocks)


def written(seed, num_words, script):
    """Generate text in a synthetic language by shifting letters into a code point range unique to ``script``."""
    return re.sub(
        r"\w",
        lambda match: chr(0x20000 + 128 * script + ord(match[0])),
        generate_text(seed, num_words),
    )


@pytest.mark.parametrize("max_weights", [800, 400])
def test_sharded_models_match_unsharded_predictions(
    strained_spark, models, max_weights
):
    sharded = fit_language_models(
        make_training_documents(strained_spark), order=3, max_weights=max_weights
    )
    texts = [
        *(generate_text(99, 30, language) for language in SYLLABLES),
        *EDGE_CASE_TEXTS,
    ] * 2
    docs = with_conflicting_columns(
        documents(strained_spark, texts), "score", "digest", "_digest", "_judged"
    )
    actual, expected = (
        identify_language(docs, model_set) for model_set in (sharded, models)
    )
    assert actual.columns == expected.columns
    assert_same_predictions(collect_sorted(actual), collect_sorted(expected))
    assert sharded.limits == pytest.approx(models.limits)
    assert max_weights_per_block(sharded) <= max_weights


def test_sharding_preserves_low_resource_language_model(spark):
    rows = [
        (written(seed, 200, script), f"large{script}")
        for script in range(11)
        for seed in range(30)
    ]
    rows += [(generate_text(seed, 5, "zo"), "small") for seed in range(8)]
    training_docs = documents(
        spark, [text for text, _ in rows], lang=[lang for _, lang in rows]
    )
    unsharded = fit_language_models(training_docs, order=3)
    sharded = fit_language_models(training_docs, order=3, max_weights=2000)
    docs = documents(
        spark,
        [
            generate_text(99, 30, "zo"),
            *(written(99, 30, script) for script in range(11)),
        ],
    )
    predictions = collect_sorted(identify_language(docs, sharded))
    assert [row.lang_pred for row in predictions] == [
        "small",
        *(f"large{script}" for script in range(11)),
    ]
    assert not any(row.rejected for row in predictions)
    assert_same_predictions(
        predictions, collect_sorted(identify_language(docs, unsharded))
    )
    assert max_weights_per_block(sharded) <= 2000 < weights(unsharded)


def test_scoring_100_languages_matches_reference_without_shuffle(spark):
    training_texts = {
        f"{script:03}": written(script, 300, script) for script in range(100)
    }
    fitted_models = fit_language_models(
        documents(spark, [*training_texts.values()], lang=[*training_texts]),
        order=3,
        max_weights=60_000,
    )
    texts = [written(999, 8, script) for script in range(100)]
    alphabet_size = len(set("".join(training_texts.values()))) + 1
    predictions = identify_language(documents(spark, texts), fitted_models)
    assert "Exchange" not in get_physical_plan(predictions)
    for (language, training_text), row in zip(
        training_texts.items(), collect_sorted(predictions), strict=True
    ):
        counts = Counter(trigrams(training_text))
        cross_entropy = np.mean(
            [
                -math.log2(reference_probability(counts, ngram, alphabet_size))
                for ngram in trigrams(row.text)
            ]
        )
        assert (row.lang_pred, row.cross_entropy) == (
            language,
            pytest.approx(cross_entropy),
        )


def test_accepts_known_languages_and_rejects_unknown(spark, models):
    known = [
        (generate_text(seed, 30, language).title(), language)
        for seed in range(100, 120)
        for language in SYLLABLES
    ]
    unknown = [
        "The quick brown fox jumps over the lazy dog",
        "Съешь ещё этих мягких булок",
        "xq jx qwy hjq xxy",
    ]
    rows = collect_sorted(
        identify_language(
            documents(spark, [*(text for text, _ in known), *unknown]), models
        )
    )
    assert [(row.lang_pred, row.rejected) for row in rows[:-3]] == [
        (language, False) for _, language in known
    ]
    assert all(row.score > 0.9 for row in rows[:-3])
    assert all(
        row.rejected and row.score < 0.5 and row.lang_pred in SYLLABLES
        for row in rows[-3:]
    )


def test_handles_edge_case_rows(any_spark, models):
    texts = [
        *EDGE_CASE_TEXTS,
        "́ ½",
        *[generate_text(1, 100) + generate_text(2, 100_000, "zo")] * 2,
    ]
    rows = collect_sorted(
        identify_language(
            with_conflicting_columns(documents(any_spark, texts), "score", "lang_pred"),
            models,
        )
    )
    for text, row in zip(texts, rows, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.cross_entropy, row.rejected) == (
                "und",
                0,
                None,
                True,
            )
    assert rows[-1].lang_pred == "zo" and rows[-1][1:] == rows[-2][1:]


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, ["same text"] * 2, lang=["b", "a"])
    assert {
        row.lang_pred
        for row in identify_language(docs, fit_language_models(docs)).collect()
    } == {"a"}


def test_untrained_models_predict_undetermined(spark):
    empty_docs = documents(spark, [], lang=[])
    untrained = fit_language_models(empty_docs)
    assert identify_language(empty_docs, untrained).collect() == []
    assert identify_language(documents(spark, ["text"]), untrained).first()[2:] == (
        "und",
        0,
        None,
        True,
    )


def test_held_out_accuracy_on_corpus(spark, small_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(small_data, "documents")
    }
    rows = collect_sorted(document_languages(spark, small_data))
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(labels)
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )
    assert np.mean([row.rejected for row in rows if row.held_out]) <= 0.01


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = ["leaked" if is_held_out(doc_id) else "ka" for doc_id in range(20)]
    texts = [
        generate_text(seed, 20, "ka" if label == "ka" else "zo")
        for seed, label in enumerate(labels)
    ]
    documents(spark, texts, lang=labels).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert "leaked" in labels
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"ka"}


@pytest.mark.parametrize("partitions", [1, 33])
@pytest.mark.parametrize("above", [0, 50])
def test_upper_quantile_is_exact_regardless_of_partitioning(spark, partitions, above):
    bits = np.random.default_rng(0).lognormal(0.7, 0.2, 50_500)
    df = spark.createDataFrame(pa.table({"bits": [*bits, None]})).repartition(
        partitions
    )
    threshold = df.agg(upper_quantile("bits", above / 50_000)).first()[0]
    assert threshold == math.ceil(np.sort(bits)[-above - 1] * 256) / 256
