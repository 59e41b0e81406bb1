import random
import re
from collections import Counter

import numpy as np
import pytest

from alertctl.llm.decontamination import (
    LeakRules,
    build_benchmark_indexes,
    lcs_length,
    find_leaks,
    find_unsearchable_items,
)
from alertctl.llm.latent import (
    TERM_BITS,
    CosineCeilings,
    ExactCosines,
    TermMatrix,
    Vocabulary,
    compute_idf_weights,
    fit_latent_basis,
    split_passages,
    words_to_terms,
)
from alertctl.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_physical_plan,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string, answer string"
BACKGROUND_TEXTS = [generate_text(seed, 200) for seed in range(1000, 1100)]


def planted(passage, seed=0):
    return f"{generate_text(2000 + seed, 50 + seed)} {passage} {generate_text(3000 + seed, 50)}"


def make_paraphrase(text, keep_positions):
    """Build a synthetic paraphrase by replacing each word whose index modulo 10 is not in ``keep_positions``."""
    replacements = generate_text(7, 1000).split()
    return " ".join(
        word if idx % 10 in keep_positions else replacements[idx]
        for idx, word in enumerate(text.split())
    )


def collect_leaked_item_ids(df):
    return {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in df.collect()
        if row.leaks
    }


def to_dense_matrix(passages, vocabulary):
    rows = np.zeros((len(passages.texts), len(vocabulary.terms)))
    for row, first_block in zip(rows, passages.first_blocks):
        counts = Counter(passages.blocks[first_block : first_block + 2].ravel())
        weights = {
            term: count * vocabulary.weights[term] for term, count in counts.items()
        }
        row[:] = [
            weights.get(term, 0) / np.linalg.norm(list(weights.values()))
            for term in vocabulary.terms
        ]
    return rows


def test_lcs_length_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(200):
        pattern, words = (rng.choices("abcde", k=rng.randrange(80)) for _ in range(2))
        table = np.zeros((len(pattern) + 1, len(words) + 1), int).tolist()
        for i, pattern_word in enumerate(pattern):
            for j, word in enumerate(words):
                table[i + 1][j + 1] = max(
                    table[i][j] + (pattern_word == word),
                    table[i][j + 1],
                    table[i + 1][j],
                )
        assert lcs_length(pattern, words) == table[-1][-1]


def test_passages_overlap_by_half_and_cover_every_word():
    passages = split_passages(
        [generate_text(1, 3), "", generate_text(2, 32), generate_text(3, 49)]
    )
    spans = list(zip(passages.texts, passages.starts, passages.stops))
    assert spans == [(0, 0, 3), (2, 3, 35), (3, 35, 67), (3, 51, 83), (3, 67, 84)]


def test_weights_products_and_basis_match_dense_reference(spark):
    texts = [*BACKGROUND_TEXTS[:20], "", "ka " * 100]
    docs = documents(spark, texts)
    corpus = split_passages(texts)
    queries = split_passages([generate_text(1, 60), generate_text(2, 20)])
    vocabulary = Vocabulary(queries, compute_idf_weights(docs, "text"))
    passage_freq = sum(
        "ka" in " ".join(texts).split()[start:stop]
        for start, stop in zip(corpus.starts, corpus.stops)
    )
    term = split_passages(["ka"]).blocks[0, 0]
    assert vocabulary.weights[term] == pytest.approx(
        np.log((len(corpus.texts) + 32) / (passage_freq + 1))
    )

    dense = to_dense_matrix(corpus, vocabulary)
    sparse = TermMatrix(corpus, vocabulary)
    right, left = (
        np.random.default_rng(0).normal(size=(size, 3)).astype(np.float32)
        for size in dense.shape[::-1]
    )
    assert sparse.times(right) == pytest.approx(dense @ right, abs=1e-4)
    assert sparse.transposed_times(left) == pytest.approx(dense.T @ left, abs=1e-4)

    cosines = dense @ to_dense_matrix(queries, vocabulary).T
    pairs = np.nonzero(np.random.default_rng(1).random(cosines.shape) < 0.4)
    exact = ExactCosines(TermMatrix(queries, vocabulary)).of(
        sparse.sparse_rows(), *pairs
    )
    assert exact == pytest.approx(cosines[pairs], abs=1e-5)

    stacked = np.vstack(
        [
            part / np.linalg.norm(part)
            for part in (dense, to_dense_matrix(queries, vocabulary))
        ]
    )
    basis = fit_latent_basis(docs, "text", queries, vocabulary, rank=12)
    assert basis.T @ basis == pytest.approx(np.eye(12), abs=1e-5)
    assert np.linalg.norm(stacked @ basis) >= 0.95 * np.linalg.norm(
        np.linalg.svd(stacked, compute_uv=False)[:12]
    )


@pytest.mark.parametrize("block_bytes", [1 << 21, 60_000])
def test_detects_copies_at_any_offset_with_more_items_than_dimensions(
    spark, block_bytes
):
    items = [
        (item_id, generate_text(item_id, 15 + item_id % 45), None)
        for item_id in range(500)
    ]
    docs = documents(
        spark,
        [
            *(planted(text.upper(), item_id % 16) for item_id, text, _ in items),
            *BACKGROUND_TEXTS,
        ],
    )
    leaked_ids = collect_leaked_item_ids(
        find_leaks(
            docs, spark.createDataFrame(items, ITEM_SCHEMA), block_bytes=block_bytes
        )
    )
    assert leaked_ids == {item_id: [item_id] for item_id in range(500)}


@pytest.mark.parametrize("items", [1, 600])
def test_cosine_upper_bounds_hold_and_prune_most_pairs_with_many_items(items):
    rng = random.Random(0)
    stopwords = "a an and in of the to".split()
    words = stopwords * 300 + [
        "".join(rng.choices("bcdfgklm", k=8)) for _ in range(6000)
    ]
    texts = [
        " ".join(rng.choices(words, k=rng.randrange(1, 50))) for _ in range(items + 100)
    ]
    weights = np.append(np.full(1 << TERM_BITS, 6), 0).astype(np.float32)
    weights[words_to_terms(split_passages(stopwords).words.hashes)] = 1
    vocabulary = Vocabulary(split_passages(texts[:items]), weights)
    queries, corpus = (
        TermMatrix(split_passages(subset), vocabulary)
        for subset in (texts[:items], texts[-110:])
    )
    rows = corpus.sparse_rows()
    upper_bounds = CosineCeilings(queries).of(rows, np.arange(len(rows[0])))
    cosines = ExactCosines(queries).of(
        rows, *np.indices(upper_bounds.shape).reshape(2, -1)
    )
    assert (
        cosines.max() == pytest.approx(1, abs=1e-5)
        and (cosines <= upper_bounds.ravel()).all()
    )
    assert items == 1 or np.mean(upper_bounds >= LeakRules.min_exact_cosine) < 0.02


def test_verbatim_match_requires_thirteen_words(spark):
    words = [f"term{idx}" for idx in range(60)]
    docs = documents(
        spark,
        [
            *(planted(" ".join(words[20 : 20 + size])) for size in (12, 13)),
            *BACKGROUND_TEXTS,
        ],
    )
    assert collect_leaked_item_ids(
        find_leaks(
            docs, spark.createDataFrame([(1, " ".join(words), None)], ITEM_SCHEMA)
        )
    ) == {1: [1]}


@pytest.mark.parametrize("block_bytes", [1 << 21, 60_000])
def test_detects_verbatim_excerpts_regardless_of_cosine_similarity(spark, block_bytes):
    items = [generate_text(item_id, 60).split() for item_id in range(300)]
    excerpts = [words[item_id % 48 :][:13] for item_id, words in enumerate(items)]
    texts = [
        " ".join(
            [
                generate_text(seed, seed % 37, "zo"),
                *excerpt,
                generate_text(seed + 1, seed % 3 * 40, "zo"),
            ]
        )
        for seed, excerpt in enumerate(excerpts)
    ]
    split_excerpt = [" ".join(excerpts[0][:6]), " ".join(excerpts[0][6:])]
    rows = [
        (item_id, " ".join(words), None)
        for item_id, words in enumerate([*items, items[0]])
    ]
    docs = documents(spark, [*BACKGROUND_TEXTS, *texts, *split_excerpt]).coalesce(1)
    benchmark = spark.createDataFrame(rows, ITEM_SCHEMA)
    leaked_ids = collect_leaked_item_ids(
        find_leaks(docs, benchmark, block_bytes=block_bytes)
    )
    assert leaked_ids == {100 + item_id: [item_id] for item_id in range(300)} | {
        100: [0, 300]
    }


def test_detects_copy_surrounded_by_repeated_word(spark):
    item = generate_text(1, 15)
    docs = documents(
        spark,
        [
            *(
                f"{'spam ' * prefix_length}{item}{' spam' * 60}"
                for prefix_length in range(32, 48)
            ),
            *BACKGROUND_TEXTS,
        ],
    )
    leaked_ids = collect_leaked_item_ids(
        find_leaks(docs, spark.createDataFrame([(1, item, None)], ITEM_SCHEMA))
    )
    assert leaked_ids == dict.fromkeys(range(16), [1])


def test_paraphrase_match_requires_word_order_and_loose_match_requires_answer(spark):
    question = generate_text(1, 30)
    answer = "forty two zorks"
    close = make_paraphrase(question, {0, 1, 2, 4, 5, 7, 8})
    loose = make_paraphrase(question, {0, 1, 4, 5, 8})
    shuffled = " ".join(random.Random(0).sample(question.split(), 30))
    cases = [close, f"{loose}? Answer: {answer}", loose, f"{shuffled} {answer}", answer]
    docs = documents(
        spark,
        [
            *(
                f"{generate_text(5, 48)} {case} {generate_text(6, 50)}"
                for case in cases
            ),
            *BACKGROUND_TEXTS,
        ],
    )
    rows = collect_sorted(
        find_leaks(
            docs,
            spark.createDataFrame([(9, question, answer)], ITEM_SCHEMA),
            answer="answer",
        )
    )
    evidence = {
        row.doc_id: [(leak.overlap, leak.answer_found) for leak in row.leaks]
        for row in rows
        if row.leaks
    }
    assert evidence == {0: [(0.7, False)], 1: [(0.5, True)]}


def compute_lcs_lengths(items: np.ndarray, words: list[str]) -> np.ndarray:
    """Compute the LCS length between ``words`` and each row of 32 word hashes using dynamic programming."""
    row = np.zeros((len(items), 33), np.int8)
    for word in map(hash, words):
        row[:, 1:] = np.maximum.accumulate(
            np.maximum(row[:, 1:], row[:, :-1] + (items == word)), axis=1
        )
    return row[:, -1]


def test_large_benchmark_yields_few_candidates_and_high_paraphrase_recall(spark):
    items = [generate_text(50_000 + item_id, 32).split() for item_id in range(10_000)]
    rng = random.Random(3)
    texts = []
    for seed, words in enumerate(items[:60]):
        replacements = dict(
            zip(rng.sample(range(32), 8 + seed % 5), generate_text(seed, 32).split())
        )
        paraphrase = [replacements.get(idx, word) for idx, word in enumerate(words)]
        texts.append(
            " ".join(
                [
                    generate_text(seed + 100, seed % 16),
                    *paraphrase,
                    generate_text(seed + 200, 16 - seed % 16),
                ]
            )
        )
    benchmark = spark.createDataFrame(
        [(n, " ".join(words), None) for n, words in enumerate(items)], ITEM_SCHEMA
    )
    [index] = build_benchmark_indexes(
        documents(spark, [*texts, *BACKGROUND_TEXTS]), benchmark
    )

    clean_passages = split_passages(BACKGROUND_TEXTS)
    assert len(list(index.candidates(clean_passages, LeakRules()))) < len(
        clean_passages.texts
    )
    item_hashes = np.array([list(map(hash, words)) for words in items])
    leak_mask = (
        np.array([compute_lcs_lengths(item_hashes, text.split()) for text in texts])
        >= 0.6 * 32
    )
    detected_pairs = {
        (n, leak.item_id)
        for n, leaks in enumerate(index.leaks(texts, LeakRules()))
        for leak in leaks
    }
    assert detected_pairs <= set(zip(*np.nonzero(leak_mask))) and len(
        detected_pairs
    ) >= 0.9 * leak_mask.sum() >= 0.9 * len(texts)


def test_detects_copy_in_script_without_spaces(spark):
    item = "一个农场里有鸡和兔共三十五只问各有多少只"
    docs = documents(
        spark,
        [
            f"老师今天出了一道题{item}大家都算不出来",
            "老师今天带大家去农场里看鸡和兔",
            *BACKGROUND_TEXTS,
        ],
    )
    assert collect_leaked_item_ids(
        find_leaks(docs, spark.createDataFrame([(1, item, None)], ITEM_SCHEMA))
    ) == {0: [1]}


def test_too_short_items_are_skipped_and_logged(spark, caplog):
    docs = documents(
        spark, ["It is true that we left early", "True", *BACKGROUND_TEXTS]
    )
    benchmark = spark.createDataFrame(
        [(1, "True", None), (2, "ka ri mo", None), (3, generate_text(1, 20), None)],
        ITEM_SCHEMA,
    )
    assert collect_leaked_item_ids(find_leaks(docs, benchmark)) == {}
    assert "2 of 3 benchmark items" in caplog.text and sorted(
        find_unsearchable_items(docs, benchmark)
    ) == [1, 2]


@pytest.mark.parametrize("block_bytes", [1 << 21, 200_000])
def test_ignores_shared_instruction_but_detects_individual_items(spark, block_bytes):
    instruction = generate_text(0, 40, "zo")
    questions = [
        f"{generate_text(item_id, 2 + item_id % 20)} number{item_id}"
        for item_id in range(1000)
    ]
    benchmark = spark.createDataFrame(
        [
            (n, f"{instruction} {question}", None)
            for n, question in enumerate(questions)
        ],
        ITEM_SCHEMA,
    )
    cases = [
        instruction,
        f"{instruction} {questions[20]}",
        questions[20],
        questions[19],
    ]
    result = find_leaks(
        documents(spark, [*map(planted, cases), *BACKGROUND_TEXTS]),
        benchmark,
        block_bytes=block_bytes,
    )
    assert collect_leaked_item_ids(result) == {1: [20], 3: [19]}


def test_benchmark_contamination_agrees_with_ngram_search(spark, small_data):
    def extract_ngrams(text, size):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(size))))

    items = [row["text"] for row in read_parquet_rows(small_data, "benchmark")]
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(small_data, "documents")
    }
    long_ngrams, short_ngrams = (
        set().union(*(extract_ngrams(item, size) for item in items)) for size in (15, 5)
    )
    result = benchmark_contamination(spark, small_data)
    flagged = {row.doc_id for row in result.collect() if row.contaminated}
    assert (
        set()
        < {
            doc_id
            for doc_id, text in texts.items()
            if extract_ngrams(text, 15) & long_ngrams
        }
        <= flagged
    )
    assert all(extract_ngrams(texts[doc_id], 5) & short_ngrams for doc_id in flagged)
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("block_bytes", [1 << 21, 6000])
def test_handles_edge_case_documents_and_items(strained_spark, block_bytes):
    short = "quark zebra fjord waltz"
    typical = generate_text(1, 25)
    long = generate_text(2, 3000)
    items = [
        (1, short, None),
        (2, typical, ""),
        (2, typical, ""),
        (None, long, None),
        (4, None, "x"),
        (5, "?!", None),
    ]
    excerpt = " ".join(long.split()[1000:1040])
    texts = [
        planted(short),
        *[f"{generate_text(3, 100_000)} {typical}"] * 2,
        planted(f"{typical} {excerpt}"),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(strained_spark, texts), "leaks", "digest", "_digest", "_more"
    )
    benchmark = with_conflicting_columns(
        strained_spark.createDataFrame(items, ITEM_SCHEMA)
    )
    result = find_leaks(docs, benchmark, answer="answer", block_bytes=block_bytes)
    assert result.columns == docs.columns
    assert collect_leaked_item_ids(result) == {0: [1], 1: [2], 2: [2], 3: [None, 2]}


def test_handles_empty_tables(spark):
    assert (
        find_leaks(
            documents(spark, []),
            spark.createDataFrame([(1, "an item", None)], ITEM_SCHEMA),
        ).collect()
        == []
    )
    assert find_leaks(
        documents(spark, ["a text"]), spark.createDataFrame([], ITEM_SCHEMA)
    ).collect() == [(0, "a text", [])]
