from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from alertctl.llm.alignment import (
    TokenAligner,
    AlignmentFormatter,
    align_tokens,
    count_pairs,
    with_link_support,
)
from alertctl.llm.encoding import tokenizer_file
from alertctl.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    compute_alignment_digests,
    document_alignments,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_physical_plan,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

TOKENIZER_FILES = tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a space mark ▁ is not spelled back",
    "x" + " " * 70 + "y  ",
    "unspaced" * 3000,
]

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + n): byte
    for n, byte in enumerate(byte for byte in range(256) if byte not in PRINTABLE_BYTES)
}


@cache
def libraries():
    tokenizer = Tokenizer.from_file(TOKENIZER_FILES[0])
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=TOKENIZER_FILES[1])


@cache
def aligner(memo_bytes=1 << 20):
    return TokenAligner(
        *(Path(file).read_bytes() for file in TOKENIZER_FILES), memo_bytes
    )


def brute_force_alignment(text):
    """Return reference token IDs, groups and links by tokenizing the full text and mapping each byte to its token."""
    tokenizer, model = libraries()
    a = tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b = model.encode(text or "")
    a_bytes = [
        bytes(map(CHAR_TO_BYTE.get, tokenizer.id_to_token(token))) for token in a
    ]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b, map(model.id_to_piece, b))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], [], [], []
    a_byte_to_token, b_byte_to_token = (
        [idx for idx, token in enumerate(tokens) for _ in token]
        for tokens in (a_bytes, b_bytes)
    )
    shared_boundaries = set(accumulate(map(len, a_bytes))) & set(
        accumulate(map(len, b_bytes))
    )
    groups = [
        (a_byte_to_token[end - 1] + 1, b_byte_to_token[end - 1] + 1)
        for end in sorted(shared_boundaries)
    ]
    return a, b, groups, sorted(set(zip(a_byte_to_token, b_byte_to_token)))


def format_alignment(a, b, groups, _):
    grouped_ids = (
        (a[a_start:a_end], b[b_start:b_end])
        for (a_start, b_start), (a_end, b_end) in pairwise([(0, 0), *groups])
    )
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in grouped_ids
    )


def brute_force_digests(rows):
    alignments = [brute_force_alignment(text) for _, text in rows]
    pairs_per_doc = [[(a[i], b[j]) for i, j in links] for a, b, _, links in alignments]
    counts = Counter(pair for pairs in pairs_per_doc for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return Counter(
        (
            doc_id,
            *map(len, alignment),
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
            sha256(format_alignment(*alignment).encode()).hexdigest() if pairs else "",
        )
        for (doc_id, _), alignment, pairs in zip(rows, alignments, pairs_per_doc)
    )


def assert_aligned(texts, alignments):
    for text, actual, formatted in zip(
        texts, alignments.to_pylist(), AlignmentFormatter()(alignments), strict=True
    ):
        a, b, _, links = expected = brute_force_alignment(text)
        spans = (
            [tuple(span.values()) for span in actual[name]]
            for name in ("groups", "links")
        )
        assert (actual["a_ids"], actual["b_ids"], *spans) == expected
        assert dict(zip(actual["pairs"], actual["pair_links"])) == Counter(
            a[i] << 32 | b[j] for i, j in links
        )
        assert formatted.as_py().decode() == format_alignment(*expected)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("  \n\t'stdhe.,1é日😀▁\xa0") | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_alignment_matches_byte_level_reference(texts):
    assert_aligned(texts, aligner().align(pa.array(texts)))


def test_windows_are_cached_and_full_cache_does_not_change_results():
    texts = [generate_text(seed, 300) for seed in range(6)]
    large_cache_aligner = aligner(1 << 24)
    for _ in range(2):
        assert_aligned(texts, large_cache_aligner.align(pa.array(texts)))
        assert large_cache_aligner.windows_aligned == len(set(" ".join(texts).split()))
    for text in texts:
        assert_aligned([text], aligner(2000).align(pa.array([text])))


def test_swapping_tokenizers_mirrors_alignment():
    texts = pa.array(TEXTS[1:])
    original = aligner().align(texts)
    swapped = TokenAligner(
        *(Path(file).read_bytes() for file in reversed(TOKENIZER_FILES))
    ).align(texts)
    assert swapped.field("a_ids") == original.field("b_ids")
    assert swapped.field("links").flatten().field("a") == original.field(
        "links"
    ).flatten().field("b")


def test_document_alignments_match_brute_force(spark, tiny_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(tiny_data, "documents")
    ]
    assert Counter(
        map(tuple, document_alignments(spark, tiny_data).collect())
    ) == brute_force_digests(rows)


def test_handles_edge_case_long_and_duplicate_rows(strained_spark):
    rows = [
        *enumerate([*TEXTS, generate_text(1, 150_000)]),
        (3, "one"),
        (None, "one more"),
    ]
    docs = documents(
        strained_spark,
        [text for _, text in rows],
        doc_id=[doc_id for doc_id, _ in rows],
    )
    assert Counter(
        map(tuple, compute_alignment_digests(docs).collect())
    ) == brute_force_digests(rows)


@pytest.mark.parametrize("broadcast_pairs", [0, 40])
def test_pairs_over_broadcast_limit_are_joined_with_same_results(
    strained_spark, broadcast_pairs
):
    texts = [
        generate_text(seed, 60, language)
        for seed in range(12)
        for language in ("ka", "zo")
    ]
    docs = with_conflicting_columns(
        documents(strained_spark, texts),
        "alignment",
        "row",
        "pair",
        "place",
        "n_best",
        "links",
    )
    aligned = align_tokens(docs, *TOKENIZER_FILES)
    assert "Exchange" not in get_physical_plan(aligned)
    rows = collect_sorted(with_link_support(aligned, broadcast_pairs))
    expected = sorted(brute_force_digests(list(enumerate(texts))))
    assert [(row.n_best, row.count_sum) for row in rows] == [
        digest[5:7] for digest in expected
    ]
    assert {
        row[name]
        for row in rows
        for name in ("alignment", "row", "pair", "place", "a.b")
    } == {"extra"}


def test_tied_pairs_are_all_marked_best(spark):
    pairs_per_doc = [[(1, 5), (1, 6)], [(1, 5), (1, 6), (1, 7), (2, 7)]]
    aligned = spark.createDataFrame(
        [([a << 32 | b for a, b in pairs],) for pairs in pairs_per_doc],
        "pairs array<bigint>",
    )
    pair_counts = count_pairs(aligned).select("a_id", "b_id", "documents", "is_best")
    assert sorted(pair_counts.collect()) == [
        (1, 5, 2, True),
        (1, 6, 2, True),
        (1, 7, 1, False),
        (2, 7, 1, True),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_tokens(spark, texts):
    assert collect_sorted(compute_alignment_digests(documents(spark, texts))) == [
        (n, 0, 0, 0, 0, 0, 0, "") for n in range(len(texts))
    ]
