import shutil
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from alertctl.llm.encoding import CachedWordEncoder, tokenizer_file
from alertctl.llm.queries import BYTE_TOKENIZER, token_file_index
from alertctl.llm.token_files import (
    TextEncoder,
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def load_reference_encoder(tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def library():
    return load_reference_encoder(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(
        Path(tokenizer_file(BYTE_TOKENIZER)).read_text(encoding="utf-8"), 2
    )


def read_token_ids(spark, token_dir):
    rows = collect_sorted(read_token_files(spark, str(token_dir)), "start")
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("ast1 '.<\n\t\r\x1c\x85\xa0à 　日", max_size=14), min_size=1, max_size=3
    )
)
def test_word_splitting_preserves_token_ids(encoder, library, texts):
    ids, counts = encoder.encode(pa.array(texts))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
    ] == list(map(library, texts))


def test_full_cache_encodes_new_words_without_caching_them():
    encode_counts = Counter()

    def encode_words(words):
        encode_counts.update(words)
        return [np.int32(ord(word)).tobytes() for word in words]

    cached_encoder = CachedWordEncoder(encode_words, capacity=2000)
    for letter in ascii_letters * 2:
        data = np.frombuffer(f"a{letter}".encode(), np.uint8)
        assert cached_encoder.encode(
            data, np.array([0, 2]), np.ones(2, bool)
        ).to_pylist() == [data.tolist()]
    assert (encode_counts["a"], encode_counts["z"]) == (1, 2)


def test_token_file_index_matches_reference_tokenizer(spark, tiny_data, library):
    expected, offset = [], 0
    for row in sorted(
        read_parquet_rows(tiny_data, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = library(row["text"])
        expected.append(
            (
                row["doc_id"],
                offset,
                len(ids),
                zlib.crc32(np.array(ids, "<u4").tobytes()),
            )
        )
        offset += len(ids)
    assert collect_sorted(token_file_index(spark, tiny_data)) == expected


def test_edge_case_rows_round_trip_across_files_and_batches(
    strained_spark, tmp_path, library
):
    long_text = f"{generate_text(1, 100)}\n" * 4000
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -3),
        *[(40, "twice")] * 2,
        (41, long_text),
        (42, "after"),
        (43, "x"),
    ]
    docs_df = documents(
        strained_spark,
        [text for _, text in rows[::-1]],
        doc_id=[doc_id for doc_id, _ in rows[::-1]],
    )
    token_dir = tmp_path / "with space"
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    write_token_files(
        with_conflicting_columns(docs_df, "task"),
        str(token_dir),
        tokenizer_path,
        2,
        16,
        tokens_per_file=50,
    )
    expected = [(doc_id, library(text)) for doc_id, text in rows]
    assert read_token_ids(strained_spark, token_dir) == expected

    manifest = collect_sorted(
        read_manifest(strained_spark, str(token_dir)), "first_sequence"
    )
    assert len(manifest) > 3
    largest = max(manifest, key=lambda entry: entry.n_tokens)
    with pa.memory_map(str(token_dir / largest.file)) as source:
        sequences = TokenFile(source)
        expected_ids = [token_id for _, ids in expected for token_id in ids][
            largest.first_token :
        ][: largest.n_tokens]
        assert len(sequences) == largest.n_sequences
        for index in (0, 40_000, len(sequences) - 1):
            allocated_bytes = pa.total_allocated_bytes()
            ids, mask = sequences[index]
            assert (
                pa.total_allocated_bytes() == allocated_bytes and not ids.flags.owndata
            )
            assert len(ids) == len(mask) == 16
            assert (
                ids[mask.to_pylist()].tolist()
                == expected_ids[16 * index : 16 * index + 16]
            )


def test_supports_other_tokenizers_and_ids_above_16_bits(spark, tmp_path):
    encode = load_reference_encoder("word_bpe_49k.json")
    write_token_files(
        documents(spark, EDGE_CASE_TEXTS),
        str(tmp_path),
        tokenizer_file("word_bpe_49k.json"),
        70_000,
    )
    assert read_token_ids(spark, tmp_path) == list(
        enumerate([*encode(text)[:-1], 70_000] for text in EDGE_CASE_TEXTS)
    )


def test_ignores_uncommitted_files_and_rejects_overwrite(spark, tmp_path, library):
    write_token_files(
        documents(spark, ["kept"]), str(tmp_path), tokenizer_file(BYTE_TOKENIZER), 2
    )
    shutil.copy(
        next(tmp_path.glob("*.arrow")), tmp_path / "tokens-00000-000-lost-attempt.arrow"
    )
    with pytest.raises(AnalysisException):
        write_token_files(
            documents(spark, ["refused"]),
            str(tmp_path),
            tokenizer_file(BYTE_TOKENIZER),
            2,
        )
    assert read_token_ids(spark, tmp_path) == [(0, library("kept"))]


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_file(BYTE_TOKENIZER), 2
    )
    assert read_token_ids(spark, tmp_path) == [] and not list(tmp_path.glob("*.arrow"))
