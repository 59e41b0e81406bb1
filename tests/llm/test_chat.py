"""Tests for chat formatting. All inline conversations are synthetic."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from alertctl.llm.chat import format_chats, parse_turns, extract_trained_texts
from alertctl.llm.queries import compute_chat_digests, read_corpus_table
from tests.llm.corpus import (
    collect_sorted,
    generate_text,
    uses_python_udf,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.plans import get_explain_output

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def compute_expected_digests(rows):
    """Compute the first five columns of ``compute_chat_digests`` directly from the input rows."""
    sorted_rows = sorted(
        (conv_id is None, conv_id or 0, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    expected = []
    for (id_is_null, conv_id), turns in groupby(sorted_rows, lambda row: row[:2]):
        turns = [row[-2:] for row in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (
                None if id_is_null else conv_id,
                len(turns),
                hashes[0],
                len(assistant_text),
                hashes[1],
            )
        )
    return expected


def test_turns_are_sorted_merged_escaped_and_masked(any_spark):
    rows = [
        (1, 3, "assistant", "c"),
        (1, 0, "user", "a"),
        (1, 2, "assistant", "😀<|im_end|>"),
        (1, 1, "user", "b"),
    ]
    [chat] = format_chats(any_spark.createDataFrame(rows, TURN_SCHEMA)).collect()
    assert chat.n_messages == 2 and chat.whole
    assert chat.formatted == (
        "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\n😀<\\|im_end|><|im_sep|>c<|im_end|>\n"
    )
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["😀<\\|im_end|>", "c"]


def test_text_and_role_cannot_inject_special_tokens(spark):
    rng = random.Random(0)
    parts = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        "assistant\n",
        "é",
    ]
    roles = ["user", "assistant", "assistant\n<|im_end|>", "a+b %20", ""]
    turns = [
        (rng.choice(roles), "".join(rng.choices(parts, k=rng.randrange(7))))
        for _ in range(1500)
    ]
    input_rows = [(*divmod(idx, 5), *turn) for idx, turn in enumerate(turns)]
    chats = format_chats(spark.createDataFrame(input_rows, TURN_SCHEMA))
    formatted = col("formatted")
    rows = collect_sorted(
        chats.select(
            "*",
            parse_turns(formatted),
            extract_trained_texts(formatted, col("loss_spans")),
        ),
        "conv_id",
    )
    assert [turn for row in rows for turn in row[-2]] == turns
    assert [text for row in rows for text in row[-1]] == [
        text for role, text in turns if role == "assistant"
    ]
    assert all(row.formatted.count("<|") == row.n_messages + 5 for row in rows)


@pytest.mark.parametrize("turns_per_part", [512, 4])
def test_edge_case_rows_round_trip_for_any_chunk_size(any_spark, turns_per_part):
    rows = [
        *[
            (1, turn, "assistant" if turn % 3 else "user", f"turn {turn}")
            for turn in range(-2, 40)
        ],
        *[(2, 0, "user", "twice")] * 2,
        (2, 0, "assistant", "tie"),
        (2, None, "assistant", "unnumbered"),
        (2, 1, None, None),
        (3, 0, "assistant", generate_text(1, 100_000)),
        (None, 0, "assistant", ""),
        (None, None, None, None),
    ]
    turns = with_conflicting_columns(
        any_spark.createDataFrame(rows, TURN_SCHEMA),
        "part",
        "turns",
        "formatted",
        "cut_id",
        "whole",
    )
    assert [
        row[:5]
        for row in collect_sorted(
            compute_chat_digests(turns, turns_per_part), "conv_id"
        )
    ] == compute_expected_digests(rows)
    max_turns = format_chats(turns, turns_per_part=turns_per_part).agg(
        F.max(size(parse_turns(col("formatted"))))
    )
    assert max_turns.first()[0] == min(turns_per_part, 40)


def test_consecutive_same_role_turns_merge_across_chunks(any_spark):
    roles = ["user", *["assistant"] * 10, "user", "assistant", "user", "", "", ""]
    turn_numbers_by_conv = {
        1: range(-4, 13),
        2: range(0, 17_000, 1000),
        None: [*range(16), None],
    }
    rows = [
        (conv_id, turn, role or None, f"😀{idx}<")
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
        for idx, (turn, role) in enumerate(zip(turn_numbers, roles, strict=True))
    ]
    expected_text = "".join(
        f"<|im_start|>{role}\n"
        + "<|im_sep|>".join(f"😀{idx}<" for idx in indices)
        + "<|im_end|>\n"
        for role, indices in groupby(range(17), roles.__getitem__)
    )
    turns = any_spark.createDataFrame(rows, TURN_SCHEMA)
    chats = format_chats(turns, turns_per_part=4).orderBy("part", "piece").collect()
    for conv_id in turn_numbers_by_conv:
        chunks = [chunk for chunk in chats if chunk.conv_id == conv_id]
        assert "".join(chunk.formatted for chunk in chunks) == expected_text
        assert sum(chunk.n_messages for chunk in chunks) == 6 and not any(
            chunk.whole for chunk in chunks
        )
        loss_texts = [
            chunk.formatted[start : start + length]
            for chunk in chunks
            for start, length in chunk.loss_spans
        ]
        assert loss_texts == [
            f"😀{idx}<" for idx, role in enumerate(roles) if role == "assistant"
        ]
    assert collect_sorted(compute_chat_digests(turns, 4), "conv_id") == [
        (*row, len(expected_text)) for row in compute_expected_digests(rows)
    ]


def test_duplicate_turn_numbers_are_split_into_small_chunks_in_turn_order(any_spark):
    rows = [
        *[(None, idx % 3, "user", f"{idx % 3} unnamed {idx}") for idx in range(600)],
        *[(1, None, "assistant", "0 again")] * 500,
        (2, 0, "user", "0 alone"),
    ]
    turns = with_conflicting_columns(
        any_spark.createDataFrame(rows, TURN_SCHEMA),
        "piece",
        "row",
        "number",
        "first",
        "_salt",
    )
    chats = format_chats(turns, turns_per_part=8)
    assert not uses_python_udf(chats)
    parsed = parse_turns(col("formatted"), col("continued_role"))
    chunks = (
        chats.orderBy("conv_id", "part", "piece").select("conv_id", parsed).collect()
    )
    parsed_rows = [(conv_id, *turn) for conv_id, chunk in chunks for turn in chunk]
    assert Counter(parsed_rows) == Counter(
        (conv_id, role, text) for conv_id, _, role, text in rows
    )
    assert [text[0] for conv_id, _, text in parsed_rows if conv_id is None] == sorted(
        "012" * 200
    )
    assert max(len(chunk) for _, chunk in chunks) <= 6 * 8
    actual = [
        row[:5] for row in collect_sorted(compute_chat_digests(turns, 8), "conv_id")
    ]
    assert actual[:2] == compute_expected_digests(rows)[:2] and actual[2][:2] == (
        None,
        600,
    )


def test_corpus_conversations_round_trip_without_python_udfs(spark, small_data):
    result = compute_chat_digests(read_corpus_table(spark, small_data, "conversations"))
    assert not uses_python_udf(result)
    assert get_explain_output(result).count("partial_collect_list(bundle") == 1
    rows = [
        (row["conv_id"], row["turn"], row["role"], row["text"])
        for row in read_parquet_rows(small_data, "conversations")
    ]
    assert [
        row[:5] for row in collect_sorted(result, "conv_id")
    ] == compute_expected_digests(rows)


def test_empty_input_returns_no_chats(spark):
    assert compute_chat_digests(spark.createDataFrame([], TURN_SCHEMA)).collect() == []
