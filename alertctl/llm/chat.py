"""Chat formatting using only native Spark expressions.

The message format is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are merged into
one message, separated by ``<|im_sep|>``. All three markers begin with ``<|``, so within a text ``<|`` is escaped as
``<\\|``, ``<\\|`` as ``<\\\\|``, and so on. This prevents marker injection and lets every text round-trip exactly.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    instr,
    lag,
    lead,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from alertctl.llm.columns import sanitize_text
from alertctl.operators.skew import find_hot_keys, salted_join
from alertctl.scratch import materialize_as_table

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

TURNS_PER_PART = 512

_PIECE_KEY = ("conv_id", "part", "piece")
_MESSAGES_TYPE = "array<struct<role:string,texts:array<string>>>"
_SPANS_TYPE = "array<struct<start:int,length:int>>"


def format_chats(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build training texts from rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``piece``, ``n_messages``, ``formatted`` and ``loss_spans``: the zero-based ``start``
    and ``length`` in code points of every ``trained_role`` text. A new ``part`` starts every ``turns_per_part`` turn
    numbers. If duplicate turn numbers give a part more rows than that, it is split into ``piece``s of about that size.
    This distributes arbitrarily long conversations across tasks without truncating them.

    Concatenating a conversation's pieces gives its full formatted text. If a message spans a boundary, the earlier
    piece has no end marker, and the later one begins with a separator and records the role in ``continued_role``,
    which is otherwise null. A message is counted in the piece where it begins. ``whole`` flags an unsplit conversation.

    A null text or role is treated as empty, and a null ``conv_id`` as a regular conversation. Rows with a null turn
    number form the last part. Tied rows are assigned to pieces by hash and sorted within each by role and text.
    Duplicate rows are kept, and texts are never truncated. Empty input returns an empty DataFrame.
    """
    assigned = _assign_pieces(turns, turns_per_part)
    bundles = assigned.select(*_PIECE_KEY, struct("row", "copies").alias("bundle"))
    # Union and group the boundary metadata with the turns, since a join could shuffle the texts a second time.
    pieces = bundles.unionByName(
        _compute_piece_boundaries(assigned), allowMissingColumns=True
    ).groupBy(*_PIECE_KEY)
    collected = pieces.agg(
        sort_array(collect_list("bundle")).alias("bundles"),
        F.max("continued_role").alias("continued_role"),
        (count_if("goes_on") > 0).alias("goes_on"),
        (count_if("is_cut") == 0).alias("whole"),
    )
    expanded_turns = flatten(
        transform("bundles", lambda bundle: array_repeat(bundle.row, bundle.copies))
    )
    messages = col("messages")
    is_continuation = col("continued_role").isNotNull()
    return collected.withColumn("messages", _merged(expanded_turns)).select(
        *_PIECE_KEY,
        (size(messages) - is_continuation.cast("int")).alias("n_messages"),
        _render_messages(messages, is_continuation, col("goes_on")).alias("formatted"),
        _loss_spans(messages, is_continuation, trained_role).alias("loss_spans"),
        "continued_role",
        "whole",
    )


def turn_part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the conversation part that contains a row's ``turn``."""
    return coalesce(floor(col("turn") / turns_per_part), lit((1 << 63) - 1))


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse formatted text back into an array of ``role`` and ``text`` structs, splitting merged turns.

    Turns before a piece's first header get ``continued_role``, or a null role if it is not provided.
    """

    def parse_message(message: Column) -> Column:
        is_continuation = message.startswith(SEPARATOR)
        role = when(is_continuation, continued_role).otherwise(
            url_decode(substring_index(message, "\n", 1))
        )
        prefix_length = when(is_continuation, len(SEPARATOR)).otherwise(
            instr(message, "\n")
        )
        body = substring_index(substr(message, prefix_length + 1), END, 1)
        texts = F.split(body, re.escape(SEPARATOR))
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    messages = F.filter(
        F.split(formatted, re.escape(START)), lambda message: message != ""
    )
    return flatten(transform(messages, parse_message))


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span.start + 1, span["length"])),
    )


def escape(text: Column) -> Column:
    """Escape ``text`` by adding a backslash wherever ``<`` and ``|`` are separated by zero or more backslashes."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _assign_pieces(turns: DataFrame, piece_size: int) -> DataFrame:
    """Assign each ``row`` a ``conv_id``, ``part`` and ``piece``, with a ``copies`` count of at most ``piece_size``."""
    df = turns.select(
        "conv_id",
        turn_part_index(piece_size).alias("part"),
        struct("conv_id", "turn").alias("number"),
        struct(
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
        ).alias("row"),
    )
    oversized = _count_turns_in_oversized_parts(df, piece_size)
    hot = find_hot_keys(df, ["number"])
    unsplit = salted_join(df, oversized, ["number"], hot, "left_anti")
    counts = (
        salted_join(df, oversized, ["number"], hot)
        .groupBy("conv_id", "part", "row", "before", "sharing")
        .count()
    )
    bundles = counts.withColumn(
        "first", explode(sequence(lit(0), col("count") - 1, lit(piece_size)))
    )
    pos = col("before") + pmod(xxhash64("row", "first"), "sharing")
    copies = least(col("count") - col("first"), lit(piece_size)).cast("int")
    split = bundles.select(
        "conv_id",
        "part",
        floor(pos / piece_size).alias("piece"),
        "row",
        copies.alias("copies"),
    )
    return split.union(unsplit.select("conv_id", "part", lit(0), "row", lit(1)))


def _count_turns_in_oversized_parts(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the row count (``sharing``) and offset (``before``) of each ``number`` in parts exceeding ``max_rows``."""
    part_window = Window.partitionBy("conv_id", "part")
    turn_counts = df.groupBy("conv_id", "part", "number").agg(
        count("*").alias("sharing")
    )
    offset = F.sum("sharing").over(part_window.orderBy("number")) - col("sharing")
    with_offsets = turn_counts.withColumns(
        {"before": offset, "total": F.sum("sharing").over(part_window)}
    )
    return materialize_as_table(
        with_offsets.filter(col("total") > max_rows).select(
            "number", "before", "sharing"
        )
    )


def _compute_piece_boundaries(assigned: DataFrame) -> DataFrame:
    """For each piece of a split conversation, return its ``continued_role`` and whether its last message continues."""
    turn = struct("row.turn", "row.role")
    window = Window.partitionBy("conv_id").orderBy("part", "piece")
    boundary_roles = assigned.groupBy(*_PIECE_KEY).agg(
        F.min(turn).role.alias("first"), F.max(turn).role.alias("last")
    )
    boundaries = boundary_roles.select(
        *_PIECE_KEY,
        when(lag("last").over(window) == col("first"), col("first")).alias(
            "continued_role"
        ),
        (lead("first").over(window) == col("last")).alias("goes_on"),
        (count("*").over(window.rowsBetween(-1, 1)) > 1).alias("is_cut"),
    )
    return materialize_as_table(boundaries.filter("is_cut"))


def _render_header(message: Column) -> Column:
    return concat(lit(START), url_encode(message.role), lit("\n"))


def _render_messages(
    messages: Column, is_continuation: Column, continues_in_next: Column
) -> Column:
    def render(message: Column, index: Column) -> Column:
        prefix = when(is_continuation & (index == 0), SEPARATOR).otherwise(
            _render_header(message)
        )
        suffix = when(continues_in_next & (index == size(messages) - 1), "").otherwise(
            END
        )
        return concat(prefix, array_join(message.texts, SEPARATOR), suffix)

    return array_join(transform(messages, render), "")


def _merged(turns: Column) -> Column:
    """Merge consecutive turns with the same role into one message with a ``role`` and escaped ``texts``."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def to_message(texts: Column) -> Column:
            return struct(turn.role.alias("role"), texts.alias("texts"))

        last = try_element_at(messages, lit(-1))
        text = escape(turn.text)
        preceding = F.slice(messages, 1, size(messages) - 1)
        merged = array_append(preceding, to_message(array_append(last.texts, text)))
        return when(last.role == turn.role, merged).otherwise(
            array_append(messages, to_message(array(text)))
        )

    return aggregate(turns, array().cast(_MESSAGES_TYPE), append_turn)


def _loss_spans(messages: Column, is_continuation: Column, trained_role: str) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def scan_message(state: Column, message: Column) -> Column:
        def scan_text(acc: Column, text: Column) -> Column:
            span = struct(acc.position.alias("start"), length(text).alias("length"))
            spans = when(
                message.role == trained_role, array_append(acc.spans, span)
            ).otherwise(acc.spans)
            return make_state(acc.position + length(text) + len(SEPARATOR), spans)

        start = make_state(
            state.position + length(_render_header(message)), state.spans
        )
        return aggregate(
            message.texts,
            start,
            scan_text,
            lambda acc: make_state(acc.position - len(SEPARATOR) + len(END), acc.spans),
        )

    offset = when(
        is_continuation, len(SEPARATOR) - length(_render_header(messages[0]))
    ).otherwise(0)
    return aggregate(
        messages,
        make_state(offset, array().cast(_SPANS_TYPE)),
        scan_message,
        lambda acc: acc.spans,
    )
