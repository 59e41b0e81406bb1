"""SentencePiece encoding and decoding, using a Viterbi search that reuses states across common word prefixes.

The distinct space-marked words in a batch of texts are sorted, which is equivalent to a depth-first traversal of
their trie. The stack holds one forward state per character, so only the suffix after the shared prefix is computed.

In a unigram model any piece may follow any other, and the highest-scoring path is chosen. BPE scores are merge ranks,
so maximising their sum does not reproduce BPE. The BPE lattice therefore allows a transition only if merging the two
pieces' concatenated text yields the same two pieces (Berglund and van der Merwe, 2023). This leaves exactly one
path, which is the model's BPE encoding.
"""

import re
from collections.abc import Iterator
from math import inf
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from alertctl.llm.encoding import ENCODING_SLICE_BYTES, CachedWordEncoder
from alertctl.llm.tasks import annotate_texts, cache_per_worker, get_utf8_buffers

SPACE_MARKER = "▁"

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_MAX_CACHED_STEPS = 1 << 19

_ENCODED_SCHEMA = pa.schema(
    {"piece_ids": pa.list_(pa.int32()), "round_trip": pa.bool_()}
)


class _Piece(NamedTuple):
    """A lattice edge. ``follows`` caches whether the transition from each preceding piece is allowed."""

    text: str
    score: float
    packed_ids: bytes
    follows: dict[str, bool]


# Forward state of a prefix: (best score, last piece, its packed ids, longest suffix that may start a piece).
_State = tuple[float, str, bytes, str]


class PieceModel:
    """Encoder and decoder for a SentencePiece model. The library only parses the model file and normalises texts."""

    def __init__(self, serialized: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        trainer = model.trainer_spec
        piece_type = model.SentencePiece
        self.scores = {
            entry.piece: entry.score
            for entry in model.pieces
            if entry.type == piece_type.NORMAL
        }
        if trainer.model_type not in (trainer.BPE, trainer.UNIGRAM):
            raise ValueError("Only unigram and BPE models have a lattice to search.")
        if any(
            entry.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
            for entry in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.scores):
            raise ValueError("The model has pieces that span words.")

        self._normalizer = SentencePieceProcessor(model_proto=serialized)
        self._merges = trainer.model_type == trainer.BPE
        self._marks_start = model.normalizer_spec.add_dummy_prefix
        self._unknown_id = None if trainer.byte_fallback else self._normalizer.unk_id()
        self._unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self._ids = {
            entry.piece: _pack_uint32(piece_id)
            for piece_id, entry in enumerate(model.pieces)
        }
        self._beginnings = {
            piece[:end] for piece in self.scores for end in range(len(piece))
        }
        self._forget()
        self._memo = CachedWordEncoder(self._walk)

        mergeable_chars = set("".join(piece for piece in self.scores if len(piece) > 1))
        self._alone = np.array(
            [byte < 128 and chr(byte) not in mergeable_chars for byte in range(256)]
        )
        special_surfaces = {
            piece_type.CONTROL: "",
            piece_type.UNKNOWN: trainer.unk_surface,
        }
        surfaces = [
            (
                bytes.fromhex(entry.piece[3:5])
                if entry.type == piece_type.BYTE
                else special_surfaces.get(
                    entry.type, entry.piece.replace(SPACE_MARKER, " ")
                ).encode()
            )
            for entry in model.pieces
        ]
        self._surfaces = pa.array(
            [*surfaces, trainer.unk_surface.encode()], pa.large_binary()
        )
        self._marked = np.array(
            [*(entry.piece.startswith(SPACE_MARKER) for entry in model.pieces), False]
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        data, offsets = get_utf8_buffers(
            pa.array(list(map(self._normalizer.normalize, texts)), pa.large_string())
        )
        first, second, third = SPACE_MARKER.encode()
        is_marker = (
            (data == first)
            & (np.roll(data, -1) == second)
            & (np.roll(data, -2) == third)
        )
        is_standalone = self._alone.take(data)
        encoded = self._memo.encode(
            data,
            offsets,
            is_marker & ~np.roll(is_marker, 3)
            | is_standalone
            | np.roll(is_standalone, 1),
        )
        return (
            encoded
            if self._unknown_id is None
            else _collapse_unknown_runs(encoded, self._unknown_id)
        )

    def decode(self, encoded: pa.ListArray) -> list[str]:
        """Decode each list of ids. Control pieces are dropped, and null or out-of-range ids decode as unknown."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        fallback_id = len(self._surfaces) - 1
        ids = np.where((ids < 0) | (ids > fallback_id), fallback_id, ids)
        data, piece_offsets = get_utf8_buffers(self._surfaces.take(ids))
        ends = piece_offsets[np.cumsum(encoded.value_lengths().fill_null(0))]
        starts = np.append(0, ends)[:-1]
        if self._marks_start and len(ids):
            leading_ids = ids.take(
                np.searchsorted(piece_offsets, starts, "right") - 1, mode="clip"
            )
            starts += self._marked[leading_ids]
        return [
            _decode_utf8_lossy(data[start:end].tobytes())
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def _walk(self, words: list[str]) -> Iterator[bytes]:
        """Yield the packed ids of the pre-sorted ``words``. ``stack[n]`` is the state after the first n characters."""
        stack, prev_word = [(0.0, "", b"", "")], ""
        for word in words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del stack[prefix_length + 1 :]
            for next_char in word[prefix_length:]:
                stack.append(self._forward(stack, next_char))
            ids, end, prev_word = [], len(word), word
            while end:
                _, piece, packed_ids, _ = stack[end]
                ids.append(packed_ids)
                end -= len(piece)
            yield b"".join(ids[::-1])
        if self._remembered > _MAX_CACHED_STEPS:
            self._forget()

    def _forward(self, stack: list[_State], char: str) -> _State:
        """Return the forward state after appending ``char`` to the prefix on ``stack``."""
        tail, best_state = stack[-1][3] + char, None
        pending_suffix, pieces = self._endings.get(tail) or self._ending(tail)
        for text, score, packed_ids, transition_cache in pieces:
            prev_score, prev_piece, _, _ = stack[-len(text)]
            if self._merges:
                allowed = transition_cache.get(prev_piece)
                if allowed is None:
                    allowed = transition_cache[prev_piece] = self._merged(
                        prev_piece + text
                    ) == ([prev_piece, text] if prev_piece else [text])
                    self._remembered += 1
                if allowed:
                    return prev_score + score, text, packed_ids, pending_suffix
            elif best_state is None or prev_score + score > best_state[0]:
                best_state = prev_score + score, text, packed_ids, pending_suffix
        return best_state

    def _ending(self, tail: str) -> tuple[str, list[_Piece]]:
        """Return the longest suffix of ``tail`` that may start a piece, and the pieces it ends with, longest first."""
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        pieces = [
            self._piece(suffix)
            for suffix in suffixes
            if suffix in self.scores or len(suffix) == 1
        ]
        self._endings[tail] = (
            next(suffix for suffix in suffixes if suffix in self._beginnings),
            pieces,
        )
        self._remembered += 1
        return self._endings[tail]

    def _piece(self, text: str) -> _Piece:
        if text not in self._pieces:
            packed_ids = self._ids[text] if text in self.scores else self._spelled(text)
            self._pieces[text] = _Piece(
                text, self.scores.get(text, self._unknown_score), packed_ids, {}
            )
        return self._pieces[text]

    def _forget(self) -> None:
        self._pieces: dict[str, _Piece] = {}
        self._endings: dict[str, tuple[str, list[_Piece]]] = {}
        self._remembered = 0

    def _merged(self, text: str) -> list[str]:
        symbols, get_score = list(text), self.scores.get
        ranks = [get_score(left + right, -inf) for left, right in zip(text, text[1:])]
        while ranks and (best_rank := max(ranks)) > -inf:
            index = ranks.index(best_rank)
            symbols[index] += symbols.pop(index + 1)
            del ranks[index]
            if index < len(ranks):
                ranks[index] = get_score(symbols[index] + symbols[index + 1], -inf)
            if index:
                ranks[index - 1] = get_score(symbols[index - 1] + symbols[index], -inf)
        return symbols

    def _spelled(self, char: str) -> bytes:
        if self._unknown_id is not None:
            return _pack_uint32(self._unknown_id)
        return b"".join(self._ids[f"<0x{byte:02X}>"] for byte in char.encode())


def _pack_uint32(value: int) -> bytes:
    return value.to_bytes(4, "little")


def _collapse_unknown_runs(encoded: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse each run of consecutive unknown ids in ``encoded`` into a single id."""
    ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()
    keep_mask = np.append((ids != unknown_id) | (np.roll(ids, 1) != unknown_id), True)
    keep_mask[offsets] = True
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum(keep_mask)[offsets] - 1, pa.int32()), ids[keep_mask[:-1]]
    )


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode ``data`` as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def encode_pieces(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``piece_ids`` and ``round_trip`` (whether the ids decode to the original text), without a shuffle.

    The ids match the SentencePiece library's output. A round trip fails only when the model itself is lossy:
    through normalisation, an out-of-vocabulary character, or treating a literal U+2581 in the text as a space.

    Null text is treated as empty and has no pieces. Texts and words are never truncated. Ties between unigram
    paths go to the one with the longer last piece. Duplicate rows are preserved, and empty input gives empty output.
    Existing columns with the output names are overwritten; all others are preserved.
    """
    get_model = cache_per_worker(
        docs.sparkSession, PieceModel, Path(model_path).read_bytes()
    )

    def encode(texts: pa.Array) -> tuple[pa.ListArray, list[bool]]:
        originals = texts.to_pylist()
        encoded = get_model().encode(originals)
        return encoded, [
            decoded == original
            for decoded, original in zip(get_model().decode(encoded), originals)
        ]

    return annotate_texts(
        docs, text_column, _ENCODED_SCHEMA, encode, ENCODING_SLICE_BYTES
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_column: str = "piece_ids"
) -> DataFrame:
    """Decode the integer arrays in ``ids_column`` into ``decoded``, overwriting any existing column of that name.

    A null or empty array decodes to an empty string. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_model = cache_per_worker(
        df.sparkSession, PieceModel, Path(model_path).read_bytes()
    )

    @arrow_udf("string")
    def decode(encoded: pa.Array) -> pa.Array:
        return pa.array(get_model().decode(encoded), pa.string())

    return df.withColumn("decoded", decode(ids_column))
