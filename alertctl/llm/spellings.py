"""Tokenizer wrappers that track the byte representation of each token."""

import json
from abc import ABC, abstractmethod
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from alertctl.llm.encoding import CachedWordEncoder
from alertctl.llm.tasks import get_utf8_buffers
from alertctl.llm.token_files import TextEncoder
from alertctl.llm.words import lengths_to_bounds

SPACE_MARKER = "▁"

_SPACE_BYTE = ord(" ")


def binary_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one element per slice of ``values`` delimited by ``bounds``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


class BaseTokenizer(ABC):
    """Base tokenizer exposing byte lengths (``lengths``) and leading-space flags (``opens_word``) by token id."""

    def __init__(self, token_bytes: Sequence[bytes]) -> None:
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = np.array([len(token) for token in token_bytes], np.int32)
        self.opens_word = np.array([token.startswith(b" ") for token in token_bytes])

    @abstractmethod
    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and their offsets, adding no spaces or special tokens."""

    def spells(
        self, token_ids: np.ndarray, bounds: np.ndarray, texts: pa.Array
    ) -> np.ndarray:
        """Return, for each text, whether its token ids decode to exactly the original bytes."""
        data, offsets = get_utf8_buffers(self._spellings.take(token_ids))
        matches = pc.equal(
            binary_runs(data, offsets[bounds]), binary_runs(*get_utf8_buffers(texts))
        )
        return matches.to_numpy(zero_copy_only=False)


class ByteLevelTokenizer(BaseTokenizer):
    """A byte-level tokenizer from the ``tokenizers`` library, loaded from its JSON ``definition``."""

    def __init__(self, definition: bytes, memo_bytes: int) -> None:
        # Printable bytes map to themselves; the rest map to consecutive code points starting at 256.
        printable = [
            byte
            for byte in range(256)
            if chr(byte).isprintable() and byte != _SPACE_BYTE
        ]
        code_point_to_byte = dict(enumerate(sorted({*range(256)} - {*printable}), 256))
        config = json.loads(definition)
        vocab_items = config["model"]["vocab"].items()
        bytes_by_id = {
            token_id: token.translate(code_point_to_byte).encode("latin-1", "replace")
            for token, token_id in vocab_items
        }
        bytes_by_id |= {
            added_token["id"]: added_token["content"].encode()
            for added_token in config["added_tokens"]
        }
        super().__init__(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )
        self._encoder = TextEncoder(
            definition.decode(), end_id=0, memo_bytes=memo_bytes
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_with_eos, token_counts = self._encoder.encode(texts)
        return np.delete(ids_with_eos, np.cumsum(token_counts) - 1).astype(
            np.int32
        ), lengths_to_bounds(token_counts - 1)


class SentencePieceTokenizer(BaseTokenizer):
    """A SentencePiece tokenizer, loaded from its serialized model ``definition``.

    If no piece spans a word and the spaces after it, BPE merges never cross that boundary, so each distinct
    word is encoded once and cached. All other models encode whole texts.
    """

    def __init__(self, definition: bytes, memo_bytes: int) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(definition)
        model.normalizer_spec.add_dummy_prefix = False
        super().__init__(
            [
                self._spelling(piece.piece, piece.type == piece.BYTE)
                for piece in model.pieces
            ]
        )
        normalizes_text = (
            model.normalizer_spec.precompiled_charsmap
            or model.normalizer_spec.remove_extra_whitespaces
        )
        spans_words = any(
            SPACE_MARKER in piece.piece.lstrip(SPACE_MARKER) for piece in model.pieces
        )
        self._by_word = (
            model.trainer_spec.model_type == model.trainer_spec.BPE
            and not (normalizes_text or spans_words)
        )
        self._processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._memo = CachedWordEncoder(self._encode_each, memo_bytes)

    @staticmethod
    def _spelling(piece: str, is_byte: bool) -> bytes:
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace(SPACE_MARKER, " ").encode()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_utf8_buffers(texts)
        is_space = data == _SPACE_BYTE
        encoded = self._memo.encode(
            data, offsets, is_space & ~np.roll(is_space, 1) & self._by_word
        )
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _encode_each(self, words: list[str]) -> list[bytes]:
        return [
            array("i", token_ids).tobytes()
            for token_ids in self._processor.encode(words, num_threads=1)
        ]


def load_tokenizer(definition: bytes, memo_bytes: int) -> BaseTokenizer:
    """Load a tokenizer from file contents: byte-level if they are JSON, otherwise SentencePiece."""
    return (
        ByteLevelTokenizer if definition.startswith(b"{") else SentencePieceTokenizer
    )(definition, memo_bytes)
