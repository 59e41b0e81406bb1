"""Shared tokenizer utilities: vocabulary file lookup and a cache that avoids re-encoding repeated words."""

import os
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from alertctl.llm.tasks import get_utf8_buffers

ENCODING_SLICE_BYTES = 1 << 21
CACHE_BYTES = 1 << 27

_BYTES_PER_ENTRY = 120


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class CachedWordEncoder:
    """Encodes texts word by word, caching the token ids in up to ``capacity`` bytes of memory.

    ``encode_words`` takes distinct words in ascending order and returns each word's ids as packed 32-bit integers.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        capacity: int = CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._ids: dict[str, bytes] = {}
        self._size = 0
        self._first_half = 0, 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return token ids for the texts delimited by ``offsets`` in ``data``, split into words at ``is_word_start``."""
        bounds = np.append(is_word_start, True)
        bounds[offsets] = True
        bounds = np.flatnonzero(bounds)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids, word_offsets = get_utf8_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        text_offsets = word_offsets[np.searchsorted(bounds, offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(text_offsets, pa.int32()), ids.view(np.int32)
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        self._make_room()
        cached = pa.array(
            list(map(self._ids.get, distinct_words.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )
        misses = distinct_words.filter(cached.is_null())
        order = pc.sort_indices(misses).to_numpy()
        words = misses.take(order).to_numpy(zero_copy_only=False).tolist()
        ids = list(self._encode_words(words))
        self._ids.update(zip(words, ids, strict=True))
        encoded = pa.array(ids, pa.large_binary())
        self._size += _BYTES_PER_ENTRY * len(misses) + misses.nbytes + encoded.nbytes
        return pc.replace_with_mask(
            cached, cached.is_null(), encoded.take(np.argsort(order))
        )

    def _make_room(self) -> None:
        """Evict the newer half of the cache when it is full, since frequent words tend to be cached first."""
        if self._size <= self._capacity // 2:
            self._first_half = len(self._ids), self._size
        elif self._size > self._capacity:
            num_retained, self._size = self._first_half
            self._ids = dict(islice(self._ids.items(), num_retained))
