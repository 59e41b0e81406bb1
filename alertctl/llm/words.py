"""Vectorized case folding, tokenization and word hashing for batches of texts, using NumPy."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"

# An odd 64-bit multiplier, and the two constants of the SplitMix64 finalizer.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MIX_CONSTANTS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Start and end code points of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han ideographs.
_UNSPACED_SCRIPT_BOUNDS = (
    0x0E00,
    0x0F00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0x3100,
    0x3400,
    0xA000,
    0x20000,
    0x40000,
)


class Words(NamedTuple):
    """A batch of tokenized texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are character offsets relative to the text that contains each word.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def only(self, mask: np.ndarray) -> "Words":
        """Filter the words by a boolean ``mask``, keeping them grouped by text."""
        return Words(
            self.hashes[mask],
            self.starts[mask],
            self.ends[mask],
            lengths_to_bounds(mask)[self.bounds],
        )


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 ``keys``: a bijection where each output bit depends on all input bits."""
    keys = (keys ^ (keys >> 30)) * np.uint64(_MIX_CONSTANTS[0])
    keys = (keys ^ (keys >> 27)) * np.uint64(_MIX_CONSTANTS[1])
    return keys ^ (keys >> 31)


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts``, with a space after each text, and the text bounds."""
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_bounds([len(text) + 1 for text in texts])


def normalize_code_points(code_points: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase the code points in the given major Unicode ``categories`` and set all others to zero."""
    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lookup_table = np.zeros(max(alphabet) + 1, np.uint32)
    for code_point in alphabet:
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table.take(code_points)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def hash_runs(code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each run of non-zero code points, given the start index of every run."""
    powers = np.cumprod(
        np.broadcast_to(np.uint64(HASH_MULTIPLIER), len(code_points) + 1)
    )
    sums = np.add.reduceat(code_points * powers[:-1], starts)
    # Each sum is scaled by the power at its run's offset. Rescale all to the last power so one modular inverse cancels it.
    return mix64(
        sums
        * powers[len(code_points) - starts]
        * np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    )


def split_words(texts: Sequence[str], unspaced: bool = False) -> Words:
    """Tokenize ``texts`` into runs of letters and digits, ignoring case and separators.

    With ``unspaced``, each character of a script written without spaces becomes a separate word.
    """
    code_points, text_bounds = to_code_points(texts)
    code_points = normalize_code_points(code_points, LETTERS_AND_DIGITS)
    starts, ends = find_true_runs(code_points != 0)
    if unspaced and code_points.max(initial=0) >= _UNSPACED_SCRIPT_BOUNDS[0]:
        unspaced_indices = np.flatnonzero(
            np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, code_points, "right") % 2
        )
        splits = np.union1d(unspaced_indices, unspaced_indices + 1)
        starts = np.union1d(starts, splits[code_points[splits] != 0])
        ends = np.union1d(ends, splits[code_points[splits - 1] != 0])
    bounds = np.searchsorted(starts, text_bounds)
    text_offsets = np.repeat(text_bounds[:-1], np.diff(bounds))
    return Words(
        hash_runs(code_points, starts),
        starts - text_offsets,
        ends - text_offsets,
        bounds,
    )


def lookup_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or ``len(keys)`` if it is not found."""
    indices = np.searchsorted(keys, queries)
    if len(keys):
        indices[keys.take(indices, mode="clip") != queries] = len(keys)
    return indices
