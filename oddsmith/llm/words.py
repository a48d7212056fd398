"""Vectorised array helpers for processing the words in a batch of texts on executors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = " \t\n\x0b\x0c\r"
REMEMBERED_BYTES = 30 << 20

# The increment and the two multipliers of the SplitMix64 generator.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed uint64 values with the bijective SplitMix64 finaliser."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= _HASH_MULTIPLIERS[0]
    x ^= x >> np.uint64(27)
    x *= _HASH_MULTIPLIERS[1]
    x ^= x >> np.uint64(31)
    return x


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flattened ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    binary = strings.cast(pa.large_binary())
    if not len(binary):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. Inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string, deterministic across machines."""
    data, offsets = to_byte_buffers(strings)
    lengths = np.diff(offsets)
    n_lanes = lengths // 8 + 1
    lane_indices = ranges(0, n_lanes)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lanes = uint64_view[np.repeat(offsets[:-1], n_lanes) + 8 * lane_indices]
    bytes_left = np.repeat(lengths, n_lanes) - 8 * lane_indices
    lanes &= _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    lanes += (bytes_left + 1).astype(np.uint64) * HASH_INCREMENT
    return mix64(np.add.reduceat(mix64(lanes), lengths_to_offsets(n_lanes)[:-1]))


def hash_ngrams(
    hashes: np.ndarray, owner: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each n-gram whose items share the same ``owner``."""
    count = max(len(hashes) - n + 1, 0)
    combined = np.full(count, n, np.uint64)
    for shift in range(n):
        combined *= HASH_INCREMENT
        combined += hashes[shift : shift + count]
    starts = np.flatnonzero(owner[:count] == owner[n - 1 :])
    return mix64(combined[starts]), starts


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, flattened in order. ``owner`` holds each word's text index."""

    strings: pa.Array
    owner: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ``WHITESPACE``. Null texts yield no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        strings = parts.flatten()
        non_empty = pc.binary_length(strings).to_numpy() > 0
        owner = lengths_to_parent_indices(parts.value_lengths().to_numpy())[non_empty]
        return cls(
            strings.filter(non_empty), owner, np.bincount(owner, minlength=len(texts))
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(word_values)[lengths_to_offsets(self.counts)])


class WordCache:
    """A cache of token ids by word that calls ``encode`` only on distinct, uncached words.

    The size is limited to about ``REMEMBERED_BYTES``. Eviction retains the earliest entries, which
    tend to be the most frequent words.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, words: pa.Array) -> pa.Array:
        if (cache_bytes := self._words.nbytes + self._ids.nbytes) > REMEMBERED_BYTES:
            n_retained = int(len(self._words) * 0.75 * REMEMBERED_BYTES / cache_bytes)
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        # Release the encoding hash table: it is several times the cache size and Arrow retains it.
        pa.default_memory_pool().release_unused()
        new_ids = self._encode(dict_encoded.dictionary[n_cached:])
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        return self._ids.take(dict_encoded.indices[n_cached:])
