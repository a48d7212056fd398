"""Shingle sets and their one-permutation MinHash signatures.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash. An empty
bin copies the first non-empty bin in its own random probe sequence. This is the densification from
Shrivastava, "Optimal densification for fast and accurate minwise hashing" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from oddsmith.llm.frames import map_chunks
from oddsmith.llm.words import (
    HASH_INCREMENT,
    WordBatch,
    list_array,
    mix64,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    hash_strings,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """Signatures of ``n_bands * band_rows`` bins over shingles of ``shingle_words`` words.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    produces a single shingle of all its words; a text without words produces none.
    """

    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 8

    @classmethod
    def finding(
        cls,
        similarity: float,
        shingle_words: int = 5,
        n_bins: int = 256,
        max_miss_rate: float = 1e-4,
    ) -> MinHash:
        """Choose the widest LSH bands that stay within ``max_miss_rate`` at this similarity."""
        widths = range(1, n_bins + 1)
        valid_widths = [
            rows
            for rows in widths
            if (1 - similarity**rows) ** (n_bins // rows) <= max_miss_rate
        ]
        band_rows = max(valid_widths, default=1)
        return cls(shingle_words, n_bins // band_rows, band_rows)

    def shingles(self, text: Column | str) -> Column:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""

        def build_shingle_lists(texts: pa.Array) -> list[pa.Array]:
            hashes, sizes = self.shingle_sets(texts)
            return [list_array(lengths_to_offsets(sizes), hashes.view(np.int64))]

        return map_chunks(text, build_shingle_lists, "shingles array<long>")["shingles"]

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle set's size, 128-bit digest and LSH bucket per band."""
        schema = (
            "n_shingles long, digest_high long, digest_low long, buckets array<long>"
        )
        return map_chunks(text, self._sketch, schema)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' shingle hash sets as one flat array, and the size of each set."""
        words = WordBatch.of(pc.ascii_lower(texts))
        padded_counts = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        tokens = np.zeros(padded_counts.sum(), np.uint64)
        text_indices = lengths_to_parent_indices(padded_counts)
        tokens[ranges(lengths_to_offsets(padded_counts)[:-1], words.counts)] = (
            hash_strings(words.strings)
        )
        hashes, starts = hash_ngrams(tokens, text_indices, self.shingle_words)
        text_indices = text_indices[starts]
        for text_hashes in np.split(hashes, np.flatnonzero(np.diff(text_indices)) + 1):
            text_hashes.sort()
        is_distinct = np.ones(len(hashes), bool)
        is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return hashes[is_distinct], np.bincount(
            text_indices[is_distinct], minlength=len(texts)
        )

    def signatures(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one densified signature row per set. All sets must be non-empty."""
        n_bins = self.n_bands * self.band_rows
        min_hashes = np.full(len(sizes) * n_bins, _EMPTY_BIN, np.uint64)
        bins = (hashes % np.uint64(n_bins)).astype(np.int64)
        np.minimum.at(
            min_hashes, lengths_to_parent_indices(sizes) * n_bins + bins, hashes
        )

        dense = min_hashes.copy()
        empty_bins = np.flatnonzero(min_hashes == _EMPTY_BIN)
        probe_orders = (
            mix64(np.arange(n_bins * n_bins)).reshape(n_bins, n_bins).argsort(axis=0)
        )
        for probe_offsets in probe_orders - np.arange(n_bins):
            probed_hashes = min_hashes[empty_bins + probe_offsets[empty_bins % n_bins]]
            dense[empty_bins] = probed_hashes
            empty_bins = empty_bins[probed_hashes == _EMPTY_BIN]
        return dense.reshape(len(sizes), n_bins)

    def _sketch(self, texts: pa.Array) -> list:
        hashes, sizes = self.shingle_sets(texts)
        digests = np.zeros((2, len(texts)), np.uint64)
        for digest, terms in zip(digests, (hashes, mix64(hashes + HASH_INCREMENT))):
            np.add.at(digest, lengths_to_parent_indices(sizes), terms)
        bands = self.signatures(hashes, sizes[sizes > 0]).reshape(
            -1, self.n_bands, self.band_rows
        )
        buckets = np.arange(self.n_bands, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = mix64(buckets * HASH_INCREMENT + bands[:, :, row])
        offsets = lengths_to_offsets((sizes > 0) * self.n_bands)
        return [
            sizes,
            *digests.view(np.int64),
            list_array(offsets, buckets.ravel().view(np.int64)),
        ]
