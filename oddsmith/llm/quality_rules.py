"""Identify documents that are mostly content using line-level classification.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate, so
neighbouring lines help resolve ambiguous ones. No manual labels are needed: heuristics weakly label
the unambiguous lines of a sample, and training marginalises over the remaining labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, get, lit, posexplode, split, xxhash64

from oddsmith.llm.crf import UNLABELLED, ChainCrf
from oddsmith.llm.frames import map_chunks, expand_struct
from oddsmith.llm.sampling import sample_labelled_documents
from oddsmith.llm.words import (
    WordBatch,
    list_array,
    mix64,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_byte_buffers,
    hash_strings,
)

# Initial weights for the line features, each in [0, 1]. Positive weights favour boilerplate.
_PRIOR_WEIGHTS = {
    "bias": 1.5,
    "length": -4.0,
    "ends_sentence": -2.0,
    "symbols": 12.0,
    "shouted": 8.0,
    "echoes": 8.0,
    "repeated": 1.0,
    "duplicate": 7.0,
    "notice": 7.0,
}
DEFAULT_LINE_MODEL = ChainCrf(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_WINDOW_WORDS = 5
_LONG_LINE_WORDS = 40
_MAX_CHAIN_LINES = 24
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_ENDS_SENTENCE = np.isin(np.arange(256), list(b'.!?"'))
# Phrases that identify a short line as a legal or site notice.
_BOILERPLATE_PATTERN = (
    "all rights reserved|copyright|©|licensed under|released under"
    "|privacy policy|terms of (use|service)|uses cookies|enable javascript"
)
_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, content_lines array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base checks if it is too short or too repetitive. Otherwise it is kept if
    content lines account for at least ``min_content_share`` of the characters in its words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    max_docs: int = 2_000,
    max_chains: int = 3_000,
) -> ChainCrf:
    """Train on at most ``max_chains`` chains of up to 24 lines from at most ``max_docs`` documents.

    Rows with a null id or no words are ignored. If none remain, returns ``DEFAULT_LINE_MODEL``.
    """

    def extract_chains(texts: pa.Array) -> list[pa.Array]:
        lines = _LineBatch(texts)
        doc_features = np.split(
            lines.features.ravel(), lines.starts[1:-1] * len(_PRIOR_WEIGHTS)
        )
        step = _MAX_CHAIN_LINES * len(_PRIOR_WEIGHTS)
        return [
            [[x[i : i + step] for i in range(0, len(x), step)] for x in doc_features]
        ]

    sample = sample_labelled_documents(
        docs.select(id_col, text_col), docs.select(id_col, lit(0)), max_docs
    )
    chains_col = map_chunks("text", extract_chains, "chains array<array<double>>")[
        "chains"
    ]
    chains = (
        sample.select("doc_id", chains_col.alias("chains"))
        .select("doc_id", posexplode("chains").alias("place", "chain"))
        .orderBy(xxhash64("doc_id", "place"))
        .limit(max_chains)
        .toArrow()["chain"]
    )
    features = pc.list_flatten(chains).to_numpy().reshape(-1, len(_PRIOR_WEIGHTS))
    lengths = pc.list_value_length(chains).to_numpy() // len(_PRIOR_WEIGHTS)
    return DEFAULT_LINE_MODEL.fitted(features, lengths, _assign_weak_labels(features))


def judge_quality(
    docs: DataFrame,
    model: ChainCrf,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics and filter flags computed from each row's full text.

    * ``n_words``, ``word_chars``, ``n_symbols``: words, their code points, and ``#*$%&|<>``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by 5-grams that occur more than once.
    * ``base_failed``, ``kept``, ``content_share``: see ``QualityRules``.
    * ``content_lines``: whether each line is content. Blank lines count as content.

    Null or empty text is treated as one empty line; its metrics are 0 and it fails. Duplicate rows
    get identical results. Other columns pass through unless they share a name with an added
    column. Empty input produces empty output.
    """

    def evaluate_batch(texts: pa.Array) -> list:
        lines = _LineBatch(texts)
        is_content = np.ones(len(lines.owner), bool)
        is_content[lines.worded] = ~model.decode(lines.features, np.diff(lines.starts))
        metrics = (
            lines.words.counts,
            lines.chars,
            lines.symbols,
            lines.duplicate,
            lines.repeats,
        )
        totals = [lines.total(metric) for metric in metrics]
        n_words, n_chars, _, _, n_repeats = totals
        is_repetitive = 100 * n_repeats > rules.max_repeat_percent * n_words
        base_failed = (n_words < rules.min_words) | is_repetitive
        content_share = lines.total(lines.chars * is_content) / np.maximum(n_chars, 1)
        passed = ~base_failed & (content_share >= rules.min_content_share)
        return [
            *totals,
            base_failed,
            passed,
            content_share,
            list_array(lines.offsets, is_content),
        ]

    return expand_struct(docs, map_chunks(text_col, evaluate_batch, _SCHEMA))


def remove_boilerplate(
    text: Column | str = "text", content_lines: str = "content_lines"
) -> Column:
    """Remove the lines that ``judge_quality`` labelled as boilerplate."""
    lines = F.filter(split(text, "\n"), lambda _, index: get(content_lines, index))
    return array_join(lines, "\n")


def _assign_weak_labels(features: np.ndarray) -> np.ndarray:
    """Label clear boilerplate as 1, clear prose as 0, and ambiguous lines as ``UNLABELLED``."""
    cols = dict(zip(_PRIOR_WEIGHTS, features.T))
    n_words = np.rint(np.expm1(cols["length"] * np.log1p(_LONG_LINE_WORDS)))
    noise_score = np.maximum.reduce(
        [
            2 * cols["symbols"],
            cols["shouted"],
            cols["echoes"],
            cols["duplicate"],
            cols["notice"],
        ]
    )
    is_boilerplate = (noise_score > 0.6) | (
        (n_words <= 3) & (cols["ends_sentence"] == 0)
    )
    is_prose = (noise_score < 0.25) & (
        n_words >= np.where(cols["ends_sentence"], 8, 20)
    )
    return np.select([is_boilerplate, is_prose], [1, 0], UNLABELLED)


class _LineBatch:
    """Flattened lines from a batch of texts, with per-line metrics."""

    def __init__(self, texts: pa.Array):
        doc_lines = pc.split_pattern(texts.fill_null(""), "\n")
        n_lines = doc_lines.value_lengths().to_numpy()
        self.strings = doc_lines.flatten()
        self.owner = lengths_to_parent_indices(n_lines)
        self.offsets = lengths_to_offsets(n_lines)
        self.words = WordBatch.of(self.strings)
        self.worded = self.words.counts > 0
        self.starts = lengths_to_offsets(self.worded)[self.offsets]
        self.chars = self.words.total(pc.utf8_length(self.words.strings).to_numpy())
        self._hashes = hash_strings(self.words.strings)
        self._bytes, self._word_offsets = to_byte_buffers(self.words.strings)
        symbol_offsets = np.flatnonzero(_IS_SYMBOL[self._bytes])
        word_indices = np.searchsorted(self._word_offsets, symbol_offsets, "right") - 1
        self._word_symbols = np.bincount(word_indices, minlength=len(self._hashes))
        self.symbols = self.words.total(self._word_symbols)

    def total(self, line_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(line_values)[self.offsets])

    @cached_property
    def duplicate(self) -> np.ndarray:
        line_codes = self.strings.dictionary_encode().indices.to_numpy()
        _, first_indices = np.unique(
            self.owner * len(line_codes) + line_codes, return_index=True
        )
        is_duplicate = self.worded.copy()
        is_duplicate[first_indices] = False
        return is_duplicate

    @cached_property
    def repeats(self) -> np.ndarray:
        doc_indices = self.owner[self.words.owner]
        ngram_hashes, starts = hash_ngrams(self._hashes, doc_indices, _WINDOW_WORDS)
        ngram_hashes += mix64(doc_indices[starts])
        order = np.argsort(ngram_hashes)
        dup_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
        is_repeated = np.zeros(len(doc_indices), bool)
        is_repeated[
            starts[order[np.append(dup_indices, dup_indices + 1)], None]
            + np.arange(_WINDOW_WORDS)
        ] = True
        return self.words.total(is_repeated)

    @cached_property
    def features(self) -> np.ndarray:
        """Feature matrix with a row per non-blank line; ``starts`` holds each text's row offset."""
        words, has_words = self.words, self.worded
        n_words = words.counts[has_words]
        repeats_previous = np.append(False, np.diff(self._hashes) == 0)[
            : len(self._hashes)
        ]
        is_upper = pc.utf8_is_upper(words.strings).to_numpy(zero_copy_only=False)
        is_short = n_words < _LONG_LINE_WORDS // 2
        is_notice = np.zeros(len(n_words), bool)
        short_lines = self.strings.take(np.flatnonzero(has_words)[is_short])
        is_notice[is_short] = pc.match_substring_regex(
            short_lines, _BOILERPLATE_PATTERN, ignore_case=True
        )
        columns = {
            "bias": np.ones(len(n_words)),
            "length": np.log1p(np.minimum(n_words, _LONG_LINE_WORDS))
            / np.log1p(_LONG_LINE_WORDS),
            "ends_sentence": _ENDS_SENTENCE[
                self._bytes[self._word_offsets[n_words.cumsum()] - 1]
            ],
            "symbols": words.total(self._word_symbols > 0)[has_words] / n_words,
            "shouted": words.total(is_upper)[has_words] / n_words,
            "echoes": words.total(repeats_previous)[has_words] / n_words,
            "repeated": self.repeats[has_words] / n_words,
            "duplicate": self.duplicate[has_words],
            "notice": is_notice,
        }
        return np.column_stack([columns[name] for name in _PRIOR_WEIGHTS])
