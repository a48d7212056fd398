"""Score quality by logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Each word is hashed both verbatim and by its shape (case, last character, length, whether it
repeats the previous word). Shape n-grams let the model recognise low-quality text made of unseen
words. The updates follow McMahan et al., "Ad click prediction: a view from the trenches" (2013).
One model is trained per shard of the sample in parallel, and their weights are averaged.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from oddsmith.llm.frames import iter_chunks, map_chunks, ship_library, expand_struct
from oddsmith.llm.sampling import sample_labelled_documents
from oddsmith.llm.words import (
    WordBatch,
    mix64,
    hash_ngrams,
    to_byte_buffers,
    hash_strings,
)

_BIAS_INDEX = 0
_DOCS_PER_SHARD = 2_500


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format; row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.slots] * self.values, self.offsets[:-1])

    def split(self) -> list[tuple[np.ndarray, np.ndarray]]:
        boundaries = self.offsets[1:-1]
        return list(
            zip(np.split(self.slots, boundaries), np.split(self.values, boundaries))
        )


@dataclass(frozen=True)
class HashedNgrams:
    """N-grams of 1 to ``max_n`` words, hashed into ``2 ** bits`` slots."""

    max_n: int = 2
    bits: int = 18

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Vectorise texts as a bias of 1 and ``sqrt(count / n_words)`` for each non-empty slot."""
        words = WordBatch.of(texts)
        word_hashes = hash_strings(words.strings)
        row_keys = np.arange(len(texts) + 1) << self.bits
        max_slot = (1 << self.bits) - 1
        keys = [row_keys[:-1] + _BIAS_INDEX]
        for tokens in (word_hashes, _hash_word_shapes(words, word_hashes)):
            for n in range(1, self.max_n + 1):
                hashes, starts = hash_ngrams(tokens, words.owner, n)
                slots = 1 + (hashes % np.uint64(max_slot)).astype(np.int64)
                keys.append(row_keys[words.owner[starts]] + slots)
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        slots = (unique_keys & max_slot).astype(np.int32)
        values = np.sqrt(counts / np.maximum(words.counts, 1)[unique_keys >> self.bits])
        values[slots == _BIAS_INDEX] = 1.0
        return SparseRows(np.searchsorted(unique_keys, row_keys), slots, values)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with a learning rate of ``alpha / (beta + |gradients|)``.

    Training runs for ``epochs`` passes, or more if needed to reach ``min_updates`` updates.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 4
    min_updates: int = 2_000

    def fit(self, vectors: list, labels: np.ndarray, n_slots: int) -> np.ndarray:
        """Train sequentially on ``(slots, values)`` vectors and return the weights."""
        z_sums = np.zeros(n_slots)
        squared_grad_sums = np.zeros(n_slots)
        for _ in range(max(self.epochs, math.ceil(self.min_updates / len(labels)))):
            for (slots, values), label in zip(vectors, labels, strict=True):
                z, n = z_sums[slots], squared_grad_sums[slots]
                weights = self._leader(z, n)
                gradient = (_sigmoid(weights @ values) - label) * values
                new_n = n + gradient**2
                z_sums[slots] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
                )
                squared_grad_sums[slots] = new_n
        return self._leader(z_sums, squared_grad_sums)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier with one weight per hash slot, so its size is independent of the corpus."""

    features: HashedNgrams
    weights: np.ndarray

    def verdict(self, text: Column | str, threshold: float = 0.5) -> Column:
        """Return a struct of ``score`` (the probability of label 1) and ``predicted`` (0 or 1)."""

        def predict_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            score = _sigmoid(self.features.vectors(texts).dot(self.weights))
            return score, (score >= threshold).astype(np.int32)

        return map_chunks(text, predict_batch, "score double, predicted int")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    max_docs: int = 20_000,
    features: HashedNgrams = HashedNgrams(),
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Fit a binary classifier on the full text of at most ``max_docs`` documents labelled 0 or 1.

    Rows with a null id or label are ignored, and ids are deduplicated to their maximum label.
    With no training examples all weights are 0, so every text scores 0.5. The model does not
    depend on row order or partitioning.
    """
    ship_library(docs.sparkSession)
    sample = sample_labelled_documents(
        docs.select(id_col, text_col), labels.select(id_col, label_col), max_docs
    )
    n_shards = max(1, math.ceil(sample.count() / _DOCS_PER_SHARD))
    n_slots = 1 << features.bits

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        chunks = iter_chunks(shard["text"].combine_chunks())
        vectors = [
            vector for chunk in chunks for vector in features.vectors(chunk).split()
        ]
        weights = learner.fit(vectors, shard["label"].to_numpy(), n_slots)
        return pa.table(
            {"slot": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    # Sum as decimals so the result does not depend on aggregation order.
    weight_sum = F.sum(col("weight").cast("decimal(28, 18)")).cast("double")
    mean_weights = (
        sample.select(
            xxhash64("doc_id").alias("turn"), col("label").cast("double"), "text"
        )
        .withColumn("shard", pmod("turn", lit(n_shards)))
        .repartition(4 * n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "slot long, weight double")
        .groupBy("slot")
        .agg((weight_sum / n_shards).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(n_slots)
    weights[mean_weights["slot"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(features, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Score each row's full text, adding ``score`` and ``predicted`` (1 if score >= threshold).

    Null or empty text is scored using only the bias. Duplicate rows get identical results. Other
    columns pass through unless they share a name with an added column. Empty input produces empty
    output.
    """
    return expand_struct(docs, model.verdict(text_col, threshold))


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


def _hash_word_shapes(words: WordBatch, word_hashes: np.ndarray) -> np.ndarray:
    data, offsets = to_byte_buffers(words.strings)
    ending_class = _ENDING_CLASSES[data[offsets[1:] - 1]]
    length_bucket = np.minimum(np.diff(offsets) // 4, 3)
    is_upper = pc.utf8_is_upper(words.strings).to_numpy(zero_copy_only=False)
    repeats_previous = np.zeros(len(word_hashes), bool)
    repeats_previous[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        words.owner[1:] == words.owner[:-1]
    )
    return mix64(
        1 + ((ending_class * 4 + length_bucket) * 2 + is_upper) * 2 + repeats_previous
    )


def _ending_class(byte: int) -> int:
    if byte > 127 or chr(byte).isalpha():
        return ord("a")
    return ord("0") if chr(byte).isdigit() else byte


_ENDING_CLASSES = np.array([_ending_class(byte) for byte in range(256)])
