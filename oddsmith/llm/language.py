"""Identify a text's language by how well each language's dictionary compresses it.

Each zstandard raw-content dictionary holds a language's most frequent words, with the most frequent
last, where back-references are cheapest. The language with the smallest output is predicted. A
low-margin text is recompressed with the slower optimal parser and rejected if the margin over the
runner-up is still too small.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
)

from oddsmith.llm.frames import map_chunks, expand_struct
from oddsmith.llm.sampling import sample_labelled_documents

UNDETERMINED = "und"

# A long text would soon serve as its own dictionary, so it is compressed block by block.
_BLOCK_BYTES = 1024
_MAX_WORD_CHARS = 64
# The encoder stores tiny blocks uncompressed and skips matching in the last eight bytes of a block,
# so short texts would tie in every language. Padding prevents both; its overhead is subtracted.
_PADDING = bytes(64)
_COMPRESSOR_CACHE_SIZE = 32
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)
_COMPRESSION_PARAMS = {
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "window_log": 18,
    "hash_log": 17,
    "chain_log": 17,
    "write_content_size": False,
}


class _CompressionPreset(NamedTuple):
    strategy: int
    search_log: int
    min_match: int


_FAST_PRESET = _CompressionPreset(zstandard.STRATEGY_LAZY, search_log=3, min_match=4)
_THOROUGH_PRESET = _CompressionPreset(
    zstandard.STRATEGY_BTULTRA, search_log=6, min_match=3
)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one dictionary per language. Ties resolve to the first listed.

    ``min_margin`` is the minimum reduction in compressed size, as a fraction of the runner-up's.
    """

    dictionaries: Mapping[str, bytes]
    min_margin: float = 0.02

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score`` (the margin, 0 to 1) and ``rejected``."""
        schema = "lang_pred string, score double, rejected boolean"
        return map_chunks(text, self._judge, schema)

    def _judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        languages = np.array([*self.dictionaries, UNDETERMINED], object)
        best_idx = np.full(len(texts), -1)
        margin = np.zeros(len(texts))
        pending = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        for effort in (_FAST_PRESET, _THOROUGH_PRESET):
            if not self.dictionaries or not len(pending):
                break
            sizes = self._compressed_sizes(texts.take(pending), effort)
            best_idx[pending] = sizes.argmin(axis=0)
            sizes.sort(axis=0)
            margin[pending] = 1 - sizes[0] / sizes[1] if len(sizes) > 1 else 1.0
            pending = pending[margin[pending] < self.min_margin]
        return languages[best_idx], margin, (best_idx < 0) | (margin < self.min_margin)

    def _compressed_sizes(
        self, texts: pa.Array, effort: _CompressionPreset
    ) -> np.ndarray:
        """Return byte sizes by language and text, ignoring case, digits and ASCII punctuation."""
        blocks, text_indices = [], []
        for i, text in enumerate(
            pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
        ):
            normalised = b" %b " % b" ".join(
                text.translate(_ASCII_NON_LETTERS_TO_SPACE).split()
            )
            for start in range(0, len(normalised), _BLOCK_BYTES):
                blocks.append(normalised[start : start + _BLOCK_BYTES] + _PADDING)
                text_indices.append(i)
        sizes = []
        for content in self.dictionaries.values():
            compress = _get_compressor(content, effort).compress
            overhead = len(compress(_PADDING))
            sizes.append(
                np.bincount(text_indices, [len(compress(x)) - overhead for x in blocks])
            )
        return np.maximum(sizes, 1)


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    *,
    docs_per_language: int = 1_000,
    words_per_language: int = 16_000,
    min_margin: float = 0.02,
) -> LanguageModel:
    """Build dictionaries from the full texts of at most ``docs_per_language`` documents each.

    Words are ranked by document frequency, so repetitive text cannot dominate a dictionary. Rows
    with a null id, text or language are ignored, and duplicate ids count once. With no usable
    rows, the model has no dictionaries.
    """
    sample_df = sample_labelled_documents(
        docs.select(id_col, text_col),
        docs.select(id_col, lang_col),
        docs_per_language,
        True,
    )
    words = regexp_extract_all(
        lower("text"), lit(rf"[\p{{L}}\p{{M}}]{{1,{_MAX_WORD_CHARS}}}"), 0
    )
    frequency_window = Window.partitionBy("label").orderBy(desc("count"), "word")
    sorted_words = sort_array(collect_list(struct("rank", "word")), asc=False)["word"]
    dictionary_rows = (
        sample_df.select("label", explode(array_distinct(words)).alias("word"))
        .groupBy("label", "word")
        .count()
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= words_per_language)
        .groupBy("label")
        .agg(
            array_join(sorted_words, " ").alias("content"),
            F.sum("count").alias("weight"),
        )
        .collect()
    )
    dictionary_rows.sort(key=lambda row: (-row.weight, row.label))
    dictionaries = {
        str(row.label): f" {row.content} ".encode() for row in dictionary_rows
    }
    return LanguageModel(dictionaries, min_margin)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row, based only on its full text.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected, as are all
    texts if the model has no dictionaries. Other texts get the best-matching language even when
    rejected. Duplicate rows get identical results. Other columns pass through unless they share a
    name with an added column. Empty input produces empty output.
    """
    return expand_struct(docs, model.verdict(text_col))


@lru_cache(_COMPRESSOR_CACHE_SIZE)
def _get_compressor(
    content: bytes, effort: _CompressionPreset
) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        **_COMPRESSION_PARAMS, **effort._asdict()
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
