"""Encode text with a ``tokenizers`` file, caching ids per word when that gives identical results."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from oddsmith.llm.words import (
    WHITESPACE,
    WordCache,
    WordBatch,
    list_array,
    lengths_to_offsets,
)

_WORDS_PER_CALL = 256
_SEPARATOR = "\n"


@dataclass(frozen=True)
class TextTokenizer:
    """A serialised tokenizer, shipped with the job so executors need no tokenizer file."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> TextTokenizer:
        return cls(Path(path).read_text(encoding="utf-8"))

    @property
    def largest_id(self) -> int:
        return max(Tokenizer.from_str(self.definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, without truncation or special tokens."""
        return _get_encoder(self.definition)(texts.fill_null(""))


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def ignores_spacing(self) -> bool:
        """Check whether whitespace only delimits words and has no other effect on the ids."""
        words = ["It's", "the", "(naïve)", "12", "of", "the", "...", "!", "end"]
        expected_ids = [token_id for word in words for token_id in self.ids(word)]
        separators = [*WHITESPACE, "  ", " \n\n"]
        return all(
            self.ids(sep + sep.join(words) + sep) == expected_ids for sep in separators
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = pa.array(map(self.ids, texts.to_pylist()), pa.list_(pa.uint32()))
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()


class _WordEncoder(_TextEncoder):
    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator = tokenizer.token_to_id(_SEPARATOR)
        self._cache = WordCache(self._of_words)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(texts)
        id_lists = self._cache.ids_of(words.strings)
        return id_lists.flatten().to_numpy(), lengths_to_offsets(
            words.total(id_lists.value_lengths().to_numpy())
        )

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, delimited by a separator token that cannot occur in a word."""
        batches = batched(words.to_pylist(), _WORDS_PER_CALL)
        batch_texts = (_SEPARATOR.join(batch) + _SEPARATOR for batch in batches)
        ids = np.fromiter(chain.from_iterable(map(self.ids, batch_texts)), np.int32)
        sep_indices = np.flatnonzero(ids == self._separator)
        return list_array(
            lengths_to_offsets(np.diff(sep_indices, prepend=-1) - 1),
            np.delete(ids, sep_indices),
        )


@lru_cache(1)
def _get_encoder(definition: str) -> _TextEncoder:
    """Return the encoder, cached per process so that tasks share its word cache."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = _TextEncoder(tokenizer)
    return _WordEncoder(tokenizer) if text_encoder.ignores_spacing() else text_encoder
