"""SentencePiece encoding and decoding, using Viterbi search over shared prefixes.

Each batch of texts is split into words that start with the word boundary marker. Sorting the
distinct words gives a depth-first traversal of their trie. The forward pass keeps one entry per
character of the current word and backtracks only to the common prefix for the next word, so each
trie node is scored once regardless of how many words or occurrences share it. Words cached on the
worker from earlier batches are excluded from the trie.

A unigram model scores a path by its pieces' log probabilities. A BPE model has merge ranks instead,
and summing those would not reproduce its ids. However, a sequence is a valid BPE output if and only
if every adjacent pair of pieces is unchanged when re-encoded in isolation. The same pass therefore
yields the exact BPE ids when those transitions score 0 and all others score negative infinity.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from oddsmith.llm.frames import map_chunks, expand_struct
from oddsmith.llm.words import (
    WordCache,
    binary_array,
    list_array,
    lengths_to_offsets,
    to_byte_buffers,
)

WORD_BOUNDARY_MARKER = "▁"

# Larger chunks share more words and prefixes.
_CHUNK_BYTES = 4 << 20
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18
# Protobuf field numbers for the trainer spec and its model type, and the supported enum values.
_TRAINER_FIELD, _ALGORITHM_FIELD = 2, 3
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A serialised unigram or BPE model, shipped with the job so executors need no model file.

    Pieces must not span words. User-defined symbols are treated as ordinary pieces.
    """

    proto: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> PieceModel:
        model = cls(Path(path).read_bytes())
        _get_codec(model.proto)
        return model

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS ids. Null input returns null."""

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            return [_get_codec(self.proto).encode(texts)]

        return map_chunks(text, encode_batch, "ids array<int>", _CHUNK_BYTES)["ids"]

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null input returns null; out-of-vocabulary ids raise."""

        def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
            return [_get_codec(self.proto).decode(id_lists)]

        return map_chunks(ids, decode_batch, "text string")["text"]


def encode_documents(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add token ``ids`` and a ``round_trip`` flag showing whether they decode to the input text.

    The round trip fails only if the model normalises the text, a character has neither a piece nor
    a byte fallback, or the text contains the word boundary marker. Null text yields null ids and
    empty text an empty array; both round-trip. Texts and words are never truncated. Duplicate rows
    get identical results. Other columns are preserved unless they share a name with an output
    column. Empty input returns an empty DataFrame.
    """

    def encode_and_verify(texts: pa.Array) -> list[pa.Array]:
        codec = _get_codec(model.proto)
        ids = codec.encode(texts)
        return [ids, pc.equal(codec.decode(ids), texts).fill_null(True)]

    schema = "ids array<int>, round_trip boolean"
    return expand_struct(
        docs, map_chunks(text_col, encode_and_verify, schema, _CHUNK_BYTES)
    )


class _Codec:
    """Base codec that holds the vocabulary and implements trie traversal and decoding."""

    def __init__(self, processor: SentencePieceProcessor):
        self._processor = processor
        self._unknown = processor.unk_id()
        self._scores = {}
        self._ids = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[byte := int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([byte]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                if WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER):
                    raise ValueError(f"the piece {piece!r} spans words")
                surfaces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
                if not processor.is_unused(piece_id):
                    self._scores[piece], self._ids[piece] = (
                        processor.get_score(piece_id),
                        piece_id,
                    )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._prefixes = {
            piece[:n] for piece in self._ids for n in range(1, len(piece) + 1)
        }
        self._added_space = (
            b" " if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER) else b""
        )
        self._cache = WordCache(self._of_distinct)

    def encode(self, texts: pa.Array) -> pa.Array:
        normalised = pa.array(
            map(self._processor.normalize, texts.fill_null("").to_pylist()), "string"
        )
        words, word_offsets = _split_on_markers(normalised)
        ids_per_word = self._cache.ids_of(words)
        offsets = ids_per_word.offsets.take(word_offsets)
        return pa.ListArray.from_arrays(
            offsets, ids_per_word.values, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(
            self._surfaces.take(id_lists.flatten()).fill_null(b"")
        )
        text_offsets = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        text_bytes = binary_array(text_offsets, data).to_pylist()
        texts = [
            text.removeprefix(self._added_space).decode(errors="replace")
            for text in text_bytes
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())

    def _last_piece(
        self, word: str, min_start: int, end: int, path: list
    ) -> tuple[str, float]:
        """Return the last piece and the score of the best segmentation of ``word[:end]``."""
        raise NotImplementedError

    def _of_distinct(self, words: pa.Array) -> pa.Array:
        sort_order = pc.sort_indices(words).to_numpy()
        return self._walk(words.take(sort_order).to_pylist()).take(
            np.argsort(sort_order)
        )

    def _walk(self, sorted_words: Iterable[str]) -> pa.Array:
        """Return the token ids for each word, reusing Viterbi state across shared prefixes.

        ``path[n]`` holds the state for the first ``n`` characters of the current word: the best
        last piece, the forward score, and the earliest start index at which a piece can still match.
        """
        path = [("", 0.0, 0)]
        prev_word = ""
        ids = []
        offsets = [0]
        prefixes = self._prefixes
        last_piece = self._last_piece
        for word in sorted_words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            min_start = path[prefix_len][2]
            for end in range(prefix_len + 1, len(word) + 1):
                while min_start < end - 1 and word[min_start:end] not in prefixes:
                    min_start += 1
                path.append((*last_piece(word, min_start, end, path), min_start))
            ids += self._trace_back(path)
            offsets.append(len(ids))
            prev_word = word
        return list_array(offsets, pa.array(ids, pa.int32()))

    def _trace_back(self, path: list) -> list[int]:
        reversed_ids, end = [], len(path) - 1
        while end:
            piece = path[end][0]
            end -= len(piece)
            if (piece_id := self._ids.get(piece)) is not None:
                reversed_ids.append(piece_id)
            elif self._byte_ids:
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                ]
            elif reversed_ids[-1:] != [self._unknown]:
                reversed_ids.append(self._unknown)
        return reversed_ids[::-1]


class _UnigramCodec(_Codec):
    def __init__(self, processor: SentencePieceProcessor):
        super().__init__(processor)
        self._unknown_score = min(self._scores.values(), default=0.0) - _UNKNOWN_PENALTY

    def _last_piece(
        self, word: str, min_start: int, end: int, path: list
    ) -> tuple[str, float]:
        best = "", -math.inf
        for start in range(min_start, end):
            piece = word[start:end]
            fallback_score = self._unknown_score if len(piece) == 1 else -math.inf
            if (
                score := path[start][1] + self._scores.get(piece, fallback_score)
            ) > best[1]:
                best = piece, score
        return best


class _BpeCodec(_Codec):
    def __init__(self, processor: SentencePieceProcessor):
        super().__init__(processor)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _last_piece(
        self, word: str, min_start: int, end: int, path: list
    ) -> tuple[str, float]:
        """Return the last piece of the only finite-score path, defaulting to a single character."""
        for start in range(min_start, end - 1):
            piece = word[start:end]
            if piece in self._ids and self._may_follow(path[start][0], piece):
                return piece, 0.0
        return word[end - 1], 0.0

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE-merging ``left + right`` in rank order ends with the piece ``right``."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return symbols[-1] == right


@lru_cache(2)
def _get_codec(proto: bytes) -> _Codec:
    """Return the model's codec, cached per process so that tasks share its transition cache."""
    algorithm = _parse_protobuf_fields(
        _parse_protobuf_fields(proto).get(_TRAINER_FIELD, b"")
    ).get(_ALGORITHM_FIELD, _UNIGRAM)
    if algorithm not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models are supported")
    codec_cls = _BpeCodec if algorithm == _BPE else _UnigramCodec
    return codec_cls(SentencePieceProcessor(model_proto=proto))


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message into a mapping from each field number to its last value."""
    pos, fields = 0, {}

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] > 127:
            pos += 1
        pos += 1
        return sum((byte & 127) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number], pos = message[pos : pos + length], pos + length
    return fields


def _split_on_markers(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of boundary markers. Return the words and each text's word offset."""
    data, offsets = to_byte_buffers(texts)
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(boundaries, data).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )
