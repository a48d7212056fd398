"""Pack documents into fixed-length training windows with a target mixture of sources.

Each source is a queue of tokens. For each window, deficit round-robin credits every queue with its
quantum and dequeues tokens to cover its deficit, splitting documents as needed. Rounding remainders
carry over to later windows, and an exhausted queue's share is redistributed to the others.

Credit depends only on the output position. A task can therefore start at any window with exactly
the deficits that a sequential pass over all earlier windows would produce, so windows are packed
in parallel spans of bounded size regardless of source skew.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
)

from oddsmith.llm.frames import iter_chunks, with_join_hint, ship_library
from oddsmith.llm.tokens import TextTokenizer
from oddsmith.llm.words import binary_array, lengths_to_offsets, ranges, to_byte_buffers
from oddsmith.runtime import materialize, make_scratch_path, stage_width
from oddsmith.sources.storage import write_table

_CHUNK_BYTES = 4 << 20
_WEIGHT_SCALE = 10**12
_TOKENS_SCHEMA = "doc_id long, source string, queue int, block int, before long, doc_tokens long, ids binary"
_PARTS_SCHEMA = (
    "doc_id long, source string, queue int, doc_tokens long, position long, "
    "span int, start long, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id long, source string, doc_tokens long, "
    "start long, length long, sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class RoundRobin:
    """Schedule of ``(queue_id, token_count, quantum)`` queues, ordered by earliest exhaustion."""

    queues: tuple[tuple[int, int, int], ...]
    n_tokens: int
    all_quanta: int

    @classmethod
    def over(
        cls, token_counts: Mapping[int, int], quanta: Mapping[int, int]
    ) -> "RoundRobin":
        def exhaustion_key(queue: int) -> tuple:
            return (
                Fraction(token_counts[queue], quanta[queue])
                if quanta.get(queue)
                else inf
            ), queue

        queues = tuple(
            (x, token_counts[x], quanta.get(x, 0))
            for x in sorted(token_counts, key=exhaustion_key)
        )
        return cls(
            queues, sum(token_counts.values()), sum(quantum for *_, quantum in queues)
        )

    def credit(self, position: int) -> dict[int, int]:
        """Return per-queue counts of the first ``position`` output tokens (non-decreasing)."""
        unallocated = min(position, self.n_tokens)
        credit = {}
        remaining_tokens = self.n_tokens
        remaining_quanta = self.all_quanta
        for queue, token_count, quantum in self.queues:
            remaining_tokens -= token_count
            fair_share = (
                (unallocated * quantum + remaining_quanta // 2) // remaining_quanta
                if remaining_quanta
                else unallocated
            )
            credit[queue] = min(
                token_count, max(fair_share, unallocated - remaining_tokens)
            )
            unallocated -= credit[queue]
            remaining_quanta -= quantum
        return credit


def pack_documents(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    *,
    max_queues: int = 64,
    span_windows: int = 256,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into windows without gaps.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, its ``start`` in the
    document, ``length``, ``sequence_id``, its ``offset`` in that sequence, and ``ids`` as
    little-endian unsigned 32-bit integers. Only the last window can be partial. Each queue
    preserves input order.

    ``weights`` sets the target proportions. Unlisted sources share one queue, weighted by the
    ``None`` entry; a queue with no weight is served once the others are exhausted. By default
    every window matches the corpus proportions, with one queue for each of the ``max_queues``
    largest sources and one for the rest. No token is dropped or duplicated.

    Null text is treated as empty, a null source uses the shared queue, and null ids are preserved.
    Long documents span as many windows as needed. Duplicate rows are each packed. Other columns
    are ignored. Empty input produces empty output.
    """
    if weights is not None and (
        min(weights.values(), default=0) < 0 or not any(weights.values())
    ):
        raise ValueError("weights must not be negative, nor all zero")
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        col(source_col).cast("string").alias("source"),
        col(text_col).alias("text"),
    )
    sources = (
        sorted(set(weights) - {None})
        if weights
        else _get_largest_sources(docs, max_queues)
    )
    source_index = array_position(lit(sources).cast("array<string>"), col("source"))
    queued_docs = docs.withColumn("queue", coalesce(source_index.cast("int"), lit(0)))
    id_type = np.dtype("<u2" if max(tokenizer.largest_id, end_id) < 1 << 16 else "<u4")
    tokens = write_table(
        _tokenize_documents(queued_docs, tokenizer, end_id, id_type),
        make_scratch_path(spark, "tokens"),
    )

    block_offsets = materialize(_compute_block_offsets(tokens))
    token_counts = dict(block_offsets.groupBy("queue").agg(F.sum("n_tokens")).collect())
    quanta = token_counts
    if weights:
        scale = _WEIGHT_SCALE / max(weights.values())
        quanta = {
            x: round(weights.get(name, 0) * scale)
            for x, name in enumerate([None, *sources])
        }
    packer = _Packer(
        RoundRobin.over(token_counts, quanta), window, span_windows, id_type
    )

    def pack_span(parts: pa.Table) -> pa.Table:
        return packer.pack(parts)

    return (
        tokens.join(with_join_hint(block_offsets), ["queue", "block"])
        .withColumn("position", col("block_start") + col("before"))
        .mapInArrow(packer.cut_at_spans, _PARTS_SCHEMA)
        .repartitionById(stage_width(spark), "span")
        .groupBy("span")
        .applyInArrow(pack_span, _PIECES_SCHEMA)
    )


def assemble_windows(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``piece_lengths`` (for attention masks) and padded ``ids`` per ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(col("pieces.ids"), lit(b""), lambda acc, x: concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.length").alias("piece_lengths"),
            rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        )
    )


def _get_largest_sources(docs: DataFrame, limit: int) -> list[str]:
    counts = docs.dropna(subset="source").groupBy("source").count()
    return [
        row.source
        for row in counts.orderBy(desc("count"), "source").limit(limit).collect()
    ]


def _tokenize_documents(
    docs: DataFrame, tokenizer: TextTokenizer, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize each document and record its position within its partition.

    ``block`` is the partition id; ``before`` counts the queue's earlier tokens in that partition.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_counts = Counter()
        for batch in batches:
            remaining = batch.select(["doc_id", "source", "queue"])
            for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                rows = remaining[: len(texts)]
                remaining = remaining[len(texts) :]
                ids, offsets = tokenizer.encode(texts)
                lengths = np.diff(offsets).astype(np.int64) + 1
                queue_offsets = []
                for queue, length in zip(rows["queue"].to_pylist(), lengths.tolist()):
                    queue_offsets.append(token_counts[queue])
                    token_counts[queue] += length
                terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
                yield _append_columns(
                    rows,
                    block=np.full(len(rows), partition_id, np.int32),
                    before=queue_offsets,
                    doc_tokens=lengths,
                    ids=_serialise_token_ids(terminated_ids, lengths),
                )

    return docs.mapInArrow(tokenize_partition, _TOKENS_SCHEMA)


def _compute_block_offsets(tokens: DataFrame) -> DataFrame:
    """Compute the start offset of each block in each queue.

    Each window partition holds one row per task, not one per document.
    """
    running_total = F.sum("n_tokens").over(Window.partitionBy("queue").orderBy("block"))
    block_sizes = tokens.groupBy("queue", "block").agg(
        F.sum("doc_tokens").alias("n_tokens")
    )
    return block_sizes.withColumn("block_start", running_total - col("n_tokens"))


def _append_columns(
    rows: pa.RecordBatch | pa.Table, **columns
) -> pa.RecordBatch | pa.Table:
    for name, values in columns.items():
        rows = rows.append_column(name, pa.array(values))
    return rows


def _serialise_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return binary_array(lengths_to_offsets(lengths) * ids.itemsize, ids).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class _Packer:
    schedule: RoundRobin
    window: int
    span_windows: int
    id_type: np.dtype

    def cut_at_spans(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split each document at its queue's span boundaries."""
        span_tokens = self.window * self.span_windows
        spans = range(self.schedule.n_tokens // span_tokens + 1)
        get_span_ends = lru_cache(1 << 12)(
            lambda span: self.schedule.credit((span + 1) * span_tokens)
        )
        for batch in batches:
            rows, parts = (
                batch.select(["doc_id", "source", "queue", "doc_tokens", "position"]),
                [],
            )
            doc_ranges = zip(
                *(
                    rows[name].to_pylist()
                    for name in ("queue", "position", "doc_tokens")
                )
            )
            for row, (queue, position, n_tokens) in enumerate(doc_ranges):
                start = 0
                while start < n_tokens:
                    span = bisect_right(
                        spans, position + start, key=lambda x: get_span_ends(x)[queue]
                    )
                    end = min(n_tokens, get_span_ends(span)[queue] - position)
                    parts.append((row, span, start, end - start))
                    start = end
            row, span, start, length = np.array(parts, np.int64).reshape(-1, 4).T
            ids = _serialise_token_ids(
                to_byte_buffers(batch["ids"])[0].view(self.id_type), length
            )
            yield _append_columns(
                rows.take(row), span=pa.array(span, pa.int32()), start=start, ids=ids
            )

    def pack(self, parts: pa.Table) -> pa.Table:
        """Pack one span's document parts into windows, returning one row per piece."""
        parts = parts.sort_by([("queue", "ascending"), ("position", "ascending")])
        data, part_offsets = to_byte_buffers(parts["ids"].combine_chunks())
        part_offsets = part_offsets // self.id_type.itemsize
        queues, first_indices = np.unique(parts["queue"].to_numpy(), return_index=True)
        heads = dict(zip(queues.tolist(), first_indices.tolist()))
        pieces = self._serve(
            parts["span"][0].as_py(), heads, np.diff(part_offsets).tolist()
        )
        row, start_in_part, length, sequence_id, offset = np.array(
            list(pieces), np.int64
        ).T
        ids = data.view(self.id_type)[
            ranges(part_offsets[row] + start_in_part, length)
        ].astype("<u4")
        return _append_columns(
            parts.select(["doc_id", "source", "doc_tokens"]).take(row),
            start=parts["start"].to_numpy()[row] + start_in_part,
            length=length,
            sequence_id=sequence_id,
            offset=offset,
            ids=_serialise_token_ids(ids, length),
        )

    def _serve(
        self, span: int, heads: dict[int, int], lengths: list[int]
    ) -> Iterator[tuple]:
        """Run deficit round-robin over one span; ``heads`` maps each queue to its front row."""
        first_window = span * self.span_windows
        served = self.schedule.credit(first_window * self.window)
        consumed = dict.fromkeys(heads, 0)
        for sequence_id in range(first_window, first_window + self.span_windows):
            credit = self.schedule.credit((sequence_id + 1) * self.window)
            offset = 0
            for queue in heads:
                deficit = credit[queue] - served[queue]
                while deficit:
                    row = heads[queue]
                    length = min(deficit, lengths[row] - consumed[queue])
                    yield row, consumed[queue], length, sequence_id, offset
                    deficit = deficit - length
                    offset = offset + length
                    consumed[queue] += length
                    if consumed[queue] == lengths[row]:
                        heads[queue], consumed[queue] = row + 1, 0
            served = credit
