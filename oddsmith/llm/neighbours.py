"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

A vector is represented by a ranked list of its nearest pivots, and each pivot's posting list stores
the vector with that rank. Similar vectors rank the pivots similarly, so a search orders candidates
by Spearman's footrule distance and computes exact cosines only for the best few. See Amato et
al., "MI-File: using inverted files for scalable approximate similarity search" (2014).

The index is sharded by id rather than by pivot, so hot pivots and duplicate vectors cannot skew a
shard. A task holds a bounded group of shards (a rack) in memory and streams query blocks through
it, so each query is shuffled, and its results emitted, once per rack instead of once per shard.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from oddsmith.llm.frames import ship_library
from oddsmith.llm.sampling import sample_by_key
from oddsmith.llm.words import lengths_to_offsets, ranges
from oddsmith.runtime import materialize, stage_width

_MAX_PREFIX = 255
_SAMPLES_PER_PIVOT = 4
_SAME_DIRECTION_COSINE = 1 - 1e-9


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-length pivots and a materialized table of shards, each with vectors and posting lists."""

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    n_shards: int
    n_bytes: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        *,
        n_pivots: int = 1_024,
        prefix: int = 128,
        shard_rows: int = 4_096,
    ) -> "PermutationIndex":
        """Index every valid row by its ``prefix`` nearest of ``n_pivots`` pivots.

        Pivots are selected farthest-first from a sample of at most ``4 * n_pivots`` rows.
        A row is skipped if its id is null, or its vector is null, zero, not of the most common
        dimension, or has a null or non-finite component. For duplicate ids, the vector that sorts
        first is kept. Other columns are ignored. With no valid rows, searches return no results.
        """
        if not 0 < prefix <= _MAX_PREFIX:
            raise ValueError(f"prefix must be from 1 to {_MAX_PREFIX}")
        ship_library(vectors.sparkSession)
        rows = _get_valid_vectors(vectors, id_col, vector_col)
        dimension_counts = rows.groupBy(size("vector").alias("length")).count()
        dimension, n_rows = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        rows = rows.filter(size("vector") == dimension)
        sample = (
            sample_by_key(rows, "id", _SAMPLES_PER_PIVOT * n_pivots)
            .toArrow()
            .sort_by("id")
        )
        pivots = _select_farthest_pivots(
            _rescale_vectors(_to_matrix(sample["vector"], dimension)), n_pivots
        )
        prefix = min(prefix, len(pivots))
        n_shards = max(1, math.ceil(n_rows / shard_rows))
        shards = materialize(_build_index_shards(rows, n_shards, pivots, prefix))
        (n_bytes,) = shards.agg(F.sum(octet_length("content"))).first()
        return cls(pivots, prefix, shards, n_shards, n_bytes or 0)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        *,
        rerank: int = 256,
        skip_own_id: bool = True,
        block_rows: int = 1_024,
        rack_bytes: int = 64 << 20,
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k``.

        ``score`` is the exact cosine similarity, with ties broken by the smaller id. Each shard
        scores its ``rerank`` closest rows by footrule distance; increase it for higher recall.
        Queries are validated like rows in ``build``. ``rack_bytes`` roughly limits the index data
        held by each task and does not affect the result.
        """
        rows = _get_valid_vectors(queries, id_col, vector_col).filter(
            size("vector") == self.pivots.shape[1]
        )
        n_blocks = max(1, math.ceil(rows.count() / block_rows))
        query_blocks = _build_index_shards(rows, n_blocks, self.pivots, self.prefix)
        target_racks = max(
            stage_width(rows.sparkSession), math.ceil(self.n_bytes / rack_bytes)
        )
        n_racks = min(target_racks, self.n_shards)

        def assign_rack(shards: DataFrame, rack: Column, is_query: bool) -> DataFrame:
            return shards.select(
                rack.alias("rack"), lit(is_query).alias("is_query"), "content"
            )

        index_shards = assign_rack(
            self.shards, (col("shard") % n_racks).cast("int"), False
        )
        replicated_queries = assign_rack(
            query_blocks, explode(sequence(lit(0), lit(n_racks - 1))), True
        )
        searcher = _ShardSearcher(self.prefix, max(rerank, k + 1), k, skip_own_id)
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            index_shards.union(replicated_queries)
            .repartitionById(n_racks, "rack")
            .sortWithinPartitions("rack", "is_query")
            .mapInArrow(searcher.racks, "query_id long, vec_id long, score double")
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


@dataclass(frozen=True)
class _Shard:
    """Vectors sorted by id, with their posting lists. Query blocks use the same format.

    The posting list of pivot ``p`` is ``rows`` and ``places`` (pivot ranks) between offsets ``p``
    and ``p + 1``. Vectors keep their input precision, and postings use the smallest dtype that fits.
    """

    ids: np.ndarray
    vectors: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    @classmethod
    def posting(
        cls, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, prefix: int
    ) -> "_Shard":
        similarities = _rescale_vectors(vectors) @ pivots.T
        nearest_pivots = np.array(
            [np.argsort(-row)[:prefix].copy() for row in similarities]
        ).ravel()
        rows, ranks = np.divmod(np.argsort(nearest_pivots, kind="stable"), prefix)
        offsets = lengths_to_offsets(np.bincount(nearest_pivots, minlength=len(pivots)))
        rows = rows.astype(np.min_scalar_type(len(ids)))
        return cls(ids, vectors, offsets, rows, ranks.astype(np.uint8))

    @classmethod
    def from_bytes(cls, content: bytes) -> "_Shard":
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        content = io.BytesIO()
        np.savez(content, **vars(self))
        return content.getvalue()

    def file(self, pivot: int) -> tuple[np.ndarray, np.ndarray]:
        postings = slice(*self.offsets[pivot : pivot + 2])
        return self.rows[postings], self.places[postings].astype(np.int16)

    def footrule(self, queries: "_Shard", prefix: int) -> np.ndarray:
        """Return half the Spearman footrule distance, indexed by query and row.

        Pivots outside a prefix get rank ``prefix``. Rankings with no common pivot have the maximum
        distance, and each common pivot reduces it by ``prefix`` minus the larger of its two ranks.
        So only the posting lists of the queries' pivots are read.
        """
        distance = np.full(
            (len(self.ids), len(queries.ids)), prefix * (prefix + 1) // 2, np.int16
        )
        for pivot in np.flatnonzero(np.diff(queries.offsets)):
            (rows, ranks), (query_rows, query_ranks) = self.file(pivot), queries.file(
                pivot
            )
            query_weights = np.zeros(len(queries.ids), np.int16)
            query_weights[query_rows] = prefix - query_ranks
            distance[rows] -= np.minimum.outer(prefix - ranks, query_weights)
        return np.ascontiguousarray(distance.T)

    def first_copies(self, n: int) -> np.ndarray:
        """Return the first ``n`` row indices of each distinct vector.

        Ties are broken by the smaller id, so later duplicates need no reranking.
        """
        group_ids = np.unique(self.vectors, axis=0, return_inverse=True)[1].ravel()
        return np.sort(
            np.argsort(group_ids, kind="stable")[ranges(0, np.bincount(group_ids)) < n]
        )


@dataclass(frozen=True)
class _ShardSearcher:
    prefix: int
    depth: int
    k: int
    skip_own_id: bool

    def racks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` per rack. A rack's shards must precede its query blocks."""
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for _, rack_rows in groupby(rows, key=lambda row: row["rack"]):
            loaded_shards = []
            for row in rack_rows:
                shard = _Shard.from_bytes(row["content"])
                if not row["is_query"]:
                    loaded_shards.append((shard, shard.first_copies(self.k + 1)))
                elif loaded_shards:
                    matches = [
                        x for entry in loaded_shards for x in self._found(*entry, shard)
                    ]
                    yield self._best(matches)

    def _found(
        self, shard: _Shard, candidates: np.ndarray, queries: _Shard
    ) -> Iterator[tuple]:
        vectors = _rescale_vectors(shard.vectors)
        query_vectors = _rescale_vectors(queries.vectors)
        norms = _l2_norms(vectors)
        query_norms = _l2_norms(query_vectors)
        for query_index, distances in enumerate(shard.footrule(queries, self.prefix)):
            rows = candidates[
                np.argsort(distances[candidates], kind="stable")[: self.depth]
            ]
            if self.skip_own_id:
                rows = rows[shard.ids[rows] != queries.ids[query_index]]
            dot_products = (vectors[rows] * query_vectors[query_index]).sum(axis=1)
            scores = dot_products / (norms[rows] * query_norms[query_index])
            top_k = np.lexsort((rows, -scores))[: self.k]
            yield queries.ids[query_index].repeat(len(top_k)), shard.ids[
                rows[top_k]
            ], scores[top_k]

    def _best(self, matches: list[tuple]) -> pa.RecordBatch:
        query_ids, ids, scores = map(np.concatenate, zip(*matches))
        rank = ranges(0, np.unique(query_ids, return_counts=True)[1])
        top_k = np.lexsort((ids, -scores, query_ids))[rank < self.k]
        columns = [query_ids[top_k], ids[top_k], scores[top_k]]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _get_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = rows.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    if dict(rows.dtypes)["vector"] != "array<float>":
        rows = rows.withColumn("vector", col("vector").cast("array<double>"))
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid_rows = rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return materialize(valid_rows.groupBy("id").agg(F.min("vector").alias("vector")))


def _to_matrix(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, keeping squares finite and cosines unchanged."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _select_farthest_pivots(vectors: np.ndarray, n: int) -> np.ndarray:
    """Select up to ``n`` unit pivots farthest-first, so dense clusters are not overrepresented."""
    unit_vectors = vectors / _l2_norms(vectors)[:, None]
    max_cosines = np.full(len(vectors), -1.0)
    selected = []
    while len(selected) < n and max_cosines.min(initial=1.0) < _SAME_DIRECTION_COSINE:
        selected.append(max_cosines.argmin())
        max_cosines = np.maximum(max_cosines, unit_vectors @ unit_vectors[selected[-1]])
    return unit_vectors[selected]


def _build_index_shards(
    rows: DataFrame, n_shards: int, pivots: np.ndarray, prefix: int
) -> DataFrame:
    """Hash-partition vectors by id and return one row per serialized shard."""

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        vectors = _to_matrix(table["vector"], pivots.shape[1])
        shard = _Shard.posting(table["id"].to_numpy(), vectors, pivots, prefix)
        return pa.table({"shard": table["shard"][:1], "content": [shard.to_bytes()]})

    return (
        rows.withColumn("shard", pmod(xxhash64("id"), lit(n_shards)))
        .repartition(min(stage_width(rows.sparkSession), 4 * n_shards), "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, "shard long, content binary")
    )
