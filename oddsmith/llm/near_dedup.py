"""Group near-duplicate documents by shingle set similarity, and keep one per group.

1. Documents with identical sets are linked to the smallest id, which represents them from then on.
2. MinHash LSH puts similar sets into buckets. Each bucket yields a star of candidate edges from its
   first document (the hub) to the others, so candidates grow linearly rather than quadratically.
3. Candidates are verified on their full sets, and the edges are merged into connected components.
4. A star misses edges between members that are not similar to its hub. So where a bucket still
   spans several components, every document outside the largest one also becomes a hub. These stars
   are verified exactly, in tiles of bounded size, and tasks emit only cross-component edges.

There are no false positives, and no match between documents that share a bucket is missed. Every
join on a set, bucket, hub or component is salted, because those keys can be heavily skewed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from oddsmith.llm.components import connected_components
from oddsmith.llm.frames import with_join_hint, temp_column_name
from oddsmith.llm.minhash import MinHash
from oddsmith.llm.words import lengths_to_offsets
from oddsmith.operators.salting import (
    add_salt,
    salted_left_join,
    join_salted_aggregates,
)
from oddsmith.runtime import materialize

TILE_SHINGLES = 400_000

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``min_percent``."""

    min_percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")

    @property
    def minhash(self) -> MinHash:
        return MinHash.finding(self.min_percent / 100, self.shingle_words)

    def holds(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def find_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row, based on its full text.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Text
    that is null or has no words matches nothing. Rows that share an id are one document with the
    edges of all their texts. A row with a null id matches nothing, has no component and is kept.
    Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    minhash = similarity.minhash
    sketches = materialize(
        texts.select("doc_id", minhash.sketch("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    exact_duplicates = materialize(_find_identical_shingle_sets(valid_sketches))
    representatives = valid_sketches.join(
        with_join_hint(exact_duplicates), ["doc_id", *_DIGEST_COLUMNS], "left_anti"
    )
    buckets = materialize(find_candidate_buckets(representatives))

    candidates = materialize(buckets.select("doc_id").distinct())
    shingle_sets = materialize(
        texts.join(with_join_hint(candidates), "doc_id", "left_semi").select(
            "doc_id", minhash.shingles("text").alias("shingles")
        )
    ).filter(F.size("shingles") > 0)
    edges = exact_duplicates.select("doc_id", "hub").union(
        _verify_star_edges(buckets, shingle_sets, similarity)
    )
    components = connected_components(edges).toDF("doc_id", "component")
    missed_edges = materialize(
        _find_cross_component_edges(buckets, shingle_sets, components, similarity)
    )
    if missed_edges.count():
        components = connected_components(components.union(missed_edges)).toDF(
            "doc_id", "component"
        )

    component_id = coalesce("component", "doc_id").alias("component_id")
    is_kept = col("component").isNull().alias("kept")
    with_components = sketches.join(components, "doc_id", "left")
    return with_components.select("doc_id", "n_shingles", component_id, is_kept)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the original row of each document that ``find_duplicate_groups`` keeps.

    If several rows share a kept id, only the one whose text sorts last is returned.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    duplicate_ids = materialize(
        find_duplicate_groups(docs, similarity, id_col, text_col)
        .dropna(subset="doc_id")
        .groupBy(col("doc_id").alias(key_col), "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    join_condition = col(id_col) == col(key_col)
    unique_docs = docs.join(
        with_join_hint(duplicate_ids.select(key_col)), join_condition, "left_anti"
    )
    repeated_kept_ids = duplicate_ids.filter("kept").select(key_col)
    if not repeated_kept_ids.count():
        return unique_docs
    return unique_docs.union(
        docs.join(with_join_hint(repeated_kept_ids), join_condition, "left_semi")
        .withColumn(
            rank_col,
            row_number().over(Window.partitionBy(id_col).orderBy(desc(text_col))),
        )
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_id, hub, n_members)`` for LSH buckets with multiple documents."""
    members = add_salt(
        sketches.select("doc_id", explode("buckets").alias("bucket")), "doc_id"
    )
    aggregates = F.min("doc_id").alias("hub"), count("*").alias("n_members")
    return join_salted_aggregates(members, ["bucket"], *aggregates).filter(
        "n_members > 1"
    )


def _size(shingles: Column | str) -> Column:
    return F.size(shingles).cast("long")


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Find documents with the same shingle set as a document with a smaller id (``hub``)."""
    digests = add_salt(sketches.select("doc_id", *_DIGEST_COLUMNS), "doc_id")
    aggregates = F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    return join_salted_aggregates(digests, _DIGEST_COLUMNS, *aggregates).filter(
        "hub < last AND hub < doc_id"
    )


def _verify_star_edges(
    buckets: DataFrame, shingle_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    candidate_edges = materialize(
        buckets.filter("doc_id != hub").select("doc_id", "hub").distinct()
    )
    overlap = _size(array_intersect("shingles", "hub_shingles"))
    return (
        salted_left_join(
            add_salt(candidate_edges, "doc_id"),
            shingle_sets.toDF("hub", "hub_shingles"),
            ["hub"],
        )
        .join(shingle_sets, "doc_id")
        .filter(similarity.holds(overlap, _size("shingles"), _size("hub_shingles")))
        .select("doc_id", "hub")
    )


def _find_cross_component_edges(
    buckets: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Find edges between components that share a bucket but were not connected by its star."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_block_pair_edges(tile, similarity)

    members = materialize(
        _get_unresolved_neighbourhoods(buckets, components).join(shingle_sets, "doc_id")
    )
    return (
        _build_block_pairs(_prune_by_overlap_bound(members, similarity))
        .groupBy("neighbourhood", "hub_block", "member_block")
        .applyInArrow(find_tile_edges, "one long, other long")
    )


def _get_unresolved_neighbourhoods(
    buckets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of multi-component buckets, grouped by the bucket's smallest component id.

    Grouping shuffles a document about once, even if it collides with the same documents in many
    bands. Two-member buckets are skipped, because their only pair was verified as a star edge.
    """
    members = (
        buckets.filter(col("n_members") > 2)
        .join(components, "doc_id", "left")
        .select("bucket", "doc_id", coalesce("component", "doc_id").alias("component"))
    )
    aggregates = F.min("component").alias("neighbourhood"), F.max("component").alias(
        "last"
    )
    with_component_range = join_salted_aggregates(
        add_salt(members, "doc_id"), ["bucket"], *aggregates
    )
    unresolved = with_component_range.filter("neighbourhood < last")
    return unresolved.select("neighbourhood", "doc_id", "component").distinct()


def _prune_by_overlap_bound(
    members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Drop sets with too many unshared shingles to meet the threshold with any neighbour.

    This exact bound prunes, in linear time, the many documents that only share a passage.
    """
    members = members.withColumn("member", xxhash64("neighbourhood", "shingles"))
    unshared_counts = (
        members.select("neighbourhood", "member", explode("shingles").alias("shingle"))
        .groupBy(xxhash64("neighbourhood", "shingle"))
        .agg(count("*").alias("n_holders"), F.min("member").alias("member"))
        .filter(col("n_holders") == 1)
        .groupBy("member")
        .agg(count("*").alias("n_own"))
    )
    max_overlap = _size("shingles") - coalesce("n_own", lit(0))
    can_match = similarity.holds(max_overlap, _size("shingles"), max_overlap)
    return materialize(
        members.join(unshared_counts, "member", "left").filter(can_match)
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood's hubs and members into blocks, and build all block pairs."""
    n_blocks = ceil(F.sum("weight") / TILE_SHINGLES)
    n_hub_blocks = ceil((F.sum("weight") - F.max("weight")) / TILE_SHINGLES)
    block_layout = (
        members.groupBy("neighbourhood", "component")
        .agg(F.sum(_size("shingles")).alias("weight"))
        .groupBy("neighbourhood")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("main"),
            n_blocks.alias("n_blocks"),
            n_hub_blocks.alias("n_hub_blocks"),
        )
        .filter(col("n_hub_blocks") > 0)
    )
    with_layout = salted_left_join(
        add_salt(members, "member"), block_layout, ["neighbourhood"]
    ).dropna(subset="main")

    def assign_block(count_col: str) -> Column:
        return pmod("member", count_col)

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0).cast("long"), col(count_col) - 1))

    def build_side(
        df: DataFrame, is_hub: bool, hub_block: Column, member_block: Column
    ) -> DataFrame:
        block_columns = hub_block.alias("hub_block"), member_block.alias("member_block")
        hub_flag = lit(is_hub).alias("is_hub")
        return df.select(
            "neighbourhood", *block_columns, hub_flag, "component", "shingles"
        )

    hubs = build_side(
        with_layout.filter("component != main"),
        True,
        assign_block("n_hub_blocks"),
        explode_blocks("n_blocks"),
    )
    return hubs.union(
        build_side(
            with_layout, False, explode_blocks("n_hub_blocks"), assign_block("n_blocks")
        )
    )


def _find_block_pair_edges(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Return a spanning forest of the cross-component edges between a tile's hubs and members."""
    tile = tile.sort_by("is_hub")
    shingle_lists = tile["shingles"].combine_chunks()
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    encoded = shingle_lists.flatten().dictionary_encode()
    shingle_ids = encoded.indices.to_numpy().astype(np.intp)
    n_members = len(tile) - int(tile["is_hub"].to_numpy().sum())
    component_ids = tile["component"].to_numpy().copy()
    edges = []
    for hub in range(n_members, len(tile)):
        in_hub = np.zeros(len(encoded.dictionary), np.uint8)
        in_hub[shingle_ids[offsets[hub] : offsets[hub + 1]]] = 1
        is_shared = in_hub[shingle_ids[: offsets[n_members]]]
        overlap = np.add.reduceat(is_shared, offsets[:n_members], dtype=np.int64)
        is_similar = similarity.holds(overlap, sizes[:n_members], sizes[hub])
        matched_components = np.setdiff1d(
            component_ids[:n_members][is_similar], component_ids[hub]
        )
        edges += [(component_ids[hub], dst) for dst in matched_components]
        component_ids[np.isin(component_ids, matched_components)] = component_ids[hub]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": src, "other": dst})
