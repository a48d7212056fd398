"""Remove lines repeated across many documents, using DataFrame functions only.

Lines are reduced to 128-bit hashes, which are range-partitioned and sorted by document and
position. A window over each hash finds its first document, which keeps the line. The results are
encoded as a compressed keep bitmap per document; no text is shuffled to compute them.

Hot hashes that would skew a partition are salted into slices by document. Each slice goes through
the same window, and the per-slice aggregates are then merged, so the result is unchanged.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    asc,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    first,
    floor,
    get,
    length,
    lit,
    lower,
    map_from_entries,
    map_keys,
    map_values,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from oddsmith.llm.frames import temp_column_name
from oddsmith.llm.words import WHITESPACE
from oddsmith.runtime import materialize, stage_width

_HASH_COLUMNS = ["hash_high", "hash_low"]
_WORD_BITS = 64
# A hash is salted if sampling suggests that it fills at least a tenth of a partition.
_SAMPLES_PER_PARTITION = 200
_HOT_HASH_SAMPLE_THRESHOLD = 20


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for which lines count as duplicates and which document keeps them.

    A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased. A key of at least
    ``min_chars`` code points found in at least ``min_docs`` documents is kept only in the one with
    the smallest id, or the largest with ``keep_last``. That document keeps all its occurrences.
    """

    min_chars: int = 20
    min_docs: int = 3
    keep_last: bool = False


def build_keep_bitmaps(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, text_hash, keep_bitmap)`` for each document with lines to drop.

    The bitmap maps ``n`` to the keep bits of lines ``64n`` to ``64n + 63``, lowest bit first, and
    omits words that are all ones. ``text_hash`` distinguishes texts that share an id.
    """
    occurrences = materialize(_extract_line_occurrences(docs, config, id_col, text_col))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), col("position") % _WORD_BITS
    )
    bitmap_words = (
        _find_lines_to_drop(occurrences, config)
        .groupBy(
            "doc_id", "text_hash", _bitmap_word_index(col("position")).alias("word")
        )
        .agg(bitwise_not(bit_or(bit_mask)).alias("bits"))
    )
    entries = sort_array(collect_list(struct("word", "bits")))
    return bitmap_words.groupBy("doc_id", "text_hash").agg(
        map_from_entries(entries).alias("keep_bitmap")
    )


def deduplicate_lines_with_stats(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each row and add ``n_lines`` (original count) and ``n_dropped``.

    Null or empty text counts as one empty line and is unchanged; text with all its lines dropped
    becomes empty. Text is never truncated. Rows that share an id count as one document, but lines
    are dropped per row. Rows with a null id are neither counted nor changed. Other columns pass
    through, unless overwritten by the two added columns. Empty input produces empty output.
    """
    temp_col = temp_column_name()
    text = col(text_col)
    bitmap = col(temp_col)["keep_bitmap"]
    n_dropped = aggregate(
        map_values(bitmap), lit(0), lambda acc, bits: acc + bit_count(bitwise_not(bits))
    )
    output_columns = {
        text_col: apply_keep_bitmap(text, bitmap),
        "n_lines": size(_split_lines(text)).cast("long"),
        "n_dropped": coalesce(n_dropped, lit(0)).cast("long"),
    }
    return (
        _join_keep_bitmaps(docs, config, id_col, text_col, temp_col)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def deduplicate_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate lines like ``deduplicate_lines_with_stats``, without adding columns."""
    temp_col = temp_column_name()
    text = apply_keep_bitmap(col(text_col), col(temp_col)["keep_bitmap"])
    return (
        _join_keep_bitmaps(docs, config, id_col, text_col, temp_col)
        .withColumn(text_col, text)
        .drop(temp_col)
    )


def apply_keep_bitmap(text: Column, bitmap: Column) -> Column:
    """Filter the lines of a text by its keep bitmap. A null bitmap keeps every line."""
    all_ones = lit(-1).cast("long")
    bitmap_words = transform(
        sequence(lit(0), array_max(map_keys(bitmap))),
        lambda word_index: coalesce(try_element_at(bitmap, word_index), all_ones),
    )

    def filter_lines(dense_bitmap: Column) -> Column:
        def is_kept(_: Column, position: Column) -> Column:
            bits = coalesce(get(dense_bitmap, _bitmap_word_index(position)), all_ones)
            return bit_get(bits, position % _WORD_BITS) == 1

        return array_join(F.filter(_split_lines(text), is_kept), "\n")

    # The one-element array makes Spark unpack the bitmap once per document, not once per line.
    return when(bitmap.isNull(), text).otherwise(
        transform(array(bitmap_words), filter_lines)[0]
    )


def _join_keep_bitmaps(
    docs: DataFrame,
    config: LineDedupConfig,
    id_col: str,
    text_col: str,
    struct_col: str,
) -> DataFrame:
    bitmaps = build_keep_bitmaps(docs, config, id_col, text_col).select(
        struct("*").alias(struct_col)
    )
    bitmap_row = col(struct_col)
    join_condition = (col(id_col) == bitmap_row["doc_id"]) & (
        xxhash64(text_col) == bitmap_row["text_hash"]
    )
    return docs.join(bitmaps.hint("shuffle_hash"), join_condition, "left")


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _bitmap_word_index(position: Column) -> Column:
    return floor(position / _WORD_BITS).cast("int")


def _extract_line_occurrences(
    docs: DataFrame, config: LineDedupConfig, id_col: str, text_col: str
) -> DataFrame:
    numbered_lines = posexplode(_split_lines(col("text"))).alias("position", "line")
    lines = (
        docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
        .dropna()
        .withColumn("text_hash", xxhash64("text"))
        .select("doc_id", "text_hash", numbered_lines)
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(length("line") >= config.min_chars)
    )
    # ``lower`` is far faster than ``translate``, but would also lowercase non-ASCII letters.
    key = when(length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    hashes = [xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS]
    return lines.withColumn("key", key).select(
        *hashes, "doc_id", "text_hash", "position"
    )


def _find_hot_hashes(occurrences: DataFrame, n_partitions: int) -> DataFrame:
    """Find up to ``10 * n_partitions`` hot hashes. They affect partitioning only, never results."""
    fraction = min(
        1.0, _SAMPLES_PER_PARTITION * n_partitions / max(occurrences.count(), 1)
    )
    return materialize(
        occurrences.sample(fraction=fraction, seed=0)
        .groupBy(*_HASH_COLUMNS)
        .agg(count("*").alias("draws"))
        .filter(col("draws") >= _HOT_HASH_SAMPLE_THRESHOLD)
        .orderBy(desc("draws"), *_HASH_COLUMNS)
        .limit(n_partitions * _SAMPLES_PER_PARTITION // _HOT_HASH_SAMPLE_THRESHOLD)
    )


def _with_run_stats(occurrences: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Add the first document (``keeper``) and the document count for each hash and slice."""
    n_partitions = stage_width(occurrences.sparkSession)
    doc_order = desc("doc_id") if config.keep_last else asc("doc_id")
    run_window = Window.partitionBy(*_HASH_COLUMNS, "slice")
    ordered_window = run_window.orderBy(doc_order)
    salt = pmod(xxhash64("doc_id"), lit(4 * n_partitions))
    return (
        occurrences.join(
            broadcast(_find_hot_hashes(occurrences, n_partitions)),
            _HASH_COLUMNS,
            "left",
        )
        .withColumn("slice", when(col("draws").isNotNull(), salt))
        .drop("draws")
        .repartitionByRange(n_partitions, *_HASH_COLUMNS, "slice")
        .sortWithinPartitions(*_HASH_COLUMNS, "slice", doc_order, "position")
        .select(
            "*",
            first("doc_id").over(ordered_window).alias("keeper"),
            dense_rank().over(ordered_window).alias("n_docs"),
            (row_number().over(ordered_window) == 1).alias("opens_run"),
        )
        .withColumn("n_docs", F.max("n_docs").over(run_window))
    )


def _find_lines_to_drop(occurrences: DataFrame, config: LineDedupConfig) -> DataFrame:
    def should_drop(doc_count_col: str, keeper_col: str) -> Column:
        return (col(doc_count_col) >= config.min_docs) & (
            col("doc_id") != col(keeper_col)
        )

    is_salted = col("slice").isNotNull()
    candidates = materialize(
        _with_run_stats(occurrences, config).filter(
            is_salted | should_drop("n_docs", "keeper")
        )
    )
    keeper_agg = F.max if config.keep_last else F.min
    merged_stats = (
        candidates.filter(is_salted & col("opens_run"))
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.sum("n_docs").alias("all_docs"),
            keeper_agg("keeper").alias("overall_keeper"),
        )
    )
    return candidates.join(broadcast(merged_stats), _HASH_COLUMNS, "left").filter(
        ~is_salted | should_drop("all_docs", "overall_keeper")
    )
