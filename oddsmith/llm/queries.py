"""Queries that run each corpus operator with production settings on a data directory.

The directory holds Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from oddsmith.llm import warc
from oddsmith.llm.language import fit_language_model, identify_language
from oddsmith.llm.line_dedup import LineDedupConfig, deduplicate_lines_with_stats
from oddsmith.llm.near_dedup import JaccardSimilarity, find_duplicate_groups
from oddsmith.llm.neighbours import PermutationIndex
from oddsmith.llm.packing import pack_documents
from oddsmith.llm.quality_classifier import fit_quality_model, score_quality
from oddsmith.llm.quality_rules import fit_line_model, judge_quality
from oddsmith.llm.sentence_pieces import PieceModel, encode_documents
from oddsmith.llm.tokens import TextTokenizer
from oddsmith.llm.toxicity import fit_toxicity, score_toxicity
from oddsmith.operators.salting import add_salt, salted_left_join
from oddsmith.runtime import materialize, make_scratch_path
from oddsmith.sources.storage import join_path

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
LINE_DEDUP_CONFIG = LineDedupConfig(min_chars=20, min_docs=3, keep_last=True)
WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string; null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a third of them ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = score_toxicity(docs, model, TOXICITY_THRESHOLD)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking pairs with at least 85% Jaccard similarity on 5-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_duplicate_groups(
        docs, JaccardSimilarity(min_percent=85, shingle_words=5)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word, symbol and repetition counts and its quality filter flags."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, fit_line_model(docs)).drop("text", "content_lines")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, normalise the archives, and read back per-page metadata.

    Sizes and digests are computed from the payloads read; revisit records inherit them from the
    response they refer to.
    """
    base_dir = output_dir or make_scratch_path(spark, "warc")
    monolithic_dir = join_path(base_dir, "monolithic")
    indexed_dir = join_path(base_dir, "indexed")
    warc.write_monolithic(
        warc.build_page_records(read_table(spark, data_dir, "pages")), monolithic_dir
    )
    warc.normalise_archives(spark, monolithic_dir, indexed_dir)
    records = materialize(
        warc.read_records(warc.read_index(spark, indexed_dir)).select(
            col("fields")[warc.PAGE_ID_FIELD].cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            coalesce(col("fields")["warc-refers-to"], "record_id").alias("response_id"),
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    revisits = salted_left_join(
        add_salt(revisits, "page_id"), originals, ["response_id"]
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response_id")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of them ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with a fifth of them ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model, QUALITY_THRESHOLD)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other embeddings for each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether its text round-trips."""
    model = PieceModel.from_file(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = encode_documents(read_table(spark, data_dir, "documents"), model)
    n_tokens = coalesce(array_size("ids"), lit(0)).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "round_trip", "ids")


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token windows; return each piece's position and token id CRC-32."""
    tokenizer = TextTokenizer.from_file(
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer, END_OF_DOCUMENT, WINDOW_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents; return line counts and each cleaned text's SHA-256."""
    cleaned = deduplicate_lines_with_stats(
        read_table(spark, data_dir, "documents"), LINE_DEDUP_CONFIG
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
