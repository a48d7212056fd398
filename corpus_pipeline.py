"""Pipeline that turns raw documents into packed training windows.

Each stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve the input schema. Every result is written to Parquet and read back, so losing an
executor recomputes at most part of one stage.

Every stage returns empty output for empty input, processes texts of any length without truncation,
and passes unused columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from oddsmith.cli import main
from oddsmith.llm.language import fit_language_model
from oddsmith.llm.line_dedup import deduplicate_lines
from oddsmith.llm.near_dedup import JaccardSimilarity, drop_near_duplicates
from oddsmith.llm.packing import pack_documents
from oddsmith.llm.quality_classifier import fit_quality_model
from oddsmith.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    QUALITY_THRESHOLD,
    LINE_DEDUP_CONFIG,
    WINDOW_TOKENS,
    read_table,
    resolve_tokenizer_path,
)
from oddsmith.llm.tokens import TextTokenizer
from oddsmith.runtime import make_scratch_path
from oddsmith.sources.storage import join_path, write_table


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with an ambiguous language, using dictionaries fitted on ``lang``.

    Null texts, empty texts, texts without letters and ties are dropped. Rows with a null id or
    ``lang`` are excluded from training but still classified. If no row has a ``lang``, all rows
    are dropped.
    """
    return docs.filter(~fit_language_model(docs).verdict("text")["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Null and empty texts are scored by the bias term alone. With no labels, all documents are kept.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.verdict("text", QUALITY_THRESHOLD)["predicted"] == 1)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and recompute ``n_chars``.

    Only the last document keeps a shared line. No row is dropped, even if its text becomes empty.
    Null texts and rows without an id are unchanged.
    """
    deduped_df = deduplicate_lines(docs, LINE_DEDUP_CONFIG)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (80% Jaccard on five-word shingles).

    Rows with no words or no id are never grouped and are kept. Duplicate ids keep one row.
    """
    return drop_near_duplicates(
        docs, JaccardSimilarity(min_percent=80, shingle_words=5)
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token windows, each matching the overall source distribution.

    Returns the window segments with their ids. Every row is packed; a null or empty text
    contributes only the end-of-document token.
    """
    tokenizer = TextTokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT, WINDOW_TOKENS)


STAGES = [
    ("language_id", keep_clear_language),
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", keep_one_per_group),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under its stage name."""
    base_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), join_path(base_dir, name))
    return docs


if __name__ == "__main__":
    main(commands=[run])
