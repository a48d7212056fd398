"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from oddsmith.runtime import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases for splitting, trimming, case folding and character counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n",
    "one",
    "123 456 !?",
    "Ünï ÇODE İ ΟΔΟΣ é J̌ 🙂🙂 汉字没有空格",
    "no break em\u0085next\x1cfile\x00nul",
    "  two  spaces \r\n\r\nand lines\n\n",
    "it's <|endoftext|> \\n ${x} 'quoted' \"twice\"",
    "x" * 70_000,
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_text(
    seed: object, n_words: int, syllables: str = "ka to mi ren sol ba du ne vi po"
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_docs_df_with_ids(spark, enumerate(texts))


def create_docs_df_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
