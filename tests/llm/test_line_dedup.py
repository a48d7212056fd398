"""Tests for cross-document line deduplication against a pure Python reference implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, format_string, lit, spark_partition_id

from oddsmith.llm import line_dedup
from oddsmith.llm.line_dedup import (
    LineDedupConfig,
    deduplicate_lines_with_stats,
    build_keep_bitmaps,
    deduplicate_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_docs_df,
    generate_text,
    create_docs_df_with_ids,
)
from tests.support import get_physical_plan

FOOTER = "Subscribe to our made-up newsletter"


def reference_line_dedup(rows, config):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= config.min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    select_canonical = max if config.keep_last else min
    canonical_ids = {
        line: select_canonical(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= config.min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_ids.get(normalize(line), doc_id))
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    "rule", [LineDedupConfig(keep_last=True), LineDedupConfig(min_chars=1, min_docs=2)]
)
def test_matches_reference_implementation(spark, rule):
    rng = random.Random(0)
    common_lines = [
        FOOTER,
        f"\t{FOOTER.upper()} \r",
        f" {FOOTER}",
        "",
        "🙂" * 19,
        "🙂" * 20,
    ]
    common_lines += ["École " * 5, "école " * 5, "ÉCOLE " * 5]
    line_pool = common_lines * 60 + [generate_text(n, 6) for n in range(900)]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(1, 9))))
        for n in range(-20, 600)
    ]
    rows += [
        rows[3],
        (rows[4][0], FOOTER),
        (None, FOOTER),
        *enumerate(EDGE_CASE_TEXTS * 3, 1000),
    ]
    rows += [
        (700, "\n".join(rng.choices(common_lines, k=5_000))),
        (2000, f"{FOOTER}\n" * 130),
    ]
    result = deduplicate_lines_with_stats(create_docs_df_with_ids(spark, rows), rule)
    assert Counter(result.collect()) == Counter(reference_line_dedup(rows, rule))


def test_keep_bitmaps_omit_words_with_all_bits_set(spark):
    long_text = "\n".join(FOOTER if n in (1, 191) else "short" for n in range(300))
    bitmaps = build_keep_bitmaps(
        create_docs_df(spark, [FOOTER, FOOTER, long_text, "untouched"])
    ).collect()
    assert {row.doc_id: row.keep_bitmap for row in bitmaps} == {
        1: {0: ~1},
        2: {0: ~2, 2: 2**63 - 1},
    }


def test_skewed_line_is_range_partitioned_without_python_udfs(spark):
    lines = [FOOTER, "the first line of number %1$s", "the last line of number %1$s"]
    text_expr = format_string("\n".join(lines), "id")
    docs = spark.range(100, 6_100).select(
        col("id").alias("doc_id"), text_expr.alias("text")
    )
    occurrences = line_dedup._extract_line_occurrences(
        docs, LineDedupConfig(), "doc_id", "text"
    )
    run_stats = line_dedup._with_run_stats(occurrences, LineDedupConfig())
    partition_sizes = Counter(
        row[0] for row in run_stats.select(spark_partition_id(), "n_docs").collect()
    )
    assert partition_sizes.total() == 18_000 and max(partition_sizes.values()) < 4_000
    plan = get_physical_plan(run_stats)
    assert "rangepartitioning" in plan and "hashpartitioning" not in plan
    assert "Python" not in plan + get_physical_plan(deduplicate_lines_with_stats(docs))


def test_preserves_columns_with_conflicting_names(spark):
    conflicting_columns = [
        "position",
        "line",
        "text_hash",
        "keep_bitmap",
        "doc_id",
        "text",
        "n_lines",
    ]
    docs = create_docs_df(spark, [FOOTER] * 3).toDF("key", "body")
    docs = docs.withColumns(dict.fromkeys(conflicting_columns, lit("mine")))
    rows = sorted(deduplicate_lines(docs, id_col="key", text_col="body").collect())
    assert rows == [(n, body, *["mine"] * 7) for n, body in enumerate([FOOTER, "", ""])]
    assert (
        deduplicate_lines_with_stats(docs, id_col="key", text_col="body")
        .first()
        .n_lines
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines_with_stats(create_docs_df(spark, [])).collect() == []
