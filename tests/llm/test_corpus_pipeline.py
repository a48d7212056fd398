"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pandas as pd
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from oddsmith.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, DOCUMENT_SCHEMA, generate_text

SYLLABLES = {"ka": "ka to mi ren sol ba du", "zu": "zür och pfl eng äst wi"}
FOOTER = generate_text("footer", 8, SYLLABLES["ka"])
CONFLICTING_COLUMNS = [
    "score",
    "rejected",
    "predicted",
    "label",
    "n_lines",
    "kept",
    "count",
    "queue",
]


def write_corpus(spark, output_dir, rows, labels):
    docs = [
        (doc_id, text, lang, lang, text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    docs = create_small_df(spark, docs, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    docs.write.parquet(str(output_dir / "documents.parquet"))
    labels = create_small_df(spark, labels, "doc_id long, quality int")
    labels.write.parquet(str(output_dir / "labels.parquet"))
    return docs


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    langs = ["ka", "zu"] * 50
    clean = [
        (n, generate_text(n, 120, SYLLABLES[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    low_quality = [
        (n + 100, "### ".join(text.split()), lang) for n, text, lang in clean[:30]
    ]
    with_footer = [
        (n, f"{generate_text(n, 90, SYLLABLES['ka'])}\n{FOOTER}", "ka")
        for n in (200, 201, 202)
    ]
    duplicates = [(300, f"{clean[4][1]} Kato.", "ka"), clean[5]]
    no_language = [(400, "12345 67890", "ka"), (401, None, None)]
    labels = [(n, 1) for n in range(60)] + [(n, 0) for n in range(100, 120)]
    docs = write_corpus(
        spark,
        tmp_path,
        clean + low_quality + with_footer + duplicates + no_language,
        labels,
    )

    packed_df = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).toPandas()
    stage_outputs = [
        pd.read_parquet(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(df.columns) == docs.columns for df in stage_outputs)
    ids_by_stage = [
        set(df.doc_id) for df in (docs.toPandas(), *stage_outputs, packed_df)
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{400, 401}, set(range(100, 130)), set(), {300}, set()]

    final_df = stage_outputs[-1]
    assert (
        final_df.doc_id.is_unique
        and (final_df.n_chars == final_df.text.str.len()).all()
    )
    assert list(final_df.doc_id[final_df.text.str.endswith(FOOTER)]) == [202]
    assert (final_df[CONFLICTING_COLUMNS] == "mine").all(axis=None)
    assert (
        packed_df.length.sum() == packed_df.groupby("doc_id").doc_tokens.first().sum()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, generate_text(0, 30), None),
        *[(50, generate_text(1, 100_000), "ka")] * 2,
    ]
    docs = write_corpus(spark, tmp_path, rows, [(None, 1), (0, None)])
    result = stage(spark, docs, str(tmp_path))
    n_docs = result.where("start = 0").count() if name == "packing" else result.count()
    assert len(rows) - n_docs == {"language_id": 5, "near_dedup": 1}.get(name, 0)


def test_empty_corpus_produces_no_windows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
