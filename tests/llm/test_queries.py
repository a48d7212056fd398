"""Tests for production queries on the sample tables against SQL, held-out labels and reference libraries."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from oddsmith.llm import queries, queries_sql
from tests.support import assert_same_rows

REFERENCE_QUERIES = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
    queries.line_dedup: queries_sql.KEPT_LINES,
}


@pytest.fixture(scope="module")
def documents(data_dir):
    docs, labels = (
        pd.read_parquet(f"{data_dir}/{x}.parquet") for x in ("documents", "labels")
    )
    return docs.merge(labels, how="left")


@pytest.fixture
def beside_documents(spark, data_dir, documents):
    def run_and_join_documents(query):
        result = query(spark, data_dir).toPandas()
        assert sorted(result.doc_id) == sorted(documents.doc_id)
        return result.merge(documents)

    return run_and_join_documents


def assign_hash_folds(doc_ids, n_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(REFERENCE_QUERIES[query]))
    assert_same_rows(query(spark, data_dir), expected)


def test_toxicity_on_held_out_labels(beside_documents):
    rows = beside_documents(queries.toxicity)
    assert (rows.held_out == (assign_hash_folds(rows.doc_id, 3) == 1)).all()
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.7)).all()
    )
    flag_rates = rows[rows.held_out].groupby("toxic").predicted.mean()
    assert flag_rates[0] <= 0.02 and flag_rates[1] >= 0.7


def test_quality_classifier_on_held_out_labels(beside_documents):
    rows = beside_documents(queries.quality_classifier)
    assert (rows.held_out == (assign_hash_folds(rows.doc_id, 5) == 0)).all()
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.3)).all()
    )
    acceptance_rates = rows[rows.held_out].groupby("quality").predicted.mean()
    assert acceptance_rates[0] <= 0.1 and acceptance_rates[1] >= 0.98


def test_quality_rules_match_unseen_labels(beside_documents):
    rows = beside_documents(queries.quality_rules)
    acceptance_rates = rows[~rows.base_failed].groupby("quality").kept.mean()
    assert acceptance_rates[0] <= 0.05 and acceptance_rates[1] >= 0.99


def test_language_id_on_held_out_documents(beside_documents):
    rows = beside_documents(queries.language_id).query("held_out")
    assert (rows.lang_pred == rows.lang).mean() >= 0.98 and rows.rejected.mean() <= 0.02


def test_sentence_pieces_match_reference_tokenizer(beside_documents):
    rows = beside_documents(queries.sentence_pieces)
    reference = SentencePieceProcessor(
        model_file=str(queries.resolve_tokenizer_path(queries.PIECE_MODEL))
    )
    assert [list(ids) for ids in rows.ids] == reference.encode(list(rows.text))
    assert rows.round_trip.all() and (rows.n_tokens == rows.ids.map(len)).all()


def test_packed_piece_checksums_match_token_ids(spark, data_dir, documents):
    reference = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    encoded = reference.encode_batch(list(documents.text), add_special_tokens=False)
    ids = {
        doc_id: np.array([*x.ids, 1], "<u4")
        for doc_id, x in zip(documents.doc_id, encoded)
    }
    pieces = queries.packing(spark, data_dir).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        x: len(ids[x]) for x in ids
    }
    assert set(pieces.groupby("sequence_id").length.sum().iloc[:-1]) == {2048}


def test_nearest_neighbours_meet_recall_target(spark, data_root):
    embeddings = pd.read_parquet(data_root / "sf0.1" / "embeddings.parquet").set_index(
        "vec_id"
    )
    unit_vectors = np.stack(embeddings.embedding).astype(float)
    unit_vectors = pd.DataFrame(
        unit_vectors / np.linalg.norm(unit_vectors, axis=1, keepdims=True),
        embeddings.index,
    )
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in embeddings.index[embeddings.index % 50 == 0]
        for neighbour_id in (unit_vectors @ unit_vectors.loc[query_id])
        .drop(query_id)
        .nlargest(5)
        .index
    }
    results = queries.nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert len(results) == len(ground_truth)
    assert (
        np.mean([(row.query_id, row.vec_id) in ground_truth for row in results]) >= 0.9
    )
