"""Tests for word splitting, hashing, chunking and sampling."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from oddsmith.llm import frames, sampling
from oddsmith.llm.words import WordBatch, hash_strings
from tests.llm.corpus import create_docs_df_with_ids, split_on_whitespace
from tests.support import get_physical_plan

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x0b\x0c\r\x00\x1c 🙂", max_size=30))


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    words = WordBatch.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in split_on_whitespace(text)
    ]
    assert list(zip(words.owner, words.strings.to_pylist())) == expected


def test_hashes_use_every_byte_and_ignore_array_position():
    strings = ["", "\0", "\0" * 8, "a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    strings += [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    hashes = hash_strings(pa.array(strings))
    assert len(set(hashes)) == len(strings)
    assert list(hash_strings(pa.array(strings[::-1])[3:])) == list(hashes[::-1][3:])


@given(TEXTS, st.integers(1, 50))
@settings(deadline=None)
def test_chunking_preserves_whole_texts(texts, chunk_size):
    chunks = frames.iter_chunks(pa.array(texts, pa.string()), chunk_size)
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "ShuffledHashJoin")]
)
def test_join_hint_broadcasts_only_within_row_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", limit)
    assert join in get_physical_plan(
        spark.range(99).join(frames.with_join_hint(spark.range(10)), "id")
    )


def test_samples_are_bounded_per_stratum_and_ignore_partitioning(spark):
    def sample_ids(n_partitions):
        df = spark.range(5_000, numPartitions=n_partitions)
        sample_df = sampling.sample_by_key(df, "id", 40, col("id") < 7)
        return sorted(row.id for row in sample_df.collect())

    assert (
        sample_ids(1) == sample_ids(7)
        and sample_ids(1)[:7] == list(range(7))
        and len(sample_ids(1)) == 47
    )


def test_labelled_sample_has_one_row_per_valid_id(spark):
    docs_df = create_docs_df_with_ids(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")]
    )
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)]
    )
    sample_df = sampling.sample_labelled_documents(docs_df, labels_df, 10)
    assert sorted(sample_df.collect()) == [(1, 1, "b"), (2, 0, "")]
