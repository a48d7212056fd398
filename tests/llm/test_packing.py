"""Tests that sequence packing emits every token exactly once and respects the source mix."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pytest import approx
from tokenizers import Tokenizer

from oddsmith.llm import frames, words
from oddsmith.llm.packing import RoundRobin, assemble_windows, pack_documents
from oddsmith.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from oddsmith.llm.tokens import TextTokenizer
from oddsmith.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

WINDOW, END = 64, 1
SOURCES = ["web", "web", "web", "books", "books", "code"]
ROWS = [(n, generate_text(n, 5 + n % 90), SOURCES[n % 6]) for n in range(120)]


@pytest.fixture(scope="module")
def tokenizer():
    return TextTokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture
def pack(spark, tokenizer):
    def pack_rows(rows, end_id=END, **options):
        docs_df = create_small_df(
            spark, rows, "doc_id long, text string, source string"
        )
        docs_df = docs_df.withColumns(
            dict.fromkeys(["queue", "block", "ids", "start"], lit("mine"))
        )
        return pack_documents(docs_df, tokenizer, end_id, WINDOW, **options)

    return pack_rows


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def count_window_tokens_by_source(pieces) -> list[Counter]:
    """Count each window's tokens by source, asserting there are no gaps and all but the last are full."""
    windows = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == windows[piece.sequence_id].total() and piece.length > 0
        windows[piece.sequence_id][piece.source] += piece.length
    assert list(windows) == list(range(len(windows)))
    assert all(window.total() == WINDOW for window in list(windows.values())[:-1])
    return list(windows.values())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_BYTES", 4_000)
    tokenizer = TextTokenizer.from_file(resolve_tokenizer_path(name))
    reference = Tokenizer.from_str(tokenizer.definition)
    for texts in (
        EDGE_CASE_TEXTS,
        [generate_text(0, 900), "a ́b 's"],
        [None],
        [generate_text(1, 900)],
    ):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(0, 9)), min_size=1, max_size=6)
)
@settings(deadline=None)
def test_round_robin_credits_one_queue_per_position_until_drained(queues):
    sizes, quanta = (dict(enumerate(column)) for column in zip(*queues))
    schedule, prev_credit = RoundRobin.over(sizes, quanta), dict.fromkeys(sizes, 0)
    for position in range(1, schedule.n_tokens + 1):
        credit = schedule.credit(position)
        assert sorted(credit[x] - prev_credit[x] for x in sizes) == [0] * (
            len(sizes) - 1
        ) + [1]
        prev_credit = credit
    assert prev_credit == sizes == schedule.credit(10**30)


def test_packs_every_token_exactly_once(pack, tokenizer):
    rows = [
        *ROWS,
        ROWS[0],
        (None, "no id", "web"),
        (500, generate_text(0, 9_000), "rare"),
    ]
    rows += [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS, 200)]
    pieces = pack(rows, end_id=70_000, max_queues=2, span_windows=7).collect()
    reference = Tokenizer.from_str(tokenizer.definition)
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 70_000]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    actual = (
        (x.doc_id, x.doc_tokens, *token)
        for x in pieces
        for token in enumerate(decode_token_ids(x), x.start)
    )
    assert Counter(actual) == expected
    assert (
        sum(window.total() for window in count_window_tokens_by_source(pieces))
        == expected.total()
    )


def test_deficits_carry_across_windows_and_partitions(pack, monkeypatch):
    single_task_pieces = sorted(pack(ROWS, span_windows=10_000).collect())
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert sorted(pack(ROWS, span_windows=3).collect()) == single_task_pieces
    windows = count_window_tokens_by_source(single_task_pieces)
    corpus_counts = sum(windows, Counter())
    running_counts = Counter()
    for window in windows:
        running_counts += window
        for source, n_tokens in corpus_counts.items():
            assert running_counts[source] == approx(
                running_counts.total() * n_tokens / corpus_counts.total(), abs=1
            )


def test_weights_apply_until_source_is_exhausted(pack):
    windows = count_window_tokens_by_source(
        pack(ROWS, weights={"code": 3, "web": 1, "absent": 5}).collect()
    )
    code_windows = [window for window in windows if window["code"]]
    assert code_windows[:-1] == [{"code": 48, "web": 16}] * (len(code_windows) - 1)
    assert windows[len(code_windows)] == {"web": WINDOW} and set(windows[-1]) == {
        "books"
    }
    with pytest.raises(ValueError, match="weights"):
        pack(ROWS, weights={"web": -1.0})


def test_windows_are_assembled_and_padded(pack):
    pieces_df = pack(ROWS[:9])
    token_ids = [
        n
        for x in pieces_df.orderBy("sequence_id", "offset").collect()
        for n in decode_token_ids(x)
    ]
    windows = sorted(assemble_windows(pieces_df, WINDOW, pad_id=300).collect())
    assert [n for x in windows for n in decode_token_ids(x)] == token_ids + [300] * (
        -len(token_ids) % WINDOW
    )
    assert sum(sum(window.piece_lengths) for window in windows) == len(token_ids)


def test_handles_empty_input(pack):
    assert pack([]).collect() == []
