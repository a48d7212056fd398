"""Tests that WARC archives round-trip byte for byte through writing, normalising and reading."""

import gzip
import hashlib
import io
import json
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from oddsmith.llm import frames, warc
from oddsmith.llm.queries import warc_round_trip
from oddsmith.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"Note: folded\r\n over two lines\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def round_trip(spark, data_dir, pages):
    pages_df = create_small_df(spark, pages, "page_id long, url string, html string")
    conflicting_cols = dict.fromkeys(["digest", "original", "record"], lit("mine"))
    pages_df.withColumns(conflicting_cols).write.parquet(
        str(data_dir / "pages.parquet")
    )
    return Counter(
        warc_round_trip(spark, str(data_dir), str(data_dir / "with space")).collect()
    )


def expected_record_metadata(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_normalise_writes_each_record_as_indexed_gzip_member(spark, tmp_path):
    blocks = [
        b"",
        bytes(range(256)),
        make_warc_record(9, b"a record inside a block"),
        b"long " * 1_000_000,
    ]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    source, target = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (summary,) = warc.normalise_archives(spark, source, target).collect()

    archive_bytes = (target / summary.archive).read_bytes()
    index = map(
        json.loads, (target / f"{summary.archive}.idx").read_text().splitlines()
    )
    assert (summary.n_records, summary.n_bytes) == (4, len(archive_bytes))
    assert gzip.decompress(archive_bytes) == b"".join(records)
    for entry, original in zip(index, records, strict=True):
        assert (
            zlib.decompress(
                archive_bytes[entry["offset"] :][: entry["length"]], wbits=31
            )
            == original
        )

    warc._normalise_archive(summary.source, target.as_uri(), 6)
    assert (target / summary.archive).read_bytes() == archive_bytes and len(
        list(target.iterdir())
    ) == 2

    index_df = warc.read_index(spark, target)
    assert [
        row.payload for row in sorted(warc.read_records(index_df).collect())
    ] == blocks
    (record,) = warc.read_records(
        index_df.filter("record_id = '<urn:test:1>'")
    ).collect()
    assert (record.payload, record.fields["note"]) == (
        blocks[1],
        "folded over two lines",
    )


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "damaged",
    [
        b"<html>",
        make_warc_record(0, b"payload")[:-8],
        make_warc_record(0, b"")[:40],
        b"WARC/1.1\r\n\r\n",
    ],
)
def test_rejects_malformed_records(damaged):
    with pytest.raises(ValueError, match="WARC"):
        list(warc.parse_records(io.BytesIO(make_warc_record(1, b"sound") + damaged)))


@pytest.mark.parametrize("broadcast_limit", [0, frames.MAX_BROADCAST_ROWS])
def test_duplicate_payloads_become_revisit_records(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_limit)
    large_payload, small_payload = "é" * 50, "x" * 99
    unique_payloads = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(0, 500_000),
    ]
    responses = [
        (3, large_payload),
        (3, large_payload),
        (None, large_payload),
        (5, small_payload),
        (6, small_payload),
    ]
    responses += enumerate(unique_payloads, 1000)
    revisits = [(page_id, large_payload) for page_id in (*range(10, 400), 10)]
    urls = [None, "http://example.com/a b\r\nContent-Length: 0"]
    pages = [
        (page_id, urls[n % 2], html)
        for n, (page_id, html) in enumerate(revisits + responses)
    ]
    expected = [expected_record_metadata(*x) for x in responses] + [
        expected_record_metadata(*x, 3) for x in revisits
    ]
    assert round_trip(spark, tmp_path, pages) == Counter(expected)


def test_handles_empty_input(spark, tmp_path):
    assert not round_trip(spark, tmp_path, [])
