"""Write, normalise and read WARC archives (ISO 28500).

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalisation decompresses it once, rewrites each record as a separate gzip member and writes
a sidecar index of their offsets. This allows parallel reads and random access to individual
records. Tasks hold only one record, or one small batch of records, in memory at a time.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    when,
)

from oddsmith.llm.frames import ddl_to_arrow_schema, with_join_hint, ship_library
from oddsmith.operators.salting import add_salt, join_salted_aggregates
from oddsmith.runtime import materialize, stage_width
from oddsmith.sources.storage import join_path, ensure_empty_dir, qualify_path

PAGE_ID_FIELD = "page-id"

_LINE_END = "\r\n"
_RECORD_END = 2 * _LINE_END
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SUFFIX = ".idx"
_INDEX_SCHEMA = (
    "archive string, offset long, length long, "
    "record_id string, record_type string, target_uri string"
)
_MANIFEST_SCHEMA = "source string, archive string, n_records long, n_bytes long"
_RECORDS_SCHEMA = (
    "record_id string, record_type string, target_uri string, "
    "fields map<string, string>, payload binary"
)
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record. ``head`` holds the raw header bytes, and ``fields`` has lowercase keys."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, excluding any HTTP header."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_RECORD_END.encode())[2]
        return self.block

    @property
    def summary(self) -> dict[str, str | None]:
        return {
            "record_id": self.fields.get("warc-record-id"),
            "record_type": self.fields.get("warc-type"),
            "target_uri": self.fields.get("warc-target-uri"),
        }


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a decompressed stream. Raise ``ValueError`` if malformed or truncated."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        header_lines, fields, name = [line], {}, ""
        while (line := stream.readline()).strip():
            header_lines.append(line)
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                fields[name] += f" {text.strip()}"
            else:
                name, _, value = text.partition(":")
                name = name.strip().lower()
                fields[name] = value.strip()
        if not line or not fields.get("content-length", "").isdecimal():
            raise ValueError("a WARC header is cut off or has no valid Content-Length")
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError(
                f"a WARC record ends after {len(block)} of its {length} bytes"
            )
        yield WarcRecord(b"".join([*header_lines, line]), fields, block)


def build_page_records(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Build one WARC ``record`` string per input row, with the UTF-8 HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    id becomes a response, and the rest become revisit records that refer to it and have no payload.
    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Duplicate rows yield
    duplicate records. A row with a null id is always a response and is never referenced by a
    revisit. Other columns are ignored.
    """
    pages = pages.select(
        col(id_col).alias("page_id"),
        coalesce(url_col, lit("about:blank")).alias("url"),
        coalesce(html_col, lit("")).alias("html"),
    ).withColumn("digest", sha2("html", 256))
    digests = pages.filter(octet_length("html") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    original_id = F.min("page_id").alias("original")
    with_original = join_salted_aggregates(
        add_salt(materialize(digests), "page_id"), ["digest"], original_id
    )
    revisits = materialize(with_original.filter("original < page_id").distinct())
    annotated_pages = pages.join(
        with_join_hint(revisits), ["page_id", "digest"], "left"
    )
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    return annotated_pages.select(_format_record(date).alias("record"))


def write_monolithic(
    records: DataFrame, output_dir: str, records_per_file: int = 100_000
) -> None:
    """Write ``build_page_records`` output to a new directory, as one fast gzip stream per file."""
    options = {
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": records_per_file,
    }
    records.write.options(**options).text(
        str(output_dir), compression="gzip", lineSep=_RECORD_END
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite and index each ``*.gz`` archive in ``source`` into a new or empty ``target``.

    Record bytes and order are preserved regardless of the source's gzip member boundaries. Returns
    one row of ``source``, ``archive``, ``n_records`` and ``n_bytes`` per file. Writes are atomic
    and idempotent, so tasks can safely be retried after executor loss.
    """
    ship_library(spark)
    target = ensure_empty_dir(spark, target)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            manifest_rows = [
                _normalise_archive(path, target, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(manifest_rows, schema)

    schema = ddl_to_arrow_schema(_MANIFEST_SCHEMA)
    files = spark.read.load(str(source), "binaryFile", pathGlobFilter="*.gz").select(
        "path"
    )
    return materialize(files.mapInArrow(normalise_partition, _MANIFEST_SCHEMA))


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's location, id, type and URI from a normalised directory's index files."""
    entries = spark.read.json(
        str(archive_dir),
        _INDEX_SCHEMA,
        mode="FAILFAST",
        pathGlobFilter=f"*{_INDEX_SUFFIX}",
    )
    path_prefix = join_path(qualify_path(spark, archive_dir), "")
    return entries.withColumn("archive", concat(lit(path_prefix), "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Read the id, type, URI, header ``fields`` and ``payload`` of each record in ``index``.

    Filter the output of ``read_index`` to fetch a subset. Reads are partitioned by archive and byte
    range, so a very large archive does not cause skew. An empty index returns an empty DataFrame.
    """
    ship_library(index.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for (archive, _), range_entries in groupby(
            entries, itemgetter("archive", "stretch")
        ):
            rows, n_bytes = [], 0
            for record in _read_indexed_records(archive, range_entries):
                rows.append(
                    record.summary
                    | {"fields": record.fields, "payload": record.payload}
                )
                n_bytes += len(record.block)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = ddl_to_arrow_schema(_RECORDS_SCHEMA)
    return (
        index.select("archive", "offset", "length")
        .withColumn("stretch", floor(col("offset") / _BATCH_BYTES))
        .repartition(stage_width(index.sparkSession), "archive", "stretch")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, _RECORDS_SCHEMA)
    )


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    hex_digest = md5(concat_ws(":", id_col, "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header from the non-null fields, including the terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


def _format_record(date: str) -> Column:
    is_revisit = col("original").isNotNull()
    body = when(is_revisit, "").otherwise(col("html"))
    uri = col("url")
    for char in "\t\n\r ":
        uri = replace(uri, lit(char), lit(quote(char)))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("html"),
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": lit(date),
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id("original")),
            PAGE_ID_FIELD.title(): col("page_id"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + octet_length(body),
        },
    )
    return concat(warc_header, http_header, body)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    """Yield a stream to a hidden temporary file, then rename the file to ``path`` on success."""
    file_system, final_path = _resolve_filesystem(path)
    temp_path = f"{final_path.rpartition('/')[0]}/_{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
        yield stream
    file_system.move(temp_path, final_path)


def _normalise_archive(source: str, target: str, level: int) -> dict:
    stem = source.rpartition("/")[2].partition(".")[0]
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    file_system, path = _resolve_filesystem(source)
    n_records = offset = 0
    with (
        _atomic_write(join_path(target, name + _INDEX_SUFFIX)) as index,
        _atomic_write(join_path(target, name)) as archive,
        file_system.open_input_stream(path, None, _BATCH_BYTES) as compressed,
        gzip.open(compressed) as decompressed,
    ):
        for n_records, record in enumerate(parse_records(decompressed), 1):
            record_bytes = record.head + record.block + _RECORD_END.encode()
            member = gzip.compress(record_bytes, level, mtime=0)
            entry = {
                "archive": name,
                "offset": offset,
                "length": len(member),
            } | record.summary
            index.write(f"{json.dumps(entry)}\n".encode())
            offset += archive.write(member)
    return {
        "source": source,
        "archive": name,
        "n_records": n_records,
        "n_bytes": offset,
    }


def _read_indexed_records(
    archive: str, entries: Iterator[dict]
) -> Iterator[WarcRecord]:
    """Yield the records for these index entries, buffering so adjacent records share one read."""
    file_system, path = _resolve_filesystem(archive)
    with io.BufferedReader(
        file_system.open_input_file(path), _BATCH_BYTES // 8
    ) as file:
        for entry in entries:
            file.seek(entry["offset"])
            yield from parse_records(
                io.BytesIO(gzip.decompress(file.read(entry["length"])))
            )
