"""A Parquet-backed table that applies each named batch exactly once."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from oddsmith.sources.storage import join_path, is_complete, names_in, write_table

PARTS_PER_SHELF = 64

# A ``since<number>`` part compacts its own batch with all parts from that number onwards.
_PART_NAME = re.compile(r"(\d{10})-(changes|snapshot|since\d{10})-([\w.-]+)")


class _Part(NamedTuple):
    number: int
    kind: str
    batch: str
    path: str
    is_complete: bool

    @property
    def first_covered(self) -> int:
        """The lowest part number that this part includes or supersedes."""
        if self.kind == "changes":
            return self.number
        return 0 if self.kind == "snapshot" else int(self.kind.removeprefix("since"))


class MergeTable:
    """A merge-on-read table of snapshots and deltas, with one Parquet directory (part) per batch.

    A merge writes only the batch's keys, so its cost scales with the batch rather than the table.
    ``combine`` reduces rows to one per key (e.g. keeping the latest or summing totals) and must
    accept its own output. Reads apply it to the latest snapshot and subsequent deltas; after
    ``max_changes`` merges, the next one writes a new snapshot. Without ``combine``, ``merge``
    stores each batch separately, while ``append`` periodically compacts them.

    A part is visible only once Spark has committed it, and is never rewritten or deleted. An
    interrupted write therefore leaves the previous version readable, and the directory names tell
    a restarted job which batches have been applied. Assumes a single writer.

    Parts are grouped into shard directories ("shelves") of ``PARTS_PER_SHELF``, the first being
    the table root. A full shard is immutable and its listing is cached, so merges do not slow down
    in a long-running stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_changes: int = 16,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._combine = combine
        self._max_changes = max_changes
        self._known_complete: set[str] = set()
        self._settled: list[_Part] = []
        self._schema = None

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [part.batch for part in self._parts() if part.is_complete]

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        active_parts = _get_active_parts(self._parts())
        if not active_parts:
            raise FileNotFoundError(f"no complete batch in {self.path}")
        df = self._scan(active_parts)
        return self._combine(df) if self._combine and len(active_parts) > 1 else df

    def written_by(self, batch: str) -> DataFrame:
        """Read a single batch's part without combining it with other parts."""
        (part,) = (x for x in self._parts() if x.is_complete and x.batch == batch)
        return self.spark.read.parquet(part.path)

    def superseded(self) -> list[str]:
        """List directories whose data files can be deleted. Keep their ``_SUCCESS`` markers."""
        parts = self._parts()
        active_numbers = {part.number for part in _get_active_parts(parts)}
        latest_number = max(active_numbers, default=0)
        return [
            part.path
            for part in parts
            if part.number < latest_number and part.number not in active_numbers
        ]

    def merge(self, batch: str, rows: DataFrame) -> bool:
        """Upsert ``rows`` by key. Return False if the batch was already applied."""
        if self._combine is None:
            return self._add("changes", batch, rows)
        if len(_get_active_parts(self._parts())) > self._max_changes:
            return self.replace(batch, self._combine(rows.unionByName(self.read())))
        return self._add("changes", batch, self._combine(rows))

    def append(self, batch: str, rows: DataFrame) -> bool:
        """Append ``rows`` to the table. Return False if the batch was already applied.

        Compaction is tiered: with n = ``max_changes + 1``, every n-th batch is compacted with the
        previous n - 1, every n^2-th with the previous n^2 - 1, and so on. Both the number of parts
        to read and the write amplification grow logarithmically with the number of batches.
        """
        committed_parts = [part for part in self._parts() if part.is_complete]
        fanout = max(self._max_changes + 1, 2)
        n_to_compact = 1
        while (len(committed_parts) + 1) % (n_to_compact * fanout) == 0:
            n_to_compact *= fanout
        if n_to_compact == 1:
            return self._add("changes", batch, rows)
        first_number = committed_parts[1 - n_to_compact].number
        existing_df = self._scan(
            [
                part
                for part in _get_active_parts(committed_parts)
                if part.number >= first_number
            ]
        )
        return self._add(
            f"since{first_number:010d}",
            batch,
            rows.unionByName(existing_df).hint("rebalance"),
        )

    def replace(self, batch: str, rows: DataFrame) -> bool:
        """Write ``rows`` as a full snapshot. Return False if the batch was already applied."""
        return self._add("snapshot", batch, rows)

    def _add(self, kind: str, batch: str, rows: DataFrame) -> bool:
        parts = self._parts()
        if any(part.is_complete and part.batch == batch for part in parts):
            return False
        name = f"{_next_part_number(parts):010d}-{kind}-{batch}"
        if not _PART_NAME.fullmatch(name):
            raise ValueError(
                f"a batch name takes letters, digits, '.', '_' and '-': {batch!r}"
            )
        path = join_path(self._shelf_after(parts), name)
        self._schema = write_table(rows, path, replace=False).schema
        return True

    def _scan(self, parts: list[_Part]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(part.path for part in parts))

    def _shelf_after(self, parts: list[_Part]) -> str:
        shard_index = _next_part_number(parts) // PARTS_PER_SHELF
        return (
            join_path(self.path, f"shelf-{shard_index:08d}")
            if shard_index
            else self.path
        )

    def _parts(self) -> list[_Part]:
        """List all parts in order. A shard's listing is cached once the next shard has a part."""
        cached_parts = list(self._settled)
        latest_parts = []
        shard_dir = self._shelf_after(cached_parts)
        while shard_parts := self._parts_on(shard_dir):
            cached_parts += latest_parts
            latest_parts = shard_parts
            if self._shelf_after(latest_parts) == shard_dir:
                break
            shard_dir = self._shelf_after(latest_parts)
        self._settled = cached_parts
        return cached_parts + latest_parts

    def _parts_on(self, shard_dir: str) -> list[_Part]:
        parts = []
        for match in filter(
            None, map(_PART_NAME.fullmatch, names_in(self.spark, shard_dir))
        ):
            path = join_path(shard_dir, match[0])
            if path not in self._known_complete and is_complete(self.spark, path):
                self._known_complete.add(path)
            number, kind, batch = match.groups()
            parts.append(
                _Part(int(number), kind, batch, path, path in self._known_complete)
            )
        return parts


def _next_part_number(parts: list[_Part]) -> int:
    return parts[-1].number + 1 if parts else 0


def _get_active_parts(parts: list[_Part]) -> list[_Part]:
    """Return the committed parts that have not been superseded by a later part."""
    active_parts = []
    for part in (part for part in parts if part.is_complete):
        while active_parts and active_parts[-1].number >= part.first_covered:
            active_parts.pop()
        active_parts.append(part)
    return active_parts
