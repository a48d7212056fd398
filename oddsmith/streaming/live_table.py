"""Shared streaming components: a file source with a declared schema and an exactly-once sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from oddsmith.sources.merge_table import MergeTable
from oddsmith.sources.schemas import to_ddl, get_column_types
from oddsmith.sources.storage import join_path


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    columns: Iterable[str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(get_column_types(table, columns)))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(source_dir))


class StreamingTable(ABC):
    """A persisted table that is updated incrementally from a stream.

    All state is stored in the table as additive aggregates rather than on executors, so no
    watermark is needed and late rows are never dropped. On restart, Spark replays the unfinished
    micro-batch with the same batch ID, and the table commits each ID only once.
    """

    def __init__(self, table: MergeTable) -> None:
        self.table = table

    @abstractmethod
    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Without an interval, it processes available data and stops.

        The checkpoint is stored in the table's directory so that the two stay in sync.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(f"batch-{batch_id}", batch_df)
            )
            .option("checkpointLocation", join_path(self.table.path, "_progress"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.follow(stream_df).awaitTermination()
        if not self.table.batches():
            self.apply("empty", self.table.spark.createDataFrame([], stream_df.schema))
        return self.read()
