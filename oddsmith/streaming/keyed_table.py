"""A static lookup table, range-partitioned by key so that small batches can prune partitions."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddsmith.functions.sql import extend, ident, project
from oddsmith.operators.ordering import (
    BUCKET_COLUMN,
    approx_quantile_boundaries,
    bucket_by_boundaries,
)
from oddsmith.runtime import materialize, create_small_df
from oddsmith.sources.storage import join_path, is_complete, names_in, write_table

ROWS_PER_RANGE = 20_000
MAX_RANGES = 20_000


class RangePartitionedTable:
    """A table partitioned by ranges of an integer key. ``build`` is called only to create it."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, build: Callable[[], DataFrame]
    ) -> None:
        self._spark = spark
        self._key = key
        self._folder = join_path(path, "ranges")
        metadata_path = join_path(path, "layout")
        if not is_complete(spark, metadata_path):
            write_table(self._store(materialize(build())), metadata_path)
        self._boundaries, schema_ddl = spark.read.parquet(metadata_path).first()
        self._schema = StructType.fromDDL(schema_ddl)
        self._ranges = set(names_in(spark, self._folder))

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the batch, reading only the matching partitions."""
        keys_df = project(batch_df, self._key)
        buckets = project(self._placed(keys_df), BUCKET_COLUMN).distinct().collect()
        partition_names = self._ranges & {
            f"{BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in buckets
        }
        paths = (join_path(self._folder, name) for name in sorted(partition_names))
        pruned_df = self._spark.read.schema(self._schema).parquet(*paths)
        return pruned_df.join(keys_df, self._key, "left_semi")

    def _placed(self, rows: DataFrame) -> DataFrame:
        keyed_df = extend(rows, _number=f"double({ident(self._key)})").filter(
            "_number IS NOT NULL"
        )
        return bucket_by_boundaries(keyed_df, "_number", self._boundaries).drop(
            "_number"
        )

    def _store(self, rows: DataFrame) -> DataFrame:
        """Write the partitions and return one metadata row with the boundaries and schema."""
        n_ranges = min(math.ceil(rows.count() / ROWS_PER_RANGE), MAX_RANGES)
        self._boundaries = approx_quantile_boundaries(rows, self._key, n_ranges)
        partitioned_df = (
            self._placed(rows)
            .repartition(BUCKET_COLUMN)
            .sortWithinPartitions(BUCKET_COLUMN, self._key)
        )
        write_table(partitioned_df, self._folder, partition_by=BUCKET_COLUMN)
        metadata = [(self._boundaries, rows.schema.toDDL())]
        return create_small_df(
            self._spark, metadata, "boundaries array<double>, columns string"
        )
