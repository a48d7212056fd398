"""Write a job's output tables and reports."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession

from oddsmith.runtime import make_scratch_path
from oddsmith.sources.storage import join_path, is_complete, write_table

logger = logging.getLogger(__name__)


class JobOutput:
    """An output directory with one Parquet table per result.

    If no directory is given, tables are written to a new scratch directory in shared storage and
    reports are only logged.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self._spark = spark
        self._stores_reports = output_dir is not None
        self.folder = str(output_dir or make_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the output path for the named result."""
        return join_path(self.folder, name)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result of any size, overwriting existing output, and return the stored table."""
        logger.info("writing %s", self.path(name))
        return write_table(df, self.path(name))

    def report(self, name: str, df: DataFrame) -> list[Row]:
        """Log a report, write it if an output directory was given, and return its rows.

        The report is collected to the driver, so its size must not grow with the input data.
        """
        arrow_table = df.toArrow()
        logger.info("%s\n%s", name, arrow_table.to_pandas().to_string(index=False))
        if self._stores_reports:
            self.table(
                name, self._spark.createDataFrame(arrow_table, df.schema).coalesce(1)
            )
        return [Row(**record) for record in arrow_table.to_pylist()]

    def has(self, name: str) -> bool:
        """Return whether the result was fully written by this or an earlier run."""
        return is_complete(self._spark, self.path(name))

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored result, building and writing it first if it is not complete."""
        if self.has(name):
            logger.info("keeping %s", self.path(name))
            return self._spark.read.parquet(self.path(name))
        return self.table(name, build())
