"""Read and write Parquet tables on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_COMPLETION_MARKER = "_SUCCESS"
_TABLE_FILE_PREFIXES = ("part-", "_", ".")
_PARQUET_MAGIC = b"PAR1"
_STAGED, _RETIRED = "new", "replaced"
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def join_path(folder: str, name: str) -> str:
    """Return the path of ``name`` inside ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}"


def _resolve_fs_path(spark: SparkSession, path: str):
    # Using the fully qualified class name takes one classpath lookup instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its file system scheme, so all nodes resolve it the same way."""
    return _resolve_fs_path(spark, path)[1].toString()


def ensure_empty_dir(spark: SparkSession, path: str) -> str:
    """Create a directory, or reuse an empty one, and return its qualified path."""
    if names_in(spark, path):
        raise FileExistsError(f"{path} holds other files; choose another path")
    file_system, hadoop_path = _resolve_fs_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return hadoop_path.toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_fs_path(spark, path)
    return file_system.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_fs_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a directory with a ``_SUCCESS`` marker."""
    _commit_staged_table(spark, path)
    file_system, hadoop_path = _resolve_fs_path(spark, path)
    return file_system.isFile(hadoop_path) or exists(
        spark, join_path(path, _COMPLETION_MARKER)
    )


def write_table(
    rows: DataFrame, path: str, replace: bool = True, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet and return a DataFrame that reads the written table.

    An existing table (a directory or a single file) stays in place until the new one is complete.
    It is then renamed to the sibling path ``_<name>.replaced-<id>`` and left for manual cleanup. An
    interrupted swap is completed by the next read or write. Raises ``FileExistsError`` if the path
    contains anything other than a table, or is non-empty and ``replace`` is false.
    """
    spark, path = rows.sparkSession, str(path)
    _commit_staged_table(spark, path)
    if not names_in(spark, path):
        _write_parquet(rows, path, partition_by)
    elif replace and _is_table(spark, path):
        write_id = uuid.uuid4().hex
        staging_path, backup_path = (
            _sibling_path_prefix(spark, path, role) + write_id
            for role in (_STAGED, _RETIRED)
        )
        _write_parquet(rows, staging_path, partition_by)
        _rename(spark, path, backup_path)
        _rename(spark, staging_path, path)
    else:
        raise FileExistsError(f"{path} holds other files; choose another path")
    return spark.read.schema(rows.schema).parquet(path)


def _is_table(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_fs_path(spark, path)
    if not file_system.isFile(hadoop_path):
        return all(
            name.startswith(_TABLE_FILE_PREFIXES) for name in names_in(spark, path)
        )
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readNBytes(len(_PARQUET_MAGIC)) == _PARQUET_MAGIC


def _sibling_path_prefix(spark: SparkSession, path: str, role: str) -> str:
    parent_dir, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent_dir}/_{name}.{role}-"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_fs_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_fs_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def _commit_staged_table(spark: SparkSession, path: str) -> None:
    """Finish an interrupted swap. A staged table is complete if its matching backup exists."""
    if exists(spark, path):
        return
    pattern = (
        _GLOB_METACHARACTERS.sub(r"\\\g<0>", _sibling_path_prefix(spark, path, _STAGED))
        + "*"
    )
    file_system, glob_path = _resolve_fs_path(spark, pattern)
    for status in file_system.globStatus(glob_path) or ():
        staging_path = status.getPath().toString()
        if exists(
            spark,
            _sibling_path_prefix(spark, path, _RETIRED)
            + staging_path.rpartition("-")[2],
        ):
            _rename(spark, staging_path, path)
            return


def _write_parquet(rows: DataFrame, empty_path: str, partition_by: str | None) -> None:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.mode("append").parquet(empty_path, partitionBy=partition_by)
