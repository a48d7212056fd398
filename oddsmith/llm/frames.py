"""DataFrame helpers shared by the corpus operators."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.runtime import make_scratch_path

# Word arrays use about 40x the memory of their source text, so this bounds worker memory.
CHUNK_SIZE = 1 << 20
MAX_BROADCAST_ROWS = 1_000_000

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so Python workers can import it without installing it.

    No-op when running from an archive, which was already distributed through ``--py-files``.
    """
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = make_scratch_path(spark, "library") + ".zip"
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
            hadoop_path
        )
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        context.addPyFile(path)
        _shipped_contexts.add(context)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` text bytes or list elements, without splitting any value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    chunk_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64) // size
    )
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(values)]
    for start, end in zip(bounds, bounds[1:]):
        yield values.slice(start, end - start)


def map_chunks(
    values: Column | str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Build a struct column by applying ``compute`` to chunks of values in an Arrow UDF.

    ``compute`` returns one array per field. Only the input column is serialized to Python. The UDF
    is marked non-deterministic only to stop Spark from re-evaluating it for each field access.
    """
    ship_library(SparkSession.active())
    fields = list(ddl_to_arrow_schema(schema))

    def per_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_size):
                results = zip(compute(chunk), fields, strict=True)
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return arrow_udf(per_chunk, StructType.fromDDL(schema)).asNondeterministic()(values)


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any of the same name."""
    temp_col = temp_column_name()
    struct_df = rows.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized table of narrow, fixed-width rows.

    The table is broadcast if its row count allows. Otherwise it becomes the build side of a
    shuffle hash join, which still avoids sorting the large side.
    """
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "shuffle_hash")
