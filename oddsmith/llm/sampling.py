"""Bounded, deterministic sampling for model training. Scoring always uses the full input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from oddsmith.runtime import materialize, create_small_df

MAX_STRATA = 1_000


def sample_by_key(
    df: DataFrame, key: str, size: int, stratum: Column | None = None
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, taking the lowest hashes of the unique ``key``.

    Each stratum is pre-filtered to about twice that size before the shuffle, so no task has to
    rank an entire large stratum. The sample does not depend on row order or partitioning.
    """
    stratum_key = lit("") if stratum is None else stratum.cast("string")
    counts = (
        df.groupBy(stratum_key.alias("name")).count().limit(MAX_STRATA + 1).collect()
    )
    if len(counts) > MAX_STRATA:
        raise ValueError(f"cannot sample from more than {MAX_STRATA} distinct labels")
    sampling_rates = create_small_df(
        df.sparkSession,
        [(value, (2 * size + 100) / count) for value, count in counts],
        "_stratum string, _rate double",
    )
    uniform_hash = shiftrightunsigned(xxhash64(lit("sample"), key), 11) / float(1 << 53)
    return (
        df.withColumn("_stratum", explode(array(stratum_key)))
        .join(broadcast(sampling_rates), "_stratum")
        .filter(uniform_hash < col("_rate"))
        .withColumn(
            "_rank",
            row_number().over(
                Window.partitionBy("_stratum").orderBy(uniform_hash, key)
            ),
        )
        .filter(col("_rank") <= size)
        .select(*df.columns)
    )


def sample_labelled_documents(
    texts: DataFrame, labels: DataFrame, size: int, per_label: bool = False
) -> DataFrame:
    """Materialize a sample of up to ``size`` ``(doc_id, label, text)`` rows, overall or per label.

    Columns are matched by position: id and text in ``texts``, id and label in ``labels``. Rows
    with a null id or label are dropped, and null text is treated as empty. Ids are deduplicated by
    taking the maximum label and the maximum text.
    """
    texts = texts.toDF("doc_id", "text")
    valid_labels = (
        labels.toDF("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_key(
        valid_labels, "doc_id", size, col("label") if per_label else None
    )
    return materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(coalesce(F.max("text"), lit("")).alias("text"))
    )
