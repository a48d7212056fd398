"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from oddsmith.operators.salting import SALT_COLUMN, add_salt, aggregate_salted
from oddsmith.runtime import materialize, make_scratch_path
from oddsmith.sources.storage import write_table

# A checkpoint inherits its plan's size estimate, which every self-join squares. A written table
# has a measured size, so writing one periodically keeps the estimates from blowing up.
_PASSES_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return materialized ``(node, component)`` rows for each node connected to a smaller one.

    ``edges`` has two non-null long columns, in either order; a component's id is its smallest
    node. Each pass hooks every node to its smallest neighbour and halves every path, so the number
    of passes is logarithmic in the diameter and the edge count never grows. A node's edges go
    through salted aggregations and joins and are never collected, so high-degree nodes do not
    cause skewed tasks.
    """
    edges = edges.toDF("one", "other").withColumn("moved", lit(True))
    for n_passes in count(1):
        edges = _orient_edges(edges)
        if n_passes % _PASSES_PER_CHECKPOINT:
            edges = materialize(edges)
        else:
            edges = write_table(edges, make_scratch_path(edges.sparkSession, "links"))
        if not edges.filter("moved").count():
            return edges.select("node", col("parent").alias("component"))
        edges = _hook_and_shortcut(edges)


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("one") != col("other"))
        .groupBy(
            greatest("one", "other").alias("node"),
            least("one", "other").alias("parent"),
        )
        .agg(F.max("moved").alias("moved"))
    )


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    """Reattach each node's other edges to its smallest parent and apply pointer jumping."""
    edges = add_salt(edges, "node", "parent")
    endpoints = edges.selectExpr(
        SALT_COLUMN, "stack(2, node, parent, parent, NULL) AS (node, lower)"
    )
    min_parents = aggregate_salted(endpoints, ["node"], F.min("lower").alias("lowest"))
    min_parents = min_parents.filter("node IS NOT NULL AND lowest IS NOT NULL")
    is_min_parent = col("parent") == col("lowest")
    return (
        edges.join(min_parents, ["node", SALT_COLUMN])
        .join(
            min_parents.toDF("parent", "grandparent", SALT_COLUMN),
            ["parent", SALT_COLUMN],
            "left",
        )
        .select(
            when(is_min_parent, col("node")).otherwise(col("lowest")).alias("one"),
            coalesce("grandparent", "parent").alias("other"),
            (~is_min_parent | col("grandparent").isNotNull()).alias("moved"),
        )
    )
