"""Tests for salted joins on skewed keys and for the duplicate row audit."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from oddsmith.operators.integrity import audit_foreign_keys
from oddsmith.operators.salting import (
    add_salt,
    salted_left_join,
    join_salted_aggregates,
)
from oddsmith.runtime import create_small_df


def test_salted_joins_distribute_skewed_key_and_preserve_matches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    salted_df = add_salt(
        session.range(3000).selectExpr("id", "IF(id < 1000, 0, id) AS key"), "id"
    )
    agg_join_df = join_salted_aggregates(salted_df, ["key"], F.max("id").alias("value"))
    lookup_df = session.range(2000).selectExpr("id AS key", "-id AS value")
    lookup_join_df = salted_left_join(salted_df, lookup_df, ["key"])
    expected = [
        [999] * 1000 + [*range(1000, 3000)],
        [0] * 1000 + [*range(-1000, -2000, -1)],
    ]
    for df, values in zip((agg_join_df, lookup_join_df), expected):
        rows = sorted(
            df.select("id", "value", spark_partition_id().alias("task")).collect()
        )
        assert [row.value for row in rows] == values + [None] * (3000 - len(values))
        assert max(Counter(row.task for row in rows[:1000]).values()) < 250


def test_audit_compares_full_rows_for_duplicate_record_ids(spark):
    records = [
        (1, 7, "a"),
        (1, 7, "a"),
        (1, 7, "b"),
        (2, 8, "a"),
        (None, 7, None),
        (None, 7, None),
    ]
    df = create_small_df(spark, records, "record long, owner long, note string")
    parent_tables = {"owner": create_small_df(spark, [(7,)], "owner long")}
    audit_by_id, audit_by_row = (
        audit_foreign_keys(
            {"t": df}, {"t": ["owner"]}, parent_tables, record_ids
        ).first()
        for record_ids in ({"t": "record"}, {})
    )
    assert audit_by_id == audit_by_row == ("t", "owner", 6, 0, 1, 1, 5, 2)
