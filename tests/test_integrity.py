"""Tests that the foreign key audit matches brute-force counts and shuffles each row only once."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from oddsmith.operators.integrity import _repartition_by_key_range, audit_foreign_keys
from oddsmith.runtime import create_small_df
from tests.support import get_physical_plan, get_shuffle_row_counts

PAYMENTS_SCHEMA = "owner long, loan long, amount double, note string"


def reference_integrity_counts(records, key_index, parent_keys):
    key_counts = Counter(record[key_index] for record in records)
    n_null_keys = key_counts.pop(None, 0)
    orphan_counts = [n for key, n in key_counts.items() if key not in parent_keys]
    distinct = {tuple("NaN" if x != x else x for x in record) for record in records}
    max_rows_per_key = max(key_counts.values(), default=0)
    n_rows = len(records)
    return (
        n_rows,
        n_null_keys,
        sum(orphan_counts),
        len(orphan_counts),
        max_rows_per_key,
        n_rows - len(distinct),
    )


def test_rows_and_keys_are_each_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    n_loans, n_rows = 2000, 40_000
    payments_df = session.range(n_rows).selectExpr(
        f"id % {n_loans} AS loan", f"id DIV {n_loans} AS day"
    )
    parent_tables = {"loan": session.range(n_loans).toDF("loan")}
    audit_df = audit_foreign_keys(
        {"payments": payments_df}, {"payments": ["loan"]}, parent_tables, {}
    )
    assert audit_df.collect() == [
        ("payments", "loan", n_rows, 0, 0, 0, n_rows // n_loans, 0)
    ]
    assert n_rows <= sum(get_shuffle_row_counts(audit_df)) < n_rows + 3 * n_loans
    assert "Broadcast" not in get_physical_plan(audit_df)


def test_skewed_key_is_split_across_partitions(spark):
    df = spark.range(20_000).selectExpr("id AS day", "IF(id % 2 = 0, 0, id) AS loan")
    sizes_df = (
        _repartition_by_key_range(df, ["loan"]).groupBy(spark_partition_id()).count()
    )
    assert max(n for _, n in sizes_df.collect()) < 2500


@pytest.mark.parametrize("record_ids", [{}, {"loans": "loan"}], ids=["by row", "by id"])
def test_audit_handles_nulls_duplicates_edge_values_and_empty_table(spark, record_ids):
    rng = random.Random(1)
    column_values = (
        [None, 1, 1, 1, 2, 3, 4],
        [None, 1, 2, 3, 3, 5],
        [None, float("nan"), 0.0, -0.0, 1.5],
        [None, "", "a", "A", "a "],
    )
    records = {
        table: [tuple(map(rng.choice, column_values)) for _ in range(n_rows)]
        for table, n_rows in {"loans": 150, "payments": 1500, "cards": 0}.items()
    }
    foreign_keys = {
        "loans": ["owner"],
        "payments": ["owner", "loan"],
        "cards": ["loan", "owner"],
    }
    parent_keys = {"owner": [None, 1, 1, 2, 9], "loan": [3, 3, 4, None]}
    audit_df = audit_foreign_keys(
        {
            table: create_small_df(spark, rows, PAYMENTS_SCHEMA)
            for table, rows in records.items()
        },
        foreign_keys,
        {
            key: create_small_df(spark, zip(ids), f"{key} long")
            for key, ids in parent_keys.items()
        },
        record_ids,
    )
    assert sorted(audit_df.collect()) == sorted(
        (
            table,
            key,
            *reference_integrity_counts(
                records[table], list(parent_keys).index(key), parent_keys[key]
            ),
        )
        for table, keys in foreign_keys.items()
        for key in keys
    )
