"""Check that splits and folds follow MD5 digest order exactly, regardless of partitioning."""

import hashlib
import math

import pytest

from oddsmith.operators.split import assign_stratified_folds, stratified_split
from tests.support import get_physical_plan


def create_population_df(spark, size, partitions=3):
    return spark.range(-5, size - 5, numPartitions=partitions).selectExpr(
        "id", "int(id < 16) AS y"
    )


def sort_by_digest(keys, seed=42):
    return sorted(
        keys, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )


def assert_split(df, validation_fraction, seed=42):
    result = stratified_split(df, "id", "y", validation_fraction, seed).toPandas()
    for _, stratum in result.groupby("y"):
        expected_ids = sort_by_digest(stratum.id, seed)[
            : math.floor(validation_fraction * len(stratum) + 0.5)
        ]
        assert set(stratum.id[stratum.split_name == "validation"]) == set(expected_ids)


@pytest.mark.parametrize(
    ("size", "share", "seed"),
    [
        (0, 0.2, 42),
        (2, 0.2, 42),
        (24, 0.5, 1),
        (60_000, 0.2, 42),
        (30, 0.0, 42),
        (30, 1.0, 42),
    ],
)
def test_split_holds_out_exact_fraction_per_class(spark, size, share, seed):
    assert_split(create_population_df(spark, size), share, seed)


def test_train_split_can_be_split_again(spark):
    train_df = stratified_split(create_population_df(spark, 20_000), "id", "y").where(
        "split_name = 'train'"
    )
    assert_split(train_df.drop("split_name"), 0.2)


def test_split_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        stratified_split(create_population_df(spark, 100), "id", "y")
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_folds_are_assigned_round_robin(spark, partitions):
    result = assign_stratified_folds(
        create_population_df(spark, 5000, partitions), "id", "y"
    ).toPandas()
    for _, stratum in result.groupby("y"):
        expected = {
            key: rank % 5 for rank, key in enumerate(sort_by_digest(stratum.id))
        }
        assert dict(zip(stratum.id, stratum.fold)) == expected
