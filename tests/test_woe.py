"""Tests for binning, Weight of Evidence (WoE), category lookups and monotonic bin pooling."""

import math

import numpy as np
import pytest
from pytest import approx

from oddsmith.operators import lookup, monotone
from oddsmith.operators.binning import Binning, CandidateFeatures
from oddsmith.operators.correlation import correlations, find_redundant_features
from oddsmith.operators.preprocess import Vocabulary
from oddsmith.operators.woe import WoeEncoder
from oddsmith.runtime import create_small_df
from tests.brute_force import ReferenceWoeEncoder
from tests.support import get_physical_plan

CATEGORICAL_CANDIDATES = CandidateFeatures(categorical=("x",))


def test_woe_and_iv_match_hand_calculated_values(spark):
    rows = [("A", 0)] * 3 + [("A", 1), ("B", 0), ("B", 1), ("B", 1), (None, 0)]
    encoder = WoeEncoder.fit(
        create_small_df(spark, rows, "x string, y int"), "y", CATEGORICAL_CANDIDATES
    )
    assert encoder.evidence["x"].iv == approx(0.471172, abs=1e-6)
    test_df = create_small_df(spark, zip(["A", "B", None, "Missing", "a"]), "x string")
    woe_values = [row.x_woe for row in encoder.encode(test_df, ["x"]).collect()]
    assert woe_values == approx(
        [0.479573, -0.878550, 0.730888, 0.730888, 0.0], abs=1e-6
    )


def test_bin_upper_bound_is_inclusive(spark):
    values = [-math.inf, 2.0, 2.5, 3.0, math.inf, math.nan, None]
    df = create_small_df(spark, enumerate(values), "id int, x double")
    binning = Binning({"x": (2.0, 3.0)})
    expected = ["0", "0", "1", "1", "2", "Missing", "Missing"]
    assert [row.bin for row in sorted(binning.assign(df, ["id"]).collect())] == expected
    binned_df = df.selectExpr(binning.labels(df, ["x"])["x"])
    assert [row[0] for row in binned_df.collect()] == expected


def test_information_value_distinguishes_signal_from_noise(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 20_000)
    noise = rng.normal(size=(2, len(labels)))
    rows = zip(labels, noise[0], labels + noise[1] / 100)
    df = create_small_df(spark, rows, "y int, a double, b double")
    df = df.selectExpr("*", "1 AS constant", "double(NULL) AS absent")
    encoder = WoeEncoder.fit(
        df, "y", CandidateFeatures(("constant", "absent", "a", "b"))
    )
    assert encoder.evidence["b"].iv > 1.0 and encoder.evidence["a"].iv < 0.02
    assert encoder.ranked() == ["b", "a", "constant", "absent"]
    assert (encoder.evidence["constant"].iv, encoder.evidence["constant"].std) == (
        0.0,
        1.0,
    )


def test_unseen_null_has_zero_woe_and_encoding_avoids_shuffle(spark):
    df = spark.range(100).selectExpr("id AS x", "int(id < 20) AS y")
    encoder = WoeEncoder.fit(df, "y", CandidateFeatures(("x",)))
    assert (
        encoder.encode(create_small_df(spark, [(None,)], "x long"), ["x"]).first().x_woe
        == 0.0
    )
    assert "Exchange" not in get_physical_plan(encoder.encode(df, ["x"]))
    with pytest.raises(ValueError, match="lacks the columns x"):
        encoder.encode(df.drop("x"), ["x"])


@pytest.mark.parametrize(
    ("limit", "join"),
    [(lookup.MAX_BROADCAST_BYTES, "BroadcastHashJoin"), (1000, "SortMergeJoin")],
)
def test_high_cardinality_lookup_uses_join(spark, monkeypatch, limit, join):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(3000).selectExpr(
        "id",
        "IF(id < 1000, 'dealer', string(id DIV 3)) AS x",
        "int(hash(id) > 0) AS target",
    )
    encoded_df = WoeEncoder.fit(
        df.where("id < 2500"), "target", CATEGORICAL_CANDIDATES
    ).encode(df, ["x"])
    assert join in get_physical_plan(encoded_df)
    result_pdf = encoded_df.toPandas()
    assert list(result_pdf.x_woe) == approx(
        list(
            ReferenceWoeEncoder(
                result_pdf, result_pdf.id < 2500, CATEGORICAL_CANDIDATES
            ).woe.x
        )
    )


def test_shuffle_join_spreads_skewed_category_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(3000).selectExpr(
        "id", "IF(id < 1000, 'dealer', string(id)) AS x"
    )
    encoded_df = Vocabulary.fit(df, ["x"]).one_hot(df)
    result_pdf = encoded_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert list(result_pdf.x_slot) == list(result_pdf.x.rank(method="dense") - 1)
    assert result_pdf.task[result_pdf.x == "dealer"].value_counts().max() < 250


def test_shuffle_join_spreads_skewed_unseen_category_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(3000).selectExpr(
        "id", "IF(id < 1000, 'newcomer', string(id)) AS x"
    )
    encoded_df = Vocabulary.fit(df.where("id >= 1000"), ["x"]).one_hot(df)
    result_pdf = encoded_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert list(result_pdf.x_slot.isna()) == list(result_pdf.x == "newcomer")
    assert result_pdf.task[result_pdf.x == "newcomer"].value_counts().max() < 250


def test_top_k_category_limit_is_applied_before_shuffle(spark):
    counts_df = spark.range(1000).selectExpr(
        "id > 5 AS feature", "string(id) AS x", "id AS n_rows"
    )
    plan = get_physical_plan(
        lookup.top_k_per_feature(counts_df, "x", lookup.INLINE_ENTRIES)
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_mode_tie_break_and_one_hot_indices_follow_code_point_order(spark):
    train_df = create_small_df(
        spark, zip(["🙂", "～", "🙂", "～", "", "Z", None]), "x string"
    )
    test_df = create_small_df(spark, zip([None, "", "🙂", "z"]), "x string")
    encoded_rows = Vocabulary.fit(train_df, ["x"]).one_hot(test_df).collect()
    assert encoded_rows == [("～", 2), ("", 0), ("🙂", 3), ("z", None)]


@pytest.mark.parametrize("scale", [1, 10**10])
def test_pooling_merges_adjacent_violators_and_equal_rates(spark, scale):
    bins = [("0", 10, 1), ("1", 30, 3), ("3", 10, 5), ("4", 10, 3), ("10", 10, 9)]
    counts = [
        ("x", bin_label, n_rows * scale, n_bad * scale)
        for bin_label, n_rows, n_bad in bins
    ]
    counts += [("x", "Missing", 5 * scale, scale), ("y", "Missing", 4, 1)]
    counts_df = create_small_df(
        spark, counts, "feature string, bin string, n_rows long, n_bad long"
    )
    pooled_bins = monotone.pool_monotone_bins(counts_df).collect()
    assert sorted(tuple(row)[:3] for row in pooled_bins) == [
        ("x", "0", "1"),
        ("x", "10", "10"),
        ("x", "3", "4"),
        ("x", "Missing", "Missing"),
        ("y", "Missing", "Missing"),
    ]
    assert {row.risk_trend for row in pooled_bins} == {"rising"}


def test_correlation_is_undefined_for_constant_feature(spark):
    pairwise_corr = correlations(
        spark.range(10), {"a": "id - 4", "b": "0.3D", "c": "9 - 2 * id"}
    )
    assert pairwise_corr == {
        ("a", "b"): None,
        ("a", "c"): approx(-1.0),
        ("b", "c"): None,
    }


def test_redundancy_check_ignores_already_dropped_features():
    pairwise_corr = {("a", "b"): -0.8, ("a", "c"): None, ("b", "c"): 0.9}
    assert find_redundant_features(["a", "b", "c"], pairwise_corr, 0.7) == {"b": "a"}
