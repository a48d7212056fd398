"""Tests for checkpoint directories, small DataFrames and concurrent execution."""

from unittest.mock import Mock

import pytest

from oddsmith import runtime


def make_mock_session(master, checkpoint_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    assert runtime.make_scratch_path(session, "x").startswith(
        "hdfs:///shared/oddsmith-x-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_mock_session(master, None))


def test_create_small_df_preserves_schema_when_empty(spark):
    empty_df = runtime.create_small_df(spark, [], "name string, n int")
    assert (empty_df.dtypes, empty_df.count()) == (
        [("name", "string"), ("n", "int")],
        0,
    )


def test_concurrent_steps_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("test.owner", "caller")
    results = runtime.run_concurrently(
        spark, lambda: 1, lambda: sc.getLocalProperty("test.owner")
    )
    assert results == [1, "caller"]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
