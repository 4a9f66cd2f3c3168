"""Tests that intermediate results use a checkpoint directory shared by all executors."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from cabstand.session import create_scratch_folder, get_shared_folder


def _create_cluster_session(conf):
    spark = Mock(conf=conf)
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = _create_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})

    get_shared_folder(spark)

    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(_create_cluster_session({}))


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark, "work")
    second = create_scratch_folder(spark, "work")

    assert first != second
    assert first.uri.startswith(get_shared_folder(spark))
