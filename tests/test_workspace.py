"""Intermediate data must be written to shared storage that every executor can access."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from shelfledger.workspace import (
    SHARED_FOLDER_SETTING,
    truncate_lineage,
    output_folder,
    shared_folder,
)


def make_mock_cluster_session(conf: dict[str, str]) -> Mock:
    """Return a mock SparkSession with a fake cluster master URL."""
    spark_context = Mock(
        master="spark://cluster.invalid:7077", getCheckpointDir=lambda: None
    )
    return Mock(sparkContext=spark_context, conf=conf)


def test_cluster_requires_shared_folder_setting():
    session = make_mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///work/"})
    assert shared_folder(session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_mock_cluster_session({}))


def test_output_folder_is_unique_per_run_unless_specified(spark):
    first_dir = output_folder(spark)
    second_dir = output_folder(spark)
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )
    assert output_folder(spark, "hdfs:///chosen/") == "hdfs:///chosen"


def test_truncate_lineage_checkpoints_to_shared_folder(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    assert truncate_lineage(spark.range(3)).count() == 3
    assert set(shared_dir.glob("*/rdd-*")) > checkpoints_before
