"""Tests for runtime helpers. On a cluster, intermediate results must use shared storage, never local disk."""

from unittest.mock import Mock

import pytest

from castmart.runtime import (
    run_concurrently,
    materialize,
    scratch_folder,
    shared_folder,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared/")
    first, second = (scratch_folder(session, "job") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session(master, None))


def test_materialized_dataframe_is_unaffected_by_source_changes(spark, tmp_path):
    source = tmp_path / "lines.txt"
    source.write_text("old")
    materialized_df = materialize(spark.read.text(str(source)))
    source.write_text("new")
    assert materialized_df.first().value == "old"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
