"""Tests for the storage location and cleanup of materialized intermediate tables."""

from pathlib import Path

import pytest

from orderlake.sources.scratch import materialize, materialized, create_scratch_folder


class FakeClusterSession:
    """Fake cluster SparkSession that delegates file access to a real session."""

    master = "yarn"

    def __init__(self, spark, settings):
        self._spark, self.conf, self.sparkContext = spark, settings, self

    def getCheckpointDir(self):
        return None

    def __getattr__(self, name):
        return getattr(self._spark, name)


def test_scratch_folder_is_created_under_cluster_checkpoint_dir(spark, tmp_path):
    cluster_session = FakeClusterSession(spark, {"spark.checkpoint.dir": str(tmp_path)})
    assert Path(create_scratch_folder(cluster_session)).parent == tmp_path


def test_cluster_without_checkpoint_dir_raises(spark):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(FakeClusterSession(spark, {}))


def test_materialized_context_manager_deletes_only_its_own_files(spark):
    retained_df = materialize(spark.range(3))
    with materialized(spark.range(5)) as temp_df:
        assert temp_df.count() == 5
        files = [Path(uri.removeprefix("file:")) for uri in temp_df.inputFiles()]
        assert all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert retained_df.count() == 3
