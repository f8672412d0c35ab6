"""Intermediate results are written to shared storage, and each run cleans up only its own files."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyhouse import open_database
from tallyhouse.session import run_concurrently
from tallyhouse.sources.storage import materialize, scratch_scope, shared_folder


def unconfigured_session(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_dir = local_path(shared_folder(spark))
    assert files and all(local_path(file).is_relative_to(shared_dir) for file in files)


def test_uses_configured_checkpoint_dir():
    session = unconfigured_session("yarn")
    session.conf.get.return_value = "hdfs:///checkpoints"
    assert shared_folder(session) == "hdfs:///checkpoints"
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(unconfigured_session(master))


def test_warns_when_cluster_session_lacks_skew_config(monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.versions.version_numbers", lambda *_: [])
    with pytest.warns(UserWarning, match="accurateBlockSkewedFactor"):
        open_database(unconfigured_session("yarn"), "hdfs:///sales")


def test_scratch_scope_deletes_only_its_own_files(spark):
    existing_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, materialize, [spark.range(3)])
        scoped_files = scoped_df.inputFiles()
    assert scoped_files and not any(local_path(file).exists() for file in scoped_files)
    assert existing_df.count() == materialize(spark.range(3)).count() == 3
