"""Tests for resolving the shared directory where intermediate tables are staged."""

import tempfile
from types import SimpleNamespace

import pytest

from staywatch.workspace import get_shared_dir, stage


def make_fake_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_stage_writes_to_shared_dir(spark):
    files = stage(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_shared_dir_uses_configured_checkpoint_dir(master):
    assert (
        get_shared_dir(
            make_fake_session(master, {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    local_session = make_fake_session("local[2]", {})
    assert (
        get_shared_dir(local_session)
        == get_shared_dir(local_session)
        == str(next(tmp_path.iterdir()))
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", {}))
