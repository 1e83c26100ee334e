"""Tests for scratch paths and stream sizing in local and cluster sessions."""

from types import SimpleNamespace

import pytest

from spanloom.session import (
    TASK_ROWS_KEY,
    get_planned_cores,
    clone_session,
    new_scratch_path,
)
from tests.support import settings


def _make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        defaultParallelism=2,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = _make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(session, "step")
    second = new_scratch_path(session, "step")
    assert first != second
    assert first.startswith("hdfs:///shared/spanloom-app/step-")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(_make_stub_session(master, {}), "step")


def test_local_session_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = _make_stub_session("local[2]", {})
    assert all(
        new_scratch_path(session, "step").startswith(str(tmp_path)) for _ in range(2)
    )
    assert len(list(tmp_path.iterdir())) == 1


def test_planned_cores_are_not_underestimated_during_cluster_startup():
    assert [
        get_planned_cores(_make_stub_session(master, {}))
        for master in ("local[2]", "yarn")
    ] == [2, 200]


def test_cloned_session_inherits_conf_and_isolates_overrides(spark):
    size_key = "spark.sql.files.maxPartitionBytes"
    timezone_key = "spark.sql.session.timeZone"
    with settings(spark, {TASK_ROWS_KEY: "7", size_key: "9m"}):
        cloned = clone_session(spark, {size_key: "1m"})
        assert [
            cloned.conf.get(key) for key in (TASK_ROWS_KEY, size_key, timezone_key)
        ] == ["7", "1m", spark.conf.get(timezone_key)]
        assert spark.conf.get(size_key) == "9m"
