"""Tests that intermediate results use the shared checkpoint directory and cleanup only removes library-created files."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from twinsift.storage import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_dirs(spark):
    unscoped_dir = Path(create_scratch_folder(spark))
    with scratch_scope(spark):
        scoped_dir = Path(create_scratch_folder(spark))
        assert scoped_dir.is_dir()
    assert unscoped_dir.is_dir() and not scoped_dir.exists()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_session)
