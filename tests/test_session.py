"""Test scratch directory configuration and cleanup, and error propagation from concurrent actions."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from smeltery.session import (
    LOCAL_SCRATCH,
    run_concurrently,
    materialize,
    create_scratch_folder,
    staged,
)


@pytest.fixture
def with_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def test_staged_cleans_up_only_its_own_files_on_error(with_shared_folder, tmp_path):
    materialized = materialize(with_shared_folder.range(3), "kept")
    paths_before = set(tmp_path.iterdir())
    with pytest.raises(InterruptedError), staged(
        materialized.rows, "passing"
    ) as staged_output:
        assert (
            staged_output.folder.startswith(str(tmp_path))
            and staged_output.rows.count() == 3
        )
        raise InterruptedError
    assert set(tmp_path.iterdir()) == paths_before and materialized.rows.count() == 3


@pytest.mark.parametrize(
    ("master", "local_folder"),
    [("yarn", "/a"), ("local-cluster[2,1,512]", "/a"), ("local", "")],
)
def test_checkpoint_dir_is_required_on_cluster_or_without_local_scratch(
    monkeypatch, master, local_folder
):
    monkeypatch.setenv(LOCAL_SCRATCH, local_folder)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, spark.range(1).count)
