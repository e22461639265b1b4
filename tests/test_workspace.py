"""Verify that temporary data uses the shared directory and the caller's session is unchanged."""

from unittest.mock import Mock

import pytest
from moodwire.workspace import resolve_job_dir, run_concurrently


def unconfigured_session(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_job_and_checkpoint_dirs_use_configured_shared_dir():
    session = unconfigured_session("yarn")
    session.conf.get.return_value = "hdfs:///shared"
    first_dir = resolve_job_dir(session, None)
    second_dir = resolve_job_dir(session, None)
    assert first_dir != second_dir and first_dir.startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
