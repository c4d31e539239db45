"""Shuffle files from a job's completed stages are cleaned up rather than accumulating."""

import time

from tests.test_disk_use import list_shuffle_files
from tillrank.sources import workspace as workspaces


def test_large_stages_clean_up_earlier_shuffle_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspaces, "LARGE_TABLE_BYTES", 0)
    workspace = workspaces.Workspace(spark, str(tmp_path))
    initial_files = list_shuffle_files(spark)
    workspace.write("first", spark.range(100).repartition(3))
    workspace.write("second", spark.range(100))
    deadline = time.monotonic() + 30
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files(spark) <= initial_files
