"""Snapshots: tables become readable only once the whole snapshot is committed."""

from __future__ import annotations

import pytest

from rosterlab.sources.tables import SnapshotWriter, load_table, read_snapshot
from tests.conftest import data_dir


def test_uncommitted_snapshot_is_not_readable(spark, tmp_path):
    employees = load_table(spark, data_dir("sf0.001"), "employees")
    w = SnapshotWriter(spark, str(tmp_path))
    w.write("employees", employees)
    with pytest.raises(Exception):
        read_snapshot(spark, w.folder, "employees")
    w.write("departments", load_table(spark, data_dir("sf0.001"), "departments"))
    w.commit()
    assert read_snapshot(spark, w.folder, "employees").count() == employees.count()
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, w.folder, "paychecks")
