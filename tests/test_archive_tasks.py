"""Archive jobs deal their rows out to more tasks as the archive grows."""

import pytest

from smogcast import schemas
from smogcast.operators import readings, tasks
from smogcast.plans import archive


@pytest.fixture()
def lines(spark, monkeypatch):
    """300 lines, each of them twice, when a task takes 20."""
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 20)
    rows = [(i % 7, 1, "n", f"2025-01-{1 + i % 28:02}T{i % 24:02}:{i % 60:02}:00Z", 1.0, 2.0, "pm25", "u", str(i), "f") for i in range(300)]
    return spark.createDataFrame(rows + rows, schemas.ARCHIVE_RECORDS)


def test_deduplication_uses_tasks_of_bounded_size(lines):
    deduped = archive.dedupe(lines)
    assert deduped.rdd.getNumPartitions() == 31
    assert deduped.agg({"n_rows": "sum"}).first()[0] == 600


def test_training_and_merged_readings_use_tasks_of_bounded_size(lines):
    assert readings.training_readings(lines).rdd.getNumPartitions() == 31
    assert readings.archive_pm25_candidates(lines).rdd.getNumPartitions() == 31


def test_repeated_lines_are_found_in_tasks_of_bounded_size(lines):
    held_back = archive.quarantine(lines)
    assert held_back.rdd.getNumPartitions() >= 31
    assert [r.reason for r in held_back.collect()] == ["repeat"] * 300
