"""Tests for the retention job's erasure of data from tables and files. All names are fictitious."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from fleetpace.plans.upkeep.retention import RetainedTables, personal_data_retention
from fleetpace.storage import OwnedFolder
from tests.rows import to_datetime, session

CUTOFF = "2023-12-18 00:00:00"
JUST_BEFORE = "2023-12-17 23:59:59.999999"
STORED_TABLES = ("speed_events", "driver_sessions", "event_feed")
EXPECTED_RETAINED_ROWS = [
    *[("speed_events", 1, None, None)] * 2,
    ("speed_events", 2, None, None),
    ("speed_events", 3, None, " kept "),
    ("speed_events", 4, None, None),
    ("speed_events", 5, None, "Kept"),
    *[("driver_sessions", None, None, "Kept")] * 3,
    ("event_feed", 3, 3, None),
    ("event_feed", None, 5, None),
]


def files_with_erased_values(folder):
    files = Path(folder).rglob("*.parquet")
    return [
        path for path in files if "Gone" in str(pq.ParquetFile(path).read().to_pylist())
    ]


def assert_purging_completes_the_erasure(spark, output):
    retained_tables = RetainedTables(spark, output)
    folders_to_purge = retained_tables.purge_list()
    for path in files_with_erased_values(output):
        assert any(path.is_relative_to(folder) for folder in folders_to_purge)
    for name in STORED_TABLES:
        for path in retained_tables.read(name).inputFiles():
            assert not any(f"{folder}/" in path for folder in folders_to_purge)


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
