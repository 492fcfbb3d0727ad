"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from fleetpace.catalog import JOBS
from fleetpace.cli import main
from tests.compare import collect_rows
from tests.rows import TRUCKS, make_event, write_rows

OTHER_COMMANDS = ("live", "extract", "queue", "purge-list")


@pytest.fixture
def tables(make_tables):
    return make_tables(speed_events=[make_event(1, speed=85)], category_history=TRUCKS)


@pytest.mark.parametrize("command", [*(job.__name__ for job in JOBS), *OTHER_COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: fleetpace {command}" in capsys.readouterr().out


def test_prints_result_without_output_path(spark, tables, capsys):
    main(["limit_what_if", "--data", tables, "--heavy-limits", "77"], spark)
    assert "77|" in capsys.readouterr().out


def test_live_processes_inbox_backlog(spark, tables, tmp_path, output):
    inbox = tmp_path / "inbox"
    for file_number in (1, 2):
        write_rows(
            inbox / "speed_events" / f"{file_number}.parquet",
            "speed_events",
            [make_event(7)],
        )
    path_args = ["--data", tables, "--inbox", str(inbox), "--output", output]
    tuning_args = ["--files-per-batch", "1", "--state-partitions", "3"]
    main(["live", "violation_alerts", *path_args, *tuning_args], spark)
    assert collect_rows(spark.read.parquet(f"{output}/alerts").select("event_id")) == [
        (7,)
    ]
    state_dirs = Path(output).glob("checkpoints/alerts/state/*/[0-9]*")
    assert {state_dir.name for state_dir in state_dirs} == {"0", "1", "2"}
