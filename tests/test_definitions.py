"""Tests that jobs match their SQL definitions, where they have one."""

import inspect
from pathlib import Path

import pytest

import fleetpace
from fleetpace.catalog import JOBS

JOBS_WITH_SQL = [
    job
    for job in JOBS
    if Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql").exists()
]


def test_every_sql_definition_has_a_job():
    sql_names = {
        path.stem for path in Path(fleetpace.__file__).parent.glob("*/**/*.sql")
    }
    assert sql_names == {job.__name__ for job in JOBS_WITH_SQL}
