"""Tests for the weekly report against one week of hand-calculated results."""

import csv
import html
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from fleetpace.plans.weekly.audit import weekly_episode_outcomes
from fleetpace.plans.weekly.reissue import single_site_reissue
from fleetpace.rules import DEFAULT_RUN_DATE
from fleetpace.sinks.tables import read_table
from tests.compare import collect_rows
from tests.rows import make_attempt, make_contact, make_event, session, write_tables

LIGHT, HEAVY = "VEICULO LEVE", "CAMINHAO"
REGISTERED_CATEGORIES = (LIGHT, HEAVY, HEAVY, "PICKUP MÉDIA", None)
FIELDS = (
    "plate",
    "event_ts",
    "speed",
    "duration_s",
    "category",
    "driver_name",
    "key_id",
    "site",
)
EPISODES = {
    # At the lower bounds of date, speed and duration; then a light vehicle within its limit.
    1: ("P1", "2024-01-08 00:00:00", 121, 30, LIGHT, "Ana", "K1", "NORTE"),
    2: ("P1", "2024-01-08 10:00:00", 120, 60, LIGHT, "Ana", "K1", "NORTE"),
    # Last second of the week; below the minimum speed; on the run date; eight days before it.
    3: ("P2", "2024-01-14 23:59:59", 88, 60, HEAVY, "Bia", "K2", "NORTE"),
    4: ("P2", "2024-01-09 10:00:00", 87, 60, HEAVY, "Bia", "K2", "NORTE"),
    5: ("P2", "2024-01-15 00:00:00", 100, 60, HEAVY, "Bia", "K2", "NORTE"),
    6: ("P2", "2024-01-07 23:59:59", 100, 60, HEAVY, "Bia", "K2", "NORTE"),
    # Duration below the minimum or null: included only in the site report.
    7: ("P2", "2024-01-09 11:00:00", 100, 29, HEAVY, "Bia", "K2", "NORTE"),
    8: ("P2", "2024-01-09 12:00:00", 100, None, HEAVY, "Bia", "K2", "NORTE"),
    # Categories without a speed limit.
    9: ("P3", "2024-01-09 13:00:00", 150, 60, "TRATOR", "Bia", "K2", "NORTE"),
    10: ("P3", "2024-01-09 14:00:00", 150, 60, None, "Bia", "K2", "NORTE"),
    # At a session start; two on a boundary shared by two sessions; just after both sessions end;
    # only the driver name is filled from the session.
    11: ("P4", "2024-01-10 08:00:00", 100, 60, HEAVY, None, None, "SUL"),
    12: ("P4", "2024-01-10 10:00:00", 100, 60, HEAVY, "", "", "SUL"),
    13: ("P4", "2024-01-10 10:00:00", 100, 60, HEAVY, "Eva", None, "SUL"),
    14: ("P4", "2024-01-10 12:00:01", 100, 60, HEAVY, "", "", "SUL"),
    15: ("P4", "2024-01-10 11:00:00", 100, 60, HEAVY, " ", "K9", "SUL"),
    # Spelling variants; null site; only an open session; an accented category classified as heavy.
    16: (
        "P5",
        "2024-01-11 09:00:00",
        121,
        60,
        "pickup media 4x4",
        "ana ",
        "K1",
        "norte",
    ),
    17: ("P6", "2024-01-12 09:00:00", 100, 60, HEAVY, "Ana", "K1", None),
    18: ("P7", "2024-01-13 09:00:00", 100, 60, HEAVY, None, None, "D'AGUA"),
    19: ("P8", "2024-01-13 10:00:00", 100, 60, "PICKUP MÉDIA", "Gil", "K8", "LESTE"),
}
WEEK_TABLES = {
    # Detail rows omit the event ID, so store it in the distance column to identify each event.
    "speed_events": [
        make_event(event_id, distance=event_id, **dict(zip(FIELDS, values)))
        for event_id, values in EPISODES.items()
    ],
    "driver_sessions": [
        session("P4", "2024-01-10 08:00", "2024-01-10 10:00", "Caio", "K3"),
        session("P4", "2024-01-10 10:00", "2024-01-10 12:00", "Davi", "K4"),
        session("P7", "2024-01-13 08:00", None, "Ivo", "K7"),
    ],
    "category_history": [{"category": name} for name in REGISTERED_CATEGORIES],
    "site_contacts": [
        make_contact(2, "NORTE", "a@x.test", None, "c@x.test, d@x.test"),
        make_contact(1, "NORTE", "b@x.test", "a@x.test", "b@x.test"),
        make_contact(3, "SUL", "a@x.test", "", "A@x.test"),
        make_contact(4, "D'AGUA", "e@x.test"),
        make_contact(5, "LESTE"),
        make_contact(6, "OESTE", "f@x.test"),
        make_contact(7, None, "g@x.test"),
    ],
    "delivery_log": [
        make_attempt(1, None, "sent"),
        make_attempt(2, "NORTE", "sent"),
        make_attempt(3, "NORTE", "failed", minute=5),
        make_attempt(4, "SUL", "deferred"),
        make_attempt(5, "SUL", "sent", run_date=date(2024, 1, 8)),
    ],
}


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("week"), **WEEK_TABLES)


def exported_ids(csv_dir: str) -> list[int]:
    """Read event IDs from a CSV directory without Spark, as a downstream consumer would."""
    ids = []
    for part_path in sorted(Path(csv_dir).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            ids += [int(float(row["distance"])) for row in csv.DictReader(csv_file)]
    return ids


def table_cells(markup: str) -> list[tuple[str, ...]]:
    rows = re.findall("<tr>(.*?)</tr>", markup, re.DOTALL)
    return [tuple(re.findall("<t[dh]>(.*?)</t[dh]>", row, re.DOTALL)) for row in rows]


def fail(*_, **__):
    raise OSError("stopped by the test")


@pytest.mark.parametrize("site", ["OESTE", "x' OR '1'='1", "%", "../NORTE"])
def test_reissue_for_site_without_violations_writes_nothing(spark, week, output, site):
    ranking_df = single_site_reissue(
        spark, week, site=site, run_date=DEFAULT_RUN_DATE, output=output
    )
    assert ranking_df.isEmpty()
    assert not Path(output).exists()


def test_outcomes_identify_filter_that_dropped_each_event(spark, week):
    dropped_df = weekly_episode_outcomes(spark, week).filter("outcome != 'counted'")
    assert dict(collect_rows(dropped_df.select("event_id", "outcome"))) == {
        2: "under_limit",
        4: "too_slow",
        7: "too_short",
        8: "too_short",
        9: "no_limit",
        10: "no_limit",
        14: "unnamed",
        18: "unnamed",
    }
