"""Batch-level tests for streaming jobs: late data, restarts, and replayed batches."""

from functools import partial
from pathlib import Path
from random import Random

import pytest
from fleetpace.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from fleetpace.rules import Rules
from fleetpace.sinks.revisions import RevisedTable
from fleetpace.streaming import (
    alerts,
    attribution,
    bursts,
    escalation,
    rankings,
    trailing,
)
from fleetpace.streaming.sessions import PartitionedSessions
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    TRUCKS,
    to_datetime,
    make_event,
    get_file_mtimes,
    session,
    write_rows,
)


class StreamJobHarness:
    """Run a streaming job one batch at a time, restarting from saved state for each batch."""

    def __init__(self, job_factory, inbox: Path) -> None:
        self._new_job = job_factory
        self._inbox = inbox
        self._batches = 0

    def deliver(self, **tables: list[dict]):
        job = self._new_job()
        self._batches += 1
        for name in job.inputs:
            write_rows(
                self._inbox / name / f"{self._batches}.parquet",
                name,
                tables.get(name, []),
            )
        job.run(str(self._inbox))
        return job.result()


@pytest.fixture
def rehearse(spark, make_tables, tmp_path, output):
    def make_harness(job_cls, data_dir=None, **settings) -> StreamJobHarness:
        static_dir = data_dir or make_tables(category_history=TRUCKS)
        return StreamJobHarness(
            lambda: job_cls(spark, static_dir, output, **settings), tmp_path / "inbox"
        )

    return make_harness


@pytest.fixture
def partitions_read(monkeypatch):
    """Record the partition directory names that batches read from earlier revisions."""
    partition_names = set()
    original_read = RevisedTable.read

    def spy_read(table, *revision, **options):
        df = original_read(table, *revision, **options)
        partition_names.update(
            Path(file).parent.name for file in df.inputFiles() if revision
        )
        return df

    monkeypatch.setattr(RevisedTable, "read", spy_read)
    return partition_names


def test_event_is_unmatched_until_its_session_arrives(rehearse):
    stream = rehearse(attribution.DriverAttribution)
    unmatched_df = stream.deliver(speed_events=[make_event(1, driver_name=" ")])
    assert collect_rows(unmatched_df.select("event_id", "driver_name")) == [(1, None)]
    matched_df = stream.deliver(
        driver_sessions=[session("p1", "1990-01-01", "9999-12-31", "Bia")]
    )
    assert collect_rows(matched_df.select("event_id", "driver_name")) == [(1, "Bia")]


@pytest.mark.parametrize(("max_bytes", "scans"), [(MAX_BROADCAST_BYTES, 1), (0, 2)])
def test_matches_are_scanned_once_unless_it_requires_full_shuffle(
    rehearse, as_if_large, monkeypatch, max_bytes, scans
):
    broadcast_with_limit = partial(broadcast_if_small, max_bytes=max_bytes)
    monkeypatch.setattr(attribution, "broadcast_if_small", broadcast_with_limit)
    event_plates = [
        (1, "P1"),
        (1, "P1"),
        (2, "P2"),
        (3, None),
        (3, None),
        (4, ""),
        (None, "P3"),
    ]
    session_bounds = "2024-01-10", "2024-01-11"
    stream = rehearse(attribution.DriverAttribution)
    stream.deliver(
        speed_events=[
            make_event(1, driver_name=None) | {"event_id": event_id, "plate": plate}
            for event_id, plate in event_plates
        ],
        driver_sessions=[session("P2", *session_bounds, "Bia")],
    )
    late_sessions = [
        session(plate, *session_bounds, "Caio") for plate in ("P1", "P2", None)
    ]
    result_df = stream.deliver(driver_sessions=late_sessions)
    matched = [(1, "Caio"), (1, "Caio"), (2, "Bia"), (2, "Caio")]
    unmatched = [(3, None), (3, None), (4, None), (None, None)]
    assert_same_rows(result_df.select("event_id", "driver_name"), matched + unmatched)
    assert (
        result_df._jdf.queryExecution().sparkPlan().toString().count("FileScan")
        == scans
    )


def test_first_batch_skips_day_and_vehicle_lookups(rehearse, monkeypatch):
    def fail_if_called(*_args):
        raise AssertionError("there is nothing to look back on")

    monkeypatch.setattr(attribution.Days, "of", fail_if_called)
    monkeypatch.setattr(attribution, "of_vehicles_in", fail_if_called)
    events = [
        make_event(1),
        make_event(1),
        make_event(2, plate=None),
        make_event(3, None),
    ]
    sessions = [
        session(plate, "2024-01-10", "2024-01-11", "Bia")
        for plate in ("P1", "p1 ", None)
    ]
    result_df = rehearse(attribution.DriverAttribution).deliver(
        speed_events=[event | {"driver_name": ""} for event in events],
        driver_sessions=sessions,
    )
    expected = [(1, "Bia")] * 4 + [(2, None), (3, None)]
    assert_same_rows(result_df.select("event_id", "driver_name"), expected)


def test_batch_with_only_null_timestamps_is_retained(rehearse):
    stream = rehearse(attribution.DriverAttribution)
    result_df = stream.deliver(
        speed_events=[make_event(1, None), make_event(2, None, driver_name="")]
    )
    assert_same_rows(
        result_df.select("event_id", "driver_name"), [(1, "Ana"), (2, None)]
    )


def test_displaced_driver_can_reenter_ranking(rehearse):
    stream = rehearse(rankings.SiteTopDrivers, rules=Rules(ranking_size=1))
    for name, copies, total in [("ANA", 2, 2), ("BIA", 3, 3), ("ANA", 2, 4)]:
        ranking_df = stream.deliver(
            speed_events=[make_event(copies, driver_name=name)] * copies
        )
        assert collect_rows(ranking_df.select("driver_name", "violation_count")) == [
            (name, total)
        ]


def test_future_timestamp_does_not_mark_other_events_late(spark, rehearse, output):
    stream = rehearse(trailing.TrailingWeekCounts)
    stream.deliver(
        speed_events=[make_event(1, "2030-01-01", "2024-01-10"), make_event(2)]
    )
    stream.deliver(
        speed_events=[
            make_event(3, None),
            make_event(4, "2024-01-04", "2024-01-11 00:00:01"),
        ]
    )
    counts_df = stream.deliver(speed_events=[make_event(5, "2024-01-10", "2024-01-17")])

    by_day = {
        str(day): count
        for day, count in collect_rows(counts_df.select("run_date", "violations"))
    }
    assert by_day == {
        **{f"2024-01-{day}": 2 for day in range(11, 18)},
        **{f"2030-01-0{day}": 1 for day in range(2, 9)},
    }
    rejected_df = spark.read.parquet(f"{output}/set_aside").select("event_id", "reason")
    assert_same_rows(rejected_df, [(3, "undated"), (4, "late")])


@pytest.mark.parametrize(
    ("job", "rows"), [(trailing.TrailingWeekCounts, 14), (bursts.SpeedingBursts, 2)]
)
def test_unset_clock_timestamps_are_not_treated_as_late(rehearse, job, rows):
    events = [make_event(1, "1970-01-01"), make_event(2, "1900-01-01")]
    assert rehearse(job).deliver(speed_events=events).count() == rows


@pytest.mark.parametrize(
    ("job", "rows"), [(trailing.TrailingWeekCounts, 14), (bursts.SpeedingBursts, 2)]
)
def test_out_of_order_backlog_is_retained_and_prunes_unrelated_partitions(
    rehearse, partitions_read, job, rows
):
    stream = rehearse(job)
    for event_id in (1, 2):
        stream.deliver(speed_events=[make_event(event_id, "2024-01-30")])
    partitions_read.clear()
    assert stream.deliver(speed_events=[make_event(3, "2024-01-05")]).count() == rows
    assert not partitions_read


def test_late_event_and_open_ended_session_prune_unrelated_partitions(
    rehearse, partitions_read
):
    stream = rehearse(attribution.DriverAttribution)
    days = [f"2024-01-{day:02}" for day in (1, 5, 9, 13, 17)]
    stream.deliver(
        speed_events=[make_event(event_id, day) for event_id, day in enumerate(days)],
        driver_sessions=[session("P1", day, f"{day} 08:00") for day in days],
    )
    matches_df = stream.deliver(
        speed_events=[make_event(8, "2024-01-05 07:00"), make_event(9, "2024-01-20")],
        driver_sessions=[session("P1", "2024-01-16", "9999-12-31")],
    )
    assert partitions_read == {"days=2024-01-05_1", "event_day=2024-01-17"}
    assert matches_df.dropna(subset="session_start").count() == matches_df.count() == 8


def test_rankings_read_only_session_partitions_for_batch_dates(
    rehearse, make_tables, monkeypatch
):
    scanned_partitions = set()
    original_on = PartitionedSessions.on

    def spy_on(partitioned_sessions, days):
        sessions_df = original_on(partitioned_sessions, days)
        scanned_partitions.update(
            Path(file).parent.name for file in sessions_df.inputFiles()
        )
        return sessions_df

    monkeypatch.setattr(PartitionedSessions, "on", spy_on)
    days = ["1970-01-01", "2024-01-05", "2024-01-10", "2024-01-12"]
    sessions = [session("P1", day, f"{day} 12:00", f"of {day}") for day in days]
    sessions += [
        session("P1", "2023-12-01", "2024-01-20", "month"),
        session("P1", None, days[2]),
    ]
    data_dir = make_tables(category_history=TRUCKS, driver_sessions=sessions)
    events = [
        make_event(1, "1970-01-01 10:00", "2024-01-10"),
        make_event(2),
        make_event(3, "1980-01-01"),
    ]
    unnamed_events = [event | {"driver_name": None} for event in events]
    ranking_df = rehearse(rankings.SiteTopDrivers, data_dir).deliver(
        speed_events=unnamed_events
    )
    assert scanned_partitions == {
        "days=1970-01-01_1",
        "days=2023-12-01_64",
        "days=2024-01-10_1",
    }
    names = {name for (name,) in collect_rows(ranking_df.select("driver_name"))}
    assert names == {"OF 1970-01-01", "OF 2024-01-10", "MONTH"}


def test_session_partitions_are_rewritten_only_when_source_changes(
    rehearse, make_tables, output
):
    first, second = (
        session("P1", "2024-01-10", "2024-01-11", name) for name in ("Bia", "Caio")
    )
    data_dir = make_tables(category_history=TRUCKS, driver_sessions=[first])
    stream = rehearse(rankings.SiteTopDrivers, data_dir)
    stream.deliver(speed_events=[make_event(1, driver_name=None)])
    initial_mtimes = get_file_mtimes(f"{output}/sessions")
    stream.deliver(speed_events=[make_event(2, driver_name=None)])
    assert get_file_mtimes(f"{output}/sessions") == initial_mtimes

    write_rows(
        Path(data_dir, "driver_sessions.parquet"), "driver_sessions", [first, second]
    )
    ranking_df = stream.deliver(speed_events=[make_event(3, driver_name=None)])
    assert_same_rows(
        ranking_df.select("driver_name", "violation_count"), [("BIA", 3), ("CAIO", 1)]
    )


def test_unchanged_escalations_are_not_rewritten(spark, rehearse, output):
    def make_three_events(day: int) -> list[dict]:
        return [
            make_event(10 * day + i, f"2024-01-{day} 1{i}:00", driver_id="7")
            for i in range(3)
        ]

    stream = rehearse(escalation.DriverEscalation)
    stream.deliver(speed_events=make_three_events(14))
    assert (
        stream.deliver(
            speed_events=make_three_events(10) + make_three_events(14)
        ).count()
        == 2
    )
    changes_df = spark.read.parquet(f"{output}/escalations/changes/revision=1")
    assert collect_rows(changes_df.select("event_id")) == [(102,)]


def test_delayed_violation_merges_two_bursts(rehearse):
    stream = rehearse(bursts.SpeedingBursts)
    first = make_event(1, "2024-01-09 23:50")
    last = make_event(2, "2024-01-10 00:10")
    assert stream.deliver(speed_events=[first, last]).count() == 2
    merged_df = stream.deliver(
        speed_events=[last, make_event(3, "2024-01-10", "2024-01-16", speed=110)]
    )
    assert collect_rows(merged_df) == [
        ("P1", "T1", first["event_ts"], last["event_ts"], 3, 110.0)
    ]


def test_delayed_violation_shifts_subsequent_escalations(rehearse):
    stream = rehearse(escalation.DriverEscalation)
    times = [
        "2024-01-10 08:00",
        "2024-01-10 09:00",
        "2024-01-10 12:00",
        "2024-01-11 09:00",
    ]
    times += ["2024-01-11 10:00", "2024-01-11 13:00"]
    on_time_events = [
        make_event(event_id, time, driver_id="7") for event_id, time in enumerate(times)
    ]
    before_df = stream.deliver(speed_events=on_time_events)
    assert_same_rows(
        before_df.select("event_ts"),
        [(to_datetime(times[2]),), (to_datetime(times[5]),)],
    )
    after_df = stream.deliver(
        speed_events=[make_event(9, "2024-01-10 07:00", "2024-01-13", driver_id="7")]
    )
    assert_same_rows(
        after_df.select("event_ts"),
        [(to_datetime(times[1]),), (to_datetime(times[4]),)],
    )


def test_running_job_picks_up_new_files(spark, make_tables, tmp_path, output):
    job = alerts.ViolationAlerts(spark, make_tables(category_history=TRUCKS), output)
    original_conf = dict(spark.conf.getAll)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    events_df = spark.readStream.schema(job.inputs["speed_events"]).parquet(str(inbox))
    (query,) = job.start(events_df, every="100 milliseconds")
    try:
        for batch_number in (1, 2):
            write_rows(
                inbox / "_arriving",
                "speed_events",
                [make_event(1), make_event(batch_number)],
            )
            (inbox / "_arriving").rename(inbox / f"{batch_number}.parquet")
            query.processAllAvailable()
            assert job.result().count() == batch_number
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
