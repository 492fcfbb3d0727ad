"""Small test cases with hand-calculated results, covering ties, nulls and inclusive bounds."""

from datetime import date

from fleetpace.plans.drivers.identities import employee_violations_by_key
from fleetpace.plans.drivers.trends import ranking_follow_up
from fleetpace.plans.limits.categories import (
    category_at_event_time,
    vehicle_assignment_periods,
)
from fleetpace.plans.sessions.identification import (
    single_driver_attribution,
    site_report_reconciliation,
)
from fleetpace.plans.sites.risk import site_risk_comparison
from fleetpace.plans.weekly.audit import undelivered_reports
from fleetpace.rules import Rules
from tests.compare import assert_same_rows
from tests.rows import (
    TRUCKS,
    to_datetime,
    make_attempt,
    make_contact,
    make_event,
    session,
)

JAN_1, JAN_8, JAN_15, JAN_29 = (date(2024, 1, day) for day in (1, 8, 15, 29))


def timestamp_at(time: str):
    return to_datetime(f"2024-01-10 {time}")


def make_session(plate, start: str, end: str, driver_name=None, key_id=None) -> dict:
    return session(plate, timestamp_at(start), timestamp_at(end), driver_name, key_id)


def listed(plate, snapshot_date, category="CAMINHAO", site=None) -> dict:
    return {
        "plate": plate,
        "snapshot_date": snapshot_date,
        "category": category,
        "site": site,
    }


def test_attributes_at_most_one_driver_per_event(spark, make_tables):
    sessions = [
        make_session("P1", "08:00", "12:00", "Ana"),
        *[make_session("p1 ", "09:00", "10:00", "Caio")] * 2,
        make_session("P1", "09:00", "10:00", "bia"),
        make_session("P1", "09:30", "10:00", " "),
        make_session("P1", "12:20", "12:10", "Reversed"),
        make_session(None, "08:00", "12:00", "Nobody"),
    ]
    times = ["08:00", "10:00", "12:30", "12:30:00.000001", "07:59:59"]
    events = [
        make_event(event_id, timestamp_at(time), driver_name=" ")
        for event_id, time in enumerate(times)
    ]
    events += [make_event(5, timestamp_at("09:00"), driver_name="Eva ")] * 2
    events += [
        make_event(6, plate=None, driver_name=None),
        make_event(7, None, driver_name=None),
    ]
    data_dir = make_tables(speed_events=events, driver_sessions=sessions)
    assert_same_rows(
        single_driver_attribution(spark, data_dir),
        [
            (0, "ANA", "session", 1),
            (1, "BIA", "session", 3),
            (2, "ANA", "recent", 0),
            (5, "EVA", "own", 3),
            *((event_id, None, "none", 0) for event_id in (3, 4, 6, 7)),
        ],
    )


def test_missing_driver_id_is_forward_filled_by_key_id(spark, make_tables):
    events = [
        make_event(1, timestamp_at("07:59"), key_id="K1"),
        make_event(
            3, timestamp_at("08:00"), key_id="K1", driver_id="1", driver_name="Zeca"
        ),
        make_event(4, timestamp_at("08:00"), key_id="k1 ", driver_id="2", speed=10),
        *[
            make_event(
                2,
                timestamp_at("08:00"),
                key_id="K1",
                driver_id=" ",
                driver_name="Rui",
                site=None,
            )
        ]
        * 2,
        make_event(
            5, timestamp_at("09:00"), key_id="K1", driver_name="bia", site="SUL"
        ),
        make_event(6, None, key_id="K1", driver_name=None),
        make_event(7, timestamp_at("08:00"), key_id="", driver_id="1", driver_name=""),
        make_event(8, timestamp_at("09:00"), key_id="", driver_name=None),
    ]
    data_dir = make_tables(speed_events=events, category_history=TRUCKS)
    assert_same_rows(
        employee_violations_by_key(spark, data_dir),
        [("1", "ZECA", 2, 0, 1), ("2", "BIA", 2, 2, 1), (None, "ANA", 3, 0, 1)],
    )


def test_uses_category_registered_as_of_event_date(spark, make_tables):
    snapshots = [
        listed("P1", JAN_1, "Leve"),
        listed("p1", JAN_8, "ONIBUS"),
        listed("P1", JAN_8),
    ]
    snapshots += [
        listed("P1", JAN_15, None),
        listed(None, JAN_1),
        listed("P1", None, "ONIBUS"),
    ]
    times = [
        "2023-12-31 23:59",
        "2024-01-07 23:59",
        "2024-01-08 00:00",
        "2024-06-01",
        None,
    ]
    events = [
        make_event(event_id, time, category="Trator")
        for event_id, time in enumerate(times)
    ]
    data_dir = make_tables(
        speed_events=[*events, make_event(5, plate=None)], category_history=snapshots
    )
    assert_same_rows(
        category_at_event_time(spark, data_dir),
        [
            (0, "TRATOR", "AVALIAR", None, None, "AVALIAR"),
            (1, "TRATOR", "AVALIAR", JAN_1, "LEVE", "AVALIAR"),
            (2, "TRATOR", "AVALIAR", JAN_8, "CAMINHAO", "EXCESSO"),
            (3, "TRATOR", "AVALIAR", JAN_8, "CAMINHAO", "EXCESSO"),
            (4, "TRATOR", "AVALIAR", None, None, "AVALIAR"),
            (5, "CAMINHAO", "EXCESSO", None, None, "AVALIAR"),
        ],
    )


def test_merges_consecutive_snapshots_with_same_category_and_site(spark, make_tables):
    snapshots = [listed("P1", JAN_1, "a"), listed("p1 ", JAN_8, "A ")]
    snapshots += [listed("P1", JAN_8, None, "N")]
    snapshots += [listed("P1", JAN_15, "A", site) for site in (None, "SUL", "NORTE")]
    snapshots += [
        listed("P1", JAN_29, "A"),
        listed("P2", JAN_1, None),
        listed("P2", JAN_29, None),
    ]
    snapshots += [listed(" ", JAN_1), listed("P3", None)]
    assert_same_rows(
        vehicle_assignment_periods(spark, make_tables(category_history=snapshots)),
        [
            ("P1", JAN_1, JAN_15, "A", None, 2),
            ("P1", JAN_15, JAN_29, "A", "NORTE", 1),
            ("P1", JAN_29, None, "A", None, 1),
            ("P2", JAN_1, None, None, None, 2),
        ],
    )


def test_reconciles_site_report_row_counts(spark, make_tables):
    sessions = [
        make_session("P1", "09:00", "10:00", "Bia"),
        make_session("P1", "10:00", "11:00", " "),
    ]
    events = [
        *[make_event(1, driver_name=None, duration_s=30)] * 2,
        make_event(2, "2024-01-14 23:59:59", duration_s=29, site="norte "),
        make_event(3, "2024-01-08 00:00", duration_s=None, driver_name=""),
        make_event(4, "2024-01-15 00:00", site=None, driver_name=""),
        make_event(5, None),
    ]
    data_dir = make_tables(
        speed_events=events, driver_sessions=sessions, category_history=TRUCKS
    )
    assert_same_rows(
        site_report_reconciliation(spark, data_dir),
        [
            (JAN_15, "NORTE", 3, 1, 2, 6, 2, 4, 2),
            (date(2024, 1, 22), None, 1, 0, 0, 1, 0, 1, 1),
        ],
    )


def test_tracks_ranked_drivers_into_next_calendar_week(spark, make_tables):
    drivers_by_time = {
        "2024-01-07 23:59:59": [
            *[("Bia", "N")] * 2,
            ("ana", "N"),
            ("Ana", "n"),
            ("Rui", "N"),
        ],
        "2024-01-08 00:00:00": [
            ("Ana", "S"),
            ("Rui", "S"),
            ("Rui", "S"),
            ("Bia", None),
        ],
        "2024-01-22 00:00:00": [("Rui", "S")],
    }
    events = [
        make_event(1, time, driver_name=name, site=site)
        for time in drivers_by_time
        for name, site in drivers_by_time[time]
    ]
    events = [event | {"event_id": event_id} for event_id, event in enumerate(events)]
    data_dir = make_tables(speed_events=events, category_history=TRUCKS)
    assert_same_rows(
        ranking_follow_up(spark, data_dir, rules=Rules(ranking_size=1)),
        [
            (JAN_1, "N", True, 1, 2, 1, 1),
            (JAN_1, "N", False, 2, 3, 2, 1),
            (JAN_8, "S", True, 1, 2, 0, 1),
            (JAN_8, "S", False, 1, 1, 0, 1),
        ],
    )


def test_finds_undelivered_reports(spark, make_tables):
    data_dir = make_tables(
        speed_events=[
            make_event(1, "2024-01-14 23:59:59"),
            make_event(2, "2024-01-07 23:59:59", duration_s=29),
            make_event(3, "2024-01-15 00:00"),
            make_event(4, site=None),
            make_event(5, None),
        ],
        site_contacts=[
            make_contact(1, "NORTE", "a@x"),
            make_contact(2, "Norte", ""),
            make_contact(3, "norte"),
        ],
        delivery_log=[
            make_attempt(1, "NORTE", "sent"),
            make_attempt(2, "NORTE", "failed", minute=1),
            make_attempt(3, None, "failed"),
            make_attempt(4, None, "deferred"),
            make_attempt(5, "Norte", "sent", JAN_8),
        ],
        category_history=TRUCKS,
    )
    assert_same_rows(
        undelivered_reports(spark, data_dir),
        [
            (JAN_8, "NORTE", 1, 0, None),
            (JAN_15, "Norte", 1, 0, None),
            (JAN_15, None, 2, 2, "deferred"),
        ],
    )


def test_compares_site_risk_to_vehicle_category_means(spark, make_tables):
    snapshots = [listed("P1", JAN_8, site=site) for site in ("SUL", "NORTE", None)]
    snapshots += [
        listed("P2", JAN_8),
        listed("P3", JAN_8, "LEVE", "SUL"),
        listed(" ", JAN_8),
    ]
    events = [
        make_event(1),
        make_event(1),
        make_event(2, plate="p1 ", site="SUL"),
        make_event(3),
    ]
    events += [
        make_event(4, plate="P2"),
        make_event(5, plate=" "),
        make_event(6, "2024-01-15"),
        make_event(7, None),
    ]
    assert_same_rows(
        site_risk_comparison(
            spark, make_tables(speed_events=events, category_history=snapshots)
        ),
        [
            (JAN_8, "NORTE", 1, 3, 1, 2.0, 1.5),
            (JAN_8, None, 1, 1, 0, 2.0, 0.5),
            (JAN_8, "SUL", 1, 0, 0, 0.0, None),
            (JAN_15, "NORTE", 0, 0, 1, 0.0, None),
        ],
    )
