"""Tests that the models beat simple baselines on held-out data without data leakage."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from fleetpace.plans.models import linkage, offenders, trackers
from fleetpace.plans.models.forecast import site_violation_forecast
from fleetpace.plans.models.suggestions import unnamed_driver_suggestions
from fleetpace.plans.models.vehicle_class import vehicle_class_model
from fleetpace.sinks.tables import read_table
from tests.brute_force import area_under_curve
from tests.compare import assert_same_rows, query_to_pandas, collect_rows
from tests.rows import TRUCKS, make_event, session

CUTOFF = datetime(2024, 1, 15)


def test_offender_model_meets_past_count_baseline_auc(spark, sample_dir):
    result = offenders.next_week_offender_model(spark, sample_dir).toPandas()
    baseline_auc = area_under_curve(result.past_violations, result.offended)
    assert area_under_curve(result.probability, result.offended) >= baseline_auc - 0.01
    assert result.probability.mean() == pytest.approx(result.offended.mean(), abs=0.05)


def test_vehicle_class_model_meets_speed_baseline_auc(spark, sample_dir):
    speeds = query_to_pandas(
        "SELECT DISTINCT event_id, speed FROM episodes", sample_dir
    )
    held_out = vehicle_class_model(spark, sample_dir).dropna().toPandas().merge(speeds)
    is_light = held_out.known_class == "light"
    baseline_auc = area_under_curve(held_out.speed, is_light)
    assert area_under_curve(held_out.light_probability, is_light) >= baseline_auc


def test_forecast_beats_last_week_baseline(spark, sample_dir):
    result = site_violation_forecast(spark, sample_dir).toPandas()
    errors = result[["forecast", "last_week"]].sub(result.actual, axis=0).abs().sum()
    assert errors.forecast < 0.85 * errors.last_week


def test_forecast_uses_full_history_without_spurious_zeros(spark, make_tables):
    def make_daily_events(site: str, weeks: range) -> list[dict]:
        days = range(7 * weeks.start - 6, 7 * weeks.stop - 6)
        return [
            make_event(day, CUTOFF - timedelta(days=day), site=site) for day in days
        ] * 4

    def forecast_site_totals(events: list[dict]) -> dict:
        data_dir = make_tables(speed_events=events, category_history=TRUCKS)
        return dict(
            collect_rows(
                site_violation_forecast(spark, data_dir).groupBy("site").sum("forecast")
            )
        )

    events = (
        make_daily_events("OLD", range(1, 31))
        + make_daily_events("NEW", range(1, 3))
        + make_daily_events("IDLE", range(20, 31))
    )
    forecast = forecast_site_totals(events)
    assert [forecast["OLD"], forecast["NEW"]] == pytest.approx([28, 28])
    assert 0 < forecast["IDLE"] < 7
    date_outliers = [
        make_event(1, "2023-01-04", site="OLD"),
        make_event(2, "1970-01-01", site="NEW"),
    ]
    assert forecast_site_totals(events + date_outliers) == pytest.approx(
        forecast, rel=0.01
    )


def test_driver_style_clusters_are_compact(spark, sample_dir):
    result = offenders.driver_style_clusters(spark, sample_dir).toPandas()
    features = result[["mean_excess", "mean_log_duration", "night_share"]]
    points = ((features - features.mean()) / features.std()).to_numpy()
    centroids = pd.DataFrame(points).groupby(result.cluster).mean().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert (squared_distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), result.cluster].sum()
        <= 0.55 * (points**2).sum()
    )


def test_suggestion_accuracy_meets_most_frequent_driver_baseline(spark, sample_dir):
    query = """
        SELECT event_id, usual, min(s.driver_name) AS badge_name
        FROM episodes e
        LEFT JOIN (
            SELECT DISTINCT ON (tracker_id) tracker_id, driver_name AS usual
            FROM episodes
            WHERE driver_name <> '' AND event_ts < '2024-01-15'
            GROUP BY ALL
            ORDER BY count(DISTINCT event_id) DESC, driver_name
        ) USING (tracker_id)
        LEFT JOIN spells s ON e.plate = s.plate AND event_ts BETWEEN start_ts AND end_ts
        GROUP BY ALL
    """
    result = unnamed_driver_suggestions(spark, sample_dir).toPandas()
    result = result.merge(query_to_pandas(query, sample_dir))
    held_out = result[result.known_name.notna()]
    unnamed = result[result.known_name.isna() & result.badge_name.notna()]
    for rows, ground_truth in (
        (held_out, held_out.known_name),
        (unnamed, unnamed.badge_name),
    ):
        assert (rows.suggested_name == ground_truth).mean() >= (
            rows.usual == ground_truth
        ).mean()


def make_readings(tracker_id: str, count: int, inject_fault=lambda i: {}) -> list[dict]:
    """Build valid tracker readings, then apply the overrides from ``inject_fault(i)`` to each."""
    rng = Random(tracker_id)
    speeds = (rng.randrange(88, 104) for _ in range(count))
    return [
        make_event(
            rng.getrandbits(60), tracker_id=tracker_id, speed=speed, distance=speed / 63
        )
        | inject_fault(i)
        for i, speed in enumerate(speeds)
    ]


def test_distinguishes_faulty_trackers_from_isolated_anomalies(spark, make_tables):
    events = [
        *make_readings("SOUND", 200),
        *make_readings("ONE GLITCH", 3, lambda n: {"speed": 999} if n == 0 else {}),
        *make_readings("COPIED", 1) * 50,
        *make_readings("MUTE", 9, lambda n: {"speed": None, "duration_s": 0}),
        *make_readings(
            "WILD", 40, lambda n: {"speed": (255, -1)[n % 2]} if n < 12 else {}
        ),
        *make_readings("STUCK", 40, lambda n: {"speed": 99} if n < 28 else {}),
        *make_readings("METRES", 40, lambda n: {"distance": 1500} if n < 20 else {}),
    ]
    data_dir = make_tables(speed_events=events, category_history=TRUCKS)

    scores = trackers.faulty_tracker_scores(spark, data_dir)
    assert dict(collect_rows(scores.select("tracker_id", "fault"))) == {
        **dict.fromkeys(["SOUND", "ONE GLITCH", "COPIED", "MUTE"]),
        "WILD": "impossible_speed",
        "STUCK": "stuck_speed",
        "METRES": "wrong_distance",
    }
    held_back_counts = (
        trackers.held_back_violations(spark, data_dir).groupBy("tracker_id").count()
    )
    assert dict(collect_rows(held_back_counts)) == {
        "WILD": 34,
        "STUCK": 40,
        "METRES": 40,
        "ONE GLITCH": 1,
    }


def test_detects_recent_faults_and_clears_repaired_trackers(spark, make_tables):
    def make_past_readings(tracker_id: str, count: int, **fault_values) -> list[dict]:
        overrides = {
            "tracker_id": tracker_id,
            "event_ts": datetime(2023, 12, 6),
            **fault_values,
        }
        return make_readings(f"earlier {tracker_id}", count, lambda _: overrides)

    events = [
        *make_past_readings("FAILING", 1000)
        + make_readings("FAILING", 60, lambda _: {"speed": 999}),
        *make_past_readings("STICKING", 1000)
        + make_readings("STICKING", 30, lambda _: {"speed": 99}),
        *make_past_readings("REPAIRED", 500, distance=1500)
        + make_readings("REPAIRED", 30),
        *make_past_readings("QUIET", 500, distance=1500) + make_readings("QUIET", 2),
        make_event(1, tracker_id=None, speed=255),
    ]
    data_dir = make_tables(speed_events=events, category_history=TRUCKS)

    scores = trackers.faulty_tracker_scores(spark, data_dir)
    assert_same_rows(
        scores.select("tracker_id", "fault", "faulty_weeks", "hold_back"),
        [
            ("FAILING", "impossible_speed", 1, True),
            ("STICKING", "stuck_speed", 1, True),
            ("REPAIRED", "wrong_distance", 1, False),
            ("QUIET", "wrong_distance", 1, True),
        ],
    )
    held_back_counts = (
        trackers.held_back_violations(spark, data_dir).groupBy("tracker_id").count()
    )
    assert dict(collect_rows(held_back_counts)) == {
        "FAILING": 60,
        "STICKING": 30,
        "QUIET": 2,
        None: 1,
    }


def test_mentions_are_linked_by_highest_priority_match_rule(spark, make_tables, output):
    events_with_driver_id = [
        make_event(1, driver_name="João Pedro Lima", driver_id="1", key_id="K1"),
        make_event(2, driver_name="Rita Souza Melo", driver_id="2", key_id="K1"),
        make_event(3, driver_name="Ana Dias", driver_id="3", key_id="K3", plate="P3"),
        make_event(4, driver_name="Ana Dias", driver_id="4", key_id="K4", plate="P4"),
    ]
    expected = {
        ("P9", " JOAO PEDRO-LIMA", "K1"): ("employee:1", "key_and_name"),
        ("P9", "RITA S. MELO", "K1"): ("employee:2", "key_and_short_name"),
        ("P9", "RYTA SOUZA MELO", "K1"): ("employee:2", "key_and_surnames"),
        ("P9", "RITA SOUZA MELLO", "K1"): ("employee:2", "key_and_first_name"),
        ("P9", "RITA SOUZA MELO", "K3"): ("employee:2", "name"),
        ("P9", "JOÃO P. LIMA", None): ("employee:1", "short_name"),
        ("P9", "JOÃO PAULO LIMA", None): ("name:JOAO PAULO LIMA", "unlinked"),
        ("P3", "ANA DIAS", "K4"): ("employee:4", "key_and_name"),
        ("P3", "ANA DIAS", None): ("employee:3", "vehicle_and_name"),
        ("P9", "ANA DIAS", None): ("name:ANA DIAS", "unlinked"),
        ("P3", "IVO REIS", "K3"): ("name:IVO REIS", "unlinked"),
        ("P9", None, "K4"): ("employee:4", "key"),
        ("P9", None, "K1"): (None, "unlinked"),
    }
    sessions = [session(plate, None, None, name, key) for plate, name, key in expected]
    data_dir = make_tables(speed_events=events_with_driver_id, driver_sessions=sessions)

    people = linkage.driver_record_linkage(spark, data_dir, output=output)

    links = read_table(spark, f"{output}/person_links").where("sessions > 0").collect()
    actual = {
        (row.plate, row.driver_name, row.key_id): (row.person_id, row.basis)
        for row in links
    }
    assert actual == expected
    assert people.count() == 7


def test_linkage_recovers_masked_employee_ids(spark, sample_dir, make_tables, output):
    events = pd.read_parquet(
        f"{sample_dir}/speed_events.parquet", dtype_backend="pyarrow"
    )
    is_held_out = (events.event_ts >= CUTOFF).fillna(False) & events.driver_id.notna()
    ground_truth = events[is_held_out].rename(columns={"driver_id": "true_id"})
    events.loc[is_held_out, "driver_id"] = None
    data_dir = make_tables()
    events.to_parquet(f"{data_dir}/speed_events.parquet")

    linkage.driver_record_linkage(spark, data_dir, output=output)

    links = (
        read_table(spark, f"{output}/person_links")
        .where("driver_id IS NULL")
        .toPandas()
    )
    join_keys = ["driver_name", "key_id", "plate"]
    ground_truth[join_keys] = ground_truth[join_keys].apply(
        lambda column: column.str.upper().str.rstrip(" ").fillna("")
    )
    scored = ground_truth.merge(
        links.fillna(dict.fromkeys(join_keys, "")), on=join_keys
    )
    linked = scored[scored.employee_id.notna()]
    assert len(linked) >= 0.97 * len(ground_truth)
    assert (linked.employee_id == linked.true_id).mean() >= 0.999


def test_people_are_ranked_across_spellings_sites_and_sessions(
    spark, make_tables, output, monkeypatch
):
    events = [
        *[make_event(1, driver_name="Rita Souza Melo", driver_id="2")] * 2,
        make_event(2, driver_name="Rita S. Melo", site="SUL"),
        make_event(3, driver_name=None, plate="P2"),
        make_event(4, driver_name="Ivo Reis", plate="P2"),
        make_event(5, driver_name=None, plate="P3"),
    ]
    sessions = [
        session("P2", "2024-01-10 08:00", "2024-01-10 12:00", "Ivo Reis"),
        session("P2", "2024-01-10 09:00", "2024-01-10 12:00", "rita souza melo"),
    ]
    data_dir = make_tables(
        speed_events=events, driver_sessions=sessions, category_history=TRUCKS
    )
    expected = [
        ("employee:2", "2", "RITA SOUZA MELO", 2, 3),
        ("name:IVO REIS", None, "IVO REIS", 1, 1),
    ]
    assert collect_rows(linkage.weekly_person_ranking(spark, data_dir)) == expected

    linkage.driver_record_linkage(spark, data_dir, output=output)
    monkeypatch.delattr(linkage, "link_mentions")
    assert (
        collect_rows(linkage.weekly_person_ranking(spark, data_dir, linkage=output))
        == expected
    )
