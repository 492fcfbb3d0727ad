"""Tests that sketches stay within their error bounds and samples are unbiased and reproducible."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from fleetpace.definitions import with_shared_ctes
from fleetpace.plans.estimates import sketches
from fleetpace.plans.estimates.sampling import violation_audit_sample
from fleetpace.sinks.tables import read_table
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.rows import TRUCKS, to_datetime, make_event


def query_exact_rows(query: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(with_shared_ctes(query), data_dir))


def assert_delay_quantiles(spark, data_dir: str) -> None:
    query = """
        SELECT site, date_diff('microsecond', event_ts, loaded_at) / 1e6
        FROM episodes
        WHERE event_ts IS NOT NULL
    """
    delays = defaultdict(list)
    for site, delay in sorted(
        query_exact_rows(query, data_dir), key=lambda row: row[1]
    ):
        delays["site", site].append(delay)
        delays["fleet", None].append(delay)
    estimates = collect_rows(sketches.approx_arrival_delay_quantiles(spark, data_dir))

    assert_same_rows([row[:2] for row in estimates], list(delays))
    for scope, site, event_count, *quantiles, max_delay in estimates:
        values = delays[scope, site]
        assert (event_count, max_delay) == (len(values), values[-1])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.002) * event_count), 1)
            max_rank = min(math.ceil((probability + 0.002) * event_count), event_count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_delay_quantiles_beyond_sketch_capacity(spark, make_tables):
    rng, start = Random(4), to_datetime("2024-01-10")
    events = [
        make_event(
            n,
            start,
            start + timedelta(seconds=rng.lognormvariate(6, 2)),
            site=str(n % 3),
        )
        for n in range(120_000)
    ]
    assert_delay_quantiles(spark, make_tables(speed_events=events))


def assert_frequent_addresses(spark, data_dir: str) -> None:
    query = "SELECT state, city, address FROM violating WHERE address <> ''"
    exact_counts = Counter(query_exact_rows(query, data_dir))
    rows = collect_rows(sketches.approx_frequent_addresses(spark, data_dir))
    reported_locations = {row[:3] for row in rows}
    exact_total = exact_counts.total()

    assert len(reported_locations) == len(rows)
    assert reported_locations >= {
        location
        for location, count in exact_counts.items()
        if count * 1000 >= exact_total
    }
    for *location, estimate, total in rows:
        assert total == exact_total
        assert exact_counts[tuple(location)] * 2000 >= total
        assert abs(estimate - exact_counts[tuple(location)]) * 2000 <= total


def test_frequent_addresses_beyond_sketch_capacity(spark, make_tables):
    repeated_addresses = [
        f"Rua {count}" for count in (20, 29, 31, 61, 62, 500) for _ in range(count)
    ]
    addresses = repeated_addresses + [f"Km {i}" for i in range(60_000)]
    events = [
        make_event(event_id, address=address)
        for event_id, address in enumerate(addresses)
    ]
    assert_frequent_addresses(
        spark, make_tables(speed_events=events, category_history=TRUCKS)
    )


def test_sample_is_unbiased_and_deterministic_per_seed(spark, make_tables):
    events = [make_event(event_id, site=str(event_id % 40)) for event_id in range(8000)]
    ordered_dir, reversed_dir = (
        make_tables(speed_events=events[::step], category_history=TRUCKS)
        for step in (1, -1)
    )

    def sample_event_ids(data_dir: str, seed: int) -> set[int]:
        return {
            row[0]
            for row in collect_rows(violation_audit_sample(spark, data_dir, seed=seed))
        }

    ids = sample_event_ids(ordered_dir, 42)
    assert ids == sample_event_ids(reversed_dir, 42)
    assert 0.45 < sum(event_id < 4000 for event_id in ids) / len(ids) < 0.55
    assert len(ids & sample_event_ids(ordered_dir, 43)) < len(ids) / 5
