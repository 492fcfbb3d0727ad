"""Tests that compare the distributed operators with brute-force reference implementations."""

from datetime import datetime, timedelta
from itertools import groupby, pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpace.operators.components import connected_components
from fleetpace.operators.hierarchy import roll_up
from fleetpace.operators.intervals import (
    TimeWheel,
    count_points_in_spans,
    interval_join,
)
from fleetpace.operators.joins import broadcast_if_small
from fleetpace.operators.membership import TextSet
from fleetpace.operators.percentiles import exact_percentiles
from fleetpace.operators.repeats import split_by_keys
from fleetpace.operators.running import add_global_row_number
from fleetpace.operators.sequences import count_recent, throttle
from fleetpace.operators.similarity import find_similar_pairs
from tests import brute_force
from tests.compare import assert_same_rows, physical_plan, collect_rows
from tests.rows import create_df

pytestmark = pytest.mark.usefixtures("as_if_large")

POINTS_SCHEMA = "id long, key string, at timestamp_ntz"
SPANS_SCHEMA = "key string, from_ts timestamp_ntz, to_ts timestamp_ntz"
EVENTS_SCHEMA = "event_id long, key string, event_ts timestamp_ntz"
INTERVAL_JOIN_ARGS = {"on": ["key"], "at": "at", "start": "from_ts", "end": "to_ts"}
STEP = timedelta(hours=6)
DAY = timedelta(days=1)


def moment(step: int) -> datetime:
    """Return a timestamp on a coarse grid, to cover ties, midnight and both sides of the epoch."""
    return datetime(1969, 12, 28) + step * STEP


keys = st.sampled_from("ab")
timestamps = st.integers(0, 30).map(moment)
labelled_spans = st.lists(
    st.tuples(keys, st.integers(0, 60), st.integers(1, 9), st.sampled_from("xyz")),
    min_size=15,
)


def find_state_runs(states: list) -> list[tuple]:
    """Return (start, end, state) for each run of equal, non-None states on the time grid."""
    runs = []
    for state, group in groupby(enumerate(states), key=lambda item: item[1]):
        steps = [step for step, _ in group]
        if state is not None:
            runs.append((moment(steps[0]), moment(steps[-1] + 1), state))
    return runs


@given(
    points=st.lists(st.tuples(keys | st.none(), timestamps | st.none()), min_size=30),
    spans=st.lists(
        st.tuples(keys | st.none(), timestamps, timestamps | st.none()), min_size=30
    ),
    slots=st.sampled_from([1, 3, 1024]),
)
@example(
    points=[("a", moment(1))], spans=[("a", datetime.min, datetime.max)], slots=1024
)
def test_interval_join_finds_each_match_once(spark, points, spans, slots):
    points = [(point_id, *point) for point_id, point in enumerate(points)]
    expected = []
    for point_id, key, ts in points:
        matching_spans = [
            (start, end)
            for k, start, end in spans
            if key and ts and end and k == key and start <= ts <= end
        ]
        expected += [
            (point_id, key, ts, *span) for span in matching_spans or [(None, None)]
        ]
    left = create_df(spark, points, POINTS_SCHEMA)
    right = create_df(spark, spans, SPANS_SCHEMA)
    assert_same_rows(
        interval_join(left, right, **INTERVAL_JOIN_ARGS, wheel=TimeWheel(slots=slots)),
        expected,
    )


@given(
    points=st.lists(st.tuples(keys, timestamps | st.none()), min_size=30),
    spans=st.sets(
        st.tuples(keys, timestamps, timestamps).filter(lambda s: s[1] <= s[2]),
        min_size=8,
    ),
)
def test_count_points_in_spans_uses_inclusive_bounds(spark, points, spans):
    expected = [
        (
            key,
            start,
            end,
            sum(1 for k, ts in points if k == key and ts and start <= ts <= end),
        )
        for key, start, end in spans
    ]
    points_df = create_df(spark, points, "key string, at timestamp_ntz")
    assert_same_rows(
        count_points_in_spans(
            create_df(spark, spans, SPANS_SCHEMA),
            points_df,
            **INTERVAL_JOIN_ARGS,
            name="n",
        ),
        expected,
    )


@given(times=st.lists(st.tuples(keys, timestamps), min_size=30))
def test_recent_events_are_counted_in_order(spark, times):
    events = [(event_id, *key_and_ts) for event_id, key_and_ts in enumerate(times)]

    def count_in_window(event_id: int, key: str, ts: datetime) -> int:
        return sum(
            k == key and ts - DAY <= t and (t, n) <= (ts, event_id)
            for n, k, t in events
        )

    expected = [(*event, count_in_window(*event)) for event in events]
    assert_same_rows(
        count_recent(create_df(spark, events, EVENTS_SCHEMA), "key", DAY, "n"), expected
    )


@pytest.mark.parametrize(
    ("lookahead", "max_steps"), [(1, 999), (3, 999), (500, 999), (5, 20)]
)
def test_throttle_is_exact_for_any_lookahead(spark, lookahead, max_steps):
    rng = Random(lookahead)
    events = [
        (
            event_id,
            rng.choice("aaaabc"),
            moment(0) + timedelta(hours=rng.randrange(240)),
        )
        for event_id in range(150)
    ]
    expected, last_emitted_ts = [], {}
    for event_id, key, ts in sorted(events, key=lambda event: (event[2], event[0])):
        if key not in last_emitted_ts or ts > last_emitted_ts[key] + DAY:
            expected.append((event_id, key, ts))
            last_emitted_ts[key] = ts
    throttled = throttle(
        create_df(spark, events, EVENTS_SCHEMA), "key", DAY, lookahead, max_steps
    )
    assert_same_rows(throttled, expected)


@pytest.mark.parametrize("crowd_size", [0, 3, 10_000])
def test_find_similar_pairs_matches_brute_force(spark, crowd_size):
    rng = Random(crowd_size)
    alphabet = "abã😀 "

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *alphabet])
            text = text[:position] + replacement + text[position + rng.randrange(2) :]
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length)) for length in (*range(1, 24), 61, 200)
    ]
    texts = {
        (rng.choice("gh"), add_typos(text)) for text in originals for _ in range(16)
    }
    texts |= {
        ("all", "".join(word))
        for size in range(7)
        for word in product("ab", repeat=size)
    }
    actual = find_similar_pairs(
        create_df(spark, texts, "g string, t string"), "g", "t", crowd_size
    )
    assert_same_rows(actual, brute_force.near_pairs(list(texts)))


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = Random(3)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *((999, leaf) for leaf in range(200, 260)),
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)),
        (500, 500),
    ]
    actual = connected_components(
        create_df(spark, [*edges, (None, 1)], "a long, b long")
    )
    assert_same_rows(actual, brute_force.component_roots(edges))


@pytest.mark.parametrize("shape", ["chain", "ring", "random", "flat"])
def test_roll_up_counts_each_node_once(spark, shape):
    rng = Random(shape)
    nodes = rng.sample(range(90), 90)
    parents = {
        "chain": dict(zip(nodes, [*nodes[1:], None])),
        "ring": dict(
            zip(
                nodes,
                [*nodes[1:24], nodes[0], *map(rng.choice, _proper_prefixes(nodes, 24))],
            )
        ),
        "random": {node: node // 10 * 10 + rng.randrange(10) for node in nodes},
        "flat": dict.fromkeys(nodes),
    }[shape]
    weights = {node: rng.randrange(100) for node in nodes}
    rows = [(node, parents[node], weights[node]) for node in nodes]
    totals = roll_up(create_df(spark, rows, "node long, parent long, weight long"))
    assert_same_rows(
        totals.drop("parent", "weight"), brute_force.team_totals(parents, weights)
    )


def _proper_prefixes(items: list, min_length: int) -> list[list]:
    return [items[:length] for length in range(min_length, len(items))]


def test_percentiles_interpolate_between_adjacent_values(spark):
    rng = Random(5)
    groups = {
        "one": [7.0],
        "ties": [float(rng.randrange(4)) for _ in range(50)],
        "spread": [rng.gauss(0, 1e6) for _ in range(333)],
    }
    fractions = {"low": 0.0, "middle": 0.5, "high": 0.99, "top": 1.0}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    expected = [
        (name, len(values), *map(float, np.quantile(values, list(fractions.values()))))
        for name, values in groups.items()
    ]
    values = create_df(spark, rows, "name string, value double")
    assert_same_rows(exact_percentiles(values, ["name"], "value", fractions), expected)


def test_global_row_number_is_contiguous_across_partitions(spark):
    numbered = add_global_row_number(spark.range(100), [F.desc("id")], "id")
    assert_same_rows(
        numbered, [(n, 100 - n, sum(range(n, 100)), 100, 4950) for n in range(100)]
    )


@pytest.mark.parametrize("size", [0, 3, 100])
def test_unweighted_global_row_number_avoids_second_shuffle(spark, as_if_large, size):
    df = spark.range(size).select(F.nullif("id", F.lit(0)).alias("value"))
    numbered = add_global_row_number(df, [F.desc("value")])
    assert "Exchange" not in physical_plan(numbered)
    assert_same_rows(numbered, [(n or None, size - n) for n in range(size)])


@pytest.mark.parametrize(
    ("members", "max_inline", "joined"),
    [
        (["a", "b", "a", None], 2, False),
        (["a", "b"], 1, True),
        (["a", "b" * 600], 2, True),
    ],
)
def test_text_set_is_inlined_only_within_size_limits(
    spark, members, max_inline, joined
):
    text_set = TextSet(
        create_df(spark, [(member,) for member in members], "member string"), max_inline
    )
    flagged = text_set.flag(
        create_df(spark, [("a",), ("c",), (None,)], "v string"), F.col("v"), "known"
    )
    assert ("Join" in physical_plan(flagged)) == joined
    assert_same_rows(flagged, [("a", True), ("c", False), (None, False)])


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10_000, True), (100, False)])
def test_broadcast_if_small_respects_size_threshold(spark, max_bytes, broadcast):
    joined = spark.range(1000).join(
        broadcast_if_small(spark.range(10), max_bytes), "id"
    )
    assert ("Broadcast" in physical_plan(joined)) == broadcast
    assert joined.count() == 10


def test_split_by_keys_preserves_all_rows_with_few_false_positives(spark):
    df = spark.range(50_000).select(F.nullif("id", F.lit(0)).alias("key"), "id")
    unmatched_df, candidates_df = split_by_keys(
        df, df.filter("id % 50 = 0").select("key")
    )
    unmatched_ids, candidate_ids = (
        {row[1] for row in collect_rows(split_df)}
        for split_df in (unmatched_df, candidates_df)
    )
    assert candidate_ids >= set(range(0, 50_000, 50)) and len(candidate_ids) < 1010
    assert sorted([*unmatched_ids, *candidate_ids]) == list(range(50_000))
