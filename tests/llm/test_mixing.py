"""Tests that source mixing is deterministic and meets its targets throughout the stream."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle, product
from struct import pack

import pytest
from pyspark.sql import functions as F

from fleetpace.llm.mixing import mix_sources, cyclic_weights
from fleetpace.llm.queries import source_mix, build_training_mix
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import sample_rows, with_extra_columns, xxhash64
from tests.rows import create_df

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: Counter) -> dict:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle((5, 2, 1))))
    budget, targets = Fraction(3, 2) * sizes.total(), {}
    while weights:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        for name, target in (capped or shares).items():
            targets[name], budget = float(target), budget - target
            del weights[name]
    return targets


def assert_meets_targets(allocation, rows) -> None:
    docs = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    sizes, allocated = Counter(), Counter()
    for _, size, source in docs:
        sizes[source] += size
    targets = reference_targets(sizes)
    actual = collect_rows(allocation)
    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in docs
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for _, size, _, _, words, source, copies in actual:
        assert words == size * copies and copies <= 2
        allocated[source] += words
    for name, target in targets.items():
        assert abs(allocated[name] - target) <= max(
            size for _, size, src in docs if src == name
        )
    assert allocated.total() <= 1.5 * sizes.total()


def make_skewed_sources() -> list[tuple]:
    rng = random.Random(2)
    sources = rng.choices(["a", "B", "big", "é", "", None], [1, 3, 30, 8, 12, 6], k=900)
    return [
        (key, "word " * rng.randint(1, 30), source)
        for key, source in enumerate(sources)
    ]


def test_source_mix_meets_targets_on_sample(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(source_mix(spark, sample_dir), rows)


def test_allocation_redistributes_excess_and_is_independent_of_partitioning(
    spark, configure
):
    rows = make_skewed_sources()
    baseline = build_training_mix(create_df(spark, rows, SCHEMA)).allocation().toArrow()
    assert_meets_targets(baseline, rows)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned_mix = build_training_mix(
        create_df(spark, rows[::-1], SCHEMA).repartition(5)
    )
    assert_same_rows(repartitioned_mix.allocation(), baseline)


def test_every_stream_prefix_has_target_proportions(spark):
    rows = [(key, "one two", "web" if key % 3 else "books") for key in range(600)]
    mix = mix_sources(
        create_df(spark, rows, SCHEMA),
        lambda source, _rank: F.when(source == "books", 3).otherwise(1),
        max_epochs=4,
    )
    stream = sorted(collect_rows(mix.stream()), key=lambda row: row[0])
    is_book = [row["source"] == "books" for *_, row in stream]
    assert len(is_book) == 600
    assert all(abs(sum(is_book[:count]) - 0.75 * count) <= 1 for count in range(600))
    epoch_ids = [
        [row["doc_id"] for _, epoch, row in stream if epoch == i] for i in (1, 2)
    ]
    assert sorted(epoch_ids[0]) == list(range(0, 600, 3)) != epoch_ids[0]
    assert epoch_ids[1] != epoch_ids[0][:50]


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        (3, "", "blank"),
        (4, "w " * 300_000, None),
    ]
    rows += [(5, "same\x0cthree words", "a")] * 3 + [
        (None, "no id", "a"),
        (5, "other", "a"),
    ]
    mix = build_training_mix(
        with_extra_columns(
            create_df(spark, rows, SCHEMA), "size", "position", "document"
        )
    )
    assert_meets_targets(mix.allocation(), rows)
    stream_df = (
        mix.stream()
        .select("document.*")
        .filter("source = 'a'")
        .select("text", "position")
    )
    assert_same_rows(stream_df, [(text, "position") for _, text, _ in rows[4:]] * 2)


def test_empty_input(spark):
    mix = build_training_mix(create_df(spark, [], SCHEMA))
    assert collect_rows(mix.allocation()) == collect_rows(mix.stream()) == []


def test_weights_must_be_positive():
    with pytest.raises(ValueError):
        cyclic_weights((2, 0))


def test_stream_order_matches_reference_scheduler(spark):
    def sort_hash(epoch: int, doc_id: int, text: str) -> int:
        values = doc_id, xxhash64(text.encode()), 1
        return xxhash64(
            pack("<i", 0), pack("<i", epoch), *(pack("<q", value) for value in values)
        )

    rows, sizes = make_skewed_sources(), Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    targets, queue = reference_targets(sizes), []
    for rank, name in enumerate(sorted(sizes, key=lambda name: (name is None, name))):
        docs, running_size = [row[:2] for row in rows if row[2] == name], 0
        copies = sorted(
            (epoch, sort_hash(epoch, *row), *row)
            for epoch, row in product((0, 1), docs)
        )
        for epoch, _, doc_id, text in copies:
            below_target, size = running_size < targets[name], len(text.split())
            running_size += size
            queue.append(
                (
                    running_size / targets[name],
                    rank,
                    size,
                    below_target,
                    (epoch, doc_id),
                )
            )
    queue.sort()
    totals = accumulate(entry[2] for entry in queue)
    budget = 1.5 * sizes.total()
    within_budget = (entry for entry, total in zip(queue, totals) if total <= budget)
    expected = [
        copy_key for *_, below_target, copy_key in within_budget if below_target
    ]
    stream_df = (
        build_training_mix(create_df(spark, rows, SCHEMA)).stream().orderBy("position")
    )
    assert collect_rows(stream_df.select("epoch", "document.doc_id")) == expected
