"""Tests that grids of any depth route requests and responses with bounded fan-out."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetpace.llm.parcels import KEY_BITS, Grid, get_destination, deserialize_records
from fleetpace.llm.shipping import distribute_code
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "groups, width, hops",
    [(1, 1, 2), (206, 15, 2), (512**2, 512, 2), (25_000_000, 293, 3)],
)
def test_fan_out_is_bounded_for_any_group_count(groups, width, hops):
    grid = Grid.of(groups, partitions=4)
    assert (grid.width, grid.hops) == (width, hops) and grid.size >= groups
    records = pa.table(
        {"key": np.random.default_rng(0).integers(grid.size << KEY_BITS, size=9999)}
    )
    batches = grid.post(records, sender=groups - 1)
    assert len(batches) == width and deserialize_records(batches) == records.sort_by(
        "key"
    )


@pytest.mark.parametrize("grid", [Grid(4, 2, 3), Grid(3, 3, 4)])
def test_counts_are_aggregated_per_hop_and_returned_to_all_requesters(spark, grid):
    def combine_counts(records: pa.Table, _group_id: int) -> pa.Table:
        sums = records.group_by("key").aggregate([("n", "sum"), ("n", "count")])
        assert sums["n_count"].to_numpy().max() <= grid.width
        return pa.table({"key": sums["key"], "n": sums["n_sum"]})

    def find_duplicate_keys(records: pa.Table, group_id: int) -> pa.Table:
        sums = combine_counts(records, group_id)
        assert (sums["key"].to_numpy() >> KEY_BITS == group_id).all()
        return sums.filter(sums["n"].to_numpy() > 1)

    def unpack_responses(batches: pa.Table) -> pa.Table:
        responses = deserialize_records(batches)
        return responses.append_column(
            "asker", pa.repeat(get_destination(batches), len(responses))
        )

    distribute_code(spark)
    random_keys = (
        np.random.default_rng(1).integers(8 * grid.size, size=(grid.size, 9))
        << KEY_BITS - 3
    )
    sender_keys = [sorted({5, *keys}) for keys in random_keys.tolist()]
    requests = (pa.table({"key": keys, "n": [1] * len(keys)}) for keys in sender_keys)
    request_batches = pa.concat_tables(
        grid.post(table, sender) for sender, table in enumerate(requests)
    )
    responses = grid.ask(
        spark.createDataFrame(request_batches), combine_counts, find_duplicate_keys
    )

    counts = Counter(key for keys in sender_keys for key in keys)
    expected = [
        (key, counts[key], sender)
        for sender, keys in enumerate(sender_keys)
        for key in keys
    ]
    actual_df = responses.applyInArrow(unpack_responses, "key long, n long, asker long")
    assert_same_rows(actual_df, [row for row in expected if row[1] > 1])
