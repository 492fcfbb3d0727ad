"""Stored hash arrays behave like dicts, for any shard count and with a small cache."""

import numpy as np

from fleetpace.llm.hash_arrays import store_hash_arrays
from tests.rows import create_df


def test_lookup_returns_stored_value_or_default(spark):
    hashes = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)
    hashes = np.sort(np.append(hashes, np.array([0, 2**63, 2**64 - 1], np.uint64)))
    signed_hashes = hashes.view(np.int64).tolist()
    rows = [(0, key, float(i)) for i, key in enumerate(signed_hashes) if i % 2 == 0]
    entries = create_df(
        spark, [*rows, (2, signed_hashes[1], 0.5)], "array int, hash long, value float"
    )
    large, empty, single = store_hash_arrays(entries, 3, shard_entries=100)

    large.shelf.room = 3000
    expected = [-1 if i % 2 else i for i in range(len(hashes))]
    assert len(large.files) == 16 and large.get(hashes, -1).tolist() == expected
    assert 0 < len(large.shelf.held) < 4 and large.get(hashes, -1).tolist() == expected
    assert single.get(hashes[:3], 0).tolist() == [0, 0.5, 0]
    assert empty.get(hashes[:2], 7).tolist() == [7, 7] and not len(
        large.get(hashes[:0], 0)
    )
