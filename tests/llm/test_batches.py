"""Tests that worker batch sizes are bounded and that batch boundaries don't affect results."""

import numpy as np
import pytest

from fleetpace.llm.batches import rebatch_hashes
from fleetpace.llm.queries import near_duplicate_groups, repeated_passages
from fleetpace.llm.repeats import remove_repeats
from fleetpace.llm.shipping import BATCH_BYTES, distribute_code
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import create_documents_df

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_rebatch_hashes_preserves_all_values():
    values = np.arange(15, dtype=np.uint64)
    batches = list(rebatch_hashes(np.split(values, [0, 3, 6, 9, 12]), 4))
    assert list(map(len, batches)) == [6, 6, 3]
    assert np.array_equal(np.concatenate(batches), values)
    assert list(rebatch_hashes([values[:0]], 4)) == []


def test_default_batch_limit_applies_only_when_unset(spark, configure):
    configure({MAX_BATCH_BYTES_KEY: "1m"})
    distribute_code(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1m"
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    distribute_code(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == str(BATCH_BYTES)


@pytest.mark.parametrize("job", [near_duplicate_groups, repeated_passages])
def test_result_is_independent_of_batch_size(spark, sample_dir, configure, job):
    expected = collect_rows(job(spark, sample_dir))
    configure({MAX_BATCH_BYTES_KEY: "4k"})
    assert_same_rows(job(spark, sample_dir), expected)


def test_remove_repeats_preserves_short_texts_across_multiple_batches(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    rows = [
        (doc_id, f"note {doc_id}" if doc_id % 7 else None) for doc_id in range(25_000)
    ]
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows)).select("doc_id", "text"), rows
    )
