"""Tests that stream packing keeps all tokens, roughly preserves order and tracks each copy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpace.llm.queries import build_training_encoder
from fleetpace.llm.sequences import pack_stream, with_positions
from tests.compare import collect_rows
from tests.llm.corpus import (
    unpack_documents,
    generate_text,
    create_documents_df,
    token_ids,
    with_extra_columns,
)
from tests.rows import create_df

SCHEMA = "position long, doc_id long, text string"


def test_pack_stream_round_trip(spark, as_if_large):
    unique_rows = [(key, generate_text(key, key % 23)) for key in range(200)]
    edge_cases = [
        (None, "no id"),
        (None, "nor here"),
        (7, None),
        (7, "same id"),
        (8, generate_text(8, 9000)),
    ]
    rows = [
        *unique_rows,
        *edge_cases,
        *[(9, "a third of all rows")] * 150,
        *unique_rows[:100],
    ]
    stream_df = create_df(
        spark, [(i, *row) for i, row in enumerate(rows, 1)], SCHEMA
    ).repartition(3)
    input_df = with_extra_columns(stream_df, "epoch", "window", "ids")
    packed_df = pack_stream(
        input_df, build_training_encoder(), capacity=128, end_id=1, window_bytes=20_000
    )
    assert unpack_documents(packed_df) == [
        (i + 1, rows[:i].count(row), row[0], token_ids(row[1]))
        for i, row in enumerate(rows)
    ]

    sequences = packed_df.orderBy("sequence_id").toPandas()
    assert (sequences.ids.map(len) == 4 * sequences.n_tokens).all()
    assert sequences.n_tokens.max() == 128 and sequences.n_tokens.mean() > 125
    min_pos = sequences.positions.map(min)
    max_pos = sequences.positions.map(max)
    assert (
        min_pos.is_monotonic_increasing
        and (np.maximum.accumulate(max_pos) - min_pos).max() < 100
    )


def test_positions_follow_write_order_regardless_of_input_splits(
    spark, tmp_path, configure
):
    documents_df = spark.range(1, 5001).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    writer = with_extra_columns(
        documents_df.orderBy(F.desc("doc_id")), "_metadata", "file"
    ).write
    writer.options(maxRecordsPerFile=700, **{"parquet.block.size": 2000}).parquet(
        f"{tmp_path}/mix"
    )
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    numbered_df = with_positions(spark.read.parquet(f"{tmp_path}/mix"))
    assert {position + doc_id for position, doc_id, _ in collect_rows(numbered_df)} == {
        5001
    }


@pytest.mark.parametrize("rows", [[], [(5, "b"), (None, None), (5, "b")]])
def test_in_memory_input(spark, rows):
    stream_df = with_positions(create_documents_df(spark, rows))
    packed_df = pack_stream(stream_df, build_training_encoder(), capacity=9, end_id=1)
    expected = [(1, 0, 5, token_ids("b")), (2, 0, None, [1]), (3, 1, 5, token_ids("b"))]
    assert unpack_documents(packed_df) == expected[: len(rows)]
