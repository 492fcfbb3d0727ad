"""Multi-hop shuffle of billions of small records between groups, batched into messages.

One Spark row per record would add overhead of several times the record's size. Direct messages
between all N groups would produce N squared rows, which in a large job again hold one record each.
Instead, groups are numbered on a square grid. A record is routed within its sender's column to the
row of its destination, and then along that row. This takes two shuffles, each with a fan-out per
group of at most the grid width. A grid that would be too wide gets another dimension.

Records are stored in Arrow tables with a ``key`` column, whose high 32 bits are the id of the
destination group.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from fleetpace.llm.batches import find_run_starts

KEY_BITS = 32

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"address": pa.int32(), "sender": pa.int32(), "records": pa.binary()}
)
MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)

# A per-group transform: takes the received records and the group id, and returns new records.
Step = Callable[[pa.Table, int], pa.Table]


@dataclass(frozen=True)
class Grid:
    """A routing grid of ``width ** hops`` groups, distributed evenly over ``partitions``."""

    width: int
    hops: int
    partitions: int

    @classmethod
    def of(cls, num_groups: int, partitions: int, max_width: int = 512) -> "Grid":
        """Return the smallest grid with at least two hops and at least ``num_groups`` groups."""
        hops = max(2, math.ceil(round(math.log(num_groups, max_width), 9)))
        return cls(math.ceil(round(num_groups ** (1 / hops), 9)), hops, partitions)

    @property
    def size(self) -> int:
        """The number of groups."""
        return self.width**self.hops

    def grouped(self, df: DataFrame, group_col: str = "address") -> GroupedData:
        """Partition and group by ``group_col`` so that any two results can be cogrouped."""
        return df.repartitionById(self.partitions, group_col).groupBy(group_col)

    def post(self, records: pa.Table, sender: int, hop: int = 0) -> pa.Table:
        """Batch a group's records into ``MESSAGE_SCHEMA`` rows addressed to their next hop."""
        records = records.take(np.argsort(records["key"].to_numpy(), kind="stable"))
        stride = self.width ** (self.hops - 1 - hop)
        addresses = (
            records["key"].to_numpy() >> KEY_BITS
        ) // stride * stride + sender % stride
        starts = find_run_starts(addresses)
        batches = (
            records[start:end]
            for start, end in zip(starts, [*starts[1:], len(records)])
        )
        return _build_messages(addresses[starts].tolist(), sender, batches)

    def deliver(
        self, messages: DataFrame, relay_fn: Step = lambda records, _: records
    ) -> GroupedData:
        """Route messages to their destinations, applying ``relay_fn`` at each intermediate hop."""
        return self._stations(messages, relay_fn)[-1]

    def ask(self, requests: DataFrame, relay_fn: Step, reply_fn: Step) -> GroupedData:
        """Deliver requests and route each ``reply_fn`` result to all groups that requested its key.

        Replies follow the request path in reverse, so ``relay_fn`` may merge requests by key. Then
        no group receives a key more than ``width`` times, even if every group requests it.
        """
        *relays, destinations = self._stations(requests, relay_fn)
        replies = destinations.applyInArrow(
            lambda asked: _build_replies(
                asked, reply_fn(deserialize_records(asked), get_destination(asked))
            ),
            MESSAGE_SCHEMA,
        )
        for relay in reversed(relays):
            replies = relay.cogroup(self.grouped(replies)).applyInArrow(
                _route_replies, MESSAGE_SCHEMA
            )
        return self.grouped(replies)

    def _stations(self, messages: DataFrame, relay_fn: Step) -> list[GroupedData]:
        """Return the messages after each hop, grouped by recipient."""

        def make_forwarder(hop: int) -> Callable[[pa.Table], pa.Table]:
            def forward(incoming: pa.Table) -> pa.Table:
                group_id = get_destination(incoming)
                return self.post(
                    relay_fn(deserialize_records(incoming), group_id), group_id, hop
                )

            return forward

        stages = [self.grouped(messages)]
        for hop in range(1, self.hops):
            stages.append(
                self.grouped(
                    stages[-1].applyInArrow(make_forwarder(hop), MESSAGE_SCHEMA)
                )
            )
        return stages


def get_destination(messages: pa.Table) -> int:
    """Return the id of the group that received ``messages``."""
    return messages["address"][0].as_py()


def deserialize_records(messages: pa.Table) -> pa.Table:
    """Deserialize the records in one or more messages into a single table."""
    return pa.concat_tables(map(_opened, messages["records"])).combine_chunks()


def _build_replies(asked: pa.Table, results: pa.Table) -> pa.Table:
    """Build a reply to each request in ``asked`` with the results matching its keys."""
    keys = pa.chunked_array(
        [_opened(payload, ["key"])["key"].chunk(0) for payload in asked["records"]]
    )
    result_indices = pc.index_in(keys, results["key"]).fill_null(-1).to_numpy()
    ends = np.cumsum([len(chunk) for chunk in keys.chunks])
    batches = (
        results.take(indices[indices >= 0])
        for indices in np.split(result_indices, ends[:-1])
    )
    return _build_messages(asked["sender"].to_pylist(), get_destination(asked), batches)


def _route_replies(asked: pa.Table, answered: pa.Table) -> pa.Table:
    return (
        _build_replies(asked, deserialize_records(answered))
        if len(answered)
        else _MESSAGE_ARROW_SCHEMA.empty_table()
    )


def _build_messages(
    addresses: list[int], sender: int, batches: Iterable[pa.Table]
) -> pa.Table:
    rows = [
        {"address": address, "sender": sender, "records": _serialize_records(records)}
        for address, records in zip(addresses, batches)
        if len(records)
    ]
    return pa.Table.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)


def _serialize_records(records: pa.Table) -> bytes:
    """Serialize to Parquet, whose delta encoding needs only a few bits per sorted key or small int."""
    integer_cols = [
        field.name for field in records.schema if pa.types.is_integer(field.type)
    ]
    encodings = dict.fromkeys(integer_cols, "DELTA_BINARY_PACKED")
    sink = pa.BufferOutputStream()
    write_options = dict.fromkeys(
        ("use_dictionary", "write_statistics", "store_schema"), False
    )
    pq.write_table(
        records, sink, column_encoding=encodings, compression="none", **write_options
    )
    return sink.getvalue().to_pybytes()


def _opened(parcel: pa.BinaryScalar, columns: list[str] | None = None) -> pa.Table:
    return pq.ParquetFile(parcel.as_buffer()).read(columns, use_threads=False)
