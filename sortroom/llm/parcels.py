"""Shuffle compressed arrays instead of one row per value.

A table with one row per token would be many times the size of the corpus. As with the blocks in
MLlib's ALS, a *message* is a single row holding all values that one block sends to another, at a few
bytes each. Spark groups messages by destination address, and a task processes one address at a time.

If every block sent to every address, the message count would grow quadratically with the corpus
until each held a single value. With many addresses, `MessageRouter` therefore shuffles in two stages.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sortroom.llm import batches

# Floats, non-negative integers, or words (binary values without a line feed).
Values = np.ndarray | pa.Array

_PAYLOAD_SCHEMA = pa.schema(
    {"kind": "string", "address": "int64", "arrays": pa.list_(pa.binary())}
)
# A relayed message combines values from several senders; `origins` holds the sender of each value.
SCHEMA = (
    from_arrow_schema(_PAYLOAD_SCHEMA).add("sender", "long").add("origins", "binary")
)

# A serialized array starts with a type code: one of these, or a NumPy float type code.
_INTEGERS, _WORDS, _COMPRESSED = b"q", b"w", b"z"
_MAX_UNCOMPRESSED_BYTES = 1024
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Spark uses 24-bit shuffle partition IDs and tracks every partition for every map task.
_MAX_TASKS = 1 << 20
# One inbox is too small to justify a task and an output file. Inboxes are processed one at a time.
_INBOXES_PER_TASK = 4


class Inbox:
    """The messages for one address, sorted by sender."""

    def __init__(self, rows: pa.Table):
        self.address = rows["address"][0].as_py()
        self._rows = rows.sort_by("sender")

    def joined(self, kind: str, n_arrays: int) -> list[Values]:
        """Concatenate each of the first `n_arrays` arrays across `kind` messages (empty if none)."""
        rows = self._of_kind(kind)
        arrays = _unpack_arrays(rows, n_arrays)
        if not _is_relayed(rows):
            return arrays
        order = np.argsort(_unpack(rows["origins"])[0], kind="stable")
        return [array.take(order) for array in arrays]

    def questions(self, kind: str) -> tuple[np.ndarray, Values]:
        """Return aligned (senders, values) arrays from the first array of each `kind` message."""
        rows = self._of_kind(kind)
        if _is_relayed(rows):
            return np.sort(_unpack(rows["origins"])[0]), self.joined(kind, 1)[0]
        return _unpack_with_senders(rows, 0)

    def answers(self, kind: str, n_arrays: int, addresses: np.ndarray) -> list[Values]:
        """Return the responses to requests sent to `addresses`, in the original request order."""
        inverse_order = np.empty(len(addresses), np.int64)
        inverse_order[np.argsort(addresses, kind="stable")] = np.arange(len(addresses))
        return [array.take(inverse_order) for array in self.joined(kind, n_arrays)]

    def _of_kind(self, kind: str) -> pa.Table:
        return self._rows.filter(pc.equal(self._rows["kind"], kind))


InboxHandler = Callable[[Inbox], Iterable[pa.Table]]


def make_message(kind: str, address: int, *arrays: Values) -> pa.Table:
    """Build a single message containing the full arrays."""
    return _build_messages(
        kind, [address], [_pack(array, np.array([0, len(array)])) for array in arrays]
    )


def deal(kind: str, addresses: np.ndarray, *arrays: Values) -> pa.Table:
    """Partition the arrays by `addresses`, building one message per distinct address."""
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order]
    is_start = batches.run_start_mask(addresses)
    offsets = np.append(np.flatnonzero(is_start), len(order))
    return _build_messages(
        kind,
        addresses[is_start],
        [_pack(array.take(order), offsets) for array in arrays],
    )


def with_sender(sender: int, messages: Iterable[pa.Table]) -> pa.Table:
    """Concatenate messages and add their sender, returning a table that matches `SCHEMA`."""
    rows = pa.concat_tables([_PAYLOAD_SCHEMA.empty_table(), *messages])
    rows = rows.append_column("sender", pa.array(np.full(len(rows), sender)))
    return rows.append_column(
        "origins", pa.nulls(len(rows), pa.binary())
    ).combine_chunks()


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return the messages of the given kinds."""
    return messages.where(F.col("kind").isin(*kinds))


@dataclass(frozen=True)
class MessageRouter:
    """Routes messages between `n_shards` shards, with `n_copies` replicas each, and as many blocks.

    With up to `max_direct` shards, messages are sent directly. Beyond that, addresses are hashed
    into ceil(sqrt(`n_shards`)) buckets. Each sender emits one message per bucket, and each relay
    repartitions the messages of about that many senders by address. A relay handles roughly one
    block's worth of values, and an inbox returns the same data in both modes.
    """

    n_shards: int
    max_direct: int
    n_copies: int = 1

    @property
    def _n_districts(self) -> int:
        return math.isqrt(self.n_shards - 1) + 1

    @property
    def _are_direct(self) -> bool:
        return self.n_shards <= self.max_direct

    def deal(self, kind: str, addresses: np.ndarray, *arrays: Values) -> pa.Table:
        """Partition like the module-level `deal`. Apply `relayed` before receiving the messages."""
        if self._are_direct:
            return deal(kind, addresses, *arrays)
        hashes = (
            addresses.astype(np.uint64) * _ODD_MULTIPLIER >> np.uint64(32)
        ).astype(np.int64)
        return deal(kind, hashes % self._n_districts, *arrays, addresses)

    def relayed(self, messages: DataFrame) -> DataFrame:
        """Route messages built by `deal` to their final addresses."""
        if self._are_direct:
            return messages
        relay = F.pmod(F.xxhash64("sender"), F.lit(self._n_districts * self.n_copies))
        by_relay = self._grouped(
            messages.withColumn("relay", relay), "kind", "address", "relay"
        )
        return by_relay.applyInArrow(_forward_messages, SCHEMA)

    def receive(
        self,
        handler: Callable[[Inbox], pa.Table],
        schema: StructType | str,
        *message_dfs: DataFrame
    ) -> DataFrame:
        """Union the messages, group them by address and apply `handler` to each inbox."""
        inboxes = self._grouped(
            reduce(lambda acc, df: acc.union(df), message_dfs), "address"
        )
        return inboxes.applyInArrow(lambda rows: handler(Inbox(rows)), schema)

    def exchange(self, handler: InboxHandler, *message_dfs: DataFrame) -> DataFrame:
        """Like `receive`, but for a handler that emits new messages."""
        return self.receive(
            lambda inbox: with_sender(inbox.address, handler(inbox)),
            SCHEMA,
            *message_dfs
        )

    def consult(
        self, handler: InboxHandler, requests: DataFrame, shard_data: DataFrame
    ) -> DataFrame:
        """Spread requests built by `deal` across replicas of `shard_data` and return the responses."""
        first_replica = F.col("address") * self.n_copies
        replica = first_replica + F.pmod(F.xxhash64("sender"), F.lit(self.n_copies))
        replicas = F.explode(
            F.sequence(first_replica, first_replica + self.n_copies - 1)
        )
        requests = self.relayed(requests).withColumn("address", replica)
        return self.relayed(
            self.exchange(handler, requests, shard_data.withColumn("address", replicas))
        )

    def _grouped(self, messages: DataFrame, *keys: str) -> GroupedData:
        """Group by `keys`, scaling partitions with the corpus regardless of the session setting."""
        n_cores = messages.sparkSession.sparkContext.defaultParallelism
        n_full_tasks = math.ceil(self.n_shards * self.n_copies / _INBOXES_PER_TASK)
        n_tasks = min(_MAX_TASKS, max(n_cores, n_full_tasks))
        return messages.repartition(n_tasks, *keys).groupBy(*keys)


def map_messages(
    handler: Callable[[Inbox], pa.Table], schema: StructType | str, messages: DataFrame
) -> DataFrame:
    """Like `MessageRouter.receive`, but handle each message individually, without a shuffle."""

    def process_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for i in range(batch.num_rows):
                yield from handler(Inbox(pa.table(batch.slice(i, 1)))).to_batches()

    return messages.mapInArrow(process_partition, schema)


def map_to_messages(handler: InboxHandler, messages: DataFrame) -> DataFrame:
    """Like `map_messages`, but for a handler that emits new messages."""
    return map_messages(
        lambda inbox: with_sender(inbox.address, handler(inbox)), SCHEMA, messages
    )


def _forward_messages(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Repartition a relay's values by the final addresses stored in each message's last array."""
    kind, _, relay = (part.as_py() for part in key)
    n_arrays = len(rows["arrays"][0]) - 1
    origins, addresses = _unpack_with_senders(rows, n_arrays)
    messages = with_sender(
        relay, [deal(kind, addresses, *_unpack_arrays(rows, n_arrays), origins)]
    )
    arrays = pc.list_slice(messages["arrays"], 0, n_arrays)
    origins = pc.list_element(messages["arrays"], n_arrays)
    columns = [
        messages["kind"],
        messages["address"],
        arrays,
        messages["sender"],
        origins,
    ]
    return pa.table(columns, SCHEMA.names)


def _is_relayed(rows: pa.Table) -> bool:
    return rows["origins"].null_count < len(rows)


def _unpack_arrays(rows: pa.Table, n_arrays: int) -> list[Values]:
    return [_unpack(pc.list_element(rows["arrays"], i))[0] for i in range(n_arrays)]


def _unpack_with_senders(rows: pa.Table, array_index: int) -> tuple[np.ndarray, Values]:
    values, sizes = _unpack(pc.list_element(rows["arrays"], array_index))
    return np.repeat(rows["sender"].to_numpy(), sizes), values


def _build_messages(
    kind: str, addresses: Iterable[int], packed: list[list[bytes]]
) -> pa.Table:
    payloads = list(zip(*packed))
    return pa.table(
        [[kind] * len(payloads), addresses, payloads], schema=_PAYLOAD_SCHEMA
    )


def _pack(values: Values, offsets: np.ndarray) -> list[bytes]:
    """Serialize each slice of `values` between consecutive offsets."""
    if isinstance(values, pa.Array):
        data, starts = batches.to_byte_buffers(
            pc.binary_join_element_wise(values, b"", b"\n")
        )
        typecode, offsets = _WORDS, starts[offsets]
    else:
        typecode = values.dtype.char.encode() if values.dtype.kind == "f" else _INTEGERS
        data = np.ascontiguousarray(values, typecode.decode())
        offsets = offsets * data.itemsize
    view = memoryview(data.view(np.uint8))
    parts = (view[start:end] for start, end in pairwise(offsets.tolist()))
    return [
        (
            _compress(typecode, raw)
            if len(raw) > _MAX_UNCOMPRESSED_BYTES
            else typecode + raw
        )
        for raw in parts
    ]


def _unpack(packed: pa.ChunkedArray) -> tuple[Values, np.ndarray]:
    """Deserialize arrays, returning their concatenated values and the length of each array."""
    parts = [
        _decompress(part) if part.startswith(_COMPRESSED) else part
        for part in packed.to_numpy()
    ]
    typecode = parts[0][:1] if parts else _INTEGERS
    data = b"".join(part[1:] for part in parts)
    if typecode == _WORDS:
        words = pc.split_pattern(pa.scalar(data), b"\n").values[:-1]
        return words, np.array([part.count(b"\n") for part in parts])
    values = np.frombuffer(data, typecode.decode())
    return (
        values,
        np.array([len(part) - 1 for part in parts], np.int64) // values.itemsize,
    )


def _compress(typecode: bytes, raw: memoryview) -> bytes:
    """Compress with zstd. Integers are first delta-encoded if sorted, narrowed and byte-shuffled."""
    width, is_sorted = 1, False
    if typecode == _INTEGERS:
        values = np.frombuffer(raw, np.int64)
        deltas = np.diff(values, prepend=0)
        is_sorted = bool(deltas.min() >= 0)
        values = deltas if is_sorted else values
        width = (int(values.max()).bit_length() + 7) // 8 or 1
        raw = (
            values.astype("<i8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)
            .T[:width]
            .tobytes()
        )
    return (
        _COMPRESSED + typecode + bytes([width, is_sorted]) + zstandard.compress(raw, 1)
    )


def _decompress(packed: bytes) -> bytes:
    typecode, (width, is_sorted), raw = (
        packed[1:2],
        packed[2:4],
        zstandard.decompress(packed[4:]),
    )
    if typecode != _INTEGERS:
        return typecode + raw
    values = np.zeros(len(raw) // width, "<i8")
    for byte_index, plane in enumerate(np.frombuffer(raw, np.uint8).reshape(width, -1)):
        values.view(np.uint8)[byte_index::8] = plane
    return typecode + (np.cumsum(values) if is_sorted else values).tobytes()
