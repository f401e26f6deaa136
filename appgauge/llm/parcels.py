"""Shuffle large numbers of small records as compressed, batched messages.

One Spark row per word pair would take several times the size of the corpus in shuffle space. Instead, the records
that one shard sends to another on a topic are batched into a single row holding a compressed numpy array. Each
algorithm step groups these rows by `address` and processes each shard's records with vectorised code.

Messages get smaller as the shard count grows. At worst each holds one record, so shuffle size stays linear in the corpus.
Messages a shard sends to itself are stored in its task's bucket, where later steps read them without a shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from appgauge.llm.arrays import counts_to_offsets, run_starts
from appgauge.llm.tasks import prepare_session
from appgauge.workspace import materialize_bucketed

MESSAGE_SCHEMA = "address long, origin long, size long, payload binary, figures array<double>, topic string"
SHARDS_PER_TASK = 4


class Message(NamedTuple):
    """A batch of `size` records for the destination shard `address`, or metrics to sum in `figures`."""

    address: int
    origin: int
    size: int
    payload: bytes
    figures: list[float] | None
    topic: str


@dataclass(frozen=True)
class Topic:
    """A named record type made up of `fields` 64-bit integers.

    Payloads are byte-shuffled (grouped by byte significance) by default, which compresses counts and sorted keys best.
    Set `recur` for hashes that repeat within a message, as these compress better without byte shuffling.
    """

    name: str
    fields: int
    recur: bool = False

    def pack(self, origin: int, address: int, *fields: np.ndarray) -> Message:
        """Serialise equal-length field arrays into one compressed message."""
        data = np.array(fields, np.int64).reshape(
            self.fields, -1 if len(fields[0]) else 0
        )
        buffer = (
            data
            if self.recur
            else data.view(np.uint8).reshape(*data.shape, 8).transpose(0, 2, 1)
        )
        payload = pa.compress(buffer.tobytes(), "zstd", asbytes=True)
        return Message(
            int(address), int(origin), data.shape[1], payload, None, self.name
        )

    def deal(
        self, origin: int, addresses: np.ndarray, *fields: np.ndarray
    ) -> Iterator[Message]:
        """Yield one message per destination address. Records must already be sorted by address."""
        offsets = [*run_starts(addresses).tolist(), len(addresses)]
        for start, end in zip(offsets, offsets[1:]):
            yield self.pack(
                origin, addresses[start], *(field[start:end] for field in fields)
            )

    def unpack(self, message: Message) -> np.ndarray:
        """Deserialise a message into an array with one row per field."""
        buffer = np.frombuffer(
            pa.decompress(message.payload, 8 * self.fields * message.size, "zstd"),
            np.uint8,
        )
        if not self.recur:
            buffer = (
                buffer.reshape(self.fields, 8, message.size).transpose(0, 2, 1).copy()
            )
        return buffer.view(np.int64).reshape(self.fields, message.size)

    def among(self, messages: DataFrame) -> DataFrame:
        """Filter `messages` to this topic."""
        return messages.where(F.col("topic") == self.name)


def report_metrics(origin: int, *metrics: float) -> Message:
    """Build a message with one shard's partial metrics, to be summed across shards."""
    return Message(
        origin, origin, 0, b"", [float(metric) for metric in metrics], "figures"
    )


class Inbox:
    """The messages received by the shard `address`, ordered by origin."""

    def __init__(self, messages: pa.Table):
        self.address = messages["address"][0].as_py()
        self._by_topic = defaultdict(list)
        for message in sorted(
            map(Message, *(messages[name].to_pylist() for name in Message._fields)),
            key=lambda m: m[:4],
        ):
            self._by_topic[message.topic].append(message)

    def parcels(self, topic: Topic) -> list[Message]:
        """Return the messages received on `topic`."""
        return self._by_topic[topic.name]

    def read(self, topic: Topic) -> np.ndarray:
        """Return all records on `topic`, with one row per field, ordered by origin and then by send order."""
        offsets = counts_to_offsets(
            np.array([message.size for message in self.parcels(topic)], np.int64)
        )
        records = np.empty((topic.fields, offsets[-1]), np.int64)
        for message, start in zip(self.parcels(topic), offsets):
            records[:, start : start + message.size] = topic.unpack(message)
        return records

    def reply(
        self, request_topic: Topic, response_topic: Topic, *fields: np.ndarray
    ) -> Iterator[Message]:
        """Respond to each record of `read(request_topic)`. Each sender receives its responses in request order."""
        origins, sizes = (
            np.array(
                [message[1:3] for message in self.parcels(request_topic)], np.int64
            )
            .reshape(-1, 2)
            .T
        )
        return response_topic.deal(self.address, np.repeat(origins, sizes), *fields)


class ShardPlacement:
    """A fixed assignment of shards to tasks, with one storage bucket per task."""

    def __init__(self, spark: SparkSession, shards: int):
        # Spark does not treat a single shuffle partition as co-partitioned with a single bucket.
        self.tasks = max(_task_count(shards), 2)
        # Spark assigns buckets by hash. Find one key that hashes to each bucket so shards can be placed round-robin.
        candidates = spark.range(64 * self.tasks, numPartitions=1)
        keys = candidates.groupBy(F.pmod(F.hash("id"), F.lit(self.tasks))).agg(
            F.min("id").alias("key")
        )
        self._keys = F.lit(sorted(row.key for row in keys.collect())).cast(
            "array<long>"
        )

    def store(
        self, messages: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize messages by topic in their origin shards' buckets, and evaluate `aggregates` over them."""
        with_task = messages.withColumn("task", self._task("origin"))
        return materialize_bucketed(
            with_task, "task", self.tasks, ["topic"], **aggregates
        )

    def gather(
        self, messages: DataFrame, local_state: Sequence[DataFrame]
    ) -> DataFrame:
        """Co-partition and union `messages` with `local_state`, the self-addressed messages written by `store`."""
        shuffled = messages.withColumn("task", self._task("address")).repartition(
            self.tasks, "task"
        )
        return reduce(DataFrame.unionByName, local_state, shuffled)

    def _task(self, shard_column: str) -> Column:
        return self._keys[F.col(shard_column) % F.size(self._keys)]


def for_each_shard(
    message_dfs: Iterable[DataFrame],
    shards: int,
    handler: Callable[[Inbox], pa.Table],
    schema: StructType,
    placement: ShardPlacement | None = None,
    local_state: Sequence[DataFrame] = (),
) -> DataFrame:
    """Group messages by address, apply `handler` to each group, and return the resulting rows.

    The task count scales with `shards`, so the load per task stays bounded as the corpus grows. Messages in
    `local_state` stay in their `placement` buckets, where they are combined with the incoming messages.
    """
    messages = reduce(
        DataFrame.unionByName, (df.select(*Message._fields) for df in message_dfs)
    )
    if local_state:
        messages = placement.gather(messages, local_state)
    else:
        # Round-robin assignment balances tasks evenly, unlike hashing. Block addresses consist of two 32-bit halves.
        task = F.pmod(
            F.col("address") + F.shiftright("address", 32), F.lit((1 << 31) - 1)
        ).cast("int")
        messages = messages.withColumn("task", task).repartitionById(
            _task_count(shards), "task"
        )
    prepare_session(messages.sparkSession)

    def process_shard(table: pa.Table) -> pa.Table:
        # Arrow's pool retains freed memory, which the handler cannot reuse because its arrays use another allocator.
        pa.default_memory_pool().release_unused()
        return handler(Inbox(table))

    return messages.groupBy("task", "address").applyInArrow(process_shard, schema)


def deliver(
    message_dfs: list[DataFrame],
    shards: int,
    handler: Callable[[Inbox], Iterable[Message]],
    placement: ShardPlacement | None = None,
    local_state: Sequence[DataFrame] = (),
) -> DataFrame:
    """Group messages by address, apply `handler` to each group, and return the outgoing messages."""
    schema = StructType.fromDDL(MESSAGE_SCHEMA)
    row_type = to_arrow_type(schema)

    def process_inbox(inbox: Inbox) -> pa.Table:
        return pa.Table.from_struct_array(pa.array(list(handler(inbox)), row_type))

    return for_each_shard(
        message_dfs, shards, process_inbox, schema, placement, local_state
    )


def _task_count(shards: int) -> int:
    return shards // SHARDS_PER_TASK + 1
