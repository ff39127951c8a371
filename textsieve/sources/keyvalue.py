"""Record lists kept in a key-value store, as a Spark Python data source.

Read: ``spark.read.format("recordlist").option("keys", "a:train,b:train").load()``
gives ``list_key, pos, payload`` for every element. Each list's length is
fixed when the read is planned and the list is cut into ranges of
``range_size`` elements, one input partition each, so a long list is read by
many tasks and reading never removes elements.

Write: ``df.write.format("recordlist").mode("append").save()`` appends each
row's payload to its ``list_key``. Every task pushes its rows, in
``(list_key, pos)`` order, to a staging list named after its partition; the
job commit then moves the staged lists onto the target lists in partition
order and deletes them, and an abort deletes them. A retried task therefore
leaves no duplicates. The rows of one list should sit in one partition in
the desired order (``repartition("list_key").sortWithinPartitions(...)``),
or in partitions ordered like the list.

The store client comes from a factory named by the ``client`` option
(``module:function``, called with the ``client_arg`` option when it is
set), imported on each worker; the default builds a Redis
client from ``REDIS_HOST``, ``REDIS_PORT``, ``REDIS_DB`` and
``REDIS_PASSWORD``, importing the ``redis`` package only then. The client
needs ``llen``, ``lrange``, ``rpush`` and ``delete``; with ``eval`` (as a
Redis client has) the commit moves staged elements on the server, so no
element passes through the driver. This source has been exercised only
against a file-backed stand-in client, never against a live server.
"""

from __future__ import annotations

import importlib
import os
import uuid
from dataclasses import dataclass

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType(
    [StructField("list_key", StringType()), StructField("pos", LongType()), StructField("payload", StringType())]
)


def env_client():
    """A Redis client configured from the environment (the default factory)."""
    import redis

    return redis.Redis(
        host=os.environ.get("REDIS_HOST", "localhost"),
        port=int(os.environ.get("REDIS_PORT", "6379")),
        db=int(os.environ.get("REDIS_DB", "0")),
        password=os.environ.get("REDIS_PASSWORD") or None,
        decode_responses=True,
    )


def make_client(spec: str | None, arg: str | None = None):
    """The client from factory ``module:function`` (called with ``arg`` when given), else the default."""
    if not spec:
        return env_client()
    module, _, func = spec.partition(":")
    factory = getattr(importlib.import_module(module), func)
    return factory(arg) if arg is not None else factory()


@dataclass
class ListRange(InputPartition):
    key: str
    start: int
    stop: int


class RecordListReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.keys = [k for k in options.get("keys", "").split(",") if k]
        self.range_size = int(options.get("range_size", "100000"))

    def partitions(self):
        client = make_client(self.options.get("client"), self.options.get("client_arg"))
        parts = []
        for key in self.keys:
            n = int(client.llen(key))
            for start in range(0, n, self.range_size):
                parts.append(ListRange(key, start, min(n, start + self.range_size) - 1))
        return parts or [ListRange("", 0, -1)]

    def read(self, partition: ListRange):
        if partition.stop < partition.start:
            return
        client = make_client(self.options.get("client"), self.options.get("client_arg"))
        for i, value in enumerate(client.lrange(partition.key, partition.start, partition.stop)):
            yield (partition.key, partition.start + i, value)


# Server-side move of a staged list onto its target (Lua, run by the store):
# appends all staged elements in order, then deletes the staging key.
MOVE_STAGED_SCRIPT = """
local items = redis.call('LRANGE', KEYS[1], 0, -1)
for i = 1, #items, 5000 do
  redis.call('RPUSH', KEYS[2], unpack(items, i, math.min(i + 4999, #items)))
end
redis.call('DEL', KEYS[1])
return #items
"""


def move_staged(client, stage: str, key: str) -> None:
    """Append list ``stage`` to ``key`` and delete it; on the server when the client runs scripts."""
    if hasattr(client, "eval"):
        client.eval(MOVE_STAGED_SCRIPT, 2, stage, key)
        return
    values = client.lrange(stage, 0, -1)
    if values:
        client.rpush(key, *values)
    client.delete(stage)


@dataclass
class StagedLists(WriterCommitMessage):
    partition: int
    staged: list  # (target key, staging key) in push order


class RecordListWriter(DataSourceWriter):
    def __init__(self, options: dict):
        self.options = options
        self.job = uuid.uuid4().hex

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        client = make_client(self.options.get("client"), self.options.get("client_arg"))
        staged = []
        seen = set()
        current, batch = None, []

        def flush(key, values):
            if not values:
                return
            stage = f"{key}:staging:{self.job}:{part}:{attempt}"
            if stage not in seen:
                seen.add(stage)
                staged.append((key, stage))
            client.rpush(stage, *values)

        for row in iterator:
            if row.list_key != current:
                flush(current, batch)
                current, batch = row.list_key, []
            batch.append(row.payload)
            if len(batch) >= 1000:
                flush(current, batch)
                batch = []
        flush(current, batch)
        return StagedLists(part, staged)

    def commit(self, messages):
        client = make_client(self.options.get("client"), self.options.get("client_arg"))
        for msg in sorted((m for m in messages if m is not None), key=lambda m: m.partition):
            for key, stage in msg.staged:
                move_staged(client, stage, key)

    def abort(self, messages):
        client = make_client(self.options.get("client"), self.options.get("client_arg"))
        for msg in messages:
            if msg is None:
                continue
            for _, stage in msg.staged:
                client.delete(stage)


class RecordListDataSource(DataSource):
    """Format ``recordlist``: record lists of a key-value store as (list_key, pos, payload)."""

    @classmethod
    def name(cls):
        return "recordlist"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return RecordListReader(self.options)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("record lists are appended to; replace a list by deleting its key first")
        return RecordListWriter(self.options)


# ---------------------------------------------------------------- run-log streams

STATUS_SCHEMA = StructType(
    [
        StructField("stream_key", StringType()),
        StructField("entry_id", StringType()),
        StructField("stage", StringType()),
        StructField("ok", StringType()),
        StructField("msg", StringType()),
    ]
)

# Server-side publish of staged events: each staged element is a JSON array
# [stage, ok, msg]; they are added to the stream in order with fresh ids.
PUBLISH_EVENTS_SCRIPT = """
local items = redis.call('LRANGE', KEYS[1], 0, -1)
for i = 1, #items do
  local e = cjson.decode(items[i])
  redis.call('XADD', KEYS[2], '*', 'stage', e[1], 'ok', e[2], 'msg', e[3])
end
redis.call('DEL', KEYS[1])
return #items
"""


def publish_staged(client, stage: str, stream: str) -> None:
    """Add the staged events of list ``stage`` to ``stream`` and delete it; on the server when possible."""
    import json

    if hasattr(client, "eval"):
        client.eval(PUBLISH_EVENTS_SCRIPT, 2, stage, stream)
        return
    for item in client.lrange(stage, 0, -1):
        s, ok, msg = json.loads(item)
        client.xadd(stream, {"stage": s, "ok": ok, "msg": msg})
    client.delete(stage)


@dataclass
class StreamPart(InputPartition):
    key: str


class StatusStreamReader(DataSourceReader):
    """One partition per stream; entries are paged with XRANGE."""

    def __init__(self, options: dict):
        self.options = options
        self.keys = [k for k in options.get("keys", "").split(",") if k]
        self.page = int(options.get("page_size", "10000"))

    def partitions(self):
        return [StreamPart(k) for k in self.keys] or [StreamPart("")]

    def read(self, partition: StreamPart):
        if not partition.key:
            return
        client = make_client(self.options.get("client"), self.options.get("client_arg"))
        start = "-"
        while True:
            entries = client.xrange(partition.key, start, "+", count=self.page)
            for entry_id, fields in entries:
                yield (partition.key, entry_id, fields.get("stage"), fields.get("ok"), fields.get("msg"))
            if len(entries) < self.page:
                return
            ms, seq = entries[-1][0].split("-")
            start = f"{ms}-{int(seq) + 1}"


class StatusStreamWriter(DataSourceWriter):
    """Events staged per task as JSON [stage, ok, msg], published to their streams at job commit."""

    def __init__(self, options: dict):
        self.options = options
        self.job = uuid.uuid4().hex

    def write(self, iterator):
        import json

        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        client = make_client(self.options.get("client"), self.options.get("client_arg"))
        staged, seen = [], set()
        for row in iterator:
            stage = f"{row.stream_key}:staging:{self.job}:{part}:{attempt}"
            if stage not in seen:
                seen.add(stage)
                staged.append((row.stream_key, stage))
            client.rpush(stage, json.dumps([row.stage, str(row.ok), row.msg], ensure_ascii=False))
        return StagedLists(part, staged)

    def commit(self, messages):
        client = make_client(self.options.get("client"), self.options.get("client_arg"))
        for msg in sorted((m for m in messages if m is not None), key=lambda m: m.partition):
            for stream, stage in msg.staged:
                publish_staged(client, stage, stream)

    def abort(self, messages):
        client = make_client(self.options.get("client"), self.options.get("client_arg"))
        for msg in messages:
            if msg is None:
                continue
            for _, stage in msg.staged:
                client.delete(stage)


class StatusStreamDataSource(DataSource):
    """Format ``statusstream``: run-log streams of a key-value store as (stream_key, entry_id, stage, ok, msg)."""

    @classmethod
    def name(cls):
        return "statusstream"

    def schema(self):
        return STATUS_SCHEMA

    def reader(self, schema):
        return StatusStreamReader(self.options)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("run-log streams are appended to")
        return StatusStreamWriter(self.options)
