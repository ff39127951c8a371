"""Record lists and the run-log stream as Parquet tables.

A record list is an ordered sequence of JSON texts under a key, like a list in
a key-value store. Here every list lives in one table, partitioned by
``list_key``, written only by appends:

* ``gen`` is the number of the write that added a row; writes count up.
  Replacing a list adds a marker row (``pos`` -1, null payload), and elements
  of earlier writes are no longer read, though they stay on disk. An empty
  replacement is just the marker.
* ``pos`` orders a list's elements. Appended elements start at a position set
  by their write's number, so that an append reads no earlier element.
* ``write_id`` names the write. A write whose id is already present is
  skipped, so a retried job never adds an element twice; a retried task is
  covered by Spark's commit protocol.
* Every write lands in its own ``batch=<write>-<number>-<uuid>`` folder, so
  concurrent jobs never share a commit folder, and names alone tell which
  writes there are; a lock hands out the numbers within one process.

The run log is a table of stream entries with ids ``<unix-ms>-<seq>`` that
grow within each stream, like a log stream of a key-value store.
"""

from __future__ import annotations

import hashlib
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators.ordering import dense_index

LIST_COLUMNS = ["list_key", "pos", "payload"]
#: Positions between the first elements of two writes that follow each other.
WRITE_SPAN = 1 << 40


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished; a job that died while committing leaves no ``_SUCCESS``."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _batch_name(write_id: str) -> str:
    """What the names of a write's folders begin with."""
    return f"batch={hashlib.md5(write_id.encode()).hexdigest()}-"


def _last_number(spark: SparkSession, root: str, write_id: str) -> int | None:
    """The highest number in the batch names under ``root``, 0 without any; None when ``write_id`` is among them."""
    names = [path.rsplit("/", 1)[1] for path in committed_batches(spark, root)]
    if any(name.startswith(_batch_name(write_id)) for name in names):
        return None
    return max((int(name.split("-")[1]) for name in names), default=0)


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Paths of the batch folders under ``root`` whose write job committed (``_SUCCESS`` present).

    A job that died while committing can leave a folder without the marker;
    such a folder is ignored, and the retried write (same write id) lands in
    a new folder. Only folder names are listed on the driver.
    """
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "batch=*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def read_list_table(spark: SparkSession, path: str) -> DataFrame:
    """A list dump ``(list_key, pos, payload)`` stored as Parquet."""
    return spark.read.parquet(path).select(*LIST_COLUMNS)


def list_elements(lists: DataFrame) -> DataFrame:
    """Every element with its 0-based gap-free index in pos order: list_key, idx, payload."""
    return dense_index(lists.select(*LIST_COLUMNS), ["list_key"], "pos", "idx").select("list_key", "idx", "payload")


def list_lengths(lists: DataFrame) -> DataFrame:
    """Number of elements per list, counting malformed and repeated ones."""
    return lists.groupBy("list_key").agg(F.count(F.lit(1)).alias("length"))


class ListStore:
    """Append-only Parquet table holding many record lists (see module docs)."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        """``base`` is an optional read-only list dump (list_key, pos, payload) that the store starts from."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._lock = threading.Lock()

    SCHEMA = "gen bigint, pos bigint, payload string, write_id string, batch string, list_key string"

    def _own(self) -> DataFrame | None:
        batches = committed_batches(self.spark, self.root)
        if not batches:
            return None
        return self.spark.read.schema(self.SCHEMA).option("basePath", self.root).parquet(*batches)

    def _raw(self) -> DataFrame | None:
        own = self._own()
        if self.base is None:
            return own
        base = self.base.select(
            F.lit(0).cast("bigint").alias("gen"), "pos", "payload",
            F.lit(None).cast("string").alias("write_id"), F.lit(None).cast("string").alias("batch"), "list_key",
        )
        return base if own is None else base.unionByName(own)

    def read(self) -> DataFrame:
        """Current contents: list_key, pos, payload (what each list holds since it was last replaced)."""
        raw = self._raw()
        if raw is None:
            return self.spark.createDataFrame([], "list_key string, pos bigint, payload string")
        replaced = raw.where(F.col("pos") == -1).groupBy("list_key").agg(F.max("gen").alias("since"))
        return (
            raw.where(F.col("payload").isNotNull() & (F.col("pos") >= 0))
            .join(replaced, "list_key", "left")
            .where(F.col("gen") >= F.coalesce("since", F.lit(0)))
            .select(*LIST_COLUMNS)
        )

    def elements(self) -> DataFrame:
        """Current contents with gap-free 0-based indexes: list_key, idx, payload."""
        return list_elements(self.read())

    def _write(self, rows: DataFrame, write_id: str, number: int) -> None:
        (
            rows.select(
                "list_key", F.lit(number).cast("bigint").alias("gen"), F.col("pos").cast("bigint").alias("pos"),
                "payload", F.lit(write_id).alias("write_id"),
            )
            .write.mode("errorifexists")
            .partitionBy("list_key")
            .parquet(f"{self.root}/{_batch_name(write_id)}{number}-{uuid.uuid4().hex}")
        )

    def append(self, new: DataFrame, write_id: str, order: str = "pos") -> bool:
        """Append ``new`` (list_key, ``order``, payload) after each list's elements, in ``order``.

        Returns False when this write_id was already applied.
        """
        with self._lock:
            return self._append(new, write_id, order)

    def _append(self, new: DataFrame, write_id: str, order: str) -> bool:
        last = _last_number(self.spark, self.root, write_id)
        if last is None:
            return False
        ranked = dense_index(new.select("list_key", order, "payload"), ["list_key"], order, "_i")
        first = F.lit((last + 1) * WRITE_SPAN)
        self._write(ranked.select("list_key", (first + F.col("_i")).alias("pos"), "payload"), write_id, last + 1)
        return True

    def replace(self, keys: list[str] | DataFrame, new: DataFrame, write_id: str, order: str = "pos") -> bool:
        """Replace the lists named in ``keys``, a list or a table's list_key, with the rows of ``new`` for them, in ``order``.

        Lists not named are untouched; a named list with no new rows becomes empty.
        """
        with self._lock:
            return self._replace(keys, new, write_id, order)

    def _replace(self, keys: list[str] | DataFrame, new: DataFrame, write_id: str, order: str) -> bool:
        last = _last_number(self.spark, self.root, write_id)
        if last is None:
            return False
        key_df = keys if isinstance(keys, DataFrame) else self.spark.createDataFrame([(k,) for k in keys], "list_key string")
        ranked = dense_index(
            new.join(key_df, "list_key", "left_semi").select("list_key", order, "payload"), ["list_key"], order, "_i"
        )
        markers = key_df.select("list_key", F.lit(-1).cast("bigint").alias("pos"), F.lit(None).cast("string").alias("payload"))
        body = ranked.select("list_key", F.col("_i").alias("pos"), "payload")
        self._write(body.unionByName(markers), write_id, last + 1)
        return True


def _entry_parts(entry_id):
    ms = F.split(entry_id, "-").getItem(0).try_cast("bigint")
    seq = F.split(entry_id, "-").getItem(1).try_cast("bigint")
    return ms, seq


def entry_time(entry_id) -> "F.Column":
    """UTC time of a stream entry id ``<unix-ms>-<seq>``."""
    ms, _ = _entry_parts(entry_id)
    return F.timestamp_millis(ms)


class StatusLog:
    """Run-log streams: existing entries from ``base`` (may be None) plus entries appended under ``root``.

    Each appended event carries a ``write_id``; a batch whose id is present is skipped.
    """

    COLUMNS = ["stream_key", "entry_id", "stage", "ok", "msg"]

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._base_ms: int | None = None
        self._lock = threading.Lock()

    SCHEMA = "stream_key string, entry_id string, stage string, ok string, msg string, write_id string, batch string"

    def _own(self) -> DataFrame | None:
        batches = committed_batches(self.spark, self.root)
        if not batches:
            return None
        return self.spark.read.schema(self.SCHEMA).option("basePath", self.root).parquet(*batches)

    def appended(self) -> DataFrame:
        own = self._own()
        if own is None:
            return self.spark.createDataFrame([], "stream_key string, entry_id string, stage string, ok string, msg string, write_id string")
        return own.drop("batch")

    def read(self) -> DataFrame:
        own = self.appended().select(*self.COLUMNS)
        if self.base is None:
            return own
        return self.base.select(*self.COLUMNS).unionByName(own)

    def append(self, events: DataFrame, write_id: str, order: list[str], blocks: list | None = None,
               now_ms: int | None = None) -> bool:
        """Append events (stream_key, stage, ok, msg, plus ``order`` columns) after each stream's entries.

        New ids are greater than every existing id of the stream and follow
        ``order``; ``blocks`` cut a stream into bounded, ordered blocks (see
        ``dense_index``). Returns False when this write_id was already applied.
        """
        with self._lock:
            return self._append(events, write_id, order, blocks, now_ms)

    def _append(self, events, write_id, order, blocks, now_ms) -> bool:
        last = _last_number(self.spark, self.root, write_id)
        if last is None:
            return False
        now_ms = int(time.time() * 1000) if now_ms is None else now_ms
        # Each batch has a millisecond of its own, later than all before it.
        ms = max(now_ms, last + 1, self._base_time())
        rows = dense_index(events, ["stream_key"], order, "_i", blocks=blocks)
        seq = F.col("_i")
        if ms == self._base_time():
            base_ms, base_seq = _entry_parts(F.col("entry_id"))
            same = self.base.where(base_ms == ms).groupBy("stream_key").agg(F.max(base_seq).alias("_last"))
            rows = rows.join(same, "stream_key", "left")
            seq = seq + F.coalesce(F.col("_last") + 1, F.lit(0))
        rows = rows.select(
            "stream_key",
            F.concat_ws("-", F.lit(str(ms)), seq.cast("string")).alias("entry_id"),
            "stage",
            F.col("ok").cast("string").alias("ok"),
            "msg",
            F.lit(write_id).alias("write_id"),
        )
        rows.write.mode("errorifexists").parquet(f"{self.root}/{_batch_name(write_id)}{ms}-{uuid.uuid4().hex}")
        return True

    def _base_time(self) -> int:
        """The newest millisecond among the entries that the log started from, looked up once."""
        if self._base_ms is None:
            newest = None if self.base is None else self.base.agg(F.max(_entry_parts(F.col("entry_id"))[0])).first()[0]
            self._base_ms = newest or 0
        return self._base_ms


# Reference SQL (DuckDB, tables as views under their names) for the list reads above.
LIST_LENGTHS_SQL = """
SELECT list_key, count(*) AS length
FROM (SELECT list_key FROM train_list UNION ALL SELECT list_key FROM infer_list
      UNION ALL SELECT list_key FROM prediction_list)
GROUP BY list_key
"""

LIST_ELEMENTS_SQL = """
SELECT list_key, row_number() OVER (PARTITION BY list_key ORDER BY pos) - 1 AS idx, payload
FROM infer_list
"""

APPENDED_LISTS_SQL = """
WITH u AS (
  SELECT regexp_extract(list_key, '^(.*):[^:]*$', 1) || ':all' AS list_key, 0 AS part, pos, payload FROM train_list
  UNION ALL
  SELECT regexp_extract(list_key, '^(.*):[^:]*$', 1) || ':all' AS list_key, 1 AS part, pos, payload FROM infer_list)
SELECT list_key, row_number() OVER (PARTITION BY list_key ORDER BY part, pos) - 1 AS idx, payload FROM u
"""

REPLACED_LISTS_SQL = """
WITH u AS (
  SELECT list_key, pos, payload FROM train_list WHERE list_key <> 'mailgate:train'
  UNION ALL
  SELECT 'mailgate:train' AS list_key, pos, payload FROM infer_list WHERE list_key = 'mailgate:infer')
SELECT list_key, row_number() OVER (PARTITION BY list_key ORDER BY pos) - 1 AS idx, payload FROM u
"""
