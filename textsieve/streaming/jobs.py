"""Streaming versions of the list jobs, on Structured Streaming with a checkpoint.

Every sink write is keyed by the micro-batch id (an overwrite of that batch's
own folder, or a list/log append whose write id names the batch), so a query
restarted from its checkpoint replays an unfinished batch without leaving a
partial or doubled copy, and never loses one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators.records import decode_payloads, with_reason
from textsieve.plans import ingest, scoring, status_reports, training
from textsieve.sources.lists import ListStore, StatusLog

LIST_SCHEMA = "list_key string, pos bigint, payload string"
STATUS_SCHEMA = "stream_key string, entry_id string, stage string, ok string, msg string"
#: Size of the new files that a micro-batch takes. Every batch has fixed costs, so it goes by size, however many files there are.
BATCH_SIZE = 1 << 30


def table_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, stored as one file or as a folder of part files, read as a stream of new files."""
    # Spark streams a plain path only if it is a folder, but any path that a pattern finds.
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_SIZE).parquet(f"{path[:-1]}[{path[-1]}]")


def _run(stream_writer) -> None:
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()


def quarantine_stream(spark: SparkSession, lists: DataFrame, out_dir: str) -> DataFrame:
    """Split streamed training-list elements into accepted records and quarantined elements.

    Accepted and quarantined rows go to separate tables under ``out_dir``;
    returns both, read back, in one frame with status and reason.
    """
    decoded = with_reason(decode_payloads(lists), labelled=True)
    rows = decoded.select(
        "list_key", "pos",
        F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined").alias("status"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("id")).alias("id"),
        F.when(F.col("reason").isNull(), F.col("text")).alias("text"),
        F.when(F.col("reason").isNull(), F.col("label")).cast("int").alias("label"),
        "payload",
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("status") == "accepted").drop("payload").write.mode("overwrite").parquet(
            f"{out_dir}/accepted/batch={batch_id}"
        )
        batch.where(F.col("status") == "quarantined").write.mode("overwrite").parquet(
            f"{out_dir}/quarantined/batch={batch_id}"
        )

    _run(rows.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint"))
    schema = "list_key string, pos bigint, status string, reason string, id string, text string, label int"
    acc = spark.read.schema(schema + ", batch bigint").parquet(f"{out_dir}/accepted")
    qua = spark.read.schema(schema + ", payload string, batch bigint").parquet(f"{out_dir}/quarantined")
    return acc.select(*[c.split()[0] for c in schema.split(", ")]).unionByName(
        qua.select(*[c.split()[0] for c in schema.split(", ")])
    )


def status_event_counts(spark: SparkSession, log: DataFrame, out_dir: str) -> DataFrame:
    """Running counts per hourly window, stream, stage and outcome, kept in checkpointed state.

    Every event counts however late it arrives, so no watermark drops any:
    each micro-batch emits the windows it changed (update mode) and the
    final table keeps the newest count per window.
    """
    at = F.timestamp_millis(F.split("entry_id", "-").getItem(0).try_cast("bigint"))
    counts = (
        log.withColumn("at", at)
        .groupBy(F.window("at", "1 hour").alias("w"), "stream_key", "stage", "ok")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), "stream_key", "stage", "ok", "events")
    )

    return _newest(counts, ["window_start", "stream_key", "stage", "ok"], out_dir)


def _newest(totals: DataFrame, keys: list[str], out_dir: str) -> DataFrame:
    """Run a streaming aggregation without a watermark and return the newest row of each of its groups."""
    spark, values = totals.sparkSession, [c for c in totals.columns if c not in keys]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")

    _run(totals.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint"))
    latest = spark.read.parquet(f"{out_dir}/updates").groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("x"))
    return latest.select(*keys, *[F.col("x")[v].alias(v) for v in values])


def run_sessions(log: DataFrame, out_dir: str) -> DataFrame:
    """Each tenant's sessions of run-log activity, kept up to date as events arrive in any order.

    The stream's checkpointed state holds one summary per tenant and hour, which a late event
    still changes. Events of one hour always share a session, so sessions follow
    from the summaries, and one late event may join two of them.
    """
    return status_reports.sessions(_newest(status_reports.hourly_activity(log), ["tenant", "hour"], out_dir))


def predict_stream(
    spark: SparkSession,
    lists: DataFrame,
    weights: DataFrame,
    store: ListStore,
    log: StatusLog,
    out_dir: str,
    num_features: int,
) -> DataFrame:
    """Score streamed inference elements with each tenant's model, appending predictions per batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        ts = scoring.started_at(spark, f"{out_dir}/batches/{batch_id}", f"{out_dir}:{batch_id}", datetime.now(timezone.utc))
        # Decoded once for the read-failure log, the sizes of tenants and scoring.
        decoded = with_reason(decode_payloads(batch), labelled=False).persist(StorageLevel.MEMORY_AND_DISK)
        training.log_read_failures(log, decoded, f"{out_dir}:{batch_id}:read")
        tenant = F.regexp_extract(F.col("list_key"), r"^(.*):[^:]*$", 1)
        records = decoded.where(F.col("reason").isNull()).select(tenant.alias("tenant"), "list_key", "pos", "id", "text")
        scored = scoring.score_by_tenant(records, weights, num_features)
        scored.select("tenant", "list_key", "pos", "id", "pred", "prob", F.lit(ts).alias("ts")).write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/predictions/batch={batch_id}")
        decoded.unpersist()
        result = spark.read.parquet(f"{out_dir}/predictions/batch={batch_id}")
        store.append(
            result.select(F.concat("tenant", F.lit(":predictions")).alias("list_key"), "pos", scoring.prediction_payload().alias("payload")),
            f"{out_dir}:{batch_id}:append",
        )
        events = result.groupBy("tenant").agg(F.count(F.lit(1)).alias("rows")).select(
            F.concat("tenant", F.lit(":status")).alias("stream_key"),
            F.lit("predict").alias("stage"),
            F.lit("1").alias("ok"),
            F.to_json(F.struct("rows", F.concat("tenant", F.lit(":predictions")).alias("out_key"))).alias("msg"),
            "tenant",
        )
        log.append(events, f"{out_dir}:{batch_id}:predict", order=["tenant"], blocks=[F.lit(0)])

    _run(lists.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint"))
    pred = spark.read.parquet(f"{out_dir}/predictions")
    return pred.select("list_key", "pos", "id", "pred", "prob", "ts")


def ingest_upload_stream(
    spark: SparkSession, landing: str, store: ListStore, log: StatusLog, out_dir: str
) -> DataFrame:
    """Load each upload file landing in ``landing`` (one text file per upload) into its tenant's list.

    A file is read whole; its lines go through the same CSV record rules as
    batch ingest, inside each micro-batch.
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxBytesPerTrigger", BATCH_SIZE)
        .option("recursiveFileLookup", "true")
        .load(landing)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The file path is a URI of a partition folder: the name is escaped twice.
        name = F.url_decode(F.url_decode(F.regexp_extract("path", r"file_name=([^/]+)/", 1)))
        body = F.regexp_replace("value", "\n$", "")
        lines = batch.select(name.alias("file_name"), F.posexplode(F.split(body, "\n")).alias("i", "line")).select(
            "file_name", (F.col("i") + 1).cast("bigint").alias("line_no"), "line"
        )
        # The files are read once, for both kinds of uploads.
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
        run = f"{out_dir}/batches/{batch_id}"
        for kind in ("train", "infer"):
            acc = ingest.ingest_uploads(spark, lines, kind, store, log, f"{run}/{kind}", f"{run}/{kind}/quarantine")
            cols = ["list_key", "file_name", "rec_no", "id", "text"] + (["label"] if kind == "train" else [])
            out = acc.select(*cols)
            if kind == "infer":
                out = out.withColumn("label", F.lit(None).cast("int"))
            out.write.mode("overwrite").parquet(f"{out_dir}/accepted/batch={batch_id}/kind={kind}")
        lines.unpersist()

    _run(files.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint"))
    schema = "list_key string, file_name string, rec_no bigint, id string, text string, label int, batch bigint, kind string"
    return spark.read.schema(schema).parquet(f"{out_dir}/accepted").drop("batch", "kind")
