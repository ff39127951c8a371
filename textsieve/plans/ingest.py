"""Loading uploads into record lists, and whole-list appends and replacements.

Ingest checks every file's header first; files lacking a required column are
rejected before any list is touched. Accepted records are encoded as JSON
and appended to ``<tenant>:train`` or ``<tenant>:infer`` in file order (or
replace the list when flushing), bad records are quarantined with a reason,
and one ``push`` event per file records its key and accepted row count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.jsonval import text_label
from textsieve.operators.columns import encode_json
from textsieve.operators.ordering import int_blocks
from textsieve.sources import uploads as up
from textsieve.sources.lists import ListStore, StatusLog

OPS_STREAM = "ops:status"
#: Blocks that the push events of one load are numbered in.
EVENT_BLOCKS = 4096


def accepted_uploads(lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """(checked records of ``kind`` files whose header has the required names, files rejected for their header)."""
    names = ["id", "text", "label"] if kind == "train" else ["id", "text"]
    t = up.upload_table(lines).where(F.col("kind") == kind)
    checked = up.check_records(t.where(up.has_columns(names)), labelled=(kind == "train"))
    h = up.headers(lines).where(F.col("kind") == kind)
    rejected = h.where(~up.has_columns(names)).select("file_name")
    return checked, rejected


def ingest_uploads(
    spark: SparkSession,
    lines: DataFrame,
    kind: str,
    store: ListStore,
    log: StatusLog,
    run_id: str,
    quarantine_dir: str,
    flush: bool = False,
) -> DataFrame:
    """Load all ``kind`` uploads; returns the accepted records written.

    Output columns: list_key, file_name, rec_no, id, text, and label for training uploads.
    """
    checked, _rejected = accepted_uploads(lines, kind)
    needed = ["id", "text", "label"] if kind == "train" else ["id", "text"]
    list_key = F.concat(up.upload_tenant(F.col("file_name")), F.lit(f":{kind}"))
    files = up.headers(lines).where((F.col("kind") == kind) & up.has_columns(needed)).select("file_name", list_key.alias("list_key"))
    # Parsed once for the quarantine table, the accepted records and the per-file counts.
    checked = checked.withColumn("list_key", list_key).persist(StorageLevel.MEMORY_AND_DISK)
    checked.where(F.col("reason").isNotNull()).select("file_name", "rec_no", "reason", "fields").write.mode(
        "overwrite"
    ).parquet(quarantine_dir)
    cols = ["id", "text", "label"] if kind == "train" else ["id", "text"]
    accepted = checked.where(F.col("reason").isNull()).select("list_key", "file_name", "rec_no", *cols)
    staged = f"{run_id}/accepted"
    accepted.write.mode("overwrite").parquet(staged)
    accepted = spark.read.parquet(staged)
    # File order within a list: by file name, then record number.
    payloads = accepted.select("list_key", "file_name", "rec_no", encode_json(accepted, cols).alias("payload"))
    if flush:
        # Every list that an accepted file belongs to is replaced, also by nothing.
        keys = [r["list_key"] for r in files.select("list_key").distinct().collect()]
        store.replace(keys, _file_order(payloads), f"{run_id}:lists", order="_seq")
    else:
        store.append(_file_order(payloads), f"{run_id}:lists", order="_seq")
    # A file without any record has an event too.
    marks = checked.select("file_name", "list_key", F.col("reason").isNull().cast("int").alias("n"))
    counts = marks.unionAll(files.select("file_name", "list_key", F.lit(0))).groupBy("file_name", "list_key").agg(F.sum("n").alias("rows"))
    events = counts.select(
        F.lit(OPS_STREAM).alias("stream_key"),
        F.lit("push").alias("stage"),
        F.lit("1").alias("ok"),
        F.to_json(F.struct(F.col("list_key").alias("key"), F.col("rows").cast("bigint").alias("rows"))).alias("msg"),
        "file_name",
        F.pmod(F.xxhash64("file_name"), F.lit(EVENT_BLOCKS)).alias("_part"),
    )
    # Events of one load may stand in any order, so files are dealt into blocks that are numbered apart.
    log.append(events, f"{run_id}:push", order=["_part", "file_name"], blocks=[F.col("_part")])
    checked.unpersist()
    return accepted.select("list_key", "file_name", "rec_no", *cols)


def _file_order(payloads: DataFrame) -> DataFrame:
    """A single integer order per list: files by name, records by number (dense within the list)."""
    from textsieve.operators.ordering import dense_index

    ranked = dense_index(
        payloads, ["list_key"], ["file_name", "rec_no"], "_seq", blocks=[F.col("file_name"), int_blocks("rec_no")]
    )
    return ranked.select("list_key", "_seq", "payload")


def read_upload_folder(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Write labelled uploads as CSV files and read them back with Spark's CSV reader.

    Files are grouped by header into folders; each is read once, with its own header and
    schema (the dialect is declared, multi-line quoted fields allowed), so
    column order may differ between files. Returns every record as
    (id, text, label, reason); the reason is null where it can be trained on.
    """
    h = up.headers(lines).where(up.has_columns(["id", "text", "label"]))
    h = h.select("file_name", F.md5(F.array_join("header", "\u0000")).alias("layout"), "header")
    # Only the distinct header layouts reach the driver; files are matched by a join.
    layouts = h.select("layout", "header").dropDuplicates(["layout"]).collect()
    up.write_upload_files(lines.join(h.select("file_name", "layout"), "file_name"), folder, ["layout"])
    parts = []
    for g in layouts:
        names = list(g["header"])
        schema = ", ".join(f"`c{i}` string" for i in range(len(names))) + ", `_corrupt` string"
        df = (
            spark.read.schema(schema)
            .option("header", "true")
            .option("multiLine", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt")
            .option("encoding", "UTF-8")
            .csv(f"{folder}/layout={g['layout']}")
        )
        pos = {n: i for i, n in reversed(list(enumerate(names)))}
        # The reader marks short and overlong records alike; only a short one lacks its last field.
        whole = F.col("_corrupt").isNull() | F.col(f"c{len(names) - 1}").isNotNull()
        part = df.select(
            F.col(f"c{pos['id']}").alias("id"),
            F.col(f"c{pos['text']}").alias("text"),
            text_label(F.col(f"c{pos['label']}")).alias("label"),
            whole.alias("whole"),
        )
        parts.append(part)
    if not parts:
        return spark.createDataFrame([], "id string, text string, label int, reason string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    reason = (
        F.when(~F.col("whole"), "short_row")
        .when(F.coalesce("text", F.lit("")) == "", "empty_text")
        .when(F.col("label").isNull(), "bad_label")
    )
    return out.select("id", "text", "label", reason.alias("reason"))


def append_lists(spark: SparkSession, train: DataFrame, infer: DataFrame, store: ListStore, run_id: str) -> DataFrame:
    """For each tenant, list ``<tenant>:all`` = its training elements, then its inference elements appended."""
    tenant = F.regexp_extract(F.col("list_key"), r"^(.*):[^:]*$", 1)
    first = train.select(F.concat(tenant, F.lit(":all")).alias("list_key"), "pos", "payload")
    second = infer.select(F.concat(tenant, F.lit(":all")).alias("list_key"), "pos", "payload")
    store.append(first, f"{run_id}:train")
    store.append(second, f"{run_id}:infer")
    # A retried append is a no-op.
    store.append(second, f"{run_id}:infer")
    return store.elements()


def replace_list(store: ListStore, key: str, new: DataFrame, run_id: str) -> DataFrame:
    """Replace list ``key`` with ``new`` (validated first: every row must belong to some list)."""
    bad = new.where(F.col("payload").isNull() | F.col("pos").isNull()).limit(1).count()
    if bad:
        raise ValueError("replacement rows need a payload and a position")
    store.replace([key], new.withColumn("list_key", F.lit(key)), f"{run_id}:replace")
    return store.elements()


def ingest_train_predict_cycle(
    spark: SparkSession,
    lines: DataFrame,
    train_file: str,
    infer_file: str,
    key: str,
    store: ListStore,
    log: StatusLog,
    run_id: str,
    run_time,
    work: str,
) -> DataFrame | None:
    """Replace ``key`` with a labelled upload, train on it, replace it with an unlabelled upload, score it.

    Returns one row per accepted record of ``infer_file`` in file order
    (rec_no, id, pred, prob, ts), or None when training stopped at the row gate.
    """
    from textsieve.plans import scoring, training

    def load(file_name: str, kind: str, step: str) -> DataFrame:
        one = lines.where(F.col("file_name") == file_name)
        checked, _ = accepted_uploads(one, kind)
        cols = ["id", "text", "label"] if kind == "train" else ["id", "text"]
        acc = checked.where(F.col("reason").isNull()).select(F.lit(key).alias("list_key"), "rec_no", *cols)
        staged = f"{work}/{step}"
        acc.write.mode("overwrite").parquet(staged)
        acc = spark.read.parquet(staged)
        payloads = acc.select("list_key", F.col("rec_no").alias("_seq"), encode_json(acc, cols).alias("payload"))
        store.replace([key], payloads, f"{run_id}:{step}", order="_seq")
        n = acc.count()
        training.log_event(spark, log, OPS_STREAM, "push", 1, {"key": key, "rows": n}, f"{run_id}:{step}:push")
        return acc

    load(train_file, "train", "ingest-train")
    res = training.train_from_list(
        spark, store.read(), key, f"{work}/model", log, f"{run_id}:train", status_key=key.rsplit(":", 1)[0] + ":status"
    )
    if not res.ok:
        return None
    infer = load(infer_file, "infer", "ingest-infer")
    out = scoring.predict_list(
        spark, store.read(), key, res.model_dir, store, log, f"{run_id}:predict", run_time, f"{work}/predict"
    )
    if out is None:
        return None
    # Stored positions are the accepted records' ranks in file order.
    from textsieve.operators.ordering import dense_index

    ranked = dense_index(infer.select("rec_no"), [], "rec_no", "pos")
    return out.join(ranked, "pos").select("rec_no", "id", "pred", "prob", "ts")
