"""Training jobs: from a record list, from a table or files, per tenant, and preset comparison.

A training run decodes its input, quarantines what it cannot use (logging a
read failure for every unparsable element), checks the row gate, splits
reproducibly, fits the text model on the training side, evaluates on the
test side, saves the model and logs a train event. Only counts, metrics and
model weights reach the driver.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators import groupfit
from textsieve.operators import model as M
from textsieve.operators.features import hashed_entries
from textsieve.operators.metrics import confusion_metrics, exact_auc
from textsieve.operators.ordering import int_blocks
from textsieve.operators.records import decode_payloads, with_reason
from textsieve.operators.split import assign_side, with_fallback
from textsieve.sources.lists import StatusLog

TRAIN_MIN_ROWS = 10
#: Characters of a training list that is fitted within one task at most, each record counting for some more.
WHOLE_SIZE, RECORD_SIZE = 1 << 22, 32
OPS_STREAM = "ops:status"
READ_ERROR = "Invalid JSON: not exactly one strict JSON value"

REPORT_SCHEMA = (
    "rows_total bigint, rows_train bigint, rows_test bigint, auc double, f1 double, accuracy double, used_fallback boolean"
)


@dataclass
class TrainResult:
    ok: bool
    rows_total: int
    rows_train: int | None = None
    rows_test: int | None = None
    auc: float | None = None
    f1: float | None = None
    accuracy: float | None = None
    used_fallback: bool = False
    model_dir: str | None = None
    train_time_sec: float | None = None
    iterations: int | None = None


def read_failure_events(decoded: DataFrame, stream_key: str = OPS_STREAM) -> DataFrame:
    """One ``read`` failure event per unparsable element: stream_key, stage, ok, msg, list_key, pos."""
    bad = decoded.where(F.col("kind") == "invalid")
    return bad.select(
        F.lit(stream_key).alias("stream_key"),
        F.lit("read").alias("stage"),
        F.lit("0").alias("ok"),
        F.to_json(F.struct(F.col("list_key").alias("key"), F.lit(READ_ERROR).alias("error"))).alias("msg"),
        "list_key",
        "pos",
    )


def log_read_failures(log: StatusLog, decoded: DataFrame, write_id: str, stream_key: str = OPS_STREAM) -> None:
    events = read_failure_events(decoded, stream_key)
    log.append(events, write_id, order=["list_key", "pos"], blocks=[F.col("list_key"), int_blocks("pos")])


def log_event(spark: SparkSession, log: StatusLog, stream_key: str, stage: str, ok: int, msg: dict, write_id: str) -> None:
    """Append one event built from a small message dict."""
    row = spark.createDataFrame(
        [(stream_key, stage, str(int(ok)), json.dumps(msg, ensure_ascii=False, allow_nan=False), 0)],
        "stream_key string, stage string, ok string, msg string, _o int",
    )
    log.append(row, write_id, order=["_o"], blocks=[F.lit(0)])


def _evaluate(scored: DataFrame) -> dict:
    """auc (by margin, ties half), weighted f1 and accuracy of scored test rows; None when undefined."""
    conf = confusion_metrics(scored, [], "label", "pred").collect()
    auc = exact_auc(scored, [], "label", "margin").collect()
    out = {"auc": None, "f1": None, "accuracy": None}
    if conf and conf[0]["n"]:
        out["f1"] = conf[0]["f1"]
        out["accuracy"] = conf[0]["accuracy"]
    if auc:
        out["auc"] = auc[0]["auc"]
    return out


def fit_and_evaluate(
    records: DataFrame,
    preset: M.Preset,
    model_dir: str,
    content: list[str],
    test_size: float | None = None,
    fallback: bool = True,
    order: list[str] | None = None,
) -> TrainResult:
    """Split ``records`` (id, text, label), fit, evaluate on the test side and save the model.

    ``records`` should be persisted by the caller; it is read several times.
    """
    test_size = preset.test_size if test_size is None else test_size
    sided = assign_side(records, content, test_size, preset.seed)
    marked = sided.withColumn("in_train", F.col("side") == "train").withColumn("in_test", F.col("side") == "test")
    counts = marked.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.col("in_train").cast("int")).alias("train"),
        F.sum(F.col("in_test").cast("int")).alias("test"),
    ).first()
    used = False
    if fallback and not counts["test"] and counts["total"]:
        marked, used = with_fallback(sided, order or content)
        counts = {"total": counts["total"], "train": counts["train"], "test": 1}
    t0 = time.time()
    model = M.fit(marked.where("in_train"), preset)
    fit_sec = time.time() - t0
    scored = M.score(model, marked.where("in_test").select("id", "text", "label")).select("label", "pred", "margin")
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        metrics = _evaluate(scored) if counts["test"] else {"auc": None, "f1": None, "accuracy": None}
    finally:
        scored.unpersist()
    M.save(model, model_dir)
    lr = M.logistic_stage(model)
    return TrainResult(
        ok=True,
        rows_total=int(counts["total"]),
        rows_train=int(counts["train"] or 0),
        rows_test=int(counts["test"] or 0),
        auc=metrics["auc"],
        f1=metrics["f1"],
        accuracy=metrics["accuracy"],
        used_fallback=used,
        model_dir=model_dir,
        train_time_sec=fit_sec,
        iterations=int(lr.summary.totalIterations) if lr.hasSummary else None,
    )


def _r4(x):
    return None if x is None else round(float(x), 4)


def train_from_list(
    spark: SparkSession,
    lists: DataFrame,
    in_key: str | None,
    model_dir: str,
    log: StatusLog,
    run_id: str,
    status_key: str | None = None,
    quarantine_dir: str | None = None,
    preset: M.Preset = M.LIST_PRESET,
) -> TrainResult:
    """Train the list preset from one record list, logging read failures and the train event.

    Without ``in_key`` the model learns from all of ``lists``, and all events go to ``status_key``.
    ``quarantine_dir`` gets a table (run_at, list_key, pos, reason, payload) of the elements that can't be used.
    """
    started = F.timestamp_millis(F.lit(int(time.time() * 1000)))
    read_key = OPS_STREAM if in_key else status_key
    status_key = status_key or in_key.rsplit(":", 1)[0] + ":status"
    used = lists.where(F.col("list_key") == in_key) if in_key else lists
    decoded = with_reason(decode_payloads(used), labelled=True)
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        log_read_failures(log, decoded, f"{run_id}:read", read_key)
        if quarantine_dir:
            bad = decoded.where(F.col("reason").isNotNull())
            bad.select(started.alias("run_at"), "list_key", "pos", "reason", "payload").write.mode("overwrite").parquet(quarantine_dir)
        records = decoded.where(F.col("reason").isNull()).select("list_key", "pos", "id", "text", F.col("label").cast("int"))
        n = records.count()
        if n < TRAIN_MIN_ROWS:
            log_event(spark, log, status_key, "train", 0, {"error": "not_enough_rows", "rows": n}, f"{run_id}:train")
            return TrainResult(ok=False, rows_total=n)
        res = fit_and_evaluate(records, preset, model_dir, ["id", "text", "label"], order=["list_key", "pos"])
        msg = {
            "rows_total": res.rows_total,
            "rows_train": res.rows_train,
            "rows_test": res.rows_test,
            "metrics": {"auc": _r4(res.auc), "f1": _r4(res.f1), "accuracy": _r4(res.accuracy)},
            "model_dir": model_dir,
            "train_time_sec": round(res.train_time_sec, 3),
        }
        log_event(spark, log, status_key, "train", 1, msg, f"{run_id}:train")
        return res
    finally:
        decoded.unpersist()


def report_frame(spark: SparkSession, results: list[TrainResult], rounded: bool = True) -> DataFrame:
    """One row per successful result in the train report shape."""
    rows = []
    for r in results:
        if not r.ok:
            continue
        f = _r4 if rounded else (lambda x: x)
        rows.append((r.rows_total, r.rows_train, r.rows_test, f(r.auc), f(r.f1), f(r.accuracy), r.used_fallback))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def train_and_report(
    spark: SparkSession, checked: DataFrame, preset: M.Preset, content: list[str], out_dir: str, started: float
) -> TrainResult:
    """Train on the rows of ``checked`` (id, text, label, reason) without a reason and store what came of it.

    ``out_dir`` gets the ``model``, the ``quarantine`` table of rows that can't be used, with
    their reasons, and a one-row ``report``. Its time counts from ``started``, when reading began.
    """
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        records = checked.where(F.col("reason").isNull()).drop("reason")
        res = fit_and_evaluate(records, preset, f"{out_dir}/model", content, fallback=False)
    finally:
        checked.unpersist()
    res.train_time_sec = time.time() - started
    report_frame(spark, [res], rounded=False).drop("used_fallback").withColumns(
        {"model_dir": F.lit(res.model_dir), "train_time_sec": F.lit(round(res.train_time_sec, 3))}
    ).write.mode("overwrite").parquet(f"{out_dir}/report")
    return res


def train_per_tenant(
    spark: SparkSession,
    lists: DataFrame,
    model_root: str,
    log: StatusLog,
    run_id: str,
    weights_dir: str,
    parallel: int = 8,
    whole_size: int = WHOLE_SIZE,
) -> dict[str, TrainResult]:
    """One list-preset model per training list; each one's scoring weights are added to the table at ``weights_dir``.

    The lists are decoded once. Those of at most ``whole_size`` characters are fitted within
    tasks, each whole, so thousands of tenants take no more jobs than a few; their models
    are rows of one table. Each larger list gets a distributed MLlib fit of its own;
    ``parallel`` driver threads keep several of them running. ``model.load`` reads both kinds by ``model_dir``.
    """
    cores = spark.sparkContext.defaultParallelism
    if lists.rdd.getNumPartitions() * 2 <= cores:
        # A small table is read in few pieces, but takes long to decode.
        lists = lists.repartition(cores)
    decoded = with_reason(decode_payloads(lists), labelled=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        log_read_failures(log, decoded, f"{run_id}:read")
        usable = F.col("reason").isNull()
        records = decoded.where(usable).select("list_key", "pos", "id", "text", F.col("label").cast("int").alias("label"))
        size = F.sum(F.when(usable, F.length("text") + RECORD_SIZE))
        measured = decoded.groupBy("list_key").agg(F.count_if(usable).alias("n"), size.alias("size"))
        sizes = {r.list_key: r for r in measured.collect()}
        results = {k: TrainResult(ok=False, rows_total=r.n) for k, r in sizes.items() if r.n < TRAIN_MIN_ROWS}
        large = sorted(k for k, r in sizes.items() if k not in results and r.size > whole_size)
        whole = measured.where((F.col("n") >= TRAIN_MIN_ROWS) & (F.col("size") <= whole_size)).select("list_key")
        results |= _fit_whole_lists(records.join(whole, "list_key"), model_root, weights_dir)

        def one(place: int, key: str) -> tuple[str, TrainResult]:
            tenant = key.rsplit(":", 1)[0]
            model_dir = f"{model_root}/{tenant}"
            own = records.where(F.col("list_key") == key).drop("list_key")
            res = fit_and_evaluate(own, M.LIST_PRESET, model_dir, ["id", "text", "label"], order=["pos"])
            weights = spark.createDataFrame([M.weight_row(tenant, M.load(model_dir), model_dir)], M.WEIGHTS_SCHEMA)
            weights.write.mode("overwrite").parquet(f"{weights_dir}/{place}")
            return key, res

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            results |= dict(pool.map(one, range(len(large)), large))
    finally:
        decoded.unpersist()
    # One train event per tenant, in its own stream, written together.
    if results:
        events = [
            {"stream_key": key.rsplit(":", 1)[0] + ":status", "stage": "train", "ok": str(int(r.ok)), "msg": _train_message(r), "list_key": key}
            for key, r in results.items()
        ]
        rows = spark.createDataFrame(pa.Table.from_pylist(events))
        log.append(rows, f"{run_id}:train", order=["list_key"], blocks=[F.lit(0)])
    return results


def _train_message(r: TrainResult) -> str:
    """What a train event says about a run."""
    if not r.ok:
        return json.dumps({"error": "not_enough_rows", "rows": r.rows_total})
    msg = {
        "rows_total": r.rows_total,
        "rows_train": r.rows_train,
        "rows_test": r.rows_test,
        "metrics": {"auc": _r4(r.auc), "f1": _r4(r.f1), "accuracy": _r4(r.accuracy)},
        "model_dir": r.model_dir,
        "train_time_sec": round(r.train_time_sec, 3),
    }
    return json.dumps(msg, ensure_ascii=False, allow_nan=False)


def _fit_whole_lists(records: DataFrame, model_root: str, weights_dir: str) -> dict[str, TrainResult]:
    """Fit one model per list of ``records``, all in one pass; store the models and weights and evaluate them."""
    preset = M.LIST_PRESET
    sided = assign_side(records, ["id", "text", "label"], preset.test_size, preset.seed).withColumn("in_train", F.col("side") == "train")
    hashed = hashed_entries(sided.drop("id", "side"), preset.num_features)
    tenant = F.regexp_extract("list_key", r"^(?s)(.*?)(:[^:]*)?$", 1)
    fitted = groupfit.fit_groups(hashed, preset.num_features, preset.max_iter).withColumn("tenant", tenant)
    fitted = fitted.withColumn("model_dir", F.concat(F.lit(f"{model_root}/"), "tenant"))
    path = M.group_models(model_root)
    fitted.write.mode("overwrite").parquet(path)
    fitted = records.sparkSession.read.schema(fitted.schema).parquet(path)
    fitted.select("tenant", "w", "intercept", "model_dir").write.mode("overwrite").parquet(f"{weights_dir}/whole")
    scored = fitted.select("list_key", F.inline("tested")).withColumn("pred", (1 / (1 + F.exp(-F.col("margin"))) > 0.5).cast("int"))
    quality = confusion_metrics(scored, ["list_key"], "label", "pred").join(
        exact_auc(scored, ["list_key"], "label", "margin").select("list_key", "auc"), "list_key"
    )
    own = fitted.select("list_key", "model_dir", "docs", "seconds")
    counts = records.groupBy("list_key").agg(F.count("*").alias("total"))
    return {
        r.list_key: TrainResult(
            ok=True, rows_total=r.total, rows_train=r.docs, rows_test=r.n, auc=r.auc, f1=r.f1, accuracy=r.accuracy,
            used_fallback=r.docs == r.total, model_dir=r.model_dir, train_time_sec=r.seconds,
        )
        for r in own.join(quality, "list_key").join(counts, "list_key").collect()
    }


def train_from_dataset(
    spark: SparkSession,
    path: str,
    fmt: str,
    out_dir: str,
    text_col: str = "text",
    label_col: str = "label",
    id_col: str | None = "id",
    test_size: float = M.FILES_PRESET.test_size,
    seed: int = M.FILES_PRESET.seed,
    preset: M.Preset = M.FILES_PRESET,
) -> TrainResult:
    """Train from a Parquet or CSV dataset with caller-named columns (the files preset by default).

    The text column must exist; without the label column the dataset is
    unlabelled and training stops with an error. Without the id column, ids
    are generated and the split uses the text and label only. Labels are
    truncated toward zero; rows whose text is null or whose label isn't 0 or 1
    are quarantined. The model, those rows and a report are stored in ``out_dir``.
    """
    started = time.time()
    from textsieve.operators.columns import map_columns
    from textsieve.sources.datasets import read_dataset

    df = read_dataset(spark, path, fmt)
    if text_col not in df.columns:
        raise ValueError(f"text column {text_col!r} not found; columns: {df.columns}")
    if label_col not in df.columns:
        raise ValueError(f"label column {label_col!r} not found: the dataset is unlabelled and cannot be trained on")
    has_id = bool(id_col) and id_col in df.columns
    mapped = map_columns(df, id_col if has_id else None, text_col, label_col)
    usable_label = F.coalesce(F.col("label").isin(0, 1), F.lit(False))
    reason = F.when(F.col("text").isNull(), "null_text").when(~usable_label, "bad_label")
    content = ["id", "text", "label"] if has_id else ["text", "label"]
    run_preset = M.Preset(preset.name, preset.num_features, preset.max_iter, test_size, seed)
    return train_and_report(spark, mapped.withColumn("reason", reason), run_preset, content, out_dir, started)
