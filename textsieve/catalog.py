"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the service's raw
tables (``train_list``, ``infer_list``, ``prediction_list``,
``status_stream``, ``upload_lines``, ``corpus_rows``; one Parquet file each)
and returns a DataFrame. Jobs that write (lists, logs, models) keep their
outputs in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.jsonval import text_label
from textsieve.operators import features as feat
from textsieve.operators import model as M
from textsieve.operators.columns import encode_json, map_columns, surrogate_ids, truncated_label
from textsieve.operators.metrics import exact_auc
from textsieve.operators.ordering import dense_index, int_blocks
from textsieve.operators.records import (
    decode_payloads,
    decoded_objects,
    labelled_records,
    unlabelled_records,
    with_reason,
)
from textsieve.operators.split import assign_side, with_fallback
from textsieve.plans import ageing, calibration, explanations, ingest, intervals, lineage, list_reports, mending, prediction_reports, score_shift, scoring
from textsieve.plans import status_reports, suspects, thresholds, training, tuning
from textsieve.session import new_work_dir
from textsieve.sources import uploads as up
from textsieve.sources.datasets import read_dataset
from textsieve.sources.lists import ListStore, StatusLog, list_elements, read_list_table
from textsieve.sources.lists import list_lengths as _lengths
from textsieve.streaming import jobs

def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _lists(spark, d, name):
    return read_list_table(spark, f"{d.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- list reads and reports


def scan_record_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inference-list element in list order with its gap-free index."""
    return list_elements(_lists(spark, tables_dir, "infer_list"))


def list_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every list found in the training, inference and prediction dumps."""
    allk = (
        _lists(spark, tables_dir, "train_list")
        .unionByName(_lists(spark, tables_dir, "infer_list"))
        .unionByName(_lists(spark, tables_dir, "prediction_list"))
    )
    return _lengths(allk)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_reports.row_counts(_lists(spark, tables_dir, "train_list"), _lists(spark, tables_dir, "infer_list"))


def input_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_reports.input_gate(_lists(spark, tables_dir, "train_list"), _lists(spark, tables_dir, "infer_list"))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_reports.label_balance(_lists(spark, tables_dir, "train_list"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined elements per training list, reason and day, and how many of them are new that day."""
    return list_reports.quarantine_summary(table(spark, tables_dir, "quarantine_log"))


def duplicate_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    both = _lists(spark, tables_dir, "infer_list").unionByName(_lists(spark, tables_dir, "train_list"))
    return list_reports.duplicate_payloads(both)


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_reports.conflicting_labels(_lists(spark, tables_dir, "train_list"))


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    both = _lists(spark, tables_dir, "infer_list").unionByName(_lists(spark, tables_dir, "train_list"))
    return decoded_objects(both)


def labelled_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_records(_lists(spark, tables_dir, "train_list"))


def unlabelled_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unlabelled_records(_lists(spark, tables_dir, "infer_list"))


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-list elements a run cannot use, each with its first failing reason.

    The quarantine table is written, and one read failure per unparsable
    element is logged after the existing run-log entries; the written table
    is returned.
    """
    wd = new_work_dir(spark, "quarantine")
    lists = _lists(spark, tables_dir, "train_list")
    decoded = with_reason(decode_payloads(lists), labelled=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        log = StatusLog(spark, f"{wd}/status", base=table(spark, tables_dir, "status_stream"))
        training.log_read_failures(log, decoded, f"{wd}:read")
        bad = decoded.where(F.col("reason").isNotNull())
        bad.select(F.current_timestamp().alias("run_at"), "list_key", "pos", "reason", "payload").write.mode(
            "overwrite"
        ).parquet(f"{wd}/quarantine")
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{wd}/quarantine").drop("run_at")


def normalize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of inference elements (objects with an id and a string text), whitespace runs collapsed."""

    r = decode_payloads(_lists(spark, tables_dir, "infer_list"))
    ok = r.where((F.col("kind") == "object") & F.col("has_id") & (F.col("text_kind") == "string"))
    return ok.select("list_key", "pos", feat.collapse_whitespace(F.col("text")).alias("text"))


# ---------------------------------------------------------------- predictions and evaluation


def _preds(spark, d):
    return prediction_reports.prediction_elements(_lists(spark, d, "prediction_list"))


def latest_prediction_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_reports.latest_per_id(_preds(spark, tables_dir))


def prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_reports.prediction_summary(_preds(spark, tables_dir))


def unscored_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_reports.unscored_backlog(_lists(spark, tables_dir, "infer_list"), _preds(spark, tables_dir))


def _eval_rows(spark, d):
    return prediction_reports.evaluation_rows(_lists(spark, d, "train_list"), _preds(spark, d))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_reports.accuracy_report(_eval_rows(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_reports.auc_report(_eval_rows(spark, tables_dir))


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_reports.f1_report(_eval_rows(spark, tables_dir))


def binned_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_reports.binned_auc_report(_eval_rows(spark, tables_dir))


def evaluate_stored_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_reports.stored_prediction_quality(_lists(spark, tables_dir, "train_list"), _preds(spark, tables_dir))


# ---------------------------------------------------------------- run log


def status_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_reports.event_summary(table(spark, tables_dir, "status_stream"))


def train_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_reports.train_history(table(spark, tables_dir, "status_stream"))


def read_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_reports.read_failures(table(spark, tables_dir, "status_stream"))


# ---------------------------------------------------------------- features and split

LIST_BUCKETS = 1 << 14


def _clean_tokens(df: DataFrame) -> DataFrame:
    return feat.tokenize(df.withColumn("clean_text", feat.collapse_whitespace(F.col("text"))), "clean_text", "tokens")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased whitespace tokens of each record to score (no whitespace collapsing first)."""
    rec = unlabelled_records(_lists(spark, tables_dir, "infer_list"))
    return feat.tokenize(rec, "text", "tokens").select("list_key", "pos", "tokens")


def hashing_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record and bucket: count of its tokens hashed into that bucket (2^14 buckets)."""
    rec = _clean_tokens(unlabelled_records(_lists(spark, tables_dir, "infer_list")))
    tf = feat.hashed_counts(rec, "tokens", LIST_BUCKETS, "tf")
    return feat.sparse_entries(tf, "tf", ["list_key", "pos"], "count").select(
        "list_key", "pos", F.col("bucket").cast("int"), F.col("count").cast("double")
    )


def idf_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF per bucket over all labelled training records."""
    rec = _clean_tokens(labelled_records(_lists(spark, tables_dir, "train_list")))
    tf = feat.hashed_counts(rec, "tokens", LIST_BUCKETS, "tf")
    n = rec.count()
    long = feat.sparse_entries(tf, "tf", ["list_key", "pos"], "count")
    return feat.document_frequencies(long, F.lit(n))


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed counts of records to score weighted by IDF learned on all labelled training records."""
    stages = [
        feat.whitespace_stage("text", "clean_text"),
        Tokenizer(inputCol="clean_text", outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=LIST_BUCKETS),
        IDF(inputCol="tf", outputCol="features"),
    ]
    train = labelled_records(_lists(spark, tables_dir, "train_list")).select("text")
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(unlabelled_records(_lists(spark, tables_dir, "infer_list")))
    return feat.sparse_entries(scored, "features", ["list_key", "pos"], "value").select(
        "list_key", "pos", F.col("bucket").cast("int"), "value"
    )


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of each labelled record for a 20% test share, seed 42, from its content only."""
    lab = labelled_records(_lists(spark, tables_dir, "train_list"))
    return assign_side(lab, ["id", "text", "label"], 0.2, 42).select("list_key", "pos", "side")


def holdout_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split mailgate's records with no test share; one training row is then also evaluated."""
    lab = labelled_records(_lists(spark, tables_dir, "train_list")).where(F.col("list_key") == "mailgate:train")
    sided = assign_side(lab, ["id", "text", "label"], 0.0, 42)
    marked, used = with_fallback(sided, ["pos"])
    return marked.select("pos", "in_train", "in_test", F.lit(used).alias("fallback"))


# ---------------------------------------------------------------- model jobs


HOT_TENANT = "mailgate"
# Run time used by jobs whose output shows it, so results are repeatable.
FIXED_RUN_TIME = datetime(2026, 7, 1, 12, 0, 0, 250000, tzinfo=timezone.utc)


def train_hot_tenant(spark: SparkSession, tables_dir: str) -> training.TrainResult:
    """Train the list preset on mailgate's training list. Jobs below that score take the model's folder, or train one."""
    wd = new_work_dir(spark, "train-list")
    log = StatusLog(spark, f"{wd}/status", base=table(spark, tables_dir, "status_stream"))
    return training.train_from_list(
        spark, _lists(spark, tables_dir, "train_list"), f"{HOT_TENANT}:train", f"{wd}/model", log, run_id=wd,
        quarantine_dir=f"{wd}/quarantine",
    )


def train_from_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the list preset on mailgate's training list; one report row (none under the row gate)."""
    return training.report_frame(spark, [train_hot_tenant(spark, tables_dir)])


def _usable_infer(spark, tables_dir, key=None):
    rec = unlabelled_records(_lists(spark, tables_dir, "infer_list"))
    return rec if key is None else rec.where(F.col("list_key") == key)


def _scored(spark, tables_dir, model_dir, key=None) -> DataFrame:
    """Records to score with mailgate's model; none where mailgate has too few records to train on."""
    model_dir = model_dir or train_hot_tenant(spark, tables_dir).model_dir
    if model_dir is None:
        return spark.createDataFrame(
            [], "list_key string, pos bigint, id string, text string, margin double, prob0 double, prob double, pred int"
        )
    return M.score(M.load(model_dir), _usable_infer(spark, tables_dir, key))


def logreg_score(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Margin, probability and class of every record to score, from mailgate's list-preset model."""
    return _scored(spark, tables_dir, model_dir).select("list_key", "pos", "margin", "prob", "pred")


def load_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Reload the stored mailgate model and score mailgate's records to score."""
    return _scored(spark, tables_dir, model_dir, f"{HOT_TENANT}:infer").select("pos", "id", "margin", "prob", "pred")


def positive_probability(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Probabilities of both classes for mailgate's records to score."""
    return _scored(spark, tables_dir, model_dir, f"{HOT_TENANT}:infer").select("pos", "prob0", F.col("prob").alias("prob1"))


def prediction_records(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Prediction records of mailgate's records to score, with one fixed run time."""
    scored = _scored(spark, tables_dir, model_dir, f"{HOT_TENANT}:infer")
    out = scored.select("pos", "id", "pred", "prob", F.lit(scoring.run_timestamp(FIXED_RUN_TIME)).alias("ts"))
    return out.withColumn("payload", scoring.prediction_payload())


def save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the list preset on all of mailgate's labelled records, store it twice (replacing), read IDF back."""
    lab = labelled_records(_lists(spark, tables_dir, "train_list")).where(F.col("list_key") == f"{HOT_TENANT}:train")
    fitted = M.fit(lab, M.LIST_PRESET)
    path = f"{new_work_dir(spark, 'save-model')}/model"
    M.save(fitted, path)
    M.save(fitted, path)
    idf = M.idf_model(M.load(path))
    dfs, idfs = idf.docFreq, idf.idf.toArray()
    rows = [(i, int(dfs[i]), float(idfs[i])) for i in range(len(idfs))]
    return spark.createDataFrame(rows, "bucket int, df bigint, idf double")


def logreg_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit summary of one unregularised logistic regression on TF-IDF features of all labelled records."""
    lab = labelled_records(_lists(spark, tables_dir, "train_list"))
    fitted = M.fit(lab, M.LIST_PRESET)
    lr = M.logistic_stage(fitted)
    scored = M.score(fitted, lab)
    auc = exact_auc(scored, [], "label", "margin").first()["auc"]
    coef = lr.coefficients.toArray()
    row = (int(lab.count()), int(lr.summary.totalIterations), float(lr.intercept), int((coef != 0).sum()), auc)
    return spark.createDataFrame(
        [row], "rows_fit bigint, iterations int, intercept double, nonzero_coefficients bigint, train_auc double"
    )


def _corpus_records(spark, tables_dir):
    mapped = map_columns(table(spark, tables_dir, "corpus_rows"), "msg_id", "body", "label")
    return mapped.where(F.col("text").isNotNull() & F.col("label").isin(0, 1))


def fit_text_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit both presets as saved units; report rows, size, iterations and AUC on their own training rows."""
    lab = labelled_records(_lists(spark, tables_dir, "train_list")).where(F.col("list_key") == f"{HOT_TENANT}:train")
    inputs = {"list": (lab.select("id", "text", "label"), M.LIST_PRESET), "files": (_corpus_records(spark, tables_dir), M.FILES_PRESET)}
    wd = new_work_dir(spark, "fit-text-model")
    rows = []
    for name, (data, preset) in inputs.items():
        fitted = M.fit(data, preset)
        path = M.save(fitted, f"{wd}/{name}")
        reloaded = M.load(path)
        auc = exact_auc(M.score(reloaded, data), [], "label", "margin").first()["auc"]
        lr = M.logistic_stage(fitted)
        rows.append((name, int(data.count()), preset.num_features, preset.max_iter, int(lr.summary.totalIterations), auc))
    return spark.createDataFrame(
        rows, "preset string, rows_fit bigint, num_buckets int, max_iter int, iterations int, train_auc double"
    )


def train_from_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the files preset on the message export (text body, label label, id msg_id); unrounded hold-out metrics."""
    wd = new_work_dir(spark, "train-corpus")
    res = training.train_from_dataset(
        spark, f"{tables_dir.rstrip('/')}/corpus_rows.parquet", "parquet", wd,
        text_col="body", label_col="label", id_col="msg_id",
    )
    return training.report_frame(spark, [res], rounded=False).drop("used_fallback")


def preset_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both presets on the same corpus split (25% test, seed 42); hold-out quality of each."""
    rec = _corpus_records(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    wd = new_work_dir(spark, "preset-comparison")
    rows = []
    try:
        for preset in (M.LIST_PRESET, M.FILES_PRESET):
            res = training.fit_and_evaluate(
                rec, preset, f"{wd}/{preset.name}", ["id", "text", "label"], test_size=M.FILES_PRESET.test_size,
                fallback=False,
            )
            rows.append((preset.name, res.rows_train, res.rows_test, res.auc, res.f1, res.accuracy))
    finally:
        rec.unpersist()
    return spark.createDataFrame(rows, "preset string, rows_train bigint, rows_test bigint, auc double, f1 double, accuracy double")


def train_tenants(spark: SparkSession, tables_dir: str) -> tuple[dict[str, training.TrainResult], DataFrame]:
    """Train a model for every tenant; what came of each, and the table of their scoring weights."""
    wd = new_work_dir(spark, "train-per-tenant")
    log = StatusLog(spark, f"{wd}/status", base=table(spark, tables_dir, "status_stream"))
    lists = _lists(spark, tables_dir, "train_list")
    results = training.train_per_tenant(spark, lists, f"{wd}/models", log, wd, f"{wd}/weights")
    return results, spark.read.schema(M.WEIGHTS_SCHEMA).parquet(f"{wd}/weights/*")


def train_per_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One list-preset model per tenant training list; per-tenant hold-out metrics."""
    results, _ = train_tenants(spark, tables_dir)
    r4 = training._r4
    rows = []
    for key, r in sorted(results.items()):
        if r.ok:
            rows.append((key, True, r.rows_total, r.rows_train, r.rows_test, r4(r.auc), r4(r.f1), r4(r.accuracy)))
        else:
            rows.append((key, False, r.rows_total, None, None, None, None, None))
    return spark.createDataFrame(
        rows,
        "list_key string, ok boolean, rows_total bigint, rows_train bigint, rows_test bigint, auc double, f1 double, accuracy double",
    )


def tenant_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a model for every tenant and return their scoring weights (tenant, w, intercept, model_dir)."""
    return train_tenants(spark, tables_dir)[1]


def predict_all_tenants(spark: SparkSession, tables_dir: str, weights: DataFrame | None = None) -> DataFrame:
    """Score every tenant's inference list with its own model in one pass; append each tenant's predictions."""
    wd = new_work_dir(spark, "predict-all")
    store = ListStore(spark, f"{wd}/lists", base=_lists(spark, tables_dir, "prediction_list"))
    log = StatusLog(spark, f"{wd}/status", base=table(spark, tables_dir, "status_stream"))
    return scoring.predict_all_tenants(
        spark, _lists(spark, tables_dir, "infer_list"), weights or tenant_weights(spark, tables_dir), store, log, wd,
        FIXED_RUN_TIME, wd,
    )


def _predict_hot_tenant(spark, tables_dir, model_dir, wd, stop_after=None):
    if model_dir is None:
        return spark.createDataFrame([], scoring.PREDICTION_COLUMNS)
    store = ListStore(spark, f"{wd}/lists", base=_lists(spark, tables_dir, "prediction_list"))
    log = StatusLog(spark, f"{wd}/status", base=table(spark, tables_dir, "status_stream"))
    out = scoring.predict_list(
        spark, _lists(spark, tables_dir, "infer_list"), f"{HOT_TENANT}:infer", model_dir, store, log,
        run_id=wd, run_time=FIXED_RUN_TIME, run_dir=f"{wd}/run", stop_after=stop_after,
    )
    return spark.createDataFrame([], scoring.PREDICTION_COLUMNS) if out is None else out


def predict_list(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score mailgate's inference list with its saved model and append to its prediction list."""
    model_dir = model_dir or train_hot_tenant(spark, tables_dir).model_dir
    return _predict_hot_tenant(spark, tables_dir, model_dir, new_work_dir(spark, "predict-list"))


def predict_resume_after_stop(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Stop a scoring run after it has scored, start it again with the same run id, and return its rows."""
    model_dir = model_dir or train_hot_tenant(spark, tables_dir).model_dir
    wd = new_work_dir(spark, "predict-resume")
    try:
        _predict_hot_tenant(spark, tables_dir, model_dir, wd, stop_after="score")
    except InterruptedError:
        pass
    return _predict_hot_tenant(spark, tables_dir, model_dir, wd)


# ---------------------------------------------------------------- uploads (CSV files as lines)


def _upload_lines(spark, d):
    return table(spark, d, "upload_lines").select("file_name", "line_no", "line")


def scan_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every upload whose header has id and text, values exactly as written."""
    t = up.upload_table(_upload_lines(spark, tables_dir)).where(up.has_columns(["id", "text"]))
    return t.select("file_name", "rec_no", up.field("id").alias("id"), up.field("text").alias("text"), up.field("label").alias("label"))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: its kind and which required columns its header lacks."""
    h = up.headers(_upload_lines(spark, tables_dir))
    missing = F.filter(up.required_names(F.col("kind")), lambda n: ~F.array_contains(F.col("header"), n))
    return h.select("file_name", "kind", missing.alias("missing"), (F.size(missing) == 0).alias("ok"))


def _ingest(spark, tables_dir, kind: str) -> DataFrame:
    wd = new_work_dir(spark, f"ingest-{kind}")
    store = ListStore(spark, f"{wd}/lists")
    log = StatusLog(spark, f"{wd}/status", base=table(spark, tables_dir, "status_stream"))
    return ingest.ingest_uploads(spark, _upload_lines(spark, tables_dir), kind, store, log, wd, f"{wd}/quarantine")


def ingest_labelled_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load labelled uploads into their tenants' training lists; one push event per file."""
    return _ingest(spark, tables_dir, "train")


def ingest_unlabelled_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load inference uploads into their tenants' inference lists; one push event per file."""
    return _ingest(spark, tables_dir, "infer")


def binary_label_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of labelled uploads whose label truncates to 0 or 1, with that label."""
    t = up.upload_table(_upload_lines(spark, tables_dir)).where(up.has_columns(["id", "text", "label"]))
    lab = t.select("file_name", "rec_no", text_label(up.field("label")).alias("label"))
    return lab.where(F.col("label").isNotNull())


def missing_label_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of uploads without a label column, each given a null label and has_label false."""
    t = up.upload_table(_upload_lines(spark, tables_dir))
    t = t.where(up.has_columns(["id", "text"]) & ~F.array_contains(F.col("header"), "label"))
    t = t.where(F.col("n_fields") >= F.col("n_header"))
    return t.select(
        "file_name", "rec_no", up.field("id").alias("id"), up.field("text").alias("text"),
        F.lit(None).cast("int").alias("label"), F.lit(False).alias("has_label"),
    )


def rejected_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded file and record that loading refuses, with the reason, kept as a table."""
    path = new_work_dir(spark, "rejected-uploads")
    up.rejected_uploads(_upload_lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def upload_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: lines, records, header check, accepted and quarantined counts by reason."""
    lines = _upload_lines(spark, tables_dir)
    n_lines = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    h = up.headers(lines)
    h = h.withColumn(
        "header_ok", F.size(F.filter(up.required_names(F.col("kind")), lambda n: ~F.array_contains(F.col("header"), n))) == 0
    )
    t = up.upload_table(lines)
    checked = up.check_records(t, labelled=True)
    reason = F.when(F.col("reason") == "bad_label", F.when(F.col("kind") == "train", "bad_label")).otherwise(F.col("reason"))
    per = checked.withColumn("reason", reason).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).alias("accepted"),
        F.sum(F.when(F.col("reason") == "short_row", 1).otherwise(0)).alias("short_rows"),
        F.sum(F.when(F.col("reason") == "empty_text", 1).otherwise(0)).alias("empty_text"),
        F.sum(F.when(F.col("reason") == "bad_label", 1).otherwise(0)).alias("bad_label"),
    )
    j = h.join(n_lines, "file_name", "left").join(per, "file_name", "left")

    def count(c):
        return F.when(F.col("header_ok"), F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint")

    return j.select(
        "file_name", "kind", F.col("lines").cast("bigint"), F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "header_ok", count("accepted").alias("accepted"), count("short_rows").alias("short_rows"),
        count("empty_text").alias("empty_text"), count("bad_label").alias("bad_label"),
    )


def scan_csv_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads with header exactly id,text,label as one table; each column typed from all its values."""
    t = up.upload_table(_upload_lines(spark, tables_dir)).where(
        F.array_join(F.col("header"), "\u0000") == "id\u0000text\u0000label"
    )
    return up.typed_values(t, ["id", "text", "label"])


def train_from_csv_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write labelled uploads as a folder of CSV files, read them with a declared dialect, train the files preset."""
    wd = new_work_dir(spark, "train-csv")
    started = time.time()
    checked = ingest.read_upload_folder(spark, _upload_lines(spark, tables_dir), f"{wd}/files")
    res = training.train_and_report(spark, checked, M.FILES_PRESET, ["id", "text", "label"], wd, started)
    return training.report_frame(spark, [res], rounded=False).drop("used_fallback")


# ---------------------------------------------------------------- message export (columnar)


def scan_parquet(spark: SparkSession, tables_dir: str, fmt: str = "PARQUET") -> DataFrame:
    """The message export read with its stored schema; the format name is case-insensitive."""
    return read_dataset(spark, f"{tables_dir.rstrip('/')}/corpus_rows.parquet", fmt)


def map_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export mapped to id (msg_id), text (body), label (truncated integer)."""
    return map_columns(table(spark, tables_dir, "corpus_rows"), "msg_id", "body", "label")


def surrogate_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export without msg_id, each row given a unique generated string id."""
    return surrogate_ids(table(spark, tables_dir, "corpus_rows").select("body", "label"))


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable export rows as JSON payloads {id, text, label} ready to push."""
    src = table(spark, tables_dir, "corpus_rows")
    rows = src.select(
        "msg_id",
        F.col("msg_id").cast("string").alias("id"),
        F.col("body").alias("text"),
        truncated_label(F.col("label"), dict((f.name, f.dataType) for f in src.schema.fields)["label"]).alias("label"),
    ).where(F.col("text").isNotNull() & F.col("label").isin(0, 1))
    return rows.select("msg_id", encode_json(rows, ["id", "text", "label"]).alias("payload"))


# ---------------------------------------------------------------- list writes


def append_record_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant, a list <tenant>:all holding its training elements followed by its inference elements."""
    wd = new_work_dir(spark, "append-lists")
    return ingest.append_lists(
        spark, _lists(spark, tables_dir, "train_list"), _lists(spark, tables_dir, "infer_list"), ListStore(spark, f"{wd}/lists"), wd
    )


def replace_record_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All training lists, with mailgate's replaced by mailgate's inference elements."""
    wd = new_work_dir(spark, "replace-list")
    store = ListStore(spark, f"{wd}/lists", base=_lists(spark, tables_dir, "train_list"))
    return ingest.replace_list(
        store, f"{HOT_TENANT}:train",
        _lists(spark, tables_dir, "infer_list").where(F.col("list_key") == f"{HOT_TENANT}:infer"), wd,
    )


def append_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log one read failure per unparsable inference element after the existing run-log entries.

    Returns the appended events with the position of the element each one
    reports, matched by order: events and elements are both numbered in
    (list, pos) order.
    """
    wd = new_work_dir(spark, "append-status")
    log = StatusLog(spark, f"{wd}/status", base=table(spark, tables_dir, "status_stream"))
    decoded = decode_payloads(_lists(spark, tables_dir, "infer_list"))
    training.log_read_failures(log, decoded, f"{wd}:read")
    ms = F.split("entry_id", "-").getItem(0).cast("bigint")
    seq = F.split("entry_id", "-").getItem(1).cast("bigint")
    events = log.appended().select("stream_key", "stage", "ok", "msg", ms.alias("_ms"), seq.alias("_seq"))
    events = dense_index(events, ["stream_key"], ["_ms", "_seq"], "_i", blocks=[F.col("_ms"), int_blocks("_seq")])
    bad = decoded.where(F.col("kind") == "invalid").select("list_key", "pos")
    bad = dense_index(bad, [], ["list_key", "pos"], "_i", blocks=[F.col("list_key"), int_blocks("pos")])
    return events.join(bad, "_i").select(
        "stream_key", "stage", "ok", F.get_json_object("msg", "$.key").alias("key"), "pos"
    )


# ---------------------------------------------------------------- streams


def quarantine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-list elements read as a stream, split into accepted and quarantined tables."""
    wd = new_work_dir(spark, "quarantine-stream")
    src = jobs.table_stream(spark, f"{tables_dir}/train_list.parquet", jobs.LIST_SCHEMA)
    return jobs.quarantine_stream(spark, src, wd)


def status_event_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-log events read as a stream, counted per hour, stream, stage and outcome."""
    wd = new_work_dir(spark, "status-stream")
    src = jobs.table_stream(spark, f"{tables_dir}/status_stream.parquet", jobs.STATUS_SCHEMA)
    return jobs.status_event_counts(spark, src, wd)


def run_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenant's run-log events, read as a stream and grouped into sessions of activity."""
    log = jobs.table_stream(spark, f"{tables_dir}/status_stream.parquet", jobs.STATUS_SCHEMA)
    return jobs.run_sessions(log, new_work_dir(spark, "run-sessions"))


def predict_stream(spark: SparkSession, tables_dir: str, weights: DataFrame | None = None) -> DataFrame:
    """Inference elements read as a stream and scored with each tenant's model."""
    wd = new_work_dir(spark, "predict-stream")
    src = jobs.table_stream(spark, f"{tables_dir}/infer_list.parquet", jobs.LIST_SCHEMA)
    store = ListStore(spark, f"{wd}/lists", base=_lists(spark, tables_dir, "prediction_list"))
    log = StatusLog(spark, f"{wd}/status", base=table(spark, tables_dir, "status_stream"))
    return jobs.predict_stream(spark, src, weights or tenant_weights(spark, tables_dir), store, log, wd, M.LIST_PRESET.num_features)


def ingest_upload_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads landing as files in a watched folder, each loaded into its tenant's list once."""
    wd = new_work_dir(spark, "upload-stream")
    up.write_upload_files(_upload_lines(spark, tables_dir), f"{wd}/landing")
    store = ListStore(spark, f"{wd}/lists")
    log = StatusLog(spark, f"{wd}/status", base=table(spark, tables_dir, "status_stream"))
    return jobs.ingest_upload_stream(spark, f"{wd}/landing", store, log, wd)


def ingest_train_predict_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the documented cycle on one key: ingest a labelled upload, train, ingest an unlabelled upload, predict.

    The labelled upload is the hot tenant's first training upload (by name) whose header has id, text
    and label, else the first such upload of any tenant; the unlabelled one is the first inference
    upload whose header has id and text.
    """
    lines = _upload_lines(spark, tables_dir)
    h = up.headers(lines)
    train_files = h.where((F.col("kind") == "train") & up.has_columns(["id", "text", "label"]))
    pick = train_files.orderBy(F.col("file_name").startswith(f"uploads/{HOT_TENANT}/").desc(), "file_name").select("file_name").first()
    infer_pick = h.where((F.col("kind") == "infer") & up.has_columns(["id", "text"])).orderBy("file_name").select("file_name").first()
    empty = spark.createDataFrame([], "rec_no bigint, id string, pred int, prob double, ts string")
    if pick is None or infer_pick is None:
        return empty
    wd = new_work_dir(spark, "cycle")
    store = ListStore(spark, f"{wd}/lists")
    log = StatusLog(spark, f"{wd}/status", base=table(spark, tables_dir, "status_stream"))
    out = ingest.ingest_train_predict_cycle(
        spark, lines, pick["file_name"], infer_pick["file_name"], "cycle:input", store, log, wd, FIXED_RUN_TIME, wd
    )
    return empty if out is None else out


def score_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant and day, the flagged share of stored predictions against the training label share."""
    return prediction_reports.score_drift(_lists(spark, tables_dir, "train_list"), _preds(spark, tables_dir))


# ---------------------------------------------------------------- models over time, explained and tuned


def prediction_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored prediction with the training run whose model was current when it was made."""
    preds = prediction_reports.prediction_elements(_lists(spark, tables_dir, "prediction_list"))
    return lineage.prediction_lineage(preds, table(spark, tables_dir, "status_stream"))


def explain_predictions(spark: SparkSession, tables_dir: str, weights: DataFrame | None = None) -> DataFrame:
    """How much each word pushes every record to score towards spam or away from it, by its tenant's model."""
    weights = train_tenants(spark, tables_dir)[1] if weights is None else weights
    records = _usable_infer(spark, tables_dir).where(F.col("list_key").endswith(":infer"))
    return explanations.explain_predictions(records.withColumn("tenant", list_reports.tenant_of()), weights)


def tune_text_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare hash widths and penalties on the message export by cross-validation; save the best model, fitted on all of it."""
    wd = new_work_dir(spark, "tune-text-model")
    return tuning.tune_text_model(_corpus_records(spark, tables_dir), f"{wd}/model", wd)


def model_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on all messages up to the end of each month and test on every later month."""
    rows = table(spark, tables_dir, "corpus_rows")
    label = truncated_label(F.col("label"), rows.schema["label"].dataType)
    used = rows.select(F.col("body").alias("text"), label.alias("label"), ageing.month_of(F.col("received_at")).alias("month"))
    return ageing.model_ageing(used.dropna().where(F.col("label").isin(0, 1)), new_work_dir(spark, "model-ageing"))


def _evaluated(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored prediction elements, and the labelled records that have one."""
    preds = prediction_reports.prediction_elements(_lists(spark, tables_dir, "prediction_list"))
    return preds, prediction_reports.evaluation_rows(_lists(spark, tables_dir, "train_list"), preds)


def metric_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenant's quality metrics with the range that chance alone gives them."""
    return intervals.metric_intervals(_evaluated(spark, tables_dir)[1])


def calibrated_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored spam probability, corrected to how often such messages of its tenant are spam."""
    preds, rows = _evaluated(spark, tables_dir)
    return calibration.calibrated_probabilities(preds, rows)


def monthly_score_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how each list's spam probabilities are spread and how far they moved, from stored daily summaries."""
    path = new_work_dir(spark, "score-summaries")
    preds = prediction_reports.prediction_elements(_lists(spark, tables_dir, "prediction_list"))
    score_shift.daily_summaries(preds).write.parquet(path)
    return score_shift.monthly_shift(spark.read.parquet(path))


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the export whose label is probably wrong, for a person to check."""
    rows = table(spark, tables_dir, "corpus_rows")
    label = truncated_label(F.col("label"), rows.schema["label"].dataType)
    used = rows.select("msg_id", F.col("body").alias("text"), label.alias("label")).where(F.col("text").isNotNull() & F.col("label").isin(0, 1))
    found = suspects.suspect_labels(used, new_work_dir(spark, "suspect-labels"))
    return found.select("msg_id", F.col("text").alias("body"), "label", "fold", "prob", "suspect")


def flag_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenant's spam probability above which messages are flagged, so that at most 1 % of good ones are lost."""
    return thresholds.flag_thresholds(_evaluated(spark, tables_dir)[1])


def mend_train_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training list rebuilt with one record per id, the last one pushed."""
    wd, lists = new_work_dir(spark, "mend-lists"), _lists(spark, tables_dir, "train_list")
    return mending.mend_lists(lists, ListStore(spark, f"{wd}/lists", base=lists), wd, wd)


def score_with_shared_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tenant's records scored by one model that learns from all training lists; nothing with too few labels."""
    wd = new_work_dir(spark, "shared-model")
    log = StatusLog(spark, f"{wd}/status", base=table(spark, tables_dir, "status_stream"))
    res = training.train_from_list(spark, _lists(spark, tables_dir, "train_list"), None, f"{wd}/model", log, f"{wd}:train", "shared:status")
    if not res.ok:
        return spark.createDataFrame([], "list_key string, " + scoring.PREDICTION_COLUMNS)
    return scoring.predict_with_shared_model(
        _lists(spark, tables_dir, "infer_list"), res.model_dir, ListStore(spark, f"{wd}/lists"), log, wd, datetime.now(timezone.utc), wd
    )
