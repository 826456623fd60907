"""Training, evaluation and detection jobs for one model iteration.

Models live under ``<workspace>/models/iteration=<id>``; staged scores and
detections are tables in the workspace too, so every job survives the loss
of executors and can be restarted from its last written table.
"""

from __future__ import annotations

import os
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.columns import file_uri, percent_two_decimals
from earshot.operators import audio
from earshot.operators import catalog as cat_ops
from earshot.operators import model as m
from earshot.operators import reports, scores, uploads
from earshot.operators.iterations import set_accuracy
from earshot.plans.audio import iteration_audio
from earshot.plans.defaults import EXAMPLE_ITERATION
from earshot.session import materialize, workspace
from earshot.sources import recordings, sinks
from earshot.sources.catalog import Catalog, read_catalog


def _features(spark: SparkSession, cat: Catalog, iteration_id: int) -> DataFrame:
    """Split-tagged features of one iteration's usable samples, written once to the workspace.

    The optimiser passes over its data many times; a written table keeps the
    audio decoding to a single pass and cuts the lineage.
    """
    workspace(spark)
    ts = uploads.training_set(cat, iteration_id)
    roles = uploads.split_samples(ts)
    feats = m.sample_features(ts, cat.lake_files).join(roles, ["class_id", "sample_name"])
    return materialize(feats)


class NoTrainingSamples(RuntimeError):
    """An iteration has no usable training sample, so no model can be fitted."""


def train(spark: SparkSession, cat: Catalog, iteration_id: int, model_root: str | None = None,
          max_iter: int = m.MAX_ITER) -> tuple[m.TrainedModel, DataFrame]:
    """Fit the iteration's classifier, save it, and return it with its verification predictions."""
    feats = _features(spark, cat, iteration_id)
    train_rows = feats.where(F.col("role") == "train")
    classes = m.classes_of(train_rows)
    if not classes:
        raise NoTrainingSamples(f"iteration {iteration_id} has no usable training samples")
    model = m.fit(train_rows, classes, max_iter)
    folder = m.iteration_model_folder(model_root or workspace(spark), iteration_id, cat.root)
    m.save(model, spark, folder)
    verify = m.predict(model, feats.where(F.col("role") == "verify"))
    return model, verify


def model_for(spark: SparkSession, cat: Catalog, iteration_id: int, model_root: str | None = None) -> m.TrainedModel:
    """The iteration's saved model; trained and saved first when there is none yet."""
    folder = m.iteration_model_folder(model_root or workspace(spark), iteration_id, cat.root)
    if m.exists(spark, folder):
        return m.load(spark, folder)
    model, _ = train(spark, cat, iteration_id, model_root)
    return model


def train_classifier(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Fit one iteration's classifier and predict every verification sample."""
    _, verify = train(spark, read_catalog(spark, root), iteration_id)
    return verify.select("class_id", "sample_name", "predicted_class")


def evaluate_classifier(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Predicted against expected class for every verification sample of a trained iteration."""
    cat = read_catalog(spark, root)
    model = model_for(spark, cat, iteration_id)
    feats = _features(spark, cat, iteration_id).where(F.col("role") == "verify")
    return m.predict(model, feats).select(
        F.lit(iteration_id).cast("long").alias("iteration_id"), "class_id", "sample_name", "origin",
        F.col("recording").alias("file_name"), F.col("clip_offset").alias("offset"), "predicted_class",
        (F.col("class_id") == F.col("predicted_class")).alias("correct"))


def errors_from_predictions(predictions: DataFrame, iteration_id: int) -> DataFrame:
    """Misclassified clips traced back to recording and offset; uploads give no error rows."""
    return (predictions.where((F.col("origin") == "clip") & (F.col("class_id") != F.col("predicted_class")))
            .select(F.lit(iteration_id).cast("long").alias("iteration_id"),
                    F.col("recording").alias("file_name"), F.col("clip_offset").alias("offset"),
                    F.col("class_id").cast("int").alias("should_be_id"),
                    F.col("predicted_class").cast("int").alias("came_out_id")))


def training_errors_from_predictions(spark: SparkSession, root: str,
                                     iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Misclassified training clips of a new training run, from its own predictions."""
    _, verify = train(spark, read_catalog(spark, root), iteration_id)
    return errors_from_predictions(verify, iteration_id)


def train_and_evaluate(spark: SparkSession, cat: Catalog, iteration_id: int) -> tuple[DataFrame, DataFrame]:
    """Train and save the iteration's model; its training errors, and one row ``iteration_id, mistakes, total, accuracy``."""
    verify = materialize(train(spark, cat, iteration_id)[1])
    summary = verify.agg(F.count_if(F.col("class_id") != F.col("predicted_class")).alias("mistakes"),
                         F.count(F.lit(1)).alias("total")).select(
        F.lit(iteration_id).cast("long").alias("iteration_id"), "mistakes", "total",
        percent_two_decimals("mistakes", "total").alias("accuracy"))
    return errors_from_predictions(verify, iteration_id), summary


def earlier_errors(spark: SparkSession, previous_path: str | None) -> DataFrame:
    """The ``training_errors`` of an earlier results folder, or none."""
    if previous_path is None:
        return spark.createDataFrame([], sinks.TRAINING_ERRORS)
    return sinks.read_result(spark, f"{previous_path}/training_errors", sinks.TRAINING_ERRORS)


def train_iteration(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION, results_path: str | None = None,
                    previous_path: str | None = None) -> DataFrame:
    """Whole training job: fit, evaluate, replace the iteration's training errors, set its accuracy.

    ``training_errors``, with other iterations' rows from ``previous_path``, and
    ``model_iterations`` are written together to the new folder ``results_path``.
    Returns one row: ``iteration_id, mistakes, total, accuracy, model_path``.
    """
    cat = read_catalog(spark, root)
    errors, summary = train_and_evaluate(spark, cat, iteration_id)
    sinks.write_together(results_path or sinks.new_table_path(spark, "training_results"),
                         training_errors=sinks.replace_iterations(earlier_errors(spark, previous_path), errors, summary),
                         model_iterations=set_accuracy(cat.iterations, summary))
    folder = m.iteration_model_folder(workspace(spark), iteration_id, cat.root)
    return summary.withColumn("model_path", F.lit(folder))


def model_roundtrip(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Save a model, load it back, and score the iteration's windows with both copies.

    Rows: ``file_name, window_idx, label_id, probability, reloaded_probability, same``.
    """
    cat = read_catalog(spark, root)
    model, _ = train(spark, cat, iteration_id)
    folder = m.iteration_model_folder(workspace(spark), iteration_id, cat.root)
    loaded = m.load(spark, folder)
    windows = materialize(_windows(cat, iteration_id))
    a = m.score_windows(model, windows)
    b = m.score_windows(loaded, windows).withColumnRenamed("probability", "reloaded_probability")
    return a.join(b, ["file_name", "window_idx", "offset", "label_id"]).select(
        "file_name", "window_idx", "label_id", "probability", "reloaded_probability",
        (F.abs(F.col("probability") - F.col("reloaded_probability")) <= F.lit(1e-6)).alias("same"))


def _windows(cat: Catalog, iteration_id: int, recordings_root: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Windows of the iteration's recordings, from files below ``recordings_root`` where given."""
    if recordings_root:
        files = cat_ops.iteration_recordings(cat, iteration_id).where(F.col("path").isNotNull())
        return recordings.read_windows(recordings.catalogued_formats(files, recordings_root), recordings_root, num_partitions=num_partitions)
    windows = audio.windows(iteration_audio(cat, iteration_id), with_bytes=True, lake_files=cat.lake_files)
    return windows.repartition(num_partitions) if num_partitions else windows


def score_windows(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """One probability per class for every 4 s window of an iteration's recordings."""
    cat = read_catalog(spark, root)
    return m.score_windows(model_for(spark, cat, iteration_id), _windows(cat, iteration_id))


def classify_files(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION,
                   staged_path: str | None = None, num_partitions: int | None = None, recordings_root: str | None = None) -> DataFrame:
    """Score every window of each recording and stage one score string per file.

    Recordings that cannot be decoded, or hold no frames, stage ``[]``.  The
    staged table is written (so a threshold can change without inference) and
    read back.  Windows are dealt out evenly to ``num_partitions`` tasks.  With
    ``recordings_root`` the recordings are read as files, and only their audio.
    """
    cat = read_catalog(spark, root)
    model = model_for(spark, cat, iteration_id)
    recs = cat_ops.iteration_recordings(cat, iteration_id)
    windows = _windows(cat, iteration_id, recordings_root, num_partitions)
    scored = m.score_windows(model, windows).withColumn("iteration_id", F.lit(iteration_id).cast("long"))
    per_file = scores.scores_to_json(scored)
    staged = (recs.select(F.lit(iteration_id).cast("long").alias("iteration_id"), "file_name", "path",
                          file_uri("path", "file_name").alias("name"))
              .join(per_file, ["iteration_id", "file_name"], "left")
              .select("iteration_id", "file_name", "path", "name",
                      F.coalesce("results_json", F.lit("[]")).alias("results_json")))
    path = staged_path or os.path.join(sinks.new_table_path(spark, "staged_scores"),
                                       f"iteration_id={int(iteration_id)}")
    staged.drop("iteration_id").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(F.lit(iteration_id).cast("long").alias("iteration_id"), "file_name",
                                           "path", "name", "results_json")


def detect_iteration(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION,
                     threshold: float = scores.DEFAULT_THRESHOLD, outputs_path: str | None = None) -> DataFrame:
    """Flagship: score every window of the iteration's recordings and keep scores at or above the threshold.

    Runs inference once into the staged table, then loads the detections from
    it into ``model_outputs`` (appending) and returns them.
    """
    staged = classify_files(spark, root, iteration_id)
    det = scores.detect_from_staged_scores(staged, iteration_id, threshold)
    path = outputs_path or sinks.new_table_path(spark, "model_outputs")
    sinks.append_detections(det, path)
    return sinks.read_detections(spark, path).where(F.col("iteration_id") == F.lit(iteration_id))


def refresh_staged_scores(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION, staged_path: str | None = None,
                          refreshed_path: str | None = None) -> DataFrame:
    """Bring an iteration's staged scores up to date, running the model only on recordings that need it.

    Scores are kept if the recording still has its path and its file hasn't changed
    since they were made.  ``staged_path`` is the table to start from, by default the
    catalog's; the new one, other iterations' rows included, goes to the new folder
    ``refreshed_path``.  It remembers in ``scored_file`` which state of a file was scored.
    Rows: ``file_name, path, action`` ('kept' or 'scored')``, windows, results_json``.
    """
    cat = read_catalog(spark, root)
    staged = spark.read.parquet(staged_path) if staged_path else cat.staged_scores.withColumn("scored_file", F.lit(None).cast("timestamp_ntz"))
    mine = F.col("iteration_id") == F.lit(iteration_id)
    updated = F.broadcast(cat.iterations.where(F.col("id") == F.lit(iteration_id)).select("updated"))
    files = cat.lake_files.select("path", F.col("name").alias("file_name"), F.col("modified"))
    wanted = cat_ops.iteration_recordings(cat, iteration_id).where(F.col("path").isNotNull()).join(files, ["path", "file_name"], "left")
    missing = F.raise_error(F.concat(F.lit("catalogued file missing from the file store: "), F.col("name"))).cast("timestamp_ntz")
    earlier = staged.where(mine).select("path", "file_name", "results_json", "scored_file").dropDuplicates(["path", "file_name"])
    known = F.expr("json_array_length(results_json) is not null")
    unchanged = F.when(F.col("scored_file").isNull(), F.col("modified") <= F.col("updated")).otherwise(F.col("scored_file") == F.col("modified"))
    found = materialize(wanted.withColumn("modified", F.coalesce("modified", missing)).join(earlier, ["path", "file_name"], "left").join(updated)
                        .withColumn("action", F.when(known & unchanged, "kept").otherwise("scored")).drop("updated", "scored_file"))
    rest = found.where("action = 'scored'").drop("results_json")
    result = found.where("action = 'kept'")
    if not rest.isEmpty():
        windows = audio.windows(audio.read_recordings(rest.select("file_name", "path"), cat.lake_files), with_bytes=True, lake_files=cat.lake_files)
        scored = scores.scores_to_json(m.score_windows(model_for(spark, cat, iteration_id), windows), ("file_name",))
        result = result.unionByName(rest.join(scored, "file_name", "left").withColumn("results_json", F.coalesce("results_json", F.lit("[]"))))
    result = materialize(result)
    columns = ["iteration_id", "file_name", "path", "name", "results_json", "scored_file"]
    rows = result.select(F.lit(iteration_id).cast("long").alias("iteration_id"), "*", F.col("modified").alias("scored_file")).select(columns)
    sinks.write_snapshot(staged.where(~mine).select(columns).unionByName(rows), refreshed_path or sinks.new_table_path(spark, "staged_scores"))
    return result.select("file_name", "path", "action", F.expr("json_array_length(results_json)").cast("long").alias("windows"), "results_json")


FOLDS = 5

# Penalties of the classifiers that compete with always predicting the most frequent class.
CANDIDATES = (0.02, 0.07, 0.3)

FITS_AT_ONCE = 4

# With a penalty like this only the classes' frequencies are learned.
FREQUENCIES_ONLY = 1e6


def recording_folds(samples: DataFrame, folds: int = FOLDS, buckets: int = 1024) -> DataFrame:
    """Add ``fold``: samples of one recording share theirs, each upload stands alone, and folds are used evenly.

    Recordings are numbered in the order of a hash, one bucket of it at a time.
    """
    own = F.when(F.col("origin") == "clip", F.concat(F.lit("clip/"), F.col("recording"))).otherwise(
        F.concat_ws("/", F.lit("upload"), F.col("class_id"), F.col("sample_name")))
    keyed = samples.withColumn("_group", own)
    groups = keyed.select("_group").distinct().withColumn("_hash", F.xxhash64("_group")).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.groupBy("_bucket").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("_hash", "_group")) - 1 + F.col("_before")
    numbered = groups.join(starts, "_bucket").select("_group", (place % folds).cast("int").alias("fold"))
    return keyed.join(numbered, "_group").drop("_group")


def cross_validate_classifier(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION,
                              candidates: tuple[float, ...] = CANDIDATES) -> DataFrame:
    """Choose the iteration's classifier by its predictions for recordings it has never heard, and save it.

    Setting 0 always predicts the most frequent class, the others are classifiers
    with the penalties ``candidates``.  One row per setting and sample.
    """
    cat = read_catalog(spark, root)
    samples = materialize(recording_folds(materialize(m.sample_features(uploads.training_set(cat, iteration_id), cat.lake_files))))
    used = [row[0] for row in samples.select("fold").distinct().orderBy("fold").collect()]

    def predictions(task: tuple[int, int]) -> DataFrame:
        fold, setting = task
        others, held = samples.where(F.col("fold") != fold), samples.where(F.col("fold") == fold)
        frequent = others.groupBy("class_id").count().orderBy(F.desc("count"), "class_id").first()
        predicted = F.lit(frequent and frequent["class_id"])
        if setting and frequent:
            held = m.predict(m.fit(others, m.classes_of(others), regularisation=candidates[setting - 1]), held)
            predicted = F.col("predicted_class")
        return held.select(F.lit(setting).alias("setting"), "class_id", "sample_name", "fold", predicted.cast("long").alias("predicted_class"))

    # Each fit is a row of small jobs, so several run side by side.
    with ThreadPool(FITS_AT_ONCE) as pool:
        parts = pool.map(predictions, [(fold, setting) for fold in used or [0] for setting in range(len(candidates) + 1)])
    results = parts[0]
    for part in parts[1:]:
        results = results.unionByName(part)
    results = materialize(results)
    right = F.count_if(F.col("class_id") == F.col("predicted_class"))
    best = results.groupBy("setting").agg(right.alias("right")).orderBy(F.desc("right"), "setting").first()
    if best is None:
        return results.withColumn("chosen", F.lit(False))
    chosen = m.fit(samples, m.classes_of(samples), regularisation=(FREQUENCIES_ONLY, *candidates)[best["setting"]])
    m.save(chosen, spark, m.iteration_model_folder(workspace(spark), iteration_id, cat.root))
    return results.withColumn("chosen", F.col("setting") == best["setting"])
