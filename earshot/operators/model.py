"""Sound classifier: features of training samples, MLlib training, scoring and storage.

The model is a regularised multinomial regression over the mean level of each of a
window's 96 mel bands, less the mean of all, so that loud and soft recordings of one sound
look alike.  MLlib's class indices are not label ids, so the class list is saved
with the model and every prediction is mapped back through it.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import signal
from earshot.operators import audio

FEATURES = 2 * signal.N_MELS
MAX_ITER = 80

# Penalty on large weights.  Cross-validation by recording found this range to serve best.
REGULARISATION = 0.07

ROWS_PER_TASK = 2000


@dataclass
class TrainedModel:
    pipeline: PipelineModel
    classes: list[int]
    clip_secs: float = signal.CLIP_SECS
    target_rate: int = signal.TARGET_RATE
    n_mels: int = signal.N_MELS

    def class_array(self) -> F.Column:
        return F.array(*[F.lit(int(c)).cast("long") for c in self.classes])


def sample_audio(training_set: DataFrame, lake_files: DataFrame, clip_secs: float = signal.CLIP_SECS) -> DataFrame:
    """Cut audio for every training sample: clips at their offset, uploads from their start."""
    req = training_set.select(
        "class_id", "sample_name", "origin",
        F.coalesce("file_name", "sample_name").alias("file_name"),
        F.coalesce("offset", F.lit(0.0)).alias("offset"), "path",
        F.col("file_name").alias("recording"), F.col("offset").alias("clip_offset"))
    return audio.clips(req, lake_files, clip_secs)


def to_vector(values: F.Column) -> F.Column:
    """An MLlib vector from an array column; null stays null."""
    return F.when(values.isNotNull(), array_to_vector(values))


def sample_features(training_set: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Feature vectors of the usable samples; empty, failed or undecodable clips are left out."""
    # Only audio is tested: a condition on the features would compute them twice, by two Python workers a task.
    usable = F.col("error").isNull() & (F.col("frames") > 0) & F.col("pcm").isNotNull()
    return sample_audio(training_set, lake_files).where(usable).select(
        "class_id", "sample_name", "origin", "recording", "clip_offset",
        to_vector(audio.features_pcm("pcm", "channels", "sample_rate")).alias("features"))


def _with_inputs(rows: DataFrame) -> DataFrame:
    """Add ``inputs``, the band means relative to their own mean, from ``features``."""
    means = F.slice(vector_to_array("features"), 1, signal.N_MELS)
    level = F.aggregate("_means", F.lit(0.0), lambda total, x: total + x) / signal.N_MELS
    return rows.withColumn("_means", means).withColumn("inputs", array_to_vector(F.transform("_means", lambda x: x - level))).drop("_means")


def fit(train: DataFrame, classes: list[int], max_iter: int = MAX_ITER, regularisation: float = REGULARISATION) -> TrainedModel:
    """Fit the classifier on ``class_id``/``features`` rows."""
    idx = (F.array_position(F.array(*[F.lit(int(c)).cast("long") for c in classes]), F.col("class_id")) - 1)
    # Every pass runs one task a partition, so small training sets go into few.
    parts = -(-train.count() // ROWS_PER_TASK)
    data = _with_inputs(train).select(idx.cast("double").alias("label"), "inputs").coalesce(max(1, parts))
    pipe = Pipeline(stages=[LogisticRegression(featuresCol="inputs", labelCol="label", family="multinomial", maxIter=max_iter,
                                               regParam=regularisation, standardization=False)])
    return TrainedModel(pipe.fit(data), [int(c) for c in classes])


def predict(model: TrainedModel, features: DataFrame) -> DataFrame:
    """Add ``predicted_class`` (a label id) and ``probabilities`` (one per class, in class order)."""
    out = model.pipeline.transform(_with_inputs(features))
    return out.select(*features.columns,
                      F.element_at(model.class_array(), F.col("prediction").cast("int") + 1).alias("predicted_class"),
                      vector_to_array("probability", "float32").alias("probabilities")).drop("features")


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Saved versions under an iteration's model folder, oldest first."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    done = [n for n in names if n.startswith("v") and fs.exists(_fs(spark, os.path.join(folder, n, "meta"))[1])]
    return sorted(done)


def save(model: TrainedModel, spark: SparkSession, folder: str) -> str:
    """Store the pipeline with its class list and signal settings as a new version; returns its folder.

    Earlier versions are kept; ``load`` reads the newest complete one.
    """
    version = os.path.join(folder, f"v{time.time_ns():020d}")
    model.pipeline.write().save(os.path.join(version, "pipeline"))
    meta = {"classes": model.classes, "clip_secs": model.clip_secs, "target_rate": model.target_rate,
            "n_mels": model.n_mels}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(os.path.join(version, "meta"))
    return version


def load(spark: SparkSession, folder: str) -> TrainedModel:
    """Load the newest model stored by ``save`` under ``folder``."""
    version = os.path.join(folder, _versions(spark, folder)[-1])
    meta = json.loads(spark.read.text(os.path.join(version, "meta")).first()[0])
    return TrainedModel(PipelineModel.load(os.path.join(version, "pipeline")), [int(c) for c in meta["classes"]],
                        meta["clip_secs"], meta["target_rate"], meta["n_mels"])


def exists(spark: SparkSession, folder: str) -> bool:
    return bool(_versions(spark, folder))


def window_features(windows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``file_name, window_idx, offset, is_full, features``: the model input of each full window.

    Windows that are not full keep a null vector; they are never scored.
    """
    vec = to_vector(audio.features_pcm("pcm", "channels", "sample_rate"))
    return windows.select(*keep, "file_name", "window_idx", "offset", "is_full",
                          F.when(F.col("is_full"), vec).alias("features"))


def score_features(model: TrainedModel, features: DataFrame) -> DataFrame:
    """One probability per class for every window; windows that are not full score 0.0 for every class."""
    full = features.where("is_full").select("file_name", "window_idx", "offset", "features")
    scored = predict(model, full).select(
        "file_name", "window_idx", "offset",
        F.arrays_zip(model.class_array().alias("label_id"), F.col("probabilities").alias("probability"))
        .alias("s"))
    zeros = features.where(~F.col("is_full")).select(
        "file_name", "window_idx", "offset",
        F.arrays_zip(model.class_array().alias("label_id"),
                     F.array_repeat(F.lit(0.0).cast("float"), len(model.classes)).alias("probability")).alias("s"))
    both = scored.unionByName(zeros)
    return both.select("file_name", "window_idx", "offset", F.inline("s")).select(
        "file_name", "window_idx", "offset", F.col("label_id").cast("int").alias("label_id"),
        F.col("probability").cast("float").alias("probability"))


def score_windows(model: TrainedModel, windows: DataFrame) -> DataFrame:
    """One probability per class for every window of ``windows`` (with ``pcm``, ``channels``, ``sample_rate``)."""
    return score_features(model, window_features(windows))


def classes_of(train: DataFrame) -> list[int]:
    """The sorted class ids present among training rows (a handful of values)."""
    return sorted(int(r[0]) for r in train.select("class_id").distinct().collect())


def iteration_model_folder(root: str, iteration_id: int, catalog: str = "") -> str:
    """``<root>/models/<key>/iteration=<id>``: models of different catalogs or feature layouts never mix."""
    layout = f"{catalog.rstrip('/')}|features={FEATURES}|relative band means"
    key = hashlib.sha1(layout.encode("utf-8")).hexdigest()[:12]
    return os.path.join(root, "models", key, f"iteration={int(iteration_id)}")
