"""Streaming jobs run to completion over what has arrived, then read back from their sinks.

Each function starts the stream with an available-now trigger, waits for it,
and returns the sink table.  Passing the same ``state`` folder again resumes
from the stored progress instead of starting over.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.operators import audio
from earshot.operators import catalog as cat_ops
from earshot.operators import model as m
from earshot.operators import scores
from earshot.plans.model import NoTrainingSamples, model_for
from earshot.session import materialize, workspace
from earshot.sources import sinks
from earshot.sources.catalog import read_catalog
from earshot.streaming import jobs


# Recordings that a stream has scored, and the batch they came with.
SCORED = T.StructType([T.StructField("iteration_id", T.LongType()), T.StructField("file_name", T.StringType()),
                       T.StructField("batch", T.LongType())])


def _state(spark: SparkSession, state: str | None, kind: str) -> str:
    return state or os.path.join(workspace(spark), "streams", f"{kind}-{uuid.uuid4().hex[:12]}")


def stream_label_quarantine(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Quarantine arriving label rows that fail the catalog checks; pass the rest to the validated table."""
    cat = read_catalog(spark, root)
    folder = _state(spark, state, "label-quarantine")
    labels = jobs.stream_table(spark, root, "labeled_clips")
    checked = jobs.label_quarantine(labels, cat)
    targets = {
        "quarantine": (lambda b: b.where(F.size("reasons") > 0), os.path.join(folder, "quarantine")),
        "validated": (lambda b: b.where(F.size("reasons") == 0).drop("reasons"), os.path.join(folder, "validated")),
    }
    q = (checked.writeStream.foreachBatch(jobs.batch_folder_writer(targets))
         .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    # Folders are named after the micro-batch that wrote them; the id is not part of the rows.
    return sinks.read_result(spark, os.path.join(folder, "quarantine"), checked.schema)


def stream_clip_requests(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Keep the set of clips to extract per project up to date as labels arrive."""
    cat = read_catalog(spark, root)
    folder = _state(spark, state, "clip-requests")
    requests = jobs.clip_requests(jobs.stream_table(spark, root, "labeled_clips"), cat)
    jobs.run_to_files(requests, os.path.join(folder, "requests"), os.path.join(folder, "checkpoint")) \
        .awaitTermination()
    return sinks.read_result(spark, os.path.join(folder, "requests"), requests.schema)


def stream_upload_inventory(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Keep the inventory of uploaded label examples up to date as files land."""
    folder = _state(spark, state, "upload-inventory")
    inv = jobs.upload_inventory(jobs.stream_table(spark, root, "lake_files"))
    jobs.run_to_files(inv, os.path.join(folder, "inventory"), os.path.join(folder, "checkpoint")).awaitTermination()
    return sinks.read_result(spark, os.path.join(folder, "inventory"), inv.schema)


def stream_staged_to_detections(spark: SparkSession, root: str, state: str | None = None,
                                threshold: float = scores.DEFAULT_THRESHOLD) -> DataFrame:
    """Append detections of arriving staged score rows to model_outputs, exactly once."""
    folder = _state(spark, state, "staged-detections")
    det = jobs.staged_detections(jobs.stream_table(spark, root, "staged_scores"), threshold)
    jobs.run_to_files(det, os.path.join(folder, "model_outputs"), os.path.join(folder, "checkpoint"),
                      partition_by=["iteration_id"]).awaitTermination()
    return sinks.read_detections(spark, os.path.join(folder, "model_outputs"))


def stream_new_recording_detections(spark: SparkSession, root: str, state: str | None = None,
                                    threshold: float = scores.DEFAULT_THRESHOLD,
                                    statuses: tuple[str, ...] = ("running", "finished")) -> DataFrame:
    """Detect sounds in newly catalogued recordings for every running or finished iteration of their project.

    A recording is known by its name within an iteration, and scored once, however
    often and in whichever batches it is catalogued.  Each batch's recordings and
    detections are written under its id, so a replayed batch adds nothing.
    """
    cat = read_catalog(spark, root)
    folder = _state(spark, state, "new-recordings")
    out, scored_path = os.path.join(folder, "model_outputs"), os.path.join(folder, "recordings")
    its = cat_ops.iteration_project(cat).where(F.col("status").isin(*statuses)).select("iteration_id", "project_id")
    rec = cat_ops.recorder_projects(cat, known_projects=True)

    def detect_batch(batch, batch_id: int) -> None:
        rows = (batch.where(F.col("name").isNotNull() & F.col("path").isNotNull())
                .join(rec, batch["sn"] == rec["serial_number"])
                .select("project_id", F.col("name").alias("file_name"), "path")
                .join(its, "project_id").groupBy("iteration_id", "file_name").agg(F.min("path").alias("path")))
        earlier = sinks.read_result(spark, scored_path, SCORED).where(F.col("batch") != batch_id)
        rows = materialize(rows.join(earlier, ["iteration_id", "file_name"], "left_anti"))
        # Projects may have different recordings of one name, so a recording is told by its path too.
        recording = ("path", "file_name")
        win = audio.windows(audio.read_recordings(rows.select(*recording).distinct(), cat.lake_files), with_bytes=True,
                            lake_files=cat.lake_files, keep=("path",))
        # Each new recording is decoded and featurised once, whatever the number of iterations.
        feats = materialize(m.window_features(win, keep=("path",)))
        result = spark.createDataFrame([], scores.MODEL_OUTPUTS)
        for (iteration_id,) in rows.select("iteration_id").distinct().orderBy("iteration_id").collect():
            try:
                model = model_for(spark, cat, iteration_id)
            except NoTrainingSamples:
                # An iteration without any usable training sample has no model to score with.
                continue
            mine = rows.where(F.col("iteration_id") == F.lit(iteration_id)).select(*recording)
            scored = m.score_features(model, feats.join(mine, list(recording)))
            result = result.unionByName(scores.to_detections(scores.above_threshold(scored, threshold), iteration_id))
        sinks.write_batch(result, out, batch_id)
        sinks.write_batch(rows.select("iteration_id", "file_name"), scored_path, batch_id)

    q = (jobs.stream_table(spark, root, "audio_files").writeStream.foreachBatch(detect_batch)
         .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    return sinks.read_detections(spark, out)
