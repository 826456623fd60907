"""Extraction jobs: cut a clip at every labelled spot and write WAV sample trees.

The audio of each clip is cut in the JVM from the recording's bytes and
written by the executors; the manifest (one row per clip, error rows
included) is stored as a table and returned, so the files are written once
however often the result is read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.columns import clip_name
from earshot.operators import audio
from earshot.operators import catalog as cat_ops
from earshot.operators import scores, uploads
from earshot.plans.defaults import EXAMPLE_ITERATION, EXAMPLE_PROJECT
from earshot.session import workspace
from earshot.sources.catalog import read_catalog
from earshot.sources.wavtree import read_clips, write_files

MANIFEST_COLUMNS = ["label", "file_name", "offset", "path", "sample_name", "sample_rate", "channels", "frames",
                    "error"]


def _output_root(spark: SparkSession, output_root: str | None, kind: str) -> str:
    return output_root or os.path.join(workspace(spark), kind, uuid.uuid4().hex[:12])


def _cut_and_write(spark: SparkSession, spots: DataFrame, lake_files: DataFrame, output_root: str,
                   folder: F.Column, keys: list[str]) -> DataFrame:
    """Cut ``spots`` (``keys`` + ``file_name, offset, path``), write WAVs under ``folder``, return the manifest."""
    cut = audio.clips(spots, lake_files).withColumn("sample_name", clip_name("file_name", "offset"))
    target = F.concat(folder, F.lit("/Samples/"), F.col("label"), F.lit("/"), F.col("sample_name"))
    written = write_files(cut, output_root, target, F.col("pcm"), True, F.col("sample_rate"), F.col("channels"),
                          exclude=("pcm",))
    manifest_path = os.path.join(output_root, "_manifest")
    # A clip that could not be cut reports no format.
    ok = F.col("error").isNull()
    written = (written.withColumn("sample_rate", F.when(ok, F.col("sample_rate")))
               .withColumn("channels", F.when(ok, F.col("channels"))))
    written.select(*keys, *[c for c in MANIFEST_COLUMNS if c not in keys], "written_path") \
        .write.mode("errorifexists").parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def extract_project_clips(spark: SparkSession, root: str, project: str = EXAMPLE_PROJECT,
                          output_root: str | None = None) -> DataFrame:
    """Cut a 4 s clip at every distinct labelled spot of one project and write its WAV tree.

    Files go to ``<output_root>/<project>/Samples/<label>/<file>-<offset>.wav``.
    """
    cat = read_catalog(spark, root)
    spots = (cat_ops.project_clips(cat, project).groupBy("label", "file_name", "offset")
             .agg(F.min("path").alias("path")))
    out = _output_root(spark, output_root, "extracted")
    manifest = _cut_and_write(spark, spots, cat.lake_files, out, F.lit(project), ["label"])
    return manifest.select(*MANIFEST_COLUMNS)


def extract_all_projects(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Extraction for every project in one run; one WAV tree per project name."""
    cat = read_catalog(spark, root)
    spots = (cat_ops.all_project_clips(cat).groupBy("project_id", "label", "file_name", "offset")
             .agg(F.min("path").alias("path")))
    names = cat.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project"))
    out = _output_root(spark, output_root, "extracted")
    manifest = _cut_and_write(spark, spots.join(names, "project_id"), cat.lake_files, out, F.col("project"),
                              ["project_id", "label"])
    return manifest.select("project_id", *MANIFEST_COLUMNS)


def import_uploads(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION,
                   output_root: str | None = None) -> DataFrame:
    """Copy one iteration's WAV uploads unchanged into ``iterations/<id>/Samples/<class>/``."""
    cat = read_catalog(spark, root)
    rows = uploads.import_uploads(cat, iteration_id)
    out = _output_root(spark, output_root, "samples")
    target = F.concat(F.lit(f"iterations/{int(iteration_id)}/Samples/"), F.col("class_id").cast("string"),
                      F.lit("/"), F.col("name"))
    written = write_files(rows, out, target, F.col("content"), False)
    manifest_path = os.path.join(out, "_manifest")
    written.write.mode("errorifexists").parquet(manifest_path)
    return spark.read.parquet(manifest_path).select("class_id", "name", "label_id", "content")


def extract_detection_clips(staged_scores: DataFrame, recordings_root: str, output_root: str | None = None,
                            threshold: float = scores.DEFAULT_THRESHOLD) -> DataFrame:
    """Cut every detected sound out of recordings kept as files, so that annotators can listen to it.

    Recordings are read at ``<recordings_root>/<path>/<file_name>``; those without
    a detection stay unopened.  Clips go to
    ``<output_root>/<iteration>/<label>/<file>-<offset>.wav``.  One row per
    distinct iteration, label, file and offset, with its highest probability.
    """
    spark = staged_scores.sparkSession
    keys = ["iteration_id", "label_id", "file_name", "offset"]
    paths = staged_scores.select("iteration_id", "file_name", "path").distinct()
    spots = (scores.detect_from_staged_scores(staged_scores, None, threshold).groupBy(*keys)
             .agg(F.max("probability").alias("probability")).join(paths, ["iteration_id", "file_name"]))
    cut = read_clips(spots, recordings_root, audio.CLIP_SECS)
    out = _output_root(spark, output_root, "detected")
    target = F.concat_ws("/", "iteration_id", "label_id", clip_name("file_name", F.col("offset").cast("double")))
    written = write_files(cut, out, target, F.col("pcm"), True, F.col("sample_rate"), F.col("channels"), exclude=("pcm",))
    written.write.parquet(os.path.join(out, "_manifest"))
    return spark.read.parquet(os.path.join(out, "_manifest")).select(
        *keys, "probability", "sample_rate", "channels", "frames", "peak", "error")
