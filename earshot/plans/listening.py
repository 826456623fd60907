"""Jobs that set detections beside each other and beside human labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import calibration, consensus, listening, similar
from earshot.operators import catalog as cat_ops
from earshot.operators.scores import explode_staged_scores
from earshot.sources.catalog import read_catalog


def sound_events(spark: SparkSession, root: str) -> DataFrame:
    """Sounds as people count them: detections in consecutive windows joined into events."""
    return listening.sound_events(explode_staged_scores(read_catalog(spark, root).staged_scores))


def compare_iterations(spark: SparkSession, root: str) -> DataFrame:
    """What changes when one model iteration replaces another of the same project, per label."""
    cat = read_catalog(spark, root)
    return listening.compare_iterations(explode_staged_scores(cat.staged_scores), cat.iterations, cat.ml_models)


def field_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Detections checked against what annotators heard in the same recordings, per class."""
    cat = read_catalog(spark, root)
    return listening.field_accuracy(explode_staged_scores(cat.staged_scores), cat.labeled_clips, cat.model_labels)


def labeling_queue(spark: SparkSession, root: str) -> DataFrame:
    """Where annotators should listen next: windows ordered by what a label there would teach."""
    cat = read_catalog(spark, root)
    return listening.labeling_queue(explode_staged_scores(cat.staged_scores), cat.labeled_clips)


def label_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each class's share among certain labels moved since its iteration was updated."""
    return cat_ops.label_drift(read_catalog(spark, root))


def calibrate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every staged score with the chance that annotators agree with it."""
    cat = read_catalog(spark, root)
    return calibration.calibrate_scores(explode_staged_scores(cat.staged_scores), cat.labeled_clips, cat.model_labels, cat.iterations)


def consensus_labels(spark: SparkSession, root: str) -> DataFrame:
    """One label per labelled spot, with the support that annotators give it."""
    return consensus.consensus_labels(read_catalog(spark, root).labeled_clips)


def find_similar_sounds(spark: SparkSession, root: str) -> DataFrame:
    """For every label, the unlabelled places in all recordings that sound most like its examples."""
    cat = read_catalog(spark, root)
    files = cat.audio_files.where(F.col("name").isNotNull() & F.col("path").isNotNull()).groupBy(F.col("name").alias("file_name")).agg(
        F.min("path").alias("path"))
    return similar.find_similar_sounds(cat.labeled_clips, files, cat.lake_files)
