"""Jobs over staged scores and evaluation reports: no audio is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import catalog as cat_ops
from earshot.operators import reports, scores
from earshot.operators.iterations import set_accuracy
from earshot.plans.defaults import EXAMPLE_ITERATION
from earshot.sources import sinks
from earshot.sources.catalog import read_catalog


def parse_staged_scores(spark: SparkSession, root: str) -> DataFrame:
    """Staged score strings as typed nested columns."""
    return scores.parse_staged_scores(read_catalog(spark, root).staged_scores)


def explode_staged_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per staged file, window and label score."""
    return scores.explode_staged_scores(read_catalog(spark, root).staged_scores)


def empty_score_files(spark: SparkSession, root: str) -> DataFrame:
    """Staged files with no windows."""
    return scores.empty_score_files(read_catalog(spark, root).staged_scores)


def label_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Windows, mean probability and detections per iteration and label."""
    return scores.label_score_summary(explode_staged_scores(spark, root))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Detections per label at thresholds 0.1 to 0.9."""
    return scores.threshold_sweep(explode_staged_scores(spark, root))


def approx_probability_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of probabilities per iteration and label."""
    return scores.approx_probability_quantiles(explode_staged_scores(spark, root))


def scores_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Score strings rebuilt from flat window scores."""
    return scores.scores_to_json(explode_staged_scores(spark, root))


def detect_from_staged_scores(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION,
                              threshold: float = scores.DEFAULT_THRESHOLD,
                              duration: float = scores.DEFAULT_DURATION, outputs_path: str | None = None,
                              replaced_path: str | None = None) -> DataFrame:
    """Detection rows of one iteration from its staged scores, also loaded into ``model_outputs``.

    They are appended to the table at ``outputs_path`` (a new one by default).  With
    ``replaced_path`` that table stays as it is, and a new one there has them in place
    of the iteration's earlier rows.
    """
    staged = read_catalog(spark, root).staged_scores
    found = scores.detect_from_staged_scores(staged, iteration_id, threshold, duration)
    path = outputs_path or sinks.new_table_path(spark, "model_outputs")
    if replaced_path:
        mine = spark.createDataFrame([(iteration_id,)], "iteration_id long")
        sinks.write_snapshot(sinks.replace_iterations(sinks.read_detections(spark, path), found, mine), replaced_path)
    else:
        sinks.append_detections(found, path)
    return found


def detections_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Detections of each label at each station, every staged iteration."""
    cat = read_catalog(spark, root)
    det = scores.detect_from_staged_scores(cat.staged_scores, None)
    its = cat_ops.iteration_project(cat).select("iteration_id", "project_id")
    stations = cat_ops.station_files(cat)
    return (det.join(its, "iteration_id").join(stations, ["file_name", "project_id"])
            .groupBy("iteration_id", "station_id", "label_id")
            .agg(F.count(F.lit(1)).alias("detections"), F.countDistinct("file_name").alias("files")))


def read_eval_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every iteration's evaluation report text."""
    return reports.read_eval_reports(read_catalog(spark, root).lake_files)


def parse_training_errors(spark: SparkSession, root: str) -> DataFrame:
    """Misclassified clips listed in the evaluation reports."""
    return reports.parse_training_errors(read_eval_reports(spark, root))


def parse_eval_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mistake and sample totals of every report."""
    return reports.parse_eval_summary(read_eval_reports(spark, root))


def iteration_accuracy(spark: SparkSession, root: str, iterations_path: str | None = None) -> DataFrame:
    """Verification accuracy of every reported iteration, also set in a new ``model_iterations`` table."""
    cat = read_catalog(spark, root)
    accuracy = reports.iteration_accuracy(reports.read_eval_reports(cat.lake_files))
    sinks.write_snapshot(set_accuracy(cat.iterations, accuracy),
                         iterations_path or sinks.new_table_path(spark, "model_iterations"))
    return accuracy


def report_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Expected against predicted class counts from the reports' mistake lines."""
    return reports.report_confusion(parse_training_errors(spark, root))


def training_errors_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Reported training errors per iteration and station."""
    cat = read_catalog(spark, root)
    errors = reports.parse_training_errors(reports.read_eval_reports(cat.lake_files))
    return reports.errors_by_station(errors, cat_ops.iteration_project(cat), cat_ops.station_files(cat))


# Recorder file names carry the recording start: ``<serial>_<YYYYMMDD>_<HHMMSS>.<suffix>``.
START_PATTERN = r"_([0-9]{8}_[0-9]{6})\.[^.]*$"


def recording_start(file_name: str | F.Column = "file_name") -> F.Column:
    """Recording start (UTC) parsed from a recorder file name; null when the name carries none."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    stamp = F.regexp_extract(c, START_PATTERN, 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz"))


def detection_timeline(spark: SparkSession, root: str, threshold: float = scores.DEFAULT_THRESHOLD) -> DataFrame:
    """Detections per iteration, station, label and UTC day of the detected sound.

    A detection's time is its recording's start (from the file name) plus the
    window offset; detections of recordings whose name carries no start count
    under a null day.  Stations are found as for the per-station summary.
    """
    cat = read_catalog(spark, root)
    det = scores.detect_from_staged_scores(cat.staged_scores, None, threshold)
    its = cat_ops.iteration_project(cat).select("iteration_id", "project_id")
    stations = cat_ops.station_files(cat)
    at = recording_start() + F.make_dt_interval(secs=F.col("offset").cast("decimal(18,6)"))
    return (det.join(its, "iteration_id").join(stations, ["file_name", "project_id"])
            .withColumn("day", F.to_date(at))
            .groupBy("iteration_id", "station_id", "label_id", "day")
            .agg(F.count(F.lit(1)).alias("detections"), F.countDistinct("file_name").alias("files")))
