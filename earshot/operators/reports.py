"""Evaluation reports kept in the file store, and the results read from them.

A report is ``/iterations/<id>/eval.txt``.  Its mistake lines look like
``Test/4/5-rec.wav-8.25.wav.npz   : should be 4 but came out as 2`` and its
summary line like ``Found 3 total mistakes out of 32``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import REPORTS_ROOT, percent_two_decimals, report_iteration

# A mistake entry: '/' label '-' FILE '.wav-' OFFSET '.wav.npz', spaces, ': should be ' A ' but came out as ' B.
# FILE is greedy within one line, so it is the longest text that lets the entry match.
MISTAKE_PATTERN = (r"/[0-9]+-([^\r\n]*)\.wav-([0-9]+\.[0-9]+)\.wav\.npz *: should be ([0-9]*)"
                   r" but came out as ([0-9]*)")
# The summary line; its first occurrence counts.
SUMMARY_PATTERN = r"Found ([0-9]*) total mistakes out of ([0-9]*)"


def read_eval_reports(lake_files: DataFrame) -> DataFrame:
    """``iteration_id, text``: every report decoded as UTF-8, unchanged."""
    reports = lake_files.where(F.col("path").startswith(REPORTS_ROOT + "/") & (F.col("name") == "eval.txt"))
    return (reports.select(report_iteration("path", "name").alias("iteration_id"),
                           F.decode("content", "UTF-8").alias("text"))
            .where(F.col("iteration_id").isNotNull()))


def parse_training_errors(reports: DataFrame) -> DataFrame:
    """Every mistake entry: ``iteration_id, file_name, offset, should_be_id, came_out_id``."""
    entries = reports.select("iteration_id", F.explode(
        F.regexp_extract_all("text", F.lit(MISTAKE_PATTERN), 0)).alias("entry"))

    def part(i: int) -> F.Column:
        return F.regexp_extract("entry", MISTAKE_PATTERN, i)

    return entries.select(
        "iteration_id",
        F.concat(part(1), F.lit(".wav")).alias("file_name"),
        part(2).try_cast("double").alias("offset"),
        part(3).try_cast("int").alias("should_be_id"),
        part(4).try_cast("int").alias("came_out_id"))


def _summary(reports: DataFrame) -> DataFrame:
    has = F.col("text").rlike(SUMMARY_PATTERN)
    m = F.regexp_extract("text", SUMMARY_PATTERN, 1)
    n = F.regexp_extract("text", SUMMARY_PATTERN, 2)
    return reports.select("iteration_id",
                          F.when(has, m.try_cast("long")).alias("m"),
                          F.when(has, n.try_cast("long")).alias("n"))


def parse_eval_summary(reports: DataFrame) -> DataFrame:
    """``iteration_id, mistakes, total`` from the first summary line; both null when absent or incomplete."""
    s = _summary(reports)
    ok = F.col("m").isNotNull() & F.col("n").isNotNull()
    return s.select("iteration_id", F.when(ok, F.col("m")).alias("mistakes"),
                    F.when(ok, F.col("n")).alias("total"))


def iteration_accuracy(reports: DataFrame) -> DataFrame:
    """``iteration_id, mistakes, total, accuracy``: percentage rounded half up to two decimals."""
    s = _summary(reports)
    return s.select("iteration_id", F.col("m").alias("mistakes"), F.col("n").alias("total"),
                    percent_two_decimals("m", "n").alias("accuracy"))


def report_confusion(errors: DataFrame) -> DataFrame:
    """Per iteration: how often each expected class came out as each other class."""
    return (errors.where(F.col("should_be_id").isNotNull() & F.col("came_out_id").isNotNull())
            .groupBy("iteration_id", "should_be_id", "came_out_id")
            .agg(F.count(F.lit(1)).alias("mistakes"), F.countDistinct("file_name").alias("files")))


def errors_by_station(errors: DataFrame, iterations: DataFrame, stations: DataFrame) -> DataFrame:
    """Reported mistakes per iteration and station; entries reaching no station count under null.

    ``iterations`` holds ``iteration_id, project_id``; ``stations`` holds
    ``file_name, project_id, station_id``.
    """
    placed = errors.join(iterations.select("iteration_id", "project_id"), "iteration_id", "left")
    located = placed.join(stations, ["file_name", "project_id"], "left")
    return located.groupBy("iteration_id", "station_id").agg(
        F.count(F.lit(1)).alias("mistakes"), F.countDistinct("file_name").alias("files"))
