"""Scheduler table operations and result loads that rewrite stored tables."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import iterations as it_ops
from earshot.operators import reports, scores
from earshot.plans import model
from earshot.plans.defaults import EXAMPLE_ITERATION, EXAMPLE_NOW
from earshot.plans.staged import detect_from_staged_scores as load_detections
from earshot.sources import sinks
from earshot.sources.catalog import read_catalog


T = TypeVar("T")


def _now(now: dt.datetime | None) -> dt.datetime:
    return now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def next_iteration(spark: SparkSession, root: str) -> DataFrame:
    """The iteration the scheduler should run next (may be no row)."""
    return it_ops.next_iteration(read_catalog(spark, root).iterations)


def start_next_iteration(spark: SparkSession, root: str, now: dt.datetime | None = None, snapshot: str | None = None,
                         launch: Callable[[int, str], None] | None = None) -> DataFrame:
    """Mark the next ready iteration training or running, write the new table, then launch its job.

    ``launch`` gets the iteration and its new status; by default the job runs here,
    before this returns, and a failure is logged.  Returns the new table, which is
    written to ``snapshot`` before the job begins.
    """
    iterations = read_catalog(spark, root).iterations
    picked = it_ops.next_iteration(iterations).collect()
    path = snapshot or sinks.new_table_path(spark, "model_iterations")
    sinks.write_snapshot(it_ops.start_next_iteration(iterations, _now(now)), path)
    if picked:
        job = launch or (lambda iteration_id, status: _attempt(lambda: _JOBS[status](spark, root, iteration_id), iteration_id))
        job(int(picked[0]["id"]), it_ops.ON_START[picked[0]["status"]])
    return spark.read.parquet(path)


_JOBS = {"training": model.train_iteration, "running": model.detect_iteration}


def _attempt(job: Callable[[], T], iteration_id: int) -> T | None:
    """The job's result, or None if it fails, which is logged."""
    try:
        return job()
    except Exception:
        logging.getLogger(__name__).exception("the job of iteration %s failed", iteration_id)
        return None


def finish_iteration(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION,
                     now: dt.datetime | None = None) -> DataFrame:
    """Mark a succeeded iteration trained or finished; returns the new table."""
    return it_ops.finish_iteration(read_catalog(spark, root).iterations, iteration_id, _now(now))


def store_training_report(spark: SparkSession, root: str, results_path: str | None = None,
                          previous_path: str | None = None) -> DataFrame:
    """Load every report: replace each reported iteration's training errors and set its accuracy.

    Both tables, with other iterations' errors from ``previous_path``, are written
    together to the new folder ``results_path``; the result is the parsed error rows of all reports.
    """
    cat = read_catalog(spark, root)
    texts = reports.read_eval_reports(cat.lake_files)
    errors = reports.parse_training_errors(texts)
    sinks.write_together(results_path or sinks.new_table_path(spark, "training_results"),
                         training_errors=sinks.replace_iterations(model.earlier_errors(spark, previous_path), errors, texts),
                         model_iterations=it_ops.set_accuracy(cat.iterations, reports.iteration_accuracy(texts)))
    return errors


def replace_detections(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION, threshold: float = 0.25,
                       outputs_path: str | None = None, replaced_path: str | None = None) -> DataFrame:
    """Rerun one iteration's detection load in replace mode over an appended history.

    The table at ``outputs_path`` first holds every staged iteration at 0.5, with
    ``iteration_id`` loaded twice as a rerun in append mode leaves it; the table at
    ``replaced_path`` then has the iteration at ``threshold`` instead.
    """
    staged = read_catalog(spark, root).staged_scores
    path = outputs_path or sinks.new_table_path(spark, "model_outputs")
    sinks.append_detections(scores.detect_from_staged_scores(staged, None), path)
    sinks.append_detections(scores.detect_from_staged_scores(staged, iteration_id), path)
    target = replaced_path or sinks.new_table_path(spark, "model_outputs")
    load_detections(spark, root, iteration_id, threshold, outputs_path=path, replaced_path=target)
    return sinks.read_detections(spark, target)


def run_next_iteration(spark: SparkSession, root: str, results_path: str | None = None, now: dt.datetime = EXAMPLE_NOW,
                       previous_path: str | None = None, outputs_path: str | None = None) -> DataFrame:
    """One scheduler step: start the next ready iteration, run its job, then mark it done.

    Below the new folder ``results_path`` the table goes to ``started`` before the job
    runs.  On success ``finished`` holds ``model_iterations``, with the iteration trained
    and its new accuracy, or finished, and ``training_errors``, in which a trained
    iteration's rows replace those of the last step's ``finished`` folder, ``previous_path``.
    Detections are appended to the table at ``outputs_path``.  A failed job is logged and leaves
    only ``started``.  Returns the last table written.
    """
    cat = read_catalog(spark, root)
    folder = results_path or sinks.new_table_path(spark, "scheduler")
    started: list[tuple[int, str]] = []
    table = start_next_iteration(spark, root, now, f"{folder}/started", lambda *job: started.append(job))
    if not started:
        return table
    (iteration_id, status), errors = started[0], model.earlier_errors(spark, previous_path)
    if status == "training":
        trained = _attempt(lambda: model.train_and_evaluate(spark, cat, iteration_id), iteration_id)
        if trained is None:
            return table
        table_after = it_ops.set_accuracy(table, trained[1])
        errors = sinks.replace_iterations(errors, trained[0], trained[1])
    elif _attempt(lambda: model.detect_iteration(spark, root, iteration_id, outputs_path=outputs_path), iteration_id) is None:
        return table
    else:
        table_after = table
    sinks.write_together(f"{folder}/finished", training_errors=errors,
                         model_iterations=it_ops.finish_iteration(table_after, iteration_id, now))
    return spark.read.parquet(f"{folder}/finished/model_iterations")
