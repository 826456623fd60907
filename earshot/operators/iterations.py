"""Model iteration life cycle as table operations.

An iteration moves ``labeling → ready_to_train → training → trained →
ready_to_run → running → finished``.  Parquet tables have no keyed update, so
each change returns the whole new table, to be written as a new snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import READY_STATUSES

COLUMNS = ["id", "model_id", "updated", "description", "status", "accuracy"]

# Status changes when a job starts and when it succeeds.
ON_START = {"ready_to_train": "training", "ready_to_run": "running"}
ON_SUCCESS = {"training": "trained", "running": "finished"}


def next_iteration(iterations: DataFrame) -> DataFrame:
    """The least recently updated ready iteration (ties: smallest id); empty when none is ready."""
    return (iterations.where(F.col("status").isin(*READY_STATUSES))
            .orderBy("updated", "id").limit(1)
            .select("id", "model_id", "updated", "status"))


def _ts(now: dt.datetime) -> F.Column:
    return F.lit(now).cast("timestamp_ntz")


def _apply(iterations: DataFrame, chosen: F.Column, changes: dict[str, str], now: dt.datetime) -> DataFrame:
    new_status = F.col("status")
    mapped = None
    for old, new in changes.items():
        mapped = (F.when(F.col("status") == old, F.lit(new)) if mapped is None
                  else mapped.when(F.col("status") == old, F.lit(new)))
    change = chosen & F.col("status").isin(*changes)
    return iterations.select(
        "id", "model_id",
        F.when(change, _ts(now)).otherwise(F.col("updated")).alias("updated"),
        "description",
        F.when(change, mapped).otherwise(new_status).alias("status"),
        "accuracy")


def start_next_iteration(iterations: DataFrame, now: dt.datetime) -> DataFrame:
    """The whole table with the next ready iteration marked training or running at ``now``."""
    pick = next_iteration(iterations).select(F.col("id").alias("_pick"))
    marked = iterations.join(pick, iterations["id"] == pick["_pick"], "left")
    return _apply(marked, F.col("_pick").isNotNull(), ON_START, now).select(*COLUMNS)


def finish_iteration(iterations: DataFrame, iteration_id: int, now: dt.datetime) -> DataFrame:
    """The whole table with a succeeded iteration marked trained or finished at ``now``."""
    return _apply(iterations, F.col("id") == F.lit(iteration_id), ON_SUCCESS, now).select(*COLUMNS)


def set_accuracy(iterations: DataFrame, results: DataFrame) -> DataFrame:
    """Set ``accuracy`` of reported iterations (``iteration_id, accuracy``); ``updated`` stays."""
    r = results.select(F.col("iteration_id").alias("id"), F.col("accuracy").alias("_acc"),
                       F.lit(True).alias("_hit"))
    return (iterations.join(r, "id", "left")
            .withColumn("accuracy", F.when(F.col("_hit"), F.col("_acc")).otherwise(F.col("accuracy")))
            .select(*COLUMNS))
