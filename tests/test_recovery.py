"""Writes that survive a crash, roots as Spark resolves them, and input that must not pass or fail silently."""

import os

from pyspark.sql import functions as F

from earshot.functions.columns import frame_index
from earshot.operators.scores import MODEL_OUTPUTS, parse_results
from earshot.plans.catalog import validate_catalog
from earshot.sources import sinks


def test_replayed_batch_is_written_once(spark, tmp_path):
    rows = spark.range(5)
    for _ in range(2):
        sinks.write_batch(rows, str(tmp_path), 0)
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_half_written_batch_is_completed(spark, tmp_path):
    os.makedirs(tmp_path / "batch=0" / "_temporary")
    sinks.write_batch(spark.range(5), str(tmp_path), 0)
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_absent_table_reads_as_empty(spark, tmp_path):
    assert sinks.read_result(spark, str(tmp_path / "absent"), MODEL_OUTPUTS).count() == 0


def test_only_a_whole_array_parses_as_scores(spark):
    window = '{"offset": 0.0, "scores": [{"label_id": "3", "probability": 0.5}]}'
    rows = spark.createDataFrame([(0, f"[{window}]"), (1, "[] junk"), (2, window), (3, None), (4, "[]")], "i int, results_json string")
    got = {r.i: r.r for r in rows.select("i", parse_results().alias("r")).collect()}
    assert got[0][0].scores[0].label_id == 3 and got[4] == []
    assert got[1] is None and got[2] is None and got[3] is None


def test_frame_of_an_offset_that_is_no_number(spark):
    rows = spark.createDataFrame([(float("nan"),), (1.5,)], "offset double")
    assert [r[0] for r in rows.select(frame_index("offset", F.lit(8000))).collect()] == [None, 12000]


def test_validation_writes_failing_and_passing_rows_apart(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    report = {(r.table_name, r.issue): r.rows for r in validate_catalog(spark, root, str(tmp_path / "out")).collect()}
    stored = spark.read.parquet(f"{root}/labeled_clips.parquet")
    passing = spark.read.parquet(str(tmp_path / "out/validated/labeled_clips"))
    failing = spark.read.parquet(str(tmp_path / "out/quarantine")).where("table_name = 'labeled_clips'")
    assert report["labeled_clips", "repeated_row"] == stored.count() - stored.distinct().count()
    known = {r.id for r in spark.read.parquet(f"{root}/sound_labels.parquet").collect()}
    assert {r.label_id for r in passing.select("label_id").distinct().collect()} <= known
    # A distinct row passes, fails, or only repeats one that passes.
    repeats = failing.where("reasons = array('repeated_row')").count()
    assert passing.count() + failing.count() - repeats == stored.distinct().count()
    assert len(os.listdir(tmp_path / "out/validated")) == 10
