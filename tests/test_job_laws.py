"""Laws of the model-backed and table-rewriting jobs on the example tables."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from earshot.operators import scores
from earshot.plans import audio, model, scheduler, staged
from earshot.sources.catalog import read_catalog


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_score_laws(spark, root):
    rows = model.score_windows(spark, root).collect()
    windows = {(r.file_name, r.window_idx): (r.is_full, r.frames) for r in audio.window_recordings(spark, root).collect()}
    by_window = defaultdict(list)
    for r in rows:
        assert 0.0 <= r.probability <= 1.0 and r.offset == 4.0 * r.window_idx
        by_window[(r.file_name, r.window_idx)].append(r.probability)
    assert set(by_window) == set(windows)
    for key, probs in by_window.items():
        if windows[key][0]:
            assert abs(sum(probs) - 1.0) <= 1e-5
        else:
            assert all(p == 0.0 for p in probs)


def test_resample_lengths(spark, root):
    for r in audio.resample_audio(spark, root).collect():
        assert r.length == len(r.samples)
    rates = {(r.file_name, r.window_idx): (r.frames, r.sample_rate) for r in audio.window_recordings(spark, root).collect()}
    for r in audio.resample_audio(spark, root).collect():
        n, rate = rates[(r.file_name, r.window_idx)]
        assert r.length == math.ceil(n * 24000 / rate)


def test_replace_detections(spark, root, tmp_path):
    got = scheduler.replace_detections(spark, root, iteration_id=4, threshold=0.25,
                                       outputs_path=str(tmp_path / "outputs"))
    table = read_catalog(spark, root).staged_scores
    others = scores.detect_from_staged_scores(table, None).where("iteration_id != 4")
    mine = scores.detect_from_staged_scores(table, 4, 0.25)
    want = sorted(map(tuple, others.unionByName(mine).collect()), key=repr)
    assert sorted(map(tuple, got.collect()), key=repr) == want


def test_scheduler_changes_one_row(spark, root):
    now = dt.datetime(2026, 6, 1)
    before = {r.id: tuple(r) for r in read_catalog(spark, root).iterations.collect()}
    launched = []
    after = {r.id: tuple(r) for r in scheduler.start_next_iteration(spark, root, now=now, launch=lambda *job: launched.append(job)).collect()}
    changed = [i for i in before if before[i] != after[i]]
    (picked,) = [r.id for r in scheduler.next_iteration(spark, root).collect()]
    assert changed == [picked]
    assert after[picked][4] in ("training", "running") and after[picked][2] == now
    assert launched == [(picked, after[picked][4])]


def test_one_scheduler_step(spark, root, tmp_path):
    now = dt.datetime(2026, 7, 1)
    (picked,) = scheduler.next_iteration(spark, root).collect()
    final = {r.id: r for r in scheduler.run_next_iteration(spark, root, str(tmp_path / "snap"), now=now).collect()}
    started = {r.id: r for r in spark.read.parquet(str(tmp_path / "snap" / "started")).collect()}
    expected = {"ready_to_train": ("training", "trained"), "ready_to_run": ("running", "finished")}[picked.status]
    assert (started[picked.id].status, final[picked.id].status) == expected
    assert final[picked.id].updated == now


def test_a_second_step_keeps_other_iterations_errors(spark, root, tmp_path):
    scheduler.store_training_report(spark, root, str(tmp_path / "reports"))
    (picked,) = scheduler.next_iteration(spark, root).collect()
    earlier = spark.read.parquet(str(tmp_path / "reports" / "training_errors"))
    assert earlier.where(F.col("iteration_id") != picked.id).count() > 0
    outputs = str(tmp_path / "outputs")
    scheduler.run_next_iteration(spark, root, str(tmp_path / "step"), previous_path=str(tmp_path / "reports"), outputs_path=outputs)
    kept = spark.read.parquet(str(tmp_path / "step" / "finished" / "training_errors"))
    others = F.col("iteration_id") != picked.id
    assert sorted(map(tuple, kept.where(others).collect())) == sorted(map(tuple, earlier.where(others).collect()))


def test_reports_give_errors_and_accuracy_together(spark, root, tmp_path):
    scheduler.store_training_report(spark, root, str(tmp_path / "results"))
    accuracy = {r.iteration_id: r.accuracy for r in staged.iteration_accuracy(spark, root).collect()}
    table = {r.id: r.accuracy for r in spark.read.parquet(str(tmp_path / "results" / "model_iterations")).collect()}
    assert accuracy and all(table[i] == a for i, a in accuracy.items())
    errors = spark.read.parquet(str(tmp_path / "results" / "training_errors"))
    assert errors.count() == staged.parse_training_errors(spark, root).count() > 0


def test_a_failed_job_leaves_the_started_table(spark, root, tmp_path, monkeypatch):
    def fail(*args, **settings):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(model, "train_and_evaluate", fail)
    monkeypatch.setattr(model, "detect_iteration", fail)
    (picked,) = scheduler.next_iteration(spark, root).collect()
    table = {r.id: r.status for r in scheduler.run_next_iteration(spark, root, str(tmp_path / "step")).collect()}
    assert table[picked.id] in ("training", "running") and not (tmp_path / "step" / "finished").exists()
