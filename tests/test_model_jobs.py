"""Training, evaluation and staging jobs against each other and against their own inputs."""

import collections
import json
import os

import pytest

from earshot.operators import uploads
from earshot.plans import audio as audio_jobs
from earshot.plans import model as jobs
from earshot.sources.catalog import read_catalog


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("iteration", [4, 9])
def test_predictions_beat_the_most_frequent_class(spark, data_root, iteration):
    rows = jobs.train_classifier(spark, os.path.join(data_root, "sf0.1"), iteration).collect()
    frequent = collections.Counter(row.class_id for row in rows).most_common(1)[0][1]
    assert sum(row.class_id == row.predicted_class for row in rows) > frequent


def test_evaluation_errors_and_accuracy_agree(spark, root):
    trained = {(r.class_id, r.sample_name): r.predicted_class for r in jobs.train_classifier(spark, root, 9).collect()}
    roles = uploads.split_samples(uploads.training_set(read_catalog(spark, root), 9)).where("role = 'verify'")
    assert trained and trained.keys() <= {(r.class_id, r.sample_name) for r in roles.collect()}
    evaluated = jobs.evaluate_classifier(spark, root, 9).collect()
    assert {(r.class_id, r.sample_name): r.predicted_class for r in evaluated} == trained
    wrong = [r for r in evaluated if r.class_id != r.predicted_class]
    errors = jobs.training_errors_from_predictions(spark, root, 9).collect()
    assert sorted(map(tuple, errors)) == sorted((9, r.file_name, r.offset, r.class_id, r.predicted_class) for r in wrong if r.origin == "clip")
    summary = jobs.train_iteration(spark, root, 9).first()
    assert (summary.mistakes, summary.total) == (len(wrong), len(evaluated))
    assert summary.accuracy == pytest.approx(100 * (1 - len(wrong) / len(evaluated)), abs=0.01)


def test_scores_survive_saving_and_staging(spark, root):
    rows = jobs.model_roundtrip(spark, root).collect()
    assert rows and all(row.same for row in rows)
    scores = {(r.file_name, r.offset, r.label_id): r.probability for r in jobs.score_windows(spark, root).collect()}
    assert {(r.file_name, r.label_id, r.probability) for r in rows} == {(name, label, p) for (name, _, label), p in scores.items()}
    staged = {(row.file_name, w["offset"], s["label_id"]): s["probability"] for row in jobs.classify_files(spark, root).collect()
              for w in json.loads(row.results_json) for s in w["scores"]}
    assert staged == pytest.approx(scores)
    found = {(r.file_name, r.offset, r.label_id) for r in jobs.detect_iteration(spark, root).collect()}
    assert found == {key for key, p in scores.items() if p >= 0.5}


def test_features_are_means_and_deviations_of_the_spectrogram(spark, root):
    mels = {(r.file_name, r.window_idx): r.mel for r in audio_jobs.mel_spectrograms(spark, root).collect()}
    rows = audio_jobs.featurize_windows(spark, root).where("is_full").collect()
    assert len(rows) == len(mels) > 0
    for row in rows:
        bands = [mels[row.file_name, row.window_idx][k * 188 : (k + 1) * 188] for k in range(96)]
        means = [sum(band) / 188 for band in bands]
        deviations = [(sum((x - mean) ** 2 for x in band) / 188) ** 0.5 for band, mean in zip(bands, means)]
        assert row.features == pytest.approx(means + deviations, abs=1e-3)


def test_recordings_stay_in_one_fold(spark):
    rows = [(k % 3, f"s{k}", "clip" if k % 4 else "upload", f"r{k % 7}" if k % 4 else None) for k in range(60)]
    samples = spark.createDataFrame(rows, "class_id long, sample_name string, origin string, recording string")
    folds = jobs.recording_folds(samples).collect()
    groups = collections.defaultdict(set)
    for row in folds:
        groups[row.recording or row.sample_name].add(row.fold)
    sizes = collections.Counter(fold for own in groups.values() for fold in own)
    assert len(folds) == 60 and all(len(own) == 1 for own in groups.values()) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {row.fold for row in jobs.recording_folds(samples.where("recording in ('r1', 'r2')")).collect()} == {0, 1}


def test_cross_validation_beats_the_most_frequent_class(spark, data_root):
    rows = jobs.cross_validate_classifier(spark, os.path.join(data_root, "sf0.1")).collect()
    right = collections.Counter()
    for row in rows:
        right[row.setting] += row.class_id == row.predicted_class
    chosen = {row.setting for row in rows if row.chosen}
    assert chosen == {min(k for k, n in right.items() if n == max(right.values()))} and 0 not in chosen


def test_a_refresh_scores_only_what_changed(spark, root, tmp_path):
    cat = read_catalog(spark, root)
    first = jobs.refresh_staged_scores(spark, root, refreshed_path=str(tmp_path / "one")).collect()
    updated = cat.iterations.where("id = 4").first().updated
    staged = {r.file_name: r for r in cat.staged_scores.where("iteration_id = 4").collect()}
    modified = {(r.path, r.name): r.modified for r in cat.lake_files.select("path", "name", "modified").collect()}
    for row in first:
        known = staged.get(row.file_name)
        keep = known is not None and known.path == row.path and modified[row.path, row.file_name] <= updated
        assert row.action == ("kept" if keep else "scored") and row.windows == len(json.loads(row.results_json))
        assert not keep or row.results_json == known.results_json
    assert {row.action for row in first} == {"kept", "scored"}
    again = jobs.refresh_staged_scores(spark, root, staged_path=str(tmp_path / "one")).collect()
    assert {row.action for row in again} == {"kept"} and {r.results_json for r in again} == {r.results_json for r in first}
    others = spark.read.parquet(str(tmp_path / "one")).where("iteration_id != 4").drop("scored_file")
    assert sorted(map(tuple, others.collect())) == sorted(map(tuple, cat.staged_scores.where("iteration_id != 4").select(others.columns).collect()))


@pytest.mark.parametrize("job", ["train_iteration", "cross_validate_classifier"])
def test_features_of_samples_are_computed_once(spark, root, monkeypatch, capsys, job):
    class Planned(Exception):
        pass

    def show_plan(features):
        capsys.readouterr()
        features.explain()
        raise Planned(capsys.readouterr().out)

    monkeypatch.setattr(jobs, "materialize", show_plan)
    with pytest.raises(Planned) as planned:
        getattr(jobs, job)(spark, root)
    assert str(planned.value).count("ArrowEvalPython") == 1
