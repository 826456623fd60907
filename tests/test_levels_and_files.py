"""Recorder levels and clips cut from files, against NumPy over the generated recordings."""

import numpy as np
import pytest

import catalog_builder
from earshot.functions.wav import read_header
from earshot.operators import audio
from earshot.plans import audio as audio_jobs
from earshot.plans import extraction
from earshot.sources.catalog import read_catalog

WINDOWS = '[{"offset": 8.0, "scores": [{"label_id": 1, "probability": 0.5}, {"label_id": 2, "probability": 0.4}]}]'


@pytest.fixture(scope="module")
def built(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalog"))
    return folder, catalog_builder.build(folder)


def stored(generated, name):
    return np.round(generated[name] * 32768).clip(-32768, 32767).astype(int)


def test_recorder_health(spark, built):
    folder, generated = built
    rows = {r.sn: r for r in audio_jobs.recorder_health(spark, folder).collect()}
    assert set(rows) == {"ARU-1", "ARU-2", "aru-1"}
    # rec_a, bad and empty; the smaller path of rec_a counts.
    assert (rows["ARU-1"].recordings, rows["ARU-1"].missing, rows["ARU-1"].unreadable) == (3, 0, 1)
    two = [stored(generated, n).ravel() for n in ("rec_b.wav", "rec_c.WAV")]
    every = np.concatenate(two)
    assert rows["ARU-2"].peak == np.abs(every).max() and rows["ARU-2"].clipped == 0
    assert rows["ARU-2"].rms == pytest.approx(np.sqrt(np.mean((every / 32768) ** 2)))
    assert rows["ARU-2"].quietest_rms == pytest.approx(min(np.sqrt(np.mean((x / 32768) ** 2)) for x in two))
    assert rows["ARU-2"].audio_seconds == pytest.approx(14.0)


def test_windows_of_long_files_are_the_same(spark, built, monkeypatch):
    folder, _ = built
    rows = [sorted(map(tuple, audio_jobs.iteration_windows(read_catalog(spark, folder), 1, with_bytes=True).collect()))]
    monkeypatch.setattr(audio, "LONG_FILE", 150_000)
    rows.append(sorted(map(tuple, audio_jobs.iteration_windows(read_catalog(spark, folder), 1, with_bytes=True).collect())))
    assert rows[0] == rows[1] and len(rows[0]) == 6


def test_detected_sounds_are_cut_from_files(spark, built, tmp_path):
    folder, generated = built
    for r in read_catalog(spark, folder).lake_files.where("name in ('rec_b.wav', 'bad.wav')").collect():
        (tmp_path / r.path.strip("/")).mkdir(parents=True, exist_ok=True)
        (tmp_path / r.path.strip("/") / r.name).write_bytes(r.content)
    staged = spark.createDataFrame(
        [(2, "rec_b.wav", "/archive/two", "", WINDOWS), (2, "bad.wav", "/lake/r/one", "", WINDOWS), (2, "unopened.wav", "/none", "", "[]")],
        "iteration_id long, file_name string, path string, name string, results_json string")
    out = extraction.extract_detection_clips(staged, str(tmp_path), str(tmp_path / "out"))
    rows = {r.file_name: r for r in out.collect()}
    assert set(rows) == {"rec_b.wav", "bad.wav"}
    assert rows["bad.wav"].error is not None and rows["bad.wav"].frames is None
    clip = stored(generated, "rec_b.wav")[8 * 16000:]
    assert (rows["rec_b.wav"].frames, rows["rec_b.wav"].channels, rows["rec_b.wav"].peak) == (32000, 2, np.abs(clip).max())
    body = (tmp_path / "out" / "2" / "1" / "rec_b.wav-8.0.wav").read_bytes()
    assert np.array_equal(np.frombuffer(body[read_header(body).data_start:], "<i2").reshape(-1, 2), clip)
