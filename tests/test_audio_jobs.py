"""Audio jobs on a generated catalog, checked against the generator and NumPy slicing."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import catalog_builder
from earshot.operators import audio
from earshot.plans import audio as audio_jobs
from earshot.plans import catalog as catalog_jobs
from earshot.plans import extraction
from earshot.sources.catalog import read_catalog


@pytest.fixture(scope="module")
def built(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalog"))
    generated = catalog_builder.build(folder)
    return folder, generated


def test_headers(spark, built):
    folder, _ = built
    rows = {(r.path, r.file_name): r for r in audio_jobs.scan_recording_headers(spark, folder).collect()}
    assert rows[("/lake/r/one", "rec_a.wav")].frames == 64000
    assert rows[("/archive/two", "rec_b.wav")].channels == 2
    assert rows[("/lake/r/one", "bad.wav")].error is not None
    assert rows[("/lake/r/one", "empty.wav")].frames == 0 and rows[("/lake/r/one", "empty.wav")].error is None


def test_missing_lake_file_fails(spark, built, tmp_path):
    folder, _ = built
    cat = read_catalog(spark, folder)
    req = spark.createDataFrame([("/lake/r/one", "nowhere.wav")], "path string, file_name string")
    with pytest.raises(Exception, match="missing from the file store"):
        audio.headers(req, cat.lake_files).collect()


def test_windows_cover_each_recording(spark, built):
    folder, generated = built
    w = audio_jobs.window_recordings(spark, folder, iteration_id=1).collect()
    by_file = {}
    for r in w:
        by_file.setdefault(r.file_name, []).append(r)
    assert sorted(by_file) == ["rec_a.wav", "rec_b.wav", "rec_c.WAV"]
    assert [(r.window_idx, r.frames, r.is_full) for r in sorted(by_file["rec_b.wav"], key=lambda r: r.window_idx)] \
        == [(0, 64000, True), (1, 64000, True), (2, 32000, False)]
    assert all(r.offset == 4.0 * r.window_idx for r in w)
    corrupt = audio_jobs.corrupt_recordings(spark, folder, iteration_id=1).collect()
    assert [r.file_name for r in corrupt] == ["bad.wav"]


def test_downmix_windows_concatenate_to_the_recording(spark, built):
    folder, generated = built
    rows = audio_jobs.downmix_audio(spark, folder, iteration_id=1).where(F.col("file_name") == "rec_b.wav").collect()
    joined = np.concatenate([np.array(r.samples) for r in sorted(rows, key=lambda r: r.window_idx)])
    quantised = np.round(generated["rec_b.wav"] * 32768).clip(-32768, 32767) / 32768
    assert np.allclose(joined, quantised.mean(axis=1), atol=1e-6)


def test_cut_clips_match_numpy_slices(spark, built):
    folder, generated = built
    rows = {r.sample_name: r for r in audio_jobs.cut_clips(spark, folder, iteration_id=1).collect()}
    a = np.round(generated["rec_a.wav"][:, 0] * 32768).clip(-32768, 32767) / 32768
    assert np.allclose(rows["1-rec_a.wav-2.5.wav"].samples, a[20000:52000])
    assert rows["2-rec_a.wav-7.0.wav"].frames == 8000
    assert rows["3-rec_a.wav-8.0.wav"].frames == 0 and rows["3-rec_a.wav-8.0.wav"].error is None
    assert rows["3-rec_a.wav-9.0.wav"].error is not None and rows["3-rec_a.wav-9.0.wav"].samples is None
    assert rows["1-rec_a.wav--1.0.wav"].error is not None
    # Label 3 merges into 2 (one hop), label 2 is its own class.
    assert rows["3-rec_a.wav-8.0.wav"].class_id == 2


def test_training_set_takes_uploads(spark, built):
    folder, _ = built
    rows = catalog_jobs.training_set(spark, folder, iteration_id=1).collect()
    ups = [r for r in rows if r.origin == "upload"]
    assert [(r.class_id, r.sample_name) for r in ups] == [(1, "up.wav")]


def test_mel_spectrograms_are_96_by_188(spark, built):
    folder, _ = built
    rows = audio_jobs.mel_spectrograms(spark, folder, iteration_id=1).collect()
    assert rows and all(len(r.mel) == 96 * 188 for r in rows)


def test_recording_inventory(spark, built):
    folder, _ = built
    (row,) = audio_jobs.recording_inventory(spark, folder).collect()
    assert (row.recordings, row.readable, row.unreadable) == (5, 4, 1)
    assert row.full_windows == 2 + 2 + 1 and row.short_windows == 1
    assert row.audio_seconds == pytest.approx(22.0)


def test_extraction_writes_wavs(spark, built, tmp_path):
    folder, _ = built
    out = str(tmp_path / "out")
    manifest = extraction.extract_project_clips(spark, folder, project="Owl's Marsh", output_root=out).collect()
    names = {(r.label, r.sample_name) for r in manifest}
    assert ("owl", "rec_a.wav-2.5.wav") in names
    from earshot.functions.wav import read_header
    with open(f"{out}/Owl's Marsh/Samples/owl/rec_a.wav-2.5.wav", "rb") as fh:
        h = read_header(fh.read())
    assert (h.sample_rate, h.channels, h.frames) == (8000, 1, 32000)


def test_import_uploads_copies_bytes(spark, built, tmp_path):
    folder, _ = built
    out = str(tmp_path / "samples")
    rows = extraction.import_uploads(spark, folder, iteration_id=1, output_root=out).collect()
    assert [(r.class_id, r.name, r.label_id) for r in rows] == [(1, "up.wav", 1)]
    with open(f"{out}/iterations/1/Samples/1/up.wav", "rb") as fh:
        assert fh.read() == bytes(rows[0].content)


def test_extract_all_projects(spark, built, tmp_path):
    folder, _ = built
    out = str(tmp_path / "all")
    manifest = extraction.extract_all_projects(spark, folder, output_root=out).collect()
    assert {r.project_id for r in manifest} == {1}
    errors = {(r.label, r.offset) for r in manifest if r.error is not None}
    assert ("wind", 9.0) in errors and ("owl", -1.0) in errors
    assert all(r.sample_rate is None for r in manifest if r.error is not None)


def test_python_gets_few_bytes_of_audio_at_once(spark, built):
    read_catalog(spark, built[0])

    @F.pandas_udf("long")
    def bytes_at_once(pcm: pd.Series) -> pd.Series:
        return pd.Series([pcm.str.len().sum()] * len(pcm))

    clips = spark.range(0, 40, 1, 1).select(F.expr("cast(repeat(cast(id % 10 as string), 1000000) as binary)").alias("pcm"))
    assert clips.select(F.max(bytes_at_once("pcm"))).first()[0] <= 5_000_000
