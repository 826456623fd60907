"""Streaming jobs: results equal the batch jobs, and a restart neither loses nor repeats rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import catalog_builder
from earshot.operators import quality, scores, uploads
from earshot.plans import streams
from earshot.sources.catalog import read_catalog


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def arriving(tmp_path, data_root):
    """A copy of the sf0.01 catalog whose streamed tables arrive in two files."""
    src = os.path.join(data_root, "sf0.01")
    dst = tmp_path / "catalog"
    dst.mkdir()
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.symlink(os.path.join(src, f), dst / f)
    return src, str(dst)


def _split(src, dst, name):
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    half = table.num_rows // 2
    os.unlink(os.path.join(dst, f"{name}.parquet"))
    pq.write_table(table.slice(0, half), os.path.join(dst, f"{name}.parquet"))
    return table.slice(half)


def test_staged_detections_restart(spark, arriving, tmp_path):
    src, dst = arriving
    later = _split(src, dst, "staged_scores")
    state = str(tmp_path / "state")
    streams.stream_staged_to_detections(spark, dst, state=state)
    pq.write_table(later, os.path.join(dst, "staged_scores-2.parquet"))
    got = streams.stream_staged_to_detections(spark, dst, state=state)
    again = streams.stream_staged_to_detections(spark, dst, state=state)
    want = scores.detect_from_staged_scores(read_catalog(spark, src).staged_scores, None)
    assert _sorted(got) == _sorted(want) == _sorted(again)


def test_label_quarantine_restart(spark, arriving, tmp_path):
    src, dst = arriving
    later = _split(src, dst, "labeled_clips")
    state = str(tmp_path / "state")
    streams.stream_label_quarantine(spark, dst, state=state)
    pq.write_table(later, os.path.join(dst, "labeled_clips-2.parquet"))
    got = streams.stream_label_quarantine(spark, dst, state=state)
    cat = read_catalog(spark, src)
    _, bad = quality.quarantine_labels(cat.labeled_clips, cat.audio_files, cat.sound_labels, cat.users)
    assert _sorted(got) == _sorted(bad)


def test_upload_inventory_and_clip_requests(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    inv = streams.stream_upload_inventory(spark, root, state=str(tmp_path / "inv"))
    assert _sorted(inv) == _sorted(uploads.list_uploads(read_catalog(spark, root).lake_files))
    state = str(tmp_path / "req")
    first = streams.stream_clip_requests(spark, root, state=state)
    second = streams.stream_clip_requests(spark, root, state=state)
    assert _sorted(first) == _sorted(second)
    keys = [(r.project_id, r.label, r.file_name, r.offset) for r in first.collect()]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("query, table", [
    ("stream_label_quarantine", "labeled_clips"), ("stream_clip_requests", "labeled_clips"),
    ("stream_upload_inventory", "lake_files"), ("stream_staged_to_detections", "staged_scores")])
def test_tables_stored_as_folders_arrive_too(spark, arriving, tmp_path, query, table):
    src, dst = arriving
    later = _split(src, dst, table)
    path = os.path.join(dst, f"{table}.parquet")
    first = pq.read_table(path)
    os.unlink(path)
    os.mkdir(path)
    state = str(tmp_path / "state")
    run = getattr(streams, query)
    assert run(spark, dst, state=state).count() == 0
    pq.write_table(first, os.path.join(path, "part-0.parquet"))
    run(spark, dst, state=state)
    pq.write_table(later, os.path.join(path, "part-1.parquet"))
    want = _sorted(run(spark, src, state=str(tmp_path / "whole")))
    assert want
    assert _sorted(run(spark, dst, state=state)) == want


def test_new_recordings_are_scored_once_and_from_their_own_project(spark, tmp_path):
    catalog = str(tmp_path / "catalog")
    catalog_builder.build(catalog)

    def change(name, edit):
        path = os.path.join(catalog, f"{name}.parquet")
        table = pq.read_table(path)
        pq.write_table(pa.Table.from_pylist(edit(table.to_pylist()), table.schema), path)

    # A second project gets a recording of its own by the name of one of the first's, silent instead of a tone.
    change("monitoring_stations", lambda rows: [*rows, {"id": 20, "project_id": 2, "name": "south"}])
    change("equipment", lambda rows: [*rows, {"serial_number": "ARU-3", "station_id": 20}])
    change("model_iterations", lambda rows: [row | {"status": "running"} for row in rows])
    change("model_labels", lambda rows: [*rows, *({"iteration_id": 3, "label_id": label, "combine_with_id": None} for label in (1, 2))])
    change("audio_files", lambda rows: [*rows, rows[0] | {"path": "/lake/other", "sn": "ARU-3"}])
    silent = catalog_builder.wav_bytes(catalog_builder.tone(20.0, 8000, 1, 400.0, amp=0.0), 8000)
    change("lake_files", lambda rows: [*rows, rows[0] | {"path": "/lake/other", "content": silent, "length": len(silent)}])
    state = str(tmp_path / "state")
    first = _sorted(streams.stream_new_recording_detections(spark, catalog, state=state, threshold=0.0))
    windows = {(row[0], row[1]): {r[2] for r in first if r[:2] == row[:2]} for row in first}
    assert windows[1, "rec_a.wav"] == {0.0, 4.0}
    assert len(windows[3, "rec_a.wav"]) == 5
    # Catalogued again later, nothing is added.
    pq.write_table(pq.read_table(os.path.join(catalog, "audio_files.parquet")), os.path.join(catalog, "audio_files-2.parquet"))
    assert _sorted(streams.stream_new_recording_detections(spark, catalog, state=state, threshold=0.0)) == first
