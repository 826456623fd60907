"""Audio jobs on the example tables against a plain-Python reading of the same bytes.

The reader below is written independently of the library: it walks RIFF
chunks with ``struct`` and applies the readability rules literally.
"""

import math
import os
import struct
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from earshot.plans import audio as audio_jobs
from earshot.plans import catalog as catalog_jobs


def parse(data):
    if data is None or len(data) < 12 or data[:4] != b"RIFF" or data[8:12] != b"WAVE":
        return None
    pos, fmt = 12, None
    while pos + 8 <= len(data):
        cid, size = data[pos:pos + 4], struct.unpack("<I", data[pos + 4:pos + 8])[0]
        body = pos + 8
        if cid == b"fmt " and fmt is None:
            if size < 16 or body + 16 > len(data):
                return None
            code, ch, rate, _, _, bits = struct.unpack("<HHIIHH", data[body:body + 16])
            if code != 1 or ch < 1 or rate <= 0 or bits != 16:
                return None
            fmt = (rate, ch)
        elif cid == b"data" and fmt:
            if size % (2 * fmt[1]) or size > len(data) - body:
                return None
            return fmt[0], fmt[1], size // (2 * fmt[1])
        pos = body + size + (size % 2)
    return None


def tables(root):
    def rows(name):
        return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()
    return {n: rows(n) for n in ["audio_files", "lake_files", "equipment", "monitoring_stations", "ml_models",
                                 "model_iterations", "labeled_clips"]}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def example(request, data_root):
    root = os.path.join(data_root, request.param)
    return root, tables(root)


def test_headers(spark, example):
    root, t = example
    lake = {(r["path"], r["name"]): r["content"] for r in t["lake_files"]}
    pairs = {(r["path"], r["name"]) for r in t["audio_files"] if r["path"] is not None and r["name"] is not None}
    if not pairs <= set(lake):
        with pytest.raises(Exception, match="missing from the file store"):
            audio_jobs.scan_recording_headers(spark, root).collect()
        return
    want = set()
    for p, n in pairs:
        h = parse(lake[(p, n)])
        want.add((p, n) + (h if h else (None, None, None)))
    got = {(r.path, r.file_name, r.sample_rate, r.channels, r.frames)
           for r in audio_jobs.scan_recording_headers(spark, root).collect()}
    assert got == want


def iteration_recordings(t, iteration_id):
    model = {r["id"]: r["model_id"] for r in t["model_iterations"]}[iteration_id]
    project = {r["id"]: r["project_id"] for r in t["ml_models"]}[model]
    station = {r["serial_number"]: r["station_id"] for r in t["equipment"]}
    proj_of = {r["id"]: r["project_id"] for r in t["monitoring_stations"]}
    paths = {}
    for r in t["audio_files"]:
        if r["name"] is None or r["sn"] not in station or proj_of.get(station[r["sn"]]) != project:
            continue
        if r["path"] is not None:
            paths[r["name"]] = min(paths.get(r["name"], r["path"]), r["path"])
        else:
            paths.setdefault(r["name"], None)
    return paths


def test_windows(spark, example):
    root, t = example
    lake = {(r["path"], r["name"]): r["content"] for r in t["lake_files"]}
    want = set()
    for name, path in iteration_recordings(t, 4).items():
        h = parse(lake.get((path, name))) if path else None
        if not h:
            continue
        rate, ch, frames = h
        L = int(4.0 * rate)
        w = 0
        while w * L < frames:
            n = min(L, frames - w * L)
            want.add((name, w, 4.0 * w, w * L, n, n == L, rate, ch))
            w += 1
    got = {tuple(r) for r in audio_jobs.window_recordings(spark, root).collect()}
    assert got == want


def test_clip_frame_ranges_and_out_of_range(spark, example):
    root, t = example
    lake = {(r["path"], r["name"]): r["content"] for r in t["lake_files"]}
    names = {}
    for r in t["audio_files"]:
        if r["name"] is not None:
            cur = names.get(r["name"])
            names[r["name"]] = r["path"] if cur is None else (min(cur, r["path"]) if r["path"] else cur)
    want = set()
    spots = {(r["file_name"], r["offset"]) for r in t["labeled_clips"]
             if r["file_name"] is not None and r["offset"] is not None and r["file_name"] in names}
    for f, o in spots:
        path = names[f]
        h = parse(lake.get((path, f))) if path else None
        if not h:
            want.add((f, o, path, False, None, None, None, None))
            continue
        rate, _, frames = h
        start, wantn = math.trunc(o * rate), math.trunc(4.0 * rate)
        got = None if o < 0 else max(min(frames - start, wantn), 0)
        want.add((f, o, path, True, rate, start, wantn, got))
    got = {tuple(r) for r in audio_jobs.clip_frame_ranges(spark, root).collect()}
    assert got == want


def test_recording_inventory(spark, example):
    root, t = example
    lake = {(r["path"], r["name"]): r["content"] for r in t["lake_files"]}
    station = {r["serial_number"]: r["station_id"] for r in t["equipment"]}
    proj_of = {r["id"]: r["project_id"] for r in t["monitoring_stations"]}
    recs = {}
    for r in t["audio_files"]:
        if r["name"] is None or r["sn"] not in station or proj_of.get(station[r["sn"]]) is None:
            continue
        key = (proj_of[station[r["sn"]]], r["name"])
        if r["path"] is not None:
            recs[key] = min(recs.get(key) or r["path"], r["path"])
        else:
            recs.setdefault(key, None)
    agg = {}
    for (p, n), path in recs.items():
        a = agg.setdefault(p, [0, 0, 0, 0.0, 0, 0])
        a[0] += 1
        h = parse(lake.get((path, n))) if path else None
        if not h:
            a[2] += 1
            continue
        rate, _, frames = h
        L = int(4.0 * rate)
        a[1] += 1
        a[3] += frames / rate
        a[4] += frames // L
        a[5] += 1 if frames % L else 0
    got = {r.project_id: (r.recordings, r.readable, r.unreadable, round(r.audio_seconds, 6), r.full_windows,
                          r.short_windows) for r in audio_jobs.recording_inventory(spark, root).collect()}
    assert got == {p: (a[0], a[1], a[2], round(a[3], 6), a[4], a[5]) for p, a in agg.items()}


def plain(x):
    """Shortest round-trip text of a double in plain notation, with a fraction digit."""
    text = repr(x)
    if "e" in text:
        text = format(Decimal(text), "f")
    return text if "." in text else text + ".0"


def test_training_samples_names(spark, example):
    root, _ = example
    for r in catalog_jobs.training_samples(spark, root).collect():
        if r.offset is not None and r.file_name is not None:
            assert r.sample_name == f"{r.label_id}-{r.file_name}-{plain(r.offset)}.wav"


def test_offset_text_for_small_and_large_values(spark):
    from earshot.functions.columns import decimal_text
    values = [0.0, 4.0, 8.25, 7.3, 0.1 + 0.2, 1e-4, 1.5e-7, 123456789.0, 1e7, -2.5, 599.9999999999999]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(decimal_text("x")).collect()] == [plain(v) for v in values]


def test_labels_out_of_range(spark, example):
    root, t = example
    lake = {(r["path"], r["name"]): r["content"] for r in t["lake_files"]}
    best = {}
    for r in t["audio_files"]:
        if r["name"] is not None and r["path"] is not None:
            best[r["name"]] = min(best.get(r["name"], r["path"]), r["path"])
    if any((p, n) not in lake for n, p in best.items()):
        return
    want = []
    for r in t["labeled_clips"]:
        f, o = r["file_name"], r["offset"]
        if f not in best or o is None:
            continue
        h = parse(lake[(best[f], f)])
        if not h:
            continue
        rate, _, frames = h
        if o < 0 or math.trunc(o * rate) >= frames:
            want.append((f, o, r["label_id"], r["user_id"], best[f], frames / rate))
    got = [tuple(r) for r in audio_jobs.labels_out_of_range(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_corrupt_recordings(spark, example):
    root, t = example
    lake = {(r["path"], r["name"]): r["content"] for r in t["lake_files"]}
    recs = iteration_recordings(t, 4)
    if any(p is not None and (p, n) not in lake for n, p in recs.items()):
        return
    want = {(n, p) for n, p in recs.items() if p is not None and parse(lake[(p, n)]) is None}
    got = {(r.file_name, r.path) for r in audio_jobs.corrupt_recordings(spark, root).collect() if r.path is not None}
    assert got == want


def test_window_skew_report(spark, example):
    root, t = example
    lake = {(r["path"], r["name"]): r["content"] for r in t["lake_files"]}
    station = {r["serial_number"]: r["station_id"] for r in t["equipment"]}
    proj_of = {r["id"]: r["project_id"] for r in t["monitoring_stations"]}
    recs = {}
    for r in t["audio_files"]:
        if r["name"] is None or r["sn"] not in station or proj_of.get(station[r["sn"]]) is None:
            continue
        key = (proj_of[station[r["sn"]]], r["name"])
        if r["path"] is not None:
            recs[key] = min(recs.get(key) or r["path"], r["path"])
        else:
            recs.setdefault(key, None)
    if any(p is not None and (p, n) not in lake for (_, n), p in recs.items()):
        return
    per = {}
    for (proj, n), path in recs.items():
        h = parse(lake[(path, n)]) if path else None
        if not h:
            continue
        rate, _, frames = h
        per.setdefault(proj, []).append((-(-frames // int(4.0 * rate)), n))
    want = {}
    for proj, items in per.items():
        total = sum(w for w, _ in items)
        top = max(items)
        want[proj] = (len(items), total, top[0], top[1], top[0] / total if total else None)
    got = {r.project_id: (r.recordings, r.windows, r.max_windows, r.largest_file, r.largest_share)
           for r in audio_jobs.window_skew_report(spark, root).collect()}
    assert got == want


def data_start(data):
    """Byte offset of the samples of a readable file (same walk as ``parse``)."""
    pos, seen_fmt = 12, False
    while pos + 8 <= len(data):
        cid, size = data[pos:pos + 4], struct.unpack("<I", data[pos + 4:pos + 8])[0]
        if cid == b"fmt ":
            seen_fmt = True
        elif cid == b"data" and seen_fmt:
            return pos + 8
        pos += 8 + size + (size % 2)
    return None


def test_cut_clips_samples(spark, example):
    root, t = example
    lake = {(r["path"], r["name"]): r["content"] for r in t["lake_files"]}
    rows = catalog_jobs.training_samples(spark, root).collect()
    if any(r.path is not None and (r.path, r.file_name) not in lake for r in rows):
        return
    got = {r.sample_name: r for r in audio_jobs.cut_clips(spark, root).collect()}
    assert set(got) == {r.sample_name for r in rows}
    for r in rows:
        c = got[r.sample_name]
        data = lake.get((r.path, r.file_name)) if r.path else None
        h = parse(data) if data is not None else None
        if not h or r.offset is None or r.offset < 0 or math.trunc(r.offset * h[0]) > h[2]:
            assert c.error is not None and c.samples is None
            continue
        rate, ch, frames = h
        start = math.trunc(r.offset * rate)
        n = min(math.trunc(4.0 * rate), frames - start)
        base = data_start(data) + start * 2 * ch
        raw = struct.unpack(f"<{n * ch}h", data[base:base + n * 2 * ch])
        assert c.error is None and c.frames == n and (c.sample_rate, c.channels) == (rate, ch)
        assert list(c.samples) == [v / 32768 for v in raw]
