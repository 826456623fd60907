"""A small catalog with generated recordings, written as Parquet tables for tests.

All names, recordings and labels here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from earshot.functions.wav import encode_wav, float_to_pcm16
from earshot.sources.catalog import SCHEMAS

T0 = dt.datetime(2025, 6, 1)


def tone(seconds, rate, channels, freq, amp=0.3):
    n = int(seconds * rate)
    t = np.arange(n) / rate
    mono = amp * np.sin(2 * np.pi * freq * t)
    frames = np.stack([mono * (1 - 0.5 * c) for c in range(channels)], axis=1)
    return frames


def wav_bytes(frames, rate):
    return encode_wav(float_to_pcm16(frames.ravel()), rate, frames.shape[1])


RECORDINGS = {
    # name: (path, seconds, rate, channels, tone)
    "rec_a.wav": ("/lake/r/one", 8.0, 8000, 1, 400.0),
    "rec_b.wav": ("/archive/two", 10.0, 16000, 2, 1200.0),
    "rec_c.WAV": ("/lake/r/two", 4.0, 22050, 1, 2000.0),
    "empty.wav": ("/lake/r/one", 0.0, 8000, 1, 400.0),
}


def build(folder: str) -> dict:
    """Write the tables under ``folder`` and return the generated audio by name."""
    audio = {n: tone(s, r, c, f) for n, (p, s, r, c, f) in RECORDINGS.items()}
    lake = [(p, n, T0, None, wav_bytes(audio[n], r)) for n, (p, s, r, c, f) in RECORDINGS.items()]
    lake.append(("/lake/r/one", "bad.wav", T0, None, b"not audio"))
    lake.append(("/lake/r/one", "ghost.wav", T0, None, wav_bytes(audio["rec_a.wav"], 8000)))
    lake.append(("/lake/backup", "rec_a.wav", T0, None, wav_bytes(audio["rec_a.wav"], 8000)))
    lake.append(("/training data/uploads/1", "up.wav", T0, None, wav_bytes(tone(4, 8000, 1, 400.0), 8000)))
    lake.append(("/training data/uploads/1", "notes.txt", T0, None, b"text"))
    lake.append(("/training data/uploads/1/old", "deep.wav", T0, None, b"x"))
    lake = [(p, n, m, len(c), c) for p, n, m, _, c in lake]
    tables = {
        "projects": [(1, "Owl's Marsh"), (2, "Empty  ")],
        "monitoring_stations": [(10, 1, "north"), (11, None, "stored"), (12, 99, "lost")],
        "equipment": [("ARU-1", 10), ("ARU-2", 10), ("ARU-9", None)],
        "sound_labels": [(1, "owl"), (2, "frog"), (3, "wind"), (25, "faint")],
        "users": [(1, "ann"), (2, None)],
        "ml_models": [(1, 1, "m1"), (2, 2, "m2")],
        "model_iterations": [(1, 1, T0, "first", "ready_to_train", None),
                             (2, 1, T0, None, "ready_to_run", 50.0),
                             (3, 2, T0 - dt.timedelta(days=1), "x", "running", None)],
        "model_labels": [(1, 1, None), (1, 2, 0), (1, 3, 2), (2, 1, None)],
        "audio_files": [("rec_a.wav", "/lake/r/one", "ARU-1", T0), ("rec_a.wav", "/lake/backup", "ARU-1", T0),
                        ("rec_b.wav", "/archive/two", "ARU-2", T0), ("rec_c.WAV", "/lake/r/two", "ARU-2", T0),
                        ("bad.wav", "/lake/r/one", "ARU-1", T0), ("empty.wav", "/lake/r/one", "ARU-1", T0),
                        ("rec_a.wav", "/lake/r/one", "ARU-1", T0), ("ghost.wav", "/lake/r/one", "aru-1", T0)],
        "labeled_clips": [("rec_a.wav", 0.0, 1, None, 1, True, None, T0),
                          ("rec_a.wav", 2.5, 1, 25, 2, True, "", T0),
                          ("rec_a.wav", 2.5, 1, 25, 2, True, "", T0),
                          ("rec_a.wav", 7.0, 2, None, 1, True, None, T0),
                          ("rec_a.wav", 8.0, 3, None, 1, True, None, T0),
                          ("rec_a.wav", 9.0, 3, None, 1, True, None, T0),
                          ("rec_a.wav", -1.0, 1, None, 1, True, None, T0),
                          ("rec_b.wav", 8.5, 2, None, 1, True, None, T0),
                          ("rec_b.wav", 1.0, 2, None, 1, None, None, T0),
                          ("bad.wav", 1.0, 1, None, 1, True, None, T0),
                          ("rec_c.wav", 1.0, 1, None, 1, True, None, T0)],
        "lake_files": lake,
        "staged_scores": [(2, "rec_a.wav", "/lake/r/one", "/lake/r/one/rec_a.wav",
                           '[{"offset": 0.0, "scores": [{"label_id": 1, "probability": 0.5}]}]')],
    }
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
        arrays = {}
        for f, values in zip(schema.fields, cols):
            kind = f.dataType.simpleString()
            typ = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_(),
                   "timestamp_ntz": pa.timestamp("us"), "binary": pa.binary()}[kind]
            arrays[f.name] = pa.array(list(values), type=typ)
        pq.write_table(pa.table(arrays), os.path.join(folder, f"{name}.parquet"))
    return audio
