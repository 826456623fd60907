"""Audio operators: headers, windows, clips and signal features as Spark jobs.

Byte-level work stays in the JVM: a window's or clip's samples are cut out of
the file bytes with ``substring`` on the binary column, so only the bytes a
step needs cross into Python.  Headers are parsed from a 4 KB prefix; only a
file whose chunk list runs past it is handed over whole.  Signal maths
(downmix, resampling, spectrograms, features) runs in Arrow-batched pandas
UDFs, one vectorised NumPy call per window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.functions import signal
from earshot.functions.columns import frame_index
from earshot.functions.wav import HEADER_PREFIX, pcm16_to_float, read_header
from earshot.session import materialize
from earshot.sources.catalog import Catalog
from earshot.sources.lake import broadcast_if_small, in_same_folders

CLIP_SECS = signal.CLIP_SECS

# Files above this many bytes share their windows among tasks.
LONG_FILE = 64 << 20

HEADER = T.StructType([
    T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("frames", T.LongType()),
    T.StructField("data_start", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("need_more", T.BooleanType()),
])


def _parse_header_batch(buf: pd.Series, length: pd.Series) -> pd.DataFrame:
    out = []
    for b, n in zip(buf, length):
        h = read_header(b, None if pd.isna(n) else int(n))
        out.append((h.sample_rate, h.channels, h.frames, h.data_start, h.error, h.need_more))
    return pd.DataFrame(out, columns=[f.name for f in HEADER.fields]).astype(
        {"sample_rate": "Int32", "channels": "Int32", "frames": "Int64", "data_start": "Int64"})


# Marked nondeterministic so that the optimizer keeps it after the join with the
# requested files instead of pushing it (and the file bytes) down to the store scan.
_parse_header = F.pandas_udf(_parse_header_batch, HEADER).asNondeterministic()


def file_formats(files: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Format of each distinct ``(path, file_name)`` in the store: ``length, sample_rate, channels, frames, data_start, error``.

    Files that the store lacks give no row.  Only a 4 KB prefix of each file
    reaches Python.  Files whose chunk list runs past it are parsed again from
    their whole bytes; that second pass is planned only when such a file
    exists.  The result (one small row per file) is written once to the shared
    folder, so later size checks and plan branches reuse it.
    """
    lake = in_same_folders(lake_files, files).withColumnRenamed("name", "file_name")
    head = lake.select("path", "file_name", "length", F.substring("content", 1, HEADER_PREFIX).alias("_head"))
    first = materialize(broadcast_if_small(files).join(head, ["path", "file_name"])
                        .withColumn("_h", _parse_header("_head", "length")).drop("_head"))
    more = first.where(F.col("_h.need_more"))
    if not more.isEmpty():
        whole = lake.select("path", "file_name", "content")
        first = first.where(~F.col("_h.need_more")).unionByName(materialize(
            broadcast_if_small(more.drop("_h")).join(whole, ["path", "file_name"])
            .withColumn("_h", _parse_header("content", "length")).drop("content")))
    return first.select(*files.columns, "length", "_h.sample_rate", "_h.channels", "_h.frames", "_h.data_start", "_h.error")


def read_recordings(requests: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Requests (``path, file_name, ...``) with their file's format; no bytes are attached.

    A catalogued file missing from the store fails the job; a request without
    a path gets an error instead.
    """
    requests = materialize(requests)
    files = requests.where(F.col("path").isNotNull()).select("path", "file_name").distinct()
    found = requests.join(file_formats(files, lake_files).withColumn("_stored", F.lit(True)), ["path", "file_name"], "left")
    missing = F.raise_error(F.concat(F.lit("catalogued file missing from the file store: "), F.col("path"), F.lit("/"),
                                     F.coalesce("file_name", F.lit("null"))))
    error = (F.when(F.col("path").isNull(), F.lit("no catalogued path")).when(F.col("_stored"), F.col("error"))
             .otherwise(missing.cast("string")))
    # Writing the rows runs the check, whatever columns are read later.
    return materialize(found.withColumn("error", error).select(
        *requests.columns, "length", "sample_rate", "channels", "frames", "data_start", "error"))


def slice_audio(rows: DataFrame, lake_files: DataFrame, slices: F.Column, spread_by: str) -> DataFrame:
    """One row for each struct of ``slices``, an array that may refer to the file's bytes as ``content``.

    ``rows`` need ``path, file_name, length``; written rows are best, as their
    size is checked first.  Slices are cut in the task that scans the file and
    stay there, for the signal functions to follow.  Only those of files over
    ``LONG_FILE`` bytes are dealt out by file and ``spread_by``, as one such
    file would keep its task busy long after the others.

    The generator, unlike a plain column, can't be merged with a Python function
    that reads a slice; merged, each row would carry its whole file along.
    """
    lake = in_same_folders(lake_files, rows).select("path", F.col("name").alias("file_name"), F.col("length").alias("_size"), "content")
    side = broadcast_if_small(rows)

    def cut(files: DataFrame) -> DataFrame:
        return side.join(files, ["path", "file_name"]).select(*rows.columns, F.inline_outer(slices))

    if rows.where(F.col("length") > LONG_FILE).isEmpty():
        return cut(lake)
    return cut(lake.where(F.col("_size") <= LONG_FILE)).unionByName(
        cut(lake.where(F.col("_size") > LONG_FILE)).repartition("file_name", spread_by))


def frame_bytes(start: F.Column, frames: F.Column) -> F.Column:
    """The raw bytes of ``frames`` frames from ``start`` of a file's ``content``."""
    block = F.col("channels") * 2
    return F.substring(F.col("content"), (F.col("data_start") + start * block + 1).cast("int"), (frames * block).cast("int"))


def headers(requests: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Format of each requested file, without its bytes."""
    return read_recordings(requests, lake_files).drop("data_start", "length")


def window_length(clip_secs: float = CLIP_SECS) -> F.Column:
    return frame_index(F.lit(float(clip_secs)), F.col("sample_rate"))


def windows(recordings: DataFrame, clip_secs: float = CLIP_SECS, with_bytes: bool = False,
            lake_files: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Consecutive ``clip_secs`` windows of each readable recording from frame 0; the last may be short.

    Needs ``path, file_name`` and the format columns; with ``with_bytes`` the
    window's samples are cut from ``lake_files`` into ``pcm``.  Columns named in
    ``keep`` are passed on.
    """
    files = recordings.where(F.col("error").isNull()).withColumn("_L", window_length(clip_secs)).where(
        (F.col("_L") > 0) & (F.col("frames") > 0)).withColumnRenamed("frames", "_total")

    def window(i: F.Column) -> F.Column:
        start = i.cast("long") * F.col("_L")
        frames = F.least(F.col("_L"), F.col("_total") - start)
        fields = [i.cast("int").alias("window_idx"), (i * F.lit(float(clip_secs))).alias("offset"),
                  start.alias("start_frame"), frames.alias("frames"), (frames == F.col("_L")).alias("is_full")]
        return F.struct(*fields, *([frame_bytes(start, frames).alias("pcm")] if with_bytes else []))

    each = F.transform(F.sequence(F.lit(0), F.ceil(F.col("_total") / F.col("_L")).cast("int") - 1), window)
    cut = slice_audio(files, lake_files, each, "start_frame") if with_bytes else files.select("*", F.inline_outer(each))
    return cut.select(*keep, "file_name", "window_idx", "offset", "start_frame", "frames", "is_full", "sample_rate", "channels",
                      *(["pcm"] if with_bytes else []))


def clips(requests: DataFrame, lake_files: DataFrame, clip_secs: float = CLIP_SECS) -> DataFrame:
    """Cut ``clip_secs`` from each request's ``offset`` at the recording's own rate and channels.

    Adds ``sample_rate, channels, frames, pcm, error``: ``error`` is set and
    ``frames``/``pcm`` null when the file is unreadable, the offset negative or
    the start past the end; a start exactly at the end gives an empty clip.
    """
    rec = read_recordings(requests, lake_files)
    start = frame_index("offset", "sample_rate")
    length = frame_index(F.lit(float(clip_secs)), "sample_rate")
    err = (F.when(F.col("error").isNotNull(), F.col("error"))
           .when(F.col("offset").isNull() | F.isnan("offset"), F.lit("no offset"))
           .when(F.col("offset") < 0, F.lit("negative offset"))
           .when(start > F.col("frames"), F.lit("offset beyond the end of the recording")))
    rec = rec.withColumn("_err", err).withColumn("_start", start)
    rec = rec.withColumn("_n", F.when(F.col("_err").isNull(), F.least(length, F.col("frames") - F.col("_start"))))
    one = F.array(F.struct(frame_bytes(F.col("_start"), F.col("_n")).alias("pcm")))
    cut = slice_audio(rec.where(F.col("_n").isNotNull()), lake_files, one, "_start").unionByName(
        rec.where(F.col("_n").isNull()).withColumn("pcm", F.lit(None).cast("binary")))
    return cut.select(*requests.columns, "sample_rate", "channels", F.col("_n").alias("frames"), "pcm",
                      F.col("_err").alias("error"))


@F.pandas_udf(T.ArrayType(T.FloatType()))
def decode_pcm(pcm: pd.Series) -> pd.Series:
    """16-bit PCM bytes as floats in [-1, 1), interleaved by channel."""
    return pd.Series([None if b is None else pcm16_to_float(b) for b in pcm])


@F.pandas_udf(T.ArrayType(T.FloatType()))
def downmix_pcm(pcm: pd.Series, channels: pd.Series) -> pd.Series:
    """Mean over channels at each frame."""
    return pd.Series([None if b is None else signal.downmix(pcm16_to_float(b), int(c))
                      for b, c in zip(pcm, channels)])


@F.pandas_udf(T.ArrayType(T.FloatType()))
def resample_pcm(pcm: pd.Series, channels: pd.Series, rate: pd.Series) -> pd.Series:
    """Mono at the 24 kHz analysis rate."""
    return pd.Series([None if b is None else signal.resample(signal.downmix(pcm16_to_float(b), int(c)), int(r))
                      for b, c, r in zip(pcm, channels, rate)])


@F.pandas_udf(T.ArrayType(T.FloatType()))
def mel_pcm(pcm: pd.Series, channels: pd.Series, rate: pd.Series) -> pd.Series:
    """Band-major 96-band log-mel spectrogram at 24 kHz."""
    out = []
    for b, c, r in zip(pcm, channels, rate):
        if b is None:
            out.append(None)
            continue
        y = signal.resample(signal.downmix(pcm16_to_float(b), int(c)), int(r))
        out.append(signal.log_mel(y).astype(np.float32).ravel())
    return pd.Series(out)


FITTED = T.StructType([T.StructField("source_frames", T.IntegerType()),
                       T.StructField("mel", T.ArrayType(T.FloatType()))])


@F.pandas_udf(FITTED)
def fitted_mel_pcm(pcm: pd.Series, channels: pd.Series, rate: pd.Series) -> pd.DataFrame:
    """Log-mel spectrogram fitted to the 4 s width (188 frames), with its own frame count."""
    width = signal.n_frames(int(signal.CLIP_SECS * signal.TARGET_RATE))
    frames, mels = [], []
    for b, c, r in zip(pcm, channels, rate):
        if b is None:
            frames.append(None)
            mels.append(None)
            continue
        y = signal.resample(signal.downmix(pcm16_to_float(b), int(c)), int(r))
        m = signal.log_mel(y)
        frames.append(m.shape[1])
        mels.append(signal.fit_frames(m, width).ravel())
    return pd.DataFrame({"source_frames": pd.array(frames, dtype="Int32"), "mel": mels})


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def features_pcm(pcm: pd.Series, channels: pd.Series, rate: pd.Series) -> pd.Series:
    """Model input vector (band means then deviations) of each window or clip."""
    return pd.Series([None if b is None else signal.window_features(pcm16_to_float(b), int(c), int(r))
                      for b, c, r in zip(pcm, channels, rate)])


# --- catalog-level jobs ---------------------------------------------------------------------------


def scan_recording_headers(cat: Catalog) -> DataFrame:
    """Format of every distinct catalogued ``(path, name)``, or why it cannot be decoded."""
    req = cat.audio_files.where(F.col("path").isNotNull() & F.col("name").isNotNull()).select(
        "path", F.col("name").alias("file_name")).distinct()
    return headers(req, cat.lake_files).select("path", "file_name", "sample_rate", "channels", "frames", "error")


def recording_formats(cat: Catalog) -> DataFrame:
    """``file_name, path`` (smallest non-null path of a catalog name) with its format."""
    req = (cat.audio_files.where(F.col("name").isNotNull() & F.col("path").isNotNull())
           .groupBy(F.col("name").alias("file_name")).agg(F.min("path").alias("path")))
    return headers(req, cat.lake_files)


def labels_out_of_range(cat: Catalog) -> DataFrame:
    """Labels whose spot starts before or after the audio of their (readable) recording."""
    fmt = recording_formats(cat).where(F.col("error").isNull())
    lab = cat.labeled_clips.where(F.col("offset").isNotNull()).join(fmt, "file_name")
    start = frame_index("offset", "sample_rate")
    return lab.where((F.col("offset") < 0) | (start >= F.col("frames"))).select(
        "file_name", "offset", "label_id", "user_id", "path",
        (F.col("frames") / F.col("sample_rate")).alias("recording_secs"))


def clip_frame_ranges(cat: Catalog, clip_secs: float = CLIP_SECS) -> DataFrame:
    """Frame span each labelled spot's clip asks for, and how many of those frames exist."""
    names = cat.audio_files.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("file_name")).agg(
        F.min("path").alias("path"))
    spots = (cat.labeled_clips.where(F.col("file_name").isNotNull() & F.col("offset").isNotNull())
             .select("file_name", "offset").distinct().join(names, "file_name"))
    fmt = headers(names, cat.lake_files).select("file_name", "sample_rate", "frames", "error")
    s = spots.join(fmt, "file_name", "left")
    ok = F.col("path").isNotNull() & F.col("error").isNull() & F.col("sample_rate").isNotNull()
    start = frame_index("offset", "sample_rate")
    want = frame_index(F.lit(float(clip_secs)), "sample_rate")
    got = F.when(F.col("offset") >= 0, F.greatest(F.least(F.col("frames") - start, want), F.lit(0)))
    return s.select("file_name", "offset", "path", ok.alias("readable"),
                    F.when(ok, F.col("sample_rate")).alias("sample_rate"),
                    F.when(ok, start).alias("start_frame"), F.when(ok, want).alias("want_frames"),
                    F.when(ok, got).alias("got_frames"))


def recording_inventory(cat: Catalog, project_recordings: DataFrame, clip_secs: float = CLIP_SECS) -> DataFrame:
    """Per project: recordings, readable ones, hours of audio and full and short windows.

    ``project_recordings`` holds ``project_id, file_name, path``.
    """
    files = project_recordings.select("path", "file_name").where(F.col("path").isNotNull()).distinct()
    fmt = headers(files, cat.lake_files).select("path", "file_name", "sample_rate", "frames", "error")
    rec = project_recordings.join(fmt, ["path", "file_name"], "left")
    ok = F.col("error").isNull() & F.col("sample_rate").isNotNull()
    L = frame_index(F.lit(float(clip_secs)), "sample_rate")
    return rec.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("recordings"),
        F.count_if(ok).alias("readable"),
        F.count_if(~ok).alias("unreadable"),
        F.coalesce(F.sum(F.when(ok, F.col("frames") / F.col("sample_rate"))), F.lit(0.0)).alias("audio_seconds"),
        F.coalesce(F.sum(F.when(ok & (L > 0), F.floor(F.col("frames") / L))), F.lit(0)).cast("long")
        .alias("full_windows"),
        F.count_if(ok & (L > 0) & (F.pmod(F.col("frames"), L) > 0)).alias("short_windows"))


def window_skew(cat: Catalog, project_recordings: DataFrame, clip_secs: float = CLIP_SECS) -> DataFrame:
    """Per project: how the windows a detection run scores are spread over its recordings.

    ``project_recordings`` holds ``project_id, file_name, path``.  Rows:
    ``project_id, recordings, windows, max_windows, largest_file, largest_share``
    (the largest recording's share of the project's windows).  Only mergeable
    aggregates are used, so a project of any size is summarised without
    sorting its recordings.
    """
    files = project_recordings.select("path", "file_name").where(F.col("path").isNotNull()).distinct()
    fmt = headers(files, cat.lake_files).where(F.col("error").isNull()).select(
        "path", "file_name", "sample_rate", "frames")
    L = frame_index(F.lit(float(clip_secs)), "sample_rate")
    per_file = (project_recordings.join(fmt, ["path", "file_name"])
                .select("project_id", "file_name",
                        F.when(L > 0, F.ceil(F.col("frames") / L)).otherwise(F.lit(0)).cast("long").alias("windows")))
    return (per_file.groupBy("project_id").agg(
                F.count(F.lit(1)).alias("recordings"), F.sum("windows").alias("windows"),
                F.max("windows").alias("max_windows"),
                F.max_by("file_name", F.struct("windows", "file_name")).alias("largest_file"))
            .withColumn("largest_share", F.try_divide(F.col("max_windows").cast("double"), F.col("windows"))))
