"""Sound levels of whole recordings, to find microphones that are dead, weak or overdriven."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.operators.audio import file_formats, frame_bytes, slice_audio
from earshot.session import materialize

# Frames measured at a time: about 20 s at 48 kHz.
SLICE_FRAMES = 1 << 20


LEVELS = T.StructType([T.StructField("peak", T.IntegerType()), T.StructField("squares", T.DoubleType()),
                       T.StructField("clipped", T.LongType()), T.StructField("samples", T.LongType())])


@F.pandas_udf(LEVELS)
def sample_levels(pcm: pd.Series) -> pd.DataFrame:
    """Largest absolute value, sum of squares, samples at either limit and count, of 16-bit samples."""
    rows = []
    for raw in pcm:
        x = np.frombuffer(raw or b"", "<i2").astype(np.int64)
        rows.append((np.abs(x).max(initial=0), float(x @ x), ((x == -32768) | (x == 32767)).sum(), len(x)))
    return pd.DataFrame(rows, columns=LEVELS.fieldNames())


def recording_levels(formats: DataFrame, lake_files: DataFrame) -> DataFrame:
    """``path, file_name, peak, squares, clipped, samples`` of each readable recording with samples."""
    readable = formats.where(F.col("error").isNull() & (F.col("frames") > 0))

    def part(i: F.Column) -> F.Column:
        start = i.cast("long") * SLICE_FRAMES
        return F.struct(start.alias("start"), frame_bytes(start, F.least(F.lit(SLICE_FRAMES), F.col("frames") - start)).alias("pcm"))

    parts = F.transform(F.sequence(F.lit(0), F.ceil(F.col("frames") / SLICE_FRAMES).cast("int") - 1), part)
    measured = slice_audio(readable, lake_files, parts, "start").select("path", "file_name", sample_levels("pcm").alias("v"))
    return measured.groupBy("path", "file_name").agg(
        F.max("v.peak").alias("peak"), F.sum("v.squares").alias("squares"), F.sum("v.clipped").alias("clipped"),
        F.sum("v.samples").alias("samples"))


def recorder_health(audio_files: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Per recorder: its recordings, how many are missing or unreadable, and the levels of the others.

    ``peak``, ``rms`` and ``quietest_rms``, the lowest of one recording, are null
    without any sample.  Names catalogued twice for a recorder count once, at
    the smallest path; rows without serial, name or path are left out.
    """
    recs = materialize(audio_files.where("sn is not null and name is not null and path is not null")
                       .groupBy("sn", F.col("name").alias("file_name")).agg(F.min("path").alias("path")))
    formats = file_formats(recs.select("path", "file_name").distinct(), lake_files)
    keys = ["path", "file_name"]
    each = (recs.join(formats.withColumn("stored", F.lit(True)), keys, "left")
            .join(recording_levels(formats, lake_files), keys, "left"))
    stored = F.col("stored").isNotNull()
    readable = stored & F.col("error").isNull()

    def rms(squares: F.Column, samples: F.Column) -> F.Column:
        return F.sqrt(F.try_divide(squares, samples)) / 32768

    return each.groupBy("sn").agg(
        F.count(F.lit(1)).alias("recordings"), F.count_if(~stored).alias("missing"),
        F.count_if(stored & ~readable).alias("unreadable"),
        F.coalesce(F.sum(F.when(readable, F.col("frames") / F.col("sample_rate"))), F.lit(0.0)).alias("audio_seconds"),
        F.max("peak").alias("peak"), rms(F.sum("squares"), F.sum("samples")).alias("rms"),
        F.coalesce(F.sum("clipped"), F.lit(0)).alias("clipped"),
        F.min(rms(F.col("squares"), F.col("samples"))).alias("quietest_rms"))
