"""Audio jobs: recording formats, windows, clips and spectrograms of the catalog's recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import signal
from earshot.operators import audio
from earshot.operators import catalog as cat_ops
from earshot.operators import levels
from earshot.plans.defaults import EXAMPLE_ITERATION
from earshot.sources.catalog import Catalog, read_catalog


def scan_recording_headers(spark: SparkSession, root: str) -> DataFrame:
    """Format of every catalogued recording, or why it cannot be decoded."""
    return audio.scan_recording_headers(read_catalog(spark, root))


def iteration_audio(cat: Catalog, iteration_id: int) -> DataFrame:
    """The iteration's distinct recordings with their file format (no bytes)."""
    recs = cat_ops.iteration_recordings(cat, iteration_id).select("file_name", "path")
    return audio.read_recordings(recs, cat.lake_files)


def corrupt_recordings(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Recordings of an iteration that cannot be decoded."""
    cat = read_catalog(spark, root)
    recs = cat_ops.iteration_recordings(cat, iteration_id).select("file_name", "path")
    return audio.headers(recs, cat.lake_files).where(F.col("error").isNotNull()).select(
        "file_name", "path", "error")


def iteration_windows(cat: Catalog, iteration_id: int, with_bytes: bool = False) -> DataFrame:
    return audio.windows(iteration_audio(cat, iteration_id), with_bytes=with_bytes, lake_files=cat.lake_files)


def window_recordings(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Consecutive 4 s windows of an iteration's readable recordings."""
    return iteration_windows(read_catalog(spark, root), iteration_id)


def downmix_audio(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Mono samples of every window of an iteration's recordings."""
    w = iteration_windows(read_catalog(spark, root), iteration_id, with_bytes=True)
    return w.select("file_name", "window_idx", "sample_rate",
                    audio.downmix_pcm("pcm", "channels").alias("samples"))


def resample_audio(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Mono windows resampled to 24 kHz."""
    w = iteration_windows(read_catalog(spark, root), iteration_id, with_bytes=True)
    return w.select("file_name", "window_idx",
                    F.ceil(F.col("frames") * F.lit(signal.TARGET_RATE) / F.col("sample_rate")).cast("int")
                    .alias("length"),
                    audio.resample_pcm("pcm", "channels", "sample_rate").alias("samples"))


def mel_spectrograms(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """96-band log-mel spectrogram of every full window at 24 kHz."""
    w = iteration_windows(read_catalog(spark, root), iteration_id, with_bytes=True).where("is_full")
    width = signal.n_frames(int(signal.CLIP_SECS * signal.TARGET_RATE))
    return w.select("file_name", "window_idx", F.lit(signal.N_MELS).alias("n_mels"),
                    F.lit(width).alias("n_frames"),
                    audio.mel_pcm("pcm", "channels", "sample_rate").alias("mel"))


def featurize_windows(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Model input vector of every window of an iteration's recordings."""
    w = iteration_windows(read_catalog(spark, root), iteration_id, with_bytes=True)
    return w.select("file_name", "window_idx", "offset", "is_full",
                    audio.features_pcm("pcm", "channels", "sample_rate").alias("features"))


def recording_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per project: recordings, readable ones, audio hours, full and short windows."""
    cat = read_catalog(spark, root)
    recs = (cat_ops.catalog_projects(cat).where(F.col("name").isNotNull())
            .groupBy("project_id", F.col("name").alias("file_name")).agg(F.min("path").alias("path")))
    return audio.recording_inventory(cat, recs)


def labels_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Labels whose spot lies outside their recording's audio."""
    return audio.labels_out_of_range(read_catalog(spark, root))


def clip_frame_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Frame span each labelled spot's clip asks for, and how much of it exists."""
    return audio.clip_frame_ranges(read_catalog(spark, root))


def iteration_clips(cat: Catalog, iteration_id: int) -> DataFrame:
    """The iteration's training samples with their cut audio (``pcm``) and format."""
    samples = cat_ops.training_samples(cat, iteration_id).select("class_id", "sample_name", "file_name", "offset",
                                                                 "path")
    return audio.clips(samples, cat.lake_files)


def cut_clips(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Audio of every clip one iteration trains on, 4 s from its labelled offset."""
    c = iteration_clips(read_catalog(spark, root), iteration_id)
    return c.select("class_id", "sample_name", "sample_rate", "channels", "frames",
                    audio.decode_pcm("pcm").alias("samples"), "error")


def fit_frames(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Spectrogram of each non-empty training clip fitted to 188 frames, zero-filled."""
    c = iteration_clips(read_catalog(spark, root), iteration_id).where(
        F.col("error").isNull() & (F.col("frames") > 0))
    fitted = c.select("class_id", "sample_name", audio.fitted_mel_pcm("pcm", "channels", "sample_rate").alias("f"))
    width = signal.n_frames(int(signal.CLIP_SECS * signal.TARGET_RATE))
    return fitted.select("class_id", "sample_name", F.lit(signal.N_MELS).alias("n_mels"),
                         (F.size("f.mel") / F.lit(signal.N_MELS)).cast("int").alias("n_frames"),
                         F.col("f.source_frames").alias("source_frames")).where(F.col("n_frames") == width)


def window_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Per project: recordings, windows, the largest recording and its share of the windows.

    A large share means one recording dominates the project's detection work;
    a file over 64 MB shares its windows among tasks.
    """
    cat = read_catalog(spark, root)
    recs = (cat_ops.catalog_projects(cat).where(F.col("name").isNotNull())
            .groupBy("project_id", F.col("name").alias("file_name")).agg(F.min("path").alias("path")))
    return audio.window_skew(cat, recs)


def recorder_health(spark: SparkSession, root: str) -> DataFrame:
    """Per recorder: missing and unreadable recordings, and the sound levels of the others."""
    cat = read_catalog(spark, root)
    return levels.recorder_health(cat.audio_files, cat.lake_files)
