"""Places in all recordings that sound like a label's examples but don't carry the label yet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.signal import CLIP_SECS, N_MELS
from earshot.operators import audio
from earshot.session import materialize

# Places listed for each label.
NEAREST = 20

# Labels compared with the windows in one pass.
LABELS_PER_PASS = 1000


def _band_means() -> Column:
    return F.slice(audio.features_pcm("pcm", "channels", "sample_rate"), 1, N_MELS).alias("means")


def _centred(rows: DataFrame) -> DataFrame:
    """Replace ``means`` by ``sound``: the same less the mean of all bands, so that loudness doesn't count."""
    level = F.aggregate("means", F.lit(0.0), lambda total, x: total + x) / N_MELS
    return rows.withColumn("sound", F.transform("means", lambda x: x - level)).drop("means")


def label_profiles(labels: DataFrame, files: DataFrame, lake_files: DataFrame) -> DataFrame:
    """``label_id, profile``: the mean sound of each label's certain examples that last a full window."""
    spots = labels.where(F.col("certain") & F.col("label_id").isNotNull()).select("label_id", "file_name", "offset").distinct()
    # A spot with several labels is cut once.
    places = spots.select("file_name", "offset").distinct().join(files, "file_name")
    cut = audio.clips(places, lake_files).where(F.col("frames") == audio.window_length())
    sounds = materialize(_centred(cut.select("file_name", "offset", _band_means())))
    bands = spots.join(sounds, ["file_name", "offset"]).select("label_id", F.posexplode("sound").alias("band", "value"))
    means = bands.groupBy("label_id", "band").agg(F.avg("value").alias("value"))
    return means.groupBy("label_id").agg(F.array_sort(F.collect_list(F.struct("band", "value"))).alias("b")).select(
        "label_id", F.col("b.value").alias("profile"))


def _labelled_windows(labels: DataFrame) -> DataFrame:
    """``file_name, window_idx, near``: the labels less than a window's length from each window's start."""
    at = F.floor(F.col("offset") / CLIP_SECS).cast("int")
    both = F.when(F.col("offset") > at * CLIP_SECS, F.array(at, at + 1)).otherwise(F.array(at))
    placed = labels.where(F.col("offset").isNotNull() & ~F.isnan("offset") & F.col("label_id").isNotNull()).select(
        "file_name", "label_id", F.explode(both).alias("window_idx"))
    return placed.groupBy("file_name", "window_idx").agg(F.collect_set("label_id").alias("near"))


def _nearest(windows: DataFrame, profiles: list, nearest: int) -> DataFrame:
    """Each task's ``nearest`` windows for each label, without those that carry it."""
    ids = np.array([row.label_id for row in profiles])
    matrix = np.array([row.profile for row in profiles])
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    order = ["label_id", "similarity", "file_name", "offset"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({name: [] for name in order})
        for pdf in batches:
            sounds = np.stack(pdf["sound"].to_numpy())
            similar = matrix @ (sounds / np.linalg.norm(sounds, axis=1, keepdims=True)).T
            for k, near in enumerate(pdf["near"]):
                if near is not None:
                    similar[np.isin(ids, near), k] = -np.inf
            label, window = np.nonzero(np.isfinite(similar))
            found = pd.DataFrame({"label_id": ids[label], "similarity": similar[label, window],
                                  "file_name": pdf["file_name"].to_numpy()[window], "offset": pdf["offset"].to_numpy()[window]})
            kept = pd.concat([kept, found]) if len(kept) else found
            kept = kept.sort_values(order, ascending=[True, False, True, True]).groupby("label_id").head(nearest)
        if len(kept):
            yield kept

    return windows.mapInPandas(run, "label_id long, similarity double, file_name string, offset double")


def find_similar_sounds(labels: DataFrame, files: DataFrame, lake_files: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` unlabelled windows for each label: ``label_id, position, file_name, offset, similarity``.

    ``files`` has one ``path`` for every ``file_name``.  A window counts as labelled
    if the label lies less than its length from its start.  Silence is like nothing.  Ties
    go by file name, then offset.
    """
    windows = audio.windows(audio.read_recordings(files, lake_files), with_bytes=True, lake_files=lake_files).where("is_full")
    sounds = _centred(windows.select("file_name", "window_idx", "offset", _band_means()))
    heard = materialize(sounds.where(F.exists("sound", lambda x: x != 0)).join(_labelled_windows(labels), ["file_name", "window_idx"], "left"))
    profiles = materialize(label_profiles(labels, files, lake_files).where(F.exists("profile", lambda x: x != 0)))
    found = None
    # The labels are few and go to every task, a bounded number at a time.
    while rows := profiles.orderBy("label_id").limit(LABELS_PER_PASS).collect():
        part = _nearest(heard, rows, nearest)
        found = part if found is None else found.unionByName(part)
        profiles = profiles.where(F.col("label_id") > rows[-1].label_id)
    if found is None:
        found = heard.sparkSession.createDataFrame([], "label_id long, similarity double, file_name string, offset double")
    order = Window.partitionBy("label_id").orderBy(F.desc("similarity"), "file_name", "offset")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= nearest).select(
        "label_id", "position", "file_name", "offset", "similarity")
