"""Scoring windows with a network that was trained elsewhere and saved as an ONNX file.

Any network fits that takes the mean of each of a window's 96 mel bands (a float
tensor of windows by bands) and gives one probability per class.  Its class list
is in the file's metadata, as comma-separated label ids under ``classes``.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.functions.signal import N_MELS
from earshot.operators import audio
from earshot.sources.wavtree import filesystem_of, qualified

WINDOWS_PER_BATCH = 64


def _open(uri: str):
    import onnxruntime

    filesystem, path = filesystem_of(uri)
    with filesystem.open_input_file(path) as file:
        content = file.read()
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1  # tasks run side by side already
    return onnxruntime.InferenceSession(content, options, providers=["CPUExecutionProvider"])


def network_classes(spark: SparkSession, network_path: str) -> list[int]:
    """The label ids that a saved network tells apart, in the order of its outputs."""
    listed = _open(qualified(spark, network_path)).get_modelmeta().custom_metadata_map.get("classes", "")
    return [int(label) for label in listed.split(",") if label]


def score_windows(windows: DataFrame, network_path: str) -> DataFrame:
    """``file_name, window_idx, offset, label_id, probability``: one row per window and class of the network.

    Each worker loads the network once.  Windows that are not full score 0.0 for every
    class.  A network that fails on a full one, or doesn't give a number for every
    class, fails the job.
    """
    uri = qualified(windows.sparkSession, network_path)
    classes = network_classes(windows.sparkSession, network_path)

    def load():
        session = _open(uri)
        name = session.get_inputs()[0].name
        return lambda bands: np.asarray(session.run(None, {name: bands.astype(np.float32)})[0], np.float32)

    predict = predict_batch_udf(load, return_type=T.ArrayType(T.FloatType()), batch_size=WINDOWS_PER_BATCH, input_tensor_shapes=[[N_MELS]])
    means = F.slice(audio.features_pcm("pcm", "channels", "sample_rate"), 1, N_MELS)
    keys = ["file_name", "window_idx", "offset"]
    full = windows.where("is_full").select(*keys, "pcm", "channels", "sample_rate")
    scored = full.select(*keys, predict(means.cast("array<float>")).alias("found"))
    usable = (F.size("found") == len(classes)) & ~F.exists("found", lambda p: p.isNull() | F.isnan(p))
    fails = F.raise_error(F.concat(F.lit("the network gives no probability for every class in "), F.col("file_name"))).cast("array<float>")
    scored = scored.withColumn("found", F.when(usable, F.col("found")).otherwise(fails))
    zeros = windows.where("not is_full").select(*keys, F.array_repeat(F.lit(0.0).cast("float"), len(classes)).alias("found"))
    labels = F.array(*(F.lit(label) for label in classes)).cast("array<int>")
    return scored.unionByName(zeros).select(*keys, F.inline(F.arrays_zip(labels.alias("label_id"), F.col("found").alias("probability"))))
