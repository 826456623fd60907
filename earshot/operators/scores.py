"""Staged window scores: parsing, flattening, thresholds and summaries.

A staged score record is one JSON string per recording: an array, in time
order, of ``{"offset": seconds, "scores": [{"label_id", "probability"}]}``.
``label_id`` may be written as a number or as a string of digits; both are read
as that integer.  Null or unparsable text means no windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_THRESHOLD = 0.5
DEFAULT_DURATION = 4.0

# Read schema: label ids as text so that numbers and digit strings both parse.
RAW_RESULTS = T.ArrayType(T.StructType([
    T.StructField("offset", T.FloatType()),
    T.StructField("scores", T.ArrayType(T.StructType([
        T.StructField("label_id", T.StringType()),
        T.StructField("probability", T.FloatType()),
    ]))),
]))

RESULTS = T.ArrayType(T.StructType([
    T.StructField("offset", T.FloatType()),
    T.StructField("scores", T.ArrayType(T.StructType([
        T.StructField("label_id", T.IntegerType()),
        T.StructField("probability", T.FloatType()),
    ]))),
]))

MODEL_OUTPUTS = T.StructType([
    T.StructField("iteration_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("offset", T.FloatType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("label_id", T.IntegerType()),
    T.StructField("probability", T.FloatType()),
])


def _typed(results: F.Column) -> F.Column:
    def window(w):
        scores = F.transform(w["scores"], lambda s: F.struct(
            s["label_id"].try_cast("int").alias("label_id"), s["probability"].alias("probability")))
        return F.struct(w["offset"].alias("offset"), scores.alias("scores"))
    return F.transform(results, window).cast(RESULTS)


def parse_results(text: str | F.Column = "results_json") -> F.Column:
    """The typed nested column of one staged score string; null when null or unparsable."""
    c = F.col(text) if isinstance(text, str) else text
    # Inside an object the text must be one whole array: anything after it, or a
    # lone window, makes the object invalid.
    whole = T.StructType([T.StructField("r", RAW_RESULTS)])
    return _typed(F.from_json(F.concat(F.lit('{"r":'), c, F.lit("}")), whole, {"mode": "PERMISSIVE"})["r"])


def parse_staged_scores(staged: DataFrame) -> DataFrame:
    """``iteration_id, file_name, path, results`` with ``results`` typed."""
    return staged.select("iteration_id", "file_name", "path", parse_results().alias("results"))


def explode_scores(parsed: DataFrame, keep: tuple[str, ...] = ("iteration_id", "file_name")) -> DataFrame:
    """One row per file, window and label score: ``offset, label_id, probability`` plus ``keep``."""
    windows = parsed.select(*keep, F.explode("results").alias("w"))
    return windows.select(*keep, F.col("w.offset").alias("offset"), F.inline("w.scores"))


def explode_staged_scores(staged: DataFrame) -> DataFrame:
    return explode_scores(parse_staged_scores(staged)).select(
        "iteration_id", "file_name", "offset", "label_id", "probability")


def above_threshold(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Label scores at or above the threshold; the float score is compared as a double."""
    return scores.where(F.col("probability").cast("double") >= F.lit(float(threshold)))


def to_detections(scores: DataFrame, iteration_id: int | None = None,
                  duration: float = DEFAULT_DURATION) -> DataFrame:
    """The six ``model_outputs`` columns in order."""
    it = F.lit(iteration_id).cast("long") if iteration_id is not None else F.col("iteration_id").cast("long")
    return scores.select(it.alias("iteration_id"), "file_name", F.col("offset").cast("float").alias("offset"),
                         F.lit(float(duration)).alias("duration"), F.col("label_id").cast("int").alias("label_id"),
                         F.col("probability").cast("float").alias("probability"))


def detect_from_staged_scores(staged: DataFrame, iteration_id: int | None, threshold: float = DEFAULT_THRESHOLD,
                              duration: float = DEFAULT_DURATION) -> DataFrame:
    """Detection rows of one iteration (all when ``iteration_id`` is None) from its staged scores."""
    if iteration_id is not None:
        staged = staged.where(F.col("iteration_id") == F.lit(iteration_id))
    return to_detections(above_threshold(explode_staged_scores(staged), threshold), None, duration)


def empty_score_files(staged: DataFrame) -> DataFrame:
    """Staged files with no windows: ``reason`` is 'empty' for ``[]`` and 'invalid' otherwise."""
    parsed = staged.select("iteration_id", "file_name", "path", parse_results().alias("results"))
    return (parsed.where(F.col("results").isNull() | (F.size("results") == 0))
            .select("iteration_id", "file_name", "path",
                    F.when(F.col("results").isNull(), "invalid").otherwise("empty").alias("reason")))


def label_score_summary(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per iteration and label: windows, mean probability, detections and files with a detection."""
    hit = F.col("probability").cast("double") >= F.lit(threshold)
    return scores.groupBy("iteration_id", "label_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg(F.col("probability").cast("double")).alias("mean_probability"),
        F.count_if(hit).alias("detections"),
        F.countDistinct(F.when(hit, F.col("file_name"))).alias("files"))


# Thresholds of the sweep: the doubles nearest 0.1, 0.2, ..., 0.9.
SWEEP_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def threshold_sweep(scores: DataFrame, thresholds: tuple[float, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Detections and files per iteration, label and threshold, zeros included.

    Each score row expands only into the thresholds it passes, then a hash
    aggregation counts them; the zero rows come from the distinct labels.
    """
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    p = F.col("probability").cast("double")
    passed = scores.select("iteration_id", "label_id", "file_name",
                           F.explode(F.filter(ts, lambda t: p >= t)).alias("threshold"))
    counts = passed.groupBy("iteration_id", "label_id", "threshold").agg(
        F.count(F.lit(1)).alias("detections"), F.countDistinct("file_name").alias("files"))
    grid = scores.select("iteration_id", "label_id").distinct().select(
        "iteration_id", "label_id", F.explode(ts).alias("threshold"))
    return grid.join(counts, ["iteration_id", "label_id", "threshold"], "left").select(
        "iteration_id", "label_id", "threshold",
        F.coalesce("detections", F.lit(0)).alias("detections"), F.coalesce("files", F.lit(0)).alias("files"))


def approx_probability_quantiles(scores: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of probabilities per iteration and label.

    ``percentile_approx`` keeps a bounded summary per group and merges it
    map-side, so no group is ever collected whole; its rank error is at most
    ``n / accuracy``.
    """
    q = F.percentile_approx(F.col("probability"), [0.5, 0.9], accuracy)
    return (scores.groupBy("iteration_id", "label_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("iteration_id", "label_id", "n", F.col("_q")[0].cast("float").alias("p50"),
                    F.col("_q")[1].cast("float").alias("p90")))


def scores_to_json(scores: DataFrame, keys: tuple[str, ...] = ("iteration_id", "file_name")) -> DataFrame:
    """One JSON score string per file, windows by offset and scores by label id.

    Two aggregation levels keep groups small: scores are first gathered per
    window, then windows per file.
    """
    per_window = scores.groupBy(*keys, "offset").agg(
        F.array_sort(F.collect_list(F.struct(F.col("label_id").cast("int").alias("label_id"),
                                             F.col("probability").cast("float").alias("probability"))))
        .alias("scores"))
    per_file = per_window.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("offset").cast("float").alias("offset"), "scores")))
        .alias("results"))
    return per_file.select(*keys, F.to_json("results").alias("results_json"))
