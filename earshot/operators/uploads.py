"""Uploaded label examples and the training sample set.

Uploads live in the file store under ``/training data/uploads/<label_id>``.
One scan of that prefix (pushed down to Parquet) and an equi-join on the label
id replace a folder listing per label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import UPLOADS_ROOT, merged_class, uploads_label
from earshot.operators.catalog import training_samples
from earshot.sources.catalog import Catalog


def list_uploads(lake_files: DataFrame) -> DataFrame:
    """Every file directly in a numbered label folder: ``label_id, name, wav, length``."""
    return (lake_files.where(F.col("path").startswith(UPLOADS_ROOT + "/"))
            .select(uploads_label("path").alias("label_id"), "name", "length")
            .where(F.col("label_id").isNotNull())
            .select("label_id", "name", F.col("name").endswith(".wav").alias("wav"), "length"))


def wav_uploads(lake_files: DataFrame, with_content: bool = False) -> DataFrame:
    """WAV uploads (suffix ``.wav``, case-sensitive) directly in a numbered label folder.

    Columns ``upload_path, upload_name[, content]``; join them to labels with
    ``label_folder``, which spells the folder exactly as a label's id prints.
    """
    cols = [F.col("path").alias("upload_path"), F.col("name").alias("upload_name")]
    if with_content:
        cols.append(F.col("content"))
    return (lake_files.where(F.col("path").startswith(UPLOADS_ROOT + "/") & F.col("name").endswith(".wav"))
            .where(uploads_label("path").isNotNull()).select(*cols))


def label_folder(label_id: str | F.Column = "label_id") -> F.Column:
    """The uploads folder of a label: ``/training data/uploads/<label_id>``."""
    c = F.col(label_id) if isinstance(label_id, str) else label_id
    return F.concat(F.lit(UPLOADS_ROOT + "/"), c.cast("string"))


def label_uploads(cat: Catalog) -> DataFrame:
    """Each iteration label paired with its WAV uploads; labels without uploads keep one row."""
    labels = cat.model_labels.withColumn("_folder", label_folder())
    ups = wav_uploads(cat.lake_files)
    return (labels.join(ups, labels["_folder"] == ups["upload_path"], "left")
            .select("iteration_id", "label_id", "combine_with_id", merged_class().alias("class_id"),
                    "upload_path", "upload_name"))


def upload_counts(cat: Catalog) -> DataFrame:
    """WAV uploads each distinct iteration label contributes; 0 when there are none."""
    per_folder = wav_uploads(cat.lake_files).groupBy("upload_path").agg(F.count(F.lit(1)).alias("copied"))
    labels = cat.model_labels.groupBy("iteration_id", "label_id").agg(
        F.min(F.coalesce("combine_with_id", F.lit(0))).alias("combine_with_id")).withColumn(
        "upload_path", label_folder())
    return labels.join(per_folder, "upload_path", "left").select(
        "iteration_id", "label_id", "combine_with_id", F.coalesce("copied", F.lit(0)).alias("copied"))


def iteration_uploads(cat: Catalog, iteration_id: int, with_content: bool = False) -> DataFrame:
    """Upload candidates of one iteration, one per (model_labels row, upload), in merged classes."""
    chosen = cat.model_labels.where(F.col("iteration_id") == F.lit(iteration_id)).withColumn(
        "upload_path", label_folder())
    ups = wav_uploads(cat.lake_files, with_content)
    return chosen.join(ups, "upload_path").withColumn("class_id", merged_class())


def import_uploads(cat: Catalog, iteration_id: int) -> DataFrame:
    """One upload per merged class and base name; the highest label id wins a collision."""
    ups = iteration_uploads(cat, iteration_id).select("class_id", F.col("upload_name").alias("name"), "label_id",
                                                      "upload_path")
    winners = ups.groupBy("class_id", "name").agg(F.max("label_id").alias("label_id"))
    content = cat.lake_files.where(F.col("path").startswith(UPLOADS_ROOT + "/")).select(
        F.col("path").alias("upload_path"), F.col("name"), "content")
    return (winners.join(ups, ["class_id", "name", "label_id"]).dropDuplicates(["class_id", "name"])
            .join(content, ["upload_path", "name"])
            .select("class_id", "name", "label_id", "content"))


def training_set(cat: Catalog, iteration_id: int) -> DataFrame:
    """Distinct clips plus WAV uploads of one iteration, each in its merged class.

    Collisions resolve as overwrites into one folder would: an upload beats a
    clip, and among uploads the highest label id wins.
    """
    clips = training_samples(cat, iteration_id).select(
        "class_id", "sample_name", F.lit("clip").alias("origin"), "label_id", "file_name", "offset", "path",
        F.lit(0).alias("_rank"))
    ups = iteration_uploads(cat, iteration_id).select(
        "class_id", F.col("upload_name").alias("sample_name"), F.lit("upload").alias("origin"), "label_id",
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("double").alias("offset"),
        F.col("upload_path").alias("path"), F.lit(1).alias("_rank"))
    best = F.max(F.struct("_rank", "label_id", "origin", "file_name", "offset", "path")).alias("_w")
    return (clips.unionByName(ups).groupBy("class_id", "sample_name").agg(best)
            .select("class_id", "sample_name", "_w.origin", "_w.label_id", "_w.file_name", "_w.offset", "_w.path"))


def class_balance(cat: Catalog, iteration_id: int) -> DataFrame:
    """Clip and upload samples per merged class of one iteration."""
    return training_set(cat, iteration_id).groupBy("class_id").agg(
        F.count_if(F.col("origin") == "clip").alias("clips"),
        F.count_if(F.col("origin") == "upload").alias("uploads"),
        F.count(F.lit(1)).alias("samples"))


def split_samples(samples: DataFrame, train_fraction: float = 0.8, buckets: int = 1024) -> DataFrame:
    """Deterministic per-class train/verify split with exactly ``round(f * n)`` training rows.

    Samples are ordered within their class by a hash of their name.  To keep a
    huge class out of a single task, the hash is first cut into ``buckets``
    ranges: per-(class, bucket) counts (a small table) locate the bucket where
    the cut falls, and only that bucket is ranked row by row.
    """
    h = F.xxhash64("class_id", "sample_name")
    s = samples.select("class_id", "sample_name").withColumn("_h", h).withColumn(
        "_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = s.groupBy("class_id", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("class_id").orderBy("_b")
    counts = (counts.withColumn("_before", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_total", F.sum("_n").over(Window.partitionBy("class_id")))
              .withColumn("_before", F.coalesce("_before", F.lit(0)))
              .withColumn("_cut", F.round(F.col("_total") * F.lit(train_fraction)).cast("long")))
    joined = s.join(counts.select("class_id", "_b", "_n", "_before", "_cut"), ["class_id", "_b"])
    in_cut = (F.col("_before") < F.col("_cut")) & (F.col("_before") + F.col("_n") > F.col("_cut"))
    whole = joined.where(~in_cut).withColumn(
        "role", F.when(F.col("_before") + F.col("_n") <= F.col("_cut"), "train").otherwise("verify"))
    rank = F.row_number().over(Window.partitionBy("class_id", "_b").orderBy("_h", "sample_name"))
    part = (joined.where(in_cut).withColumn("_r", rank)
            .withColumn("role", F.when(F.col("_before") + F.col("_r") <= F.col("_cut"), "train")
                        .otherwise("verify")))
    cols = ["class_id", "sample_name", "role"]
    return whole.select(*cols).unionByName(part.select(*cols))
