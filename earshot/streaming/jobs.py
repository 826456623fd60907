"""Incremental jobs with Structured Streaming.

Each job reads a catalog table as a stream of new rows, joins it with static
catalog tables, and writes to a sink whose progress is kept in a checkpoint
folder: a restart with the same checkpoint neither loses nor repeats rows.
Sinks are either Spark's exactly-once file sink or ``foreachBatch`` writes
into a folder named after the batch id, which a replayed batch finds
already committed and leaves alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.columns import clip_name
from earshot.operators import catalog as cat_ops
from earshot.operators import quality, scores, uploads
from earshot.sources.catalog import SCHEMAS, Catalog
from earshot.sources.sinks import write_batch


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A catalog table read as a stream of files, with its declared schema.

    The stream picks up ``<name>.parquet`` and whatever lands beside it later as
    ``<name>-<anything>.parquet``.  Each may be a file or a folder of files, which
    may grow too.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{root.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")


def run_to_files(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                 once: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder with the exactly-once file sink."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if once else w
    return w.start()


def batch_folder_writer(targets: dict[str, tuple[callable, str]]):
    """``foreachBatch`` function writing each derived frame to ``<folder>/batch=<id>``.

    A replayed batch finds its folder already committed and leaves it as it is.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for derive, folder in targets.values():
                write_batch(derive(batch), folder, batch_id)
        finally:
            batch.unpersist()
    return write


def label_quarantine(labels: DataFrame, cat: Catalog) -> DataFrame:
    """Label rows (stream or batch) with the names of the catalog checks they fail."""
    flagged = quality.label_flags(labels, cat.audio_files, cat.sound_labels, cat.users)
    return flagged.withColumn("reasons", quality.reasons(quality.LABEL_CHECKS)).select(
        *labels.columns, "reasons")


def clip_requests(labels: DataFrame, cat: Catalog) -> DataFrame:
    """Distinct clips to extract per project, from label rows (stream or batch).

    The path of a file in a project depends on the static catalog only, so it
    is looked up per row; the stream itself only deduplicates spots.  No
    watermark is set: a late label is never dropped.
    """
    paths = (cat_ops.catalog_projects(cat, known_projects=True).where(F.col("name").isNotNull())
             .groupBy("project_id", F.col("name").alias("file_name")).agg(F.min("path").alias("path")))
    names = cat.sound_labels.select(F.col("id").alias("label_id"), F.col("name").alias("label"))
    users = cat.users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user"))
    rows = (labels.select("file_name", "offset", "label_id", "user_id")
            .join(paths, "file_name").join(names, "label_id").join(users, "user_id")
            .select("project_id", "label", "file_name", "offset", "path"))
    return rows.dropDuplicates(["project_id", "label", "file_name", "offset"]).select(
        "project_id", "label", "file_name", "offset", "path",
        clip_name("file_name", "offset").alias("sample_name"))


def upload_inventory(lake_files: DataFrame) -> DataFrame:
    """Uploads directly in numbered label folders, from file-store rows (stream or batch)."""
    return uploads.list_uploads(lake_files.select("path", "name", "length"))


def staged_detections(staged: DataFrame, threshold: float = scores.DEFAULT_THRESHOLD) -> DataFrame:
    """Detection rows of staged score records (stream or batch)."""
    return scores.to_detections(scores.above_threshold(scores.explode_staged_scores(staged), threshold))
