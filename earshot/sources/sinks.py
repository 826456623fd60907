"""Result tables: detections, training errors and catalog snapshots.

All are plain Parquet tables.  Rows are appended in place; anything that takes the
place of earlier rows is written as a new table to a new folder, with the rows that
stay, so readers of the old one aren't disturbed and a failure leaves it as it was.
Tables that must agree are written below one folder, to be read once all are there.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.operators.scores import MODEL_OUTPUTS
from earshot.session import subfolder

TRAINING_ERRORS = T.StructType([
    T.StructField("iteration_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("offset", T.DoubleType()),
    T.StructField("should_be_id", T.IntegerType()),
    T.StructField("came_out_id", T.IntegerType()),
])

# Writers a detection load may use at once, as a database would allow.
MAX_WRITERS = 8


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a table inside the session's workspace."""
    return subfolder(spark, "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a result table; an absent one reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path).select(schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_rows(df: DataFrame, path: str, max_writers: int = MAX_WRITERS) -> None:
    """Append to the table at ``path`` with at most ``max_writers`` concurrent writers.

    A shuffle (not a coalesce) narrows the writers, so the work upstream keeps its
    own parallelism.
    """
    df.repartition(max_writers).write.mode("append").parquet(path)


def replace_iterations(earlier: DataFrame, rows: DataFrame, replaced: DataFrame) -> DataFrame:
    """``earlier`` with ``rows`` in place of all it has for the ``iteration_id`` values of ``replaced``."""
    gone = replaced.select(F.col("iteration_id").cast("long")).distinct()
    return earlier.join(gone, "iteration_id", "left_anti").select(earlier.columns).unionByName(rows)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a whole table as a new folder (which must not exist yet)."""
    df.write.mode("errorifexists").parquet(path)


def write_together(folder: str, **tables: DataFrame) -> None:
    """Write tables that must agree to ``folder/<name>``; pass the folder on to readers only afterwards."""
    for name, table in tables.items():
        write_snapshot(table, f"{folder}/{name}")


def _write_whole(df: DataFrame, folder: str, name: str) -> None:
    """Write ``df`` to a folder without a final name, then rename it to ``folder/name``."""
    hadoop = df.sparkSession._jvm.org.apache.hadoop.fs
    target = hadoop.Path(f"{folder}/{name}")
    attempt = hadoop.Path(f"{folder}/_attempt-{uuid.uuid4().hex}")
    df.write.parquet(attempt.toString())
    files = target.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    if not files.rename(attempt, target):
        raise OSError(f"cannot rename {attempt.toString()} to {target.toString()}")


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a streaming batch to ``folder/batch=<id>`` exactly once.

    The rows go to a folder of their own that is renamed when complete, so a
    crash leaves no half-written batch under that name.  A replayed batch finds
    the complete one and leaves it.
    """
    spark = df.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(f"{folder}/batch={batch_id}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(hadoop.Path(target, "_SUCCESS")):
        return
    if files.exists(target):
        # Remains of a writer that did not rename: they hold no committed rows.
        df.write.mode("append").parquet(target.toString())
        return
    _write_whole(df, folder, f"batch={batch_id}")


def append_detections(df: DataFrame, path: str, max_writers: int = MAX_WRITERS) -> None:
    """Append detection rows to a ``model_outputs`` table."""
    append_rows(df.select(*[F.col(f.name).cast(f.dataType) for f in MODEL_OUTPUTS.fields]), path, max_writers)


def read_detections(spark: SparkSession, path: str) -> DataFrame:
    return read_result(spark, path, MODEL_OUTPUTS)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", max_writers: int = MAX_WRITERS,
               batch_size: int = 1000, properties: dict | None = None) -> None:
    """Write to a database table over at most ``max_writers`` connections."""
    (df.write.mode(mode).option("numPartitions", max_writers).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))
