"""Session settings and the shared working folder.

Jobs read their working folder (models, staged scores, checkpoints) from the
session's ``spark.checkpoint.dir``, the shared location a cluster names for
lineage cuts.  Only when that setting is absent, as in a local test session, is
a private folder created.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and small Arrow batches because audio rows are large.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_session(master: str | None = None, app_name: str = "earshot", **conf: str) -> SparkSession:
    """Build (or reuse) a session with earshot's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings earshot needs to an existing session.

    Only the UTC session zone and the Arrow batch size are forced: the first
    because the catalog stores naive UTC timestamps, the second because a
    default batch of 10,000 audio windows would not fit a Python worker.  The
    limit in bytes counts too, as a worker holds a batch's samples several times
    over while it turns them into numbers.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")) > 64:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SESSION_DEFAULTS["spark.sql.execution.arrow.maxBytesPerBatch"])
    return spark


def workspace(spark: SparkSession) -> str:
    """The shared folder for models, staged tables and lineage cuts.

    It is the session's ``spark.checkpoint.dir``.  When the session names none
    (a local session), a new private folder is created and registered so that
    ``DataFrame.checkpoint()`` works too.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="earshot-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def subfolder(spark: SparkSession, *parts: str) -> str:
    """A path inside the workspace."""
    return os.path.join(workspace(spark), *parts)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by a local session's Python workers (once per context).

    A cluster installs the package on every node, so nothing is shipped there;
    in local mode the archive is built on the one machine that runs everything.
    """
    sc = spark.sparkContext
    if getattr(sc, "_earshot_shipped", False) or not sc.master.startswith("local"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="earshot-lib-")
    archive = shutil.make_archive(os.path.join(staging, "earshot"), "zip", root_dir=os.path.dirname(package),
                                  base_dir=os.path.basename(package))
    sc.addPyFile(archive)
    sc._earshot_shipped = True


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder of the workspace and read it back, its lineage cut.

    The plan runs once, adaptive execution fits the number of files to the rows,
    and Spark knows the size of what it reads back.
    """
    folder = subfolder(df.sparkSession, "steps", uuid.uuid4().hex)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
