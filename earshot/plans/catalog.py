"""Catalog jobs: each takes a session and the folder of catalog tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import catalog as ops
from earshot.operators import quality, uploads
from earshot.plans.defaults import EXAMPLE_ITERATION, EXAMPLE_PROJECT
from earshot.sources import sinks
from earshot.sources.catalog import read_catalog


def annotator_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per annotator: labels, recordings, certain labels and active period."""
    cat = read_catalog(spark, root)
    return ops.annotator_activity(cat.labeled_clips, cat.users)


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Spots labelled by several annotators and whether they agree."""
    return ops.label_agreement(read_catalog(spark, root).labeled_clips)


def unlabelled_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Recordings of each project that nobody has labelled yet."""
    return ops.unlabelled_recordings(read_catalog(spark, root))


def duplicate_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Recording names catalogued more than once, with the path detection will use."""
    return ops.duplicate_recordings(read_catalog(spark, root).audio_files)


def orphan_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Files in the recordings area that no catalog row points to."""
    cat = read_catalog(spark, root)
    return ops.orphan_lake_files(cat.lake_files, cat.audio_files)


def iteration_overview(spark: SparkSession, root: str) -> DataFrame:
    """One line per model iteration."""
    return ops.iteration_overview(read_catalog(spark, root))


def labels_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Labels added per project and calendar month."""
    return ops.labels_per_month(read_catalog(spark, root))


def project_clips(spark: SparkSession, root: str, project: str = EXAMPLE_PROJECT) -> DataFrame:
    """All labels of one named project with names resolved."""
    return ops.project_clips(read_catalog(spark, root), project)


def training_clips(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Certain labels one iteration trains on."""
    return ops.training_clips(read_catalog(spark, root), iteration_id)


def iteration_files(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Every catalogued recording of an iteration's project."""
    return ops.iteration_files(read_catalog(spark, root), iteration_id)


def iteration_recordings(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Distinct recordings of an iteration's project with one chosen path."""
    return ops.iteration_recordings(read_catalog(spark, root), iteration_id)


def iteration_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each iteration's chosen labels with their merged class."""
    return ops.iteration_classes(read_catalog(spark, root).model_labels)


def certain_clips(spark: SparkSession, root: str) -> DataFrame:
    """Labels marked certain."""
    return ops.certain_clips(read_catalog(spark, root).labeled_clips)


def project_label_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per project and label: rows, certain rows, recordings, annotators."""
    return ops.project_label_summary(read_catalog(spark, root))


def labels_since_iteration_update(spark: SparkSession, root: str) -> DataFrame:
    """Per iteration: certain labels in scope and how many changed since its last update."""
    return ops.labels_since_iteration_update(read_catalog(spark, root))


def training_samples(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Distinct training clips of one iteration in their merged classes."""
    return ops.training_samples(read_catalog(spark, root), iteration_id)


def label_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every iteration label paired with its WAV uploads."""
    return uploads.label_uploads(read_catalog(spark, root))


def upload_counts(spark: SparkSession, root: str) -> DataFrame:
    """WAV uploads each iteration label contributes."""
    return uploads.upload_counts(read_catalog(spark, root))


def list_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of the uploads store."""
    return uploads.list_uploads(read_catalog(spark, root).lake_files)


def training_set(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """One iteration's full sample set: clips plus uploads, collisions resolved."""
    return uploads.training_set(read_catalog(spark, root), iteration_id)


def class_balance(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION) -> DataFrame:
    """Clip and upload samples per merged class."""
    return uploads.class_balance(read_catalog(spark, root), iteration_id)


def split_samples(spark: SparkSession, root: str, iteration_id: int = EXAMPLE_ITERATION,
                  train_fraction: float = 0.8) -> DataFrame:
    """Deterministic 80/20 split of one iteration's samples within every class."""
    return uploads.split_samples(uploads.training_set(read_catalog(spark, root), iteration_id), train_fraction)


def validate_catalog(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Failing-row counts per table and check; also writes the rows apart.

    ``output`` (by default a new folder of the workspace) gets ``quarantine``, each
    failing row once with the names of its checks, and ``validated/<table>`` with
    the rows that pass every check.
    """
    cat = read_catalog(spark, root)
    report, quarantine, validated = quality.validate_catalog(cat)
    # Nothing in these tables refers to others; reading them checks their columns.
    validated |= {"projects": cat.projects, "sound_labels": cat.sound_labels, "users": cat.users,
                  "ml_models": cat.ml_models, "model_iterations": cat.iterations}
    folder = output or sinks.new_table_path(spark, "validation")
    sinks.write_snapshot(quarantine, f"{folder}/quarantine")
    for table, rows in validated.items():
        sinks.write_snapshot(rows, f"{folder}/validated/{table}")
    return report


def resolve_merge_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each iteration's label merges followed to their end."""
    return quality.resolve_merge_chains(spark, read_catalog(spark, root).model_labels)


def approx_distinct_labelled_spots(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct labelled spots and recordings per label."""
    return ops.approx_distinct_labelled_spots(read_catalog(spark, root).labeled_clips, rsd)
