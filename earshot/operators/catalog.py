"""Catalog operators: how recordings, labels and iterations reach their projects.

A recording (``audio_files`` row) reaches project P when its ``sn`` equals an
``equipment.serial_number`` exactly, that recorder's station exists and the
station's ``project_id`` is P.  An iteration reaches its project through its
model.  Dimension tables are joined without hints: Spark broadcasts them when
the Parquet statistics prove them small and otherwise shuffles, and adaptive
execution re-plans (and splits skewed keys such as the hot recording) at run
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import clip_name, file_uri, merged_class
from earshot.sources.catalog import Catalog


def recorder_projects(cat: Catalog, known_projects: bool = False) -> DataFrame:
    """``serial_number, station_id, project_id`` for every recorder placed at a station with a project."""
    st = cat.stations.where(F.col("project_id").isNotNull()).select(
        F.col("id").alias("station_id"), "project_id")
    if known_projects:
        st = st.join(cat.projects.select(F.col("id").alias("project_id")), "project_id", "left_semi")
    return cat.equipment.where(F.col("station_id").isNotNull()).join(st, "station_id").select(
        "serial_number", "station_id", "project_id")


def catalog_projects(cat: Catalog, known_projects: bool = False) -> DataFrame:
    """Catalog rows that reach a project: ``name, path, sn, station_id, project_id``.

    Each catalog row reaches at most one project, because serial numbers are unique.
    """
    rec = recorder_projects(cat, known_projects)
    return cat.audio_files.join(rec, cat.audio_files["sn"] == rec["serial_number"]).select(
        "name", "path", "sn", "station_id", "project_id")


def project_files(cat: Catalog, known_projects: bool = False) -> DataFrame:
    """Distinct ``(project_id, name)`` pairs: which recordings belong to which project."""
    return catalog_projects(cat, known_projects).where(F.col("name").isNotNull()).select(
        "project_id", "name").distinct()


def iteration_project(cat: Catalog, iteration_id: int | None = None) -> DataFrame:
    """``iteration_id, project_id, updated, status`` for iterations whose model is known."""
    it = cat.iterations
    if iteration_id is not None:
        it = it.where(F.col("id") == F.lit(iteration_id))
    models = cat.ml_models.select(F.col("id").alias("model_id"), "project_id")
    return it.join(models, "model_id").select(
        F.col("id").alias("iteration_id"), "project_id", "updated", "status")


def iteration_classes(model_labels: DataFrame) -> DataFrame:
    """Every chosen label of every iteration with the class it trains as (one-hop merge)."""
    return model_labels.select("iteration_id", "label_id", "combine_with_id",
                               merged_class().alias("class_id"))


def certain_clips(labeled_clips: DataFrame) -> DataFrame:
    """Labels marked certain; false and null both drop."""
    return labeled_clips.where(F.col("certain"))


def iteration_files(cat: Catalog, iteration_id: int) -> DataFrame:
    """Every catalog row of the iteration's project: ``path, file_name``; repeats kept."""
    proj = iteration_project(cat, iteration_id).select("project_id")
    return catalog_projects(cat, known_projects=True).join(proj, "project_id").select(
        "path", F.col("name").alias("file_name"))


def dedupe_files(files: DataFrame) -> DataFrame:
    """One row per non-null ``file_name`` with its smallest non-null path and lake name."""
    return (files.where(F.col("file_name").isNotNull())
            .groupBy("file_name").agg(F.min("path").alias("path"))
            .select("file_name", "path", file_uri("path", "file_name").alias("name")))


def iteration_recordings(cat: Catalog, iteration_id: int) -> DataFrame:
    """Distinct recordings of an iteration's project with their chosen path and lake name."""
    return dedupe_files(iteration_files(cat, iteration_id))


def duplicate_recordings(audio_files: DataFrame) -> DataFrame:
    """Names catalogued more than once, with the path a detection run will use."""
    return (audio_files.where(F.col("name").isNotNull())
            .groupBy(F.col("name").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("path").alias("paths"),
                 F.min("path").alias("chosen_path"))
            .where(F.col("rows") > 1))


def annotator_activity(labeled_clips: DataFrame, users: DataFrame) -> DataFrame:
    """Per annotator: labels, recordings, certain labels and the span of their modified times."""
    per_user = labeled_clips.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("labels"),
        F.countDistinct("file_name").alias("files"),
        F.count_if(F.col("certain")).alias("certain_labels"),
        F.min("modified").alias("first_modified"),
        F.max("modified").alias("last_modified"),
    )
    names = users.select(F.col("id").alias("user_id"), "name")
    return per_user.join(names, "user_id", "left").select(
        "user_id", "name", "labels", "files", "certain_labels", "first_modified", "last_modified")


def label_agreement(labeled_clips: DataFrame) -> DataFrame:
    """Spots labelled by two or more annotators, with the number of distinct labels they gave."""
    spots = labeled_clips.where(F.col("file_name").isNotNull() & F.col("offset").isNotNull())
    return (spots.groupBy("file_name", "offset")
            .agg(F.countDistinct("user_id").alias("users"), F.countDistinct("label_id").alias("labels"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("users") >= 2)
            .withColumn("agree", F.col("labels") == 1))


def unlabelled_recordings(cat: Catalog) -> DataFrame:
    """Recordings of each project that no label refers to, with their smallest path."""
    labelled = cat.labeled_clips.where(F.col("file_name").isNotNull()).select(
        F.col("file_name").alias("name")).distinct()
    rows = catalog_projects(cat, known_projects=True).where(F.col("name").isNotNull())
    return (rows.join(labelled, "name", "left_anti")
            .groupBy("project_id", F.col("name").alias("file_name"))
            .agg(F.min("path").alias("path")))


def orphan_lake_files(lake_files: DataFrame, audio_files: DataFrame) -> DataFrame:
    """Files under ``/lake/`` that no catalog row points to."""
    lake = lake_files.where(F.col("path").startswith("/lake/")).select("path", "name", "length")
    keys = audio_files.select("path", "name").where(F.col("path").isNotNull() & F.col("name").isNotNull())
    return lake.join(keys, ["path", "name"], "left_anti")


def project_labels(cat: Catalog, known_projects: bool = False) -> DataFrame:
    """Label rows with the project(s) their recording belongs to; each row once per project."""
    pf = project_files(cat, known_projects).withColumnRenamed("name", "file_name")
    return cat.labeled_clips.join(pf, "file_name")


def project_label_summary(cat: Catalog) -> DataFrame:
    """Per project and label: rows, certain rows, recordings and annotators."""
    return project_labels(cat).groupBy("project_id", "label_id").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count_if(F.col("certain")).alias("certain_rows"),
        F.countDistinct("file_name").alias("files"),
        F.countDistinct("user_id").alias("users"),
    )


def labels_per_month(cat: Catalog) -> DataFrame:
    """Labels added per project and UTC calendar month of their modified time."""
    month = F.date_trunc("month", F.col("modified")).cast("timestamp_ntz")
    return project_labels(cat).groupBy("project_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("labels"), F.count_if(F.col("certain")).alias("certain_labels"))


def project_clips(cat: Catalog, project: str) -> DataFrame:
    """All labels of the project named exactly ``project``, with path, label, sub-label and annotator names."""
    proj = cat.projects.where(F.col("name") == F.lit(project)).select(F.col("id").alias("project_id"))
    rows = catalog_projects(cat).join(proj, "project_id").select(F.col("name").alias("file_name"), "path")
    labels = cat.sound_labels.select(F.col("id").alias("label_id"), F.col("name").alias("label"))
    subs = cat.sound_labels.select(F.col("id").alias("sub_label_id"), F.col("name").alias("sub_label"))
    users = cat.users.select(F.col("id").alias("user_id"), F.col("name").alias("user"))
    return (cat.labeled_clips.join(rows, "file_name")
            .join(labels, "label_id").join(users, "user_id").join(subs, "sub_label_id", "left")
            .select("path", "file_name", "offset", "label", "sub_label", "certain", "notes", "modified", "user"))


def all_project_clips(cat: Catalog) -> DataFrame:
    """``project_clips`` for every project at once, with ``project_id``."""
    rows = catalog_projects(cat, known_projects=True).select(
        "project_id", F.col("name").alias("file_name"), "path")
    labels = cat.sound_labels.select(F.col("id").alias("label_id"), F.col("name").alias("label"))
    users = cat.users.select(F.col("id").alias("user_id"))
    return (cat.labeled_clips.join(rows, "file_name").join(labels, "label_id")
            .join(users, "user_id", "left_semi")
            .select("project_id", "path", "file_name", "offset", "label"))


def training_clips(cat: Catalog, iteration_id: int) -> DataFrame:
    """Certain labels of the iteration's chosen labels on recordings of its own project."""
    proj = iteration_project(cat, iteration_id).select("project_id")
    chosen = cat.model_labels.where(F.col("iteration_id") == F.lit(iteration_id)).select(
        "label_id", "combine_with_id")
    rows = catalog_projects(cat, known_projects=True).join(proj, "project_id").select(
        F.col("name").alias("file_name"), "path")
    return (certain_clips(cat.labeled_clips).select("file_name", "offset", "label_id")
            .join(chosen, "label_id").join(rows, "file_name")
            .select("path", "file_name", "offset", "label_id", "combine_with_id"))


def training_samples(cat: Catalog, iteration_id: int) -> DataFrame:
    """Distinct training clips of an iteration, named and placed in their merged class.

    ``sample_name`` is ``<label>-<file>-<offset>.wav`` with the label before
    merging, so two labels merged into one class stay two samples.
    """
    clips = training_clips(cat, iteration_id).select(
        merged_class().alias("class_id"),
        clip_name("file_name", "offset", "label_id").alias("sample_name"),
        "label_id", "file_name", "offset", "path")
    return clips.groupBy("class_id", "sample_name").agg(
        F.min("label_id").alias("label_id"), F.min("file_name").alias("file_name"),
        F.min("offset").alias("offset"), F.min("path").alias("path"))


def iteration_overview(cat: Catalog) -> DataFrame:
    """One line per iteration: status, project, labels, classes, recordings in scope and stored accuracy."""
    models = cat.ml_models.select(F.col("id").alias("model_id"), "project_id")
    labels = cat.model_labels.groupBy(F.col("iteration_id").alias("id")).agg(
        F.count(F.lit(1)).alias("labels"), F.countDistinct(merged_class()).alias("classes"))
    recs = project_files(cat).groupBy("project_id").agg(F.count(F.lit(1)).alias("recordings"))
    return (cat.iterations.join(models, "model_id", "left")
            .join(labels, "id", "left").join(recs, "project_id", "left")
            .select("id", "status", "project_id",
                    F.coalesce("labels", F.lit(0)).alias("labels"),
                    F.coalesce("classes", F.lit(0)).alias("classes"),
                    F.coalesce("recordings", F.lit(0)).alias("recordings"),
                    "accuracy"))


def labels_since_iteration_update(cat: Catalog) -> DataFrame:
    """Per iteration: certain labels it would train on, and how many changed since it was updated."""
    it = iteration_project(cat).select("iteration_id", "project_id", F.col("updated").alias("it_updated"))
    chosen = cat.model_labels.where(F.col("label_id").isNotNull()).select(
        "iteration_id", "label_id").distinct()
    scope = chosen.join(it, "iteration_id")
    pf = project_files(cat).withColumnRenamed("name", "file_name")
    counted = (certain_clips(cat.labeled_clips).select("file_name", "label_id", "modified")
               .join(scope, "label_id")
               .join(pf, ["project_id", "file_name"], "left_semi")
               .groupBy("iteration_id").agg(
                   F.count(F.lit(1)).alias("all_labels"),
                   F.count_if(F.col("modified") > F.col("it_updated")).alias("newer_labels")))
    return (cat.iterations.select(F.col("id").alias("iteration_id"), "status", "updated")
            .join(counted, "iteration_id", "left")
            .select("iteration_id", "status", "updated",
                    F.coalesce("all_labels", F.lit(0)).alias("all_labels"),
                    F.coalesce("newer_labels", F.lit(0)).alias("newer_labels")))


def label_drift(cat: Catalog) -> DataFrame:
    """Per iteration and class: its share among certain labels when the iteration was updated, and now.

    ``position`` ranks an iteration's classes by how far the share moved, compared
    as whole numbers.  Shares are null where no label is that old.
    """
    its = iteration_project(cat).select("iteration_id", "project_id", F.col("updated").alias("it_updated")).distinct()
    chosen = cat.model_labels.where(F.col("label_id").isNotNull()).select(
        "iteration_id", "label_id", merged_class().cast("long").alias("class_id")).distinct()
    files = project_files(cat, known_projects=True).withColumnRenamed("name", "file_name")
    counts = (certain_clips(cat.labeled_clips).where(F.col("modified").isNotNull())
              .select("file_name", "label_id", "modified").join(chosen.join(its, "iteration_id"), "label_id")
              .join(files, ["project_id", "file_name"], "left_semi")
              .groupBy("iteration_id", "class_id").agg(
                  F.count_if(F.col("modified") <= F.col("it_updated")).alias("labels_then"),
                  F.count(F.lit(1)).alias("labels_now")))
    # One row per class: an iteration's rows are few.
    whole = Window.partitionBy("iteration_id")
    totals = counts.withColumns({"_then": F.sum("labels_then").over(whole), "_now": F.sum("labels_now").over(whole)})
    share_then = F.try_divide(F.col("labels_then").cast("double"), F.col("_then"))
    share_now = F.col("labels_now").cast("double") / F.col("_now")

    def exact(left: str, right: str) -> F.Column:
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    moved = F.abs(exact("labels_now", "_then") - exact("labels_then", "_now"))
    position = F.row_number().over(whole.orderBy(moved.desc(), "class_id"))
    return totals.select("iteration_id", "class_id", "labels_then", "labels_now", share_then.alias("share_then"),
                         share_now.alias("share_now"), (share_now - share_then).alias("change"),
                         F.when(F.col("_then") > 0, position).alias("position"))


def station_files(cat: Catalog) -> DataFrame:
    """Distinct ``(file_name, project_id, station_id)`` reached by catalog rows."""
    return catalog_projects(cat).where(F.col("name").isNotNull()).select(
        F.col("name").alias("file_name"), "project_id", "station_id").distinct()


def approx_distinct_labelled_spots(labeled_clips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per label: exact rows, and HyperLogLog++ estimates of distinct spots and recordings.

    The sketches merge map-side, so the cost per label stays bounded however
    many rows one label or one recording holds.
    """
    spot = F.when(F.col("file_name").isNotNull() & F.col("offset").isNotNull(),
                  F.xxhash64("file_name", "offset"))
    return labeled_clips.groupBy("label_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(spot, rsd).alias("spots"),
        F.approx_count_distinct("file_name", rsd).alias("files"))
