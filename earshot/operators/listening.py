"""Detections beside each other and beside what people heard: events, comparisons, accuracy, labelling order.

Offsets are seconds from the start of a recording.  Whether something lies near
a point in time is decided by time slots that keep only their first and last
offset, so a spot that was labelled a thousand times costs no more than one
label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import merged_class
from earshot.operators.scores import DEFAULT_THRESHOLD, above_threshold
from earshot.session import materialize

# Length of a scored window, and how far apart two offsets that mean one sound may be.
WINDOW_SECS = 4.0


def with_near(points: DataFrame, others: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add boolean ``name``: whether ``others`` has an offset less than ``WINDOW_SECS`` away with equal ``keys``.

    Both sides have ``keys`` and ``offset``; null or NaN offsets are near nothing.
    """
    def slot(offset: Column) -> Column:
        return F.floor(offset.cast("double") / WINDOW_SECS).cast("double")

    real = others.where(F.col("offset").isNotNull() & ~F.isnan("offset"))
    spans = real.groupBy(*keys, slot(F.col("offset")).alias("_slot")).agg(
        F.min(F.col("offset").cast("double")).alias("first"), F.max(F.col("offset").cast("double")).alias("last"))
    none = F.lit(None).cast("double")

    def reach(to: Column, within: bool, before: Column, after: Column) -> Column:
        return F.struct(to.alias("_slot"), F.lit(within).alias("within"), before.alias("before"), after.alias("after"))

    here = F.col("_slot")
    reached = spans.select(*keys, F.inline(F.array(
        reach(here, True, none, none), reach(here + 1, False, F.col("last"), none),
        reach(here - 1, False, none, F.col("first"))))).groupBy(*keys, "_slot").agg(
            F.bool_or("within").alias("_within"), F.max("before").alias("_before"), F.min("after").alias("_after"))
    at = F.col("offset").cast("double")
    near = F.col("_within") | (at - F.col("_before") < WINDOW_SECS) | (F.col("_after") - at < WINDOW_SECS)
    return (points.withColumn("_slot", slot(F.col("offset"))).join(reached, [*keys, "_slot"], "left")
            .withColumn(name, F.coalesce(near, F.lit(False))).drop("_slot", "_within", "_before", "_after"))


def sound_events(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Detections in consecutive windows joined into events with a start, an end and a peak.

    ``scores`` holds ``iteration_id, file_name, offset, label_id, probability``.
    An event goes on while each offset is exactly one window after the last.
    """
    keys = ["iteration_id", "file_name", "label_id"]
    found = above_threshold(scores, threshold).groupBy(*keys, F.col("offset").cast("double").alias("offset")).agg(
        F.max("probability").alias("probability"))
    in_time = Window.partitionBy(*keys).orderBy("offset")
    goes_on = F.coalesce(F.col("offset") == F.lag("offset").over(in_time) + WINDOW_SECS, F.lit(False))
    numbered = found.withColumn("_starts", (~goes_on).cast("int")).withColumn("_event", F.sum("_starts").over(in_time))
    return numbered.groupBy(*keys, "_event").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + WINDOW_SECS).alias("end_offset"),
        F.count(F.lit(1)).alias("windows"), F.max("probability").alias("peak_probability")).drop("_event")


def compare_iterations(scores: DataFrame, iterations: DataFrame, models: DataFrame,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per pair of a project's iterations and label: windows where both, or only one of them, detect it.

    Only windows that both iterations scored count.
    """
    projects = (iterations.select(F.col("id").alias("iteration_id"), "model_id")
                .join(models.select(F.col("id").alias("model_id"), "project_id"), "model_id")
                .where(F.col("project_id").isNotNull())
                .join(scores.select("iteration_id").distinct(), "iteration_id", "left_semi")
                .select("iteration_id", "project_id").distinct())
    pairs = (projects.withColumnRenamed("iteration_id", "iteration_a")
             .join(projects.withColumnRenamed("iteration_id", "iteration_b"), "project_id")
             .where("iteration_a < iteration_b").select("iteration_a", "iteration_b").distinct())
    detects = F.col("probability").cast("double") >= F.lit(float(threshold))
    windows = scores.groupBy("iteration_id", "file_name", "offset").agg(
        F.collect_set("label_id").alias("scored"), F.collect_set(F.when(detects, F.col("label_id"))).alias("detected"))

    def side(name: str) -> DataFrame:
        return windows.select(F.col("iteration_id").alias(f"iteration_{name}"), "file_name", "offset",
                              F.col("scored").alias(f"scored_{name}"), F.col("detected").alias(f"detected_{name}"))

    common = side("a").join(pairs, "iteration_a").join(side("b"), ["iteration_b", "file_name", "offset"])
    # The row without a label counts the pair's windows.
    labels = F.array_union(F.array_union("scored_a", "scored_b"), F.array(F.lit(None).cast("int")))
    each = common.select("iteration_a", "iteration_b", "detected_a", "detected_b", F.explode(labels).alias("label_id"))
    by_a, by_b = (F.coalesce(F.array_contains(f"detected_{name}", F.col("label_id")), F.lit(False)) for name in "ab")
    counts = each.groupBy("iteration_a", "iteration_b", "label_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(by_a & by_b).alias("both"),
        F.count_if(by_a & ~by_b).alias("only_a"), F.count_if(by_b & ~by_a).alias("only_b"))
    of_pair = Window.partitionBy("iteration_a", "iteration_b")
    return (counts.withColumn("windows", F.max(F.when(F.col("label_id").isNull(), F.col("rows"))).over(of_pair))
            .where(F.col("label_id").isNotNull())
            .select("iteration_a", "iteration_b", "label_id", "windows", "both", "only_a", "only_b"))


def field_accuracy(scores: DataFrame, labeled_clips: DataFrame, model_labels: DataFrame,
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per iteration and class: how many detections annotators confirm, and how many labelled spots were found."""
    sure = labeled_clips.where(F.col("certain") & F.col("offset").isNotNull() & ~F.isnan("offset")).select(
        "file_name", "offset", "label_id").distinct()
    classes = model_labels.select("iteration_id", "label_id", merged_class().cast("long").alias("class_id")).distinct()
    scored = scores.select("iteration_id", "file_name").distinct()
    spots = (sure.join(classes, "label_id").join(scored, ["iteration_id", "file_name"], "left_semi")
             .select("iteration_id", "file_name", "class_id", "offset").distinct())
    detections = above_threshold(scores, threshold).select(
        "iteration_id", "file_name", F.col("label_id").cast("long").alias("class_id"), "offset").distinct()
    keys = ["iteration_id", "file_name", "class_id"]
    judged = with_near(with_near(detections, sure, ["file_name"], "judged"), spots, keys, "confirmed")
    found = with_near(spots, detections, keys, "found")
    no = F.lit(0).cast("long")
    sides = judged.groupBy("iteration_id", "class_id").agg(
        F.count(F.lit(1)).alias("detections"), F.count_if("judged").alias("judged"),
        F.count_if("confirmed").alias("confirmed")).withColumns({"spots": no, "found": no}).unionByName(
            found.groupBy("iteration_id", "class_id").agg(
                F.count(F.lit(1)).alias("spots"), F.count_if("found").alias("found"))
            .withColumns({"detections": no, "judged": no, "confirmed": no}))
    counts = ["detections", "judged", "confirmed", "spots", "found"]
    return (sides.groupBy("iteration_id", "class_id").agg(*(F.sum(c).alias(c) for c in counts))
            .withColumns({"precision": F.try_divide(F.col("confirmed").cast("double"), F.col("judged")),
                          "recall": F.try_divide(F.col("found").cast("double"), F.col("spots"))}))


def labeling_queue(scores: DataFrame, labeled_clips: DataFrame) -> DataFrame:
    """Scored windows in the order in which human labels would teach each iteration most.

    Windows nobody labelled come first, then those whose two best labels are
    closest.  Windows without any probability above 0 were too short to score.
    """
    keys = ["iteration_id", "file_name", "offset"]
    best = scores.groupBy(*keys, "label_id").agg(F.max("probability").alias("probability"))
    ranked = best.where(F.col("probability").isNotNull()).groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct((-F.col("probability")).alias("order"), "label_id", "probability"))).alias("top"))
    first, second = F.col("top")[0], F.get("top", F.lit(1))["probability"]
    windows = ranked.where(first["probability"] > 0).select(
        *keys, first["label_id"].alias("label_id"), first["probability"].alias("probability"),
        (first["probability"].cast("double") - F.coalesce(second.cast("double"), F.lit(0.0))).alias("margin"))
    known = with_near(windows, labeled_clips.select("file_name", "offset"), ["file_name"], "labelled")
    return number_rows(known, "iteration_id", ["labelled", "margin", "file_name", "offset"], "position").select(
        "iteration_id", "file_name", "offset", "label_id", "probability", "margin", "labelled", "position")


def number_rows(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number each group's rows from 1 in ``order``, with the rows of one group spread over many tasks.

    Rows are dealt out by ranges of ``order``; each range is numbered on its own,
    after the rows of the ranges before it.
    """
    dealt = materialize(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        F.col(group).alias("_group"), F.col("_range").alias("_at"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return (dealt.withColumn("_own", own)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at")))
            .withColumn(name, F.col("_own") + F.col("_before")).drop("_own", "_range", "_group", "_at", "_before"))
