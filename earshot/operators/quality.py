"""Catalog checks, quarantine of failing rows, and label merge chains."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.session import materialize
from earshot.sources.catalog import Catalog

# Checks of one label row against the catalog, in report order.
LABEL_CHECKS = ("unknown_file", "bad_offset", "unknown_label", "unknown_sub_label", "unknown_user")


def _flag(df: DataFrame, keys: DataFrame, left: str, right: str, name: str, null_fails: bool) -> DataFrame:
    """Add boolean ``name``: true when ``left`` matches no ``right`` value in ``keys``."""
    k = keys.select(F.col(right).alias(f"_{name}_k")).where(F.col(f"_{name}_k").isNotNull()).distinct() \
        .withColumn(f"_{name}_hit", F.lit(True))
    out = df.join(k, df[left] == k[f"_{name}_k"], "left").drop(f"_{name}_k")
    miss = F.col(f"_{name}_hit").isNull()
    cond = (miss | F.col(left).isNull()) if null_fails else (F.col(left).isNotNull() & miss)
    return out.withColumn(name, cond).drop(f"_{name}_hit")


def label_flags(clips: DataFrame, audio_files: DataFrame, sound_labels: DataFrame, users: DataFrame) -> DataFrame:
    """Label rows with one boolean column per check in ``LABEL_CHECKS``."""
    df = _flag(clips, audio_files, "file_name", "name", "unknown_file", True)
    df = df.withColumn("bad_offset", F.col("offset").isNull() | F.isnan("offset") | (F.col("offset") < 0))
    df = _flag(df, sound_labels, "label_id", "id", "unknown_label", True)
    df = _flag(df, sound_labels, "sub_label_id", "id", "unknown_sub_label", False)
    df = _flag(df, users, "user_id", "id", "unknown_user", True)
    return df


def reasons(checks: tuple[str, ...]) -> F.Column:
    """Names of the failing checks, sorted ascending."""
    return F.array_sort(F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in checks]), lambda x: x.isNotNull()))


def quarantine_labels(clips: DataFrame, audio_files: DataFrame, sound_labels: DataFrame,
                      users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split label rows into (passing rows, failing rows with ``reasons``); repeats stay repeated."""
    cols = clips.columns
    flagged = label_flags(clips, audio_files, sound_labels, users).withColumn("reasons", reasons(LABEL_CHECKS))
    bad = flagged.where(F.size("reasons") > 0).select(*cols, "reasons")
    good = flagged.where(F.size("reasons") == 0).select(*cols)
    return good, bad


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``repeated_row`` counting every copy of a row beyond its first (nulls equal nulls)."""
    cols = df.columns
    key = F.struct(*[F.col(c) for c in cols])
    counted = df.groupBy(key.alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.select("_row.*", "_copies")


def validate_catalog(cat: Catalog) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Check every catalog row against its references.

    Returns ``(report, quarantine, validated)``: failing-row counts per table
    and check (zeros included), each failing row once with all its check
    names, and per checked table the rows passing every check.  A row that is
    a repeat counts once per extra copy under ``repeated_row``.
    """
    report_parts, quarantine_parts, validated = [], [], {}

    def finish(table: str, flagged: DataFrame, checks: list[str], columns: list[str], weight: str | None):
        # ``weight`` is the copy count of a grouped row; counts are per stored row.
        w = F.col(weight) if weight else F.lit(1)
        aggs = []
        for c in checks:
            if c == "repeated_row":
                aggs.append(F.sum(w - 1).alias(c))
            else:
                aggs.append(F.sum(F.when(F.col(c), w).otherwise(0)).alias(c))
        stack = ", ".join(f"'{c}', cast(coalesce(`{c}`, 0) as bigint)" for c in checks)
        report_parts.append(flagged.agg(*aggs).selectExpr(
            f"'{table}' as table_name", f"stack({len(checks)}, {stack}) as (issue, rows)"))
        why = reasons(tuple(c for c in checks if c != "repeated_row"))
        rep = (F.col(weight) > 1) if weight else F.lit(False)
        why = F.when(rep, F.array_sort(F.array_union(why, F.array(F.lit("repeated_row"))))).otherwise(why)
        tagged = flagged.withColumn("reasons", why)
        row = F.to_json(F.struct(*[F.col(c) for c in columns]))
        quarantine_parts.append(tagged.where(F.size("reasons") > 0).select(
            F.lit(table).alias("table_name"), row.alias("row"), "reasons"))
        # The validated snapshot keeps one copy of each row that fails no reference check.
        clean = F.forall("reasons", lambda r: r == F.lit("repeated_row"))
        validated[table] = tagged.where(clean).select(*columns)

    af_cols = cat.audio_files.columns
    af = _with_repeats(cat.audio_files)
    af = af.withColumn("null_name", F.col("name").isNull()).withColumn("null_path", F.col("path").isNull())
    af = _flag(af, cat.equipment, "sn", "serial_number", "unknown_recorder", True)
    finish("audio_files", af, ["null_name", "null_path", "unknown_recorder", "repeated_row"], af_cols, "_copies")

    lc_cols = cat.labeled_clips.columns
    lc = _with_repeats(cat.labeled_clips)
    lc = label_flags(lc, cat.audio_files, cat.sound_labels, cat.users)
    finish("labeled_clips", lc, list(LABEL_CHECKS) + ["repeated_row"], lc_cols, "_copies")

    ms = _flag(cat.stations, cat.projects, "project_id", "id", "unknown_project", True)
    finish("monitoring_stations", ms, ["unknown_project"], cat.stations.columns, None)

    eq = _flag(cat.equipment, cat.stations, "station_id", "id", "unknown_station", False)
    finish("equipment", eq, ["unknown_station"], cat.equipment.columns, None)

    ml = _flag(cat.model_labels, cat.iterations, "iteration_id", "id", "unknown_iteration", True)
    ml = _flag(ml, cat.sound_labels, "label_id", "id", "unknown_label", True)
    ml = ml.withColumn("_target", F.when(F.col("combine_with_id") != 0, F.col("combine_with_id")))
    ml = _flag(ml, cat.sound_labels, "_target", "id", "unknown_merge_target", False)
    finish("model_labels", ml, ["unknown_iteration", "unknown_label", "unknown_merge_target"],
           cat.model_labels.columns, None)

    report = report_parts[0]
    for p in report_parts[1:]:
        report = report.unionByName(p)
    quarantine = quarantine_parts[0]
    for p in quarantine_parts[1:]:
        quarantine = quarantine.unionByName(p)
    return report, quarantine, validated


def resolve_merge_chains(spark: SparkSession, model_labels: DataFrame) -> DataFrame:
    """Follow each iteration's label merges to their end by pointer jumping.

    Every label points at its merge target (the smallest when rows disagree).
    Each round replaces a pointer by its target's pointer and adds the hops,
    so a chain of length ``k`` resolves in ``log2(k)`` rounds of joins over
    the labels, however the chains are laid out.  Labels whose pointer never
    reaches an unmerged label sit on or lead into a loop.
    """
    ml = model_labels.where(F.col("iteration_id").isNotNull() & F.col("label_id").isNotNull())
    nodes = ml.select("iteration_id", "label_id").distinct()
    target = F.when(F.col("combine_with_id").isNotNull() & (F.col("combine_with_id") != 0), F.col("combine_with_id"))
    edges = ml.select("iteration_id", "label_id", target.alias("t")).where(F.col("t").isNotNull()) \
        .groupBy("iteration_id", "label_id").agg(F.min("t").alias("t"))
    # A merge target that is not itself chosen is a node with no target of its own.
    ends = edges.select("iteration_id", F.col("t").alias("label_id"))
    graph = nodes.unionByName(ends).distinct().join(edges, ["iteration_id", "label_id"], "left")
    state = graph.select("iteration_id", "label_id",
                         F.coalesce("t", "label_id").alias("ptr"),
                         F.when(F.col("t").isNotNull(), 1).otherwise(0).cast("long").alias("hops"),
                         F.col("t").isNull().alias("done"))
    biggest = graph.groupBy("iteration_id").count().agg(F.max("count")).first()[0] or 1
    rounds = max(1, math.ceil(math.log2(biggest + 1)) + 1)
    for i in range(rounds):
        nxt = state.select("iteration_id", F.col("label_id").alias("ptr"), F.col("ptr").alias("ptr2"),
                           F.col("hops").alias("hops2"), F.col("done").alias("done2"))
        state = (state.join(nxt, ["iteration_id", "ptr"], "left")
                 .select("iteration_id", "label_id",
                         F.when(F.col("done"), F.col("ptr")).otherwise(F.col("ptr2")).alias("ptr"),
                         F.when(F.col("done"), F.col("hops"))
                         .otherwise(F.least(F.col("hops") + F.col("hops2"), F.lit(1 << 40))).alias("hops"),
                         (F.col("done") | F.col("done2")).alias("done")))
        if i % 4 == 3:
            state = materialize(state)
    one_hop = edges.select("iteration_id", "label_id", F.col("t").alias("one_hop"))
    return (nodes.join(state, ["iteration_id", "label_id"]).join(one_hop, ["iteration_id", "label_id"], "left")
            .select("iteration_id", "label_id",
                    F.coalesce("one_hop", "label_id").alias("one_hop_id"),
                    F.when(F.col("done"), F.col("ptr")).alias("final_id"),
                    F.when(F.col("done"), F.col("hops").cast("int")).alias("hops"),
                    (~F.col("done")).alias("cycle")))
