"""Scores turned into chances: how often annotators agree with a score of a given height.

Per iteration and label the chance is the never-falling function of the score that
lies closest to the annotators' verdicts.  Neighbouring scores whose verdicts
fall are pooled until none do.  Pools may be made in any order, so each slice of
the scores is pooled by itself first and only the pools that remain come together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import merged_class
from earshot.operators.listening import with_near
from earshot.session import materialize
from earshot.sources.lake import broadcast_if_small

GROUP = ["iteration_id", "label_id"]

# Slices of the range from 0 to 1 that are worked on side by side.
SLICES = 1000

POOL = "iteration_id long, label_id int, slice long, low double, high double, hits double, judged double"


def judged_scores(scores: DataFrame, labels: DataFrame, model_labels: DataFrame, iterations: DataFrame) -> DataFrame:
    """Distinct scores with their highest probability, whether annotators judged them, and whether they agree.

    Only certain labels count that the model can't have learned from, those modified
    after its iteration.  Windows in which no label scores above 0 are left out.
    """
    keys = ["iteration_id", "file_name", "offset", "label_id"]
    best = scores.where(" and ".join(f"{key} is not null" for key in (*keys, "probability"))).groupBy(*keys).agg(
        F.max("probability").alias("probability"))
    window = Window.partitionBy("iteration_id", "file_name", "offset")
    best = materialize(best.withColumn("_highest", F.max("probability").over(window)).where("_highest > 0").drop("_highest"))
    updated = iterations.select(F.col("id").alias("iteration_id"), "updated")
    files = best.select("iteration_id", "file_name").distinct().join(updated, "iteration_id")
    # Repeated labels of a spot differ in their time only, and the last one decides.
    spots = labels.where(F.col("certain") & F.col("offset").isNotNull()).groupBy("file_name", "offset", "label_id").agg(
        F.max("modified").alias("modified"))
    fresh = materialize(files.join(spots, "file_name").where("modified > updated").select("iteration_id", "file_name", "offset", "label_id"))
    classes = model_labels.select("iteration_id", "label_id", merged_class().cast("int").alias("_class")).distinct()
    heard = fresh.join(classes, ["iteration_id", "label_id"]).drop("label_id").withColumnRenamed("_class", "label_id")
    judged = with_near(best, fresh, ["iteration_id", "file_name"], "judged")
    return with_near(judged, heard, ["iteration_id", "file_name", "label_id"], "hit")


def _pool(parts: DataFrame, *keys: str) -> DataFrame:
    """Pool neighbours with falling verdicts among the rows that agree in ``keys``."""
    names = [part.split()[0] for part in POOL.split(", ")]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for pdf in batches:
            yield from pdf[names].itertuples(index=False, name=None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, own in groupby(rows(batches), lambda row: row[: len(keys)]):
            pools: list[list] = []
            for *group, low, high, hits, judged in own:
                while pools and pools[-1][-2] * judged >= hits * pools[-1][-1]:
                    _, _, _, low, _, more_hits, more_judged = pools.pop()
                    hits, judged = hits + more_hits, judged + more_judged
                pools.append([*group, low, high, hits, judged])
            yield pd.DataFrame(pools, columns=names)

    return parts.repartition(*keys).sortWithinPartitions(*keys, "low").mapInPandas(run, POOL)


def calibrate_scores(scores: DataFrame, labels: DataFrame, model_labels: DataFrame, iterations: DataFrame) -> DataFrame:
    """Add to each distinct score the ``chance`` that annotators agree with it; null if none of its label's was judged.

    Between two judged probabilities the chance changes evenly, beyond the first and
    the last it stays.  The mean chance of all judged scores is their share of hits.
    """
    judged = materialize(judged_scores(scores, labels, model_labels, iterations).withColumn("at", F.col("probability").cast("double")))

    def slice_of(value: str) -> F.Column:
        return F.floor(F.col(value) * SLICES)

    heights = judged.where("judged").groupBy(*GROUP, "at").agg(F.count_if("hit").cast("double").alias("hits"), F.count(F.lit(1)).cast("double").alias("judged"))
    each = heights.select(*GROUP, slice_of("at").alias("slice"), F.col("at").alias("low"), F.col("at").alias("high"), "hits", "judged")
    pools = materialize(_pool(_pool(each, *GROUP, "slice"), *GROUP))

    # Each pool reaches to the next one; the first and the last also cover what lies beyond.
    order = Window.partitionBy(*GROUP).orderBy("low")
    value = F.col("hits") / F.col("judged")
    curve = pools.select(*GROUP, "high", value.alias("value"), F.when(F.lag("low").over(order).isNull(), 0.0).otherwise(F.col("low")).alias("begin"),
                         F.lead("low").over(order).alias("end"), F.lead(value).over(order).alias("next"))
    last = F.coalesce(slice_of("end"), F.lit(SLICES))
    curve = materialize(curve.withColumn("slice", F.explode(F.sequence(slice_of("begin"), last))))
    placed = judged.withColumn("slice", slice_of("at")).alias("s")
    here = (F.col("s.at") >= F.col("c.begin")) & (F.col("c.end").isNull() | (F.col("s.at") < F.col("c.end")))
    same = [F.col(f"s.{key}") == F.col(f"c.{key}") for key in (*GROUP, "slice")]
    found = placed.join(broadcast_if_small(curve).alias("c"), [*same, here], "left")
    share = (F.col("s.at") - F.col("c.high")) / (F.col("c.end") - F.col("c.high"))
    rising = F.col("c.value") + share * (F.col("c.next") - F.col("c.value"))
    return found.select("s.iteration_id", "s.file_name", "s.offset", "s.label_id", "s.probability",
                        F.when(F.col("c.end").isNotNull() & (F.col("s.at") > F.col("c.high")), rising).otherwise(F.col("c.value")).alias("chance"))
