"""One label for every spot that annotators label, trusting those more who usually agree with others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.session import materialize
from earshot.sources.lake import broadcast_if_small

ROUNDS = 10

# Labels with weights this close are level, and the smallest id wins.
LEVEL = 1e-9

SPOT = ["file_name", "offset"]


def _elect(votes: DataFrame, weights: DataFrame) -> DataFrame:
    """Add to every vote the ``consensus`` of its spot, that label's weight and that of all the spot's votes."""
    weighed = votes.join(broadcast_if_small(weights), "user_id")
    of_label, of_spot = Window.partitionBy(*SPOT, "label_id"), Window.partitionBy(*SPOT)
    # All windows share one exchange, as the votes of a spot lie together.
    sums = weighed.repartition(*SPOT).withColumn("_label", F.sum("weight").over(of_label))
    best = sums.withColumn("_best", F.max("_label").over(of_spot)).withColumn("total", F.sum("weight").over(of_spot))
    level = F.when(F.col("_label") > F.col("_best") - LEVEL, F.col("label_id"))
    chosen = best.withColumn("consensus", F.min(level).over(of_spot))
    return chosen.withColumn("won", F.max(F.when(F.col("label_id") == F.col("consensus"), F.col("_label"))).over(of_spot)).drop("_label", "_best")


def consensus_labels(labeled_clips: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Per labelled spot: the label that wins, the number of annotators and the share of their weight behind it.

    Everyone starts with weight 1.  After each round an annotator's weight is the
    share of agreement among their votes on spots that others labelled too, with one
    vote added on either side.  Repeated rows count once; labels that aren't certain
    or lack a file, offset, annotator or label don't count.
    """
    named = " and ".join(f"{column} is not null" for column in (*SPOT, "user_id", "label_id"))
    votes = labeled_clips.where(F.col("certain")).where(named).where(~F.isnan("offset")).select(*SPOT, "user_id", "label_id").distinct()
    of_spot = Window.partitionBy(*SPOT)
    shared = F.min("user_id").over(of_spot) != F.max("user_id").over(of_spot)
    votes = materialize(votes.withColumn("shared", shared))
    weights = materialize(votes.select("user_id").distinct().withColumn("weight", F.lit(1.0)))
    disputed = votes.where("shared")
    for _ in range(rounds - 1):
        # Written each time, so that a lost executor costs one round at most.
        agreement = _elect(disputed, weights).groupBy("user_id").agg(
            ((1 + F.count_if(F.col("label_id") == F.col("consensus"))) / (2 + F.count(F.lit(1)))).alias("_new"))
        weights = materialize(weights.join(agreement, "user_id", "left").select(
            "user_id", F.coalesce("_new", F.lit(0.5)).alias("weight")))
    return _elect(votes, weights).groupBy(*SPOT).agg(
        F.min("consensus").alias("label_id"), F.countDistinct("user_id").alias("annotators"),
        F.min(F.col("won") / F.col("total")).alias("support"))
