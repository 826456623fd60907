"""Scores, iterations, merge chains, splits and result tables on small inputs built here.

All scores, report lines and iterations below are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from earshot.operators import iterations, quality, scores, uploads
from earshot.operators.reports import iteration_accuracy, parse_training_errors
from earshot.sources import sinks

T0 = dt.datetime(2025, 1, 1)


def test_staged_scores_parse_string_ids_empty_and_invalid(spark):
    staged = spark.createDataFrame([
        (1, "a.wav", '[{"offset": 0.0, "scores": [{"label_id": "3", "probability": 0.5}, '
                     '{"label_id": 4, "probability": 0.49}]}]'),
        (1, "b.wav", "[]"),
        (1, "c.wav", "{not json"),
        (1, "d.wav", None),
    ], "iteration_id long, file_name string, results_json string")
    rows = scores.explode_staged_scores(staged.withColumn("path", F.lit("/p"))).collect()
    assert sorted((r.file_name, r.label_id, r.probability) for r in rows) == [("a.wav", 3, 0.5), ("a.wav", 4, 0.49000000953674316)]
    det = scores.detect_from_staged_scores(staged.withColumn("path", F.lit("/p")), 1).collect()
    assert [(r.label_id, r.duration) for r in det] == [(3, 4.0)]  # 0.5 is kept: the threshold is inclusive
    empty = {r.file_name: r.reason for r in scores.empty_score_files(staged.withColumn("path", F.lit("/p"))).collect()}
    assert empty == {"b.wav": "empty", "c.wav": "invalid", "d.wav": "invalid"}


def test_scores_to_json_round_trip(spark):
    flat = spark.createDataFrame([(1, "a.wav", 4.0, 2, 0.25), (1, "a.wav", 0.0, 2, 0.125), (1, "a.wav", 0.0, 1, 0.75)],
                                 "iteration_id long, file_name string, offset float, label_id int, probability float")
    text = scores.scores_to_json(flat)
    again = scores.explode_scores(text.select("iteration_id", "file_name", scores.parse_results().alias("results")))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, flat.collect()))
    parsed = text.select(scores.parse_results().alias("r")).first().r
    assert [w.offset for w in parsed] == [0.0, 4.0] and [s.label_id for s in parsed[0].scores] == [1, 2]


def test_accuracy_rounding(spark):
    reports = spark.createDataFrame([(1, "x\nFound 3 total mistakes out of 32\nFound 1 total mistakes out of 2"),
                                     (2, "Found 0 total mistakes out of 0"), (3, "nothing")],
                                    "iteration_id long, text string")
    acc = {r.iteration_id: r.accuracy for r in iteration_accuracy(reports).collect()}
    assert acc == {1: 90.63, 2: None, 3: None}


def test_mistake_lines(spark):
    text = ("Test/4/5-rec-1.wav-8.25.wav.npz   : should be 4 but came out as 2\n"
            "Test/4/5-x.wav-1.0.wav.npz : should be  but came out as 3\n")
    rows = parse_training_errors(spark.createDataFrame([(7, text)], "iteration_id long, text string")).collect()
    assert [(r.file_name, r.offset, r.should_be_id, r.came_out_id) for r in rows] == [
        ("rec-1.wav", 8.25, 4, 2), ("x.wav", 1.0, None, 3)]


def test_scheduler_ties_and_transitions(spark):
    its = spark.createDataFrame([(1, 1, T0, None, "labeling", None), (3, 1, T0, None, "ready_to_run", None),
                                 (2, 1, T0, "d", "ready_to_train", 1.0)],
                                "id long, model_id long, updated timestamp_ntz, description string, status string, "
                                "accuracy double")
    assert [r.id for r in iterations.next_iteration(its).collect()] == [2]
    now = dt.datetime(2026, 1, 1)
    started = {r.id: (r.status, r.updated) for r in iterations.start_next_iteration(its, now).collect()}
    assert started == {1: ("labeling", T0), 2: ("training", now), 3: ("ready_to_run", T0)}
    done = {r.id: r.status for r in iterations.finish_iteration(iterations.start_next_iteration(its, now), 2, now)
            .collect()}
    assert done[2] == "trained"
    unchanged = iterations.finish_iteration(its, 1, now).collect()
    assert sorted(map(tuple, unchanged)) == sorted(map(tuple, its.collect()))


def brute_chains(rows):
    out = {}
    for it in {r[0] for r in rows}:
        targets = {}
        for i, l, c in rows:
            if i == it and c not in (None, 0):
                targets[l] = min(targets.get(l, c), c)
        for i, l, c in rows:
            if i != it:
                continue
            seen, cur, hops = {l}, l, 0
            while cur in targets:
                cur = targets[cur]
                hops += 1
                if cur in seen:
                    cur, hops = None, None
                    break
                seen.add(cur)
            out[(it, l)] = (targets.get(l, l), cur, hops, cur is None)
    return out


def test_merge_chains_against_brute_force(spark):
    rng = random.Random(3)
    rows = [(1, 5, 4), (1, 4, 3), (1, 3, None), (2, 1, 2), (2, 2, 1), (2, 7, 1), (3, 9, 0), (3, 8, 6), (3, 8, 5)]
    rows += [(4, k, k + 1 if k < 40 else None) for k in range(1, 41)]
    rows += [(5, rng.randint(1, 12), rng.choice([None, 0, rng.randint(1, 12)])) for _ in range(30)]
    df = spark.createDataFrame(rows, "iteration_id long, label_id long, combine_with_id long")
    got = {(r.iteration_id, r.label_id): (r.one_hop_id, r.final_id, r.hops, r.cycle)
           for r in quality.resolve_merge_chains(spark, df).collect()}
    assert got == brute_chains(rows)


@pytest.mark.parametrize("partitions", [1, 7])
def test_split_counts_and_determinism(spark, partitions):
    rows = [(c, f"s{c}-{i}") for c, n in [(1, 1), (2, 2), (3, 5), (4, 37), (5, 2000)] for i in range(n)]
    df = spark.createDataFrame(rows, "class_id long, sample_name string").repartition(partitions)
    split = uploads.split_samples(df, 0.8, buckets=16)
    counts = {r.class_id: r.n for r in split.where("role = 'train'").groupBy("class_id").agg(F.count("*").alias("n"))
              .collect()}
    sizes = {1: 1, 2: 2, 3: 5, 4: 37, 5: 2000}
    for c, n in sizes.items():
        assert abs(counts.get(c, 0) - round(0.8 * n)) <= 1
    assert split.count() == len(rows)
    again = uploads.split_samples(spark.createDataFrame(rows, "class_id long, sample_name string"), 0.8, buckets=16)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_replaced_iterations_leave_others_and_the_old_table(spark, tmp_path):
    schema = "iteration_id long, file_name string, offset float, duration double, label_id int, probability float"
    path = str(tmp_path / "outputs")
    rows = spark.createDataFrame([(i, f, 0.0, 4.0, 1, 0.9) for i in (1, 2, 3) for f in "ab"], schema)
    sinks.append_detections(rows, path)
    sinks.append_detections(rows.where("iteration_id = 2"), path)
    new = rows.where("iteration_id = 1 and file_name = 'a'")
    replaced = spark.createDataFrame([(1,), (2,), (2,)], "iteration_id long")
    result = sinks.replace_iterations(sinks.read_detections(spark, path), new, replaced)
    assert sorted((r.iteration_id, r.file_name) for r in result.collect()) == [(1, "a"), (3, "a"), (3, "b")]
    assert sinks.read_detections(spark, path).count() == 8
