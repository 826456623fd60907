"""Calibrated scores, consensus labels and similar sounds against plain-Python versions."""

import collections
import math
import os

import numpy as np
import pytest

from earshot.functions import signal
from earshot.functions.wav import pcm16_to_float, read_header
from earshot.plans import listening
from earshot.sources.catalog import read_catalog


def pooled(heights):
    """The never-falling function closest to ``(height, hits, judged)``, at each height."""
    pools = []
    for height, hits, judged in sorted(heights):
        pools.append([hits, judged, [height]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            hits, judged, more = pools.pop()
            pools[-1] = [pools[-1][0] + hits, pools[-1][1] + judged, pools[-1][2] + more]
    return [(height, hits / judged) for hits, judged, own in pools for height in own]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chances_by_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    cat = read_catalog(spark, root)
    updated = {row.id: row.updated for row in cat.iterations.collect()}
    classes = collections.defaultdict(set)
    for row in cat.model_labels.collect():
        classes[row.iteration_id, row.label_id].add(row.combine_with_id or row.label_id)
    labels = collections.defaultdict(set)
    for row in cat.labeled_clips.where("certain").collect():
        if row.offset is not None and not math.isnan(row.offset) and row.modified is not None:
            labels[row.file_name].add((row.offset, row.label_id, row.modified))
    best = {}
    for row in listening.explode_staged_scores(cat.staged_scores).collect():
        if None not in row:
            key = tuple(row)[:4]
            best[key] = max(best.get(key, 0), row.probability)
    loud = {key[:3] for key, p in best.items() if p > 0}
    best = {key: p for key, p in best.items() if key[:3] in loud}
    heights = collections.defaultdict(lambda: collections.defaultdict(lambda: [0, 0]))
    for (iteration, file, offset, label), p in best.items():
        near = [x for o, x, modified in labels[file] if abs(o - offset) < 4 and updated.get(iteration) and modified > updated[iteration]]
        if near:
            count = heights[iteration, label][p]
            count[0] += any(label in classes[iteration, x] for x in near)
            count[1] += 1
    curves = {key: pooled([(p, *count) for p, count in own.items()]) for key, own in heights.items()}
    got = {tuple(row)[:4]: row for row in listening.calibrate_scores(spark, root).collect()}
    assert got.keys() == best.keys() and len(curves) > 0
    for key, row in got.items():
        curve = curves.get((key[0], key[3]))
        assert row.probability == best[key]
        if curve is None:
            assert row.chance is None
        else:
            assert row.chance == pytest.approx(np.interp(best[key], *zip(*curve)), abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_consensus_by_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    spots = collections.defaultdict(set)
    for row in read_catalog(spark, root).labeled_clips.where("certain").collect():
        if None not in (row.file_name, row.offset, row.user_id, row.label_id) and not math.isnan(row.offset):
            spots[row.file_name, row.offset].add((row.user_id, row.label_id))
    weights = collections.defaultdict(lambda: 1.0)
    for _ in range(10):
        result, agreed = {}, collections.defaultdict(lambda: [1, 2])
        for spot, votes in spots.items():
            sums = collections.Counter()
            for user, label in sorted(votes):
                sums[label] += weights[user]
            label = min(x for x, total in sums.items() if total > max(sums.values()) - 1e-9)
            users = {user for user, _ in votes}
            result[spot] = (label, len(users), sums[label] / sum(sums.values()))
            if len(users) > 1:
                for user, own in votes:
                    agreed[user][0] += own == label
                    agreed[user][1] += 1
        weights = collections.defaultdict(lambda: 0.5, {user: a / n for user, (a, n) in agreed.items()})
    got = {(row.file_name, row.offset): (row.label_id, row.annotators, pytest.approx(row.support)) for row in listening.consensus_labels(spark, root).collect()}
    assert got == result


def test_similar_sounds_by_brute_force(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    cat = read_catalog(spark, root)
    paths = {}
    for row in cat.audio_files.collect():
        if row.name is not None and row.path is not None:
            paths[row.name] = min(paths.get(row.name, row.path), row.path)
    stored = {(row.path, row.name): bytes(row.content) for row in cat.lake_files.collect()}

    def sound(name, at):
        content = stored[paths[name], name]
        header = read_header(content)
        if header.error or at < 0:
            return None
        first, window = int(at * header.sample_rate), 4 * header.sample_rate
        if first + window > header.frames:
            return None
        block = 2 * header.channels
        samples = pcm16_to_float(content[header.data_start + first * block : header.data_start + (first + window) * block])
        means = signal.log_mel(signal.resample(signal.downmix(samples, header.channels), header.sample_rate)).mean(1)
        return means - means.mean()

    labels = [row for row in cat.labeled_clips.collect() if row.offset is not None and not math.isnan(row.offset)]
    examples = collections.defaultdict(list)
    for label, name, at in sorted({(row.label_id, row.file_name, row.offset) for row in labels if row.certain and row.file_name in paths}):
        if (vector := sound(name, at)) is not None:
            examples[label].append(vector)
    windows = {}
    for name in paths:
        at = 0.0
        while (vector := sound(name, at)) is not None:
            windows[name, at] = vector
            at += 4
    got = collections.defaultdict(list)
    for row in listening.find_similar_sounds(spark, root).orderBy("label_id", "position").collect():
        got[row.label_id].append(row)
    assert got.keys() == examples.keys()
    for label, vectors in examples.items():
        profile = np.mean(vectors, axis=0)
        carried = [(row.file_name, row.offset) for row in labels if row.label_id == label]
        near = {(name, at): profile @ v / np.linalg.norm(profile) / np.linalg.norm(v) for (name, at), v in windows.items()
                if v.any() and not any(n == name and abs(o - at) < 4 for n, o in carried)}
        expected = sorted(near.values(), reverse=True)[:20]
        assert [row.position for row in got[label]] == list(range(1, len(expected) + 1))
        assert [row.similarity for row in got[label]] == pytest.approx(expected, abs=1e-4)
        assert all(row.similarity == pytest.approx(near[row.file_name, row.offset], abs=1e-4) for row in got[label])
