"""Similar documents by a chosen-path join on word shingles.

Documents are sets of five-word shingles.  A shared random function picks about
one shingle of each set, and the pick splits the collection; picks within each
part split it again.  Similar sets pick alike, so they tend to end in the same
small bucket, where all members are compared exactly.  Several independent runs
bring the chance of meeting to the wanted recall.

Comparing a bucket returns a count per member and one edge per linked member, never
its pairs, so a large group of similar documents costs comparisons but no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.text import as_bytes, broadcast_if_small, hash_windows, hash_words, map_batches, mix, write_shared

SHINGLE = 5
SIMILARITY = 0.8

# Two sets of similarity 0.8 share a path of two picks with a chance of 0.57 when
# 1.5 shingles are picked each time, so eight runs miss 0.1 % of such pairs, and
# 1.4 % of those in buckets that are split down to the deepest path.
RUNS = 8
DEPTH = 2
PICKS = 1.5

# Larger buckets are split by further picks, up to the deepest path.  Splitting
# doesn't help where most members are similar, so it starts late, and buckets are
# compared in blocks, each pair of blocks in its own task.
SPLIT_ABOVE = 4000
MAX_DEPTH = 5
BLOCK = 1000

_LAST = 2**63 - 1


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct hashes of the runs of five words; shorter texts have none."""
    return np.unique(hash_windows(hash_words(as_bytes(text))[0], SHINGLE))


def _pick(shingles: np.ndarray, paths: list[int]) -> list[int]:
    """Paths one pick longer: every path picks shingles by its own random function."""
    limit = np.uint64(min(2**64 - 1, int(PICKS / max(len(shingles), 1) * 2**64)))
    longer = []
    for path in paths:
        values = mix(shingles ^ np.uint64(path))
        longer += mix(values[values <= limit]).tolist()
    return longer


def first_paths(shingles: np.ndarray, runs: int = RUNS, depth: int = DEPTH) -> list[int]:
    """Distinct paths of ``depth`` picks over all runs."""
    found: set[int] = set()
    for start in mix(np.arange(1, runs + 1, dtype=np.uint64)).tolist():
        paths = [start]
        for _ in range(depth):
            paths = _pick(shingles, paths)
        found.update(paths)
    return sorted(found)


def _key_rows(ids: list[int], paths: list[list[int]]) -> pa.RecordBatch:
    flat = np.array([p for own in paths for p in own], np.uint64).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(ids, np.int64), [len(p) for p in paths])), pa.array(flat)],
                                      ["id", "path"])


def _buckets(sets: DataFrame, runs: int, depth: int) -> DataFrame:
    """Buckets of at least two documents as ``path``, ``id`` and the bucket's ``size``."""
    def start(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts = batch.column("id").to_pylist(), batch.column("text").to_pylist()
        return _key_rows(ids, [first_paths(shingle_set(t), runs, depth) for t in texts])

    def extend(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts, paths = (batch.column(n).to_pylist() for n in ("id", "text", "paths"))
        return _key_rows(ids, [sorted(set(_pick(shingle_set(t), [p % 2**64 for p in own]))) for t, own in zip(texts, paths, strict=True)])

    keys, done = write_shared(map_batches(sets.select("id", "text"), start, "id long, path long")), []
    while True:
        sized = write_shared(keys.join(keys.groupBy("path").agg(F.count("*").alias("size")).where("size > 1"), "path"))
        large = sized.where(F.col("size") > SPLIT_ABOVE)
        if depth >= MAX_DEPTH or large.isEmpty():
            done.append(sized)
            break
        done.append(sized.where(F.col("size") <= SPLIT_ABOVE))
        paths = write_shared(large.groupBy("id").agg(F.collect_list("path").alias("paths")))
        keys = write_shared(map_batches(sets.select("id", "text").join(broadcast_if_small(paths, 80), "id"), extend, "id long, path long"))
        depth += 1
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    # Buckets with the same members say the same; one of them is enough.
    members = F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members")
    kept = found.groupBy("path").agg(F.first("size").alias("size"), members).groupBy("size", "members").agg(F.min("path").alias("path"))
    return found.join(kept.select("path"), "path", "left_semi")


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Links within one bucket, or between two blocks of one, as a count and an edge per member.

    The edge leads to the first of all members that links connect with this one.
    A pair counts only in the first of the buckets that both members are in.
    """
    # Repeated rows are one document.
    table = table.take(pa.array(sorted({(i, s): k for k, (i, s) in enumerate(zip(
        table["id"].to_pylist(), table["shingles"].to_pylist(), strict=True))}.values(), key=table["id"].to_pylist().__getitem__)))
    ids, weights, blocks = (table[n].to_numpy() for n in ("id", "weight", "block"))
    bucket, crossing = table["path"][0].as_py(), table["first"][0].as_py() != table["second"][0].as_py()
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    # Buckets before this one, with a zero in front so that no document has none.
    before = [[0, *(p for p in own if p < bucket)] for own in table["paths"].to_pylist()]
    _, paths = np.unique(np.concatenate(before), return_inverse=True)
    n_paths = np.array([len(own) for own in before])
    path_starts = np.concatenate([[0], np.cumsum(n_paths)[:-1]])
    marked, visited = np.zeros(codes.max() + 1, np.int32), np.zeros(paths.max() + 1, bool)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a in range(len(ids) - 1):
        own, rest = codes[starts[a] : starts[a] + sizes[a]], slice(a + 1, None)
        marked[own] = 1
        common = np.add.reduceat(marked[codes[starts[a + 1] :]], starts[rest] - starts[a + 1])
        marked[own] = 0
        near = (common >= least * (sizes[a] + sizes[rest] - common) - 1e-9) & (ids[rest] != ids[a])
        if crossing:
            near &= blocks[rest] != blocks[a]
        if not near.any():
            continue
        own = paths[path_starts[a] + 1 : path_starts[a] + n_paths[a]]
        visited[own] = True
        met = np.logical_or.reduceat(visited[paths[path_starts[a + 1] :]], path_starts[rest] - path_starts[a + 1])
        visited[own] = False
        links[a] += weights[rest][near & ~met].sum()
        links[rest][near & ~met] += weights[a]
        joined = np.unique(np.append(root[rest][near], root[a]))
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    linked = (links > 0) | (root < np.arange(len(ids)))
    return pa.table({"id": ids[linked], "other": ids[root[linked]], "links": links[linked]})


def connected(edges: DataFrame) -> DataFrame:
    """The smallest id each ``id`` is connected with, from edges ``id`` and ``other``.

    Every round points each node and its larger neighbours to the smallest one
    nearby, until nothing changes; the number of rounds grows with the logarithm
    of the longest chain.
    """
    def pointed(pairs: DataFrame, larger: bool) -> DataFrame:
        """Link neighbours of each node to the least of them: the larger ones, or the smaller ones and itself."""
        both = pairs.select("id", "other").unionByName(pairs.select(F.col("other").alias("id"), F.col("id").alias("other")))
        near = both if larger else pairs
        least = near.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least"))
        moved = near.join(least, "id").where("other > id" if larger else "other != least")
        moved = moved.select(F.col("other").alias("id"), F.col("least").alias("other"))
        if not larger:
            moved = moved.unionByName(least.select("id", F.col("least").alias("other")))
        return moved.where("id != other").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("id", "other").cast("decimal(20,0)"))).first())

    pairs = write_shared(edges.where("id != other").select(
        F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct())
    before = None
    while (now := state(pairs)) != before:
        before = now
        pairs = write_shared(pointed(pointed(pairs, True), False))
    return pairs.withColumnRenamed("other", "least")


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY,
                 runs: int = RUNS) -> DataFrame:
    """Add ``class_id`` and ``n_links`` to every document.

    Two documents are linked if the Jaccard similarity of their five-word shingles
    is at least ``least``, or if their words are equal.  ``n_links`` counts the
    other documents linked to this one, copies included; ``class_id`` is the
    smallest id connected with it by links, its own if there is none.

    Texts without words, null ones too, are copies of each other.  Repeated rows are
    one document.  Different texts that share an id have one class and their links
    add up.  Null ids give a null class and take part in no link.
    """
    keyed = docs.withColumn("_id", F.col(id_col).cast("long"))
    words = F.md5(F.regexp_replace(F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+", " "))
    copies = write_shared(keyed.where(F.col("_id").isNotNull()).select("_id", words.alias("words")).distinct())
    groups = copies.groupBy("words").agg(F.min("_id").alias("first"), F.count("*").alias("weight"))
    members = write_shared(copies.join(groups, "words").select("_id", "first", "weight", "words"))
    # One document stands for its copies.
    leaders = members.where("_id = first").select("_id", "words", "weight")
    texts = keyed.where(F.col("_id").isNotNull()).select("_id", words.alias("words"), F.col(text_col).alias("text"))
    repeated = members.where("_id > first").select("_id", "words")
    sets = texts.join(broadcast_if_small(repeated, 60), ["_id", "words"], "left_anti").select(F.col("_id").alias("id"), "text")
    buckets = write_shared(_buckets(sets, runs, DEPTH))
    n_blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    bucket = F.struct("path", n_blocks.alias("n_blocks"))
    wanted = write_shared(buckets.groupBy("id").agg(F.collect_set(bucket).alias("buckets")).join(
        leaders.groupBy(F.col("_id").alias("id")).agg(F.max("weight").alias("weight")), "id"))

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = [shingle_set(t).tobytes() for t in batch.column("text").to_pylist()]
        names = ["id", "weight", "buckets"]
        return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(packed, pa.binary())], [*names, "shingles"])

    measured = map_batches(sets.join(broadcast_if_small(wanted, 120), "id").select("id", "text", "weight", "buckets"), measure,
                           "id long, weight long, buckets array<struct<path:long,n_blocks:int>>, shingles binary")
    # A document of a large bucket goes to every pair of blocks with its own.
    block = F.pmod(F.xxhash64("id"), F.col("b.n_blocks")).cast("int")
    spread = (measured.select("id", "weight", "shingles", F.col("buckets.path").alias("paths"), F.explode("buckets").alias("b"))
              .withColumn("block", block)
              .select("*", F.col("b.path").alias("path"), F.explode(F.sequence(F.lit(0), F.col("b.n_blocks") - 1)).alias("with")).drop("b")
              .withColumns({"first": F.least("block", "with"), "second": F.greatest("block", "with")}).drop("with"))

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, least)

    found = write_shared(spread.groupBy("path", "first", "second").applyInArrow(compare, "id long, other long, links long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected(found.select("id", "other").unionByName(repeated.join(members, ["_id", "words"]).select(
        F.col("_id").alias("id"), F.col("first").alias("other"))))
    result = write_shared(members.join(links, members["first"] == links["id"], "left").drop("id")
                          .groupBy("_id").agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
                          .join(classes.withColumnRenamed("id", "_id"), "_id", "left")
                          .select("_id", F.coalesce("least", "_id").alias("class_id"), "n_links"))
    return (keyed.drop("class_id", "n_links").join(result, "_id", "left")
            .withColumn("n_links", F.coalesce("n_links", F.lit(0))).drop("_id"))
