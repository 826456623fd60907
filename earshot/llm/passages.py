"""Removal of passages that an earlier document already has.

A window is a run of consecutive words, thirteen by default.  Words are removed if
they lie in a window that also starts in a document with a smaller id.

Suffix automata of all earlier documents would have to visit every document, which
grows with the square of the corpus.  Windows are therefore matched by hash.  Documents
first offer one anchor per stretch of windows.  Equal windows have equal anchors, so
only windows whose anchor several documents share are compared.

Hashes are dealt out once per comparison, and texts once for both passes over them, so
the data moved stays in proportion to the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from earshot.llm.text import as_bytes, hash_windows, hash_words, map_batches, write_shared

WINDOW = 13
_GRAM = 6
_LAST = 2**63 - 1


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window: the smallest hash among its runs of ``_GRAM`` words."""
    gram = min(_GRAM, window)
    grams = hash_windows(words, gram)
    n = len(words) - window + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    least = grams[:n].copy()
    for k in range(1, window - gram + 1):
        np.minimum(least, grams[k : k + n], out=least)
    return least


def _rows(ids: list[int], values: list[np.ndarray], names: tuple[str, str]) -> pa.RecordBatch:
    """One row per value with the id of its document."""
    counts = [len(v) for v in values]
    flat = np.concatenate([*values, np.empty(0, np.uint64)]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(ids, np.int64), counts)), pa.array(flat)], list(names))


def _hashes(column: pa.ListArray) -> list[np.ndarray]:
    """The hashes of each row; null counts as none."""
    flat = column.flatten().to_numpy().view(np.uint64)
    ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())
    return np.split(flat, ends[:-1])


def _with_span(hashes: DataFrame, column: str) -> DataFrame:
    """Add the smallest and largest document id, ``first`` and ``last``, that have the same hash."""
    same = Window.partitionBy(column)
    return hashes.withColumns({"first": F.min("_id").over(same), "last": F.max("_id").over(same)})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by single spaces.

    Words are runs without space, tab, newline, vertical tab, form feed or return,
    and are compared unchanged.  All windows are judged on the input, not on what
    is left.  A null text has no words.  Documents with null ids come after all
    others; documents that share an id don't remove each other's words.  Windows are
    compared anew each time the result is read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.withColumn("_id", F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)))
    texts = keyed.select("_id", text.alias("text"))

    def anchors_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, rows = (c.to_pylist() for c in batch.columns)
        return _rows(ids, [np.unique(window_anchors(hash_words(as_bytes(t))[0], window)) for t in rows], ("_id", "anchor"))

    anchors = _with_span(map_batches(texts, anchors_of, "_id long, anchor long"), "anchor").where("first < last")
    marks = write_shared(anchors.groupBy("_id").agg(F.collect_list("anchor").alias("anchors")))

    # Both joins below take the same columns, so that Spark shuffles the documents once.
    own = docs.drop("n_words", "n_removed", "kept_text")

    def with_text(joined: DataFrame, *more: str) -> DataFrame:
        return joined.select(*own.columns, "_id", text.alias("_text"), *more)

    def windows_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, rows = (batch.column(n).to_pylist() for n in ("_id", "_text"))
        found = []
        for row, marked in zip(rows, _hashes(batch.column("anchors")), strict=True):
            words = hash_words(as_bytes(row))[0]
            found.append(np.unique(hash_windows(words, window)[np.isin(window_anchors(words, window), marked)]))
        return _rows(ids, found, ("_id", "window"))

    windows = map_batches(with_text(keyed.join(marks, "_id"), "anchors"), windows_of, "_id long, window long")
    repeated = _with_span(windows, "window").where("_id > first").groupBy("_id").agg(F.collect_list("window").alias("_repeated"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = [_without_windows(as_bytes(t), r, window)
               for t, r in zip(batch.column("_text").to_pylist(), _hashes(batch.column("_repeated")), strict=True)]
        kept, counts, removed = zip(*out, strict=True)
        keep = [n for n in batch.schema.names if n not in ("_id", "_text", "_repeated")]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in keep), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            [*keep, "n_words", "n_removed", "kept_text"])

    schema = StructType(own.schema.fields + [
        StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())])
    return map_batches(with_text(keyed.join(repeated, "_id", "left"), "_repeated"), cut, schema)


def _without_windows(data: bytes, repeated: np.ndarray, window: int) -> tuple[str, int, int]:
    """Remaining words, number of words and number of removed ones."""
    words = data.split()
    removed = np.zeros(len(words), bool)
    if len(repeated):
        at = np.flatnonzero(np.isin(hash_windows(hash_words(data)[0], window), repeated))
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + window, -1)
        removed = np.cumsum(edges[:-1]) > 0
    if removed.any():
        kept = b" ".join([w for w, gone in zip(words, removed.tolist(), strict=True) if not gone])
    else:
        kept = b" ".join(words)
    return kept.decode("utf-8", "surrogatepass"), len(words), int(removed.sum())
