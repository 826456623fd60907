"""Shared helpers: reading tables, bounded Arrow batches and vectorised word hashing."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.session import workspace

# Rows per Arrow batch: documents are long, so a batch of Spark's default
# 10,000 rows would not fit a Python worker.
ROWS_PER_BATCH = 400

# The separators between words: space and the ASCII controls tab to return.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_batches(df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``func`` to bounded Arrow batches of ``df``; batches without rows are skipped."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield func(batch)

    return df.mapInArrow(run, schema)


def map_stream(df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``func`` to the rows of each partition, as they lie; it gives the rows of the result.

    Rows pass through in bounded Arrow batches, so a partition may be of any size.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        while rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), target)], schema=target)

    return df.mapInArrow(run, schema)


def with_row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``row_key``, equal only for rows with the same id and text.

    Ids may repeat or be null, so results are joined back to their rows by this
    128-bit digest rather than by id.
    """
    return docs.withColumn("row_key", F.md5(F.concat_ws(
        "\u0001", F.coalesce(F.col(id_col).cast("string"), F.lit("null")), F.coalesce(F.col(text_col), F.lit("")))))


def as_bytes(text: str | None) -> bytes:
    """The text as UTF-8; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass")


_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUES[_IS_SPACE] = 0
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow_powers(n: int) -> None:
    """Extend the tables of powers of the base and of its inverse to ``n`` entries."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        with np.errstate(over="ignore"):
            _powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, _BASE, np.uint64))])
            _inverses = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, _BASE_INVERSE, np.uint64))])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of a UTF-8 text, and the words' first bytes."""
    codes = np.frombuffer(data, np.uint8)
    inside = ~_IS_SPACE[codes]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    _grow_powers(len(codes))
    with np.errstate(over="ignore"):
        # White space has the value zero, so each sum covers one word only.
        sums = np.add.reduceat(_BYTE_VALUES[codes] * _powers[: len(codes)], starts)
        return mix(sums * _inverses[starts]), starts


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every window of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        out = hashes[:n].copy()
        for k in range(1, size):
            out *= _BASE
            out += hashes[k : k + n]
    return mix(out)


# A joined side is sent to every executor only below this size; larger ones are
# joined by shuffling.
BROADCAST_BYTES = 32_000_000


def write_shared(df: DataFrame) -> DataFrame:
    """Write ``df`` into a new folder of the shared checkpoint location and read it back.

    This cuts the lineage, so a lost executor costs no earlier step.  The folder
    lives as long as the checkpoint location does.
    """
    path = f"{workspace(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a written table for broadcast if its rows of about ``row_bytes`` fit ``BROADCAST_BYTES``."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def sample_by_hash(df: DataFrame, column: str, size: int) -> DataFrame:
    """Rows whose ``column`` is among the ``size`` distinct values with the smallest hashes.

    The choice depends on the values only.  Hashes are sorted, the values stay
    where they are.
    """
    key = F.xxhash64(column)
    last = df.select(key.alias("key")).distinct().orderBy("key").limit(size).agg(F.max("key")).first()[0]
    return df.where(key <= (last if last is not None else 0))
