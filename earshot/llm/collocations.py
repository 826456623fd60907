"""Phrases whose words belong together, mined from a whole corpus per language.

Counting goes in two steps.  The first adds up all phrases by hash, in a table of
slots that is cut into shards, and keeps one bit for those that can be frequent.  Longer
phrases are counted only where the shorter ones inside them can be.  The second
step counts what is left by its exact words.

The counts of all lengths then form one stream in order of their first words, in
which every phrase follows its own beginnings, and one in order of their last words,
in which it follows its endings.  Walking both gives each phrase the counts of
all its parts, and those of its extensions, without looking anything up.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.text import ROWS_PER_BATCH, as_bytes, hash_windows, hash_words, write_shared
from earshot.sources.lake import broadcast_if_small

# Words of the longest phrase.
LONGEST = 4

# Occurrences of a phrase that is worth a score, and phrases reported per language.
LEAST, TOP = 30, 2000

# A phrase is dropped if a longer one around it has so many percent of its occurrences.
ABSORBED_PERCENT = 80

# Scores are whole numbers: this times a phrase's share in the occurrences of its two parts.
SCALE = 2_000_000

# Bytes of text that a task counts at once.
CHUNK_BYTES = 8 << 20

# Sizes as powers of two: slots of a shard at least and at most, shards, and bits of a filter (16 MB).
LEAST_SLOT_BITS, MOST_SLOT_BITS, MOST_SHARD_BITS, FILTER_BITS = 22, 27, 16, 27

# Capital letters become small ones, tabs become spaces, and all that ends a piece becomes a line feed.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def _cut(data: bytes, at: int) -> int:
    """Where to end a part that starts at ``at``: behind a piece, else behind a word."""
    limit = at + CHUNK_BYTES
    if limit >= len(data):
        return len(data)
    before = (data.rfind(mark, at + 1, limit) for mark in (b"\n", b" "))
    after = (data.find(mark, limit) for mark in (b"\n", b" "))
    return next((stop for stop in before if stop > 0), min((stop for stop in after if stop > 0), default=len(data)))


def _parts(data: bytes) -> Iterator[tuple[bytes, int]]:
    """A long text in parts, each with the number of words it repeats from the last one."""
    at, repeated = 0, []
    while at < len(data):
        end = _cut(data, at)
        part = b" ".join([*repeated, data[at:end]])
        yield part, len(repeated)
        # Phrases can run on only if the cut is inside a piece.
        repeated = [] if data[end : end + 1] == b"\n" else part.rsplit(None, LONGEST - 1)[-(LONGEST - 1) :]
        at = end


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes, int]]:
    """Texts of one language joined to chunks, with the number of leading words that count for context only."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            data = as_bytes(text).translate(_PLAIN)
            if len(data) > CHUNK_BYTES:
                yield from ((lang, *part) for part in _parts(data))
                continue
            waiting[lang].append(data)
            size += len(data)
            if size > CHUNK_BYTES:
                yield from ((name, b"\n".join(texts), 0) for name, texts in waiting.items())
                waiting, size = defaultdict(list), 0
    yield from ((name, b"\n".join(texts), 0) for name, texts in waiting.items())


class _Words:
    """The words of a chunk as numbers into its vocabulary, with hashes of the phrases they form."""

    def __init__(self, lang: str, data: bytes, repeated: int) -> None:
        codes = np.frombuffer(b" " + data + b" ", np.uint8)
        inside = (codes != 0x20) & (codes != 0x0A)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        self.pieces = np.cumsum(codes == 0x0A, dtype=np.int32)[starts]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(codes[inside])]).dictionary_encode()
        self.vocabulary, self.ids = words.dictionary, words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.repeated = repeated
        self._hashes = hash_words(b" ".join(self.vocabulary.to_pylist()))[0][self.ids]
        self._salt = np.uint64(int.from_bytes(hashlib.md5(as_bytes(lang)).digest()[:8], "little"))

    def hashes(self, n: int) -> np.ndarray:
        """A hash for the ``n`` words from each word on."""
        return hash_windows(self._hashes, n) ^ self._salt

    def phrases(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on lie in one piece and weren't counted with the last part."""
        count = max(len(self.ids) - n + 1, 0)
        return (self.pieces[n - 1 :][:count] == self.pieces[:count]) & (np.arange(count) + n > self.repeated)


class _Filter:
    """One bit for every phrase hash that may be frequent."""

    def __init__(self, bits: bytes) -> None:
        self._bits = np.frombuffer(bits, np.uint8)
        self._shift = np.uint64(64 - (8 * len(bits)).bit_length() + 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> self._shift
        return (self._bits[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1


def _scan(docs: DataFrame, func: Callable[[_Words, str], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``func`` to the words of every chunk of ``docs``, which has ``lang`` and ``text``."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data, repeated in _chunks(batches):
            words = _Words(lang, data, repeated)
            if len(words.ids):
                yield func(words, lang)

    return docs.mapInArrow(run, schema)


def _frequent(docs: DataFrame, text_bytes: int, hashes: Callable[[_Words], np.ndarray], least: int) -> bytes:
    """Filter of the hashes that occur ``least`` times or more; a few rarer ones may pass.

    There are about four slots for every word and every two words of the corpus,
    so few rare phrases share one.  Each shard gives its own part of the filter, whose
    size is bounded whatever that of the corpus.
    """
    bits = max(LEAST_SLOT_BITS, int(text_bytes).bit_length())
    shard_bits = min(MOST_SHARD_BITS, bits - LEAST_SLOT_BITS)
    slot_bits = min(MOST_SLOT_BITS, bits - shard_bits)
    filter_bits = min(FILTER_BITS, shard_bits + slot_bits)
    kind = np.min_scalar_type(2 * least)

    def count(words: _Words, _: str) -> pa.RecordBatch:
        slots, counts = np.unique(hashes(words) >> np.uint64(64 - shard_bits - slot_bits), return_counts=True)
        shards = slots >> np.uint64(slot_bits)
        starts = np.flatnonzero(np.diff(shards, prepend=np.uint64(1 << 63)))
        ends = np.append(starts[1:], len(slots)) if len(starts) else starts
        within = (slots & np.uint64((1 << slot_bits) - 1)).astype(np.uint32)
        counts = np.minimum(counts, least).astype(kind)
        return pa.RecordBatch.from_arrays([
            pa.array(shards[starts].astype(np.int32)),
            *(pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for values in (within, counts))],
            ["shard", "slots", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, table = None, np.zeros(0, kind)

        def part() -> pa.RecordBatch:
            marked = (table.reshape(1 << (filter_bits - shard_bits), -1) >= least).any(axis=1)
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(marked).tobytes()], pa.binary())],
                                              ["shard", "bits"])

        for batch in batches:
            for shard, slots, counts in zip(*batch.columns):
                if shard.as_py() != current:
                    if current is not None:
                        yield part()
                    current, table = shard.as_py(), np.zeros(1 << slot_bits, kind)
                slots = np.frombuffer(slots.as_buffer(), np.uint32)
                table[slots] = np.minimum(table[slots] + np.frombuffer(counts.as_buffer(), kind), least)
        if current is not None:
            yield part()

    counted = _scan(docs, count, "shard int, slots binary, counts binary")
    parts = counted.repartition("shard").sortWithinPartitions("shard").mapInArrow(add_up, "shard int, bits binary").collect()
    size = 1 << (filter_bits - shard_bits - 3)
    found = {row.shard: bytes(row.bits) for row in parts}
    return b"".join(found.get(shard, bytes(size)) for shard in range(1 << shard_bits))


def count_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST) -> DataFrame:
    """``lang, phrase, f`` for every phrase of up to ``LONGEST`` words that occurs ``least`` times or more in its language.

    A row without a phrase holds the number of all words of its language.  Phrases
    don't cross ``.,;:!?`` or line ends; capital letters A to Z count as small ones.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def short(words: _Words) -> np.ndarray:
        return np.concatenate([words.hashes(n)[words.phrases(n)] for n in (1, 2)])

    pairs = _Filter(_frequent(texts, text_bytes, short, least))

    def possible(words: _Words) -> dict[int, np.ndarray]:
        """For each length, whether the pairs of words in a phrase can be frequent."""
        pair = pairs.has(words.hashes(2))
        masks = {1: words.phrases(1) & pairs.has(words.hashes(1)), 2: words.phrases(2) & pair}
        for n in range(3, LONGEST + 1):
            masks[n] = words.phrases(n)
            for k in range(n - 1):
                masks[n] &= pair[k : k + len(masks[n])]
        return masks

    def long(words: _Words) -> np.ndarray:
        masks = possible(words)
        return np.concatenate([words.hashes(n)[masks[n]] for n in range(3, LONGEST + 1)])

    longer = _Filter(_frequent(texts, text_bytes, long, least))

    def exact(words: _Words, lang: str) -> pa.RecordBatch:
        phrases, counts = [pa.array([None], pa.binary())], [np.array([len(words.ids) - words.repeated])]
        for n, mask in possible(words).items():
            first = np.flatnonzero(mask & longer.has(words.hashes(n)) if n > 2 else mask)
            key = words.ids[first]
            for k in range(1, n):
                # Numbering what is there so far keeps the keys exact and short.
                key = np.unique(key, return_inverse=True)[1] * len(words.vocabulary) + words.ids[first + k]
            _, place, times = np.unique(key, return_index=True, return_counts=True)
            parts = [words.vocabulary.take(pa.array(words.ids[first[place] + k])) for k in range(n)]
            phrases.append(pc.binary_join_element_wise(*parts, b" "))
            counts.append(times)
        phrases = pa.concat_arrays(phrases)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases)), phrases.cast(pa.string()), pa.array(np.concatenate(counts))],
                                          ["lang", "phrase", "f"])

    counted = _scan(texts, exact, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return counted.where((F.col("f") >= least) | F.col("phrase").isNull())


def mine(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is a phrase's number of occurrences, ``l`` and ``r`` are those of its two
    parts where they hold together least, ``n`` that of all words.  A phrase that
    mostly occurs within a longer one is left out.  Null languages count as ``und``,
    null texts as empty; ties go to the phrase that comes first in byte order.
    """
    counts = write_shared(count_phrases(docs, lang_col, text_col, least))
    totals = counts.where(F.col("phrase").isNull()).select("lang", F.col("f").alias("n"))
    words = counts.where(F.col("phrase").isNotNull()).withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))

    def passed(order: Column, end: Column, name: str) -> list[Column]:
        """Counts of the last shorter phrases that the stream has passed: the beginnings of this one in its order."""
        stream = Window.partitionBy("lang", end).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return [F.last(F.when(F.col("size") == k, F.col("f")), ignorenulls=True).over(stream).alias(f"{name}_{k}") for k in range(1, LONGEST)]

    first, last = F.element_at("words", 1), F.element_at("words", -1)
    streamed = words.select("*", *passed(F.col("words"), first, "left")).select("*", *passed(F.reverse("words"), last, "right"))
    candidates = write_shared(streamed.where("size > 1"))

    def part(name: str, size: Column) -> Column:
        return F.get(F.array(*(f"{name}_{k}" for k in range(1, LONGEST))), size - 1)

    # A longer phrase has no more occurrences than one with a word less, so
    # looking one word further is enough.
    whole = F.col("size") - 1
    around = [F.when(F.col("f") * 100 >= part(name, whole) * ABSORBED_PERCENT, F.array_join(F.slice("words", start, whole), " "))
              for name, start in (("left", 1), ("right", 2))]
    absorbed = candidates.where("size > 2").select("lang", F.explode(F.array(*around)).alias("phrase")).where("phrase is not null").distinct()

    def cut(k: Column) -> Column:
        left, right = part("left", k), part("right", F.col("size") - k)
        wide = [c.cast("decimal(20,0)") for c in (F.col("f"), left, right)]
        return F.struct((F.lit(SCALE).cast("decimal(10,0)") * wide[0]).alias("above"), (wide[1] + wide[2]).alias("below"),
                        k.alias("k"), left.alias("l"), right.alias("r"))

    cuts = F.transform(F.sequence(F.lit(1), whole), cut)
    weakest = F.array_min(F.expr("transform(cuts, c -> struct(c.above div c.below as score, c.k as k, c.l as l, c.r as r))"))
    kept = candidates.join(absorbed.hint("merge"), ["lang", "phrase"], "left_anti").withColumn("cuts", cuts).withColumn("cut", weakest)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(broadcast_if_small(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
