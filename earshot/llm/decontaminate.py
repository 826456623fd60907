"""Benchmark decontamination with SimHash windows and a multi-index over Hamming blocks.

Benchmark items and item-sized windows of documents get 64-bit SimHash
fingerprints over their weighted shingles of five words.  Fingerprints are cut
into one block more than the search radius, so two within the radius agree in at
least one block, and looking blocks up finds them all.  Candidates are verified
by the exact weighted Jaccard similarity of their shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.text import as_bytes, hash_windows, hash_words, map_batches, with_row_key

SHINGLE = 5
SIMILARITY = 0.8

# Two texts of similarity 0.8 differ in about ten of 64 bits; twenty-two leaves
# four standard deviations.
RADIUS = 22

# Characters of benchmark text whose index is sent to the executors at once; a
# larger benchmark is searched in several blocks.
BLOCK_CHARS = 8_000_000

_PLAIN = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def _shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and weight of every shingle; case and ASCII punctuation don't count.

    A shingle weighs as many bytes as its words and spaces have, so common short words say
    less than long ones.
    """
    data = as_bytes(text and text.lower()).translate(_PLAIN)
    hashes, starts = hash_words(data)
    if len(hashes) < SHINGLE:
        return np.empty(0, np.uint64), np.empty(0)
    # From one word's first byte to the next one's, with a space between them.
    ends = np.append(starts, len(data.rstrip()) + 1)
    return hash_windows(hashes, SHINGLE), (ends[SHINGLE:] - ends[:-SHINGLE]).astype(float)


def _signs(hashes: np.ndarray) -> np.ndarray:
    """Bits of each hash as -1 and 1."""
    return np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") * 2.0 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    """SimHash of each row of summed signs."""
    return np.packbits(sums > 0, axis=1, bitorder="little").view("<u8").ravel()


class ItemIndex:
    """Fingerprints of benchmark items, found by equal blocks of bits."""

    def __init__(self, items: list[tuple[int, str]], radius: int = RADIUS):
        self.radius = radius
        self.items = []
        for item_id, text in items:
            hashes, weights = _shingles(text)
            if len(hashes):
                self.items.append((item_id, hashes, weights))
        sums = [(_signs(h) * w[:, None]).sum(0) for _, h, w in self.items]
        self.fingerprints = _fingerprints(np.array(sums).reshape(-1, 64))
        self.sizes = np.array([len(h) for _, h, _ in self.items], np.int64)
        self._least_weight: dict[int, float] = {}
        for size, (_, hashes, weights) in zip(self.sizes.tolist(), self.items, strict=True):
            self._least_weight[size] = min(self._least_weight.get(size, np.inf), _set_weight(hashes, weights))
        self.shingles = np.unique(np.concatenate([h for _, h, _ in self.items] or [np.empty(0, np.uint64)]))
        # A bit table answers for most shingles without a search.
        self._bits = np.zeros(1 << 20, bool)
        self._bits[self.shingles & np.uint64((1 << 20) - 1)] = True
        # Items of one size, ordered by the value of each block: ``offsets`` says
        # where the items with a value begin.
        edges = np.linspace(0, 64, radius + 2).astype(np.uint64)
        self._shifts, widths = edges[:-1], np.diff(edges)
        self._masks = (np.uint64(1) << widths) - np.uint64(1)
        self._bases = np.concatenate([[0], np.cumsum(self._masks.astype(np.int64) + 1)])
        self._tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in self._least_weight:
            own = np.flatnonzero(self.sizes == size)
            slots = self._slots(self.fingerprints[own])
            order = np.argsort(slots, axis=None, kind="stable")
            offsets = np.searchsorted(slots.ravel()[order], np.arange(self._bases[-1] + 1))
            self._tables[size] = own[order // slots.shape[1]], offsets

    def _slots(self, fingerprints: np.ndarray) -> np.ndarray:
        """A number for every pair of block and value, one column per block."""
        values = fingerprints[:, None] >> self._shifts & self._masks
        return values.astype(np.int64) + self._bases[:-1]

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Which shingles belong to some item."""
        hit = self._bits[hashes & np.uint64((1 << 20) - 1)]
        at = np.flatnonzero(hit)
        place = np.searchsorted(self.shingles, hashes[at])
        hit[at] = self.shingles[np.minimum(place, len(self.shingles) - 1)] == hashes[at]
        return hit

    def candidates(self, size: int, fingerprints: np.ndarray) -> list[tuple[int, int]]:
        """Pairs of window and item of ``size`` shingles whose fingerprints differ in at most ``radius`` bits."""
        items, offsets = self._tables[size]
        slots = self._slots(fingerprints)
        first, counts = offsets[slots].ravel(), (offsets[slots + 1] - offsets[slots]).ravel()
        windows = np.repeat(np.arange(len(counts)) // slots.shape[1], counts)
        within = np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = items[np.repeat(first, counts) + within]
        near = np.bitwise_count(fingerprints[windows] ^ self.fingerprints[found]) <= self.radius
        return sorted(set(zip(windows[near].tolist(), found[near].tolist(), strict=True)))

    def search(self, text: str | None, least: float = SIMILARITY) -> list[tuple[int, int, float]]:
        """Item id, first word and similarity of the best window for every item found in ``text``."""
        hashes, weights = _shingles(text)
        if not len(hashes) or not len(self.items):
            return []
        hit = self.known(hashes)
        if not hit.any():
            return []
        best: dict[int, tuple[float, int]] = {}
        # A window similar to an item holds at least ``least`` of the item's
        # weight in known shingles; most texts have no such window.
        known = np.concatenate([[0.0], np.cumsum(np.where(hit, weights, 0.0))])
        for size, item_weight in self._least_weight.items():
            if known[-1] < least * item_weight:
                continue
            ends = np.minimum(np.arange(max(1, len(hashes) - size + 1)) + size, len(hashes))
            starts = np.flatnonzero(known[ends] - known[: len(ends)] >= least * item_weight - 1e-6)
            if not len(starts):
                continue
            for part in np.array_split(starts, -(-len(starts) // 4096)):
                low, high = int(part[0]), min(len(hashes), int(part[-1]) + size)
                if high - low > 4 * (len(part) + size):
                    sums = np.array([(_signs(hashes[s : s + size]) * weights[s : s + size, None]).sum(0) for s in part])
                else:
                    total = np.vstack([np.zeros(64), np.cumsum(_signs(hashes[low:high]) * weights[low:high, None], 0)])
                    sums = total[np.minimum(part + size, high) - low] - total[part - low]
                for window, k in self.candidates(size, _fingerprints(sums)):
                    start = int(part[window])
                    value = _similarity(hashes[start : start + size], weights[start : start + size], *self.items[k][1:])
                    if value >= least:
                        best[k] = max(best.get(k, (0.0, 0)), (value, -start))
        return [(self.items[k][0], -start, value) for k, (value, start) in sorted(best.items())]


def _set_weight(hashes: np.ndarray, weights: np.ndarray) -> float:
    """Weight of the distinct shingles."""
    return float(weights[np.unique(hashes, return_index=True)[1]].sum())


def _similarity(a: np.ndarray, a_weights: np.ndarray, b: np.ndarray, b_weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sets of shingles."""
    a, at = np.unique(a, return_index=True)
    b, bt = np.unique(b, return_index=True)
    common = a_weights[at][np.isin(a, b)].sum()
    return float(common / (a_weights[at].sum() + b_weights[bt].sum() - common))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               least: float = SIMILARITY, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Passages of ``docs`` that repeat a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``.  Returns one row per document row
    and item: the id, ``row_key``, ``item_id``, ``first_word`` of the best window
    and its ``similarity``.  Items and documents of fewer than five words match
    nothing, and neither do null texts.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // block_chars))
    keyed = with_row_key(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "id", "text")
    schema = "id long, row_key string, item_id long, first_word int, similarity double"
    parts = []
    for block in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).distinct().collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in own]))

        def search(batch: pa.RecordBatch, index=index) -> pa.RecordBatch:
            rows = [(i, key, *found) for i, text, key in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for found in index.value.search(text, least)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.float64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              ["id", "row_key", "item_id", "first_word", "similarity"])

        parts.append(map_batches(keyed, search, schema))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.withColumnRenamed("id", id_col)
