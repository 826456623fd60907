"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until the pieces are small, each piece is encoded on its own,
and neighbours are joined by encoding again only a window around their border.
The window grows on either side until it ends at a position where the split
pattern starts a new match whatever came before.  Tokens beyond such a position
cannot change, so the joined ids equal those of the whole text.  Decoding
concatenates the bytes of halves up the same kind of tree.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.text import ROWS_PER_BATCH

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Positions where every scan of the text starts a new match: no match holds a
# visible character followed by white space, or a letter followed by a digit or
# punctuation.
_CUT = re.compile(r"(?<=\S)(?=[ \t\n])|(?<=[A-Za-zぁ-ゖ一-龥])(?=[0-9.,;:!?()、。])")

# Long white space, on which the pattern's engine runs out of stack.  It is one
# match, without its last character if a visible one follows.
_WHITE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_SPACE = re.compile(r"(?<!" + _WHITE + r")" + _WHITE + r"{4096,}+")

LEAF_CHARS = 16_384
_FIRST_WINDOW = 64


class Codec:
    """Ranks of one vocabulary file with tree-reduced encoding and decoding."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._leaf = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._leaf_chars = max(1, leaf_chars)
        self._tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._lengths = np.array([len(t) for t in self._tokens], np.int64)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text as unsigned 32-bit integers."""
        return self._encode(text, 0, len(text))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= self._leaf_chars:
            return b"".join(map(self._tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _plain(self, text: str) -> np.ndarray:
        ids: list[int] = []
        done = 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._leaf.encode_ordinary(text[done : run.start()])
            ids += self._leaf._encode_single_piece(text[run.start() : end])
            done = end
        ids += self._leaf.encode_ordinary(text[done:])
        return np.array(ids, "<u4")

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self._leaf_chars:
            return self._plain(text[start:end])
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, end)
        first, last = self._last_cut(text, start, middle), self._first_cut(text, middle, end)
        return np.concatenate([
            left[: len(left) - self._count(left[::-1], text[first:middle])],
            self._plain(text[first:last]),
            right[self._count(right, text[middle:last]) :],
        ])

    def _count(self, ids: np.ndarray, text: str) -> int:
        """How many of the leading ``ids`` make up ``text``."""
        size, upto = len(text.encode()), 0
        if not size:
            return 0
        # A token has a byte at least, so ``size`` ids are always enough.
        upto = int(np.searchsorted(np.cumsum(self._lengths[ids[:size]]), size)) + 1
        return upto

    @staticmethod
    def _last_cut(text: str, start: int, middle: int) -> int:
        """The last safe position before ``middle``, or ``start`` if there is none."""
        size = _FIRST_WINDOW
        while True:
            low = max(start, middle - size)
            found = [m.start() for m in _CUT.finditer(text[low : middle + 1]) if 0 < m.start() < middle - low]
            if found:
                return low + found[-1]
            if low == start:
                return start
            size *= 4

    @staticmethod
    def _first_cut(text: str, middle: int, end: int) -> int:
        """The first safe position after ``middle``, or ``end`` if there is none."""
        size = _FIRST_WINDOW
        while True:
            high = min(end, middle + size)
            found = next((m.start() for m in _CUT.finditer(text[middle : high + 1]) if 0 < m.start() < high - middle), None)
            if found:
                return middle + found
            if high == end:
                return end
            size *= 4


@functools.lru_cache(maxsize=4)
def load_codec(path: str, leaf_chars: int = LEAF_CHARS) -> Codec:
    """One codec per worker process and vocabulary."""
    return Codec(path, leaf_chars)


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", output_col: str = "token_ids",
           leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Add the token ids of every whole text as little-endian unsigned 32-bit integers.

    ``vocabulary`` is a rank file that every executor can open.  A null text
    counts as empty and gives empty binary; special-token strings are ordinary
    text.  All other columns stay as they are.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))

    @F.arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        codec = load_codec(vocabulary, leaf_chars)
        return pa.array([codec.encode(t.as_py() or "").tobytes() for t in texts], pa.binary())

    return docs.withColumn(output_col, ids_of(F.col(text_col)))


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids", output_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of ``encode`` stand for; null ids give empty binary."""
    encoded.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))

    @F.arrow_udf("binary")
    def bytes_of(ids: pa.Array) -> pa.Array:
        codec = load_codec(vocabulary)
        return pa.array([codec.decode(np.frombuffer(i.as_py() or b"", "<u4")) for i in ids], pa.binary())

    return encoded.withColumn(output_col, bytes_of(F.col(ids_col)))
