"""Secret scanning with patterns and character Markov models.

Three patterns find secrets of a known form.  Other long tokens are scored by
two first-order character models, one fitted on random strings and one on
ordinary words: the logarithm of how much likelier the token is under the first.
Scanning, counting and scoring are built-in column expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.text import SPACE_CLASS, sample_by_hash

# Kind, pattern, the group whose length counts, and its least length.  Kinds are
# listed in the order in which spans with equal starts are reported.
PATTERNS = (
    ("assign",
     r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
MODEL_KIND = "random"

# Tokens that the models judge, and the characters they may hold: + to z.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
_FIRST, _SIZE = ord("+"), ord("z") - ord("+") + 1

# A token is reported when the random model is e^THRESHOLD times likelier.
THRESHOLD = 15.0


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as structs in text order.

    The stretches between matches and the matches themselves alternate, so their
    lengths add up to positions in code points.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(hits, F.length).alias("hit"), sizes.alias("size"), hits.alias("value"))
    span = "struct<start:int,end:int,rank:int,kind:string,value:string>"

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["gap"]
        found = F.struct(start.alias("start"), (start + part["hit"]).alias("end"), F.lit(rank).alias("rank"),
                         F.lit(kind).alias("kind"), part["value"].alias("value")).cast(span)
        return F.struct((start + part["hit"]).alias("at"),
                        F.when(part["size"] >= least, F.concat(seen["found"], F.array(found)))
                        .otherwise(seen["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found"))
    # The last stretch has no match after it.
    return F.when(text.rlike(pattern), F.aggregate(
        F.slice(parts, F.lit(1), F.size(hits)), start, add, lambda seen: seen["found"])).otherwise(
            F.array().cast(f"array<{span}>"))


def find_known(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``known``: spans of the three patterns, by start and then kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = [_spans(text, kind, rank, *rest) for rank, (kind, *rest) in enumerate(PATTERNS)]
    return docs.withColumn("known", F.sort_array(F.concat(*found)))


def labelled_samples(docs: DataFrame, text_col: str = "text", max_texts: int = 3000) -> DataFrame:
    """Strings with ``is_random``, to fit the models on.

    Random strings are the values that the patterns find in all documents.
    Ordinary strings are the words of at most ``max_texts`` documents in which no
    pattern matches, those with the smallest hashes.
    """
    value = F.regexp_extract("span.value", r"([A-Za-z0-9+/_.=-]+)$", 1)
    found = (find_known(docs.select(text_col), text_col).where(F.size("known") > 0)
             .select(F.explode("known").alias("span")).select(value.alias("string"), F.lit(True).alias("is_random")))
    any_known = "|".join(pattern for _, pattern, _, _ in PATTERNS)
    others = docs.select(text_col).where(F.col(text_col).isNotNull() & ~F.col(text_col).rlike(any_known))
    plain = sample_by_hash(others, text_col, max_texts).distinct().select(
        F.explode(F.split(text_col, SPACE_CLASS + "+")).alias("string"), F.lit(False).alias("is_random"))
    return found.unionByName(plain)


def fit_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of neighbouring characters.

    ``samples`` has ``string`` and ``is_random``.  Only counts per pair reach the
    driver, at most two per pair of characters.  Without samples of a kind its
    model is uniform.
    """
    # The lookahead finds overlapping pairs in one pass over each string.
    found = F.regexp_extract_all("string", F.lit("(?=([+-z]{2}))"), F.lit(1))
    pairs = samples.select("is_random", F.explode(found).alias("pair")).groupBy("is_random", "pair").count()
    counts = {True: [0] * (_SIZE * _SIZE), False: [0] * (_SIZE * _SIZE)}
    for is_random, pair, count in pairs.collect():
        counts[is_random][(ord(pair[0]) - _FIRST) * _SIZE + ord(pair[1]) - _FIRST] = count
    ratios = []
    # Each character's row is smoothed towards uniform by half a count per pair.
    totals = {kind: [sum(c[i * _SIZE : (i + 1) * _SIZE]) + _SIZE / 2 for i in range(_SIZE)] for kind, c in counts.items()}
    for k in range(_SIZE * _SIZE):
        odds = [(counts[kind][k] + 0.5) / totals[kind][k // _SIZE] for kind in (True, False)]
        ratios.append(round(math.log(odds[0] / odds[1]), 4))
    return ratios


def score(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of ``token``: above zero if it looks random rather than ordinary."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    # The token is taken apart once and passed once, however long it is.
    codes = F.transform(F.array_remove(F.split(token, ""), ""), lambda char: F.ascii(char) - _FIRST)
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total"))

    def add(seen: Column, code: Column) -> Column:
        ratio = F.when(seen["last"] >= 0, F.get(table, seen["last"] * _SIZE + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (seen["total"] + ratio).alias("total"))

    return F.aggregate(codes, start, add, lambda seen: seen["total"])


def scan(docs: DataFrame, ratios: list[float], text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``known`` and ``secrets``, arrays of spans with start, end, kind and value.

    ``secrets`` holds the known ones and every other long token whose score
    reaches ``threshold`` and that overlaps none of them.  Positions count code
    points, the end is exclusive.  A null text counts as empty and has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rank = len(PATTERNS)
    out = find_known(docs, text_col).withColumn("_tokens", _spans(text, MODEL_KIND, rank, CANDIDATE, 0, 16))
    added = F.filter("_tokens", lambda t: (score(t["value"], ratios) >= threshold) & ~F.exists(
        "known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    return out.withColumn("secrets", F.sort_array(F.concat("known", added))).drop("_tokens")


def spans_as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
