"""Duplicate lines across documents, exact ones and those that differ in few words.

Lines are compared word by word, and longer lines may differ in more words.

Two lines within one edit agree after deleting one word from either or both, so
every short line emits the hashes of its variants with one word deleted, and equal
hashes bring similar lines together.  Lines that are within one edit also share
their first or last half, which rules out nearly all lines before any variant is
made.

Long lines are cut into segments from either end.  There are more segments than
edits, so one is unchanged, and it has moved by no more words than there are
segments before it.  Lines that share one and are about as long are compared with the
first such line, and those that differ from it with all others if they are few, or
with those that share one of their rarest runs of words.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.text import BROADCAST_BYTES, broadcast_if_small, write_shared

# Lines of fewer words must be equal: one word is too much of them.
LEAST_WORDS = 8

# One word in so many may differ, and one in any line of ``LEAST_WORDS``.  Lines that
# keep four fifths of their runs of five words despite scattered edits are within this.
WORDS_PER_EDIT = 16

# Lines from this length on may differ in several words.
LONG = 2 * WORDS_PER_EDIT

# Segments of a long line from either end: first word, number of words, and offsets
# whose differences are all moves up to the segment's number.  The first m + 1 of them
# fit m * WORDS_PER_EDIT words.
SEGMENTS = [(0, 8, (0,)), (8, 8, (0, 1)), (16, 16, (0, 1, 3)), (32, 16, (0, 1, 3)),
            (48, 16, (0, 1, 4, 6)), (64, 16, (0, 1, 4, 6)), (80, 16, (0, 1, 4, 6))]

# Very long lines are also cut into pieces of so many words, with keys at these offsets:
# three in a row, and all multiples of three.
PIECE = 12
PIECE_OFFSETS = [0, 1, 2, 3, 6, 9]

# Words of the runs that tell apart lines which share a passage.  Single words tell
# apart lines that have several changed words in a row.
RUNS = (1, 2)

# Runs are counted in so many buckets, whatever the number of lines.
BUCKETS = 2**17

# A line is compared with each of up to so many lines that share a key and are about as
# long.  Only among more of them is it worth looking for rare runs.
FEW = 16

_LAST = 2**63 - 1


def _split_lines(text: Column) -> Column:
    """Lines of a text in which all other white space is a plain space."""
    # Looking for single characters is far cheaper than a pattern, and few texts have any.
    has_other = text.contains("\t") | text.contains("\x0b") | text.contains("\f") | text.contains("\r")
    return F.split(F.when(has_other, F.regexp_replace(text, "[\t\x0b\f\r]", " ")).otherwise(text), "\n", -1)


def _single_spaced(line: Column) -> Column:
    """A line from ``_split_lines`` with one space between words and none around them."""
    trimmed = F.trim(line)
    return F.when(trimmed.contains("  "), F.regexp_replace(trimmed, " +", " ")).otherwise(trimmed)


def _first(line: Column, n: Column) -> Column:
    """The first ``n`` words of a single-spaced line, or the last if ``n`` is negative."""
    return F.call_function("substring_index", line, F.lit(" "), n)


def _words(line: Column) -> Column:
    """Words of a line from ``_split_lines``."""
    return F.array_remove(F.split(line, " "), "")


def _without(words: Column, i: Column) -> Column:
    """``words`` without the one at position ``i``, from 1."""
    return F.concat(F.slice(words, F.lit(1), i - 1), F.slice(words, i + 1, F.size(words)))


def _halves(line: Column, size: Column) -> list[Column]:
    """Hashes of the first and last half; both halvings of an even length, as the partner may be shorter."""
    longer = F.floor(size / 2).cast("int")

    def hashes(n: Column, wanted: Column) -> list[Column]:
        return [F.when(wanted, F.xxhash64(F.lit("first"), _first(line, n))),
                F.when(wanted, F.xxhash64(F.lit("last"), _first(line, -n)))]

    # The longer of two lines within one edit may be the first long one.
    enough = size.between(LEAST_WORDS, LONG)
    return hashes(longer, enough) + hashes(longer - 1, enough & (size % 2 == 0))


def _literals(values: list[int]) -> Column:
    return F.array(*map(F.lit, values))


def _segment_keys(line: Column, size: Column, words: Column) -> Column:
    """Keys of parts of a long line; two lines within the edits allowed share at least one.

    One end of a line has half of the edits at most.  The first segment there with no
    more edits up to it than segments before it has none itself, and has moved by no
    more words than there are segments before it.  Any such move is the difference of
    two of the segment's offsets, so one key of either line covers the same words.

    Lines with segments beyond those of ``SEGMENTS`` also have keys that hold anywhere
    in a line.  Cut into pieces of ``PIECE`` words they have more pieces than edits, and of
    three places in a row in an unchanged piece one is a multiple of three in the other line.
    Only these lines need their ``words``.
    """
    none = F.array().cast("array<bigint>")

    def placed_keys(i: int) -> Column:
        start, length, offsets = SEGMENTS[i]
        length -= max(offsets)
        keys = []
        for offset in offsets:
            before = start + offset
            keys += [F.xxhash64(F.lit(2 * i), _first(_first(line, F.lit(before + length)), F.lit(-length))),
                     F.xxhash64(F.lit(2 * i + 1), _first(_first(line, F.lit(-before - length)), F.lit(length)))]
        return F.when(size >= LONG * max(i, 1), F.array(*keys)).otherwise(none)

    def piece_key(i: Column) -> Column:
        start = F.floor(i / len(PIECE_OFFSETS)).cast("int") * PIECE + F.get(_literals(PIECE_OFFSETS), F.pmod(i, F.lit(len(PIECE_OFFSETS))))
        return F.xxhash64(F.lit(-1), F.slice(words, start + 1, F.lit(PIECE - 2)))

    pieces = F.transform(F.sequence(F.lit(0), F.floor(F.size(words) / PIECE).cast("int") * len(PIECE_OFFSETS) - 1), piece_key)
    return F.when(size >= LONG, F.concat(*map(placed_keys, range(len(SEGMENTS))), F.when(words.isNotNull(), pieces).otherwise(none)))


HALVES = [f"half_{k}" for k in range(4)]


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its document, number, hash, size in words, the hashes of its halves and its segment keys."""
    found = docs.select("id", "text_hash", F.posexplode(_split_lines(F.col("text"))).alias("line_no", "line"))
    line, size = F.col("line"), F.col("size")
    sized = (found.where(F.trim("line") != "").withColumn("line", _single_spaced(line))
             .withColumn("size", F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
             .withColumn("words", F.when(size >= LONG * len(SEGMENTS), F.split(line, " "))))
    return sized.select(
        "id", "text_hash", "line_no", F.xxhash64("line").alias("line_hash"), "size",
        # Place of the line in the corpus: by document id, then line.
        (F.col("id").cast("decimal(20,0)") * F.lit(2**31).cast("decimal(10,0)") + F.col("line_no")).alias("place"),
        *(half.alias(name) for name, half in zip(HALVES, _halves(line, size), strict=True)),
        _segment_keys(line, size, F.col("words")).alias("segment_keys"))


def _read_words(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Words of the lines of ``places``, from only those documents that hold them."""
    by_doc = places.groupBy("id", "text_hash").agg(F.collect_list(F.struct("line_no", "line_hash", "place")).alias("wanted"))
    if places.count() * 60 <= BROADCAST_BYTES:
        by_doc = F.broadcast(by_doc)
    return (docs.join(by_doc, ["id", "text_hash"]).select(_split_lines(F.col("text")).alias("lines"), F.explode("wanted").alias("w"))
            .select("w.line_hash", "w.place", F.get("lines", F.col("w.line_no")).alias("line")).distinct()
            .select("line_hash", "place", _words(F.col("line")).alias("words"))
            .withColumn("codes", F.transform("words", lambda word: F.xxhash64(word))))


def _similar_short_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Hashes of distinct lines of up to ``LONG`` words that have an earlier line within one edit."""
    halves = (firsts.where(F.col(HALVES[0]).isNotNull()).select("line_hash", F.explode(F.array(*HALVES)).alias("half"))
              .where(F.col("half").isNotNull()))
    shared = (halves.groupBy("half").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b"))
              .where("a < b").select("half"))
    wanted = halves.join(shared, "half", "left_semi").select("line_hash").distinct()
    places = write_shared(firsts.join(wanted, "line_hash", "left_semi").select(
        "line_hash", "place", "id", "text_hash", "line_no"))
    lines = write_shared(_read_words(docs, places))

    # Hashing two arrays in turn equals hashing them joined, so the key is that
    # of the line without the word.
    position = F.col("without")
    variants = (lines.select("line_hash", "place", "codes", F.explode(F.sequence(F.lit(1), F.size("codes"))).alias("without"))
                .select("line_hash", "place", "without", F.xxhash64(
                    F.slice("codes", F.lit(1), position - 1), F.slice("codes", position + 1, F.size("codes"))).alias("key")))
    # Lines that differ in one word agree without it; a line with one word more
    # agrees with the shorter one as it is.
    roles = F.array(F.struct(F.xxhash64("key", "without").alias("key"), F.lit(0).alias("role")),
                    F.struct(F.col("key"), F.lit(1).alias("role")))
    whole = lines.select("line_hash", "place", F.xxhash64("codes").alias("key"), F.lit(2).alias("role"))
    keyed = write_shared(variants.select("line_hash", "place", F.inline(roles)).unionByName(whole))

    def first_of(role: int) -> Column:
        return F.min(F.when(F.col("role") == role, F.col("place"))).alias(f"first_{role}")

    groups = (keyed.groupBy("key").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b"), *map(first_of, range(3)))
              .where("a < b").drop("a", "b"))
    partner = F.when(F.col("role") == 0, F.col("first_0")).when(F.col("role") == 1, F.col("first_2")).otherwise(F.col("first_1"))
    pairs = (keyed.join(groups, "key").select("line_hash", "place", partner.alias("earlier"))
             .where("earlier < place").distinct())
    other = lines.select(F.col("place").alias("earlier"), F.col("words").alias("other"))
    return (pairs.join(lines.select("line_hash", "words"), "line_hash").join(other, "earlier")
            .where(_within_one_edit(F.col("words"), F.col("other"))).select("line_hash").distinct())


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether one replaced, added or removed word at most tells ``a`` from ``b``."""
    apart = F.size(F.filter(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), lambda differs: differs))
    longer, shorter = F.when(F.size(a) > F.size(b), a).otherwise(b), F.when(F.size(a) > F.size(b), b).otherwise(a)
    removed = F.exists(F.sequence(F.lit(1), F.size(longer)), lambda i: _without(longer, i) == shorter)
    return F.when(F.size(a) == F.size(b), apart <= 1).when(F.abs(F.size(a) - F.size(b)) == 1, removed).otherwise(False)


def _as_text(codes: Column, part: int) -> Column:
    """One character for every word, from a part of its hash."""
    # All values lie below the surrogates, so each is a character of its own.
    digits = F.transform(codes, lambda code: F.lpad(F.hex(F.pmod(F.shiftrightunsigned(code, 24 * part), F.lit(0xD7FF)) + 1), 4, "0"))
    return F.decode(F.unhex(F.array_join(digits, "")), "UTF-16BE")


def _edits_allowed(size: str, other: str) -> Column:
    return F.floor(F.least(size, other) / WORDS_PER_EDIT).cast("int")


def _pairs_by_rare_runs(lines: DataFrame, rest: DataFrame, partners: DataFrame) -> DataFrame:
    """Pairs of a line of ``rest`` and an earlier one of ``partners`` that may be within the edits allowed.

    An edit breaks only one of several runs that don't overlap, so one more of them than
    edits are enough to find all similar lines.  Those that fewest partners have are taken,
    so a passage that many lines share doesn't bring them together, nor do near copies of
    one line meet through what they have in common.  How often runs occur is counted by
    parts of their hashes, which only guides the choice.

    The first run with no more edits up to it than runs before it has none itself.  It has
    moved by no more words than there are runs before it and, counted from the end of the
    line, by no more than there are after it.  A run that a line repeats counts once, with
    its first and last place.
    """
    def of_length(n: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col("size") - n), lambda start: F.struct(
            F.lit(n).alias("length"), start.alias("start"), F.xxhash64(F.slice("codes", start + 1, n)).alias("run")))

    def bucket(run: Column) -> Column:
        return F.pmod(run, F.lit(BUCKETS)).cast("int")

    def add(chosen: Column, run: Column) -> Column:
        overlaps = F.exists(chosen, lambda c: (c.start < run.start + run.length) & (run.start < c.start + c.length))
        full = F.size(chosen) > _edits_allowed("size", "size")
        return F.when(full | overlaps, chosen).otherwise(F.concat(chosen, F.array(run)))

    all_runs = F.concat(*map(of_length, RUNS))
    partner_runs = lines.join(partners, "place", "left_semi").select("place", "size", F.inline(all_runs))
    # Every bucket is there once more, so the counts of all lie in order.
    counts = (partner_runs.select(bucket(F.col("run")).alias("bucket"))
              .unionByName(lines.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))).groupBy("bucket").count()
              .agg(F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("buckets")).select(F.col("buckets.count").alias("counts")))
    by_count = F.sort_array(F.transform(all_runs, lambda r: F.struct(
        F.get("counts", bucket(r.run)).alias("count"), r.length.alias("length"), r.start.alias("start"), r.run.alias("run"))))

    def choice(longest: int) -> Column:
        """The rarest runs of up to so many words, after how often they occur in all."""
        # A run overlaps with four others at most, so the first few have enough that don't.
        few = F.slice(F.filter("runs", lambda r: r.length <= longest), F.lit(1), 5 * (_edits_allowed("size", "size") + 1))
        chosen = F.aggregate(few, F.slice("runs", 1, 0), add)
        return F.struct(F.aggregate(chosen, F.lit(0).cast("long"), lambda total, r: total + r["count"]).alias("total"), chosen.alias("chosen"))

    # Runs of two words are rarer, but leave less room for others.
    chosen = F.array_min(F.array(*map(choice, RUNS)))["chosen"]
    by_place = F.sort_array(F.transform(chosen, lambda r: F.struct(r.start.alias("start"), r.run.alias("run"))))
    before, start = F.col("before"), F.col("r.start")
    after, end = _edits_allowed("size", "size") - before, F.col("size") - start
    rare = write_shared(
        lines.join(rest, "place", "left_semi").crossJoin(F.broadcast(write_shared(counts))).select("place", "size", by_count.alias("runs"))
        .select("place", "size", F.posexplode(by_place).alias("before", "r"))
        .groupBy("place", "size", "r.run").agg(F.min(start - before).alias("low"), F.max(start + before).alias("high"),
                                               F.min(end - after).alias("end_low"), F.max(end + after).alias("end_high")))
    wanted = write_shared(rare.select("run").distinct())
    other = (partner_runs.join(broadcast_if_small(wanted, 16), "run").groupBy(F.col("place").alias("earlier"), F.col("size").alias("other_size"), "run")
             .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    return (rare.join(other, (rare.run == other.run) & (F.col("earlier") < F.col("place"))
                      & (F.abs(F.col("size") - F.col("other_size")) <= _edits_allowed("size", "other_size"))
                      & (F.col("last") >= F.col("low")) & (F.col("first") <= F.col("high"))
                      & (F.col("other_size") - F.col("first") >= F.col("end_low")) & (F.col("other_size") - F.col("last") <= F.col("end_high")))
            .select("place", "earlier").distinct())


def _similar_long_lines(docs: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Hashes of distinct lines of at least ``LONG`` words that have an earlier such line within the edits allowed."""
    keyed = lines.select("line_hash", F.explode("segment_keys").alias("key"))
    shared = write_shared(keyed.groupBy("key").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b")).where("a < b").select("key"))
    found = keyed.join(broadcast_if_small(shared, 16), "key").distinct()
    members = write_shared(found.join(firsts.select("line_hash", "place", "size"), "line_hash"))
    # Similar lines are about as long: their sizes differ by this factor at most.  Every
    # line gets the earliest of such size that shares the key, and how many there are.
    scale = 1_000_000
    apart = math.ceil(scale * math.log(1 + 1 / WORDS_PER_EDIT)) + 1
    level = F.round(F.log("size") * scale).cast("long")
    as_long = Window.partitionBy("key").orderBy(level).rangeBetween(-apart, apart)
    sizes = members.groupBy("key", "size").agg(F.min("place").alias("earliest"), F.count("*").alias("members"))
    mates = sizes.select("key", "size", F.min("earliest").over(as_long).alias("earlier"), F.sum("members").over(as_long).alias("members"))
    members = write_shared(members.join(mates.where("members > 1"), ["key", "size"]))
    wanted = write_shared(members.select("line_hash").distinct().join(
        firsts.select("line_hash", "place", "id", "text_hash", "line_no"), "line_hash"))
    coded = write_shared(_read_words(docs, wanted).select(
        "place", F.size("codes").alias("size"), "codes", *(_as_text(F.col("codes"), part).alias(f"text_{part}") for part in range(2))))

    def similar(pairs: DataFrame) -> DataFrame:
        """Places of lines that are within the edits allowed of their ``earlier`` one."""
        texts = coded.drop("codes")
        other = texts.select(F.col("place").alias("earlier"), *(F.col(n).alias(f"other_{n}") for n in ("size", "text_0", "text_1")))
        near = (pairs.join(texts, "place").join(other, "earlier").withColumn("allowed", _edits_allowed("size", "other_size"))
                .where(F.abs(F.col("size") - F.col("other_size")) <= F.col("allowed")))
        # Different words can share a character of one text, hardly of both.
        for part in range(2):
            near = near.where(F.expr(f"levenshtein(text_{part}, other_text_{part}, allowed) >= 0"))
        return write_shared(near.select("place").distinct())

    # Most lines are similar to the earliest that shares a key, or to the first of
    # another key.  Only the others are compared with more.
    pairs = write_shared(members.where("earlier < place").select("place", "earlier").distinct())
    earliest = pairs.groupBy("place").agg(F.min("earlier").alias("earlier"))
    done = similar(earliest)
    open_pairs = pairs.join(done, "place", "left_anti")
    done = done.unionByName(similar(open_pairs.join(earliest, ["place", "earlier"], "left_anti")))

    # Lines about as long are in the same band of sizes or the next one.
    band = F.floor(level / apart)
    few = (members.where(F.col("members").between(3, FEW)).join(done, "place", "left_anti")
           .select("key", "place", "size", F.col("earlier").alias("first"), F.explode(F.array(band - 1, band, band + 1)).alias("band")))
    others = members.select("key", band.alias("band"), F.col("place").alias("earlier"), F.col("size").alias("other_size"))
    done = done.unionByName(similar(
        few.join(others, ["key", "band"]).where("earlier < place and earlier > first")
        .where(F.abs(F.col("size") - F.col("other_size")) <= _edits_allowed("size", "other_size")).select("place", "earlier").distinct()))
    many = members.where(F.col("members") > FEW)
    rest = write_shared(many.where("earlier < place").select("place").distinct().join(done, "place", "left_anti"))
    keys = many.join(rest, "place", "left_semi").select("key").distinct()
    partners = write_shared(members.join(keys, "key", "left_semi").select("place").distinct())
    return wanted.join(done.unionByName(similar(_pairs_by_rare_runs(coded, rest, partners))), "place").select("line_hash")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every line that has an equal or similar line earlier in the corpus.

    Earlier means in a document with a smaller id or further up in the same one.
    Similar lines have at least ``LEAST_WORDS`` words and differ by one replaced,
    added or removed word, or by one for every ``WORDS_PER_EDIT`` words of the
    shorter line if that is more.  Lines without words always stay.  Returns the columns
    of ``docs`` with the remaining text, and ``n_removed_lines``.

    Documents with null ids come last and count as one, as do documents that share
    an id; rows equal in id and text keep the same lines.  Null texts stay null.
    """
    keyed = docs.withColumns({"_id": F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)), "_text_hash": F.xxhash64(text_col)})
    texts = keyed.select(F.col("_id").alias("id"), F.col("_text_hash").alias("text_hash"), F.col(text_col).alias("text"))
    lines = write_shared(_lines(texts))
    # The first occurrence stands for all of a line's, whose halves are equal.
    firsts = write_shared(lines.groupBy("line_hash").agg(
        F.min("place").alias("place"), *(F.min_by(name, "place").alias(name) for name in ("id", "text_hash", "line_no")),
        *(F.min(name).alias(name) for name in ("size", *HALVES))))
    similar = write_shared(_similar_short_lines(texts, firsts).unionByName(_similar_long_lines(texts, lines, firsts)).distinct()).withColumn(
        "similar", F.lit(True))
    marks = firsts.select("line_hash", F.col("place").alias("first")).join(similar, "line_hash", "left")
    removed = write_shared(lines.select("id", "text_hash", "line_no", "line_hash", "place").join(marks, "line_hash")
                           .where(F.col("similar") | (F.col("place") > F.col("first")))
                           .groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_text_hash"))
                           .agg(F.collect_set("line_no").alias("_removed")))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed"), lambda i: F.get("_lines", i))
    return (keyed.join(broadcast_if_small(removed, 100), ["_id", "_text_hash"], "left")
            .withColumn("_lines", F.when(F.col("_removed").isNotNull(), F.split(text_col, "\n", -1)))
            .withColumn(text_col, F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
            .withColumn("n_removed_lines", F.coalesce(F.size("_removed"), F.lit(0)))
            .drop("_id", "_text_hash", "_removed", "_lines"))
