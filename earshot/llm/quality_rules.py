"""Document quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document.  The ledger stores what was measured
and one bit per failed rule, so a later policy, a stricter version or an
ablation needs only bitwise operations on the ledger, never the texts again.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.text import SPACE_CLASS

_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"

# Words per window when looking for repeated passages within one document.
WINDOW = 8

# Bit position, name and SQL condition of every rule over the measurements.
# Positions are stored in ledgers, so new rules go to the end.
RULES = (
    (0, "too_short", "n_words < 20"),
    (1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    (2, "symbol_heavy", "3 * n_symbols > n_words"),
    (3, "shouting", "2 * n_upper > word_chars"),
    (4, "repeated_lines", "n_lines >= 10 AND 2 * n_dup_lines > n_lines"),
    (5, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 25 * n_words"),
)
_BITS = {name: 1 << position for position, name, _ in RULES}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(_BITS[name] for name in set(self.rules))


BASE_POLICY = Policy("base-1", ("too_short", "repeated_passages"))
DEFAULT_POLICY = Policy("web-1", tuple(_BITS))


def _count_of(chars: str, text: Column) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _repeated_words(repeated: Column) -> Column:
    """Words covered by windows that start at the ascending positions ``repeated``."""
    return F.aggregate(
        repeated, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, start: F.struct((start + WINDOW).alias("end"),
                                     (seen["n"] + WINDOW - F.greatest(seen["end"] - start, F.lit(0))).alias("n")),
        lambda seen: seen["n"])


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measurements that the rules use, as long columns.

    ``n_words``, ``word_chars`` (code points within words), ``n_upper``
    (upper-case letters), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words``
    (words in windows of eight that occur twice or more in the text).  A null
    text counts as empty and measures zero throughout.  Columns of ``docs`` with
    these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACES))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    upper = F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))
    out = docs.withColumns({
        "_words": F.when(trimmed != "", F.transform(F.split(trimmed, SPACE_CLASS + "+"), lambda w: F.xxhash64(w)))
                   .otherwise(F.array().cast("array<bigint>")),
        "_lines": lines,
        "word_chars": (F.length(text) - _count_of(_SPACES, text)).cast("long"),
        "n_upper": upper.cast("long"),
        "n_symbols": _count_of(_SYMBOLS, text).cast("long"),
    })
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "_windows": F.when(F.size("_words") > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_words", "_lines")
    # Sorting puts equal windows side by side; texts without repeats skip it.
    out = out.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    def same(k: Column, item: Column) -> Column:
        return F.coalesce(F.get("_sorted", k)["h"] == item["h"], F.lit(False))

    repeated = F.sort_array(F.transform(
        F.filter("_sorted", lambda item, k: same(k - 1, item) | same(k + 1, item)), lambda item: item["i"]))
    return out.withColumn(
        "n_repeat_words", F.coalesce(_repeated_words(repeated), F.lit(0)).cast("long")).drop("_sorted")


def build_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Measure every document and add ``failed_rules``, one bit per failed rule."""
    bits = " | ".join(f"IF({condition}, {1 << position}L, 0L)" for position, _, condition in RULES)
    return measure(docs, text_col).withColumn("failed_rules", F.expr(bits))


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails no rule of ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def ablate(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each rule of ``policy`` contributes, from the ledger alone.

    One row per rule: ``n_failed`` documents fail it, and ``n_only`` of those
    fail nothing else, so dropping the rule would keep them.  The ledger shrinks
    to one row per combination of failures first.
    """
    sets = ledger.select(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits")).groupBy("bits").count()
    rules = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(_BITS[n]).cast("long").alias("bit")) for n in policy.rules])
    return (sets.select("bits", "count", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only")))
