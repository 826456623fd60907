"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Iteration statuses, in the order a model iteration moves through them.
STATUSES = ("labeling", "ready_to_train", "training", "trained", "ready_to_run", "running", "finished")
READY_STATUSES = ("ready_to_train", "ready_to_run")

UPLOADS_ROOT = "/training data/uploads"
REPORTS_ROOT = "/iterations"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def merged_class(label_id: str | Column = "label_id", combine_with_id: str | Column = "combine_with_id") -> Column:
    """One-hop merge: the merge target unless it is null or 0, else the label itself."""
    target = col(combine_with_id)
    return F.when(target.isNull() | (target == 0), col(label_id)).otherwise(target)


def file_uri(path: str | Column, file_name: str | Column) -> Column:
    """``path/file_name``; null when either part is null."""
    return F.concat(col(path), F.lit("/"), col(file_name))


def decimal_text(x: str | Column) -> Column:
    """Shortest decimal text of a double, in plain notation with a fraction digit.

    Spark prints doubles outside [0.001, 1e7) in scientific notation
    (``1.0E-4``); this rewrites such text as plain digits (``0.0001``) so that
    names built from offsets read the same whatever their size.
    """
    s = col(x).cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    neg = F.startswith(mant, F.lit("-"))
    digits_raw = F.regexp_replace(mant, r"[-.]", "")
    digits = F.regexp_replace(digits_raw, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    padded = F.rpad(digits, F.greatest(exp + 1, F.length(digits)), F.lit("0"))
    frac_pos = F.substring(padded, exp + 2, 1 << 20)
    big = F.concat(F.substring(padded, F.lit(1), exp + 1), F.lit("."),
                   F.when(frac_pos == "", F.lit("0")).otherwise(frac_pos))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), F.when(exp >= 0, big).otherwise(small))
    special = (F.when(s == "NaN", F.lit("nan"))
               .when(s == "Infinity", F.lit("inf"))
               .when(s == "-Infinity", F.lit("-inf")))
    return (F.when(col(x).isNull(), F.lit(None).cast("string"))
            .when(special.isNotNull(), special)
            .when(F.instr(s, "E") == 0, s)
            .otherwise(plain))


def clip_name(file_name: str | Column, offset: str | Column, label_id: str | Column | None = None) -> Column:
    """Sample file name: ``<file>-<offset>.wav``, or ``<label>-<file>-<offset>.wav`` for training."""
    parts = [col(file_name), F.lit("-"), decimal_text(offset), F.lit(".wav")]
    if label_id is not None:
        parts = [col(label_id).cast("string"), F.lit("-")] + parts
    return F.concat(*parts)


def base_name(path: str | Column) -> Column:
    """Last component of a slash-separated path."""
    return F.substring_index(col(path), "/", -1)


def frame_index(seconds: str | Column, sample_rate: str | Column) -> Column:
    """``seconds * rate`` computed as a double and truncated toward zero; null when not a number."""
    exact = col(seconds).cast("double") * col(sample_rate)
    return F.when(~F.isnan(exact), exact).cast("long")


def percent_two_decimals(mistakes: str | Column, total: str | Column) -> Column:
    """Accuracy ``100*(n-m)/n`` rounded half up to two decimals in exact integer arithmetic.

    ``floor((20000*(n-m) + n) / (2n)) / 100``; null when ``n`` is 0 or null.
    """
    m = col(mistakes).cast("long")
    n = col(total).cast("long")
    num = F.lit(20000) * (n - m) + n
    den = F.lit(2) * n
    # Floor division of longs: subtract the non-negative remainder, then divide exactly.
    floor_div = F.try_divide(num - F.pmod(num, den), den).cast("long")
    return F.when(n.isNull() | m.isNull() | (n == 0), F.lit(None).cast("double")).otherwise(
        floor_div.cast("double") / F.lit(100.0)
    )


def uploads_label(path: str | Column) -> Column:
    """Label id of an uploads folder ``/training data/uploads/<digits>``; null for any other path."""
    digits = F.regexp_extract(col(path), r"^/training data/uploads/([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def report_iteration(path: str | Column, name: str | Column) -> Column:
    """Iteration id of an evaluation report at ``/iterations/<digits>/eval.txt``; else null."""
    digits = F.regexp_extract(col(path), r"^/iterations/([0-9]+)$", 1)
    return F.when((col(name) == "eval.txt") & (digits != ""), digits.try_cast("long"))
