"""Toxicity of documents from how well two dictionaries compress them.

One zstandard dictionary holds strings typical of ordinary texts.  The other has
the same strings and those typical of toxic texts.  An ordinary window compresses
to the same length with both, as both offer the same matches.  A toxic one gets
shorter with the second.  The bytes saved, in relation to the text's length, are
compared with a threshold that suits the labelled texts best.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.text import ROWS_PER_BATCH, as_bytes, sample_by_hash, write_shared

# Documents with a score from this value on count as toxic.
TOXIC = 0.5

# Labelled documents to learn from at most.
MAX_TRAINING_DOCS = 20_000

# Bytes of a window and of those it shares with the next one, so that no word is cut in both.
WINDOW, OVERLAP = 128, 16

# Bytes of ordinary strings, and the number of toxic ones.
ORDINARY_BYTES, TOXIC_STRINGS = 100_000, 100

# A typical string is in so many toxic documents, and in a share of them so many times (as a
# natural logarithm) that of ordinary ones.
LEAST_DOCS, LEAST_LOG_RATIO = 5, 2.5

# Added to a text's length, so that one word doesn't decide a very short text.
SHORT_TEXT = 200

# At this level the compressor finds every match of a few bytes; faster ones miss short words.
LEVEL = 12


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    threshold: float  # bytes saved for every byte of text


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)


def _saved(model: ToxicityModel, text: Column) -> Column:
    """Bytes that the toxic strings save, for every byte of text; 0 for empty and null texts."""
    contents = model.ordinary, model.toxic + model.ordinary

    @F.arrow_udf("double")
    def saved(texts: pa.Array) -> pa.Array:
        plain, both = map(_compressor, contents)
        known = set(contents[0].split())
        rates = []
        for value in texts:
            text = as_bytes((value.as_py() or "").lower())
            # Words that both dictionaries hold whole tell nothing, so the rest is joined.
            data = b" ".join([b"", *(word for word in text.split() if word not in known), b""])
            windows = (data[at : at + WINDOW] for at in range(0, max(len(data) - OVERLAP, 1), WINDOW - OVERLAP))
            gain = sum(max(0, len(plain.compress(w)) - len(both.compress(w))) for w in windows)
            rates.append(gain / (len(text) + SHORT_TEXT))
        return pa.array(rates, pa.float64())

    return saved(text)


def _best_threshold(rates: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold that puts most texts on the right side, midway between two rates; infinite if none helps."""
    order = np.argsort(-rates, kind="stable")
    rates, toxic = rates[order], toxic[order]
    right = np.cumsum(np.where(toxic, 1, -1))  # against calling all texts ordinary
    last = np.append(rates[1:] < rates[:-1], True) & (rates > 0)
    if not last.any() or right[last].max() <= 0:
        return math.inf
    best = np.flatnonzero(last)[np.argmax(right[last])]
    return float(rates[best] + (rates[best + 1] if best + 1 < len(rates) else 0)) / 2


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Learn both dictionaries and the threshold from at most ``max_docs`` texts, those with the smallest hashes.

    Labels are 0 and 1; rows without a label or a text are left out, and copies
    count once, as toxic if any of them is.  Without toxic texts nothing is toxic.
    """
    usable = labelled.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    sample = write_shared(sample_by_hash(usable, "text", max_docs).groupBy("text").agg(F.max("toxic").alias("toxic")))
    sizes = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    counts = write_shared(sample.select("toxic", F.explode(words).alias("word")).where("word != ''").groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("in_toxic"), F.count_if(F.col("toxic") == 0).alias("in_ordinary")))
    ratio = F.log((F.col("in_toxic") + 0.5) / (sizes[0] + 1)) - F.log((F.col("in_ordinary") + 0.5) / (sizes[1] + 1))
    typical = (F.col("in_toxic") >= LEAST_DOCS) & (ratio >= LEAST_LOG_RATIO)
    toxic = counts.where(typical).orderBy(F.desc("in_toxic"), "word").limit(TOXIC_STRINGS).collect()
    ordinary = counts.where(~typical & (F.col("in_ordinary") > 0)).orderBy(F.desc("in_ordinary"), "word").limit(ORDINARY_BYTES // 2).collect()

    # The most frequent strings come last, where a reference to them is shortest.
    plain = as_bytes("".join(f"{row.word} " for row in reversed(ordinary)))[-ORDINARY_BYTES:]
    model = ToxicityModel(plain, as_bytes(" " + "".join(f"{row.word} " for row in reversed(toxic))), math.inf)
    if toxic:
        rows = sample.select(_saved(model, F.col("text")).alias("rate"), "toxic").collect()
        model.threshold = _best_threshold(np.array([r.rate for r in rows]), np.array([r.toxic == 1 for r in rows]))
    return model


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", output_col: str = "score") -> DataFrame:
    """Add each document's toxicity from 0 to 1, ``TOXIC`` where the threshold lies.

    Empty and null texts score 0.  A column named ``output_col`` is replaced.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    if math.isinf(model.threshold):
        return docs.withColumn(output_col, F.lit(0.0))
    saved = _saved(model, F.col(text_col))
    return docs.withColumn(output_col, saved).withColumn(output_col, F.col(output_col) / (F.col(output_col) + model.threshold))
