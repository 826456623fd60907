"""Pipeline from raw documents to token ids for training.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables.  Its result is written and read again before the next one
starts, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import bpe, decontaminate, jaccard_join, line_dedup, quality_crf
from earshot.llm.queries import fit_quality, vocabulary_path
from earshot.llm.text import broadcast_if_small, read_table, with_row_key, write_shared


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return quality_crf.score(docs, model, output_col="_score").where(F.col("_score") >= quality_crf.GOOD).drop("_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier document has; ``n_chars`` follows the text."""
    return line_dedup.dedup_lines(docs).drop("n_removed_lines").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of similar ones, and one row of each id."""
    joined = jaccard_join.join_similar(docs)
    kept = joined.where(F.col("doc_id").isNull() | (F.col("doc_id") == F.col("class_id"))).select(docs.columns)
    twice = write_shared(kept.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id"))
    ids = broadcast_if_small(twice, 16)
    return kept.join(ids, "doc_id", "left_anti").unionByName(
        kept.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    leaks = write_shared(decontaminate.find_leaks(docs, read_table(spark, folder, "benchmark")).select("row_key").distinct())
    return with_row_key(docs).join(broadcast_if_small(leaks, 40), "row_key", "left_anti").select(docs.columns)


def add_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``token_ids``, little-endian unsigned 32-bit integers, and ``n_tokens``."""
    return bpe.encode(docs, vocabulary_path()).withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", add_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = write_shared(stage(spark, docs, folder))
    return docs
