"""The operators applied to whole tables, with their usual settings.

Each function takes a session and a folder of Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import (bpe, collocations, conversations, decontaminate, html_text, jaccard_join, licenses, line_dedup, passages, quality_crf,
                         quality_rules, secrets, toxicity)
from earshot.llm.text import broadcast_if_small, read_table


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file for many languages in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = vocabulary_path()
    encoded = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
    return bpe.decode(encoded, path).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def is_held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document's label is kept from training, to measure quality on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality_crf.LineModel:
    """Fit the quality model on the labelled documents that are not held out."""
    return quality_crf.fit(docs.select("doc_id", "text").where(~is_held_out(F.col("doc_id")))
                           .join(broadcast_if_small(labels.select("doc_id", "quality"), 16), "doc_id"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return quality_crf.score(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= quality_crf.GOOD).cast("int").alias("predicted"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because an earlier one has the same passage."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return passages.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of known forms and random-looking tokens in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.scan(docs, secrets.fit_models(secrets.labelled_samples(docs)))

    def count_of(kind: str) -> Column:
        return F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count_of(kind) for kind, *_ in secrets.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_as_text(F.col("known")).cast("binary"), 256).alias("base_sha256"),
                        secrets.spans_as_text(F.col("secrets")).alias("spans"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract(pages, html_text.fit(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of similar documents and number of links of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return jaccard_join.join_similar(docs).select("doc_id", "class_id", "n_links")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the place and the similarity."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontaminate.find_leaks(docs, read_table(spark, folder, "benchmark")).drop("row_key")


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select("doc_id", "n_removed_lines", "text")


def judge_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_rules.build_ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes(quality_rules.DEFAULT_POLICY).alias("kept"), "failed_rules")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation in ``rows``."""
    assessed = conversations.assess(rows)
    digests = conversations.digest(conversations.repair(rows, assessed)).withColumnRenamed("conv_id", "repaired_id")
    # A conversation of which nothing is left has no digest of its own.
    return assessed.join(digests, assessed["conv_id"].eqNullSafe(digests["repaired_id"]), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"), 5, 0)
    labels = broadcast_if_small(read_table(spark, folder, "labels").select("doc_id", "toxic"), 16)
    model = toxicity.fit(docs.where(~held_out).join(labels, "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language whose words belong together."""
    return collocations.mine(read_table(spark, folder, "documents").select("lang", "text"))
