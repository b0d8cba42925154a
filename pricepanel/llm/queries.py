"""The operators applied to stored tables, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.bpe import encode_documents
from pricepanel.llm.language_model import score_documents
from pricepanel.llm.licenses import scan_licenses
from pricepanel.llm.line_duplicates import drop_repeated_lines
from pricepanel.llm.near_duplicates import near_duplicate_classes
from pricepanel.llm.packing import pack_documents
from pricepanel.llm.passages import repeated_passages
from pricepanel.llm.periodic_runs import collapse_runs
from pricepanel.llm.topk import top_matches
from pricepanel.llm.vector_duplicates import vector_classes
from pricepanel.llm.toxicity import score_toxicity
from pricepanel.llm.whitening import whiten


def _tokenizer(name: str, folder: str | None) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases, labels and restriction of every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def byte_pair_codes(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, id digest and decoded-text digest of every document."""
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizers))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          _tokenizer("word_bpe_49k.json", tokenizers))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that are not held out."""
    return score_toxicity(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/labels.parquet"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector among all vectors."""
    return top_matches(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    classes = near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return classes.select("doc_id", "class_id", "kept")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every vector among those of its label."""
    return vector_classes(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of every document that an earlier document already holds."""
    passages = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return passages.select("doc_id", "kept_doc_id", "start", "end", "n_words")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under the language model and under token frequencies."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document and a digest of its text without lines that an earlier document holds."""
    kept = drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every vector."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Runs of every document: their number, the one that repeats most often, and digests of all runs and of the collapsed text.

    Of runs that repeat equally often the first counts, then the one with the shorter period.
    """
    lines = F.array_join(F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])), "")
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    best = F.col("most")
    return collapse_runs(documents).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[best[name].alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * most.length div most.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
