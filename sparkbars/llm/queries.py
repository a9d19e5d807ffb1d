"""Corpus jobs as functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm import (
    byte_bpe, decontamination, exact_dedup, language_scores, lexical_search, near_duplicates as near, repeated_passages, secrets,
    sharding, token_counts, toxicity, warc,
)
from sparkbars.llm.scratch import scratch_path

CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its identifier as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def web_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC bundles and read every record back."""
    folder = scratch_path(spark, "warc")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    folder = files.makeQualified(path).toUri().toString()
    index = warc.write_archive(_table(spark, base_dir, "pages"), folder)
    return warc.read_archive(folder, index).drop("payload")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one context."""
    counts = token_counts.count_tokens(
        _table(spark, base_dir, "documents"), _vocabulary("word_bpe_49k.json"), scratch_path(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _table(spark, base_dir, "labels"), fold(F.col("doc_id"), 3) != 1)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.REJECT_AT).cast("int").alias("predicted"))


def document_byte_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as digests."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_texts(docs, ranks, offsets=True, decode=True)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
                        F.xxhash64("token_spans").alias("spans_hash"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials and long hexadecimal strings in every document, as spans of code points."""
    found = secrets.find_secrets(_table(spark, base_dir, "documents"), scratch_path(spark, "blob-ledger"))

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda span: span["rule"] == kind)).cast("long")

    spans = secrets.span_list(F.col("found"))
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the tiles that show it."""
    return decontamination.contaminated(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty shards by document key, and where each document goes with a forty-first."""
    placed = sharding.place_in_shards(_table(spark, base_dir, "documents"), sharding.ShardTree(40))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under an attention model and under word frequencies."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    held_out = fold(F.col("doc_id"), 10) == 0
    scores = language_scores.score_texts(_table(spark, base_dir, "documents"), ~held_out, ranks)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document and which document of it stays."""
    return near.near_duplicates(_table(spark, base_dir, "documents"))


def document_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document and which document of it stays."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def benchmark_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    return lexical_search.search(_table(spark, base_dir, "benchmark"), _table(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is repeated passages, and a digest of the rest."""
    found = repeated_passages.drop_repeated_passages(_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
