"""Training corpus pipeline: from raw documents to token ids.

Each stage reads what the one before it kept and writes it as Parquet, so a
failed run can resume at a stage and lost executors repeat single tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.byte_bpe import encode_texts
from sparkbars.llm.decontamination import contaminated
from sparkbars.llm.exact_dedup import exact_duplicates
from sparkbars.llm.near_duplicates import near_duplicates
from sparkbars.llm.queries import fold
from sparkbars.llm.scratch import saved
from sparkbars.llm.toxicity import REJECT_AT, fit_toxicity, score_toxicity

ROW = "pipeline_row"


def without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the rows that ``rejected`` returns.

    Rows are numbered in a written copy, so that repeated and missing
    identifiers cannot make a decision fall on another row.
    """
    rows = saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    return rows.join(rejected(rows).select(ROW), ROW, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity(docs, labels, fold(F.col("doc_id"), 3) != 1)
    return score_toxicity(docs, model).where(F.col("toxicity") < REJECT_AT).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without(docs, lambda rows: exact_duplicates(rows, (ROW,)).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicate texts."""
    return without(docs, lambda rows: near_duplicates(rows, (ROW,)).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not hold most of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, lambda rows: contaminated(rows, benchmark, (ROW,)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to the same text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks, decode=True)
    return coded.select(
        "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
