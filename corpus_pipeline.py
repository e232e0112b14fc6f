"""Raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns those that it keeps, with the
same columns; the last one returns packed pieces. Every stage is written to the shared folder before
the next one reads it, so a lost executor costs one stage's work at most.

Columns may be null in any stage, and an empty table gives an empty result. Null and empty texts fail the
quality rules; where a stage meets them nevertheless, they count as texts without words. Rows are judged
one by one, so repeated ones fare alike, except that near-duplicate removal keeps one row of equal texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.common import pin
from headway.llm.decontaminate import drop_contaminated
from headway.llm.line_quality import clean_documents
from headway.llm.packing import pack_documents
from headway.llm.secret_scan import labelled_tokens, redact_secrets, train_models
from headway.llm.simhash import keep_one_per_group


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text where documents have it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that fail a quality rule, and documents that fail or lose most of their text."""
    return _with_length(clean_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_per_group(docs, shingle=4, radius=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    return _with_length(redact_secrets(docs, train_models(labelled_tokens(docs))))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = pin(stage(spark, docs, folder), "corpus-stage")
    return STAGES[-1][1](spark, docs, folder)
