"""Training-data reports over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.common import pin
from headway.llm.decontaminate import find_benchmark_text
from headway.llm.fill_in_middle import digests, fill_in_middle, store_texts
from headway.llm.filter_audit import audit_filters, mark_later_copies, measure_texts
from headway.llm.line_quality import judge_lines
from headway.llm.packing import pack_documents
from headway.llm.repeats import remove_repeats
from headway.llm.secret_scan import labelled_tokens, scan_secrets, train_models
from headway.llm.simhash import simhash_groups
from headway.llm.source_mix import mix_sources, word_count
from headway.llm.token_files import read_token_files, write_token_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    judged = judge_lines(_table(spark, folder, "documents").select("doc_id", "text"), cleaned=False)
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")
    return judged.select("row.doc_id", *(F.col(f"quality.{f}") for f in fields))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts of known shapes, their digest, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = scan_secrets(docs, train_models(labelled_tokens(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("row.doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(_table(spark, folder, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", "fingerprint", "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that occur again anywhere."""
    cut = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, part: n + part["end"] - part["start"])
    return cut.select(
        "row.doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back and give each one's place and checksum."""
    catalog = write_token_files(_table(spark, folder, "documents"), _tokenizer())
    return read_token_files(catalog).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in sequences of 2,048 tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), _tokenizer(), capacity=2048)
    length = (F.octet_length("ids") / 4).cast("long")
    return packed.select("doc_id", "piece", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def filter_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove of each source's documents, in every order of applying them.

    A: under 50 words; B: under 65 % distinct words; C: over 5 % capitals; D: holds one of ``#$%&*|``;
    E: a copy of a document with a smaller id.
    """
    docs = _table(spark, folder, "documents")
    part, text = F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit(""))
    measured = pin(docs.select("doc_id", part, F.unhex(F.sha2(text, 256)).alias("digest"), measure_texts().alias("m")), "filter-measures")
    marks = F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(*marks)
    labelled = mark_later_copies(measured, "digest", "doc_id", "copy").join(labels, "doc_id", "left")
    failures = {
        "A": F.col("m.n_words") < 50,
        "B": 100 * F.col("m.n_distinct") < 65 * F.col("m.n_words"),
        "C": 100 * F.col("m.n_capitals") > 5 * F.col("m.n_chars"),
        "D": F.col("m.n_symbols") > 0,
        "E": F.col("copy"),
    }
    return audit_filters(labelled, failures, F.col("part"), {"good": F.col("good"), "toxic": F.col("toxic")})


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the new and restored text."""
    stored = store_texts(_table(spark, folder, "documents").select("doc_id", "text"))
    output = fill_in_middle(stored).withColumn("digest", digests("output.frames", "output.form"))
    return output.select("row.doc_id", F.col("n_units").alias("n"), "output.form", "output.prefix_chars", "output.middle_chars", "digest.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with sources weighing 5, 2 and 1 in turn."""
    docs = _table(spark, folder, "documents")
    sized = pin(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    mixed = mix_sources(sized, weights=(5, 2, 1))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
