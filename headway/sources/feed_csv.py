"""Load landed feed CSV files into rows bound by header name, without losing text.

Rules, all kept exactly:

* UTF-8 with an optional byte-order mark; LF or CRLF line ends; fields may hold commas, doubled
  quotes and line breaks of either kind inside quotes. A CR at the very end of a line's last field is
  taken for part of the line end.
* An empty unquoted field is NULL, a quoted empty field is ``''`` (the reader's null marker is set to
  a character that never occurs, so only the parser's own "no value" becomes NULL).
* Columns bind by header name. Files with different headers are never read together – that would
  shift columns silently – so files are grouped by header layout and each layout is one scan.
* A file with any line whose number of fields differs from its header is rejected as a whole and
  reported; the other files load.

The feed of a row is its file's name without the ``.csv`` suffix.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.session import local_path
from headway.sources.files import list_files

# Null marker no feed text contains: only a field with no characters at all and no quotes is NULL.
NULL_MARKER = "\u0001"
CORRUPT = "_malformed_line"


def csv_reader(spark: SparkSession, schema: T.StructType | None = None):
    reader = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        # Left to find the line end itself, the parser would turn CRLF inside quotes into LF.
        .option("lineSep", "\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
    )
    return reader.schema(schema) if schema is not None else reader


def _read_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import csv
    import io

    from pyarrow import fs as pafs

    for batch in batches:
        headers = []
        for path in batch["local"]:
            store, inner = pafs.FileSystem.from_uri(path)
            with store.open_input_stream(inner) as landed, io.TextIOWrapper(landed, encoding="utf-8-sig", errors="replace", newline="") as text:
                headers.append(next(csv.reader(text), []))
        yield batch[["path"]].assign(header=headers)


def headers_of(spark: SparkSession, paths: list[str]) -> dict[str, tuple[str, ...]]:
    """Column names of every CSV file's header row, read by one job; a file's first lines are all it reads.

    A byte-order mark and the CR of a CRLF line end are not part of a name.
    """
    # Ship this module's task code by value, so executors need no copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = spark.createDataFrame([(path, local_path(path)) for path in paths], "path string, local string").repartition(max(1, len(paths)), "path")
    found = files.mapInPandas(_read_headers, "path string, header array<string>").collect()  # one row per file
    return {row["path"]: tuple(row["header"]) for row in found}


def scan_feed_csv(spark: SparkSession, paths: list[str], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of all well-formed files bound by header name, and the rejected files.

    ``columns`` is the output layout: every column is text, absent ones are null, and a ``feed``
    column is added from the file name. Returns (rows, rejected) where rejected has one row per
    rejected file: path, feed, bad_lines.
    """
    layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path, header in sorted(headers_of(spark, paths).items()):
        layouts[header].append(path)
    scans = []
    for header, files in layouts.items():
        schema = T.StructType(
            [T.StructField(c, T.StringType()) for c in header] + [T.StructField(CORRUPT, T.StringType())]
        )
        df = csv_reader(spark, schema).csv(files).withColumn("_path", F.col("_metadata.file_path"))
        *others, last = [F.col(f"`{c}`") for c in header]
        line_end = F.when(last != "\r", F.regexp_replace(last, "\r\\z", "")).alias(header[-1])
        scans.append(df.select(*others, line_end, CORRUPT, "_path"))
    everything = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)
    feed = F.regexp_extract("_path", r"([^/]+)\.csv$", 1)
    # The check reads every column: with fewer, the parser prunes fields and stops noticing lines
    # with too many of them, and Spark refuses a scan of the malformed-line column alone.
    every_field = F.concat_ws("", *[F.col(f"`{c}`") for c in everything.columns if c not in (CORRUPT, "_path")])
    checked = everything.groupBy("_path").agg(
        F.count(F.when(F.col(CORRUPT).isNotNull(), 1)).alias("bad_lines"),
        F.sum(F.length(every_field)).alias("chars"),
    )
    bad = [(r["_path"], r["bad_lines"]) for r in checked.where(F.col("bad_lines") > 0).collect()]
    good = everything.where(~F.col("_path").isin([path for path, _ in bad])) if bad else everything
    rows = good.select(
        *[
            (F.col(c) if c in good.columns else F.lit(None).cast("string")).alias(c)
            for c in columns
            if c != "feed"
        ],
        feed.alias("feed"),
    )
    rejected = spark.createDataFrame(
        [(path, path.rsplit("/", 1)[-1][: -len(".csv")], n) for path, n in bad],
        "path string, feed string, bad_lines bigint",
    )
    return rows, rejected


def scan_feed_folder(spark: SparkSession, folder: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """:func:`scan_feed_csv` over every ``*.csv`` file directly under ``folder``."""
    return scan_feed_csv(spark, list_files(spark, folder, ".csv"), columns)
