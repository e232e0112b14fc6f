"""Fixity audit of WARC replicas with Merkle trees.

Every record is hashed, records are gathered in ranges of file offsets, and ranges are hashed into
larger ones up to one root for each replica. Replicas with equal roots are equal. Otherwise the audit
goes down from the root and follows only branches whose hashes differ, down to the damaged records.

Below the differing branches, records are matched by their hashes, not by where they stand: when damage
makes a record longer or shorter, or drops it, those behind it have moved but are whole.

Files are read with Spark's text source, cut where a record of any version 1 of the format opens, so large
files are split over tasks and gzip files stream through one. A payload that contains those characters
makes two leaves of one record, in every replica alike.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.common import pin

#: What every record begins with.
OPENING = "WARC/1."
#: Bytes of offsets in the smallest range, and how many ranges make one of the next level.
RANGE = 1 << 16
FAN_OUT = 16


def read_records(spark, replicas: dict[str, str]) -> DataFrame:
    """(replica, file, start, end, sha256) of every record; offsets are of the uncompressed bytes.

    ``replicas`` maps names to folders. ``file`` is the path below the folder. The hash covers all
    bytes after the opening, so headers and the record's closing lines count. Empty files and folders
    have no records.
    """
    parts = []
    for name, folder in replicas.items():
        lines = spark.read.option("lineSep", OPENING).option("recursiveFileLookup", "true").text(folder)
        below = F.regexp_extract("_metadata.file_path", "/" + folder.rstrip("/").rpartition("/")[2].replace("=", "(?:=|%3D)") + "/(.*)$", 1)
        size = F.octet_length(F.col("value").cast("binary")) + len(OPENING)
        parts.append(
            lines.select(
                F.lit(name).alias("replica"), below.alias("file"), F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("nth"), size.cast("long").alias("size"), F.sha2(F.col("value").cast("binary"), 256).alias("sha256"),
            )
        )
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = pin(rows, "warc-records")
    in_block = Window.partitionBy("replica", "file", "block").orderBy("nth")
    blocks = rows.groupBy("replica", "file", "block").agg(F.sum("size").alias("bytes"))
    before = F.sum("bytes").over(Window.partitionBy("replica", "file").orderBy("block")) - F.col("bytes")
    placed = rows.withColumn("end", F.sum("size").over(in_block)).join(blocks.select("replica", "file", "block", before.alias("before")), ["replica", "file", "block"])
    end = F.col("before") + F.col("end") - len(OPENING)
    # What stands before a file's first record is a leaf as well if there is any.
    placed = placed.select("replica", "file", F.greatest(end - F.col("size"), F.lit(0)).alias("start"), end.alias("end"), "sha256")
    return pin(placed.filter("end > start"), "warc-leaves")


def _parent(level: int, file_levels: int):
    """The node above, as (file, number): ranges join within a file, then files by their hash."""
    if level < file_levels:
        return F.col("file"), F.floor(F.col("number") / FAN_OUT)
    if level == file_levels:
        return F.lit(""), F.col("file_number")
    return F.lit(""), F.floor(F.col("number") / FAN_OUT)


def build_trees(records: DataFrame) -> list[DataFrame]:
    """Nodes (replica, file, number, sha256, up_file, up_number) by level, from ranges to the roots."""
    most, files = records.agg(F.max("start"), F.approx_count_distinct("file")).first()
    file_levels, ranges = 0, (most or 0) // RANGE + 1
    while ranges > FAN_OUT**file_levels:
        file_levels += 1
    set_levels = 0
    while (files or 0) > FAN_OUT**set_levels:
        set_levels += 1
    leaf = F.struct("start", "end", "sha256")
    nodes = records.groupBy("replica", "file", F.floor(F.col("start") / RANGE).alias("number")).agg(F.collect_list(leaf).alias("below"))
    levels = []
    for level in range(file_levels + set_levels + 2):
        # A node has at most FAN_OUT children on average for files, exactly for ranges.
        sha256 = F.sha2(F.to_json(F.array_sort("below")), 256)
        named = nodes.select("replica", "file", "number", sha256.alias("sha256"))
        named = named.withColumn("file_number", F.pmod(F.xxhash64("file"), F.lit(FAN_OUT**set_levels)))
        up_file, up_number = _parent(level, file_levels)
        named = pin(named.select("replica", "file", "number", "sha256", up_file.alias("up_file"), up_number.cast("long").alias("up_number")), "warc-nodes")
        levels.append(named)
        child = F.struct("file", "number", "sha256")
        nodes = named.groupBy("replica", F.col("up_file").alias("file"), F.col("up_number").alias("number")).agg(F.collect_list(child).alias("below"))
    return levels


def _differing(nodes: DataFrame, replicas: int) -> DataFrame:
    """Nodes that some replica lacks or has with another hash."""
    found = nodes.groupBy("file", "number").agg(F.count("*").alias("n"), F.min("sha256").alias("low"), F.max("sha256").alias("high"))
    return found.filter((F.col("n") < replicas) | (F.col("low") != F.col("high"))).select("file", "number")


def _unlike(records: DataFrame, replicas: int) -> DataFrame:
    """(file, start, status, copies) of the records that not all replicas have.

    Equal hashes in a file are told apart by their order. What is left of a file is aligned by how many
    shared records stand before it, so a changed record meets its other versions wherever they moved.
    """
    equal = Window.partitionBy("replica", "file", "sha256").orderBy("start")
    numbered = records.withColumn("nth", F.row_number().over(equal))
    shared = F.count("*").over(Window.partitionBy("file", "sha256", "nth")) == replicas
    in_file = Window.partitionBy("replica", "file").orderBy("start")
    placed = numbered.withColumn("shared", shared).withColumn("before", F.sum(F.col("shared").cast("int")).over(in_file))
    left = placed.filter(~F.col("shared")).withColumn("nth", F.row_number().over(Window.partitionBy("replica", "file", "before").orderBy("start")))
    copies = F.sort_array(F.collect_list(F.struct("replica", F.struct("start", "end", "sha256").alias("copy")))).alias("copies")
    found = left.groupBy("file", "before", "nth").agg(copies)
    status = F.when(F.size("copies") < replicas, "missing").otherwise("changed")
    return found.select("file", F.col("copies")[0]["copy"]["start"].alias("start"), status.alias("status"), F.map_from_entries("copies").alias("copies"))


def audit_replicas(records: DataFrame, names: Collection[str]) -> DataFrame:
    """(file, start, status, copies) of every record that is not the same in all replicas.

    ``names`` are the replicas that should exist; one that has lost all its records lacks every record.
    ``status`` is ``missing`` if a replica has no version of the record, else ``changed``; ``copies`` maps
    each replica that has one to its start, end and hash, and ``start`` is that of the first. Equal
    replicas give no rows, and neither do replicas that are all empty.
    """
    replicas = len(set(names))
    records = records.filter(F.col("replica").isin(*names))
    levels = build_trees(records)
    differing = _differing(levels[-1], replicas)
    for nodes in reversed(levels[:-1]):
        up = differing.select(F.col("file").alias("up_file"), F.col("number").alias("up_number"))
        differing = _differing(nodes.join(up, ["up_file", "up_number"], "left_semi"), replicas)
    damaged = records.withColumn("number", F.floor(F.col("start") / RANGE)).join(differing, ["file", "number"], "left_semi")
    return _unlike(damaged, replicas)
