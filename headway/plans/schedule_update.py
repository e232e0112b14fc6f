"""Export the rows in which the next city schedule differs from the copy that users hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.plans import storage

TABLE = "schedule_update"


def differences(name: str, held: DataFrame, wanted: DataFrame) -> DataFrame:
    """(table_name, fields, action, copies): rows to delete from ``held`` and to insert to get ``wanted``.

    Rows are compared whole and counted, so repeated rows differ by the number of their copies.
    """
    columns = held.columns
    counted = held.withColumn("_n", F.lit(-1)).unionByName(wanted.select(*columns).withColumn("_n", F.lit(1))).groupBy(*columns).agg(F.sum("_n").alias("n"))
    fields = F.array(*(F.col(c).cast("string") for c in columns))
    action = F.when(F.col("n") < 0, "delete").otherwise("insert")
    return counted.where("n <> 0").select(F.lit(name).alias("table_name"), fields.alias("fields"), action.alias("action"), F.abs("n").alias("copies"))


def export_update(spark: SparkSession, root: str, tables: dict[str, tuple[DataFrame, DataFrame]], overwrite: bool = False) -> DataFrame:
    """Write the differences of all tables (held, wanted) as gzip-compressed text, and read them back.

    An export that is there stays unless ``overwrite`` is set; then a new version replaces it for readers.
    ``fields`` are written as a JSON array, which tells missing values from empty ones.
    """
    if overwrite or storage.current_version(spark, root) is None:
        rows = reduce(DataFrame.unionByName, (differences(name, *editions) for name, editions in tables.items()))
        version = storage.new_version()
        text = rows.withColumn("fields", F.to_json("fields", {"ignoreNullFields": "false"}))
        text.write.options(compression="gzip", header=True, sep="\t", quote='"', escape='"').csv(f"{storage.version_path(root, version)}/{TABLE}")
        storage.commit(spark, root, version)
    path = f"{storage.version_path(root, storage.current_version(spark, root))}/{TABLE}"
    read = spark.read.options(header=True, sep="\t", quote='"', escape='"').schema("table_name string, fields string, action string, copies bigint").csv(path)
    return read.withColumn("fields", F.from_json("fields", "array<string>"))
