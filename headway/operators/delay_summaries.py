"""Delay quantiles for any stretch of hours, from small stored summaries.

Each route and hour of the service day is summarised by a quantile sketch of a few kilobytes, however many
predictions it covers. Sketches merge, so any range of hours is answered from the summaries alone.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of a sketch; ranks are off by about 0.3 % of the delays, merged or not.
SKETCH_SIZE = 1000


def delay_summaries(delays: DataFrame) -> DataFrame:
    """(route_id, hour, updates, sketch) from rows of :func:`~headway.operators.realtime.delays`."""
    sketch = F.kll_sketch_agg_bigint("delay", F.lit(SKETCH_SIZE))
    return delays.groupBy("route_id", "hour").agg(F.count(F.lit(1)).alias("updates"), sketch.alias("sketch"))


def add_hours(store: str, summaries: DataFrame) -> None:
    """Store the summaries of some hours beside those that are there; an hour stored again is replaced."""
    summaries.write.parquet(f"{store}/added={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def read_hours(spark: SparkSession, store: str) -> DataFrame:
    """The newest summaries of every hour."""
    stored = spark.read.option("basePath", store).parquet(store)
    newest = stored.groupBy("hour").agg(F.max("added").alias("added"))
    return stored.join(newest, ["hour", "added"], "left_semi").drop("added")


def delay_quantiles(summaries: DataFrame, from_hour: int, to_hour: int) -> DataFrame:
    """(route_id, updates, p50, p90) over the hours from ``from_hour`` to ``to_hour``, both included."""
    asked = summaries.where(F.col("hour").between(from_hour, to_hour))
    merged = asked.groupBy("route_id").agg(F.sum("updates").alias("updates"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double")
    return merged.select("route_id", "updates", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
