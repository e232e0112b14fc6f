"""Clients' lookup messages grouped into visits, with how each visit ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.schemas import STATUS_OK

IDLE_SECONDS = 600


def lookup_sessions(messages: DataFrame, statused: DataFrame, idle: int = IDLE_SECONDS) -> DataFrame:
    """(session_id, started_at, ended_at, messages, lookups, ok, served): one row per visit.

    A visit ends when its session sends nothing for ``idle`` seconds. ``messages`` has one row per message;
    ``statused`` one per lookup of a message with its status. ``served`` tells whether the last message
    got a usable answer.

    Messages are first counted per session and clock slot of ``idle`` seconds. Those of one slot are
    always one visit, so a session that sends very many is ordered by slots, not by messages.
    """
    counted = statused.where("pos IS NOT NULL").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("lookups"), F.count_if(F.col("status") == STATUS_OK).alias("ok")
    )
    none = F.lit(0).cast("bigint")
    told = messages.select("request_id", "session_id", "received_at").join(counted, "request_id", "left")
    told = told.withColumn("lookups", F.coalesce("lookups", none)).withColumn("ok", F.coalesce("ok", none))
    last = F.max(F.struct("received_at", "request_id", (F.col("ok") > 0).alias("served")))
    sums = [F.sum("lookups").alias("lookups"), F.sum("ok").alias("ok")]
    slot = F.floor(F.unix_micros("received_at") / F.lit(idle * 1_000_000))
    slots = told.groupBy("session_id", slot.alias("slot")).agg(
        F.min("received_at").alias("started_at"), last.alias("last"), F.count(F.lit(1)).alias("messages"), *sums
    )
    by_time = Window.partitionBy("session_id").orderBy("slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("last.received_at").over(by_time))
    begun = slots.withColumn("_new", F.coalesce(pause >= idle * 1_000_000, F.lit(True)).cast("int"))
    numbered = begun.withColumn("_visit", F.sum("_new").over(by_time))
    visits = numbered.groupBy("session_id", "_visit").agg(
        F.min("started_at").alias("started_at"), F.max("last").alias("last"), F.sum("messages").alias("messages"), *sums
    )
    return visits.select("session_id", "started_at", F.col("last.received_at").alias("ended_at"), "messages", "lookups", "ok", "last.served")
