"""Arrival lookups answered in bulk.

A lookup message is a JSON array of ``{"agency","route_id","trip_headsign","stop_name"}`` objects.
Messages are parsed with Spark's VARIANT type, which keeps each member's JSON type: a member counts
only when it is a JSON string, so ``"route_id": 10`` reads as missing rather than as ``"10"``.
Each lookup gets a status – invalid, unsupported_agency, unknown_route or ok, checked in that
order – and ok lookups get the sorted fresh arrivals of their (route, headsign, stop name).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.clock import epoch_hour
from headway.schemas import (
    LIVE_AGENCY,
    OFFLINE_AGENCIES,
    STATUS_INVALID,
    STATUS_OK,
    STATUS_UNKNOWN_ROUTE,
    STATUS_UNSUPPORTED,
    STATUS_VALID,
)

LOOKUP_FIELDS = ("agency", "route_id", "trip_headsign", "stop_name")
TRIPLE = ["route_id", "trip_headsign", "stop_name"]


def distinct_messages(requests: DataFrame) -> DataFrame:
    """One row per message: a message delivered twice arrives as equal rows."""
    return requests.select("request_id", "session_id", "received_at", "body").distinct()


def parse_lookup_messages(messages: DataFrame) -> DataFrame:
    """Every message with its lookups, keeping message-level facts for answering.

    Columns: request_id, received_at, is_array, pos, agency, route_id, trip_headsign, stop_name.
    A JSON array gives one row per element (pos 0-based); an empty array gives one row with pos
    null and is_array true; a body that is not valid JSON or not an array gives one row with pos
    null and is_array false.
    """
    # A member named twice keeps its last value, as JSON parsers commonly do.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so the body is read as an array's one element: text
    # after it, or a second array, then makes the whole invalid.
    wrapped = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>")
    single = messages.select("request_id", "received_at", wrapped.alias("_whole"))
    parsed = single.select(
        "request_id",
        "received_at",
        F.when(F.size("_whole") == 1, F.try_variant_get(F.get("_whole", F.lit(0)), "$", "array<variant>")).alias("_items"),
    )
    exploded = parsed.select(
        "request_id",
        "received_at",
        F.col("_items").isNotNull().alias("is_array"),
        F.posexplode_outer("_items").alias("pos", "_el"),
    )
    fields = [
        F.expr(
            f"CASE WHEN schema_of_variant(variant_get(_el, '$.{name}')) = 'STRING' "
            f"THEN variant_get(_el, '$.{name}', 'string') END"
        ).alias(name)
        for name in LOOKUP_FIELDS
    ]
    return exploded.select("request_id", "received_at", "is_array", F.col("pos").cast("int").alias("pos"), *fields)


def parse_requests(parsed_messages: DataFrame) -> DataFrame:
    """One row per lookup; a message that is not a JSON array gives one all-null row."""
    return parsed_messages.where(~(F.col("is_array") & F.col("pos").isNull())).select(
        "request_id", "received_at", "pos", *LOOKUP_FIELDS
    )


def lookup_status(agency: str = "agency") -> Column:
    """invalid, unsupported_agency or valid, from the required fields and the agency."""
    missing = F.col("pos").isNull()
    for name in LOOKUP_FIELDS:
        missing = missing | F.col(name).isNull()
    known_agency = F.col(agency).isin(LIVE_AGENCY, *OFFLINE_AGENCIES)
    return (
        F.when(missing | ~known_agency, F.lit(STATUS_INVALID))
        .when(F.col(agency).isin(*OFFLINE_AGENCIES), F.lit(STATUS_UNSUPPORTED))
        .otherwise(F.lit(STATUS_VALID))
    )


def classify_lookups(lookups: DataFrame) -> DataFrame:
    return lookups.select("request_id", "pos", lookup_status().alias("status"))


def route_exists(lookups: DataFrame, map_routes: DataFrame) -> DataFrame:
    """Distinct requested route ids of valid lookups, known when the trip/stop map has them as text."""
    requested = lookups.where(lookup_status() == STATUS_VALID).select("route_id").distinct()
    known = map_routes.select("route_id").distinct().withColumn("known", F.lit(True))
    return requested.join(known, "route_id", "left").select(
        "route_id", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )


def with_status(lookups: DataFrame, map_routes: DataFrame) -> DataFrame:
    """Add the final status: invalid, unsupported_agency, unknown_route or ok."""
    known = map_routes.select("route_id").distinct().withColumn("_known", F.lit(True))
    checked = lookups.withColumn("_first", lookup_status()).join(known, "route_id", "left")
    status = (
        F.when(F.col("_first") != STATUS_VALID, F.col("_first"))
        .when(F.col("_known").isNull(), F.lit(STATUS_UNKNOWN_ROUTE))
        .otherwise(F.lit(STATUS_OK))
    )
    return checked.withColumn("status", status).drop("_first", "_known")


def attach_arrivals(statused: DataFrame, board: DataFrame) -> DataFrame:
    """ok lookups get their board arrivals ([] when none); other statuses get null."""
    b = board.select(*TRIPLE, F.col("arrivals").alias("_arrivals"))
    joined = statused.join(b, TRIPLE, "left")
    return joined.withColumn(
        "arrival_times",
        F.when(
            F.col("status") == STATUS_OK, F.coalesce(F.col("_arrivals"), F.array().cast("array<bigint>"))
        ),
    ).drop("_arrivals")


def batch_arrivals(lookups: DataFrame, map_routes: DataFrame, board: DataFrame) -> DataFrame:
    """Every lookup with its status and, for ok lookups, sorted fresh arrival times."""
    answered = attach_arrivals(with_status(lookups, map_routes), board)
    return answered.select("request_id", "pos", *LOOKUP_FIELDS, "status", "arrival_times")


def render_responses(answered_messages: DataFrame) -> DataFrame:
    """One compact JSON response document per message, lookups in array order.

    Input: rows of :func:`parse_lookup_messages` with ``status`` and ``arrival_times`` attached.
    ``{"response":null}`` for a body that is not a JSON array, ``{"response":[]}`` for an empty one.
    """
    element = F.struct(
        F.struct(*[F.col(name) for name in LOOKUP_FIELDS]).alias("transit_info"),
        F.col("arrival_times").alias("arrival_time"),
        F.col("status").alias("status"),
    )
    grouped = answered_messages.groupBy("request_id").agg(
        F.max("is_array").alias("is_array"),
        F.sort_array(
            F.collect_list(F.when(F.col("pos").isNotNull(), F.struct(F.col("pos"), element.alias("e"))))
        ).alias("items"),
    )
    response = F.when(F.col("is_array"), F.transform("items", lambda item: item["e"]))
    return grouped.select(
        "request_id",
        F.to_json(F.struct(response.alias("response")), {"ignoreNullFields": "false"}).alias("response"),
    )


def answer_messages(parsed_messages: DataFrame, map_routes: DataFrame, board: DataFrame) -> DataFrame:
    """Statuses and arrivals for every parsed message row, then one response per message."""
    answered = attach_arrivals(with_status(parsed_messages, map_routes), board)
    return render_responses(answered)


def lookup_outcomes_by_hour(parsed: DataFrame, map_routes: DataFrame) -> DataFrame:
    """Lookups per UTC hour of arrival and status."""
    statused = with_status(parsed, map_routes)
    return statused.groupBy(epoch_hour("received_at").alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("lookups")
    )


def top_requested_stops(answered: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested (route, headsign, stop name) among ok lookups.

    Counts are exact: a per-item count pre-aggregates map-side (a hot item costs one row per
    partition), and the top k are taken without a global sort.
    """
    counts = answered.where(F.col("status") == STATUS_OK).groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("lookups"))
    return counts.orderBy(F.col("lookups").desc(), *TRIPLE).limit(k)


def sessions_by_hour(messages: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per UTC hour: exact distinct messages and a HyperLogLog++ estimate of distinct sessions."""
    return messages.groupBy(epoch_hour("received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("session_id", relative_sd).cast("double").alias("sessions"),
    )


@F.pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Names without accents, case and outer white space, so that near spellings are equal."""

    def fold(name: str) -> str:
        letters = unicodedata.normalize("NFD", name)
        return "".join(c for c in letters if not unicodedata.category(c).startswith("M")).lower().strip()

    return names.map(fold, na_action="ignore")


def unserved_lookups(lookups: DataFrame, map_routes: DataFrame, served: DataFrame) -> DataFrame:
    """Distinct stops asked for on known routes that the map lacks, with what riders may have meant.

    ``served`` holds the map's distinct (route_id, trip_headsign, stop_name). similar_names are the
    stop names of the same route and headsign that differ only in accents, case or outer white space;
    other_headsigns are the route's headsigns that serve the very stop name. Lookups are counted
    before they are compared, so a popular one is a single row.
    """
    asked = lookups.where(lookup_status() == STATUS_VALID).groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("lookups"))
    missing = asked.join(map_routes, "route_id", "left_semi").join(served, TRIPLE, "left_anti")
    near = (
        missing.select(*TRIPLE, folded_name("stop_name").alias("_folded"))
        .join(
            served.select("route_id", "trip_headsign", F.col("stop_name").alias("_name"), folded_name("stop_name").alias("_folded")),
            ["route_id", "trip_headsign", "_folded"],
        )
        .groupBy(*TRIPLE)
        .agg(F.sort_array(F.collect_set("_name")).alias("similar_names"))
    )
    other = (
        missing.select(*TRIPLE)
        .join(served.select("route_id", F.col("trip_headsign").alias("_headsign"), "stop_name"), ["route_id", "stop_name"])
        .groupBy(*TRIPLE)
        .agg(F.sort_array(F.collect_set("_headsign")).alias("other_headsigns"))
    )
    none = F.array().cast("array<string>")
    return missing.join(near, TRIPLE, "left").join(other, TRIPLE, "left").select(
        *TRIPLE,
        "lookups",
        F.coalesce("similar_names", none).alias("similar_names"),
        F.coalesce("other_headsigns", none).alias("other_headsigns"),
    )
