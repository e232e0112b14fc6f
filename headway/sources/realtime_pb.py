"""Decode GTFS-Realtime trip-update feeds (protobuf) landed as files, on the executors.

Each landed file is one ``FeedMessage``. Files are read with the ``binaryFile`` source and decoded
in a ``mapInArrow`` task into the nested snapshot layout used everywhere else (snapshot_path,
landed_at, header, entity), plus ``error``: null for a decoded file, the reason otherwise, so an
undecodable file yields one reported row and never stops the others.

The message classes are built at run time from the public GTFS-Realtime field numbers for the
parts this library reads (header; entity id, deletion flag, trip update and alert; trip
descriptor; stop-time updates and events). Unknown fields are skipped by the protobuf parser.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_DDL = (
    "snapshot_path string, landed_at timestamp, "
    "header struct<gtfs_realtime_version: string, incrementality: string, timestamp: bigint>, "
    "entity array<struct<id: string, is_deleted: boolean, "
    "trip_update: struct<trip: struct<trip_id: string, start_time: string, start_date: string, "
    "schedule_relationship: string, route_id: string, direction_id: int>, "
    "stop_time_update: array<struct<stop_sequence: int, stop_id: string, "
    "arrival: struct<delay: int, time: bigint, uncertainty: int>, "
    "departure: struct<delay: int, time: bigint, uncertainty: int>, schedule_relationship: string>>, "
    "timestamp: bigint, delay: int>, alert: struct<header_text: string, cause: string, effect: string>>>"
)
DECODED_DDL = SNAPSHOT_DDL + ", error string"

# GTFS-Realtime enum values by name, from the public specification.
INCREMENTALITY = {"FULL_DATASET": 0, "DIFFERENTIAL": 1}
TRIP_SCHEDULE_RELATIONSHIP = {
    "SCHEDULED": 0,
    "ADDED": 1,
    "UNSCHEDULED": 2,
    "CANCELED": 3,
    "REPLACEMENT": 5,
    "DUPLICATED": 6,
    "DELETED": 7,
}
STOP_SCHEDULE_RELATIONSHIP = {"SCHEDULED": 0, "SKIPPED": 1, "NO_DATA": 2, "UNSCHEDULED": 3}
ALERT_CAUSE = {
    "UNKNOWN_CAUSE": 1,
    "OTHER_CAUSE": 2,
    "TECHNICAL_PROBLEM": 3,
    "STRIKE": 4,
    "DEMONSTRATION": 5,
    "ACCIDENT": 6,
    "HOLIDAY": 7,
    "WEATHER": 8,
    "MAINTENANCE": 9,
    "CONSTRUCTION": 10,
    "POLICE_ACTIVITY": 11,
    "MEDICAL_EMERGENCY": 12,
}
ALERT_EFFECT = {
    "NO_SERVICE": 1,
    "REDUCED_SERVICE": 2,
    "SIGNIFICANT_DELAYS": 3,
    "DETOUR": 4,
    "ADDITIONAL_SERVICE": 5,
    "MODIFIED_SERVICE": 6,
    "OTHER_EFFECT": 7,
    "UNKNOWN_EFFECT": 8,
    "STOP_MOVED": 9,
    "NO_EFFECT": 10,
    "ACCESSIBILITY_ISSUE": 11,
}

# (message, [(field name, number, label, type, type name)]) of the messages read. Fields the
# specification marks required are declared optional here, so a message missing one still decodes
# and the flattening rules (absent trip: no updates) decide what it contributes.
_OPTIONAL, _REPEATED = 1, 3
_REQUIRED = _OPTIONAL
_MESSAGES = (
    ("FeedMessage", [("header", 1, _REQUIRED, "message", "FeedHeader"), ("entity", 2, _REPEATED, "message", "FeedEntity")]),
    (
        "FeedHeader",
        [
            ("gtfs_realtime_version", 1, _REQUIRED, "string", None),
            ("incrementality", 2, _OPTIONAL, "enum", "Incrementality"),
            ("timestamp", 3, _OPTIONAL, "uint64", None),
        ],
    ),
    (
        "FeedEntity",
        [
            ("id", 1, _REQUIRED, "string", None),
            ("is_deleted", 2, _OPTIONAL, "bool", None),
            ("trip_update", 3, _OPTIONAL, "message", "TripUpdate"),
            ("alert", 5, _OPTIONAL, "message", "Alert"),
        ],
    ),
    (
        "TripUpdate",
        [
            ("trip", 1, _REQUIRED, "message", "TripDescriptor"),
            ("stop_time_update", 2, _REPEATED, "message", "StopTimeUpdate"),
            ("timestamp", 4, _OPTIONAL, "uint64", None),
            ("delay", 5, _OPTIONAL, "int32", None),
        ],
    ),
    (
        "TripDescriptor",
        [
            ("trip_id", 1, _OPTIONAL, "string", None),
            ("start_time", 2, _OPTIONAL, "string", None),
            ("start_date", 3, _OPTIONAL, "string", None),
            ("schedule_relationship", 4, _OPTIONAL, "enum", "TripScheduleRelationship"),
            ("route_id", 5, _OPTIONAL, "string", None),
            ("direction_id", 6, _OPTIONAL, "uint32", None),
        ],
    ),
    (
        "StopTimeUpdate",
        [
            ("stop_sequence", 1, _OPTIONAL, "uint32", None),
            ("arrival", 2, _OPTIONAL, "message", "StopTimeEvent"),
            ("departure", 3, _OPTIONAL, "message", "StopTimeEvent"),
            ("stop_id", 4, _OPTIONAL, "string", None),
            ("schedule_relationship", 5, _OPTIONAL, "enum", "StopScheduleRelationship"),
        ],
    ),
    ("StopTimeEvent", [("delay", 1, _OPTIONAL, "int32", None), ("time", 2, _OPTIONAL, "int64", None), ("uncertainty", 3, _OPTIONAL, "int32", None)]),
    (
        "Alert",
        [
            ("cause", 6, _OPTIONAL, "enum", "Cause"),
            ("effect", 7, _OPTIONAL, "enum", "Effect"),
            ("header_text", 10, _OPTIONAL, "message", "TranslatedString"),
        ],
    ),
    ("TranslatedString", [("translation", 1, _REPEATED, "message", "Translation")]),
    ("Translation", [("text", 1, _REQUIRED, "string", None), ("language", 2, _OPTIONAL, "string", None)]),
)
_ENUMS = {
    "Incrementality": INCREMENTALITY,
    "TripScheduleRelationship": TRIP_SCHEDULE_RELATIONSHIP,
    "StopScheduleRelationship": STOP_SCHEDULE_RELATIONSHIP,
    "Cause": ALERT_CAUSE,
    "Effect": ALERT_EFFECT,
}
_PACKAGE = "headway_realtime"


def build_message_classes() -> dict:
    """Message classes of every GTFS-Realtime message read, by name."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fd = descriptor_pb2.FileDescriptorProto(name=f"{_PACKAGE}.proto", package=_PACKAGE, syntax="proto2")
    for enum_name, values in _ENUMS.items():
        enum = fd.enum_type.add(name=enum_name)
        for value_name, number in values.items():
            enum.value.add(name=f"{enum_name.upper()}_{value_name}", number=number)
    types = descriptor_pb2.FieldDescriptorProto
    scalar = {
        "string": types.TYPE_STRING,
        "bool": types.TYPE_BOOL,
        "uint64": types.TYPE_UINT64,
        "uint32": types.TYPE_UINT32,
        "int32": types.TYPE_INT32,
        "int64": types.TYPE_INT64,
    }
    for message_name, fields in _MESSAGES:
        message = fd.message_type.add(name=message_name)
        for field_name, number, label, kind, type_name in fields:
            field = message.field.add(name=field_name, number=number, label=label)
            if kind == "message":
                field.type, field.type_name = types.TYPE_MESSAGE, f".{_PACKAGE}.{type_name}"
            elif kind == "enum":
                field.type, field.type_name = types.TYPE_ENUM, f".{_PACKAGE}.{type_name}"
            else:
                field.type = scalar[kind]
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    return {
        message_name: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PACKAGE}.{message_name}"))
        for message_name, _ in _MESSAGES
    }


def _opt(msg, field):
    return getattr(msg, field) if msg.HasField(field) else None


def _enum_name(msg, field, enum_name):
    if not msg.HasField(field):
        return None
    number = getattr(msg, field)
    for name, value in _ENUMS[enum_name].items():
        if value == number:
            return name
    return str(number)


def _event(msg, field):
    if not msg.HasField(field):
        return None
    e = getattr(msg, field)
    return {"delay": _opt(e, "delay"), "time": _opt(e, "time"), "uncertainty": _opt(e, "uncertainty")}


def message_to_row(message) -> dict:
    """Header and entities of a decoded FeedMessage as plain values (absent fields are None)."""
    entities = []
    for ent in message.entity:
        trip_update = None
        if ent.HasField("trip_update"):
            tu = ent.trip_update
            trip = None
            if tu.HasField("trip"):
                td = tu.trip
                trip = {
                    "trip_id": _opt(td, "trip_id"),
                    "start_time": _opt(td, "start_time"),
                    "start_date": _opt(td, "start_date"),
                    "schedule_relationship": _enum_name(td, "schedule_relationship", "TripScheduleRelationship"),
                    "route_id": _opt(td, "route_id"),
                    "direction_id": _opt(td, "direction_id"),
                }
            updates = [
                {
                    "stop_sequence": _opt(u, "stop_sequence"),
                    "stop_id": _opt(u, "stop_id"),
                    "arrival": _event(u, "arrival"),
                    "departure": _event(u, "departure"),
                    "schedule_relationship": _enum_name(u, "schedule_relationship", "StopScheduleRelationship"),
                }
                for u in tu.stop_time_update
            ]
            trip_update = {"trip": trip, "stop_time_update": updates, "timestamp": _opt(tu, "timestamp"),
                           "delay": _opt(tu, "delay")}
        alert = None
        if ent.HasField("alert"):
            a = ent.alert
            texts = [t.text for t in a.header_text.translation] if a.HasField("header_text") else []
            alert = {
                "header_text": texts[0] if texts else None,
                "cause": _enum_name(a, "cause", "Cause"),
                "effect": _enum_name(a, "effect", "Effect"),
            }
        entities.append(
            {"id": ent.id, "is_deleted": _opt(ent, "is_deleted"), "trip_update": trip_update, "alert": alert}
        )
    h = message.header
    header = {
        "gtfs_realtime_version": h.gtfs_realtime_version,
        "incrementality": _enum_name(h, "incrementality", "Incrementality"),
        "timestamp": _opt(h, "timestamp"),
    }
    return {"header": header, "entity": entities}


def _decoder(arrow_schema):
    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        # Built once per task; this code is shipped by value, so it holds no descriptors itself.
        feed_message = build_message_classes()["FeedMessage"]
        for batch in batches:
            for path, landed, content in zip(
                batch.column("path").to_pylist(),
                batch.column("modificationTime").to_pylist(),
                batch.column("content").to_pylist(),
            ):
                row = {"snapshot_path": path, "landed_at": landed, "header": None, "entity": None, "error": None}
                try:
                    message = feed_message()
                    message.MergeFromString(content)
                    if not message.HasField("header"):
                        raise ValueError("the message has no header")
                    # Numbers that do not fit their column are found when the Arrow row is built.
                    decoded = pa.RecordBatch.from_pylist([row | message_to_row(message)], schema=arrow_schema)
                except Exception as exc:
                    # An undecodable file becomes one row with its reason in ``error``.
                    row["error"] = f"{type(exc).__name__}: {exc}"
                    decoded = pa.RecordBatch.from_pylist([row], schema=arrow_schema)
                yield decoded

    return decode


def decode_feed_messages(payloads: DataFrame) -> DataFrame:
    """Decode ``binaryFile`` rows (path, modificationTime, content) into snapshot rows plus ``error``.

    Works on batch and streaming DataFrames alike.
    """
    from pyspark import cloudpickle
    from pyspark.sql.pandas.types import to_arrow_schema

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = T._parse_datatype_string(DECODED_DDL)
    arrow_schema = to_arrow_schema(schema)
    return payloads.select("path", "modificationTime", "content").mapInArrow(_decoder(arrow_schema), schema)


def read_feed_files(spark, folder: str, glob: str = "*.pb") -> DataFrame:
    """Decoded snapshot rows (with ``error``) of the feed files in ``folder``."""
    return decode_feed_messages(spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder))


def decoded(snapshots: DataFrame) -> DataFrame:
    """The decoded snapshots, without the error column."""
    return snapshots.where(F.col("error").isNull()).drop("error")


def failed(snapshots: DataFrame) -> DataFrame:
    """One row per file that could not be decoded: path, landing time and reason."""
    return snapshots.where(F.col("error").isNotNull()).select("snapshot_path", "landed_at", "error")


def _set(msg, field, value):
    if value is not None:
        setattr(msg, field, value)


def _set_enum(msg, field, name, enum_name):
    if name is not None:
        setattr(msg, field, _ENUMS[enum_name][name])


def _fill_event(msg, field, event):
    if event is not None:
        target = getattr(msg, field)
        target.SetInParent()
        for name in ("delay", "time", "uncertainty"):
            _set(target, name, event.get(name))


def encode_feed_message(header: dict, entities: list[dict], feed_message=None) -> bytes:
    """Serialise one snapshot (the inverse of :func:`message_to_row`) as a FeedMessage.

    ``feed_message`` is the FeedMessage class from :func:`build_message_classes`; pass it when
    encoding many snapshots to build the classes once.
    """
    message = (feed_message or build_message_classes()["FeedMessage"])()
    h = message.header
    h.gtfs_realtime_version = header.get("gtfs_realtime_version") or ""
    _set_enum(h, "incrementality", header.get("incrementality"), "Incrementality")
    _set(h, "timestamp", header.get("timestamp"))
    for e in entities or []:
        ent = message.entity.add()
        ent.id = e.get("id") or ""
        _set(ent, "is_deleted", e.get("is_deleted"))
        tu = e.get("trip_update")
        if tu is not None:
            target = ent.trip_update
            target.SetInParent()
            trip = tu.get("trip")
            if trip is not None:
                target.trip.SetInParent()
                for name in ("trip_id", "start_time", "start_date", "route_id", "direction_id"):
                    _set(target.trip, name, trip.get(name))
                _set_enum(target.trip, "schedule_relationship", trip.get("schedule_relationship"), "TripScheduleRelationship")
            for u in tu.get("stop_time_update") or []:
                update = target.stop_time_update.add()
                _set(update, "stop_sequence", u.get("stop_sequence"))
                _set(update, "stop_id", u.get("stop_id"))
                _fill_event(update, "arrival", u.get("arrival"))
                _fill_event(update, "departure", u.get("departure"))
                _set_enum(update, "schedule_relationship", u.get("schedule_relationship"), "StopScheduleRelationship")
            _set(target, "timestamp", tu.get("timestamp"))
            _set(target, "delay", tu.get("delay"))
        alert = e.get("alert")
        if alert is not None:
            a = ent.alert
            a.SetInParent()
            if alert.get("header_text") is not None:
                a.header_text.translation.add(text=alert["header_text"])
            _set_enum(a, "cause", alert.get("cause"), "Cause")
            _set_enum(a, "effect", alert.get("effect"), "Effect")
    return message.SerializeToString()
