"""The position message schema, and decoding of raw Kafka records into nested reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from bunchwatch.functions.json_text import parse_object, decode_utf8
from bunchwatch.operators.columns import with_columns_no_pushdown

CITY = "city"
REGIONAL = "regional"
FEEDS = (CITY, REGIONAL)

POSITION = "properties.last_position"
TRIP = "properties.trip"

_TEXT = StringType()
_INT = IntegerType()
_FLAG = BooleanType()

# Wire format of both feeds: the path and type of every leaf field. All fields are nullable.
MESSAGE_LEAVES: dict[str, DataType] = {
    "geometry.coordinates": ArrayType(_TEXT),
    "geometry.type": _TEXT,
    f"{POSITION}.bearing": _INT,
    f"{POSITION}.delay.actual": _INT,
    f"{POSITION}.delay.last_stop_arrival": _TEXT,
    f"{POSITION}.delay.last_stop_departure": _TEXT,
    f"{POSITION}.is_canceled": _FLAG,
    f"{POSITION}.last_stop.arrival_time": _TEXT,
    f"{POSITION}.last_stop.departure_time": _TEXT,
    f"{POSITION}.last_stop.id": _TEXT,
    f"{POSITION}.last_stop.sequence": _INT,
    f"{POSITION}.next_stop.arrival_time": _TEXT,
    f"{POSITION}.next_stop.departure_time": _TEXT,
    f"{POSITION}.next_stop.id": _TEXT,
    f"{POSITION}.next_stop.sequence": _INT,
    f"{POSITION}.origin_timestamp": _TEXT,
    f"{POSITION}.shape_dist_traveled": _TEXT,
    f"{POSITION}.speed": _TEXT,
    f"{POSITION}.state_position": _TEXT,
    f"{POSITION}.tracking": _FLAG,
    f"{TRIP}.agency_name.real": _TEXT,
    f"{TRIP}.agency_name.scheduled": _TEXT,
    f"{TRIP}.cis.line_id": _TEXT,
    f"{TRIP}.cis.trip_number": _TEXT,
    f"{TRIP}.gtfs.route_id": _TEXT,
    f"{TRIP}.gtfs.route_short_name": _TEXT,
    f"{TRIP}.gtfs.route_type": _INT,
    f"{TRIP}.gtfs.trip_headsign": _TEXT,
    f"{TRIP}.gtfs.trip_id": _TEXT,
    f"{TRIP}.gtfs.trip_short_name": _TEXT,
    f"{TRIP}.origin_route_name": _TEXT,
    f"{TRIP}.sequence_id": _INT,
    f"{TRIP}.start_timestamp": _TEXT,
    f"{TRIP}.vehicle_registration_number": _INT,
    f"{TRIP}.vehicle_type.description_cs": _TEXT,
    f"{TRIP}.vehicle_type.description_en": _TEXT,
    f"{TRIP}.vehicle_type.id": _INT,
    f"{TRIP}.wheelchair_accessible": _FLAG,
    f"{TRIP}.air_conditioned": _FLAG,
    "type": _TEXT,
}


def build_message_schema(field_paths: Iterable[str] = MESSAGE_LEAVES) -> StructType:
    """Build a nested schema from the given leaf field paths, by default the full message."""
    schema = StructType()
    for path in field_paths:
        *parents, leaf = path.split(".")
        struct = schema
        for name in parents:
            if name not in struct.names:
                struct.add(name, StructType())
            struct = struct[name].dataType
        struct.add(leaf, MESSAGE_LEAVES[path])
    return schema


_ENVELOPE_FIELDS = [
    StructField("record_id", LongType()),
    StructField("route_key", StringType()),
    StructField("received_at", TimestampType()),
]
RECORD_SCHEMA = StructType([*_ENVELOPE_FIELDS, StructField("value", BinaryType())])
REPORT_SCHEMA = StructType([*_ENVELOPE_FIELDS, *build_message_schema()])


def with_parsed_message(
    records_df: DataFrame, field_paths: Iterable[str] = MESSAGE_LEAVES
) -> DataFrame:
    """Parse ``value`` into a new ``message`` column, which is null if decoding fails."""
    message = parse_object(
        decode_utf8(F.col("value")), build_message_schema(field_paths)
    )
    return with_columns_no_pushdown(records_df, {"message": message})


def decode_reports(
    records_df: DataFrame, field_paths: Iterable[str] = MESSAGE_LEAVES
) -> DataFrame:
    """Decode each raw record of a batch or streaming DataFrame into one nested report.

    No records are dropped: if a value is not a complete UTF-8 JSON object, all message fields of
    its report are null. Pass only the required ``field_paths`` to reduce the decoding cost.
    """
    envelope_cols = [name for name in records_df.columns if name != "value"]
    return with_parsed_message(records_df, field_paths).select(
        *envelope_cols, "message.*"
    )
