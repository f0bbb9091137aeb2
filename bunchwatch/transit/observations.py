"""Observations: nested reports flattened into rows with parsed timestamps and numbers.

Nearly every analysis starts here. Catalyst prunes the columns that a job does not use, so they
are neither read nor parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.geo import parse_number, parse_coordinates
from bunchwatch.functions.instants import add_seconds, parse_timestamp
from bunchwatch.operators.columns import all_not_null, with_columns_no_pushdown
from bunchwatch.sources.messages import (
    POSITION,
    TRIP,
    decode_reports,
    build_message_schema,
)

AT_STOP = "at_stop"

# Every state that a vehicle may report.
STATES = (AT_STOP, "on_track", "before_track", "after_track", "off_track", "canceled")

_PASSTHROUGH_FIELDS = {
    "bus_number": f"{TRIP}.gtfs.route_short_name",
    "bus_registr_num": f"{TRIP}.vehicle_registration_number",
    "bus": f"{TRIP}.vehicle_type.description_en",
    "operator": f"{TRIP}.agency_name.real",
    "trip_id": f"{TRIP}.gtfs.trip_id",
    "bus_state": f"{POSITION}.state_position",
    "is_canceled": f"{POSITION}.is_canceled",
    "delay": f"{POSITION}.delay.actual",
    "last_stop_id": f"{POSITION}.last_stop.id",
    "last_sequence": f"{POSITION}.last_stop.sequence",
    "next_stop_id": f"{POSITION}.next_stop.id",
    "next_sequence": f"{POSITION}.next_stop.sequence",
}
_TIMESTAMP_FIELDS = {
    "observed_at": f"{POSITION}.origin_timestamp",
    "trip_start": f"{TRIP}.start_timestamp",
    "last_arrival": f"{POSITION}.last_stop.arrival_time",
    "last_departure": f"{POSITION}.last_stop.departure_time",
    "next_arrival": f"{POSITION}.next_stop.arrival_time",
    "next_departure": f"{POSITION}.next_stop.departure_time",
}

# Maps each field to its source path in the nested message.
FIELD_PATHS = {
    **_PASSTHROUGH_FIELDS,
    **_TIMESTAMP_FIELDS,
    "distance_km": f"{POSITION}.shape_dist_traveled",
    "coordinates": "geometry.coordinates",
}


def observation_fields() -> dict[str, Column]:
    """Return the observation columns as expressions over a nested report.

    ``bus_number`` is the line, ``bus_registr_num`` the vehicle and ``bus`` its type. The arrivals
    and departures are scheduled times. ``expected_at`` is the scheduled departure from the next
    stop plus the current delay; a null delay is not treated as 0.
    """
    fields = {name: F.col(path) for name, path in _PASSTHROUGH_FIELDS.items()}
    fields |= {
        name: parse_timestamp(F.col(path)) for name, path in _TIMESTAMP_FIELDS.items()
    }
    fields["expected_at"] = add_seconds(fields["next_departure"], fields["delay"])
    fields["distance_km"] = parse_number(F.col(FIELD_PATHS["distance_km"]))
    fields["x"], fields["y"] = parse_coordinates(FIELD_PATHS["coordinates"])
    return fields


def reports_to_observations(reports: DataFrame) -> DataFrame:
    """Flatten each nested report into an observation, preserving non-message columns."""
    message_columns = build_message_schema().names
    return reports.withColumns(observation_fields()).drop(*message_columns)


def records_to_observations(records: DataFrame) -> DataFrame:
    """Convert each raw record to an observation, decoding only the fields it needs."""
    return reports_to_observations(decode_reports(records, FIELD_PATHS.values()))


def prefilter_at_stop(records: DataFrame) -> DataFrame:
    """Filter out raw records that cannot be at-stop reports, to avoid decoding most of a feed.

    JSON encodes the state either literally or with an escape sequence, so there are no false
    negatives.
    """
    payload = F.col("value").cast("string")
    return records.where(payload.contains(AT_STOP) | payload.contains("\\"))


def filter_not_null(observations: DataFrame, *fields: str) -> DataFrame:
    """Keep observations where all ``fields`` are non-null, parsing each field only once."""
    parsed_columns = {
        name: F.col(name) for name in fields if name not in _PASSTHROUGH_FIELDS
    }
    return with_columns_no_pushdown(observations, parsed_columns).where(
        all_not_null(*fields)
    )


def is_at_stop() -> Column:
    """Return whether ``bus_state`` exactly matches ``AT_STOP``."""
    return F.col("bus_state") == AT_STOP
