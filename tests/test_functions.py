"""Tests for timestamp, number and JSON parsing. All malformed inputs are synthetic."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from bunchwatch.functions import geo, instants
from bunchwatch.sources.messages import (
    MESSAGE_LEAVES,
    REPORT_SCHEMA,
    decode_reports,
    with_parsed_message,
)
from bunchwatch.transit.observations import records_to_observations, prefilter_at_stop
from bunchwatch.transit.quality import detect_schema_drift
from tests.builders import make_df, make_records_df, standing

EIGHT_AM_MICROS = (
    int(dt.datetime(2024, 1, 1, 8, tzinfo=dt.UTC).timestamp()) * instants.SECOND
)


def evaluate_expression(spark, texts, expression) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", expression(F.col("text"))).collect())


def test_parse_timestamp_accepts_only_iso_format(spark):
    expected = {
        "2024-01-01T08:00:00Z": EIGHT_AM_MICROS,
        "2024-01-01T09:00:00+01:00": EIGHT_AM_MICROS,
        "2024-01-01T04:30:00-0330": EIGHT_AM_MICROS,
        "2024-01-01 08:00:00": EIGHT_AM_MICROS,
        "2024-01-01T08:00:00.25": EIGHT_AM_MICROS + 250_000,
        "2024-01-01T08:00:00.123456789Z": EIGHT_AM_MICROS + 123_456,
    }
    invalid = [
        "",
        "2024",
        "2024-01-01",
        "08:00:00",
        "now",
        "2024-02-30T08:00:00Z",
        None,
    ]
    padded = [
        " 2024-01-01T08:00:00Z",
        "2024-01-01T08:00:00Z\n",
        "2024-01-01T08:00:00 CET",
    ]
    expected |= dict.fromkeys(invalid + padded)
    assert (
        evaluate_expression(
            spark, expected, lambda t: F.unix_micros(instants.parse_timestamp(t))
        )
        == expected
    )


def test_gaps_truncate_toward_zero(spark):
    expected = {
        "2024-01-01T08:03:00.999999Z": (180, True),
        "2024-01-01T08:03:01Z": (181, False),
        "2024-01-01T07:56:59.000001Z": (-180, True),
        "2024-01-01T07:56:59Z": (-181, False),
        "2024-01-01T07:59:59.5Z": (0, True),
    }

    def compute_gap(text):
        start = F.timestamp_micros(F.lit(EIGHT_AM_MICROS))
        end = instants.parse_timestamp(text)
        return F.struct(
            instants.gap_seconds(start, end), instants.within_gap(start, end, 180)
        )

    assert evaluate_expression(spark, expected, compute_gap) == expected


def test_add_seconds_uses_elapsed_time_across_session_dst_transitions(spark):
    def compute_elapsed_seconds(text):
        start = instants.parse_timestamp(text)
        return instants.gap_seconds(start, instants.add_seconds(start, F.lit(7200)))

    starts = ["2024-03-10T05:00:00Z", "2024-11-03T04:00:00Z"]
    assert evaluate_expression(spark, starts, compute_elapsed_seconds) == dict.fromkeys(
        starts, 7200
    )


def test_extracts_date_parts(spark):
    def extract_date_parts(text):
        timestamp = instants.parse_timestamp(text)
        day = instants.utc_day(timestamp)
        return F.struct(
            day.cast("string"),
            instants.week_start(day).cast("string"),
            instants.local_weekday(timestamp, "Europe/Prague"),
            instants.local_hour(timestamp, "Europe/Prague"),
        )

    expected = {
        "1969-12-31T23:59:59.999999Z": ("1969-12-31", "1969-12-29", 4, 0),
        "2024-03-31T00:59:59Z": ("2024-03-31", "2024-03-25", 7, 1),
        "2024-03-31T01:00:00Z": ("2024-03-31", "2024-03-25", 7, 3),
        "2024-03-31T22:00:00Z": ("2024-03-31", "2024-03-25", 1, 0),
    }
    assert evaluate_expression(spark, expected, extract_date_parts) == expected


def test_parse_number_accepts_only_finite_decimals(spark):
    expected = {"14.4": 14.4, "-1.0E-5": -1e-5, "7": 7.0, ".5": 0.5}
    expected |= dict.fromkeys(
        ["", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", " 1", None]
    )
    assert evaluate_expression(spark, expected, geo.parse_number) == expected


def test_great_circle_distance(spark):
    rows = [(0, 0, 0, 1), (179.5, 0, -179.5, 0), (0, 0, 180, 0), (None, 0, 0, 0)]
    points_df = make_df(spark, rows, "x1 double, y1 double, x2 double, y2 double")
    distances = points_df.select(
        geo.haversine_distance_m(*map(F.col, points_df.columns))
    ).collect()
    degree_m = 111_194.926_644_558_7
    assert [row[0] for row in distances] == pytest.approx(
        [degree_m, degree_m, 180 * degree_m, None]
    )


def test_report_schema_matches_stored_snapshots(spark, sample_dir):
    assert len(MESSAGE_LEAVES) == 40
    assert (
        spark.read.parquet(f"{sample_dir}/city_reports.parquet").schema == REPORT_SCHEMA
    )


def test_malformed_or_non_object_json_decodes_to_nulls(spark):
    payloads = [
        None,
        b"",
        b'{"type":"Feature"',
        b'{"type":"Feature"} x',
        b'{"type":"Feature"}]',
        b'{"type":"Feature"},{}',
        b'{"type":"Feature"},{}]',
        b'[{"type":"Feature"}]',
        b"{'type':'Feature'}",
        b'{"type":"Feature","geometry":{"type":tru}}',
        b'{"type":"Feature","speed":NaN}',
        b'{"type":"Feature","note":"\xff"}',
    ]
    decoded_df = decode_reports(make_records_df(spark, payloads)).select(
        "geometry", "properties", "type"
    )
    assert decoded_df.collect() == [(None, None, None)] * len(payloads)


def test_fuzzed_message_validation_matches_strict_json_parser(spark):
    rng = random.Random(1)
    message = standing(
        "Ž", 0, coordinates=[14.4, 50.1], is_canceled=False, delay="7"
    ) | {"x": [{}]}
    payloads = []
    for _ in range(20_000):
        payload = json.dumps(
            message, indent=rng.choice([None, 1]), ensure_ascii=False
        ).encode()
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(payload) + 1)
            noise = bytes(rng.choices(b"{}[]\",:\\'\n 0-.et\xc5", k=rng.randrange(2)))
            payload = (
                payload[:offset]
                + noise
                + payload[offset + rng.choice([0, 1, 1, 5, 1000]) :]
            )
        payloads.append(payload)

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload.decode()), dict)
        except ValueError:
            return False

    parsed_df = with_parsed_message(make_records_df(spark, payloads)).select(
        "value", F.col("message").isNotNull()
    )
    assert [
        payload
        for payload, is_parsed in parsed_df.collect()
        if is_parsed != is_json_object(payload)
    ] == []


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payload = (
        b' {"geometry":{"coordinates":[14.40,"50.1"]},"extra":{"a":[1]},"properties":{'
        b'"last_position":{"delay":{"actual":1.5},"is_canceled":"yes","last_stop":{"id":7}},'
        b'"trip":{"vehicle_registration_number":{"a":1},"gtfs":{"trip_id":"\\u017d"}}}}\n'
    )
    row = records_to_observations(make_records_df(spark, [payload])).first()
    assert (row.delay, row.is_canceled, row.bus_registr_num) == (None, None, None)
    assert (row.x, row.y, row.last_stop_id, row.trip_id) == (14.4, 50.1, "7", "Ž")


def test_raw_byte_prefilter_keeps_unicode_escaped_state(spark):
    states = ["at_stop", r"at\u005fstop", "on_track"]
    template = json.dumps(standing("A", 0))
    payloads = [template.replace("at_stop", state).encode() for state in states]
    filtered_df = records_to_observations(
        prefilter_at_stop(make_records_df(spark, [*payloads, None]))
    )
    assert [row.bus_state for row in filtered_df.collect()] == ["at_stop", "at_stop"]


def test_detects_schema_drift_in_message_with_duplicate_keys(spark):
    payloads = [
        b'{"note":1,"note":2,"properties":{"trip":{"sequence_id":1e2}}}',
        b'{"cut":1},{}]',
    ]
    drift_df = detect_schema_drift(
        make_records_df(spark, payloads).withColumn("feed", F.lit("city"))
    )
    assert sorted(drift_df.select("field_path", "problem", "messages").collect()) == [
        ("note", "unknown", 1),
        ("properties.trip.sequence_id", "mistyped", 1),
    ]
