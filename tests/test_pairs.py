"""Test pair detection on scenarios small enough to verify by hand or by brute force."""

import random
from collections import Counter
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bunchwatch.plans import patterns
from bunchwatch.sources.tables import STOP_GROUPS_SCHEMA
from bunchwatch.transit import hotspots, maps, pairs, stops
from bunchwatch.transit.encounters import find_incidents
from bunchwatch.transit.observations import reports_to_observations
from bunchwatch.transit.positions import flatten_city
from tests.builders import (
    approaching,
    at,
    make_df,
    make_report,
    reports,
    standing,
    write_data_dir,
)
from tests.compare import assert_matches_sql

SCENARIO_ROWS = [
    standing("A", 0, vehicle=1, next_stop_id="B", next_departure=at(120), delay=0),
    approaching("A", 120, vehicle=2, delay=60),
    approaching("A", 120, vehicle=2, delay=60),
    approaching("A", 120, vehicle=3, delay=61),
    approaching("A", -120, vehicle=4, delay=-60),
    approaching("A", -120, vehicle=5, delay=-61),
    approaching("A", 180.9, vehicle=6),
    approaching("A", 0, vehicle=7, delay=None),
    approaching("A", 0, vehicle=8, bus_number="200"),
    approaching("A", 10, vehicle=1),
    approaching("A", 20, vehicle=None),
    standing("Z", -60, vehicle=9, next_stop_id="A", next_departure=at(60), delay=0),
    standing("B", 150, vehicle=10),
    standing(None, 0, vehicle=11, next_departure=at(0), delay=0),
    standing("A", 0, vehicle=12, observed_at="unreadable"),
    standing("A", 0, vehicle=13, bus_state="AT_STOP"),
]


def run_list_pairs(spark, **options):
    city_df = flatten_city(reports(spark, SCENARIO_ROWS))
    return pairs.join_pairs(
        pairs.select_leaders(city_df), pairs.select_followers(city_df), **options
    )


def test_join_pairs_returns_expected_pairs(spark):
    pairs_df = run_list_pairs(spark).select(
        "stop_id", "bus_registr_num1", "bus_registr_num2", "diff_seconds"
    )
    assert pairs_df.orderBy(*pairs_df.columns).collect() == [
        ("A", 1, None, 20),
        ("A", 1, 1, 10),
        ("A", 1, 2, 180),
        ("A", 1, 2, 180),
        ("A", 1, 4, -180),
        ("A", 1, 6, 180),
        ("A", 1, 9, 60),
        ("B", 10, 1, -30),
    ]


def test_exclude_same_vehicle_keeps_null_vehicle_ids(spark):
    dropped_df = run_list_pairs(spark).exceptAll(
        run_list_pairs(spark, exclude_same_vehicle=True)
    )
    assert dropped_df.select("bus_registr_num1", "bus_registr_num2").collect() == [
        (1, 1)
    ]


@pytest.mark.parametrize(
    ("max_gap_s", "expected"), [(0, 0), (30, 3), (180, 8), (5000, 10)]
)
def test_count_pairs_matches_join_row_count(spark, max_gap_s, expected):
    counts_df = pairs.count_pairs(
        reports_to_observations(reports(spark, SCENARIO_ROWS)), max_gap_s
    )
    assert counts_df.agg(F.sum("pairs")).first()[0] == expected
    assert run_list_pairs(spark, max_gap_s=max_gap_s).count() == expected


_BOUNDARY_MICROS_STRATEGY = st.builds(
    lambda bands, micros: bands * 181_000_000 + micros,
    st.integers(-6, 6),
    st.integers(-1, 1),
)
_STOP_CALLS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(["A", "A", "B", None]), _BOUNDARY_MICROS_STRATEGY),
    max_size=25,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(seen=_STOP_CALLS_STRATEGY, due=_STOP_CALLS_STRATEGY)
def test_counts_match_brute_force_at_gap_boundaries(spark, seen, due):
    messages = [standing(stop, micros / 1e6) for stop, micros in seen]
    messages += [approaching(stop, micros / 1e6) for stop, micros in due]
    expected = Counter(
        stop
        for stop, leader_micros in seen
        for follower_stop, follower_micros in due
        if stop
        and stop == follower_stop
        and abs(follower_micros - leader_micros) < 181_000_000
    )
    counts_df = pairs.count_pairs(reports_to_observations(reports(spark, messages)))
    assert dict(hotspots.count_pairs_by_stop(counts_df).collect()) == expected


def test_null_vehicle_id_is_excluded_from_self_and_two_vehicle_counts(spark):
    counts_df = pairs.count_vehicle_pairs(
        reports_to_observations(reports(spark, SCENARIO_ROWS))
    )
    assert counts_df.groupBy().sum(
        "pairs", "self_pairs", "two_vehicle_pairs"
    ).first() == (8, 1, 6)


def test_stop_names_are_joined_after_ranking(spark):
    catalog = [
        (1, "Square", [{"gtfs_ids": ["A", "A2"]}, {"gtfs_ids": ["A"]}]),
        (2, "Bridge", [{"gtfs_ids": ["B0", "B"]}, {"gtfs_ids": []}]),
    ]
    groups_df = make_df(spark, catalog, STOP_GROUPS_SCHEMA)
    observations_df = reports_to_observations(reports(spark, SCENARIO_ROWS))
    top_stops_df = hotspots.top_stops(
        hotspots.count_pairs_by_stop(pairs.count_pairs(observations_df))
    )
    square_rows = [("A", "Square", 7)] * 2

    named_df = hotspots.join_stop_names(
        top_stops_df, stops.build_stop_name_lookup(groups_df)
    )
    assert named_df.collect() == square_rows
    assert maps.join_stop_points(named_df, observations_df).count() == 2 * 3

    all_ids_df = hotspots.join_stop_names(
        top_stops_df, stops.build_stop_name_lookup(groups_df, all_ids=True)
    )
    assert sorted(all_ids_df.collect()) == [*square_rows, ("B", "Bridge", 1)]
    with_unnamed_df = hotspots.join_stop_names(
        top_stops_df, stops.build_stop_name_lookup(groups_df), keep_unnamed=True
    )
    assert sorted(with_unnamed_df.collect()) == [*square_rows, ("B", None, 1)]


def test_incidents_split_only_on_gaps_over_ten_minutes(spark):
    messages = []
    for seconds, leader, follower in [(0, 1, 2), (600, 2, 1), (1200.000001, 1, 2)]:
        messages += [
            standing("A", seconds, leader),
            approaching("A", seconds + 10 * leader, follower),
        ]
    incidents_df = find_incidents(
        reports_to_observations(reports(spark, messages))
    ).orderBy("started_at")
    assert incidents_df.select("pair_count", "closest_seconds").collect() == [
        (2, 10),
        (1, 10),
    ]


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (patterns.bunching_platoons, patterns.BUNCHING_PLATOONS_SQL),
        (patterns.bunching_incidents, patterns.BUNCHING_INCIDENTS_SQL),
        (patterns.bunching_corridors, patterns.BUNCHING_CORRIDORS_SQL),
    ],
    ids=["platoons", "incidents", "corridors"],
)
def test_grouping_matches_sql_with_tied_timestamps_and_sparse_links(
    spark, tmp_path, job, definition
):
    rng = random.Random(1)
    rows = []
    for record_id in range(900):
        stop = rng.randrange(120)
        seconds = rng.choice([0, 90, 181, 270, 810, 900, 990])
        build_message = rng.choice(
            [partial(standing, next_stop_id=str(stop + 1)), approaching]
        )
        message = build_message(
            str(stop),
            seconds,
            rng.randrange(3),
            trip_id=str(record_id),
            trip_start=at(0),
        )
        rows.append(make_report(record_id, at(seconds), message))
    data_dir = write_data_dir(tmp_path, city_reports=rows)
    assert_matches_sql(job(spark, data_dir), definition, data_dir)
