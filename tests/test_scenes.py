"""Small scenarios with hand-computed expected results, independent of the reference SQL."""

import datetime as dt

import pytest

from bunchwatch import plans
from bunchwatch.sources.messages import decode_reports
from tests.builders import (
    approaching,
    at,
    make_message,
    make_record,
    make_records_df,
    make_report,
    standing,
    write_data_dir,
)
from tests.compare import to_sorted_rows

DAY, WEEK = 86_400, 7 * 86_400


def make_stop_visit(trip, stop, arrival_s, due=None, **overrides):
    """Build a message for a trip's stop visit. Stop sequence follows alphabetical order."""
    fields = {
        "trip_id": trip,
        "trip_start": at(0),
        "last_sequence": ord(stop[0]) - ord("A") + 1,
    }
    return standing(
        stop,
        arrival_s,
        last_arrival=None if due is None else at(due),
        **fields | overrides,
    )


def make_stop_group(group_no, name, *stop_ids):
    return {
        "group_no": group_no,
        "full_name": name,
        "stops": [{"gtfs_ids": list(stop_ids)}],
    }


def to_epoch_micros(seconds):
    return round(at(seconds).timestamp() * 1_000_000)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given messages and tables, and return the selected columns as sorted rows."""

    def run_job(job, columns, city=(), regional=(), **tables):
        for name, messages in {
            "city_reports": city,
            "regional_reports": regional,
        }.items():
            tables.setdefault(
                name,
                [make_report(i, at(i), message) for i, message in enumerate(messages)],
            )
        data_dir = write_data_dir(tmp_path / "data", **tables)
        return to_sorted_rows(job(spark, data_dir).select(columns.split()))

    return run_job


def test_late_bus_adds_excess_wait_even_with_long_headways(run):
    hourly = [
        make_stop_visit("1", "A", 0, 0),
        make_stop_visit("2", "A", 4200, 3600),
        make_stop_visit("3", "A", 7200, 7200),
    ]
    # Overnight service gaps and a one-day clock skew must not count as wait time.
    overnight = [
        make_stop_visit(str(due), "B", due, due) for due in (0, 600, 40_000, 40_600)
    ]
    overnight += [
        make_stop_visit("wrong clock", "B", DAY + 300, 300),
        make_stop_visit("unscheduled", "B", 100),
    ]
    columns = "stop_id visits untimed_visits actual_wait_s planned_wait_s excess_wait_s"
    assert run(
        plans.excess_wait_time,
        columns,
        [*hourly, *overnight, make_stop_visit("1", "C", 9, 0)],
    ) == [
        ("A", 3, 0, 1850, 1800, 50),
        ("B", 4, 2, 300, 300, 0),
        ("C", 1, 0, None, None, None),
    ]


def test_counts_bunching_onsets_and_recoveries(run):
    arrivals = {"1": (0, 300), "2": (400, 480), "3": (500, 900), "4": (1500, 1800)}
    messages = [
        make_stop_visit(trip, stop, arrival_s)
        for trip, times in arrivals.items()
        for stop, arrival_s in zip("AB", times, strict=True)
    ]
    actual = run(plans.bunching_onsets, "rides onsets recoveries onset_rate", messages)
    assert actual == [(3, 1, 1, 0.5)]


def test_holding_reduces_wait_by_balancing_headways(run):
    # Headways of 60 and 540 s give a 246 s mean wait; a 120 s hold (180 and 420 s) cuts it to 174 s.
    messages = [
        make_stop_visit(str(arrival_s), "A", arrival_s) for arrival_s in (0, 60, 600)
    ]
    assert run(plans.holding_points, "holds mean_hold_s wait_saved_s", messages) == [
        (1, 120, 72)
    ]


def test_classifies_bunching_causes(run):
    schedules_by_cause = {
        "timetabled": (0, 180),
        "first_late": (-300, 100),
        "second_early": (0, 500),
    }
    schedules_by_cause["unknown"] = (None, 100)
    messages = [
        make_stop_visit(trip, "A", arrival_s, due, bus_number=cause)
        for cause, schedule in schedules_by_cause.items()
        for trip, arrival_s, due in zip("12", (0, 100), schedule, strict=True)
    ]
    actual = run(plans.bunching_causes, "bus_number cause cases", messages)
    assert actual == [(cause, cause, 1) for cause in sorted(schedules_by_cause)]


def test_episode_spans_skipped_stop_but_ends_at_unbunched_stop(run):
    headways = {"A": 100, "C": 180, "D": 181, "E": 5}
    messages = [
        make_stop_visit("ahead", stop, 1000 * i) for i, stop in enumerate(headways)
    ]
    messages += [
        make_stop_visit("behind", stop, 1000 * i + headways[stop])
        for i, stop in enumerate(headways)
    ]
    assert run(
        plans.bunching_episodes, "trip_id first_stop_id last_stop_id visits", messages
    ) == [
        ("behind", "A", "C", 2),
        ("behind", "E", "E", 1),
    ]


def test_transfers_match_by_stop_group_within_30_minutes(run):
    city = [make_stop_visit("c", "A", 1800, bus_number=line) for line in ("7", "10")]
    regional = [
        make_stop_visit(str(arrival_s), "A2", arrival_s) for arrival_s in (-1, 0, 1801)
    ]
    regional += [
        make_stop_visit("no city bus there", "B", 0),
        make_stop_visit("unlisted", "C", 0),
    ]
    groups = [
        make_stop_group(1, "Square", "A", "A2"),
        make_stop_group(2, "Village", "B"),
    ]
    columns = "trip_id group_no city_arrived_at city_line"
    assert run(
        plans.regional_transfer_waits, columns, city, regional, stop_groups=groups
    ) == [
        ("-1", 1, None, None),
        ("0", 1, to_epoch_micros(1800), "10"),
        ("1801", 1, None, None),
    ]


def test_computes_feed_lateness_metrics(run):
    arrivals = [(10, 0), (100, 105), (50, 650), (99, 700)]
    records = [
        make_record(i, at(received), standing("A", observed))
        for i, (observed, received) in enumerate(arrivals)
    ]
    records.append(make_record(9, at(800), make_message(observed_at="soon")))
    columns = "reports ahead late median_lag_s p99_lag_s out_of_order"
    assert run(plans.feed_lateness, columns, city_feed=records) == [
        (4, 1, 1, 5, 601, 2)
    ]


def test_validation_returns_first_matching_verdict(run):
    # The malformed messages are synthetic.
    cases = [
        ("undecodable", b'{"type":'),
        ("no_line", {}),
        ("bad_time", standing(None, 0, observed_at="noon")),
        ("no_stop", standing(None, 0, bus_state="flying")),
        ("bad_state", standing("A", 0, bus_state="AT_STOP", next_stop_id="B")),
        ("no_prediction", approaching("A", 0, delay=None)),
        ("ok", standing("", 0, bus_number="")),
    ]
    records = [make_record(i, at(i), message) for i, (_, message) in enumerate(cases)]
    actual = run(plans.feed_validation, "record_id verdict", regional_feed=records)
    assert actual == [(i, verdict) for i, (verdict, _) in enumerate(cases)]


def test_weekly_change_is_null_after_week_with_no_pairs(run):
    messages = []
    for stop, week, pair_count in [("A", 0, 2), ("B", 1, 3), ("A", 3, 1)]:
        messages += [standing(stop, week * WEEK)] + [
            approaching(stop, week * WEEK)
        ] * pair_count
    monday = (dt.date(2024, 4, 8) - dt.date(1970, 1, 1)).days
    assert run(
        plans.hotspot_weekly_change,
        "stop_id week_start collision_count change",
        messages,
    ) == [
        ("A", monday, 2, None),
        ("A", monday + 7, 0, -2),
        ("A", monday + 21, 1, None),
        ("B", monday, 0, None),
        ("B", monday + 7, 3, 3),
        ("B", monday + 21, 0, None),
    ]


def test_map_point_slice_skips_first_point_and_sorts_nulls_last(run):
    points = [(5, "?"), (5, "2"), (0, "9")]
    messages = [
        standing("A", observed, coordinates=[x, "49"]) for observed, x in points
    ]
    messages += [
        standing("A", 0, observed_at="never", coordinates=["1", "49"]),
        approaching("A", 0),
    ]
    groups = [make_stop_group(1, "Square", "A")]
    assert run(
        plans.map_point_slice, "position observed_at x", messages, stop_groups=groups
    ) == [
        (1, to_epoch_micros(5), 2),
        (2, to_epoch_micros(5), None),
        (3, None, 1),
    ]


def test_run_summary_aggregates_reports_into_one_row(run):
    messages = [
        make_stop_visit("t", "A", 0, vehicle=None),
        make_stop_visit("t", "A", 10, delay=30),
        make_stop_visit("t", "B", 20, delay=90, bus_state="on_track", is_canceled=True),
        make_stop_visit(
            "t", "C", 30, vehicle=2, delay=-5, trip_start="2024-04-10T14:00:00+02:00"
        ),
    ]
    rows = [make_report(i, at(i), message) for i, message in enumerate(messages)]
    columns = "reports vehicles stops_served last_seen_at first_delay last_delay max_delay canceled"
    actual = run(plans.run_summaries, columns, city_reports=[*rows, rows[1]])
    assert actual == [(4, 2, 2, to_epoch_micros(30), 30, -5, 90, True)]


def test_punctuality_rolls_up_by_line_operator_and_feed(run):
    messages = [
        standing("A", 0, delay=delay, operator="Town") for delay in (-1, 0, 180, 181)
    ]
    messages += [
        standing("A", 0, delay=40, bus_number=None),
        standing("A", 0),
        approaching("A", 0),
    ]
    columns = "level operator bus_number reports early on_time late mean_delay_s"
    assert run(plans.line_punctuality, columns, messages) == [
        ("feed", "all", "all", 5, 1, 3, 1, 80),
        ("line", "Town", "100", 4, 1, 2, 1, 90),
        ("line", "unknown", "unknown", 1, 0, 1, 0, 40),
        ("operator", "Town", "all", 4, 1, 2, 1, 90),
        ("operator", "unknown", "all", 1, 0, 1, 0, 40),
    ]


def test_infers_passages_and_finds_nearest_other_run_across_days(run):
    def make_passage_messages(trip, sequence, start_s, gap_s):
        before = {
            "next_stop_id": "B",
            "next_sequence": sequence,
            "bus_state": "on_track",
        }
        after = {"last_sequence": sequence, "bus_state": "on_track"}
        return [
            make_stop_visit(trip, "A", start_s, **before),
            make_stop_visit(trip, "B", start_s + gap_s, **after),
        ]

    messages = [
        *make_passage_messages("loop", 2, 0, 60),
        *make_passage_messages("loop", 9, 100, 0.0031),
    ]
    messages += [
        *make_passage_messages("silent", 2, 0, 601),
        *make_passage_messages("close", 2, 3 * DAY + 100, 0),
    ]
    messages += [make_stop_visit("reported", "B", 3 * DAY)]
    assert run(
        plans.unreported_stop_passages, "passed_at nearest_gap_s bunched", messages
    ) == [
        (to_epoch_micros(30), 3 * DAY - 30, False),
        (to_epoch_micros(100.001), 3 * DAY - 100.001, False),
        (to_epoch_micros(3 * DAY + 100), 100, True),
    ]


def test_trajectory_interpolates_linearly_except_across_reporting_gaps(run):
    track = [(-15, "1", 5), (45, "4", 7), (360, "9", None)]
    messages = [
        make_stop_visit("t", "A", observed, coordinates=[x, "49"], delay=delay)
        for observed, x, delay in track
    ]
    assert run(plans.run_trajectories, "tick_at x delay", messages) == [
        (to_epoch_micros(0), 1.75, 5),
        (to_epoch_micros(30), 3.25, 5),
        (to_epoch_micros(360), 9, None),
    ]


def test_turnarounds_link_runs_across_midnight(run):
    messages = []
    for i, delay in enumerate([0, 200, 300, 100, 0]):
        start = 36_000 + 3000 * i
        overrides = {"trip_start": at(start), "delay": delay}
        visits = [
            ("A", start - 50),
            ("A", start),
            ("B", start + 2000),
            ("B", start + 2050),
        ]
        messages += [
            make_stop_visit(str(i), stop, observed, **overrides)
            for stop, observed in visits
        ]
    actual = run(
        plans.vehicle_turnarounds,
        "previous_trip_id trip_id layover_s carried_over",
        messages,
    )
    assert actual == [(str(i), str(i + 1), 1000, i == 1) for i in range(4)]


def test_number_decoded_as_string_preserves_value_but_may_change_format(spark):
    literals = [b"12", b"12.5", b"12.50", b"0.0005"]
    raw_df = make_records_df(
        spark, [b'{"properties":{"last_position":{"speed":%b}}}' % n for n in literals]
    )
    speeds = to_sorted_rows(
        decode_reports(raw_df).select("record_id", "properties.last_position.speed")
    )
    assert [speed for _, speed in speeds] == ["12", "12.5", "12.5", "5.0E-4"]
