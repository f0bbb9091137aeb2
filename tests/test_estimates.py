"""Tests that estimates and samples stay within their stated error bounds of the exact results."""

import bisect
import statistics
from collections import defaultdict

import pytest

from bunchwatch import plans
from bunchwatch.plans import sql_parts as sql
from bunchwatch.plans.hotspots import PAIRS_PER_STOP_SQL
from bunchwatch.plans.inputs import load_city_observations
from bunchwatch.transit import estimates
from bunchwatch.transit.observations import reports_to_observations
from tests.builders import approaching, reports, standing
from tests.compare import to_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays_sql = f"WITH {sql.SNAPSHOTS} SELECT feed, line, delay FROM snapshots"
    delays = defaultdict(list)
    for feed, line, delay in to_sorted_rows(run_sql(delays_sql, data_dir)):
        if None not in (line, delay):
            delays["line", feed, line].append(delay)
            delays["feed", feed, "all"].append(delay)

    rows = plans.approx_delay_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(delays)
    for row in rows:
        group = sorted(delays[row[:3]])
        assert row.reports == len(group)
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert estimate in group
            assert bisect.bisect_left(group, estimate) / len(group) <= quantile + 0.005
            assert bisect.bisect_right(group, estimate) / len(group) >= quantile - 0.005


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""WITH {sql.CITY}
    SELECT last_stop, date_trunc('week', make_timestamp(observed))::DATE,
      count(DISTINCT make_timestamp(observed)::DATE), count(DISTINCT vehicle),
      count(DISTINCT trip_id)
    FROM city WHERE state = 'at_stop' AND last_stop IS NOT NULL AND observed IS NOT NULL
    GROUP BY 1, 2"""
    approx_rows = to_sorted_rows(plans.approx_distinct_vehicles(spark, data_dir))
    for actual, expected in zip(
        approx_rows, to_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    observations = spark.range(600_000).selectExpr(
        "'at_stop' AS bus_state",
        "'A' AS last_stop_id",
        "timestamp_seconds(1712534400 + id) AS observed_at",
        "int(id % 200000) AS bus_registr_num",
        "string(id) AS trip_id",
    )
    sketches = estimates.build_daily_sketches(observations)
    assert sketches.selectExpr("max(length(trips))").first()[0] < 17_000
    (week,) = estimates.estimate_weekly_distinct(sketches).collect()
    assert (week.days, week.vehicles, week.trips) == pytest.approx(
        (7, 200_000, 600_000), rel=0.05
    )


def test_pair_bounds_contain_exact_counts(spark, data_dir):
    exact_counts = dict(to_sorted_rows(run_sql(PAIRS_PER_STOP_SQL, data_dir)))
    bounds = estimates.compute_pair_bounds(
        load_city_observations(spark, data_dir)
    ).collect()
    assert {row.stop_id for row in bounds} >= set(exact_counts)
    assert all(
        row.low <= exact_counts.get(row.stop_id, 0) <= row.high for row in bounds
    )


def test_heavy_hitters_include_all_frequent_stops_and_exclude_rare_stops(
    spark, data_dir
):
    exact_counts = dict(to_sorted_rows(run_sql(PAIRS_PER_STOP_SQL, data_dir)))
    total = sum(exact_counts.values())
    heavy_hitters = dict(plans.approx_heavy_hotspots(spark, data_dir).collect())
    assert set(heavy_hitters) >= {
        stop for stop, pairs in exact_counts.items() if pairs >= total / 100
    }
    for stop, estimate in heavy_hitters.items():
        assert exact_counts[stop] >= total / 200
        assert estimate == pytest.approx(exact_counts[stop], rel=0.2)


def test_heavy_hitter_counts_are_exact_when_all_gaps_are_at_threshold(spark):
    rows = [standing("in", 0), standing("out", 0)]
    rows += [approaching("in", 180.999999), approaching("out", 181)] * 50
    assert estimates.find_heavy_hitter_stops(
        reports_to_observations(reports(spark, rows))
    ).collect() == [("in", 50)]


def test_only_stops_with_wide_bounds_are_counted_exactly(spark):
    rows = [standing("doubtful", 0), standing("clear", 0)] + [
        approaching("doubtful", 181)
    ] * 9
    rows += [approaching("doubtful", 0)] * 5 + [approaching("clear", 0)] * 50
    rows += [approaching("clear", 181)] * 4
    result_df = estimates.find_heavy_hitter_stops(
        reports_to_observations(reports(spark, rows))
    )
    assert to_sorted_rows(result_df) == [("clear", 52), ("doubtful", 5)]


def test_point_sample_is_unbiased_and_deterministic(spark, data_dir):
    points_sql = f"""WITH {sql.TOP_STOPS}
    SELECT DISTINCT stop_id, record_id, x, y FROM top_stops JOIN city ON last_stop = stop_id
    WHERE x IS NOT NULL AND y IS NOT NULL"""
    candidates = defaultdict(dict)
    for stop, record_id, *point in to_sorted_rows(run_sql(points_sql, data_dir)):
        candidates[stop][record_id] = point

    sample = to_sorted_rows(plans.map_point_sample(spark, data_dir))
    assert sample == to_sorted_rows(plans.map_point_sample(spark, data_dir))
    assert [row[:2] for row in sample] == [
        (stop, i + 1)
        for stop, points in candidates.items()
        for i in range(min(30, len(points)))
    ]
    assert len({row[2] for row in sample}) == len(sample)
    assert all(
        candidates[stop][record_id] == point for stop, _, record_id, *point in sample
    )
    below_median = [row[2] < statistics.median(candidates[row[0]]) for row in sample]
    assert 0.35 <= statistics.mean(below_median) <= 0.65
