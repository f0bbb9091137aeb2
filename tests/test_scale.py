"""Test the query plans and scaling behaviour that keep jobs fast on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from bunchwatch import plans
from bunchwatch.operators.inversions import count_inversions
from bunchwatch.plans.inputs import load_city_observations
from bunchwatch.transit import encounters, estimates, pairs, patterns, tracks
from tests.builders import make_skewed_reports

LAZY_JOBS = [
    plans.bunching_causes,
    plans.bunching_episodes,
    plans.bunching_heatmap,
    plans.cross_line_stop_conflicts,
    plans.gap_threshold_sweep,
    plans.hotspots_per_feed,
    plans.overtakings,
    plans.run_summaries,
    plans.vehicle_track_faults,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, plan_of, job
):
    forbidden_pattern = "Python|Pandas|Cartesian|NestedLoop|SinglePartition"
    assert re.findall(forbidden_pattern, plan_of(job(spark, sample_dir))) == []


def test_pair_detection_prunes_nested_columns_and_pushes_down_filters(
    spark, sample_dir, plan_of
):
    plan = plan_of(plans.pairs_per_stop(spark, sample_dir))
    read_schemas = re.findall("ReadSchema: (.*)", plan)
    assert [len(re.findall(":string|:int", schema)) for schema in read_schemas] == [
        4,
        4,
    ]
    assert "EqualTo(properties.last_position.state_position,at_stop)" in plan
    assert "IsNotNull(properties.last_position.next_stop.id)" in plan
    assert "Join" not in plan


def test_finer_windows_reuse_coarsest_window_shuffle(spark, sample_dir, plan_of):
    for job in (plans.bunching_rate_per_stop, plans.cross_line_stop_conflicts):
        assert plan_of(job(spark, sample_dir)).count("hashpartitioning") == 3


def test_sweep_adds_one_sort_input_column_per_threshold(spark, plan_of):
    def get_max_sort_width(gaps_s):
        plan = plan_of(
            patterns.sweep_thresholds(make_skewed_reports(spark, 10, 1), gaps_s)
        )
        return max(map(int, re.findall(r"\) Sort\nInput \[(\d+)\]", plan)))

    assert get_max_sort_width([10, 20, 30, 40, 50, 60]) - get_max_sort_width([60]) == 5


def test_sweep_partition_count_scales_with_input_size(spark, plan_of):
    def get_num_partitions(size):
        plan = plan_of(
            patterns.sweep_thresholds(make_skewed_reports(spark, size, 1_000_000))
        )
        return int(re.search(r"hashpartitioning\(slot#.*?, (\d+)\)", plan)[1])

    size = 1_000_000 * spark.sparkContext.defaultParallelism
    assert get_num_partitions(3 * size) == 3 * get_num_partitions(size)


def test_timestamp_is_parsed_once_when_used_in_filter(spark, sample_dir, plan_of):
    plan = plan_of(plans.stop_headways(spark, sample_dir))
    assert len(re.findall(r"try_cast\(CASE WHEN RLIKE\(\S*origin_timestamp", plan)) == 1


@pytest.mark.parametrize("micros_apart", [0, 1000])
def test_counts_ten_billion_pairs_without_materializing_them(spark, micros_apart):
    size = 100_000
    observations_df = make_skewed_reports(spark, size, micros_apart)
    assert pairs.count_pairs(observations_df).agg(F.sum("pairs")).first()[0] == size**2
    (incident,) = encounters.find_incidents(observations_df).collect()
    assert incident.pair_count == size**2 // 2
    assert [
        row.platoon_size for row in encounters.find_platoons(observations_df).collect()
    ] == [2, 2]


def test_candidate_join_is_limited_to_followers_close_in_time(spark):
    observations_df = make_skewed_reports(spark, 900, 60_000_000).withColumn(
        "bus_registr_num", F.col("record_id")
    )
    timeline_df = pairs.build_pair_timeline(observations_df, both=["bus_registr_num"])
    assert (
        encounters.join_candidate_followers(timeline_df, 180_999_999).count() < 900 * 9
    )


def test_pair_bounds_use_one_scan_and_no_sort(spark, sample_dir, plan_of):
    plan = plan_of(
        estimates.compute_pair_bounds(load_city_observations(spark, sample_dir))
    )
    assert plan.count("ReadSchema") == 1 and "Sort" not in plan


def test_counts_a_billion_inversions_without_materializing_them(spark):
    size = 50_000
    nested_intervals_df = spark.range(size).selectExpr(
        "0 AS key", "id AS at", f"{3 * size} - id AS until"
    )
    assert (
        count_inversions(nested_intervals_df, ["key"], 10**9).first().inversions
        == size * (size - 1) // 2
    )


def test_skewed_stop_is_split_into_small_window_partitions(spark):
    timeline_df = pairs.build_pair_timeline(
        make_skewed_reports(spark, 100_000, 1_000_000)
    )
    assert timeline_df.groupBy("slot").count().agg(F.max("count")).first()[0] < 1500


def test_duplicate_reports_yield_one_approach_and_no_track_anomalies(spark):
    observations_df = make_skewed_reports(spark, 100_000, 0)
    assert [
        row.approaches
        for row in tracks.find_close_approaches(observations_df).collect()
    ] == [1]
    anomalies_df = tracks.detect_track_anomalies(observations_df)
    assert sorted(anomalies_df.collect()) == [(0, 50_000, 0, 0), (1, 50_000, 0, 0)]
