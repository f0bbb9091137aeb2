"""Evaluate models on held-out data and check for temporal data leakage."""

import datetime as dt
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bunchwatch import plans
from bunchwatch.functions.instants import HOUR, WEEK
from bunchwatch.models import (
    bunching_risk,
    forecast,
    ride_time,
    route_shapes,
    stop_clusters,
)
from bunchwatch.plans import predictions
from bunchwatch.plans.inputs import load_city_observations
from bunchwatch.session import materialize
from bunchwatch.transit.observations import reports_to_observations
from bunchwatch.transit.visits import VISIT_KEYS, find_visits
from tests.builders import at, make_df, make_message, reports, standing
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows, run_sql


def test_risk_model_meets_auc_threshold_on_feed(spark, large_dir):
    scored_pdf = (
        plans.bunching_risk_model(spark, large_dir)
        .select("bunched_ahead", "risk")
        .toPandas()
    )
    assert scored_pdf.risk.between(0, 1).all()
    positives = scored_pdf.bunched_ahead.sum()
    negatives = (~scored_pdf.bunched_ahead).sum()
    rank_sum = scored_pdf.risk.rank()[scored_pdf.bunched_ahead].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) >= 0.8


def test_risk_model_scores_exactly_the_labelled_visits(spark, awkward_dir):
    scored_df = plans.bunching_risk_model(spark, awkward_dir).where(
        "risk BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        scored_df.drop("risk"), predictions.BUNCHING_OUTCOMES_SQL, awkward_dir
    )


def test_risk_is_uniformly_low_without_positive_examples(spark):
    messages = [
        standing(
            str(stop), 60 * stop, trip_id="t", trip_start=at(0), last_sequence=stop
        )
        for stop in range(11)
    ]
    train_df = bunching_risk.build_examples(
        reports_to_observations(reports(spark, messages))
    )
    scored_df = bunching_risk.predict(bunching_risk.train(train_df), train_df)
    assert [row.risk for row in scored_df.collect()] == pytest.approx([0.1] * 8)


def test_risk_features_do_not_leak_future_observations(spark, awkward_dir):
    observations_df = materialize(load_city_observations(spark, awkward_dir))
    cutoff = dt.datetime(2024, 4, 1, tzinfo=dt.UTC)
    is_after_cutoff = F.col("observed_at") > cutoff
    overrides = {
        "delay": F.lit(777),
        "last_arrival": F.timestamp_seconds(F.lit(0)),
        "observed_at": F.expr("observed_at + INTERVAL 7 SECONDS"),
    }
    perturbed_df = observations_df.withColumns(
        {
            name: F.when(is_after_cutoff, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    past_visits_df = (
        find_visits(observations_df)
        .where(F.col("arrived_at") <= cutoff)
        .select(VISIT_KEYS)
    )
    before_df, after_df = (
        bunching_risk.build_examples(df)
        .join(past_visits_df, VISIT_KEYS)
        .drop("bunched_ahead")
        for df in (observations_df, perturbed_df)
    )
    assert_same_rows(after_df, before_df)


def test_ride_time_model_beats_schedule_baseline_on_feed(spark, large_dir):
    errors_df = plans.arrival_time_model(spark, large_dir).selectExpr(
        "avg(abs(predicted_s - actual_s))", "avg(abs(scheduled_s - actual_s))"
    )
    model_mae, schedule_mae = errors_df.first()
    assert model_mae <= 0.8 * schedule_mae


def test_ride_time_model_scores_exactly_the_labelled_visits(spark, awkward_dir):
    scored_df = plans.arrival_time_model(spark, awkward_dir).where("predicted_s > 0")
    assert_matches_sql(
        scored_df.drop("predicted_s"), predictions.RIDE_TIMES_SQL, awkward_dir
    )


def test_ride_times_fall_back_from_line_to_stop_to_network(spark):
    schema = "bus_number string, stop_id string, actual_s double, scheduled_s double"
    train_rows = [("1", "slow", 400, 300)] * 45 + [("1", "usual", 310, 300)] * 100
    test_rows = [("1", "slow", 0, 300), ("2", "slow", 0, 300), ("3", "new", 0, 300)]
    test_df = make_df(spark, test_rows, schema)
    scored_df = ride_time.predict(
        ride_time.train(make_df(spark, train_rows, schema)), test_df
    )
    predicted = [row.predicted_s for row in scored_df.orderBy("bus_number").collect()]
    assert predicted == pytest.approx([399.1, 391, 310])


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_clustering_converges_and_reduces_variance(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    clusters_df = plans.stop_profile_clusters(spark, data_dir)
    clusters = {row.stop_id: row for row in clusters_df.collect()}
    counts = {stop: np.zeros(24) for stop in clusters}
    for stop, hour, pair_count in to_sorted_rows(
        run_sql(predictions.PAIRS_PER_HOUR_OF_DAY_SQL, data_dir)
    ):
        counts[stop][hour] = pair_count
    assert all(
        clusters[stop].pair_count == hourly_counts.sum()
        for stop, hourly_counts in counts.items()
    )

    profiles = np.array(
        [hourly_counts / hourly_counts.sum() for hourly_counts in counts.values()]
    )
    labels = np.array([row.cluster for row in clusters.values()])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).all()
    assert (
        assigned_distances.sum()
        <= 0.9 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_assigns_one_cluster_per_distinct_profile_up_to_k(spark, kinds):
    peaks = [0] * 50 + list(range(kinds))
    rows = [(peak, [float(hour == peak) for hour in range(24)]) for peak in peaks]
    clusters_df = stop_clusters.cluster_profiles(
        make_df(spark, rows, "peak int, profile array<double>")
    )
    assignments = clusters_df.select("peak", "cluster").distinct().collect()
    assert sorted(row.cluster for row in assignments) == list(range(kinds))


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_forecast_beats_baselines_on_holdout_week(request, spark, folder):
    scores_df = plans.hotspot_forecast_backtest(spark, request.getfixturevalue(folder))
    errors = {row.method: row.rmse for row in scores_df.collect()}
    assert errors["forecast"] < 0.97 * min(errors["week_before"], errors["stop_mean"])


def build_hourly_history(spark, days, make_rows):
    monday_micros = int(dt.datetime(2024, 3, 11, tzinfo=dt.UTC).timestamp()) * 1_000_000
    history = range(monday_micros, monday_micros + days * 24 * HOUR, HOUR)
    hourly_df = make_df(
        spark, make_rows(history), "stop_id string, hour long, collision_count long"
    )
    return hourly_df.withColumn("hour_start", F.timestamp_micros("hour")), history


def test_backtest_includes_stop_that_first_bunches_in_holdout_week(spark):
    def make_rows(hours):
        return [("old", hours[n], 4) for n in (0, 30, 168)] + [("new", hours[200], 6)]

    scores = forecast.backtest(*build_hourly_history(spark, 14, make_rows)).collect()
    assert [row[1:] for row in scores] == [
        (2, 10, pytest.approx(math.sqrt(18)), -3)
    ] * 3


def test_forecast_preserves_local_rush_hour_across_dst(spark):
    def make_rows(hours):
        return [("A", hour, 500 * (hour in hours[7::24])) for hour in hours] + [
            ("A", 0, 10**6)
        ]

    hourly_df, history = build_hourly_history(spark, 20, make_rows)
    rows = to_sorted_rows(forecast.forecast_next_week(hourly_df, history))
    assert [hour for _, hour, _ in rows] == list(
        range(history.stop, history.stop + WEEK, HOUR)
    )
    assert [hour // HOUR % 24 for _, hour, pair_count in rows if pair_count > 200] == [
        6
    ] * 7


def test_every_reported_segment_is_returned_with_its_status(spark):
    def make_segment_message(stop, next_stop, east_offset, state="at_stop", trip="t"):
        fields = {
            "next_stop_id": next_stop,
            "distance_km": str(east_offset / 10),
            "bus_state": state,
        }
        fields["coordinates"] = [str(15 + east_offset / 1000), "49"]
        return standing(stop, 0, trip_id=trip, last_sequence=ord(stop), **fields)

    messages = [
        make_segment_message("A", "B", 0),
        make_segment_message("A", "B", 2, "on_track"),
        make_segment_message("A", "misspelt", 0),
    ]
    messages += [make_segment_message("B", "C", 4, trip=trip) for trip in "tuv"] + [
        make_segment_message("C", "D", 9, "off_track")
    ]
    observations_df = reports_to_observations(reports(spark, messages)).withColumn(
        "feed", F.lit("city")
    )
    shapes_df = route_shapes.infer_shapes(observations_df)
    assert to_sorted_rows(
        shapes_df.select("to_stop_id", "status", "support", "vertex")
    ) == [
        *[("B", "traced", 2, vertex) for vertex in (1, 2, 3)],
        ("C", "open", 3, 1),
        ("D", "unplaced", 0, None),
        ("misspelt", "weak", 1, 1),
    ]


def test_infers_curved_route_despite_noise_and_outliers(spark):
    rng = random.Random(1)
    lat_degree_m, radius_m = 111_195, 1000
    lon_degree_m = lat_degree_m * math.cos(math.radians(49))

    def make_noisy_message(trip, distance_m, state):
        angle = distance_m / radius_m
        leg = int(distance_m // 1000)
        x = 15 + (radius_m * math.cos(angle) + rng.gauss(0, 8)) / lon_degree_m
        y = 49 + (radius_m * math.sin(angle) + rng.gauss(0, 8)) / lat_degree_m
        point = rng.choices([(x, y), (y, x), (0, 0), ("?", y)], [85, 5, 5, 5])[0]
        return make_message(
            bus_number="100",
            trip_id=str(trip),
            bus_state=state,
            last_stop_id="ABCD"[leg],
            last_sequence=leg,
            next_stop_id=[*"BCD", None][leg],
            distance_km=str((distance_m + 700 * (trip % 2)) / 1000),
            coordinates=list(map(str, point)),
        )

    messages = [
        make_noisy_message(trip, 1000 * stop, "at_stop")
        for trip in range(40)
        for stop in range(4)
    ]
    messages += [
        make_noisy_message(trip, rng.uniform(1, 2999), "on_track")
        for trip in list(range(40)) * 15
    ]
    observations_df = reports_to_observations(reports(spark, messages)).withColumn(
        "feed", F.lit("city")
    )
    vertices = (
        route_shapes.infer_shapes(observations_df)
        .orderBy("from_stop_id", "vertex")
        .collect()
    )

    points = [
        complex((row.x - 15) * lon_degree_m, (row.y - 49) * lat_degree_m)
        for row in vertices
    ]
    assert max(abs(abs(point) - radius_m) for point in points) < 20
    assert np.abs(np.diff(points)).sum() == pytest.approx(3000, rel=0.02)


def test_geojson_features_round_trip_to_markers_and_routes(spark, awkward_dir):
    layers = {"hotspots": [], "routes": []}
    for layer, feature_json in plans.hotspot_map_features(spark, awkward_dir).collect():
        feature = json.loads(feature_json)
        coordinates = feature["geometry"] and feature["geometry"]["coordinates"]
        layers[layer].append((*feature["properties"].values(), coordinates))

    markers_df = plans.hotspot_markers(spark, awkward_dir)
    expected_markers = [(*row[:3], [row.x, row.y]) for row in markers_df.collect()]
    assert sorted(layers["hotspots"], key=str) == sorted(expected_markers, key=str)

    paths = {}
    for row in to_sorted_rows(plans.route_shape_inference(spark, awkward_dir)):
        paths.setdefault(row[:4] + row[-3:], []).append(row[4] and list(row[6:8]))
    expected_routes = [
        (*segment, path if len(path) > 1 else path[0])
        for segment, path in paths.items()
    ]
    assert sorted(layers["routes"]) == expected_routes
