"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from bunchwatch.sources.messages import CITY
from bunchwatch.sources.tables import (
    DataDir,
    read_snapshot,
    read_stop_groups,
    union_feeds,
)
from bunchwatch.transit.hotspots import join_stop_names, count_pairs_by_stop, top_stops
from bunchwatch.transit.observations import reports_to_observations
from bunchwatch.transit.pairs import count_pairs
from bunchwatch.transit.stops import build_stop_name_lookup
from bunchwatch.transit.visits import find_visits


def load_city_observations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load observations from the city snapshot."""
    return reports_to_observations(read_snapshot(spark, data_dir, CITY))


def load_all_observations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load observations from both snapshots, with a ``feed`` column identifying the source."""
    return union_feeds(
        lambda feed: reports_to_observations(read_snapshot(spark, data_dir, feed))
    )


def load_city_visits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Derive stop visits from the city snapshot."""
    return find_visits(load_city_observations(spark, data_dir))


def load_city_top_stops(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top ten stops by pair count in the city snapshot."""
    return top_stops(
        count_pairs_by_stop(count_pairs(load_city_observations(spark, data_dir)))
    )


def load_city_named_stops(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top ten city stops, with one row per matching name in the stop catalog."""
    stop_names = build_stop_name_lookup(read_stop_groups(spark, data_dir))
    return join_stop_names(load_city_top_stops(spark, data_dir), stop_names)
