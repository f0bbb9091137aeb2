"""Stop name lookups from the catalog, where each group lists stops and each stop lists ids.

A stop's primary id is the first in its list. ``groups`` has the ``stop_groups`` table schema.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.sources.messages import FEEDS


def explode_stop_ids(groups: DataFrame) -> DataFrame:
    """Return one row per ``stop_id`` occurrence, with its group's columns and ``is_first``."""
    group_cols = [name for name in groups.columns if name != "stops"]
    return (
        groups.select(*group_cols, F.explode("stops.gtfs_ids").alias("ids"))
        .select(*group_cols, F.posexplode("ids").alias("place", "stop_id"))
        .where("stop_id IS NOT NULL")
        .selectExpr(*group_cols, "stop_id", "place = 0 AS is_first")
    )


def build_stop_name_lookup(groups: DataFrame, all_ids: bool = False) -> DataFrame:
    """Build the ``(stop_name, station_id)`` lookup, without deduplicating repeated ids."""
    ids = explode_stop_ids(groups)
    selected_ids = ids if all_ids else ids.where("is_first")
    return selected_ids.selectExpr("full_name AS stop_name", "stop_id AS station_id")


def get_primary_groups(groups: DataFrame, all_ids: bool = False) -> DataFrame:
    """Return the lowest ``group_no`` for each ``stop_id``, with that group's ``stop_name``."""
    ids = explode_stop_ids(groups)
    return (
        (ids if all_ids else ids.where("is_first"))
        .groupBy("stop_id")
        .agg(
            F.min("group_no").alias("group_no"),
            F.min_by("full_name", "group_no").alias("stop_name"),
        )
    )


def audit_names(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Find last stops in either feed not listed exactly once by :func:`build_stop_name_lookup`."""
    observed_counts = (
        observations.where("last_stop_id IS NOT NULL")
        .groupBy(F.col("last_stop_id").alias("stop_id"))
        .agg(
            *[F.count_if(F.col("feed") == feed).alias(f"{feed}_rows") for feed in FEEDS]
        )
    )
    catalog_counts = (
        explode_stop_ids(groups)
        .groupBy("stop_id")
        .agg(F.count_if("is_first").alias("entries"))
    )
    problem = (
        F.when(F.col("entries").isNull(), "unlisted")
        .when(F.col("entries") == 0, "later_id_only")
        .when(F.col("entries") > 1, "listed_repeatedly")
    )
    return (
        observed_counts.join(catalog_counts, "stop_id", "left")
        .select(
            "stop_id",
            problem.alias("problem"),
            F.coalesce("entries", F.lit(0)).alias("first_id_entries"),
            *[f"{feed}_rows" for feed in FEEDS],
        )
        .where("problem IS NOT NULL")
    )


def get_edition_names(groups: DataFrame) -> DataFrame:
    """Return the minimum name per ``station_id`` among the groups that list it as a primary id."""
    return (
        build_stop_name_lookup(groups)
        .groupBy("station_id")
        .agg(F.min("stop_name").alias("stop_name"))
    )


def merge_edition(lookup: DataFrame, edition: DataFrame) -> DataFrame:
    """Upsert one :func:`get_edition_names` result into another, recording each id's ``change``.

    Ids missing from the new edition keep their names, so historical reports still resolve.
    """
    old = lookup.selectExpr(
        "station_id", "stop_name AS previous_name", "true AS in_old"
    )
    new = edition.selectExpr("station_id", "stop_name", "true AS in_new")
    change_type = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "retired")
        .when(F.col("stop_name").eqNullSafe(F.col("previous_name")), "unchanged")
        .otherwise("renamed")
    )
    return old.join(new, "station_id", "full").select(
        "station_id",
        F.expr("if(in_new, stop_name, previous_name)").alias("stop_name"),
        "previous_name",
        change_type.alias("change"),
    )
