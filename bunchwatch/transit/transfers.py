"""Transfers from regional buses to city buses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import HOUR, SECOND
from bunchwatch.operators.joins import broadcast_if_small
from bunchwatch.operators.timeline import earliest_following, assign_time_slots
from bunchwatch.session import materialize
from bunchwatch.transit.stops import get_primary_groups
from bunchwatch.transit.visits import VISIT_KEYS

MAX_WAIT_S = 1800

_SLOT = 2 * HOUR


def find_next_city_bus(
    regional_visits: DataFrame,
    city_visits: DataFrame,
    stop_groups: DataFrame,
    max_wait_s: int = MAX_WAIT_S,
) -> DataFrame:
    """Find the next city bus for each regional visit to a stop group served by city buses.

    This is a forward as-of join on the catalog stop group, so the two buses may use different
    platforms. The city columns are null if no bus arrives within ``max_wait_s``. Ties on arrival
    time are broken by the lowest ``bus_number``.
    """
    max_wait_us = max_wait_s * SECOND
    group_lookup = broadcast_if_small(
        materialize(
            get_primary_groups(stop_groups, all_ids=True).select("stop_id", "group_no")
        )
    )
    arrival_us = F.unix_micros("arrived_at").alias("at")
    city_arrivals = materialize(
        city_visits.join(group_lookup, "stop_id")
        .groupBy("group_no", arrival_us)
        .agg(F.min("bus_number").alias("line"))
        .select("group_no", "at", F.struct("at", "line").alias("city"))
    )
    served_groups = broadcast_if_small(
        materialize(city_arrivals.select("group_no").distinct())
    )
    regional_arrivals = (
        regional_visits.join(group_lookup, "stop_id")
        .join(served_groups, "group_no", "left_semi")
        .select(*VISIT_KEYS, "group_no", "arrived_at", arrival_us)
    )
    next_city_bus = earliest_following("city", ["group_no"])
    return (
        assign_time_slots(regional_arrivals, _SLOT)
        .unionByName(
            assign_time_slots(city_arrivals, _SLOT, earlier=max_wait_us),
            allowMissingColumns=True,
        )
        .withColumn(
            "next",
            F.when(next_city_bus["at"] - F.col("at") <= max_wait_us, next_city_bus),
        )
        .where("city IS NULL")
        .select(
            *VISIT_KEYS,
            "group_no",
            "arrived_at",
            F.timestamp_micros("next.at").alias("city_arrived_at"),
            F.col("next.line").alias("city_line"),
        )
        .withColumnRenamed("bus_number", "regbus_number")
    )
