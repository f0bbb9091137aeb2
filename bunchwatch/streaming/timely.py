"""Late-data filtering, watermarks and event-time windows for stateful streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import SECOND, WEEK, micros_between
from bunchwatch.transit.observations import filter_not_null, records_to_observations
from bunchwatch.transit.pairs import PAIRING_FIELDS

MAX_LAG_S = 600

# Tolerance for records delivered out of arrival order, for example across topic partitions.
DELIVERY_SLACK_S = 180

# Spark initializes watermarks to the Unix epoch and drops rows at or before it. The event time is
# therefore the observed time shifted forward by enough whole weeks to put even year 0 after 1970.
EVENT_TIME_COLUMN = "clock"
_EVENT_TIME_OFFSET = 103_000 * WEEK


def filter_timely(observations: DataFrame) -> DataFrame:
    """Keep observations with an arrival lag of 0 to ``MAX_LAG_S``, and the columns streams use.

    The filter depends only on each report's own timestamps, not on micro-batch boundaries.
    """
    lag = micros_between("observed_at", "received_at")
    timely = filter_not_null(observations, "observed_at").where(
        lag.between(0, MAX_LAG_S * SECOND)
    )
    return timely.select(
        "record_id", "received_at", "bus_registr_num", "delay", *PAIRING_FIELDS
    )


def timely_records(records: DataFrame) -> DataFrame:
    """Decode raw records into observations and apply :func:`filter_timely`."""
    return filter_timely(records_to_observations(records))


def with_watermark(timely: DataFrame, slack_s: int = DELIVERY_SLACK_S) -> DataFrame:
    """Add ``EVENT_TIME_COLUMN`` to timely observations and set a watermark on it.

    The watermark delay covers the maximum lag plus ``slack_s``, so nothing delivered within that
    tolerance is dropped. A vehicle whose clock runs ahead cannot advance the watermark.
    """
    event_time = F.timestamp_micros(F.unix_micros("observed_at") + _EVENT_TIME_OFFSET)
    delay = f"{MAX_LAG_S + slack_s + 1} seconds"
    return timely.withColumn(EVENT_TIME_COLUMN, event_time).withWatermark(
        EVENT_TIME_COLUMN, delay
    )


def time_window(length_s: int, slide_s: int) -> Column:
    """Return a ``window`` column of UTC-aligned sliding windows over observation time."""
    offset_s = _EVENT_TIME_OFFSET // SECOND % slide_s
    return F.window(
        EVENT_TIME_COLUMN,
        f"{length_s} seconds",
        f"{slide_s} seconds",
        f"{offset_s} seconds",
    )


def window_start() -> Column:
    """Return the start of a row's :func:`time_window` as observation time in epoch microseconds."""
    return F.unix_micros("window.start") - _EVENT_TIME_OFFSET
