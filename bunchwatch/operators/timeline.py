"""As-of lookups and time-range aggregations that use one sorted pass instead of a join.

A timeline is a DataFrame with a column ``at`` in epoch microseconds. It is bucketed into time
slots, and windows are partitioned by key *and* slot, so even a hot key is spread over many tasks.
Candidate rows are replicated to every slot where they could match; query rows stay in their own
slot, so each gets exactly one result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bunchwatch.functions.instants import floor_to


def assign_time_slots(
    df: DataFrame, slot_length: int, earlier: int | Column = 0, later: int | Column = 0
) -> DataFrame:
    """Add ``slot``, with one row for each slot that overlaps ``[at - earlier, at + later]``.

    A slot is identified by its start time. Rows with a null timestamp are dropped.
    """
    event_time = F.col("at")
    slots = F.sequence(
        floor_to(event_time - earlier, slot_length),
        event_time + later,
        F.lit(slot_length).cast("long"),
    )
    return df.withColumn("slot", F.explode(slots))


def is_original_row(slot_length: int) -> Column:
    """Check whether a row is the original rather than a replica in a neighbouring slot."""
    return F.col("slot") == floor_to(F.col("at"), slot_length)


def slot_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Return a window partitioned by slot and ``keys``, ordered by time by default."""
    # Spark sorts fastest when the leading column has high cardinality.
    return Window.partitionBy("slot", *keys).orderBy(*(order_by or ["at"]))


def sum_within(weight: Column | str, keys: Sequence[str], max_gap: int) -> Column:
    """Sum ``weight`` per key within ``max_gap`` of the row's time, including the current row.

    This is the difference of two running sums. A sliding window frame would be recomputed for
    every row, which takes quadratic time in a dense slot.
    """

    def sum_up_to(offset: int) -> Column:
        window = slot_window(keys).rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(weight).over(window), F.lit(0))

    return sum_up_to(max_gap) - sum_up_to(-max_gap - 1)


def latest_preceding(
    value: Column | str, keys: Sequence[str], strictly: bool = False
) -> Column:
    """Return the maximum ``value`` at or before the row's time (only before, if ``strictly``).

    Values must sort by time first.
    """
    return F.max(value).over(_cumulative_window(slot_window(keys), strictly))


def earliest_following(
    value: Column | str, keys: Sequence[str], strictly: bool = False
) -> Column:
    """Return the minimum ``value`` at or after the row's time (only after, if ``strictly``).

    Values must sort by time first. The window is sorted in descending order because Spark updates
    a growing frame incrementally, but recomputes a shrinking one.
    """
    return F.min(value).over(
        _cumulative_window(slot_window(keys, F.desc("at")), strictly)
    )


def sum_event_gaps(
    events: DataFrame, keys: Sequence[str], slot_length: int
) -> DataFrame:
    """Return partial sums of inter-event gaps (``span``) and squared gaps (``squares``) per key.

    Gaps may be of any length: those within a slot are aggregated per slot, and those between slots
    are computed from each slot's first and last event.
    """
    intra_slot_gap = (F.col("at") - F.lag("at").over(slot_window(keys))).cast("double")
    inter_slot_gap = F.col("first") - F.lag("last").over(
        Window.partitionBy(*keys).orderBy("slot")
    )
    return (
        events.withColumn("slot", floor_to(F.col("at"), slot_length))
        .withColumn("gap", F.coalesce(intra_slot_gap, F.lit(0.0)))
        .groupBy("slot", *keys)
        .agg(
            *map(
                F.expr,
                ["min(at) AS first", "max(at) AS last", "sum(gap * gap) AS inside"],
            )
        )
        .withColumn("gap", F.coalesce(inter_slot_gap.cast("double"), F.lit(0.0)))
        .selectExpr(
            *keys, "last - first + gap AS span", "inside + gap * gap AS squares"
        )
    )


def _cumulative_window(window: WindowSpec, strictly: bool) -> WindowSpec:
    return window.rangeBetween(
        Window.unboundedPreceding, -1 if strictly else Window.currentRow
    )
