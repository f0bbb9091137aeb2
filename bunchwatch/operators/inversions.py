"""Count pairs of strictly nested intervals without enumerating them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bunchwatch.operators.timeline import (
    is_original_row,
    assign_time_slots,
    slot_window,
)


def count_inversions(
    intervals: DataFrame, keys: Sequence[str], slot_length: int
) -> DataFrame:
    """Per key, count the ``intervals`` and the ``inversions`` among them.

    Intervals run from ``at`` to a later ``until``, in microseconds. An inversion is a pair in
    which one interval starts strictly earlier and ends strictly later than the other.

    Each interval is replicated to the slots it spans, and end times are ranked within each slot.
    The larger of two ranks has a 1 in the most significant bit where they differ, so a running
    count per bit, partitioned by all higher bits, counts each inversion exactly once. This takes
    O(n log n) steps for a slot of n intervals.
    """
    weighted = intervals.groupBy(*keys, "at", "until").agg(F.count("*").alias("weight"))
    ranked = (
        assign_time_slots(weighted, slot_length, later=F.col("until") - F.col("at"))
        .withColumn("rank", F.dense_rank().over(slot_window(keys, "until")) - 1)
        .withColumn(
            "bits",
            F.length(F.bin(F.max("rank").over(Window.partitionBy("slot", *keys)))),
        )
    )
    rank_bits = ranked.withColumn(
        "bit", F.explode(F.expr("sequence(0, bits - 1)"))
    ).withColumns(
        {
            "higher_bits": F.expr("shiftright(rank, bit + 1)"),
            "digit": F.expr("getbit(rank, bit)"),
        }
    )
    preceding_window = slot_window([*keys, "bit", "higher_bits"]).rangeBetween(
        Window.unboundedPreceding, -1
    )
    enclosing_count = F.sum(F.col("weight") * F.col("digit")).over(preceding_window)
    return (
        rank_bits.withColumn("enclosing", F.coalesce(enclosing_count, F.lit(0)))
        .where(is_original_row(slot_length))
        .groupBy(*keys)
        .agg(
            F.sum(F.when(F.col("bit") == 0, F.col("weight"))).alias("intervals"),
            F.sum(F.expr("(1 - digit) * weight * enclosing")).alias("inversions"),
        )
    )
