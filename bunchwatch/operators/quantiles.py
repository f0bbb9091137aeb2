"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory.
Here a coarse histogram locates the bin containing each target rank, and only those bins are sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunchwatch.session import materialize

# Maps a group's size to the 1-based ranks whose values are averaged.
Quantile = Callable[[Column], list[Column]]


def median(size: Column) -> list[Column]:
    """Return the two middle ranks, which are equal when ``size`` is odd."""
    return [F.shiftright(size + 1, 1), F.shiftright(size, 1) + 1]


def percentile(percent: int) -> Quantile:
    """Build a nearest-rank quantile: the smallest value with at least ``percent`` % at or below it."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must lie in 1..100, got {percent}")
    return lambda size: [F.call_function("div", size * percent + 99, F.lit(100))]


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    *extra_aggs: Column,
    weight: str | None = None,
) -> DataFrame:
    """Materialize the total ``weight`` and any ``extra_aggs`` per group and distinct ``value``.

    Each row has weight 1 unless a ``weight`` column is given.
    """
    value = F.col(value) if isinstance(value, str) else value
    total_weight = F.sum(weight) if weight else F.count("*")
    return materialize(
        df.groupBy(*keys, value.alias("value")).agg(
            total_weight.alias("weight"), *extra_aggs
        )
    )


def exact_quantiles(
    value_weights: DataFrame,
    keys: Sequence[str],
    bin_width: float,
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    """Return one row per :func:`histogram` group with its ``size`` and each quantile as a double.

    Keys must not be null; null values are ignored. ``bin_width`` affects only how the work is
    partitioned: a task sorts either the bins of one group or the distinct values of one bin.
    """
    binned = value_weights.where("value IS NOT NULL").select(
        *keys, "value", "weight", F.rint(F.col("value") / bin_width).alias("bin")
    )
    target_ranks = {
        name: quantile(F.col("size")) for name, quantile in quantiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (rank > F.col("below")) & (rank <= F.col("below") + F.col("weight"))

    group_window = Window.partitionBy(*keys)
    target_bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "below", F.sum("weight").over(group_window.orderBy("bin")) - F.col("weight")
        )
        .withColumn("size", F.sum("weight").over(group_window))
        .where(
            reduce(
                or_,
                [
                    contains_rank(rank)
                    for ranks in target_ranks.values()
                    for rank in ranks
                ],
            )
        )
        .drop("weight")
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*keys, "bin").orderBy("value")
    )
    ranked = binned.join(target_bins, [*keys, "bin"]).withColumn(
        "below", F.col("below") + cumulative_weight - F.col("weight")
    )

    def average_at_ranks(ranks: list[Column]) -> Column:
        values = [F.max(F.when(contains_rank(rank), F.col("value"))) for rank in ranks]
        return reduce(add, [value / len(values) for value in values])

    return ranked.groupBy(*keys, "size").agg(
        *[average_at_ranks(target_ranks[name]).alias(name) for name in target_ranks]
    )
