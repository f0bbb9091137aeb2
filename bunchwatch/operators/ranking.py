"""Top-k lists, previews and full rankings that never sort a whole table in one task."""

from collections.abc import Sequence
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunchwatch.session import materialize, estimate_num_tasks

Order = Sequence[Column | str]

# Rows are counted per hash bucket. A bucket is skewed above twice the median plus _CROWD rows.
_BUCKETS, _CROWD = 4096, 1000


def top_n_rows(
    df: DataFrame, order_by: Order, n: int, rank_col: str, offset: int = 0
) -> DataFrame:
    """Return ``n`` rows sorted by ``order_by``, skipping the first ``offset`` and ranking from 1.

    Each task keeps only its top ``offset + n`` rows, which bounds the input to the ranking window.
    """
    top_rows = df.orderBy(*order_by).offset(offset).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark applies the limit before the shuffle as well, so a group's task receives at most ``k``
    rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group, sorted by ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def first_per_group_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Order, rows_per_task: int = 150_000
) -> DataFrame:
    """Like :func:`first_per_group`, for wide rows. Output is range-partitioned, sorted by ``keys``.

    Rows are shuffled and sorted once, in partitions small enough to avoid spilling. Only skewed
    groups are deduplicated first, so that none overloads a task. ``df`` is scanned several times.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(_BUCKETS)
    )
    if skewed_buckets := [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > 2 * median_size + _CROWD
    ]:
        deduplicated = first_per_group(
            df.where(bucket.isin(skewed_buckets)), keys, order_by
        )
        df = df.where(~bucket.isin(skewed_buckets)).unionByName(deduplicated)
    num_partitions = estimate_num_tasks(
        df.sparkSession, sum(bucket_sizes.values()), rows_per_task
    )
    return first_per_group(df.repartitionByRange(num_partitions, *keys), keys, order_by)


def rank_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str
) -> DataFrame:
    """Assign 1-based row numbers within each group, for groups of any size.

    Rows are range-partitioned, numbered within each partition, and then offset by the group's row
    count in the preceding partitions. Checkpointing keeps the sampled range boundaries stable.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .count()
        .select(*keys, "_range", (running_count - F.col("count")).alias("_offset"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *df.columns, (F.col("_offset") + local_rank).alias(rank_col)
    )
