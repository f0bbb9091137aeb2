"""Many-to-many joins that use salting to balance work under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunchwatch.operators.columns import all_not_null
from bunchwatch.session import materialize, get_shuffle_partitions

# Target rows per salt bucket on each side of a skewed key.
TILE_ROWS = 300

# Maximum row count for broadcasting a DataFrame with a few narrow columns.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if within ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], matched_only: bool = True
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` per key, by default only for keys on both sides."""
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).unionByName(
        right.select(*keys, F.lit(False).alias("is_left"))
    )
    key_counts = (
        tagged_keys.where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.count_if("is_left").alias("left_rows"),
            F.count_if(~F.col("is_left")).alias("right_rows"),
        )
    )
    return (
        key_counts.where("left_rows > 0 AND right_rows > 0")
        if matched_only
        else key_counts
    )


def compute_salt_counts(key_counts: DataFrame, tile_rows: int) -> DataFrame:
    """Derive salt counts (``left_stripes``, ``right_stripes``) from :func:`count_rows_per_key`."""
    # More salts than this would increase replication without adding parallelism.
    max_salts = 2 * get_shuffle_partitions(key_counts.sparkSession)
    salt_counts = {
        f"{side}_stripes": F.expr(
            f"least(greatest(ceil({side}_rows / {tile_rows}), 1), {max_salts})"
        )
        for side in ("left", "right")
    }
    return key_counts.withColumns(salt_counts).drop("left_rows", "right_rows")


def assign_salt(side: str, row_id: Column | str) -> Column:
    """Hash ``row_id`` to a single salt value for the row's own ``side`` of the join."""
    return F.pmod(F.xxhash64(row_id), F.col(f"{side}_stripes"))


def explode_salts(side: str) -> Column:
    """Replicate the row for each salt value of ``side``, the opposite side of the join."""
    return F.explode(F.expr(f"sequence(0, {side}_stripes - 1)"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Perform an inner equi-join, salting skewed keys on both sides.

    Adaptive query execution (AQE) detects skew by input size, so it misses keys whose modest input
    produces a huge output. Rows are counted per key first, unless ``key_counts`` from
    :func:`count_rows_per_key` is given. Each row of a skewed key gets one salt for its own side
    and is replicated for every salt of the other, so each match is produced exactly once. All
    other keys use a regular join.
    """
    keys = list(keys)
    key_counts = (
        count_rows_per_key(left, right, keys) if key_counts is None else key_counts
    )
    match_count = F.col("left_rows").cast("double") * F.col("right_rows")
    skewed_keys = materialize(
        compute_salt_counts(key_counts.where(match_count > tile_rows**2), tile_rows)
    )
    if skewed_keys.isEmpty():
        return left.join(right, keys)

    skewed_keys = broadcast_if_small(skewed_keys)
    unsalted_matches = left.join(skewed_keys, keys, "anti").join(
        right.join(skewed_keys, keys, "anti"), keys
    )
    salted_keys = [*keys, "left_stripe", "right_stripe"]
    salted_matches = _salt_and_repartition(
        left.join(skewed_keys, keys), salted_keys, own="left", other="right"
    ).join(
        _salt_and_repartition(
            right.join(skewed_keys, keys), salted_keys, own="right", other="left"
        ),
        salted_keys,
    )
    return unsalted_matches.unionByName(
        salted_matches.drop("left_stripe", "right_stripe")
    )


def join_totals(
    df: DataFrame,
    totals: DataFrame,
    key: str,
    count_col: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join rows to their materialized group ``totals``, where ``count_col`` is the group size.

    Large groups are salted because AQE cannot split them when the other side is an aggregate.
    """
    key_counts = totals.selectExpr(key, f"{count_col} AS left_rows", "1 AS right_rows")
    return salted_join(df, totals, [key], key_counts, tile_rows)


def _salt_and_repartition(
    df: DataFrame, salted_keys: list[str], own: str, other: str
) -> DataFrame:
    # Salting by row ID spreads out duplicate rows, which a content hash would keep together.
    # Checkpoint the salts so that a retried task cannot assign different ones.
    salted = df.withColumn(
        f"{own}_stripe", assign_salt(own, F.monotonically_increasing_id())
    )
    return (
        materialize(salted)
        .withColumn(f"{other}_stripe", explode_salts(other))
        .drop("left_stripes", "right_stripes")
        .repartition(get_shuffle_partitions(df.sparkSession), *salted_keys)
        # Size estimates ignore the replication, so force a sort-merge join to prevent a broadcast.
        .hint("merge")
    )
