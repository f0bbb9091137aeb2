"""Cluster stops by their hourly bus bunching profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import utc_hour
from bunchwatch.session import materialize

NUM_CLUSTERS = 4

# A fit is accepted if it leaves at most this fraction of the profiles' variance unexplained.
ACCEPTED_SPREAD = 0.9

_HOURS = range(24)
_MAX_ATTEMPTS = 10


def build_hourly_profiles(pair_counts: DataFrame) -> DataFrame:
    """Return each stop's two-vehicle ``pair_count`` and ``profile`` (share of pairs by UTC hour)."""
    shares_sql = f"transform(sequence(0, {_HOURS[-1]}), hour -> coalesce(hours[hour], 0) / pair_count)"
    return (
        pair_counts.where("two_vehicle_pairs > 0")
        .groupBy("stop_id", utc_hour("observed_at").alias("hour"))
        .agg(F.sum("two_vehicle_pairs").alias("pairs"))
        .groupBy("stop_id")
        .agg(
            F.sum("pairs").alias("pair_count"),
            F.map_from_entries(F.collect_list(F.struct("hour", "pairs"))).alias(
                "hours"
            ),
        )
        .selectExpr("stop_id", "pair_count", f"{shares_sql} AS profile")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster`` column, capping ``num_clusters`` at the distinct profile count.

    Fitting is retried if k-means converges to a poor local optimum or leaves a cluster empty.
    """
    profiles = materialize(profiles)
    features = array_to_vector(F.col("profile")).alias("features")
    distinct_profiles = materialize(
        profiles.groupBy("profile")
        .count()
        .sortWithinPartitions("profile")
        .select("*", features)
    )
    sum_squares_sql = " + ".join(
        f"sum(count * pow(profile[{hour}], 2)) - pow(sum(count * profile[{hour}]), 2) / sum(count)"
        for hour in _HOURS
    )
    num_distinct, total_sum_squares = distinct_profiles.selectExpr(
        "count(*)", sum_squares_sql
    ).first()
    num_clusters = min(num_clusters, num_distinct)
    if num_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        return num_empty, model.summary.trainingCost

    kmeans = KMeans(
        k=num_clusters, weightCol="count", predictionCol="cluster", maxIter=300, tol=0.0
    )
    models = []
    for attempt in range(_MAX_ATTEMPTS):
        # Random init picks distinct profiles, which helps when k-means|| finds too few centres.
        init_mode = "random" if attempt % 2 else "k-means||"
        models.append(
            kmeans.setSeed(seed + attempt).setInitMode(init_mode).fit(distinct_profiles)
        )
        if evaluate_model(models[-1]) <= (0, ACCEPTED_SPREAD * total_sum_squares):
            break
    return (
        min(models, key=evaluate_model)
        .transform(profiles.select("*", features))
        .drop("features")
    )
