"""Cluster sessions into traffic types using k-means on altitude, speed and climb."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.models.features import SEED, feature_vector, repartition_deterministically
from skytrace.operators.medians import exact_medians
from skytrace.operators.stored import SESSION_KEY, session_rows
from skytrace.scratch import materialize

NUM_CLUSTERS = 6
PROFILE_FEATURES = ("median_alt", "median_gs", "climb_ft")


def session_profiles(flat_df: DataFrame) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` for each session with both altitude and speed readings."""
    session_df = session_rows(flat_df)
    readings = session_df.unpivot(list(SESSION_KEY), ["alt", "gs"], "field", "reading")
    grouped_medians = exact_medians(
        readings, [*SESSION_KEY, "field"], "reading"
    ).groupBy(*SESSION_KEY)
    medians = (
        grouped_medians.pivot("field", ["alt", "gs"])
        .max("median")
        .toDF(*SESSION_KEY, *PROFILE_FEATURES[:2])
    )
    alt_reading = F.struct("event_time", "alt")
    climbs = (
        session_df.dropna(subset="alt")
        .groupBy(*SESSION_KEY)
        .agg(
            F.try_subtract(F.max(alt_reading)["alt"], F.min(alt_reading)["alt"]).alias(
                "climb_ft"
            )
        )
    )
    return medians.dropna().join(climbs, list(SESSION_KEY))


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Scale features to unit variance, run k-means and add a zero-based ``cluster_id``."""
    profiles = materialize(profiles)
    count, *stddevs = profiles.agg(
        F.count("*"), *map(F.stddev_pop, PROFILE_FEATURES)
    ).first()
    if not count:
        return profiles.withColumn("cluster_id", F.lit(0))
    scaled = [
        F.zeroifnull(name) / (stddev or 1)
        for name, stddev in zip(PROFILE_FEATURES, stddevs)
    ]
    features_df = profiles.withColumn("features", feature_vector(scaled))
    kmeans = KMeans(
        k=num_clusters, maxIter=100, tol=1e-3, seed=SEED, predictionCol="cluster_id"
    )
    return (
        kmeans.fit(repartition_deterministically(features_df, *SESSION_KEY))
        .transform(features_df)
        .drop("features")
    )
