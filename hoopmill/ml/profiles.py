"""Build standardized player-season profiles and cluster them into playing-style archetypes."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    element_at,
    lit,
    sqrt,
)

from hoopmill.ml.features import build_training_matrix
from hoopmill.ml.scaler import Scaler
from hoopmill.ml.splits import SEED
from hoopmill.operators.players import MIN_GAMES
from hoopmill.runtime import materialize

PROFILE_STATISTICS = [
    "spoints",
    "sreboundstotal",
    "sassists",
    "sturnovers",
    "ssteals",
    "sthreepointersattempted",
]
CENTRE_SCHEMA = "archetype int, n_profiles bigint, centre array<double>"


@dataclass(frozen=True)
class Archetypes:
    """Profiles with their ``archetype`` and ``distance``, plus one record per cluster centroid."""

    members: DataFrame
    centres: list[dict]


def build_season_profiles(box_scores: DataFrame) -> tuple[DataFrame, Scaler]:
    """Return one row per player-season with at least ``MIN_GAMES`` games, and the fitted scaler.

    Each row has ``n_games`` and ``profile``, the z-scores of six per-game averages.
    """
    means = materialize(
        build_training_matrix(
            box_scores, "season", "player_id", features=PROFILE_STATISTICS
        )
        .dropna(subset=["season", "player_id"])
        .groupBy("season", "player_id")
        .agg(
            count("*").alias("n_games"), *(avg(s).alias(s) for s in PROFILE_STATISTICS)
        )
        .filter(col("n_games") >= MIN_GAMES)
    )
    scaler = Scaler.fit(means, PROFILE_STATISTICS)
    profile = scaler.vector(means, PROFILE_STATISTICS).alias("profile")
    return means.select("season", "player_id", "n_games", profile), scaler


def find_archetypes(
    profiles: DataFrame, n_clusters: int = 4, seed: int = SEED
) -> Archetypes:
    """Cluster the profiles with k-means and number the clusters from 1 by descending size."""
    n_distinct = len(profiles.select("profile").distinct().take(2))
    if n_distinct == 0:
        return Archetypes(
            profiles.withColumns({"archetype": lit(1), "distance": lit(0.0)}), []
        )
    if n_distinct == 1:
        clustered = profiles.withColumn("cluster", lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(k=n_clusters, seed=seed, maxIter=100, predictionCol="cluster")
        clustered = kmeans.fit(vectors).transform(vectors).drop("features")

    dims = range(len(PROFILE_STATISTICS))
    mean_profile = array(*(avg(col("profile")[dim]) for dim in dims))
    clusters = clustered.groupBy("cluster").agg(count("*"), mean_profile).collect()
    clusters.sort(key=lambda cluster: (-cluster[1], cluster[2]))

    archetype = array_position(
        lit([cluster[0] for cluster in clusters]), col("cluster")
    )
    centroid = element_at(
        array(*(lit(cluster[2]) for cluster in clusters)), col("archetype")
    )
    distance = sqrt(sum((col("profile")[dim] - centroid[dim]) ** 2 for dim in dims))
    members = clustered.withColumn("archetype", archetype.cast("int"))
    centroids = [
        {"archetype": archetype_id, "n_profiles": size, "centre": mean}
        for archetype_id, (_, size, mean) in enumerate(clusters, 1)
    ]
    return Archetypes(
        members.withColumn("distance", distance).drop("cluster"), centroids
    )
