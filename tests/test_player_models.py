"""Tests for player similarity, archetype clustering and forecasting."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from hoopmill.jobs import player_models
from hoopmill.ml.forecast import FORECAST_FEATURES, build_forecast_examples
from hoopmill.ml.profiles import build_season_profiles
from hoopmill.operators.neighbours import nearest_neighbours
from hoopmill.plans.performance import similar_players
from hoopmill.runtime import create_small_df
from tests.builders import nth_day, make_player_row, table
from tests.comparison import assert_same_rows, records


def brute_force_neighbours(points, k):
    neighbours = []
    for point in points:
        candidates = [
            p for p in points if p["group"] == point["group"] and p is not point
        ]
        ranked = sorted(
            (
                float(np.sqrt((np.subtract(p["vector"], point["vector"]) ** 2).sum())),
                p["id"],
            )
            for p in candidates
        )
        for rank, (distance, neighbour_id) in enumerate(ranked[:k], 1):
            neighbour = {
                "rank_no": rank,
                "neighbour_id": neighbour_id,
                "distance": distance,
            }
            neighbours.append({"group": point["group"], "id": point["id"]} | neighbour)
    return neighbours


def test_neighbours_are_exact_across_cells_with_ties_and_duplicates(spark):
    rng = np.random.default_rng(8)
    groups = {
        "crowded": [*rng.integers(0, 12, (260, 3)), *[[1, 1, 1]] * 130, [500, 0, 0]],
        "few": [[0, 0, 0], [0, 0, 0], [3, 4, 0]],
        "alone": [[0, 0, 0]],
    }
    points = [
        {"group": group, "id": str(i), "vector": list(map(float, vector))}
        for group, vectors in groups.items()
        for i, vector in enumerate(vectors)
    ]
    points_df = create_small_df(
        spark, points, "group string, id string, vector array<double>"
    )
    actual = nearest_neighbours(points_df, dimensions=3, k=5, cell_size=40)
    assert_same_rows(actual, brute_force_neighbours(points, 5))


def test_similar_players_are_nearest_neighbours_within_season(spark, data_dir, archive):
    profiles, _ = build_season_profiles(archive)
    points = records(profiles.drop("n_games").toDF("group", "id", "vector"))
    vectors = np.array([point["vector"] for point in points])
    assert vectors.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert vectors.std(axis=0) == pytest.approx(1)

    actual = similar_players(spark, data_dir)
    renamed = actual.withColumnsRenamed({"season": "group", "player_id": "id"})
    assert_same_rows(renamed, brute_force_neighbours(points, 5))


def test_archetype_clusters_are_compact_and_numbered_by_size(archive, workspace):
    members = player_models.cluster_player_archetypes(archive, workspace).toPandas()
    vectors = np.stack(members["profile"])
    labels = members["archetype"].to_numpy() - 1
    centroids = np.stack([vectors[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)

    assert list(np.bincount(labels)) == sorted(np.bincount(labels), reverse=True)
    assert members["distance"].to_numpy() == pytest.approx(
        distances[range(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (members["distance"] ** 2).sum() <= 0.6 * (vectors**2).sum()
    centroid_rows = (
        workspace.table("archetype_centres").read().orderBy("archetype").collect()
    )
    assert np.array([row.centre for row in centroid_rows]) == pytest.approx(centroids)


@pytest.mark.parametrize("n_games, expected", [(4, []), (5, [(1, 0.0)] * 2)])
def test_clustering_handles_empty_input_and_identical_profiles(
    spark, workspace, n_games, expected
):
    rows = [
        make_player_row(str(n), row_pos, name, 3)
        for n in range(n_games)
        for row_pos, name in enumerate("AB")
    ]
    members = player_models.cluster_player_archetypes(
        table(spark, "box_scores", rows), workspace
    )
    assert [(row.archetype, row.distance) for row in members.collect()] == expected


def test_forecasts_beat_mean_baseline_on_holdout_season(spark, workspace):
    rng = np.random.default_rng(9)
    rows = [
        make_player_row(
            str(game),
            player,
            str(player),
            rng.normal(skill, 6),
            played_at=nth_day(game),
        )
        | {"season": "2023" if game < 20 else "2024"}
        for player, skill in enumerate(rng.normal(12, 6, 60))
        for game in range(26)
    ]
    box_scores = table(spark, "box_scores", rows)
    forecasts = player_models.forecast_latest_season(
        box_scores, workspace, "one"
    ).toPandas()

    assert len(forecasts) == 60 * 6
    error = forecasts["impact_forecast"] - forecasts["player_impact"]
    assert (error**2).mean() < 0.7 * forecasts["player_impact"].var()
    assert PipelineModel.load(workspace.path("forecasters/one")).stages
    single_season_df = box_scores.where("season = '2023'")
    assert player_models.forecast_latest_season(single_season_df, workspace).isEmpty()


def test_features_do_not_leak_between_rows_with_same_timestamp(spark):
    rows = [
        make_player_row(f"early{n}", 0, "A", 4, played_at=nth_day(n)) for n in range(5)
    ]
    rows += [
        make_player_row(f"tied{n}", 0, "A", 1_000, played_at=nth_day(9))
        for n in range(3)
    ]
    features = (
        build_forecast_examples(table(spark, "box_scores", rows))
        .select(*FORECAST_FEATURES)
        .collect()
    )
    assert len(features) == 3 and len(set(features)) == 1
    assert (
        features[0].recent_mean,
        features[0].career_mean,
        features[0].career_best,
    ) == (2, 2, 2)
