"""Player modeling jobs: next-match forecasting and playing-style clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hoopmill.jobs.workspace import Workspace
from hoopmill.ml.forecast import fit_forecaster, build_forecast_examples
from hoopmill.ml.model import new_run_id
from hoopmill.ml.profiles import CENTRE_SCHEMA, find_archetypes, build_season_profiles
from hoopmill.ml.scaler import SCALING_SCHEMA
from hoopmill.runtime import materialize, create_small_df


def forecast_latest_season(
    box_scores: DataFrame, workspace: Workspace, run_id: str | None = None
) -> DataFrame:
    """Train on earlier seasons and return the latest season's rows with ``impact_forecast``.

    The fitted ``PipelineModel`` is saved to ``forecasters/<run_id>``.
    """
    examples = materialize(build_forecast_examples(box_scores))
    first_season, latest_season = examples.agg(F.min("season"), F.max("season")).first()
    if first_season == latest_season:
        return examples.filter(lit(False)).withColumn("impact_forecast", lit(0.0))
    forecaster = fit_forecaster(examples.filter(col("season") < latest_season))
    forecaster.save(workspace.path(f"forecasters/{run_id or new_run_id()}"))
    return forecaster.transform(examples.filter(col("season") == latest_season))


def cluster_player_archetypes(
    box_scores: DataFrame, workspace: Workspace, n_clusters: int = 4
) -> DataFrame:
    """Cluster player seasons by playing style, and store the centroids and scaler parameters."""
    profiles, scaler = build_season_profiles(box_scores)
    archetypes = find_archetypes(profiles, n_clusters)
    centroids = create_small_df(workspace.spark, archetypes.centres, CENTRE_SCHEMA)
    scaler_params = create_small_df(workspace.spark, scaler.records(), SCALING_SCHEMA)
    workspace.table("archetype_centres", "archetype").replace(centroids)
    workspace.table("archetype_scaling", "feature").replace(scaler_params)
    return archetypes.members
