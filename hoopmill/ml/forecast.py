"""Forecast a player's impact before tip-off, using only that player's earlier matches."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, try_divide, when

from hoopmill.functions.columns import null_to_zero
from hoopmill.ml.features import LABEL
from hoopmill.operators.players import CAREER_ORDER, FORM_GAMES, rolling_form
from hoopmill.operators.sequences import (
    last_before,
    with_running_aggregates,
    max_before,
    sum_before,
)
from hoopmill.runtime import materialize

FORECAST_FEATURES = [
    "recent_mean",
    "career_mean",
    "shrunk_career_mean",
    "inexperience",
    "career_best",
]

# Shrinkage strength: after this many games, the career mean and the prior have equal weight.
_PRIOR_GAMES = 20


def build_forecast_examples(box_scores: DataFrame) -> DataFrame:
    """Return the stat lines that have a season and a full form window, with point-in-time features.

    To prevent leakage between a player's lines with the same tip-off time, they all use the
    features of the first one.
    """
    form = materialize(
        rolling_form(
            box_scores,
            "season",
            total_before=sum_before(col(LABEL)),
            last_played_at=max_before(col("played_at")),
        )
    )
    games_played = col("game_no") - 1
    feature_exprs = [
        col("form_before"),
        try_divide("total_before", games_played),
        col("total_before") / (games_played + _PRIOR_GAMES),
        _PRIOR_GAMES / (games_played + _PRIOR_GAMES),
        col("best_before"),
    ]
    is_first_at_tip_off = ~col("played_at").eqNullSafe(col("last_played_at"))
    pregame_features = when(
        is_first_at_tip_off,
        struct(
            *(
                null_to_zero(expr).alias(name)
                for name, expr in zip(FORECAST_FEATURES, feature_exprs)
            )
        ),
    )
    return (
        with_running_aggregates(
            form,
            ["player_id", "played_at"],
            CAREER_ORDER[1:],
            _shared=last_before(pregame_features),
        )
        .filter((col("game_no") > FORM_GAMES) & col("season").isNotNull())
        .withColumn("_known", coalesce(pregame_features, "_shared"))
        .select(*form.columns, "_known.*")
    )


def fit_forecaster(examples: DataFrame) -> PipelineModel:
    """Fit a lightly regularized linear model in a single pass. It outputs ``impact_forecast``."""
    regression = LinearRegression(
        labelCol=LABEL, predictionCol="impact_forecast", solver="normal", regParam=0.1
    )
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(examples)
