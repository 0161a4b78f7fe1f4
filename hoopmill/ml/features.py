"""Feature selection and training data preparation for the impact model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopmill.functions.columns import numeric_columns, null_to_zero, quoted
from hoopmill.functions.metrics import PLAYER_PREFIX, TEAM_PREFIX
from hoopmill.operators.lines import get_rated_lines, with_metrics

LABEL = "player_impact"
DERIVED_FEATURES = ["off_efficiency", "possessions"]


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the numeric player and team stat columns in schema order, then any derived features."""
    numeric_cols = numeric_columns(df)
    stat_cols = [
        name for name in numeric_cols if name.startswith((PLAYER_PREFIX, TEAM_PREFIX))
    ]
    return stat_cols + [name for name in DERIVED_FEATURES if name in numeric_cols]


def fill_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double and fill missing values with 0."""
    return df.withColumns(
        {name: null_to_zero(quoted(name).cast("double")) for name in columns}
    )


def build_training_matrix(
    box_scores: DataFrame, *context_cols: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per rated stat line, with its key, ``context_cols``, features and label.

    Metrics are derived before missing values are filled. The label is a linear function of five
    features, so a high score shows that a model learned the formula, not that it can forecast.
    """
    features = (
        get_feature_names(with_metrics(box_scores)) if features is None else features
    )
    return fill_with_zero(
        get_rated_lines(box_scores, *context_cols, *features, LABEL), features
    )
