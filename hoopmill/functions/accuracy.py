"""Aggregate regression metrics. Rows with a null label or prediction are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, var_pop, when


def r2_score(label: Column, prediction: Column) -> Column:
    """Compute R-squared, or null for fewer than two rows.

    For a constant label, the score is 1 if every prediction is exact and 0 otherwise.
    """
    error = prediction - label
    valid_label = when(error.isNotNull(), label)
    mse = avg(error * error)
    return (
        when(count(error) < 2, lit(None))
        .when(
            F.min(valid_label) == F.max(valid_label),
            (F.max(F.abs(error)) == 0).cast("double"),
        )
        .otherwise(1 - try_divide(mse, var_pop(valid_label)))
    )


def mean_absolute_error(label: Column, prediction: Column) -> Column:
    """Compute the mean absolute error, or null if there are no rows."""
    return avg(F.abs(prediction - label))


def accuracy_metrics(
    prediction_col: str = "impact_pred", label_col: str = "player_impact"
) -> list[Column]:
    """Return the ``n_rows``, ``r2`` and ``mae`` aggregates for a prediction column."""
    predicted = col(prediction_col)
    actual = col(label_col)
    return [
        count(predicted - actual).alias("n_rows"),
        r2_score(actual, predicted).alias("r2"),
        mean_absolute_error(actual, predicted).alias("mae"),
    ]
