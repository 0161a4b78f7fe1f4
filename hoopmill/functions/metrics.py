"""The three derived box-score metrics. Terms are summed left to right in double precision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from hoopmill.functions.columns import null_to_zero, get_statistic

# The share of free throws that end a possession, and the weight of a point in a player's impact.
FREE_THROW_WEIGHT = 0.44
POINT_WEIGHT = 0.5

# Key prefixes for team totals and player statistics.
TEAM_PREFIX = "tot_s"
PLAYER_PREFIX = "s"

METRICS = ("possessions", "off_efficiency", "player_impact")


def possessions(df: DataFrame) -> Column:
    """Estimate possessions from team totals for team rows, and from player statistics otherwise."""

    def estimate(prefix: str) -> Column:
        return (
            get_statistic(df, f"{prefix}FieldGoalsAttempted")
            + FREE_THROW_WEIGHT * get_statistic(df, f"{prefix}FreeThrowsAttempted")
            - get_statistic(df, f"{prefix}ReboundsOffensive")
            + get_statistic(df, f"{prefix}Turnovers")
        )

    has_totals = get_statistic(df, "tot_sFieldGoalsAttempted").isNotNull()
    return when(has_totals, estimate(TEAM_PREFIX)).otherwise(estimate(PLAYER_PREFIX))


def points(df: DataFrame) -> Column:
    """Return team points for team rows, and player points otherwise."""
    return coalesce(get_statistic(df, "tot_sPoints"), get_statistic(df, "sPoints"))


def player_impact(df: DataFrame) -> Column:
    """Compute a weighted sum of player statistics. Points are required; other nulls count as 0."""
    return (
        null_to_zero(get_statistic(df, "sPlusMinusPoints"))
        + POINT_WEIGHT * get_statistic(df, "sPoints")
        + null_to_zero(get_statistic(df, "sReboundsTotal"))
        + null_to_zero(get_statistic(df, "sAssists"))
        - null_to_zero(get_statistic(df, "sTurnovers"))
    )


def is_rated(df: DataFrame) -> Column:
    """Return true for rows that have an impact score and whose name is not a team-total key."""
    name = col("name")
    return get_statistic(df, "sPoints").isNotNull() & (
        name.isNull() | ~name.contains(TEAM_PREFIX)
    )
