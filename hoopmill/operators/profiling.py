"""Data profiling for the box-score archive: size, growth and feature distributions.

Exact medians and distribution distances are computed from value counts. Box-score values have low
cardinality, so shuffles stay small and no task ever holds a season's raw values.
"""

import itertools
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    to_date,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from hoopmill.functions.columns import null_to_zero, quoted
from hoopmill.functions.metrics import METRICS, is_rated
from hoopmill.ml.features import DERIVED_FEATURES, LABEL, build_training_matrix
from hoopmill.ml.scaler import Scaler
from hoopmill.operators.joins import look_up
from hoopmill.operators.lines import (
    LINE_KEY,
    TEAM_ROW_POS,
    get_player_statistic_names,
    get_rated_lines,
)
from hoopmill.operators.sequences import with_running_aggregates, sum_before
from hoopmill.runtime import cached, materialize, create_small_df

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_SEASON_FEATURE_KEY = ["season", "feature"]


def dataset_summary(box_scores: DataFrame) -> DataFrame:
    """Count total and distinct rows, matches and teams, per season and for the whole table."""
    team_match_counts = (
        box_scores.groupBy(
            coalesce("season", lit("unknown")).alias("season"),
            *LINE_KEY,
            "team",
            is_rated(box_scores).alias("is_rated"),
        )
        .count()
        .groupBy("season", "match_id", "team")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_distinct_rows"),
            count_if(col("row_pos") == TEAM_ROW_POS).alias("n_team_rows"),
            count_if("is_rated").alias("n_rated_rows"),
        )
    )
    agg_exprs = [
        *(
            null_to_zero(F.sum(name)).alias(name)
            for name in team_match_counts.columns
            if name.startswith("n_")
        ),
        count_distinct("match_id").alias("n_matches"),
        count_distinct("team").alias("n_teams"),
    ]
    per_season = (
        team_match_counts.groupBy("season")
        .agg(*agg_exprs)
        .select(lit("season").alias("scope"), "*")
    )
    overall = team_match_counts.agg(
        lit("all").alias("scope"), lit("all").alias("season"), *agg_exprs
    )
    return per_season.unionByName(overall)


def archive_growth(box_scores: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct matches and players per load month, and cumulatively.

    Each month has two HyperLogLog sketches, with about 0.8% relative error at 14 bits. The running
    totals merge these sketches, so the unpartitioned window only processes one row per month.
    """
    id_cols = {"matches": "match_id", "players": "player_id"}

    def build_sketch(source: str) -> Column:
        hashed = when(col(source).isNotNull(), xxhash64(source))
        return hll_sketch_agg(hashed, sketch_bits)

    monthly_sketches = box_scores.groupBy(
        trunc(to_date("loaded_at"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_rows"),
        *(build_sketch(source).alias(name) for name, source in id_cols.items()),
    )
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_sketches.select(
        "month_start",
        "n_rows",
        *(hll_sketch_estimate(name).alias(f"n_{name}") for name in id_cols),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"total_{name}"
            )
            for name in id_cols
        ),
    )


def metric_quantiles(box_scores: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute approximate percentiles of impact and efficiency per season and team.

    The relative rank error is ``1 / accuracy``.
    """
    group_cols = ["season", "team"]
    metrics = ["player_impact", "off_efficiency"]
    percentiles = percentile_approx("value", list(QUANTILES.values()), accuracy)
    return (
        get_rated_lines(box_scores, *group_cols, *metrics)
        .unpivot(group_cols, metrics, "metric", "value")
        .dropna()
        .groupBy(*group_cols, "metric")
        .agg(
            F.count("*").alias("n_values"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def feature_profile(box_scores: DataFrame) -> DataFrame:
    """Profile each player statistic and metric per season.

    Returns the value and null counts, min, max, mean, standard deviation and exact median.
    """
    features = [*get_player_statistic_names(box_scores), *METRICS]
    value_counts = _count_values(
        get_rated_lines(box_scores, "season", *features), features
    )
    value, count = col("value"), col("count")
    n_values = F.sum(when(value.isNotNull(), count).otherwise(0))
    summary_stats = value_counts.groupBy(*_SEASON_FEATURE_KEY).agg(
        n_values.alias("n_values"),
        (F.sum(count) - n_values).alias("n_missing"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        try_divide(F.sum(value * count), n_values).alias("mean_value"),
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(when(null_to_zero("n_below") <= rank, value))

    non_null_counts = value_counts.filter(value.isNotNull())
    ranked = with_running_aggregates(
        non_null_counts, _SEASON_FEATURE_KEY, ["value"], n_below=sum_before(count)
    )
    median_rank = (col("n_values") - 1) / 2
    distribution_stats = (
        look_up(ranked, summary_stats, _SEASON_FEATURE_KEY)
        .groupBy(*_SEASON_FEATURE_KEY)
        .agg(
            sqrt(F.sum(count * (value - col("mean_value")) ** 2) / F.sum(count)).alias(
                "sd_value"
            ),
            (
                (
                    get_value_at_rank(floor(median_rank))
                    + get_value_at_rank(ceil(median_rank))
                )
                / 2
            ).alias("median_value"),
        )
    )
    return summary_stats.join(distribution_stats, _SEASON_FEATURE_KEY, "left")


def feature_drift(box_scores: DataFrame, drift_threshold: float = 0.1) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance from the previous season."""
    features = [*get_player_statistic_names(box_scores), *DERIVED_FEATURES]
    value_counts = _count_values(
        build_training_matrix(box_scores, "season", features=features), features
    )
    season_sizes = (
        value_counts.filter(col("feature") == features[0])
        .groupBy("season")
        .sum("count")
    )
    comparisons = [
        {
            "season": season,
            "previous_season": previous,
            "n_rows": n,
            "n_previous": m,
            "of": source_season,
        }
        for (previous, m), (season, n) in itertools.pairwise(
            sorted(season_sizes.collect())
        )
        for source_season in (season, previous)
    ]
    schema = "season string, previous_season string, n_rows bigint, n_previous bigint, of string"
    group_cols = ["season", "feature", "previous_season", "n_rows", "n_previous"]

    def count_in_season(season_col: str) -> Column:
        return F.sum(when(col("of") == col(season_col), col("count")).otherwise(0))

    paired_counts = (
        value_counts.withColumnRenamed("season", "of")
        .join(create_small_df(box_scores.sparkSession, comparisons, schema), "of")
        .groupBy(*group_cols, "value")
        .agg(
            count_in_season("season").alias("now"),
            count_in_season("previous_season").alias("then"),
        )
    )
    cumulative_counts = with_running_aggregates(
        paired_counts,
        _SEASON_FEATURE_KEY,
        ["value"],
        **{
            f"below_{name}": sum_before(col(name).cast("double"))
            for name in ("now", "then")
        },
    )
    # Both empirical CDFs reach 1 at the last value, so counts strictly below each value are enough
    # to find the maximum difference.
    n = col("n_rows").cast("double")
    m = col("n_previous").cast("double")
    cdf_diff = F.abs(null_to_zero("below_now") * m - null_to_zero("below_then") * n) / (
        n * m
    )
    distances = cumulative_counts.groupBy(*group_cols).agg(
        F.max(cdf_diff).alias("distance")
    )
    return distances.withColumn("drifted", col("distance") > drift_threshold)


def feature_correlations(box_scores: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and label; null if one is constant."""
    features = [*get_player_statistic_names(box_scores), *DERIVED_FEATURES]
    columns = sorted([*features, LABEL])
    with cached(
        build_training_matrix(box_scores, features=features).drop(*LINE_KEY)
    ) as training_df:
        scaler = Scaler.fit(training_df, columns)
        non_constant_cols = [
            name for name in columns if scaler.n_rows and name not in scaler.constant
        ]
        correlations = {}
        if non_constant_cols:
            vectors = training_df.select(
                array_to_vector(scaler.vector(training_df, non_constant_cols)).alias(
                    "values"
                )
            )
            matrix = (
                Correlation.corr(vectors, "values").first()[0].toArray().clip(-1, 1)
            )
            correlations = dict(
                zip(
                    itertools.product(non_constant_cols, non_constant_cols),
                    matrix.ravel().tolist(),
                )
            )
    pairs = [
        {
            "feature_a": a,
            "feature_b": b,
            "n_rows": scaler.n_rows,
            "correlation": correlations.get((a, b)),
        }
        for a, b in itertools.combinations(columns, 2)
    ]
    schema = "feature_a string, feature_b string, n_rows bigint, correlation double"
    return create_small_df(box_scores.sparkSession, pairs, schema)


def _count_values(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value, including null, per season and feature."""
    exploded_values = posexplode(array(*map(quoted, features))).alias("place", "value")
    return materialize(
        lines.filter(col("season").isNotNull())
        .select("season", exploded_values)
        .groupBy("season", "place", "value")
        .count()
        .select(
            "season",
            lit(list(features))[col("place")].alias("feature"),
            "value",
            "count",
        )
    )
