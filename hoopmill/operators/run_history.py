"""Model monitoring over the training run history, such as the ``model_runs`` table.

Within an experiment, runs are ordered by ``start_time`` and then ``run_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    avg,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    row_number,
    size,
    struct,
    to_date,
    transform,
    when,
)

from hoopmill.functions import labels
from hoopmill.functions.columns import array_sum, nan_to_null, null_to_zero
from hoopmill.functions.grading import DEFAULT_THRESHOLDS, Gates
from hoopmill.functions.text import format_fixed_point
from hoopmill.operators.ranking import top_k
from hoopmill.operators.sequences import (
    with_lower_count,
    last_before,
    with_running_aggregates,
    with_row_number,
    sum_before,
)

RUN_ORDER = ["start_time", "run_id"]
_EXPERIMENT_KEY = ["experiment"]


def nullify_nan_scores(runs: DataFrame) -> DataFrame:
    """Replace NaN with null in the score columns."""
    score_cols = [
        name for name in ("train_r2", "test_r2", "mae") if name in runs.columns
    ]
    return runs.withColumns({name: nan_to_null(name) for name in score_cols})


def get_latest_runs(runs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` latest runs across all experiments, ranked newest first."""
    order_by = [desc(name) for name in RUN_ORDER]
    rank = row_number().over(Window.orderBy(*order_by)).alias("rank_no")
    latest_runs = nullify_nan_scores(runs).orderBy(*order_by).limit(k)
    return latest_runs.select(
        "run_id", rank, "experiment", "start_time", "test_r2", "mae"
    )


def run_labels(runs: DataFrame) -> DataFrame:
    """Return each run's display name and report file name."""
    launcher = col("launcher")
    start_time = col("start_time")
    label = labels.run_label(col("run_name"), launcher, start_time)
    report_label = when(~launcher.eqNullSafe(labels.SCHEDULER), label)
    report_filename = concat(labels.report_name(report_label, start_time), lit(".txt"))
    return runs.select(
        "run_id", label.alias("run_label"), report_filename.alias("report_name")
    )


def apply_quality_gates(
    runs: DataFrame, thresholds: Gates = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Evaluate each run against the quality gates that depend only on its own test score."""
    score = col("test_r2")
    return nullify_nan_scores(runs).select(
        "run_id",
        score,
        thresholds.status(score).alias("status"),
        thresholds.quality_tier(score).alias("quality_tier"),
        thresholds.drift_level(score).alias("drift_level"),
        thresholds.is_drifting(score).alias("send_alert"),
        thresholds.passed(score).alias("passed"),
    )


def drift_verdicts(
    runs: DataFrame, thresholds: Gates = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag each run's drift relative to the previous run and to the absolute threshold."""
    scores = nullify_nan_scores(
        runs.select("run_id", "experiment", "start_time", "test_r2")
    )
    previous_run = last_before(struct("run_id", "test_r2"))
    return with_running_aggregates(
        scores, _EXPERIMENT_KEY, RUN_ORDER, previous=previous_run
    ).select(
        *scores.columns,
        col("previous.run_id").alias("previous_run_id"),
        col("previous.test_r2").alias("previous_r2"),
        thresholds.has_fallen(col("test_r2"), col("previous.test_r2")).alias(
            "relative_drift"
        ),
        thresholds.is_drifting(col("test_r2")).alias("absolute_drift"),
    )


def check_current_drift(
    runs: DataFrame, thresholds: Gates = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Check whether each experiment's latest run has drifted relative to the previous run."""
    order_by = [desc(name) for name in RUN_ORDER]
    latest_two_runs = top_k(nullify_nan_scores(runs), _EXPERIMENT_KEY, order_by, 2)

    def get_value_at_rank(rank: int, name: str) -> Column:
        return F.max(when(col("rank_no") == rank, col(name)))

    run_pairs = latest_two_runs.groupBy(*_EXPERIMENT_KEY).agg(
        get_value_at_rank(1, "run_id").alias("latest_run_id"),
        get_value_at_rank(1, "test_r2").alias("latest_r2"),
        get_value_at_rank(2, "run_id").alias("previous_run_id"),
        get_value_at_rank(2, "test_r2").alias("previous_r2"),
    )
    run_counts = runs.groupBy(*_EXPERIMENT_KEY).agg(count("*").alias("n_runs"))
    has_drifted = thresholds.has_fallen(col("latest_r2"), col("previous_r2"))
    return run_counts.join(run_pairs, _EXPERIMENT_KEY).withColumn("drift", has_drifted)


def build_drift_alerts(
    runs: DataFrame, thresholds: Gates = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build an alert for each drifting run, with the experiment's last good run for rollback."""
    score = col("test_r2")
    last_good_run = last_before(when(~thresholds.is_drifting(score), col("run_id")))
    message = concat(
        lit("Model drift: test R-squared is "),
        format_fixed_point(score, 6),
        lit(f", below the threshold of {thresholds.drift_below}"),
    )
    return (
        with_running_aggregates(
            _filter_scored_runs(runs),
            _EXPERIMENT_KEY,
            RUN_ORDER,
            last_good_run_id=last_good_run,
        )
        .filter(thresholds.is_drifting(score))
        .withColumn("message", message)
    )


def drift_episodes(
    runs: DataFrame, thresholds: Gates = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group consecutive drifting runs into episodes, with each episode's recovery time.

    Uses a gaps-and-islands grouping: the runs in an episode, and the good run that ends it, share
    the same count of preceding good runs.
    """
    is_drifting = thresholds.is_drifting(col("test_r2"))
    good_run_count = sum_before((~is_drifting).cast("int"))
    first_drifting_run = F.min(when(is_drifting, struct(*RUN_ORDER)))
    episodes = (
        with_running_aggregates(
            _filter_scored_runs(runs), _EXPERIMENT_KEY, RUN_ORDER, n_good=good_run_count
        )
        .groupBy(*_EXPERIMENT_KEY, null_to_zero("n_good").alias("n_good"))
        .agg(
            first_drifting_run["run_id"].alias("first_run_id"),
            first_drifting_run["start_time"].alias("started_at"),
            count_if(is_drifting).alias("n_runs"),
            F.min("test_r2").alias("worst_r2"),
            F.max(when(~is_drifting, col("start_time"))).alias("recovered_at"),
        )
        .filter(col("n_runs") > 0)
    )
    numbered_episodes = with_row_number(
        episodes, _EXPERIMENT_KEY, ["n_good"], "episode_no"
    )
    return numbered_episodes.select(
        *_EXPERIMENT_KEY, "episode_no", *episodes.columns[2:]
    )


def asof_join_serving_runs(
    requests: DataFrame, runs: DataFrame, thresholds: Gates = DEFAULT_THRESHOLDS
) -> DataFrame:
    """As-of join each request to its experiment's latest finished, production-ready run.

    Runs and requests are unioned into one timeline to avoid joining each request to every run.
    """
    release_events = runs.filter(
        thresholds.is_ready(col("test_r2")) & col("end_time").isNotNull()
    ).select(
        "experiment",
        col("end_time").alias("at"),
        "run_id",
        struct("run_id", "test_r2", "end_time").alias("release"),
    )
    request_events = requests.select(
        "experiment", col("requested_at").alias("at"), "request_id"
    )
    timeline = release_events.unionByName(
        request_events.distinct(), allowMissingColumns=True
    )
    # Runs have a null request_id and nulls sort first, so they precede requests on timestamp ties.
    order_by = ["at", "request_id", "run_id"]
    return (
        with_running_aggregates(
            timeline, _EXPERIMENT_KEY, order_by, serving=last_before(col("release"))
        )
        .filter(col("request_id").isNotNull())
        .select(
            "request_id",
            "experiment",
            "serving.run_id",
            "serving.test_r2",
            datediff(to_date("at"), to_date("serving.end_time")).alias("age_days"),
        )
    )


def settings_leaderboard(
    runs: DataFrame, thresholds: Gates = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rank each experiment's random forest hyperparameters by best score; ties share a rank."""
    group_cols = ["experiment", "n_estimators", "max_depth"]
    hyperparam_stats = (
        nullify_nan_scores(runs)
        .dropna(subset=[*group_cols, "test_r2"])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_runs"),
            count_if(thresholds.is_ready(col("test_r2"))).alias("n_ready"),
            avg("test_r2").alias("mean_r2"),
            F.max("test_r2").alias("best_r2"),
            F.max(struct("test_r2", *RUN_ORDER))["run_id"].alias("best_run_id"),
        )
    )
    stats_with_loss = hyperparam_stats.withColumn("loss", -col("best_r2"))
    return with_lower_count(
        stats_with_loss, _EXPERIMENT_KEY, "loss", "n_better"
    ).select(
        *hyperparam_stats.columns, (col("n_better") + 1).cast("int").alias("rank_no")
    )


def importance_shift(runs: DataFrame) -> DataFrame:
    """Compute feature importance changes between consecutive runs, skipping runs without any."""
    valid_entries = F.filter(
        "importances",
        lambda e: e["feature"].isNotNull() & nan_to_null(e["weight"]).isNotNull(),
    )
    feature_names = array_distinct("entries.feature")

    def sum_weights(feature: Column) -> Column:
        return array_sum(
            F.filter("entries", lambda entry: entry["feature"] == feature)["weight"]
        )

    weights = when(
        size(feature_names) == size("entries"), map_from_entries("entries")
    ).otherwise(map_from_arrays(feature_names, transform(feature_names, sum_weights)))
    run_weights = (
        runs.withColumn("entries", valid_entries)
        .filter(size("entries") > 0)
        .select("experiment", *RUN_ORDER, weights.alias("weights"))
    )

    def diff_weights(feature: Column, old_weight: Column, new_weight: Column) -> Column:
        change = null_to_zero(new_weight) - null_to_zero(old_weight)
        return struct(
            (-F.abs(change)).alias("descending"),
            feature.alias("feature"),
            change.alias("change"),
        )

    previous_run = last_before(struct("run_id", "weights"))
    largest_change = array_min("changes")
    return (
        with_running_aggregates(
            run_weights, _EXPERIMENT_KEY, RUN_ORDER, previous=previous_run
        )
        .filter(col("previous").isNotNull())
        .withColumn(
            "changes",
            map_values(map_zip_with("previous.weights", "weights", diff_weights)),
        )
        .select(
            "run_id",
            "experiment",
            col("previous.run_id").alias("previous_run_id"),
            (F.abs(array_sum(col("changes.descending"))) / 2).alias("total_shift"),
            largest_change["feature"].alias("top_feature"),
            largest_change["change"].alias("top_change"),
            (size("changes") - size("previous.weights")).alias("n_added"),
            (size("changes") - size("weights")).alias("n_removed"),
        )
    )


def _filter_scored_runs(runs: DataFrame) -> DataFrame:
    scores = nullify_nan_scores(
        runs.select("run_id", "experiment", "start_time", "test_r2")
    )
    return scores.filter(col("test_r2").isNotNull())
