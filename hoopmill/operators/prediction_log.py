"""Evaluate model runs by comparing their logged predictions with actual player impact.

The log is deduplicated before the join to box scores, so each line occurs at most once per run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    floor,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    trunc,
    when,
)

from hoopmill.functions.accuracy import accuracy_metrics
from hoopmill.functions.columns import nan_to_null
from hoopmill.functions.grading import DEFAULT_THRESHOLDS, Gates
from hoopmill.ml.splits import TEST, TRAIN
from hoopmill.operators.lines import (
    DOCUMENT_ORDER,
    LINE_KEY,
    top_k_per_match,
    get_rated_lines,
)

LIVE = "live"


def select_logged_rows(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the run ID, line key, prediction (NaN as null) and ``columns``, keeping duplicates."""
    prediction = nan_to_null("logged_pred").alias("logged_pred")
    return log.select("run_id", *LINE_KEY, prediction, *columns)


def get_labelled_predictions(
    log: DataFrame, box_scores: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join distinct non-null predictions to the actual ``player_impact`` of their rated lines."""
    predictions = (
        select_logged_rows(log, *columns)
        .filter(col("logged_pred").isNotNull())
        .distinct()
    )
    return predictions.join(get_rated_lines(box_scores, "player_impact"), LINE_KEY)


def evaluate(log: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Compute R-squared, mean absolute error and the skipped row count per run and split."""
    return (
        select_logged_rows(log, "split")
        .distinct()
        .join(get_rated_lines(box_scores, "player_impact"), LINE_KEY, "left")
        .groupBy("run_id", "split")
        .agg(*accuracy_metrics("logged_pred"), count("*").alias("n_logged"))
        .withColumn("n_skipped", col("n_logged") - col("n_rows"))
        .select("run_id", "split", "n_rows", "n_skipped", "r2", "mae")
    )


def compute_run_metrics(log: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Recompute the run history's ``train_r2``, ``test_r2`` and ``mae`` from the prediction log."""

    def get_split_metric(split: str, metric: str) -> Column:
        return F.max(when(col("split") == split, col(metric)))

    return (
        evaluate(log, box_scores)
        .groupBy("run_id")
        .agg(
            get_split_metric(TRAIN, "r2").alias("train_r2"),
            get_split_metric(TEST, "r2").alias("test_r2"),
            get_split_metric(TEST, "mae").alias("mae"),
        )
    )


def compute_daily_errors(predictions: DataFrame) -> DataFrame:
    """Aggregate errors of labelled predictions per run and scoring date, in batch or streaming."""
    abs_error = F.abs(col("logged_pred") - col("player_impact"))
    return predictions.groupBy("run_id", to_date("scored_at").alias("score_date")).agg(
        count(abs_error).alias("n_rows"),
        count_if(abs_error.isNull()).alias("n_skipped"),
        avg(abs_error).alias("mae"),
        F.max(abs_error).alias("max_error"),
    )


def compute_monthly_decay(
    log: DataFrame,
    box_scores: DataFrame,
    runs: DataFrame,
    thresholds: Gates = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare each run's monthly accuracy on live predictions with its baseline test R-squared."""
    month = trunc(to_date("scored_at"), "month").alias("month_start")
    baselines = runs.select("run_id", nan_to_null("test_r2").alias("trained_r2"))
    return (
        get_labelled_predictions(log.filter(col("split") == LIVE), box_scores, month)
        .groupBy("run_id", "month_start")
        .agg(*accuracy_metrics("logged_pred"))
        .join(baselines, "run_id", "left")
        .withColumn("decayed", thresholds.has_fallen(col("r2"), col("trained_r2")))
    )


def compute_top_k_agreement(
    log: DataFrame, box_scores: DataFrame, k: int = 3
) -> DataFrame:
    """Measure, per run, the agreement between each match's predicted and actual top ``k``."""
    scores = create_map(lit(True), "logged_pred", lit(False), "player_impact")
    candidates = get_labelled_predictions(log, box_scores).select(
        "run_id", *LINE_KEY, explode(scores).alias("is_predicted", "score")
    )

    def collect_ranking(condition: Column) -> Column:
        ranked_line = when(
            condition, struct("rank_no", struct(*DOCUMENT_ORDER).alias("line"))
        )
        return sort_array(collect_list(ranked_line))["line"]

    overlap = size(array_intersect("predicted", "actual"))
    return (
        top_k_per_match(candidates, "score", k, per=["run_id", "is_predicted"])
        .groupBy("run_id", "match_id")
        .agg(
            collect_ranking(col("is_predicted")).alias("predicted"),
            collect_ranking(~col("is_predicted")).alias("actual"),
        )
        .filter(size("actual") == k)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_matches"),
            count_if(col("predicted")[0] == col("actual")[0]).alias("n_same_best"),
            count_if(overlap == k).alias("n_same_three"),
            avg(overlap).alias("mean_overlap"),
        )
    )


def compute_calibration(
    log: DataFrame, box_scores: DataFrame, bin_width: float = 5.0
) -> DataFrame:
    """Compute out-of-sample prediction error per run and bin of predicted impact.

    A random forest shrinks extreme predictions toward the mean, and reports focus on the extremes.
    ``bias`` is the mean of predicted minus actual impact, which an overall R-squared does not show.
    """
    prediction = col("logged_pred")
    error = col("logged_pred") - col("player_impact")
    bin_start = (floor(prediction / bin_width) * float(bin_width)).alias("band_from")
    return (
        get_labelled_predictions(log.filter(col("split") != TRAIN), box_scores)
        .groupBy("run_id", bin_start)
        .agg(
            count("*").alias("n_rows"),
            avg(prediction).alias("mean_prediction"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
        )
    )
