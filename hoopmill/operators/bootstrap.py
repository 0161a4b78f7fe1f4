"""Bootstrap confidence intervals for each run's test score, computed from its logged predictions.

A run is resampled in blocks of bounded size, each of which yields four sums per resample. Every
resample draws exactly as many rows as the run has. The draws are allocated to blocks through a
binary tree, with one binomial split per node. All blocks under a node share its seed, so each block
computes its draw count independently, and together the counts form one multinomial sample.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    log2,
    percentile,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hoopmill.functions.accuracy import accuracy_metrics
from hoopmill.functions.grading import DEFAULT_THRESHOLDS, Gates
from hoopmill.ml.splits import SEED, TEST
from hoopmill.operators.joins import look_up
from hoopmill.operators.lines import LINE_KEY
from hoopmill.operators.prediction_log import get_labelled_predictions
from hoopmill.runtime import materialize, get_shuffle_partitions

_SUM_COLUMNS = ["size", "label_sum", "label_squares", "error_squares"]
_SUMS_SCHEMA = "run_id string, resample bigint, " + ", ".join(
    f"{name} double" for name in _SUM_COLUMNS
)
_ROUNDING_TOLERANCE = 1e-12


def compute_r2_intervals(
    prediction_log: DataFrame,
    box_scores: DataFrame,
    thresholds: Gates = DEFAULT_THRESHOLDS,
    n_resamples: int = 1_000,
    min_rows: int = 20,
    block_rows: int = 4_000,
) -> DataFrame:
    """Compute a 95% interval for each run's test R-squared and compare it to the promotion threshold."""
    test_df = materialize(
        get_labelled_predictions(
            prediction_log.filter(col("split") == TEST), box_scores
        )
    )
    runs_df = (
        test_df.groupBy("run_id")
        .agg(*accuracy_metrics("logged_pred"), F.min("player_impact").alias("origin"))
        .filter(col("n_rows") >= min_rows)
    )
    row_hash = xxhash64(lit(SEED), "run_id", *LINE_KEY)
    n_blocks = ceil(col("n_rows") / block_rows)
    errors_df = look_up(test_df, runs_df, ["run_id"], "inner").select(
        "run_id",
        pmod(row_hash, n_blocks).alias("block"),
        ceil(log2(n_blocks)).cast("int").alias("n_forks"),
        row_hash.alias("lot"),
        (col("player_impact") - col("origin")).alias("label"),
        (col("logged_pred") - col("player_impact")).alias("error"),
    )
    bounds_df = (
        _score_resamples(materialize(errors_df), n_resamples)
        .groupBy("run_id")
        .agg(percentile("r2", [0.025, 0.975]).alias("bounds"))
    )

    low, high = col("bounds")[0], col("bounds")[1]
    verdict = when(thresholds.is_ready(low), "above").when(
        ~thresholds.is_ready(high), "below"
    )
    return runs_df.join(bounds_df, "run_id").select(
        "run_id",
        "n_rows",
        col("r2").alias("test_r2"),
        low.alias("r2_low"),
        high.alias("r2_high"),
        verdict.otherwise("unclear").alias("verdict"),
    )


def sample_block_counts(path: list[dict], n_rows: int, n_resamples: int) -> np.ndarray:
    """Sample the draw count per resample for a block of ``n_rows``, given its path from the root."""
    draws = np.full(n_resamples, path[0]["n_rows"] if path else n_rows)
    for node in path:
        rng = np.random.default_rng(abs(node["seed"]))
        left_draws = rng.binomial(draws, node["n_left"] / node["n_rows"])
        draws = left_draws if node["goes_left"] else draws - left_draws
    return draws


def _build_block_paths(df: DataFrame) -> DataFrame:
    """Build each block's path from the root using the bits of its ID. Skips single-block runs."""
    level, block = col("level"), col("block")
    path_prefix = block % F.pow(lit(2), level)
    steps_df = (
        df.filter(col("n_forks") > 0)
        .groupBy("run_id", "block", "n_forks")
        .count()
        .withColumn("level", explode(sequence(lit(0), col("n_forks") - 1)))
        .withColumn("seed", xxhash64(lit(SEED), "run_id", level, path_prefix))
        .withColumn("goes_left", bit_get(block, level) == 0)
    )
    nodes_df = steps_df.groupBy("run_id", "seed").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(col("goes_left"), col("count")).otherwise(0)).alias("n_left"),
    )
    node = struct("level", "seed", "goes_left", "n_rows", "n_left")
    return (
        steps_df.join(nodes_df, ["run_id", "seed"])
        .groupBy(col("run_id").alias("path_run"), block.alias("path_block"))
        .agg(sort_array(collect_list(node)).alias("path"))
    )


def _score_resamples(df: DataFrame, n_resamples: int) -> DataFrame:
    """Compute ``r2`` per run and resample. The draws depend only on the run's own rows."""

    def resample_block(block: pa.Table, paths: pa.Table) -> pa.Table:
        block = block.sort_by("lot")
        label = block["label"].to_numpy()
        error = block["error"].to_numpy()
        rng = np.random.default_rng(abs(block["lot"][0].as_py()))
        ones = np.ones(len(block))
        path = paths["path"][0].as_py() if len(paths) else []
        draws = rng.multinomial(
            sample_block_counts(path, len(block), n_resamples), ones / len(block)
        )
        sums = np.stack([ones, label, label**2, error**2]) @ draws.T
        run_id = pa.repeat(block["run_id"][0], n_resamples)
        return pa.table(
            [run_id, np.arange(n_resamples), *sums],
            ["run_id", "resample", *_SUM_COLUMNS],
        )

    size, label_sum, label_squares, error_squares = map(F.sum, _SUM_COLUMNS)
    ss_total = label_squares - label_sum**2 / size
    r2 = (
        when(size < 2, lit(None))
        .when(
            ss_total <= label_squares * _ROUNDING_TOLERANCE,
            (error_squares == 0).cast("double"),
        )
        .otherwise(1 - error_squares / ss_total)
    )
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), "run_id", "block")
        .groupBy("run_id", "block")
        .cogroup(_build_block_paths(df).groupBy("path_run", "path_block"))
        .applyInArrow(resample_block, _SUMS_SCHEMA)
        .groupBy("run_id", "resample")
        .agg(r2.alias("r2"))
    )
