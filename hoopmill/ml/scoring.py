"""Apply an impact model to box-score lines: predictions, explanations and permutation importance.

Inputs are imputed and scaled in the JVM and passed to Python as one Arrow array per row. Spark
broadcasts the forest in the UDF closure; ``MAX_NODES`` bounds its size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from hoopmill.functions.accuracy import accuracy_metrics
from hoopmill.functions.batches import as_matrix
from hoopmill.functions.columns import numeric_columns, null_to_zero
from hoopmill.functions.metrics import METRICS
from hoopmill.ml.features import LABEL
from hoopmill.ml.forest import Forest
from hoopmill.ml.model import ImpactModel
from hoopmill.ml.splits import SEED
from hoopmill.operators.lines import LINE_KEY, drop_copies, get_rated_rows
from hoopmill.runtime import get_shuffle_partitions, repartition_small_input

PREDICTION = "impact_pred"
_MIN_ROWS_PER_TASK = 2_000


def select_model_inputs(
    box_scores: DataFrame, model: ImpactModel, *columns: str
) -> DataFrame:
    """Return ``get_rated_rows`` with the given columns plus the features the model splits on."""
    missing = {name.lower() for name in model.tested_features} - {
        name.lower() for name in columns
    }
    feature_cols = [
        name
        for name in [*numeric_columns(box_scores), *METRICS]
        if name.lower() in missing
    ]
    return get_rated_rows(box_scores, *columns, *feature_cols)


def prediction(lines: DataFrame, model: ImpactModel) -> Column:
    """Return the predicted impact. The model's feature list determines which columns are read."""
    forest = Forest(model.nodes)

    @arrow_udf("double")
    def predict_impact(inputs: pa.Array) -> pa.Array:
        return pa.array(forest.predict(as_matrix(inputs)))

    return predict_impact(model.scaler.vector(lines, forest.features))


def score(lines: DataFrame, model: ImpactModel) -> DataFrame:
    """Add ``impact_pred`` to every line."""
    return lines.withColumn(PREDICTION, prediction(lines, model))


def score_rows(box_scores: DataFrame, model: ImpactModel, *columns: str) -> DataFrame:
    """Return ``get_rated_rows`` with ``impact_pred``. Supports batch and streaming input.

    Rows are scored before deduplication, so the feature columns stay out of that shuffle.
    """
    inputs_df = repartition_small_input(
        select_model_inputs(box_scores, model, *columns)
    )
    return score(inputs_df, model).select(*LINE_KEY, *columns, PREDICTION)


def compute_accuracy(
    lines: DataFrame, models: Sequence[ImpactModel], *group_cols: str
) -> DataFrame:
    """Compute ``n_rows``, ``r2`` and ``mae`` per model ``run_id`` and group in a single pass."""
    predictions = map_from_arrays(
        lit([model.run_id for model in models]),
        array(*(prediction(lines, model) for model in models)),
    )
    scored = lines.select(
        *group_cols, LABEL, explode(predictions).alias("run_id", PREDICTION)
    )
    return scored.groupBy("run_id", *group_cols).agg(*accuracy_metrics())


def explain(lines: DataFrame, model: ImpactModel) -> DataFrame:
    """Return one row per line and feature on its decision paths, ranked from 1 in ``reason_no``.

    ``baseline`` plus a line's ``contribution`` values equals its prediction.
    """
    forest = Forest(model.nodes)

    @arrow_udf("array<double>")
    def contributions(inputs: pa.Array) -> pa.Array:
        values = forest.contributions(as_matrix(inputs))
        offsets = np.arange(len(values) + 1) * len(forest.features)
        return pa.ListArray.from_arrays(
            offsets, pa.array(values.ravel(), from_pandas=True)
        )

    attributions = zip_with(
        contributions(model.scaler.vector(lines, forest.features)),
        lit(forest.features).cast("array<string>"),
        lambda value, name: struct(
            (-value).alias("descending"),
            name.alias("feature"),
            value.alias("contribution"),
        ),
    )
    ranked = sort_array(
        F.filter(attributions, lambda entry: entry["contribution"].isNotNull())
    )
    return (
        lines.select("*", posexplode(ranked).alias("_place", "_reason"))
        .select("*", "_reason.feature", "_reason.contribution")
        .withColumns({"baseline": lit(forest.baseline), "reason_no": col("_place") + 1})
        .drop("_place", "_reason")
    )


def compute_permutation_errors(
    box_scores: DataFrame, model: ImpactModel, n_repeats: int = 4, seed: int = SEED
) -> DataFrame:
    """Compute the model's baseline MAE and its MAE with each feature permuted across lines.

    One random sort makes every batch a random sample in random order. Taking a value from a
    neighbouring row is then equivalent to taking it from any other line, which covers all features
    in one pass. The estimate is averaged over ``n_repeats`` different row offsets.
    """
    forest = Forest(model.nodes)
    lines = drop_copies(select_model_inputs(box_scores, model, LABEL))
    n_lines = lines.count()
    n_partitions = max(
        1,
        min(get_shuffle_partitions(lines.sparkSession), n_lines // _MIN_ROWS_PER_TASK),
    )

    def sum_batch_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, labels = as_matrix(batch["inputs"]), batch[LABEL].to_numpy()
            errors = (forest.predict(inputs) - labels)[:, None]
            permuted = [
                np.roll(inputs, offset + 1, axis=0) for offset in range(n_repeats)
            ]
            deltas = forest.changes(inputs, np.stack(permuted))
            error_increase = sum(
                (np.abs(errors + delta) - np.abs(errors)).sum(axis=0)
                for delta in deltas
            )
            sums = pa.array([error_increase / n_repeats], pa.list_(pa.float64()))
            yield pa.record_batch({"error": [np.abs(errors).sum()], "added": sums})

    batch_sums = (
        lines.select(
            xxhash64(lit(seed), *LINE_KEY).alias("lot"),
            model.scaler.vector(lines, forest.features).alias("inputs"),
            LABEL,
        )
        .repartition(n_partitions, "lot")
        .sortWithinPartitions("lot")
        .mapInArrow(sum_batch_errors, "error double, added array<double>")
    )
    base_mae = F.sum("error") / max(n_lines, 1)

    def permuted_mae(name: str) -> Column:
        if name not in forest.features:
            return base_mae
        error_increase = F.sum(col("added")[forest.features.index(name)])
        return base_mae + null_to_zero(error_increase) / max(n_lines, 1)

    features = model.scaler.features
    mae_by_feature = map_from_arrays(lit(features), array(*map(permuted_mae, features)))
    return (
        batch_sums.agg(base_mae.alias("base_mae"), mae_by_feature.alias("shuffled"))
        .select("base_mae", explode("shuffled").alias("feature", "shuffled_mae"))
        .select("feature", "base_mae", "shuffled_mae")
    )
