"""The impact model and its serialization as one row with the ``saved_models`` schema."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, size, when

from hoopmill.ml.forest import NODE_SCHEMA
from hoopmill.ml.scaler import Scaler
from hoopmill.ml.splits import SEED
from hoopmill.runtime import run_concurrently
from hoopmill.sources.tables import SCHEMAS

# Models are broadcast to every executor, where this many nodes take about 160 MB.
MAX_NODES = 5_000_000


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Trees always use bootstrap samples, squared error and all features.

    Each feature is discretized into at most ``max_bins`` bins, whose edges are the candidate splits.
    """

    n_trees: int = 100
    max_depth: int = 10
    seed: int = SEED
    max_bins: int = 128


DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class ImpactModel:
    """A forest with the feature list and scaler that its thresholds refer to."""

    scaler: Scaler
    nodes: pa.Table
    importances: dict[str, float] = field(default_factory=dict)
    run_id: str = field(default_factory=new_run_id)

    def __post_init__(self):
        if not 0 < len(self.nodes) <= MAX_NODES:
            raise ValueError(
                f"Model {self.run_id} must have between 1 and {MAX_NODES} nodes"
            )
        if unknown_features := self.tested_features - set(self.scaler.features):
            raise ValueError(
                f"Model {self.run_id} tests features it does not list: {unknown_features}"
            )

    @property
    def tested_features(self) -> set[str]:
        """The features that at least one node splits on."""
        return set(self.nodes["feature"].drop_null().unique().to_pylist())

    def importance_records(self) -> list[dict]:
        """Return the feature importances as run history records, in feature order."""
        return [
            {"feature": name, "weight": weight}
            for name, weight in self.importances.items()
        ]

    def to_arrow(self) -> pa.Table:
        """Serialize the model to a single-row Arrow table."""
        nodes = self.nodes.to_struct_array().combine_chunks()
        return pa.table(
            {
                "run_id": [self.run_id],
                "saved_at": pa.array([utc_now()], pa.timestamp("us")),
                "features": [self.scaler.records()],
                "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame with the ``saved_models`` schema."""
        return spark.createDataFrame(self.to_arrow(), SCHEMAS["saved_models"])


def load_model(saved_models: DataFrame, run_id: str | None = None) -> ImpactModel:
    """Load a run's model, or the latest. Raises ``ValueError`` if missing, duplicated or invalid."""
    if run_id is None:
        newest_first = saved_models.orderBy(desc("saved_at"), desc("run_id"))
        latest = newest_first.select("run_id").first()
        if latest is None:
            raise ValueError("No model has been saved")
        run_id = latest.run_id
    nodes = when(size("nodes") <= MAX_NODES, col("nodes")).alias("nodes")
    model_rows = (
        saved_models.filter(col("run_id") == run_id).select("features", nodes).toArrow()
    )
    if len(model_rows) != 1:
        raise ValueError(
            f"Expected one saved model for run {run_id!r}, but found {len(model_rows)}"
        )
    return ImpactModel(
        Scaler.from_records(model_rows["features"][0].as_py()),
        pa.Table.from_struct_array(model_rows["nodes"].combine_chunks().flatten()).cast(
            NODE_SCHEMA
        ),
        run_id=run_id,
    )


def iter_model_batches(
    saved_models: DataFrame, batch_size: int = 8
) -> Iterator[list[ImpactModel]]:
    """Yield all saved models in batches to keep driver memory bounded."""
    run_ids = (row.run_id for row in saved_models.select("run_id").toLocalIterator())
    while batch := list(islice(run_ids, batch_size)):
        load_tasks = [partial(load_model, saved_models, run_id) for run_id in batch]
        yield run_concurrently(saved_models.sparkSession, load_tasks)
