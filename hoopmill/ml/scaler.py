"""Z-score scaling by the population standard deviation; MLlib's scaler uses the sample one."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from hoopmill.functions.columns import null_to_zero, quoted, get_statistic

SCALING_SCHEMA = "feature string, mean double, scale double"


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and scales, plus the constant features and row count seen during fitting."""

    means: dict[str, float | None]
    scales: dict[str, float]
    constant: frozenset[str] = frozenset()
    n_rows: int | None = None

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute means and scales in a single aggregation. Constant features get a scale of 1."""
        values = array(*map(quoted, features)).cast("array<double>")
        summarizer = Summarizer.metrics("mean", "variance", "min", "max", "count")
        # Group by a literal so that empty input yields no summary instead of an error.
        summary_df = df.groupBy(lit(True)).agg(
            summarizer.summary(array_to_vector(values))
        )
        means = dict.fromkeys(features)
        scales = dict.fromkeys(features, 1.0)
        if not features or not (summary_rows := summary_df.collect()):
            return cls(means, scales, n_rows=0)
        *metrics, n_rows = summary_rows[0][1]
        constant_features = set()
        for name, mean, variance, min_value, max_value in zip(
            features, *(m.tolist() for m in metrics)
        ):
            if min_value == max_value or not variance:
                constant_features.add(name)
                means[name] = min_value
            else:
                means[name], scales[name] = mean, math.sqrt(
                    variance * (n_rows - 1) / n_rows
                )
        return cls(means, scales, frozenset(constant_features), n_rows)

    @classmethod
    def from_records(cls, records: list[dict]) -> "Scaler":
        """Deserialize a scaler from its per-feature records."""
        return cls(
            {record["feature"]: record["mean"] for record in records},
            {record["feature"]: record["scale"] for record in records},
        )

    @property
    def features(self) -> list[str]:
        """The feature names, in order."""
        return list(self.means)

    def only(self, features: Sequence[str]) -> "Scaler":
        """Return a scaler for a subset of the features, equivalent to fitting on that subset."""
        means = {name: self.means[name] for name in features}
        scales = {name: self.scales[name] for name in features}
        return Scaler(means, scales, self.constant.intersection(features), self.n_rows)

    def records(self) -> list[dict]:
        """Serialize to one record per feature, the format stored with a model."""
        return [
            {"feature": name, "mean": self.means[name], "scale": self.scales[name]}
            for name in self.features
        ]

    def scaled(self, df: DataFrame, feature: str) -> Column:
        """Return one feature's z-score. Nulls and missing columns are imputed as 0 before scaling."""
        value = null_to_zero(get_statistic(df, feature))
        return (value - lit(self.means[feature])) / self.scales[feature]

    def vector(self, df: DataFrame, features: Sequence[str]) -> Column:
        """Return the z-scores of the given features as an array column."""
        return array(*(self.scaled(df, name) for name in features)).cast(
            "array<double>"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every feature with its z-score, or with null if the scaler was fit on no rows."""
        return df.withColumns({name: self.scaled(df, name) for name in self.features})
