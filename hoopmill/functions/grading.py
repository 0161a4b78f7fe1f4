"""Model quality gates and drift checks based on test R-squared.

A score equal to a threshold meets it. A null or NaN score never promotes a model and never
triggers an alert.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from hoopmill.functions.columns import nan_to_null, null_to_false


@dataclass(frozen=True)
class Gates:
    """Quality and drift thresholds, with the column expressions that apply them."""

    promote_from: float = 0.7
    pass_from: float = 0.7
    quality_fail_below: float = 0.7
    quality_warning_below: float = 0.8
    drift_below: float = 0.7
    drift_warning_below: float = 0.75
    allowed_fall: float = 0.1

    def is_ready(self, score: Column) -> Column:
        """Return whether the model qualifies for promotion to production."""
        return null_to_false(nan_to_null(score) >= self.promote_from)

    def status(self, score: Column) -> Column:
        """Classify the model as ``production_ready`` or ``needs_tuning``."""
        return when(self.is_ready(score), "production_ready").otherwise("needs_tuning")

    def passed(self, score: Column) -> Column:
        """Return whether the training run passes the quality gate."""
        return null_to_false(nan_to_null(score) >= self.pass_from)

    def quality_tier(self, score: Column) -> Column:
        """Classify the score as ``QUALITY_FAIL``, ``QUALITY_WARNING`` or ``QUALITY_EXCELLENT``."""
        score = nan_to_null(score)
        return (
            when(score < self.quality_fail_below, "QUALITY_FAIL")
            .when(score < self.quality_warning_below, "QUALITY_WARNING")
            .when(score.isNotNull(), "QUALITY_EXCELLENT")
        )

    def is_drifting(self, score: Column) -> Column:
        """Return whether the score is below the drift alert threshold."""
        return null_to_false(nan_to_null(score) < self.drift_below)

    def drift_level(self, score: Column) -> Column:
        """Classify the score as ``drift``, ``warning`` or ``ok``."""
        score = nan_to_null(score)
        return (
            when(score < self.drift_below, "drift")
            .when(score < self.drift_warning_below, "warning")
            .when(score.isNotNull(), "ok")
        )

    def has_fallen(self, score: Column, baseline_score: Column) -> Column:
        """Return whether the score dropped by more than the allowed fraction of the baseline."""
        return null_to_false(
            nan_to_null(score) < nan_to_null(baseline_score) * (1 - self.allowed_fall)
        )


DEFAULT_THRESHOLDS = Gates()
