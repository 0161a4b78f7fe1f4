"""Tests for temporary Spark session config overrides."""

import pytest

from hoopmill.runtime import SessionConfOverride

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_overlapping_overrides_restore_conf_on_last_exit(spark):
    original_value = spark.conf.get(BATCH_BYTES_KEY)
    first_override = SessionConfOverride(spark, BATCH_BYTES_KEY, "2m")
    first_override.__enter__()
    with pytest.raises(OSError), SessionConfOverride(spark, BATCH_BYTES_KEY, "2m"):
        first_override.__exit__()
        assert spark.conf.get(BATCH_BYTES_KEY) == "2m"
        raise OSError("stopped by the test")
    assert spark.conf.get(BATCH_BYTES_KEY) == original_value
