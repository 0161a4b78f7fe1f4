"""Tests for feature selection, train/test splitting and scaling."""

import hashlib
import math

import pytest
from hoopmill.ml.features import get_feature_names
from hoopmill.ml.scaler import Scaler
from hoopmill.ml.scoring import explain, score
from hoopmill.ml.splits import with_exact_split
from hoopmill.runtime import create_small_df
from tests.builders import table

LABEL_TERMS = [
    "splusminuspoints",
    "spoints",
    "sreboundstotal",
    "sassists",
    "sturnovers",
]


def test_two_row_split_yields_one_training_row_scaled_to_zero(spark):
    schema = "name string, sPoints bigint, sReboundsTotal bigint, player_impact bigint"
    df = spark.createDataFrame(
        [("Player1", 10, 5, 15, 1.2), ("Player2", 20, 8, 25, 1.5)],
        f"{schema}, off_efficiency double",
    )
    features = get_feature_names(df)
    assert features == ["sPoints", "sReboundsTotal", "off_efficiency"]

    train_df = with_exact_split(df, keys=["name"]).filter("split = 'train'")
    [scaled_row] = (
        Scaler.fit(train_df, features).transform(train_df).select(*features).collect()
    )
    assert tuple(scaled_row) == (0.0, 0.0, 0.0)


def test_scaler_uses_population_standard_deviation(spark):
    df = create_small_df(
        spark, [{"a": 10, "b": 0.1}, {"a": 20, "b": 0.1}], "a double, b double"
    )
    scaled_df = Scaler.fit(df, ["a", "b"]).transform(df)
    assert sorted(map(tuple, scaled_df.collect())) == [(-1.0, 0.0), (1.0, 0.0)]
    empty_fit_df = Scaler.fit(df.filter("a < 0"), ["a", "b"]).transform(df)
    assert list(map(tuple, empty_fit_df.collect())) == [(None, None)] * 2


@pytest.mark.parametrize("n_rows", [0, 1, 30_001])
def test_exact_split_assigns_lowest_hashes_to_test_set(spark, n_rows):
    ids_in_hash_order = sorted(
        range(n_rows), key=lambda n: hashlib.md5(f"42|{n}".encode()).hexdigest()
    )
    split_df = with_exact_split(spark.range(n_rows), keys=["id"], sort_limit=1)
    test_ids = [row.id for row in split_df.filter("split = 'test'").collect()]
    assert sorted(test_ids) == sorted(ids_in_hash_order[: math.ceil(n_rows / 5)])
