"""Approximate results stay within their stated error bounds of a brute-force reference."""

import numpy as np
import pytest

from hoopmill.ml.scoring import compute_permutation_errors
from hoopmill.operators import profiling
from hoopmill.operators.bootstrap import sample_block_counts, compute_r2_intervals
from tests.builders import (
    nth_day,
    make_player_row,
    make_prediction_row,
    load_points_model,
    table,
)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark):
    points = np.random.default_rng(4).exponential(8, 6_000).round(2)
    rows = [make_player_row(str(n), 0, "A", value) for n, value in enumerate(points)]
    rows += [make_player_row("x", 0, "B", 2, team="Alone")] * 3 + [
        make_player_row("y", 0, "C", 2, team=None)
    ]
    quantiles_df = profiling.metric_quantiles(table(spark, "box_scores", rows))
    by_team = {row.team: row for row in quantiles_df.collect()}
    impact = points / 2

    assert set(by_team) == {"Home", "Alone"}
    assert (by_team["Alone"].n_values, by_team["Alone"].p10, by_team["Alone"].p99) == (
        1,
        1.0,
        1.0,
    )
    for name, probability in profiling.QUANTILES.items():
        estimate = by_team["Home"][name]
        assert estimate in impact
        assert (
            (impact < estimate).mean() - 0.01
            <= probability
            <= (impact <= estimate).mean() + 0.01
        )


def test_archive_growth_counts_returning_player_once(spark):
    rows = [
        make_player_row(str(n), 0, str(n // 2), 1, loaded_at=nth_day(0))
        for n in range(8_000)
    ]
    rows += [
        make_player_row(f"b{n}", 0, str(n), 1, loaded_at=nth_day(70))
        for n in range(3_000, 6_000)
    ] * 2
    rows += [make_player_row("c", 0, None, 1, loaded_at=nth_day(100))]
    monthly_df = profiling.archive_growth(table(spark, "box_scores", rows)).orderBy(
        "month_start"
    )
    expected = [
        (1, 8_000, 8_000, 4_000, 8_000, 4_000),
        (3, 6_000, 3_000, 3_000, 11_000, 6_000),
        (4, 1, 1, 0, 11_001, 6_000),
    ]
    for row, (month, n_rows, *distinct_counts) in zip(
        monthly_df.collect(), expected, strict=True
    ):
        assert (row.month_start.month, row.n_rows) == (month, n_rows)
        assert list(row[2:]) == pytest.approx(distinct_counts, rel=0.05)


def test_r2_intervals_match_brute_force_bootstrap(spark):
    rng = np.random.default_rng(5)
    impact = rng.integers(0, 30, 400).astype(float)
    runs = {
        "above": (400, 2.0),
        "below": (200, 9.0),
        "unclear": (20, 4.5),
        "short": (19, 1.0),
    }
    errors = {name: rng.normal(0, noise, size) for name, (size, noise) in runs.items()}
    player_rows = [
        make_player_row(str(n), 0, "A", 2 * value) for n, value in enumerate(impact)
    ]
    log = [
        make_prediction_row(name, str(n), 0, impact[n] + error)
        for name, run_errors in errors.items()
        for n, error in enumerate(run_errors)
    ]
    log += [
        *log[-19:],
        make_prediction_row("short", "19", 0, None),
        make_prediction_row("short", "20", 0, 1, split="live"),
    ]
    tables = table(spark, "prediction_log", log), table(
        spark, "box_scores", player_rows
    )

    intervals = compute_r2_intervals(*tables, block_rows=200).collect()
    assert sorted(row.run_id for row in intervals) == ["above", "below", "unclear"]
    for row in intervals:
        indices = rng.integers(0, row.n_rows, (20_000, row.n_rows))
        scores = 1 - (errors[row.run_id][indices] ** 2).mean(axis=1) / impact[
            indices
        ].var(axis=1)
        assert 0.005 <= (scores < row.r2_low).mean() <= 0.06
        assert 0.94 <= (scores < row.r2_high).mean() <= 0.995
        assert row.verdict == row.run_id


def test_block_sample_counts_sum_to_run_row_count():
    root = {"seed": 1, "n_rows": 60, "n_left": 40}
    left = {"seed": -2, "n_rows": 40, "n_left": 10}
    paths = {
        10: [root | {"goes_left": True}, left | {"goes_left": True}],
        30: [root | {"goes_left": True}, left | {"goes_left": False}],
        20: [root | {"goes_left": False}],
    }
    counts = np.array(
        [sample_block_counts(path, n_rows, 4_000) for n_rows, path in paths.items()]
    )
    assert set(counts.sum(axis=0)) == {60} == set(sample_block_counts([], 60, 5))
    assert counts.mean(axis=1) == pytest.approx(list(paths), rel=0.03)


def test_permutation_error_approximates_mean_over_all_row_pairs(spark):
    points = np.sort(np.random.default_rng(6).integers(0, 20, 4_500)).astype(float)
    predicted = 1.0 + (points > 5) + (points > 15)
    rows = [
        make_player_row(
            f"{n:04}", 0, "A", value, splusminuspoints=label - value / 2 + 0.25
        )
        for n, (value, label) in enumerate(zip(points, predicted))
    ]
    model = load_points_model(spark)
    model.scaler.means["untested"], model.scaler.scales["untested"] = 0.0, 1.0
    errors_df = compute_permutation_errors(table(spark, "box_scores", rows), model)
    by_feature = {row.feature: row for row in errors_df.collect()}

    expected = np.abs(predicted[:, None] - (predicted + 0.25)).mean()
    assert by_feature["spoints"].shuffled_mae == pytest.approx(expected, rel=0.05)
    assert by_feature["untested"].shuffled_mae == by_feature["spoints"].base_mae == 0.25
