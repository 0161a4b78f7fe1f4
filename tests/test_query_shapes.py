"""Column, key uniqueness and invariant checks for named queries with no SQL equivalent."""

from pathlib import Path

import pytest

from hoopmill.functions.report_text import OFFLINE_LABEL
from hoopmill.plans import data_quality, evaluation, performance, reports
from hoopmill.plans.ingest import UPSERT_CORRECTED_MATCHES_SQL


@pytest.fixture
def result(spark, data_dir):
    """Return a query runner that validates output columns and key uniqueness."""

    def run_and_validate(query, key_cols, value_cols, **options):
        pdf = query(spark, data_dir, **options).toPandas()
        assert list(pdf.columns) == [*key_cols.split(), *value_cols.split()]
        assert len(pdf) > 0 and not pdf.duplicated(key_cols.split()).any()
        return pdf

    return run_and_validate


def test_build_report_prompts(result):
    pdf = result(
        reports.build_report_prompts, "match_id", "n_top ml_insights key_stats prompt"
    )
    assert pdf["n_top"].between(0, 3).all()
    assert all(row.key_stats in row.prompt for row in pdf.dropna().itertuples())


def test_coaching_reports(result):
    value_cols = "match_id status best_player second_player third_player key_stats prompt report error"
    pdf = result(reports.coaching_reports, "request_id", value_cols)
    assert pdf["report"].equals(pdf["prompt"]) and pdf["error"].isna().all()


def test_generate_report_text(result):
    pdf = result(
        reports.generate_report_text, "match_id", "status report written_by error"
    )
    assert pdf["report"].str.contains(OFFLINE_LABEL).all() and pdf["error"].isna().all()


def test_report_fact_check(spark, data_dir):
    pdf = reports.report_fact_check(spark, data_dir).toPandas()
    assert not pdf.duplicated(["report_id", "line_no", "claim_no"]).any()
    assert pdf["verdict"].mode()[0] == "confirmed"


def test_publish_checked_reports(result):
    value_cols = "report_id match_id n_replies n_withheld outcome report error"
    pdf = result(reports.publish_checked_reports, "request_id", value_cols)
    assert (
        (pdf["outcome"] == "rewritten") == (pdf["n_withheld"] == pdf["n_replies"])
    ).all()
    assert pdf["report"].str.len().min() > 0 and pdf["error"].isna().all()


def test_permutation_importance(result):
    pdf = result(evaluation.permutation_importance, "feature", "base_mae shuffled_mae")
    assert (
        pdf["base_mae"].nunique() == 1
        and pdf["shuffled_mae"].max() > pdf["base_mae"][0]
    )


def test_r2_confidence_interval(result):
    value_cols = "n_rows test_r2 r2_low r2_high verdict"
    pdf = result(evaluation.r2_confidence_interval, "run_id", value_cols)
    assert pdf["n_rows"].min() >= 20
    assert pdf["test_r2"].between(pdf["r2_low"], pdf["r2_high"]).all()


def test_approx_efficiency_quantiles(result):
    key_cols = "season team metric"
    value_cols = "n_values p10 p50 p90 p99"
    pdf = result(data_quality.approx_efficiency_quantiles, key_cols, value_cols)
    assert all(row.p10 <= row.p50 <= row.p90 <= row.p99 for row in pdf.itertuples())


def test_approx_archive_growth(result, archive):
    value_cols = "n_rows n_matches n_players total_matches total_players"
    pdf = result(data_quality.approx_archive_growth, "month_start", value_cols)
    assert pdf["n_rows"].sum() == archive.count()


def test_opponent_adjusted_efficiency(result):
    value_cols = "n_games season_mean adj_offense adj_defense"
    pdf = result(performance.opponent_adjusted_efficiency, "season team", value_cols)
    assert (pdf.groupby("season")["season_mean"].nunique() == 1).all()


def test_player_archetypes(result):
    pdf = result(
        performance.player_archetypes, "season player_id", "n_games archetype distance"
    )
    assert pdf["archetype"].value_counts().sort_index().is_monotonic_decreasing
    assert pdf["n_games"].min() >= 5


def test_forecast_next_impact(result):
    key_cols = "match_id team_key row_pos"
    value_cols = "player_id player_impact form_before impact_forecast"
    assert (
        result(performance.forecast_next_impact, key_cols, value_cols)[
            "impact_forecast"
        ]
        .notna()
        .all()
    )
