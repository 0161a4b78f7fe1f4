"""Tests for grading rules at their threshold boundaries and jobs that store alerts and metrics."""

from hoopmill.functions.grading import Gates
from hoopmill.jobs import monitoring
from hoopmill.operators import run_history
from tests.builders import make_player_row, make_prediction_row, run, table
from tests.comparison import assert_same_rows, records

NAN = float("nan")


def test_quality_thresholds_are_inclusive(spark):
    cases = [
        (0.69, ("needs_tuning", "QUALITY_FAIL", "drift", True, False)),
        (0.70, ("production_ready", "QUALITY_WARNING", "warning", False, True)),
        (0.75, ("production_ready", "QUALITY_WARNING", "ok", False, True)),
        (0.80, ("production_ready", "QUALITY_EXCELLENT", "ok", False, True)),
        (None, ("needs_tuning", None, None, False, False)),
        (NAN, ("needs_tuning", None, None, False, False)),
    ]
    runs_df = table(
        spark, "model_runs", [run(str(n), score) for n, (score, _) in enumerate(cases)]
    )
    results = run_history.apply_quality_gates(runs_df).orderBy("run_id").collect()
    assert [row[2:] for row in results] == [expected for _, expected in cases]

    strict_result = (
        run_history.apply_quality_gates(runs_df, Gates(pass_from=0.9))
        .filter("run_id = '3'")
        .first()
    )
    assert (strict_result.status, strict_result.passed) == ("production_ready", False)


def test_relative_drift_requires_drop_of_more_than_ten_percent(spark):
    cases = {
        (0.9,): False,
        (0.9, 0.8): True,
        (1.0, 0.9): False,
        (0.5, 0.44): True,
        (-0.5, -0.5): True,
        (NAN, 0.5): False,
        (0.9, None, 0.1): False,
    }
    history = [
        run(f"{scores}{n}", score, n, experiment=str(scores))
        for scores in cases
        for n, score in enumerate(scores)
    ]
    runs_df = table(spark, "model_runs", history)
    drift_flags = {
        row.experiment: row.drift
        for row in run_history.check_current_drift(runs_df).collect()
    }
    assert drift_flags == {
        str(scores): has_drift for scores, has_drift in cases.items()
    }

    degraded_df = runs_df.filter("experiment = '(0.9, 0.8)'")
    assert monitoring.has_experiment_drift(degraded_df)
    assert not monitoring.has_experiment_drift(degraded_df, allowed_fall=0.2)


def test_alerts_are_stored_once_per_run(spark, workspace):
    history = [run("good", 0.7), run("bad", 0.5, 1), run("worse", -1.0, 2)]
    for n_runs in (2, 3, 3):
        alerts_df = run_history.build_drift_alerts(
            table(spark, "model_runs", history[:n_runs])
        )
        stored = (
            monitoring.store_new_alerts(alerts_df, workspace)
            .orderBy("run_id")
            .collect()
        )
        assert len(stored) == n_runs - 1
    assert stored[1].last_good_run_id == "good" and "-1.000" in stored[1].message


def test_metric_upsert_preserves_other_run_fields(spark, workspace):
    runs = [
        run("r", 0.1, train_r2=0.4, max_depth="None", importances=[("spoints", 1.0)])
    ]
    box_scores_df = table(
        spark,
        "box_scores",
        [make_player_row("1", 0, "A", 2), make_player_row("1", 1, "B", 6)],
    )
    log_df = table(
        spark,
        "prediction_log",
        [make_prediction_row("r", "1", 0, 1.0), make_prediction_row("r", "1", 1, 3.0)],
    )

    def run_merge():
        monitoring.backfill_run_history(table(spark, "model_runs", runs), workspace)
        monitoring.upsert_logged_metrics(log_df, box_scores_df, workspace)
        return records(workspace.runs.read())

    [merged] = run_merge()
    assert (merged["train_r2"], merged["test_r2"], merged["mae"]) == (0.4, 1.0, 0.0)
    assert (merged["max_depth"], merged["status"]) == ("None", "production_ready")
    assert merged["importances"] == [{"feature": "spoints", "weight": 1.0}]
    assert_same_rows(run_merge(), [merged])


def test_log_only_run_keeps_inserted_origin_on_rerun(spark, workspace):
    monitoring.backfill_run_history(
        table(spark, "model_runs", [run("old", 0.5)]), workspace
    )
    log_df = table(
        spark,
        "prediction_log",
        [make_prediction_row(name, "m", 0, 1.0) for name in ("old", "new")],
    )
    for _ in range(2):
        box_scores_df = table(spark, "box_scores", [make_player_row("m", 0, "A", 2)])
        monitoring.upsert_logged_metrics(log_df, box_scores_df, workspace)
    origins = dict(workspace.runs.read().select("run_id", "origin").collect())
    assert origins == {"old": "updated", "new": "inserted"}
