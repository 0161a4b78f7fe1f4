"""Test data builders. All players, teams and reports are fictional."""

import copy
import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from hoopmill.ml.model import ForestSettings, ImpactModel, load_model
from hoopmill.runtime import create_small_df
from hoopmill.sources.tables import SCHEMAS

SMALL_FOREST = ForestSettings(n_trees=5, max_depth=5)

_PLAYER_KEYS = (
    "name shirtNumber sFieldGoalsAttempted sFreeThrowsAttempted sReboundsOffensive"
    " sReboundsTotal sAssists sTurnovers sPoints sPlusMinusPoints"
).split()

# Edge cases, in order: shirt number with a leading zero, tied impact, zero possessions, negative
# possessions, points as a string, and a duplicate name with missing turnovers. None omits the key.
_PLAYERS = {
    "9": ("A", "07", 10, 5, 1, 6, 4, 2, 18, 5),
    "10": ("B", "12", 8, 0, 2, 10, 3, 1, 12, 4),
    "2": ("C", None, 0, 0, 0, None, None, 0, 0, None),
    "3": ("D", None, 1, 0, 5, 5, None, 2, 2, None),
    "4": ("E", None, 2, 0, 0, None, None, 1, "6", None),
    "5": ("A", None, 3, 0, 0, None, None, None, 4, None),
}
_DEFAULT_TEAM = {
    "name": "Home",
    "tot_sFieldGoalsAttempted": 60,
    "tot_sFreeThrowsAttempted": 25,
    "tot_sReboundsOffensive": 10,
    "tot_sTurnovers": 14,
    "tot_sPoints": 81,
    "tot_sMinutes": "200:00",
    "pl": {
        player_id: {
            key: value for key, value in zip(_PLAYER_KEYS, values) if value is not None
        }
        for player_id, values in _PLAYERS.items()
    },
}


def nth_day(days: float) -> datetime:
    """Return the timestamp ``days`` days after Monday, 1 January 2024."""
    return datetime(2024, 1, 1) + timedelta(days=days)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted columns are null."""
    return create_small_df(spark, rows, SCHEMAS[name])


def make_team(without: str | None = None, **overrides) -> dict:
    """Build a valid team object, optionally overriding keys or omitting one."""
    team = copy.deepcopy(_DEFAULT_TEAM) | overrides
    team.pop(without, None)
    return team


def make_roster(*player_ids: str, **overrides) -> dict:
    """Build a roster in which everyone has the first sample player's stats, plus any overrides."""
    return {
        player_id: _DEFAULT_TEAM["pl"]["9"] | {"name": f"P{player_id}"} | overrides
        for player_id in player_ids
    }


def make_match_json(home: dict | None = None, away=None) -> str:
    """Build the JSON content of a match file."""
    teams = {"1": make_team() if home is None else home}
    return json.dumps({"tm": teams if away is None else {"2": away} | teams})


def make_match_file_row(
    file_id: int, file_name: str, body: str | None = None, on: float = 0
) -> dict:
    """Build a ``match_files`` row."""
    body = make_match_json() if body is None else body
    return {
        "file_id": file_id,
        "file_name": file_name,
        "arrived_at": nth_day(on),
        "body": body,
    }


def make_player_row(
    match_id: str, row_pos: int, name: str | None, spoints: float | None, **overrides
) -> dict:
    """Build a ``box_scores`` player row."""
    return {
        "match_id": match_id,
        "season": "2024",
        "team_key": "1",
        "team": "Home",
        "row_kind": "player",
        "row_pos": row_pos,
        "player_id": name,
        "name": name,
        "played_at": nth_day(0),
        "loaded_at": nth_day(1),
        "spoints": spoints,
    } | overrides


def make_team_row(
    match_id: str, team_key: str, team: str | None, points: float | None, **overrides
) -> dict:
    """Build a ``box_scores`` team row with 75 possessions."""
    return make_player_row(
        match_id, -1, None, None, row_kind="team", team_key=team_key, team=team
    ) | {
        "tot_sfieldgoalsattempted": 60,
        "tot_sfreethrowsattempted": 25,
        "tot_sreboundsoffensive": 10,
        "tot_sturnovers": 14,
        "tot_spoints": points,
        **overrides,
    }


def run(run_id: str, test_r2: float | None, on: float = 0, **overrides) -> dict:
    """Build a ``model_runs`` row."""
    timestamps = {"start_time": nth_day(on), "end_time": nth_day(on + 0.25)}
    return (
        {"run_id": run_id, "experiment": "e", "test_r2": test_r2}
        | timestamps
        | overrides
    )


def make_prediction_row(
    run_id: str, match_id: str, row_pos: int, prediction: float | None, **overrides
) -> dict:
    """Build a ``prediction_log`` row."""
    line_key = {"match_id": match_id, "team_key": "1", "row_pos": row_pos}
    details = {"split": "test", "logged_pred": prediction, "scored_at": nth_day(2)}
    return {"run_id": run_id} | line_key | details | overrides


def make_request_row(
    request_id: int, match_id: str | None, on: float = 0, **overrides
) -> dict:
    """Build a ``report_requests`` row."""
    return {
        "request_id": request_id,
        "match_id": match_id,
        "requested_at": nth_day(on),
    } | overrides


def report(
    report_id: int, match_id: str | None, body: str | None, on: float = 0, **overrides
) -> dict:
    """Build a ``report_texts`` row."""
    ids = {"report_id": report_id, "request_id": report_id, "match_id": match_id}
    return ids | {"created_at": nth_day(on), "body": body} | overrides


def make_points_model_row(run_id: str = "m", on: float = 0) -> dict:
    """Build a ``saved_models`` row whose one tree predicts 1 up to 5 points, 2 up to 15, else 3."""
    nodes = [
        (0, 1, "spoints", 0.0, 2.0),
        (0, 2, None, None, 1.0),
        (0, 3, "spoints", 5.0, 2.5),
        (0, 6, None, None, 2.0),
        (0, 7, None, None, 3.0),
    ]
    scaler = [("spoints", 5.0, 2.0)]
    return {
        "run_id": run_id,
        "saved_at": nth_day(on),
        "features": scaler,
        "nodes": nodes,
    }


def load_points_model(spark: SparkSession) -> ImpactModel:
    """Load the model defined by ``make_points_model_row``."""
    return load_model(table(spark, "saved_models", [make_points_model_row()]))
