"""Match insights for coaches: the top players by predicted impact, and the key figures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    when,
)

from hoopmill.functions.columns import null_to_zero
from hoopmill.functions.report_text import format_key_stats, players_as_json
from hoopmill.ml.model import ImpactModel
from hoopmill.ml.scoring import (
    PREDICTION,
    explain,
    select_model_inputs,
    score,
    score_rows,
)
from hoopmill.operators.joins import look_up
from hoopmill.operators.lines import (
    DOCUMENT_ORDER,
    LINE_KEY,
    top_k_per_match,
    deduplicate_players,
    get_rated_rows,
)
from hoopmill.operators.prediction_log import select_logged_rows

NUM_TOP_PLAYERS = 3
PLAYER_RECORD_FIELDS = ["name", PREDICTION, "spoints", "sreboundstotal"]
LINE_COLUMNS = ["name", "spoints", "sreboundstotal", "sturnovers", "off_efficiency"]
KEY_FIGURE_COLUMNS = ["n_players", "turnovers_avg", "off_eff_avg"]
NO_DATA_MESSAGE = "No statistics are available for this match."


def get_match_lines(box_scores: DataFrame) -> DataFrame:
    """Return the first rated line per match and player name, with the columns used in insights."""
    return deduplicate_players(get_rated_rows(box_scores, *LINE_COLUMNS))


def score_match_lines(box_scores: DataFrame, model: ImpactModel) -> DataFrame:
    """Return the lines of ``get_match_lines`` with their predicted impact."""
    return deduplicate_players(score_rows(box_scores, model, *LINE_COLUMNS))


def compute_key_figures(lines: DataFrame) -> DataFrame:
    """Compute each match's player count, mean turnovers and efficiency (ignoring nulls), and summary text."""
    figures = lines.groupBy("match_id").agg(
        count("*").alias("n_players"),
        avg("sturnovers").alias("turnovers_avg"),
        avg("off_efficiency").alias("off_eff_avg"),
    )
    summary_text = format_key_stats(col("turnovers_avg"), col("off_eff_avg"))
    return figures.withColumn("key_stats", summary_text)


def rank_insights(scored_lines: DataFrame) -> DataFrame:
    """Return one row for each of a match's top three players, with the match-level key figures."""
    top_players = top_k_per_match(scored_lines, PREDICTION, NUM_TOP_PLAYERS)
    return top_players.join(compute_key_figures(scored_lines), "match_id").select(
        "match_id",
        "rank_no",
        *DOCUMENT_ORDER,
        *PLAYER_RECORD_FIELDS,
        *KEY_FIGURE_COLUMNS
    )


def match_insights(
    box_scores: DataFrame, model: ImpactModel, match_ids: Sequence[str] | None = None
) -> DataFrame:
    """Score the given matches (all by default) and rank their players with ``rank_insights``."""
    if match_ids is not None:
        box_scores = box_scores.filter(
            col("match_id").isin([str(match_id) for match_id in match_ids])
        )
    return rank_insights(score_match_lines(box_scores, model))


def build_match_briefs(box_scores: DataFrame, model: ImpactModel) -> DataFrame:
    """Build one row per match with rated lines: ``top3``, its JSON form, and the key figures."""
    lines = score_match_lines(box_scores, model)
    top_players = top_k_per_match(lines, PREDICTION, NUM_TOP_PLAYERS)
    return (
        top_players.groupBy("match_id")
        .agg(_collect_players_by_rank().alias("top3"))
        .withColumn("ml_insights", players_as_json(col("top3")))
        .join(compute_key_figures(lines), "match_id")
    )


def compute_top_player_contributions(
    box_scores: DataFrame, model: ImpactModel
) -> DataFrame:
    """Compute the feature contributions to the predictions for each match's top three players."""
    lines = score(
        deduplicate_players(select_model_inputs(box_scores, model, "name")), model
    )
    contributions = explain(top_k_per_match(lines, PREDICTION, NUM_TOP_PLAYERS), model)
    output_columns = [
        "feature",
        "name",
        "contribution",
        "baseline",
        PREDICTION,
        "reason_no",
    ]
    return contributions.select("match_id", "rank_no", *output_columns)


def get_top_logged_players(log: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Return the top three players per run and match by logged prediction, as structs and JSON."""
    predictions = (
        select_logged_rows(log)
        .withColumnRenamed("logged_pred", PREDICTION)
        .dropna()
        .distinct()
    )
    lines = deduplicate_players(
        get_rated_rows(box_scores, "name", "spoints", "sreboundstotal")
    )
    scored = predictions.join(lines, LINE_KEY)
    group_keys = ["run_id", "match_id"]
    top_players = top_k_per_match(scored, PREDICTION, NUM_TOP_PLAYERS, per=["run_id"])
    return (
        scored.groupBy(*group_keys)
        .agg(count("*").alias("n_scored"))
        .join(
            top_players.groupBy(*group_keys).agg(
                _collect_players_by_rank().alias("top3")
            ),
            group_keys,
        )
        .withColumn("payload", players_as_json(col("top3")))
    )


def answer_requests(requests: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Join each request to its match's key figures, adding a no-data message if there are none."""
    distinct_requests = requests.select("request_id", "match_id").distinct()
    return look_up(
        distinct_requests,
        compute_key_figures(get_match_lines(box_scores)),
        ["match_id"],
    ).select(
        "request_id",
        "match_id",
        data_status().alias("status"),
        null_to_zero("n_players").alias("n_players"),
        "turnovers_avg",
        "off_eff_avg",
        when(col("n_players").isNull(), NO_DATA_MESSAGE).alias("message"),
    )


def data_status() -> Column:
    """Return ``ok`` if key figures were joined to the row, otherwise ``no_data``."""
    return when(col("n_players").isNotNull(), "ok").otherwise("no_data")


def _collect_players_by_rank() -> Column:
    ranked_player = struct("rank_no", struct(*PLAYER_RECORD_FIELDS).alias("player"))
    return sort_array(collect_list(ranked_player))["player"]
