"""Coaching report text: match fact formatting, prompt templates and a rule-based generator."""

import json
import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, to_json

from hoopmill.functions.text import fill_template, format_fixed_point

PROMPT_TEMPLATE = """\
Vous êtes coach de basketball.
Rédigez en français un court bilan du match {match_id}, en trois parties :
- le top 3 des joueurs selon l'impact prédit, avec la raison de chaque place ;
- une analyse collective de l'équipe ;
- deux ou trois recommandations d'entraînement mesurables.
N'inventez aucun fait, aucun nom et aucun chiffre. Si une donnée manque, dites-le explicitement.

Meilleurs joueurs : {ml_insights}
Chiffres clés : {key_stats}"""

FACTS_TEMPLATE = "{key_stats}\n{ml_insights}\n{match_id}"
OFFLINE_LABEL = "rédigé par des règles fixes, sans modèle de langage"

NO_DATA = "aucune donnée disponible pour ce match"
UNKNOWN_MATCH = "(identifiant inconnu)"

# Inclusive thresholds at which the offline review reports high turnovers (per player) and good
# offensive efficiency (points per possession).
_HIGH_TURNOVERS_THRESHOLD = 1.5
_GOOD_EFFICIENCY_THRESHOLD = 1.0


def format_key_stats(turnovers_avg: Column, off_eff_avg: Column) -> Column:
    """A match's two means, written like ``Turnovers avg: 1.2, Off Eff: 0.69``."""
    return fill_template(
        "Turnovers avg: {turnovers}, Off Eff: {efficiency}",
        turnovers=format_fixed_point(turnovers_avg, 1),
        efficiency=format_fixed_point(off_eff_avg, 2),
    )


def players_as_json(players: Column) -> Column:
    """Serialize player records as a JSON array, using the match documents' statistic names."""
    renamed = players.cast(
        "array<struct<name: string, impact_pred: double, sPoints: double, sReboundsTotal: double>>"
    )
    return to_json(renamed, {"ignoreNullFields": "false"})


def prompt(
    match_id: Column,
    ml_insights: Column,
    key_stats: Column,
    template: str = PROMPT_TEMPLATE,
) -> Column:
    """Render the prompt template with a match's facts, using fallback text for null values."""
    return fill_template(
        template,
        match_id=coalesce(match_id, lit(UNKNOWN_MATCH)),
        ml_insights=coalesce(ml_insights, lit(NO_DATA)),
        key_stats=coalesce(key_stats, lit(NO_DATA)),
    )


def offline_review(facts: str, **options) -> str:
    """Generate a rule-based French report without a language model.

    ``facts`` is a prompt rendered from ``FACTS_TEMPLATE``. The report's first line labels it as
    rule-based.
    """
    key_stats, players_json, match_id = facts.split("\n", 2)
    title = f"Bilan du match {match_id} ({OFFLINE_LABEL})"
    if players_json == NO_DATA:
        return f"{title}\n\nPas de bilan : {NO_DATA}."

    lines = [title, "", "Joueurs clés"]
    for rank, player in enumerate(json.loads(players_json), 1):
        points = _format_number(player["sPoints"], 0)
        rebounds = _format_number(player["sReboundsTotal"], 0)
        lines.append(
            f"{rank}. {player['name'] or 'Nom inconnu'} : impact prédit de"
            f" {_format_number(player['impact_pred'], 1)} (points : {points}, rebonds : {rebounds})"
        )
    turnovers, efficiency = (
        float(part.split(": ")[1]) for part in key_stats.split(", ")
    )
    lines += [
        "",
        "Analyse collective",
        f"Pertes de balle par joueur : {_format_number(turnovers, 1)}.",
        f"Points par possession : {_format_number(efficiency, 2)}.",
        "",
        "Recommandations d'entraînement",
    ]
    if turnovers >= _HIGH_TURNOVERS_THRESHOLD:
        lines.append(
            "- Le ballon a été mal protégé : réussir 20 sorties de presse de suite."
        )
    else:
        lines.append("- Réussir 50 passes sous pression à chaque séance.")
    if efficiency < _GOOD_EFFICIENCY_THRESHOLD:
        lines.append(
            "- L'attaque a peiné : prendre 100 tirs par séance, dont 45 réussis."
        )
    else:
        lines.append("- Marquer 8 lancers francs sur 10 en fin de séance.")
    return "\n".join(lines)


def _format_number(value: float | None, decimals: int) -> str:
    return (
        "non disponible"
        if value is None or math.isnan(value)
        else f"{value:.{decimals}f}"
    )
