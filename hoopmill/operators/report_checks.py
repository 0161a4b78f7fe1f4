"""Validate generated reports against their requests and the box scores of their matches."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    timestamp_diff,
    to_date,
    transform,
    translate,
    trim,
    when,
)

from hoopmill.functions.columns import get_statistic
from hoopmill.operators.insights import NUM_TOP_PLAYERS
from hoopmill.operators.joins import look_up
from hoopmill.operators.lines import TEAM_ROW_POS
from hoopmill.operators.phrases import count_substrings, join_on_phrases
from hoopmill.runtime import materialize, repartition_small_input

# Maps each statistic quoted in reports to a regex for the French words that follow its value.
STATISTIC_PATTERNS = {
    "spoints": "points?(?! par )|pts?|unités?",
    "sreboundstotal": "rebonds?(?! offensif| défensif)|rbds?|prises?",
    "sassists": "passes? décisives?",
    "sturnovers": "pertes?|ballons? (?:perdus?|égarés?)|(?<=(?:rendu|perdu) [0-9]{1,3} )ballons?",
}
NAME_CLAIM = "name"
FALSE_VERDICTS = ("invented_player", "misquoted")

_REPORT_LINE_KEY = ["report_id", "match_id", "line_no"]
_NUMBER_PATTERN = r"(?<![\p{L}0-9.,])(-?[0-9]+(?:[.,][0-9]+)?)"
_INITIAL_PATTERN = r"\p{Lu}\p{M}*\."
_SURNAME_PATTERN = r"\p{Lu}[\p{L}\p{M}'’-]++"
# Supported name formats: A. Surname, A. "Nickname" Surname, or Surname, A.
_NAME_PATTERN = (
    rf'(?<![\p{{L}}\p{{M}}])({_INITIAL_PATTERN}\h+(?:"[^"]+"\h+)?{_SURNAME_PATTERN}'
    rf'|{_SURNAME_PATTERN},\h+{_INITIAL_PATTERN}(?!\h+[\p{{Lu}}"]))'
)
_LATIN_LETTERS = "".join(map(chr, range(0xC0, 0x180)))
_UNACCENTED_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_LETTERS
)


def compute_turnaround(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Count answered, failed and open requests per request date, with response latency.

    A request counts as failed if it has responses but all of their bodies are null or empty.
    """
    first_answered_at = F.min(when(col("body") != "", col("created_at")))
    responses = reports.groupBy("request_id").agg(
        first_answered_at.alias("answered_at"), count("*").alias("n_replies")
    )
    latency_seconds = timestamp_diff("MICROSECOND", "requested_at", "answered_at") / 1e6
    return (
        requests.select("request_id", "requested_at")
        .dropDuplicates(["request_id"])
        .join(responses, "request_id", "left")
        .groupBy(to_date("requested_at").alias("request_date"))
        .agg(
            count("answered_at").alias("n_answered"),
            (count("n_replies") - count("answered_at")).alias("n_failed"),
            count_if(col("n_replies").isNull()).alias("n_open"),
            avg(latency_seconds).alias("mean_wait_seconds"),
            F.max(latency_seconds).alias("longest_wait_seconds"),
        )
    )


def check_grounding(reports: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Count the roster names each report mentions (case-insensitive) and assign a verdict."""
    roster = materialize(
        _filter_reported_matches(box_scores, reports)
        .select("match_id", lower(trim("name")).alias("name"))
        .filter(col("name") != "")
        .distinct()
    )
    texts = repartition_small_input(reports.select("match_id", "report_id", "body"))
    mention_counts = count_substrings(
        texts.withColumn("body", lower("body")).toDF("key", "text_id", "text"),
        roster.toDF("key", "needle"),
    )
    has_text = coalesce(col("body") != "", lit(False)).alias("has_text")
    roster_sizes = roster.groupBy("match_id").agg(count("*").alias("n_names"))
    report_stats = (
        look_up(
            reports.select("report_id", "match_id", has_text),
            roster_sizes,
            ["match_id"],
        )
        .join(mention_counts.toDF("report_id", "n_mentioned"), "report_id", "left")
        .fillna(0, ["n_names", "n_mentioned"])
    )
    verdict = (
        when(~col("has_text"), "no_report")
        .when(col("n_names") == 0, "no_data")
        .when(col("n_mentioned") == 0, "ungrounded")
        .when(col("n_mentioned") < least("n_names", lit(NUM_TOP_PLAYERS)), "partial")
        .otherwise("grounded")
    )
    return report_stats.select(
        "report_id", "n_names", "n_mentioned", verdict.alias("verdict")
    )


def fact_check(reports: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Return one row per name or number claimed in a report, with a verdict.

    A name is either ``confirmed`` or an ``invented_player``. A number is compared with the players
    named on the same line, or with the team totals if the line has no names. It is ``confirmed`` if
    any of those values match, and otherwise ``misquoted``, with the closest value in ``actual``. A
    claim is ``unverifiable`` if the box scores have no data to compare it with.
    """
    claims = materialize(_extract_claims(reports))
    facts = materialize(_build_facts(box_scores, reports))
    players = facts.filter(~col("is_team") & (col("stat") == NAME_CLAIM))
    roster = players.select("match_id", "player")
    report_lines = claims.filter(col("claim_no") == 1).select(
        *_REPORT_LINE_KEY, "words"
    )
    player_mentions = materialize(
        join_on_phrases(report_lines, "words", roster, "player", "match_id")
    )
    is_name = col("stat") == NAME_CLAIM
    checked_claims = _check_names(claims.filter(is_name), roster).unionByName(
        _check_numbers(claims.filter(~is_name), facts, player_mentions),
        allowMissingColumns=True,
    )
    output_cols = [*_REPORT_LINE_KEY, "claim_no", "stat", "quote", "claimed"]
    verdict = (
        when(col("is_on_roster") | (col("claimed") == col("actual")), "confirmed")
        .when(~col("is_on_roster"), "invented_player")
        .when(col("actual").isNotNull(), "misquoted")
        .otherwise("unverifiable")
    )
    return checked_claims.select(*output_cols, "actual", verdict.alias("verdict"))


def with_rejection_reasons(reports: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Add each report's rejection ``reasons`` and its ``false_claims``, sorted by line and claim.

    Possible reasons are ``no_text`` and the ``FALSE_VERDICTS``. A non-empty report without claims
    has no rejection reasons.
    """
    claim = struct("line_no", "claim_no", "verdict", "stat", "quote", "actual")
    false_claims = (
        fact_check(reports, box_scores)
        .filter(col("verdict").isin(*FALSE_VERDICTS))
        .groupBy("report_id")
        .agg(sort_array(collect_list(claim)).alias("false_claims"))
    )
    verdicts = sort_array(array_distinct(coalesce("false_claims.verdict", array())))
    reasons = when(col("body") != "", verdicts).otherwise(array(lit("no_text")))
    return reports.join(false_claims, "report_id", "left").withColumn(
        "reasons", reasons
    )


def _check_names(claims: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``is_on_roster``: whether a roster name contains the claimed name, or vice versa."""
    claimed_names = claims.select("match_id", "named").distinct()
    contained_in_player = join_on_phrases(
        roster, "player", claimed_names, "named", "match_id"
    )
    claimed_texts = claimed_names.withColumn("words", col("named"))
    containing_player = join_on_phrases(
        claimed_texts, "words", roster, "player", "match_id"
    ).drop("player")
    known_names = (
        contained_in_player.unionByName(containing_player)
        .distinct()
        .withColumn("is_known", lit(True))
    )
    matches_with_roster = (
        roster.select("match_id").distinct().withColumn("has_roster", lit(True))
    )
    enriched_claims = look_up(
        look_up(claims, matches_with_roster, ["match_id"]),
        known_names,
        ["match_id", "named"],
    )
    return enriched_claims.withColumn(
        "is_on_roster", coalesce("is_known", ~col("has_roster"))
    )


def _check_numbers(
    claims: DataFrame, facts: DataFrame, player_mentions: DataFrame
) -> DataFrame:
    """Add ``actual``: the closest value among the line's players or teams; ties pick the lower."""
    grouped_team_facts = facts.filter("is_team").groupBy("match_id", "stat")
    player_facts = look_up(
        player_mentions, facts.filter(~col("is_team")), ["match_id", "player"], "inner"
    )
    player_values = player_facts.groupBy(*_REPORT_LINE_KEY, "stat").agg(
        collect_set("value").alias("of_players")
    )
    enriched_claims = look_up(
        look_up(claims, player_values, [*_REPORT_LINE_KEY, "stat"]),
        grouped_team_facts.agg(collect_set("value").alias("of_teams")),
        ["match_id", "stat"],
    )
    candidate_values = coalesce(
        "of_players", when(~col("names_someone"), col("of_teams"))
    )
    distance_value_pairs = transform(
        candidate_values,
        lambda value: struct(F.abs(value - col("claimed")), value.alias("value")),
    )
    return enriched_claims.withColumn(
        "actual", array_min(distance_value_pairs)["value"]
    )


def _filter_reported_matches(box_scores: DataFrame, reports: DataFrame) -> DataFrame:
    return look_up(
        box_scores, reports.select("match_id").distinct(), ["match_id"], "left_semi"
    )


def _extract_claims(reports: DataFrame) -> DataFrame:
    def extract_quotes(stat: str, pattern: str) -> Column:
        return transform(
            regexp_extract_all("line", lit(pattern)),
            lambda quote: struct(lit(stat).alias("stat"), quote.alias("quote")),
        )

    numeric_claims = [
        extract_quotes(stat, rf"(?iu){_NUMBER_PATTERN}\h*(?:{unit_pattern})(?!\p{{L}})")
        for stat, unit_pattern in STATISTIC_PATTERNS.items()
    ]
    is_name = col("stat") == NAME_CLAIM
    return (
        repartition_small_input(reports.select("report_id", "match_id", "body"))
        .select(
            "report_id",
            "match_id",
            posexplode(split("body", r"\R")).alias("at", "line"),
        )
        .select(
            "*",
            posexplode(
                concat(extract_quotes(NAME_CLAIM, _NAME_PATTERN), *numeric_claims)
            ).alias("no", "said"),
        )
        .select("*", "said.*")
        .select(
            "report_id",
            "match_id",
            (col("at") + 1).alias("line_no"),
            (col("no") + 1).alias("claim_no"),
            "stat",
            "quote",
            when(~is_name, translate("quote", ",", ".").cast("double")).alias(
                "claimed"
            ),
            when(is_name, _normalize_words(col("quote"))).alias("named"),
            _normalize_words(col("line")).alias("words"),
            col("line").rlike(_NAME_PATTERN).alias("names_someone"),
        )
    )


def _build_facts(box_scores: DataFrame, reports: DataFrame) -> DataFrame:
    """Unpivot reported matches to one row per team or named player and claim type."""
    is_team = col("row_pos") == TEAM_ROW_POS
    stat_values = [
        when(is_team, get_statistic(box_scores, f"tot_{stat}")).otherwise(
            get_statistic(box_scores, stat)
        )
        for stat in STATISTIC_PATTERNS
    ]
    values_by_stat = map_from_arrays(
        lit([NAME_CLAIM, *STATISTIC_PATTERNS]), array(lit(None), *stat_values)
    )
    return (
        _filter_reported_matches(box_scores, reports)
        .filter(is_team | col("name").rlike(r"\p{L}"))
        .withColumns({"is_team": is_team, "player": _normalize_words(col("name"))})
        .select(
            "match_id",
            "is_team",
            "player",
            explode(values_by_stat).alias("stat", "value"),
        )
        .distinct()
    )


def _normalize_words(text: Column) -> Column:
    """Normalize text to lowercase, unaccented words separated by single spaces."""
    unaccented = translate(
        regexp_replace(text, r"\p{M}", ""), _LATIN_LETTERS, _UNACCENTED_LETTERS
    )
    return trim(regexp_replace(lower(unaccented), r"[^\p{L}0-9]+", " "))
