"""Turn delivered files into box-score rows: list, validate, keep the latest version, and flatten.

A delivery is a row with ``file_id``, ``file_name``, ``arrived_at`` and ``body``. Its body is a
JSON object whose ``tm`` maps side keys to teams, and a team's ``pl`` maps player ids to players.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    concat,
    crc32,
    exists,
    flatten,
    forall,
    from_json,
    inline,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    map_keys,
    map_values,
    map_zip_with,
    schema_of_variant,
    size,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from hoopmill.functions import file_names
from hoopmill.functions.metrics import PLAYER_PREFIX, TEAM_PREFIX
from hoopmill.operators.lines import TEAM_ROW_POS
from hoopmill.operators.ranking import get_latest_records
from hoopmill.runtime import repartition_small_input

HOME_SIDE = ("1",)
BOTH_SIDES = ("1", "2")
DELIVERY_ORDER = ["arrived_at", "file_id"]
UNKNOWN_SHIRT = "N/A"

# Statistics the metrics require: all five on the team, each of the eight on at least one player.
REQUIRED_OF_TEAM = [
    "tot_sFieldGoalsAttempted",
    "tot_sFreeThrowsAttempted",
    "tot_sReboundsOffensive",
    "tot_sTurnovers",
    "tot_sPoints",
]
REQUIRED_OF_PLAYERS = [
    "sFieldGoalsAttempted",
    "sFreeThrowsAttempted",
    "sReboundsOffensive",
    "sTurnovers",
    "sPoints",
    "sPlusMinusPoints",
    "sReboundsTotal",
    "sAssists",
]
REQUIRED = REQUIRED_OF_TEAM + REQUIRED_OF_PLAYERS

_JSON_OBJECT = "map<string, variant>"
_KEYS = "keys_of_sides"


def require_match_files(deliveries: DataFrame) -> None:
    """Raise if the deliveries contain no match file, which indicates a wrong input path."""
    if deliveries.filter(file_names.is_match_file(col("file_name"))).isEmpty():
        raise ValueError(
            f"There is no {file_names.MATCH_FILE_EXTENSION} file to process"
        )


def list_match_files(deliveries: DataFrame, selection: str | None = None) -> DataFrame:
    """Return the match files, with ``match_id`` and ``season`` parsed from the file name.

    If ``selection`` is given, keep only the files whose name contains it.
    """
    name = col("file_name")
    files = deliveries.filter(file_names.is_match_file(name))
    if selection:
        files = files.filter(name.contains(selection))
    return files.withColumns(
        {"match_id": file_names.match_id(name), "season": file_names.season(name)}
    )


def parse_documents(
    match_files: DataFrame, sides: Sequence[str] = HOME_SIDE
) -> DataFrame:
    """Parse the given sides of each match file, validating every file independently.

    Adds ``reason``, the first validation error or null; ``sides``, each side's name and statistics;
    ``rosters``, each side's players in document order; and the ``statistic_keys`` column.

    A variant preserves the JSON types, which determine what counts as a statistic, but it sorts
    the keys. Recovering the player order therefore takes a second parse with a narrow schema.
    """
    validated = _parse_and_validate(
        match_files, sides, _statistics, _is_missing_statistic
    )
    parsed_teams = when(
        col("reason").isNull(), from_json("body", _roster_schema(sides))["tm"]
    )
    rosters = array(*(col("rosters")[key]["pl"] for key in sides))
    keys = array_distinct(flatten(transform("sides", _side_statistic_keys)))
    return validated.withColumn("rosters", parsed_teams).withColumns(
        {"rosters": rosters, _KEYS: keys}
    )


def filter_valid_files(
    match_files: DataFrame, sides: Sequence[str] = HOME_SIDE
) -> DataFrame:
    """Return the files that pass the same validation as in ``parse_documents``.

    Reads only as many values as needed to find each required statistic once.
    """
    validated = _parse_and_validate(
        match_files, sides, lambda fields, prefix: fields, _is_missing_variant_statistic
    )
    return accepted(validated).drop("sides")


def statistic_keys() -> Column:
    """Return the distinct statistic keys of the sides parsed by ``parse_documents``.

    The keys are a separate column, so getting those of the latest versions shuffles no values.
    """
    return col(_KEYS)


def clear_accepted_bodies(documents: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid documents, since only the quarantine stores the raw text."""
    return documents.withColumn("body", when(col("reason").isNotNull(), col("body")))


def accepted(documents: DataFrame) -> DataFrame:
    """Return the documents that passed validation."""
    return documents.filter(col("reason").isNull()).drop("body", "reason")


def rejected(documents: DataFrame) -> DataFrame:
    """Return the documents that failed validation, with their rejection reason and raw text."""
    invalid = documents.filter(col("reason").isNotNull())
    return invalid.select("file_id", "file_name", "arrived_at", "reason", "body")


def get_latest_versions(documents: DataFrame) -> DataFrame:
    """Return the latest accepted document for each match, ignoring rejected redeliveries."""
    return get_latest_records(accepted(documents), ["match_id"], DELIVERY_ORDER)


def explode_box_score_rows(documents: DataFrame) -> DataFrame:
    """Explode each side into a team row and player rows, with statistics in the ``stats`` map."""
    metadata_columns = ["match_id", "season", "file_id", "arrived_at"]
    sides = documents.select(*metadata_columns, inline(arrays_zip("sides", "rosters")))
    null_string = lit(None).cast("string")
    team_row = _build_row_struct(
        lit(TEAM_ROW_POS), null_string, null_string, null_string, col("sides.totals")
    )
    players = map_zip_with(
        "rosters",
        "sides.players",
        lambda player_id, roster_entry, parsed: roster_entry.withField(
            "stats", parsed["stats"]
        ),
    )

    def build_player_row(entry: Column, position: Column) -> Column:
        player = entry["value"]
        shirt = coalesce(player["shirtNumber"], lit(UNKNOWN_SHIRT))
        return _build_row_struct(
            position, entry["key"], player["name"], shirt, player["stats"]
        )

    rows = concat(array(team_row), transform(map_entries(players), build_player_row))
    return sides.select(*metadata_columns, "sides.team_key", "sides.team", inline(rows))


def _build_row_struct(
    position: Column, player_id: Column, name: Column, shirt: Column, stats: Column
) -> Column:
    return struct(
        position.alias("row_pos"),
        when(position > TEAM_ROW_POS, "player").otherwise("team").alias("row_kind"),
        player_id.alias("player_id"),
        name.alias("name"),
        shirt.alias("shirt"),
        size(stats).alias("n_stats"),
        stats.alias("stats"),
    )


def _parse_and_validate(
    match_files: DataFrame,
    sides: Sequence[str],
    parse_fields: Callable[[Column, str], Column],
    is_missing_statistic: Callable[[Column], Column],
) -> DataFrame:
    """Add ``reason`` and ``sides``, applying ``parse_fields`` to each team and player."""
    teams = array(*(_extract_team("_document", key) for key in sides))
    parsed_sides = [
        _parse_side(key, col("_teams")[i], parse_fields) for i, key in enumerate(sides)
    ]
    parsed = (
        repartition_small_input(match_files)
        .withColumn("_document", _parse_with_sentinel(col("body")))
        .withColumns(
            {"_is_json": _has_sentinel("_document", col("body")), "_teams": teams}
        )
        .withColumn("_sides", array(*parsed_sides))
    )
    validation_result = struct(
        _rejection_reason(col("_is_json"), col("_sides"), is_missing_statistic).alias(
            "reason"
        ),
        col("_sides").alias("sides"),
    )
    # The generator blocks predicate pushdown; each pushed-down filter would parse the body again.
    return parsed.select(*match_files.columns, inline(array(validation_result)))


def _parse_with_sentinel(body: Column) -> Column:
    """Parse ``[body, checksum]``, since parsing the body alone would accept trailing text."""
    return try_parse_json(concat(lit("["), body, lit(","), _sentinel(body), lit("]")))


def _has_sentinel(document: str, body: Column) -> Column:
    sentinel_matches = try_variant_get(document, "$[1]", "string").eqNullSafe(
        _sentinel(body)
    )
    return sentinel_matches & try_variant_get(document, "$[2]", "variant").isNull()


def _sentinel(body: Column) -> Column:
    return crc32(body.cast("binary")).cast("string")


def _extract_team(document: str, key: str) -> Column:
    """Extract one side's fields. A cast copies its whole input, so the path skips other sides."""
    if key.isalnum():
        return try_variant_get(document, f"$[0].tm.{key}", _JSON_OBJECT)
    return try_variant_get(document, "$[0].tm", f"map<string, {_JSON_OBJECT}>")[key]


def _parse_side(
    key: str, team: Column, parse_fields: Callable[[Column, str], Column]
) -> Column:
    def parse_player(player_id: Column, player: Column) -> Column:
        return struct(
            _has_name(player).alias("has_name"),
            parse_fields(player, PLAYER_PREFIX).alias("stats"),
        )

    players = team["pl"].try_cast(f"map<string, {_JSON_OBJECT}>")
    return struct(
        lit(key).alias("team_key"),
        team.isNotNull().alias("is_present"),
        _has_name(team).alias("has_name"),
        team["name"].try_cast("string").alias("team"),
        parse_fields(team, TEAM_PREFIX).alias("totals"),
        transform_values(players, parse_player).alias("players"),
    )


def _has_name(fields: Column) -> Column:
    return fields.isNotNull() & map_contains_key(fields, "name")


def _statistics(fields: Column, prefix: str) -> Column:
    """Extract numbers and booleans whose keys start with ``prefix``, ignoring numeric strings."""

    def to_number(key: Column, value: Column) -> Column:
        return when(key.startswith(prefix), _variant_to_double(value))

    return map_filter(
        transform_values(fields, to_number), lambda key, value: value.isNotNull()
    )


def _variant_to_double(value: Column) -> Column:
    return when(schema_of_variant(value) != "STRING", value.try_cast("double"))


def _side_statistic_keys(side: Column) -> Column:
    player_keys = transform(map_values(side["players"]), lambda p: map_keys(p["stats"]))
    return concat(map_keys(side["totals"]), flatten(player_keys))


def _is_missing_statistic(side: Column) -> Column:
    return size(array_except(lit(REQUIRED), _side_statistic_keys(side))) > 0


def _is_missing_variant_statistic(side: Column) -> Column:
    """Like ``_is_missing_statistic``, but for a side whose fields are still variants."""

    def is_missing_for_all_players(key: Column) -> Column:
        players = map_values(side["players"])
        return forall(
            players, lambda player: _variant_to_double(player["stats"][key]).isNull()
        )

    is_missing_for_team = exists(
        lit(REQUIRED_OF_TEAM),
        lambda key: _variant_to_double(side["totals"][key]).isNull(),
    )
    return is_missing_for_team | exists(
        lit(REQUIRED_OF_PLAYERS), is_missing_for_all_players
    )


def _rejection_reason(
    is_json: Column, sides: Column, is_missing_statistic: Callable[[Column], Column]
) -> Column:
    def on_any_side(predicate: Callable[[Column], Column]) -> Column:
        return exists(sides, predicate)

    def is_missing_players(side: Column) -> Column:
        return side["players"].isNull() | (size(side["players"]) == 0)

    def is_missing_player_name(side: Column) -> Column:
        return exists(map_values(side["players"]), lambda player: ~player["has_name"])

    return (
        when(~is_json, "malformed_json")
        .when(on_any_side(lambda side: ~side["is_present"]), "missing_team")
        .when(on_any_side(lambda side: ~side["has_name"]), "missing_team_name")
        .when(on_any_side(is_missing_players), "missing_players")
        .when(on_any_side(is_missing_player_name), "missing_player_name")
        .when(on_any_side(is_missing_statistic), "missing_stat")
    )


def _roster_schema(sides: Sequence[str]) -> StructType:
    player = StructType().add("name", "string").add("shirtNumber", "string")
    team = StructType().add("pl", MapType(StringType(), player))
    return StructType().add("tm", StructType([StructField(key, team) for key in sides]))
