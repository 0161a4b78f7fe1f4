"""Audit the files delivered to the landing folder and the changes in each redelivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    map_zip_with,
    struct,
    to_date,
    when,
)

from hoopmill.functions import file_names
from hoopmill.operators.documents import (
    DELIVERY_ORDER,
    accepted,
    list_match_files,
    parse_documents,
)
from hoopmill.operators.sequences import (
    last_before,
    with_running_aggregates,
    with_row_number,
)
from hoopmill.runtime import materialize


def catalog_deliveries(deliveries: DataFrame) -> DataFrame:
    """List the match files with their file name metadata and per-match version number."""
    files = list_match_files(deliveries.drop("body"))
    return with_row_number(files, ["match_id"], DELIVERY_ORDER, "version_no").select(
        "file_id",
        "file_name",
        "match_id",
        "season",
        file_names.last_token(col("file_name")).alias("last_token"),
        "version_no",
    )


def daily_summary(deliveries: DataFrame) -> DataFrame:
    """Count ignored, rejected and accepted files, and accepted matches, per arrival date."""
    arrival_date = to_date("arrived_at").alias("arrival_date")
    is_accepted = col("reason").isNull()
    validated = parse_documents(list_match_files(deliveries)).select(
        arrival_date,
        when(is_accepted, "accepted").otherwise("rejected").alias("outcome"),
        when(is_accepted, col("match_id")).alias("match_id"),
    )
    non_match_files = deliveries.filter(~file_names.is_match_file(col("file_name")))
    ignored = non_match_files.select(arrival_date, lit("ignored").alias("outcome"))
    outcome_counts = materialize(
        validated.unionByName(ignored, allowMissingColumns=True)
        .groupBy("arrival_date", "outcome", "match_id")
        .count()
    )

    def count_files(outcome: str) -> Column:
        count = when(col("outcome") == outcome, col("count")).otherwise(0)
        return F.sum(count).alias(f"n_{outcome}")

    daily_counts = outcome_counts.groupBy("arrival_date").agg(
        F.sum("count").alias("n_files"),
        *map(count_files, ["ignored", "rejected", "accepted"]),
        F.count("match_id").alias("n_matches"),
    )
    new_match_counts = (
        outcome_counts.filter(col("outcome") == "accepted")
        .groupBy("match_id")
        .agg(F.min("arrival_date").alias("arrival_date"))
        .groupBy("arrival_date")
        .agg(F.count("*").alias("n_new_matches"))
    )
    return daily_counts.join(new_match_counts, "arrival_date", "left").fillna(
        {"n_new_matches": 0}
    )


def diff_revisions(deliveries: DataFrame, side: str = "1") -> DataFrame:
    """Return the player statistics that differ between consecutive accepted versions of a match."""
    documents = accepted(parse_documents(list_match_files(deliveries), [side]))
    versions = materialize(
        documents.select(
            "match_id", *DELIVERY_ORDER, col("sides")[0]["players"].alias("players")
        )
    )
    revisions = with_running_aggregates(
        versions,
        ["match_id"],
        DELIVERY_ORDER,
        previous=last_before(struct("file_id", "players")),
    ).filter(col("previous").isNotNull())

    def zip_stats(player_id: Column, before: Column, after: Column) -> Column:
        empty_stats = create_map().cast("map<string, double>")
        return map_zip_with(
            coalesce(before["stats"], empty_stats),
            coalesce(after["stats"], empty_stats),
            lambda stat, old, new: struct(
                old.alias("old_value"), new.alias("new_value")
            ),
        )

    players = map_zip_with("previous.players", "players", zip_stats)
    return (
        revisions.select(
            "file_id",
            "match_id",
            col("previous.file_id").alias("previous_file_id"),
            explode(players).alias("player_id", "stats"),
        )
        .select("*", explode("stats").alias("stat", "values"))
        .select(
            "file_id", "player_id", "stat", "match_id", "previous_file_id", "values.*"
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def find_unresolved_rejections(deliveries: DataFrame) -> DataFrame:
    """Return the matches whose latest delivery was rejected and must be requested again.

    A match is ``missing`` if none of its files was ever accepted, and ``outdated`` if an earlier
    version is still in use because the correction was rejected.
    """
    latest_delivery = F.max(struct(*DELIVERY_ORDER, "file_name", "reason"))
    n_rejected = F.count("reason")
    state = when(n_rejected == F.count("*"), "missing").otherwise("outdated")
    return (
        parse_documents(list_match_files(deliveries))
        .groupBy("match_id")
        .agg(
            state.alias("state"),
            n_rejected.alias("n_rejected"),
            latest_delivery.alias("last"),
        )
        .filter(col("last.reason").isNotNull())
        .select("match_id", "state", "n_rejected", "last.*")
    )
