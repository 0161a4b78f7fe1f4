"""Buffer report requests until the box score for their match arrives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    current_timestamp,
    desc,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    least,
    lit,
    make_dt_interval,
    pmod,
    rank,
    struct,
    unix_millis,
    when,
)

from hoopmill.jobs.workspace import Workspace
from hoopmill.operators.joins import look_up
from hoopmill.operators.lines import get_rated_rows
from hoopmill.sources.keyed_table import KeyedTable
from hoopmill.streaming.runner import for_each_batch
from hoopmill.streaming.sources import stage_stream

_REQUEST_COLUMNS = ["request_id", "match_id", "requested_at"]
# Each match's requests are salted into 64 buckets ("lane"), so a bitmask of those in use fits a long.
_SALT_BUCKETS = 64


def await_match_data(
    requests: DataFrame,
    box_scores: DataFrame,
    workspace: Workspace,
    timeout_hours: int = 24,
) -> KeyedTable:
    """Upsert one outcome per request: ``immediate``, ``waited``, or ``no_data`` on timeout.

    Outcomes depend only on event time. A request whose match has not been read yet is flagged
    ``waiting``. It is recorded as ``no_data`` at its deadline and re-evaluated when the match
    arrives. A watermarked join would drop late rows and never emit the last requests.

    The first streaming query tracks each match's earliest load time and the salt buckets that
    contain its requests. The second keeps each bucket's requests in state and receives load events
    only for non-empty buckets. Neither reads a stored table.
    """
    answers = workspace.table("request_answers", "request_id", bucket_by="match_id")
    events = stage_stream(
        _with_match_state(requests, box_scores),
        workspace,
        "request_news",
        _join_by_salt_bucket,
    )
    bucket_state = events.groupBy("match_id", "lane").agg(
        F.min("ready_at").alias("ready_at"), collect_set("request").alias("requests")
    )

    def upsert_answers(batch: DataFrame) -> None:
        recency_rank = rank().over(
            Window.partitionBy("request_id").orderBy(desc("read_at"))
        )
        ranked_df = batch.select("match_id", "ready_at", inline("requests")).withColumn(
            "age", recency_rank
        )
        answers.upsert(
            _resolve_request_outcomes(
                ranked_df.filter("age = 1"), timeout_hours
            ).distinct()
        )

    for_each_batch(bucket_state, answers, upsert_answers, progress="_lanes_progress")
    return answers


def _with_match_state(requests: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Union salted requests with one state row per loaded match that the micro-batch updates."""
    read_at = unix_millis(current_timestamp()).alias("read_at")
    salted_requests = requests.select(
        "match_id",
        pmod(F.hash("request_id"), lit(_SALT_BUCKETS)).alias("lane"),
        struct("request_id", "requested_at", read_at).alias("request"),
    )
    load_events = get_rated_rows(box_scores, "loaded_at").select(
        "match_id", "loaded_at", read_at
    )
    match_state = (
        load_events.unionByName(
            salted_requests.drop("request"), allowMissingColumns=True
        )
        .filter(col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            F.min("loaded_at").alias("ready_at"),
            bit_or(expr("shiftleft(1L, lane)")).alias("lanes"),
            F.max("read_at").alias("read_at"),
        )
        .filter(col("ready_at").isNotNull())
    )
    notify_mask = when(col("read_at") >= read_at, col("lanes")).alias("lanes_to_tell")
    ready_matches = match_state.select("match_id", "ready_at", notify_mask)
    return salted_requests.unionByName(ready_matches, allowMissingColumns=True)


def _join_by_salt_bucket(batch: DataFrame) -> DataFrame:
    """Join new requests to their match's ready time, and fan out new loads to the buckets in use."""
    ready_matches = batch.filter("lane IS NULL")
    new_requests = batch.filter("lane IS NOT NULL")
    ready_times = ready_matches.select("match_id", "ready_at")
    request_events = look_up(
        new_requests.select("match_id", "lane", "request"), ready_times, ["match_id"]
    )
    active_buckets = F.filter(
        lit(list(range(_SALT_BUCKETS))),
        lambda bucket: getbit("lanes_to_tell", bucket) == 1,
    )
    new_loads = ready_matches.filter("lanes_to_tell IS NOT NULL")
    load_events = new_loads.select(
        "match_id", "ready_at", explode(active_buckets).alias("lane")
    )
    return request_events.unionByName(load_events, allowMissingColumns=True)


def _resolve_request_outcomes(requests: DataFrame, timeout_hours: int) -> DataFrame:
    requested_at = col("requested_at")
    ready_at = col("ready_at")
    deadline = requested_at + make_dt_interval(hours=lit(timeout_hours))
    outcome = when(ready_at <= requested_at, "immediate").when(
        ready_at <= deadline, "waited"
    )
    return requests.select(
        *_REQUEST_COLUMNS,
        outcome.otherwise("no_data").alias("outcome"),
        greatest(requested_at, least(ready_at, deadline)).alias("answered_at"),
        (ready_at.isNull() & col("match_id").isNotNull()).alias("waiting"),
    )
