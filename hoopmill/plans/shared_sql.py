"""DuckDB SQL fragments shared by several queries, mostly common table expressions (CTEs)."""

from hoopmill.operators.documents import REQUIRED
from hoopmill.sources.tables import PLAYER_STATISTICS, TEAM_STATISTICS

PLAYER_FEATURES = [*PLAYER_STATISTICS, "off_efficiency", "possessions"]
FEATURES = [*TEAM_STATISTICS, *PLAYER_FEATURES]


def with_metrics_sql(source: str) -> str:
    """Build a SELECT that adds the three derived metrics to a box-score relation."""
    return f"""
    SELECT *,
        CASE WHEN tot_sfieldgoalsattempted IS NOT NULL
            THEN tot_sfieldgoalsattempted + 0.44::DOUBLE * tot_sfreethrowsattempted
                - tot_sreboundsoffensive + tot_sturnovers
            ELSE sfieldgoalsattempted + 0.44::DOUBLE * sfreethrowsattempted
                - sreboundsoffensive + sturnovers
        END AS possessions,
        coalesce(tot_spoints, spoints) / nullif(possessions, 0) AS off_efficiency,
        coalesce(splusminuspoints, 0) + 0.5::DOUBLE * spoints + coalesce(sreboundstotal, 0)
            + coalesce(sassists, 0) - coalesce(sturnovers, 0) AS player_impact
    FROM {source}"""


def accuracy_sql(prediction_col: str) -> str:
    """Build the ``r2`` and ``mae`` aggregates for rows with a non-null ``player_impact``."""
    error = f"({prediction_col} - player_impact)"
    return f"""
        CASE WHEN count({error}) < 2 THEN NULL
            WHEN min(player_impact) = max(player_impact) THEN (max(abs({error})) = 0)::DOUBLE
            ELSE 1 - sum({error} ** 2) / (var_pop(player_impact) * count({error}))
        END AS r2,
        avg(abs({error})) AS mae"""


# enriched: deduplicated box scores with metrics. rated: the player rows with an impact score.
RATED_CTE = f"""
enriched AS ({with_metrics_sql("(SELECT DISTINCT * FROM box_scores)")}),
rated AS (
    SELECT * FROM enriched
    WHERE spoints IS NOT NULL AND NOT coalesce(contains(name, 'tot_s'), false)
)"""

# matrix: rated rows with null features filled with 0 and a hash-based train/test split.
MATRIX_CTE = f"""{RATED_CTE},
matrix AS (
    SELECT * REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in FEATURES)}),
        md5(concat_ws('|', '42', match_id, team_key, row_pos)) AS digest,
        (('0x' || left(digest, 8))::BIGINT % 100)::INT AS bucket_no,
        CASE WHEN bucket_no < 20 THEN 'test' ELSE 'train' END AS split
    FROM rated
)"""

# kept: the first row per match and player name. key_figures: their count and averages per match.
DEDUPED_CTE = f"""{RATED_CTE},
kept AS (
    SELECT * FROM rated
    QUALIFY row_number() OVER (PARTITION BY match_id, name ORDER BY team_key, row_pos) = 1
),
key_figures AS (
    SELECT match_id, count(*) AS n_players, avg(sturnovers) AS turnovers_avg,
        avg(off_efficiency) AS off_eff_avg
    FROM kept GROUP BY match_id
)"""

# logged: deduplicated predictions, with the actual impact where they are valid. Requires rated.
LOGGED_CTE = """
logged AS (
    SELECT log.*, CASE WHEN NOT isnan(logged_pred) THEN player_impact END AS player_impact
    FROM (SELECT DISTINCT * FROM prediction_log) log
    LEFT JOIN rated USING (match_id, team_key, row_pos)
),
usable AS (SELECT * FROM logged WHERE player_impact IS NOT NULL)"""

# runs: the model run history with NaN metrics replaced by null.
RUNS_CTE = """
runs AS (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(train_r2) THEN train_r2 END AS train_r2,
        CASE WHEN NOT isnan(test_r2) THEN test_r2 END AS test_r2,
        CASE WHEN NOT isnan(mae) THEN mae END AS mae)
    FROM model_runs
)"""

LATEST_MODEL_SUBQUERY = (
    "(SELECT * FROM saved_models ORDER BY saved_at DESC, run_id DESC LIMIT 1)"
)


def build_scored_cte(models: str = LATEST_MODEL_SUBQUERY) -> str:
    """Build the ``walk`` (tree traversal per rated row) and ``scored`` (predictions) CTEs.

    Requires the ``rated`` CTE and ``WITH RECURSIVE``.
    """
    feature_cases = " ".join(f"WHEN '{name}' THEN line.{name}" for name in FEATURES)
    return f"""
nodes AS (
    SELECT dense_rank() OVER (ORDER BY run_id, tree_no) AS tree, *
    FROM (SELECT run_id, unnest(nodes, recursive := true) FROM {models})
    LEFT JOIN (SELECT run_id, unnest(features, recursive := true) FROM {models})
        USING (run_id, feature)
),
numbered AS (
    SELECT row_number() OVER (ORDER BY match_id, team_key, row_pos) AS line_no, * FROM rated
),
walk AS (
    SELECT line_no, unnest((SELECT list(tree) FROM nodes WHERE node_no = 1)) AS tree, 1 AS node_no
    FROM numbered
    UNION ALL
    SELECT line_no, tree, 2 * node_no
        + ((coalesce(CASE feature {feature_cases} END, 0) - mean) / scale > threshold)::INT
    FROM walk JOIN nodes USING (tree, node_no) JOIN numbered line USING (line_no)
    WHERE feature IS NOT NULL
),
scored AS (
    SELECT * FROM numbered JOIN (
        SELECT line_no, run_id, sum(estimate ORDER BY tree) / count(*) AS impact_pred
        FROM walk JOIN nodes USING (tree, node_no) WHERE feature IS NULL GROUP BY ALL
    ) USING (line_no)
)"""


# insights: the top three deduplicated player rows per match, ranked by predicted impact.
INSIGHTS_CTE = f"""{DEDUPED_CTE}, {build_scored_cte()},
insights AS (
    SELECT scored.*, n_players, turnovers_avg, off_eff_avg, row_number() OVER (
        PARTITION BY match_id ORDER BY impact_pred DESC, team_key, row_pos)::INT AS rank_no
    FROM scored SEMI JOIN kept USING (match_id, team_key, row_pos)
    JOIN key_figures USING (match_id)
    QUALIFY rank_no <= 3
)"""

# catalog: the match files, with match ID and season parsed from the file name.
FILE_CATALOG_CTE = """
catalog AS (
    SELECT *, file_name[:-6] AS stem, string_split(stem, '_')[-1] AS last_token,
        regexp_full_match(stem, 'data_[^_]+_[0-9]{4}') AS is_dated,
        CASE WHEN is_dated THEN string_split(stem, '_')[2] ELSE last_token END AS match_id,
        CASE WHEN is_dated THEN last_token END AS season
    FROM match_files WHERE ends_with(file_name, '.json') AND NOT contains(file_name, '/')
)"""


def build_documents_ctes(team_keys: str = "['1']", selection: str = "") -> str:
    """Build the CTEs that parse and validate match files.

    ``judged`` holds each file's rejection reason, if any. ``lines`` and ``numbers`` hold the rows
    and statistics of all files, and ``latest`` holds the latest valid file for each match.
    """
    return f"""{FILE_CATALOG_CTE},
sides AS (
    SELECT file_id, team_key, json_valid(body) AS is_json,
        (CASE WHEN is_json THEN body END)::JSON -> ('$.tm."' || team_key || '"') AS side
    FROM (SELECT *, unnest({team_keys}) AS team_key FROM catalog)
    WHERE contains(file_name, '{selection}')
),
lines AS (
    SELECT file_id, team_key, side ->> '$.name' AS team, -1 AS row_pos, 'team' AS row_kind,
        NULL AS player_id, side AS fields
    FROM sides
    UNION ALL
    SELECT file_id, team_key, side ->> '$.name',
        (generate_subscripts(json_keys(side, '$.pl'), 1) - 1)::INT, 'player',
        unnest(json_keys(side, '$.pl')), unnest(side -> '$.pl.*')
    FROM sides
),
numbers AS (
    SELECT file_id, team_key, row_pos, player_id, stat, cell::DOUBLE AS stat_value
    FROM (SELECT *, unnest(json_keys(fields)) AS stat, unnest(fields -> '$.*') AS cell FROM lines)
    WHERE starts_with(stat, CASE WHEN row_pos = -1 THEN 'tot_s' ELSE 's' END)
        AND json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
),
faults AS (
    SELECT file_id, min(CASE
        WHEN NOT is_json THEN 1
        WHEN json_type(side) IS DISTINCT FROM 'OBJECT' THEN 2
        WHEN NOT json_exists(side, '$.name') THEN 3
        WHEN all_named IS NULL THEN 4
        WHEN NOT all_named THEN 5
        WHEN coalesce(n_required, 0) < {len(REQUIRED)} THEN 6 END) AS fault
    FROM sides
    LEFT JOIN (
        SELECT file_id, team_key, bool_and(json_exists(fields, '$.name') IS TRUE) AS all_named
        FROM lines WHERE row_pos >= 0 GROUP BY ALL) USING (file_id, team_key)
    LEFT JOIN (
        SELECT file_id, team_key, count(DISTINCT stat) AS n_required
        FROM numbers WHERE stat IN {REQUIRED} GROUP BY ALL) USING (file_id, team_key)
    GROUP BY file_id
),
judged AS (
    SELECT catalog.* EXCLUDE (body), ['malformed_json', 'missing_team', 'missing_team_name',
        'missing_players', 'missing_player_name', 'missing_stat'][fault] AS reason
    FROM catalog JOIN faults USING (file_id)
),
latest AS (
    SELECT file_id, match_id, season FROM judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY arrived_at DESC, file_id DESC) = 1
)"""


def build_processed_ctes(
    team_keys: str = "['1']", selection: str = "", files: str = "latest"
) -> str:
    """Extend ``build_documents_ctes`` with ``processed``: the rows of ``files`` with metrics."""
    required_stat_aggs = ", ".join(
        f"max(stat_value) FILTER (stat = '{name}') AS {name.lower()}"
        for name in REQUIRED
    )
    return f"""{build_documents_ctes(team_keys, selection)},
flattened AS (
    SELECT match_id, season, team_key, row_pos, row_kind, file_id, team, lines.player_id,
        CASE WHEN row_pos >= 0 THEN fields ->> '$.name' END AS name,
        CASE WHEN row_pos >= 0 THEN coalesce(fields ->> '$.shirtNumber', 'N/A') END AS shirt,
        count(stat)::INT AS n_stats, coalesce(sum(stat_value ORDER BY stat), 0) AS stat_sum,
        {required_stat_aggs}
    FROM {files} JOIN lines USING (file_id) LEFT JOIN numbers USING (file_id, team_key, row_pos)
    GROUP BY ALL
),
processed AS (
    SELECT *, coalesce(tot_spoints, spoints) AS points FROM ({with_metrics_sql("flattened")})
)"""
