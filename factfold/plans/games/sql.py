"""DuckDB reference queries that the tests use to verify the output of the box score jobs."""

_DEDUPLICATED_IDS = (
    "(SELECT min(id) FROM game_details GROUP BY game_id, team_id, player_id)"
)

DEDUPLICATED_ROWS = f"SELECT * FROM game_details WHERE id IN {_DEDUPLICATED_IDS}"

SECOND_BATCH_CHANGES = f"""
SELECT g.*, CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = id THEN 'kept'
                 ELSE 'replaced' END AS change_type, nullif(earlier, id) AS replaced_id
FROM game_details g
JOIN (SELECT min(id) AS id, min(id) FILTER (id % 10 != 0) AS earlier FROM game_details
      GROUP BY game_id, team_id, player_id) USING (id)
"""

DUPLICATE_ROWS = """
SELECT id, game_id, team_id, player_id, first(id) OVER w AS kept_id, row_number() OVER w AS row_num,
       (points, rebounds, assists, remark)
           IS DISTINCT FROM first((points, rebounds, assists, remark)) OVER w AS differs
FROM game_details
WINDOW w AS (PARTITION BY game_id, team_id, player_id ORDER BY id)
QUALIFY row_num > 1
"""

TEAM_GAME_TOTALS = f"""
SELECT game_id, team_id, count(*) FILTER (kept) AS players,
       coalesce(sum(g.points) FILTER (kept), 0)::BIGINT AS points,
       coalesce(sum(rebounds) FILTER (kept), 0)::BIGINT AS rebounds,
       coalesce(sum(assists) FILTER (kept), 0)::BIGINT AS assists,
       coalesce(sum(g.points) FILTER (NOT kept), 0)::BIGINT AS surplus_points
FROM (SELECT *, id IN {_DEDUPLICATED_IDS} AS kept FROM game_details) g
WHERE game_id IS NOT NULL AND team_id IS NOT NULL GROUP BY game_id, team_id
"""
