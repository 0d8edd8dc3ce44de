"""DuckDB reference queries for the match jobs. Tests compare each job's output against them."""

_METRIC_COLUMNS = """player_total_kills, player_total_headshots, player_total_weapon_damage,
              player_total_assists, player_total_deaths"""


def _build_ranking_sql(
    subquery: str, score_col: str, tiebreaker_col: str, partition_by: str = ""
) -> str:
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    order_clause = f"ORDER BY {score_col} DESC NULLS LAST, {tiebreaker_col} NULLS LAST"
    return f"SELECT *, row_number() OVER ({partition_clause} {order_clause}) AS position FROM ({subquery})"


PLAYER_PERFORMANCE = (
    f"SELECT match_id, player_gamertag, {_METRIC_COLUMNS} FROM match_details"
)

MATCH_GRAIN_JOIN = f"""
SELECT m.*, d.player_gamertag, {_METRIC_COLUMNS},
       a.player_gamertag AS award_gamertag, medal_id, medal_count
FROM played_matches m JOIN match_details d USING (match_id)
JOIN medals_matches_players a USING (match_id)
"""

PLAYER_GRAIN_JOIN = f"""
SELECT * EXCLUDE (award_gamertag) FROM ({MATCH_GRAIN_JOIN}) WHERE award_gamertag = player_gamertag
"""

AWARDS_WITH_MEDALS = "SELECT * FROM medals_matches_players JOIN medals USING (medal_id)"

MEDAL_MAP_NAME_JOIN = "SELECT * FROM medals JOIN maps USING (name)"

DIMENSION_VALUES = """
SELECT 'medal_type' AS list_name, * FROM medals
UNION SELECT 'medal_name', NULL, NULL, name, NULL FROM medals
UNION SELECT 'map_name', NULL, NULL, name, NULL FROM maps
"""

KILL_TOTALS = """
SELECT player_gamertag, count(player_total_kills) AS games,
       coalesce(sum(player_total_kills), 0)::BIGINT AS kills,
       sum(player_total_kills) / count(player_total_kills) AS avg_kills
FROM match_details GROUP BY player_gamertag
"""

PLAYER_RANKING = _build_ranking_sql(
    f"SELECT * EXCLUDE (kills) FROM ({KILL_TOTALS})", "avg_kills", "player_gamertag"
)

PLAYLIST_RANKING = _build_ranking_sql(
    "SELECT playlist_id, count(*) AS times_played FROM played_matches GROUP BY ALL",
    "times_played",
    "playlist_id",
)

MAP_RANKING = _build_ranking_sql(
    """SELECT mapid, name, count(*) AS times_played
       FROM played_matches LEFT JOIN maps USING (mapid) GROUP BY ALL""",
    "times_played",
    "mapid",
)

_AWARDS_WITH_MAPS = """
medals_matches_players JOIN medals USING (medal_id)
JOIN played_matches USING (match_id) JOIN maps USING (mapid)
"""

SPREE_COUNTS = f"""
SELECT maps.name, count(*) AS killing_spree_count,
       coalesce(sum(medal_count), 0)::BIGINT AS medals_won
FROM {_AWARDS_WITH_MAPS} WHERE medals.name = 'Killing Spree' GROUP BY ALL
"""

SPREE_RANKING = _build_ranking_sql(SPREE_COUNTS, "killing_spree_count", "name")

TOP_ANSWERS = f"""
SELECT question, position::INT AS position, answer, score::DOUBLE AS score FROM (
    SELECT 'player_avg_kills', position, player_gamertag, avg_kills FROM ({PLAYER_RANKING})
    UNION ALL
    SELECT 'playlist_plays', position, playlist_id, times_played FROM ({PLAYLIST_RANKING})
    UNION ALL
    SELECT 'map_plays', position, mapid, times_played FROM ({MAP_RANKING})
    UNION ALL
    SELECT 'map_killing_sprees', position, name, killing_spree_count FROM ({SPREE_RANKING})
) answers(question, position, answer, score)
WHERE position <= 20
"""

_PLAYLIST_AVERAGES = """
SELECT playlist_id, player_gamertag, count(*) AS games,
       sum(player_total_kills) / count(*) AS avg_kills
FROM match_details JOIN played_matches USING (match_id)
WHERE playlist_id IS NOT NULL AND player_gamertag IS NOT NULL AND player_total_kills IS NOT NULL
GROUP BY ALL
"""

BEST_PLAYERS_PER_PLAYLIST = f"""
SELECT playlist_id, position::INT AS position, player_gamertag, games, avg_kills
FROM ({_build_ranking_sql(_PLAYLIST_AVERAGES, "avg_kills", "player_gamertag", "playlist_id")})
WHERE position <= 10
"""

PAIR_WEIGHTED_PLAYER_RANKING = _build_ranking_sql(
    f"""SELECT award_gamertag AS player_gamertag,
               sum(player_total_kills) / count(player_total_kills) AS avg_kills
        FROM ({MATCH_GRAIN_JOIN}) GROUP BY award_gamertag""",
    "avg_kills",
    "player_gamertag",
)

PAIR_WEIGHTED_PLAY_COUNTS = _build_ranking_sql(
    f"""WITH pairs AS ({MATCH_GRAIN_JOIN})
        SELECT 'playlist_id' AS dimension, playlist_id AS id, count(*) AS times_played
        FROM pairs GROUP BY playlist_id
        UNION ALL SELECT 'mapid', mapid, count(*) FROM pairs GROUP BY mapid""",
    "times_played",
    "id",
    "dimension",
)

PAIR_WEIGHTED_MAP_MEDALS = _build_ranking_sql(
    f"""SELECT name, count(medal_id) AS killing_spree_count
        FROM ({MATCH_GRAIN_JOIN}) JOIN maps USING (mapid) GROUP BY name""",
    "killing_spree_count",
    "name",
)

PAIR_WEIGHTED_PLAYLIST_MAP_SUMMARY = f"""
SELECT playlist_id, mapid, avg(player_total_kills) AS avg_kills, count(*) AS total_plays
FROM ({MATCH_GRAIN_JOIN}) GROUP BY ALL
"""

PLAYLIST_MAP_SUMMARY = """
SELECT playlist_id, mapid, avg(player_total_kills) AS avg_kills,
       count(DISTINCT match_id) AS total_plays
FROM match_details JOIN played_matches USING (match_id) GROUP BY ALL
"""

MAP_MEDAL_MIX = f"""
SELECT *, medals_won / (SELECT count(*) FROM played_matches WHERE mapid = won.mapid)
              AS medals_per_match,
       medals_won / nullif(sum(medals_won) OVER (PARTITION BY mapid), 0) AS share
FROM (SELECT mapid, classification, maps.name AS map_name,
             coalesce(sum(medal_count), 0)::BIGINT AS medals_won
      FROM {_AWARDS_WITH_MAPS} GROUP BY ALL) won
"""

INCOMPLETE_MATCHES = """
WITH ids AS (SELECT match_id AS id FROM played_matches UNION SELECT match_id FROM match_details
             UNION SELECT match_id FROM medals_matches_players)
SELECT * FROM (
    SELECT id AS match_id,
           EXISTS (FROM played_matches WHERE match_id = id) AS has_match,
           EXISTS (FROM played_matches JOIN maps USING (mapid) WHERE match_id = id) AS has_map,
           (SELECT count(*) FROM match_details WHERE match_id = id) AS detail_rows,
           (SELECT count(*) FROM medals_matches_players WHERE match_id = id) AS award_rows,
           (SELECT count(*) FROM medals_matches_players
            ANTI JOIN match_details USING (match_id, player_gamertag)
            WHERE match_id = id) AS awards_without_player,
           (SELECT count(*) FROM medals_matches_players ANTI JOIN medals USING (medal_id)
            WHERE match_id = id) AS awards_without_medal
    FROM ids WHERE id IS NOT NULL)
WHERE NOT has_match OR NOT has_map OR detail_rows = 0 OR award_rows = 0
   OR awards_without_player > 0 OR awards_without_medal > 0
"""

SCORECARDS = """
WITH won AS (SELECT match_id, player_gamertag, medal_id, max(medal_count) AS medal_count
             FROM medals_matches_players WHERE medal_id IS NOT NULL GROUP BY ALL),
players AS (
    SELECT match_id, player_gamertag, max(player_total_kills) AS kills,
           ARRAY(SELECT struct_pack(medal_id, medal_count) FROM won w
                 WHERE w.match_id = d.match_id AND w.player_gamertag = d.player_gamertag
                 ORDER BY medal_id) AS medals
    FROM match_details d WHERE player_gamertag IS NOT NULL GROUP BY match_id, player_gamertag)
SELECT match_id, playlist_id, name AS map_name,
       ARRAY(SELECT struct_pack(player_gamertag, kills, medals) FROM players p
             WHERE p.match_id = m.match_id ORDER BY player_gamertag) AS players
FROM played_matches m LEFT JOIN maps USING (mapid)
"""

CAREER_STATS = """
SELECT *, kills / nullif(deaths, 0) AS kill_death_ratio FROM (
    SELECT player_gamertag, count(DISTINCT match_id) AS match_count,
           coalesce(sum(player_total_kills), 0)::BIGINT AS kills,
           coalesce(sum(player_total_headshots), 0)::BIGINT AS headshots,
           coalesce(sum(player_total_assists), 0)::BIGINT AS assists,
           coalesce(sum(player_total_deaths), 0)::BIGINT AS deaths,
           (SELECT coalesce(sum(medal_count), 0)::BIGINT
            FROM (SELECT DISTINCT * FROM medals_matches_players) a
            WHERE a.player_gamertag = d.player_gamertag) AS medals_won
    FROM (SELECT DISTINCT * FROM match_details) d
    WHERE player_gamertag IS NOT NULL GROUP BY player_gamertag)
"""

PLAYER_MONTHLY_ARRAYS = """
WITH dated AS (
    SELECT *, completion_date::DATE AS d, date_trunc('month', completion_date)::DATE AS month
    FROM match_details JOIN played_matches USING (match_id)
    WHERE player_gamertag IS NOT NULL AND completion_date IS NOT NULL),
slots AS (
    SELECT month, player_gamertag, d, count(DISTINCT match_id) AS matches,
           coalesce(sum(player_total_kills), 0)::BIGINT AS kills
    FROM (SELECT *, month + unnest(range(day(last_day(month))))::INT AS d
          FROM (SELECT DISTINCT month, player_gamertag FROM dated))
    LEFT JOIN dated USING (month, player_gamertag, d) GROUP BY ALL)
SELECT month, player_gamertag, list(matches ORDER BY d) AS match_array,
       list(kills ORDER BY d) AS kill_array
FROM slots GROUP BY ALL
"""

# A CTE that splits correctly quoted CSV lines into fields, and the formats of typed values.
_RECORDS_CTE = r"""
records AS (
    SELECT file_name, feed, line_no, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda x: nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
    FROM match_csv_lines WHERE regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+'))
"""
_INTEGER_PATTERN = r"'^-?\d{1,18}$'"
_DECIMAL_PATTERN = r"'^-?\d{1,18}(\.\d+)?$'"
_TIMESTAMP_FORMAT = "'%Y-%m-%d %H:%M:%S'"

VALID_PERFORMANCE_RECORDS = f"""
WITH {_RECORDS_CTE}
SELECT f[1] AS match_id, f[2] AS player_gamertag, f[3]::BIGINT AS player_total_kills,
       f[4]::BIGINT AS player_total_headshots, f[5]::DOUBLE AS player_total_weapon_damage,
       f[6]::BIGINT AS player_total_assists, f[7]::BIGINT AS player_total_deaths
FROM records
WHERE feed = 'match_details' AND line_no > 1 AND len(f) = 7 AND f[1] IS NOT NULL
  AND list_bool_and([true, f[3] ~ {_INTEGER_PATTERN}, f[4] ~ {_INTEGER_PATTERN}, f[5] ~ {_DECIMAL_PATTERN}, f[6] ~ {_INTEGER_PATTERN},
                     f[7] ~ {_INTEGER_PATTERN}])
"""

MATCHES_AFTER_INGESTION = f"""
WITH {_RECORDS_CTE}
SELECT * FROM played_matches
UNION ALL (
    SELECT DISTINCT ON (f[1]) f[1], f[2], f[3], f[4]::TIMESTAMP FROM records
    WHERE feed = 'matches' AND line_no > 1 AND len(f) = 4
      AND f[1] IS NOT NULL AND f[1] NOT IN (SELECT match_id FROM played_matches)
      AND f[4] IS NOT DISTINCT FROM strftime(try_strptime(f[4], {_TIMESTAMP_FORMAT}), {_TIMESTAMP_FORMAT})
    ORDER BY file_name, line_no)
"""

INFERRED_CSV_SCHEMAS = f"""
WITH {_RECORDS_CTE},
cells AS (SELECT file_name, line_no, len(f) AS width, generate_subscripts(f, 1)::INT AS position,
                 unnest(f) AS v FROM records)
SELECT h.file_name, h.position, h.v AS column_name,
       CASE WHEN bool_and(c.v ~ {_INTEGER_PATTERN}) THEN 'bigint'
            WHEN bool_and(c.v ~ {_DECIMAL_PATTERN}) THEN 'double'
            WHEN bool_and(c.v = coalesce(strftime(try_strptime(c.v, {_TIMESTAMP_FORMAT}), {_TIMESTAMP_FORMAT}), ''))
                THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(c.v) AS filled, count(c.line_no) - count(c.v) AS nulls
FROM (FROM cells WHERE line_no = 1) h
LEFT JOIN (FROM cells WHERE line_no > 1) c USING (file_name, width, position)
GROUP BY ALL
"""
