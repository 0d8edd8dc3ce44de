"""DuckDB reference queries that the tests use to verify the output of the audit jobs."""


def _build_key_checks_sql(table: str, *key_cols: str) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
    return f"""
SELECT '{table}', 'null_key', count(*) FROM {table} WHERE NOT ({key_not_null})
UNION ALL
SELECT '{table}', 'duplicate_key', count(*)
FROM (SELECT 1 FROM {table} WHERE {key_not_null} GROUP BY {", ".join(key_cols)} HAVING count(*) > 1)
"""


CONSTRAINT_VIOLATIONS = f"""
SELECT 'devices' AS table_name, 'bad_label' AS rule, count(*) AS violations FROM devices
WHERE device_type NOT IN ('phone', 'desktop', 'tablet', 'tv', 'kiosk', 'crawler')
UNION ALL {_build_key_checks_sql("devices", "device_id")}
UNION ALL {_build_key_checks_sql("game_details", "game_id", "team_id", "player_id")}
UNION ALL {_build_key_checks_sql("actor_film_updates", "actorid", "filmid")}
UNION ALL {_build_key_checks_sql("match_details", "match_id", "player_gamertag")}
UNION ALL {_build_key_checks_sql("medals_matches_players", "match_id", "player_gamertag", "medal_id")}
"""

LATE_ARRIVALS = """
SELECT event_time::DATE AS activity_date,
       greatest(received_at::DATE - activity_date, 0)::INT AS days_late,
       count(*) OVER (PARTITION BY activity_date, days_late) AS hits,
       cume_dist() OVER (PARTITION BY activity_date ORDER BY days_late) AS complete_share
FROM web_events WHERE event_time IS NOT NULL AND received_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY activity_date, days_late) = 1
"""
