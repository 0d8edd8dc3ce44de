"""Declared schemas of the input tables."""

from pyspark.sql import DataFrame, SparkSession

_CREDIT_SCHEMA = (
    "actor string, actorid string, film string, year int, votes int, rating decimal(3,1), "
    "filmid string"
)

INPUT_SCHEMAS = {
    "actor_films": _CREDIT_SCHEMA,
    "actor_film_updates": f"update_id bigint, {_CREDIT_SCHEMA}",
    "actors_history_import": (
        "version_id bigint, actorid string, quality_class string, is_active boolean, "
        "start_date int, end_date int"
    ),
    "web_events": (
        "user_id bigint, device_id bigint, browser_type string, host string, url string, "
        "event_time timestamp_ntz, received_at timestamp_ntz"
    ),
    "devices": "device_id bigint, browser_type string, device_type string",
    "device_activity_archive": "user_id bigint, device_id bigint, device_activity_datelist string",
    "game_details": (
        "id bigint, game_id bigint, team_id bigint, player_id bigint, points int, rebounds int, "
        "assists int, remark string"
    ),
    "played_matches": (
        "match_id string, playlist_id string, mapid string, completion_date timestamp_ntz"
    ),
    "match_details": (
        "match_id string, player_gamertag string, player_total_kills bigint, "
        "player_total_headshots bigint, player_total_weapon_damage double, "
        "player_total_assists bigint, player_total_deaths bigint"
    ),
    "medals_matches_players": (
        "match_id string, player_gamertag string, medal_id bigint, medal_count bigint"
    ),
    "medals": "medal_id bigint, classification string, name string, description string",
    "maps": "mapid string, name string",
    "match_csv_lines": "file_name string, feed string, line_no int, line_text string",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
