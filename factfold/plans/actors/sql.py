"""DuckDB reference queries that the tests use to verify the output of the actor jobs."""

_FILM_STRUCT = "struct_pack(film, votes, rating, filmid)"

_QUALITY_CLASS_EXPR = """CASE WHEN sum(rating) > 8 * count(rating) THEN 'star'
                 WHEN sum(rating) > 7 * count(rating) THEN 'good'
                 WHEN sum(rating) > 6 * count(rating) THEN 'average'
                 WHEN count(rating) > 0 THEN 'bad' END"""

CORRECTED_CREDITS = """
SELECT * FROM actor_films ANTI JOIN actor_film_updates USING (actorid, filmid)
UNION ALL
SELECT * EXCLUDE (update_id) FROM actor_film_updates
WHERE update_id IN (SELECT max(update_id) FROM actor_film_updates
                    WHERE actorid IS NOT NULL AND filmid IS NOT NULL GROUP BY actorid, filmid)
"""


def _build_history_ctes(credits_sql: str = "FROM actor_films") -> str:
    return f"""
WITH credits AS ({credits_sql}),
years AS (SELECT actorid, year, {_QUALITY_CLASS_EXPR} AS class FROM credits WHERE year <= 2021
          GROUP BY actorid, year),
spine AS (SELECT actorid, unnest(range(min(year), 2022))::INT AS current_year FROM years
          GROUP BY actorid),
states AS (
    SELECT actorid, current_year, arg_max(class, year) AS quality_class,
           max(year) = current_year AS is_active
    FROM spine JOIN years USING (actorid) WHERE year <= current_year
    GROUP BY actorid, current_year),
versions AS (
    SELECT actorid, is_active, quality_class,
           min(current_year) AS start_date, max(current_year) AS end_date
    FROM (SELECT *, current_year - row_number() OVER (
              PARTITION BY actorid, is_active, quality_class ORDER BY current_year) AS island
          FROM states)
    GROUP BY actorid, is_active, quality_class, island)
"""


_BASE_HISTORY_CTES = _build_history_ctes()
_CORRECTED_HISTORY_CTES = _build_history_ctes(CORRECTED_CREDITS)

YEARLY_ROLLUP = f"""
SELECT actorid, year, min(actor) AS actor, list({_FILM_STRUCT} ORDER BY filmid) AS films,
       avg(rating) AS avg_rating, {_QUALITY_CLASS_EXPR} AS quality_class
FROM actor_films WHERE year IS NOT NULL GROUP BY actorid, year
"""

ALL_SNAPSHOTS = f"""{_BASE_HISTORY_CTES}
SELECT actorid, any_value(actor ORDER BY year, actor) AS actor, current_year,
       list({_FILM_STRUCT} ORDER BY year, filmid) AS films, quality_class, is_active
FROM states JOIN credits USING (actorid) WHERE year <= current_year
GROUP BY actorid, current_year, quality_class, is_active
"""

LATEST_SNAPSHOT = f"FROM ({ALL_SNAPSHOTS}) WHERE current_year = 2021"

CHANGE_STREAKS = f"""{_BASE_HISTORY_CTES}
SELECT actorid, current_year, s.quality_class, s.is_active,
       (max(start_date) = current_year AND count(*) > 1)::INT AS change_indicator,
       count(*) - 1 AS streak_id
FROM states s JOIN versions USING (actorid) WHERE start_date <= current_year
GROUP BY actorid, current_year, s.quality_class, s.is_active
"""

_HISTORY_SELECT = """
SELECT actorid, is_active, quality_class, 2021 AS current_year, start_date, end_date FROM versions
"""

HISTORY = _BASE_HISTORY_CTES + _HISTORY_SELECT

TWO_YEAR_HISTORIES = f"""{HISTORY}
UNION ALL
SELECT actorid, is_active, quality_class, 2020, start_date, least(end_date, 2020) FROM versions
WHERE start_date <= 2020
"""

REPAIRED_HISTORY = """
WITH usable AS (
    FROM actors_history_import
    WHERE actorid IS NOT NULL AND start_date <= end_date AND start_date <= 2021
      AND coalesce(quality_class, 'bad') IN ('star', 'good', 'average', 'bad', 'avg')),
years AS (
    SELECT s.actorid, year, count(version_id) AS claims,
           first(version_id ORDER BY start_date DESC, end_date, version_id DESC) AS winner
    FROM (SELECT actorid, unnest(range(min(start_date), 2022))::INT AS year FROM usable
          GROUP BY actorid) s
    LEFT JOIN usable u ON s.actorid = u.actorid AND year BETWEEN start_date AND end_date
    GROUP BY s.actorid, year),
states AS (
    SELECT y.*, is_active, quality_class, year - row_number() OVER (
               PARTITION BY y.actorid, is_active, quality_class ORDER BY year) AS island
    FROM (SELECT *, last_value(winner IGNORE NULLS) OVER (PARTITION BY actorid ORDER BY year) AS id
          FROM years) y
    JOIN usable ON version_id = id)
SELECT actorid, is_active, quality_class, 2021 AS current_year, min(year) AS start_date,
       max(year) AS end_date, count(*) FILTER (claims > 1) AS overlap_years,
       count(*) FILTER (claims = 0) AS filled_years, count(DISTINCT winner) AS source_versions
FROM states GROUP BY actorid, is_active, quality_class, island
"""

CORRECTED_HISTORY = _CORRECTED_HISTORY_CTES + _HISTORY_SELECT

HISTORY_CHANGES = f"""
WITH earlier AS ({_BASE_HISTORY_CTES} FROM versions), later AS ({_CORRECTED_HISTORY_CTES} FROM versions)
SELECT 'removed' AS change_type, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT 'added', * FROM (FROM later EXCEPT FROM earlier)
"""

YEARLY_TABLE_COUNTS = f"""{_BASE_HISTORY_CTES}
SELECT y::INT AS current_year,
       (SELECT count(*) FROM states s WHERE s.current_year = y) AS actors,
       (SELECT count(DISTINCT actorid) FROM credits WHERE year = y) AS active_actors,
       (SELECT count(*) FROM credits WHERE year <= y) AS credits,
       (SELECT count(*) FROM versions WHERE start_date <= y) AS history_rows,
       (SELECT count(*) FROM versions WHERE start_date = y) AS opened_rows
FROM range(2018, 2022) loaded(y)
"""

CREDITS_WITH_PRIOR_CLASS = f"""{_BASE_HISTORY_CTES}
SELECT c.actorid, filmid, year, rating, quality_class AS prior_class, is_active AS prior_active,
       start_date, end_date
FROM credits c
LEFT JOIN versions v ON v.actorid = c.actorid AND year - 1 BETWEEN start_date AND end_date
"""

CLASS_TRANSITIONS = f"""{_BASE_HISTORY_CTES}
SELECT *, actors / sum(actors) OVER (PARTITION BY current_year, from_class) AS share
FROM (SELECT b.current_year, coalesce(a.quality_class, 'unrated') AS from_class,
             coalesce(b.quality_class, 'unrated') AS to_class, count(*) AS actors
      FROM states a JOIN states b ON a.actorid = b.actorid AND a.current_year + 1 = b.current_year
      GROUP BY ALL)
"""

CLASS_HEADCOUNT = f"""{_BASE_HISTORY_CTES}
SELECT current_year AS year, coalesce(s.quality_class, 'unrated') AS quality_class, s.is_active,
       count(*) AS actors, avg(current_year - start_date + 1) AS avg_years_held
FROM states s JOIN versions USING (actorid) WHERE current_year BETWEEN start_date AND end_date
GROUP BY ALL
"""

COMEBACKS = f"""{_BASE_HISTORY_CTES}
SELECT v.actorid, start_date AS idle_from, end_date AS idle_to,
       end_date - start_date + 1 AS idle_years,
       v.quality_class AS class_before, s.quality_class AS class_after
FROM versions v JOIN states s ON s.actorid = v.actorid AND s.current_year = end_date + 1
WHERE NOT v.is_active
"""

CAREER_SUMMARY = """
SELECT actorid, count(*) AS film_count, coalesce(sum(votes), 0)::BIGINT AS total_votes,
       (sum(rating * votes) FILTER (votes > 0))::DOUBLE
           / sum(votes) FILTER (votes > 0 AND rating IS NOT NULL) AS weighted_rating,
       first(filmid ORDER BY rating DESC, votes DESC NULLS LAST, filmid)
           FILTER (rating IS NOT NULL) AS best_filmid
FROM actor_films WHERE year <= 2021 GROUP BY actorid
"""
