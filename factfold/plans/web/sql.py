"""DuckDB reference queries that the tests use as the expected output of each web job."""

_HITS_CTES = """
hits AS (SELECT *, event_time::DATE AS d, date_trunc('month', event_time)::DATE AS month
         FROM web_events WHERE event_time IS NOT NULL),
counted AS (FROM hits WHERE host IS NOT NULL AND user_id IS NOT NULL),
user_days AS (SELECT DISTINCT user_id, d FROM hits WHERE user_id IS NOT NULL),
host_days AS (SELECT DISTINCT host, d FROM hits WHERE host IS NOT NULL),
activity AS (SELECT DISTINCT user_id, device_id, browser_type, d FROM hits
             WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND browser_type IS NOT NULL),
january AS (FROM activity WHERE d BETWEEN '2023-01-01' AND '2023-01-31')
"""

_ARCHIVE_CTES = r"""
documents AS (SELECT user_id, device_id, try_cast(device_activity_datelist AS JSON) AS doc
              FROM device_activity_archive),
date_arrays AS (
    SELECT user_id, device_id, 'unknown' AS browser_type, doc AS dates, 'array' AS json_kind
    FROM documents
    UNION ALL
    SELECT user_id, device_id, entry.key, entry.value, 'object'
    FROM documents, json_each(doc) entry WHERE json_type(doc) = 'OBJECT'),
archived AS (
    SELECT DISTINCT user_id, device_id, browser_type, try_cast(text AS DATE) AS d, json_kind
    FROM (SELECT *, unnest(dates ->> '$[*]') AS text FROM date_arrays
          WHERE json_type(dates) = 'ARRAY')
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL)
"""

_BROWSER_ENTRIES_EXPR = "list(struct_pack(browser_type, dates) ORDER BY browser_type)"


def _build_browser_datelists_sql(relation: str) -> str:
    return f"""(SELECT user_id, device_id, browser_type, list(DISTINCT d ORDER BY d) AS dates
                FROM {relation} GROUP BY ALL)"""


def _build_device_activity_sql(relation: str) -> str:
    return f"""
WITH {_HITS_CTES}
SELECT * FROM (SELECT user_id, device_id, {_BROWSER_ENTRIES_EXPR} AS device_activity_datelist
               FROM {_build_browser_datelists_sql(relation)} GROUP BY ALL)
JOIN (SELECT user_id, device_id,
             list_sort(list(DISTINCT strftime(d, '%Y%m%d')::INT)) AS datelist_int
      FROM {relation} GROUP BY ALL) USING (user_id, device_id)
"""


def _build_archive_merge_sql(new_activity: str) -> str:
    relation = (
        f"(SELECT * EXCLUDE (json_kind) FROM archived UNION ALL FROM {new_activity})"
    )
    return f"""
WITH {_HITS_CTES}, {_ARCHIVE_CTES}
SELECT user_id, device_id,
       coalesce({_BROWSER_ENTRIES_EXPR} FILTER (dates IS NOT NULL), []) AS device_activity_datelist
FROM device_activity_archive FULL JOIN {_build_browser_datelists_sql(relation)} USING (user_id, device_id)
GROUP BY ALL
"""


JANUARY_DEVICE_ACTIVITY = _build_device_activity_sql("january")

ALL_DEVICE_ACTIVITY = _build_device_activity_sql("activity")

MERGED_DEVICE_ACTIVITY = _build_archive_merge_sql("january")

NEW_PAIR_DEVICE_ACTIVITY = f"""
SELECT t.*, a.user_id IS NULL AS inserted
FROM ({_build_archive_merge_sql("january ANTI JOIN device_activity_archive USING (user_id, device_id)")}) t
LEFT JOIN device_activity_archive a ON a.user_id = t.user_id AND a.device_id = t.device_id
"""

DEVICE_ACTIVITY_JSON = f"""
WITH {_HITS_CTES}
SELECT user_id, device_id,
       to_json(map_from_entries({_BROWSER_ENTRIES_EXPR}))::VARCHAR AS device_activity_datelist
FROM {_build_browser_datelists_sql("january")} GROUP BY ALL
"""

ARCHIVE_WITH_INTEGER_DATES = f"""
WITH {_ARCHIVE_CTES}
SELECT user_id, device_id, device_activity_datelist,
       list_sort(list_distinct(list(strftime(d, '%Y%m%d')::INT))) AS datelist_int
FROM device_activity_archive LEFT JOIN archived USING (user_id, device_id) GROUP BY ALL
"""

ARCHIVED_DAYS = f"""
WITH {_ARCHIVE_CTES}
SELECT user_id, device_id, browser_type, d AS activity_date, json_kind FROM archived
"""

REGISTERED_BROWSER_DAYS = f"""
WITH {_HITS_CTES}
SELECT user_id, device_id, devices.browser_type, list(DISTINCT d ORDER BY d) AS activity_dates
FROM hits JOIN (SELECT DISTINCT device_id, browser_type FROM devices) devices USING (device_id)
WHERE month = '2023-01-01' AND user_id IS NOT NULL AND devices.browser_type IS NOT NULL
GROUP BY ALL
"""

ACTIVITY_BITMASKS = f"""
WITH {_HITS_CTES}
SELECT user_id, device_id, sum(DISTINCT pow(2, day(d) - 1))::BIGINT AS activity_bits,
       count(DISTINCT d)::INT AS active_days, max(d) >= '2023-01-25' AS weekly_active,
       (DATE '2023-01-31' - max(d))::INT AS days_since_active
FROM january GROUP BY ALL
"""

BROWSER_HISTORY = f"""
WITH {_HITS_CTES},
weekly AS (
    SELECT device_id, date_trunc('week', d)::DATE AS week,
           first(browser_type ORDER BY event_time DESC, browser_type NULLS LAST) AS browser_type
    FROM hits WHERE device_id IS NOT NULL GROUP BY ALL)
SELECT device_id, browser_type, min(week) AS start_week, max(week) AS end_week
FROM (SELECT *, week - 7 * (row_number() OVER (
          PARTITION BY device_id, browser_type ORDER BY week))::INT AS island FROM weekly)
GROUP BY device_id, browser_type, island
"""

HOST_DATELISTS = f"""
WITH {_HITS_CTES}
SELECT host, list(d ORDER BY d) AS host_activity_datelist FROM host_days GROUP BY host
"""

HOST_DAILY_METRICS = f"""
WITH {_HITS_CTES}
SELECT month, host, day(d)::INT AS day, count(user_id) AS daily_hits,
       count(DISTINCT user_id) AS daily_unique_visitors, count(*) AS all_hits
FROM hits WHERE host IS NOT NULL GROUP BY ALL
"""

_DAILY_SLOTS_CTES = f"""{_HITS_CTES},
slots AS (
    SELECT month, host, d, count(user_id) AS n, count(DISTINCT user_id) AS visitors,
           count(DISTINCT (user_id, received_at::DATE)) FILTER (user_id IS NOT NULL)
               AS delivered_visitors
    FROM (SELECT month, host, month + unnest(range(day(last_day(month))))::INT AS d
          FROM (SELECT DISTINCT month, host FROM counted))
    LEFT JOIN counted USING (month, host, d) GROUP BY ALL)
"""

HOST_MONTHLY_ARRAYS = f"""
WITH {_DAILY_SLOTS_CTES}
SELECT month, host, list(n ORDER BY d) AS hit_array,
       list(visitors ORDER BY d) AS unique_visitors_array
FROM slots GROUP BY ALL
"""

HOST_MONTHLY_ARRAYS_ALL_HITS = f"""
SELECT month, host, [coalesce(hits[n], 0) FOR n IN days] AS hit_array,
       [coalesce(visitors[n], 0) FOR n IN days] AS unique_visitors_array
FROM (SELECT month, host, generate_series(1, day(last_day(month)))::INT[] AS days,
             map(list(day), list(all_hits)) AS hits,
             map(list(day), list(daily_unique_visitors)) AS visitors
      FROM ({HOST_DAILY_METRICS}) GROUP BY month, host)
"""

ADDITIVE_HOST_MONTHLY_ARRAYS = f"""
WITH {_DAILY_SLOTS_CTES}
SELECT month, host, list_resize(list(n ORDER BY d), 31) AS hit_array,
       list_resize(list(delivered_visitors ORDER BY d), 31) AS unique_visitors_array
FROM slots GROUP BY ALL
"""

HOST_MONTHLY_TREND = f"""
WITH {_DAILY_SLOTS_CTES},
months AS (
    SELECT month, host, sum(n)::BIGINT AS hits, day(first(d ORDER BY n DESC, d))::INT AS peak_day,
           list(running::BIGINT ORDER BY d) AS running_hits
    FROM (SELECT *, sum(n) OVER (PARTITION BY month, host ORDER BY d) AS running FROM slots)
    GROUP BY ALL)
SELECT m.*, m.hits / earlier.hits - 1 AS growth
FROM months m
LEFT JOIN months earlier ON earlier.host = m.host AND earlier.month + INTERVAL 1 MONTH = m.month
"""

ALL_HOSTS_MONTHLY_ARRAYS = f"""
WITH {_DAILY_SLOTS_CTES}
SELECT month, (SELECT count(DISTINCT host) FROM counted c WHERE c.month = days.month) AS hosts,
       list(n ORDER BY d) AS hit_array, list(visitors ORDER BY d) AS host_visitors_array,
       list(active ORDER BY d) AS active_hosts_array
FROM (SELECT month, d, sum(s.n)::BIGINT AS n, sum(visitors)::BIGINT AS visitors,
             count(*) FILTER (s.n > 0) AS active
      FROM slots s GROUP BY ALL) days
GROUP BY month
"""

LATE_HIT_CORRECTIONS = f"""
WITH {_HITS_CTES}
SELECT host, d AS activity_date, count(*) FILTER (on_time) AS hits_before, count(*) AS hits_after,
       count(DISTINCT user_id) FILTER (on_time) AS visitors_before,
       count(DISTINCT user_id) AS visitors_after
FROM (SELECT *, received_at IS NULL OR received_at::DATE <= d AS on_time FROM counted)
GROUP BY host, d HAVING NOT bool_and(on_time)
"""

HOST_INACTIVITY_GAPS = f"""
WITH {_HITS_CTES}
SELECT host, d + 1 AS gap_start, following - 1 AS gap_end, (following - d - 1)::INT AS gap_days
FROM (SELECT *, lead(d) OVER (PARTITION BY host ORDER BY d) AS following FROM host_days)
WHERE following > d + 1
"""

HOST_DEVICE_SHARE = f"""
WITH {_HITS_CTES}
SELECT month, host, device_type, count(*) AS hits, count(DISTINCT user_id) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY month, host) AS hit_share
FROM (SELECT *, coalesce((SELECT min(device_type) FROM devices WHERE device_id = hits.device_id),
                         'unknown') AS device_type
      FROM hits WHERE host IS NOT NULL)
GROUP BY month, host, device_type
"""

WEB_TABLE_COUNTS = f"""
WITH {_HITS_CTES}
SELECT 'user_devices_cumulated' AS target, date_trunc('month', d)::DATE AS month,
       count(DISTINCT (user_id, device_id)) AS active_keys, count(*) AS entries,
       NULL::BIGINT AS hits
FROM activity GROUP BY 2
UNION ALL
SELECT 'hosts_cumulated', date_trunc('month', d)::DATE, count(DISTINCT host), count(*), NULL
FROM host_days GROUP BY 2
UNION ALL
SELECT 'host_activity_reduced', month, count(DISTINCT host), count(DISTINCT (host, d)), count(*)
FROM counted GROUP BY 2
"""

DISTINCT_HITS = """
SELECT user_id, device_id, browser_type, host, url, event_time, min(received_at) AS received_at,
       count(*) AS copies
FROM web_events GROUP BY ALL
"""

ROLLING_ACTIVE_USERS = f"""
WITH {_HITS_CTES}
SELECT host, activity_date, count(DISTINCT user_id) FILTER (d = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (d > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT host, user_id, d, d + unnest(range(28))::INT AS activity_date FROM counted)
GROUP BY host, activity_date HAVING max(d) = activity_date
"""

GROWTH_ACCOUNTING = f"""
WITH {_HITS_CTES},
today AS (SELECT user_id, d, d = min(d) OVER (PARTITION BY user_id) AS is_first FROM user_days),
yesterday AS (SELECT user_id, d + 1 AS d, true AS was_active FROM user_days)
SELECT d AS activity_date, count(*) FILTER (is_first) AS new_users,
       count(*) FILTER (NOT is_first AND was_active) AS retained_users,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS resurrected_users,
       count(*) FILTER (is_first IS NULL) AS churned_users
FROM today FULL JOIN yesterday USING (user_id, d)
WHERE d <= (SELECT max(d) FROM user_days) GROUP BY d
"""

RETENTION_COHORTS = f"""
WITH {_HITS_CTES},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (SELECT user_id, date_trunc('week', min(d))::DATE AS cohort_week FROM user_days
          GROUP BY user_id))
SELECT cohort_week, ((d - cohort_week) // 7)::INT AS weeks_since, cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention
FROM user_days JOIN cohorts USING (user_id) GROUP BY 1, 2, 3
"""

ACTIVITY_STREAKS = f"""
WITH {_HITS_CTES},
runs AS (
    SELECT user_id, min(d) AS start, count(*) AS days
    FROM (SELECT *, d - (row_number() OVER (PARTITION BY user_id ORDER BY d))::INT AS island
          FROM user_days)
    GROUP BY user_id, island)
SELECT user_id, sum(days)::INT AS active_days, count(*)::INT AS streaks,
       max(days)::INT AS longest_days, first(start ORDER BY days DESC, start) AS longest_start
FROM runs GROUP BY user_id
"""

SESSIONS = f"""
WITH {_HITS_CTES},
openings AS (
    SELECT user_id, event_time AS session_start FROM hits WHERE user_id IS NOT NULL
    QUALIFY coalesce(event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                                  + INTERVAL 30 MINUTE, true))
SELECT h.user_id, session_start, max(event_time) AS session_end, count(*) AS hits,
       count(DISTINCT host) AS hosts
FROM hits h ASOF JOIN openings o ON h.user_id = o.user_id AND event_time >= session_start
GROUP BY ALL
"""

_MARCH_5_CHANGE_TYPE_EXPR = """
CASE WHEN bool_and(event_time::DATE = '2023-03-05') THEN 'inserted'
     WHEN bool_or(event_time::DATE = '2023-03-05') THEN 'updated' ELSE 'kept' END AS change_type
"""

WEB_ROWS_AFTER_ONE_DAY = f"""
SELECT 'user_devices_cumulated' AS target, user_id, device_id, browser_type, NULL::TEXT AS host,
       NULL::DATE AS month, list_sort(list(DISTINCT event_time::DATE)) AS dates,
       NULL::BIGINT[] AS hit_array, NULL::BIGINT[] AS unique_visitors_array, {_MARCH_5_CHANGE_TYPE_EXPR}
FROM web_events WHERE COLUMNS('user_id|device_id|browser_type|event_time') IS NOT NULL
GROUP BY user_id, device_id, browser_type
UNION ALL BY NAME
SELECT 'hosts_cumulated' AS target, host, list_sort(list(DISTINCT event_time::DATE)) AS dates,
       {_MARCH_5_CHANGE_TYPE_EXPR}
FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY host
UNION ALL BY NAME
SELECT 'host_activity_reduced' AS target, * FROM ({HOST_MONTHLY_ARRAYS})
JOIN (SELECT date_trunc('month', event_time)::DATE AS month, host, {_MARCH_5_CHANGE_TYPE_EXPR}
      FROM web_events WHERE user_id IS NOT NULL GROUP BY month, host) USING (month, host)
"""

CRAWLER_CORRECTIONS = """
SELECT host, event_time::DATE AS activity_date, count(user_id) FILTER (NOT crawled) AS hits,
       count(DISTINCT user_id) FILTER (NOT crawled) AS visitors,
       count(user_id) - hits AS removed_hits,
       count(DISTINCT user_id) - visitors AS removed_visitors, NOT bool_and(crawled) AS still_active
FROM (SELECT *, EXISTS (FROM devices d WHERE d.device_id = e.device_id
                                         AND device_type = 'crawler') AS crawled
      FROM web_events e WHERE host IS NOT NULL AND event_time IS NOT NULL)
GROUP BY host, activity_date HAVING bool_or(crawled)
"""
