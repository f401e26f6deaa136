"""DuckDB SQL equivalents of the audience jobs."""

from appgauge.sources.sql import APP_EVENTS_CTE

ROLLING_ACTIVE_USERS_SQL = f"""
WITH {APP_EVENTS_CTE},
active AS (SELECT DISTINCT unnest([product, 'App']) AS product, day, user_id FROM events),
calendar AS (
    SELECT unnest(['Feednews', 'Messages', 'App']) AS product, day
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM events)
)
SELECT c.product, c.day, count(DISTINCT user_id) FILTER (a.day = c.day) AS dau,
       count(DISTINCT user_id) FILTER (a.day > c.day - 7) AS wau, count(DISTINCT user_id) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM calendar c LEFT JOIN active a ON a.product = c.product AND a.day BETWEEN c.day - 27 AND c.day
GROUP BY 1, 2"""

RETENTION_COHORTS_SQL = f"""
WITH {APP_EVENTS_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_day, source) AS cohort_size
    FROM (SELECT DISTINCT ON (user_id) user_id, day AS cohort_day, source FROM events ORDER BY ts, source)
)
SELECT cohort_day, members.source, (day - cohort_day)::INT AS day_offset, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM members JOIN events USING (user_id) GROUP BY 1, 2, 3, 4"""

WEEKLY_AUDIENCE_FLOW_SQL = f"""
WITH {APP_EVENTS_CTE},
users AS (SELECT product, list(DISTINCT date_trunc('week', day)::DATE) AS weeks FROM events GROUP BY product, user_id),
calendar AS (
    SELECT product, unnest(generate_series(date_trunc('week', min(day)), max(day), INTERVAL 7 DAY))::DATE AS week_start
    FROM events GROUP BY product
)
SELECT product, week_start, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_users,
       count(*) FILTER (was_active AND NOT is_active) AS lost_users
FROM (
    SELECT product, week_start, list_min(weeks) = week_start AS is_new,
           list_contains(weeks, week_start) AS is_active, list_contains(weeks, week_start - 7) AS was_active
    FROM calendar JOIN users USING (product)
)
GROUP BY product, week_start"""

ENGAGEMENT_SPLIT_SQL = f"""
WITH {APP_EVENTS_CTE},
actors AS (
    SELECT day, user_id, bool_or(NOT is_message) AS reads, bool_or(is_message) AS sends FROM events GROUP BY ALL
),
receivers AS (SELECT DISTINCT day, target_id AS user_id FROM events WHERE is_message AND target_id IS NOT NULL)
SELECT day, count(*) FILTER (reads AND NOT sends) AS read_only, count(*) FILTER (reads AND sends) AS feed_and_messenger,
       count(*) FILTER (NOT reads) AS send_only, count(*) FILTER (reads IS NULL) AS receive_only,
       100 * feed_and_messenger / nullif(read_only + feed_and_messenger, 0) AS messaging_pct
FROM actors FULL JOIN receivers USING (day, user_id) GROUP BY day"""

USER_ACTIVITY_QUARTILES_SQL = f"""
WITH {APP_EVENTS_CTE},
counts AS (
    SELECT day, CASE WHEN is_view THEN 'views' WHEN is_like THEN 'likes' ELSE 'messages' END AS metric, count(*) AS n
    FROM events WHERE is_view OR is_like OR is_message GROUP BY day, metric, user_id
)
SELECT day, metric, count(*) AS users, avg(n) AS mean_count, q[1] AS q25, q[2] AS q50, q[3] AS q75,
       max(n) AS max_count, count(*) FILTER (n > q[3] + 3 * (q[3] - q[1])) AS heavy_users
FROM (SELECT *, quantile_cont(n, [0.25, 0.5, 0.75]) OVER (PARTITION BY day, metric) AS q FROM counts)
GROUP BY day, metric, q"""
