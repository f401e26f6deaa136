"""DuckDB SQL for the rows that the models score, with observed columns only and no predictions."""

from appgauge.clock import DEFAULT_RUN_DATE, start_of_week
from appgauge.sources.sql import APP_EVENTS_CTE

_MONDAY = f"DATE '{start_of_week(DEFAULT_RUN_DATE)}'"

HOURLY_TRAFFIC_SQL = f"""
WITH {APP_EVENTS_CTE},
hours AS (
    SELECT unnest(['Feednews', 'Messages']) AS product, range AS hour_start
    FROM range({_MONDAY}, {_MONDAY} + 7, INTERVAL 1 HOUR)
)
SELECT product, hour_start, count(ts) AS actual
FROM hours LEFT JOIN (SELECT *, date_trunc('hour', ts) AS hour_start FROM events) USING (product, hour_start)
GROUP BY ALL"""

LABELLED_BUCKETS_SQL = f"""
WITH {APP_EVENTS_CTE},
buckets AS (
    SELECT unnest(['Feednews', 'Messages']) AS product, range AS period
    FROM range({_MONDAY} - 7, {_MONDAY} + 7, INTERVAL 15 MINUTE)
)
SELECT *, EXISTS (
    FROM incidents i
    WHERE i.product = b.product AND greatest(period, started_at::TIMESTAMP)
        < least(period + INTERVAL 15 MINUTE, coalesce(ended_at, started_at + INTERVAL 15 MINUTE)::TIMESTAMP)
) AS in_incident
FROM (
    SELECT product, period, count(ts) AS events FROM buckets LEFT JOIN events USING (product, period) GROUP BY ALL
) b"""

CHURN_LABELS_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT user_id, count(DISTINCT day) FILTER (day BETWEEN {_MONDAY} - 14 AND {_MONDAY} - 1) AS active_days,
       NOT bool_or(day BETWEEN {_MONDAY} AND {_MONDAY} + 6) AS churned
FROM events GROUP BY user_id HAVING active_days > 0"""

LIKE_LABELS_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT user_id, target_id AS post_id, bool_or(is_like) AS liked
FROM events WHERE target_id IS NOT NULL GROUP BY user_id, target_id HAVING min(ts) FILTER (is_view) >= {_MONDAY}"""

USER_TOTALS_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT user_id, count(*) FILTER (is_view) AS views, count(*) FILTER (is_like) AS likes,
       count(*) FILTER (is_message) AS messages, count(DISTINCT day) AS active_days
FROM events GROUP BY user_id"""

LIKED_PAIRS_SQL = """
SELECT user_id, post_id,
       count(*) OVER own > 1 AND row_number() OVER (own ORDER BY min(ts) DESC, post_id DESC) = 1 AS is_held_out
FROM feed_actions WHERE action = 'like' AND post_id IS NOT NULL GROUP BY user_id, post_id
WINDOW own AS (PARTITION BY user_id)"""
