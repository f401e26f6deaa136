"""DuckDB SQL equivalents of the behaviour jobs."""

from appgauge.sources.sql import APP_EVENTS_CTE


def sessions_sql(rows: str = "true") -> str:
    """Build a query that sessionizes events matching the `rows` predicate."""
    return f"""
WITH {APP_EVENTS_CTE},
used AS (FROM events WHERE {rows}),
starts AS (
    SELECT user_id, ts AS session_start FROM used
    QUALIFY coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true)
)
SELECT used.user_id, session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (is_view) AS views, count(*) FILTER (is_like) AS likes, count(*) FILTER (is_message) AS messages
FROM used ASOF JOIN starts ON used.user_id = starts.user_id AND ts >= session_start
GROUP BY 1, 2"""


USER_SESSIONS_SQL = sessions_sql()

FEED_TO_MESSENGER_FUNNEL_SQL = f"""
WITH {APP_EVENTS_CTE},
viewers AS (SELECT day, user_id, min(ts) AS t1 FROM events WHERE is_view GROUP BY ALL),
likers AS (
    SELECT day, user_id, t1, min(ts) FILTER (is_like AND ts >= t1) AS t2
    FROM viewers JOIN events USING (day, user_id) GROUP BY ALL
),
senders AS (
    SELECT day, user_id, t1, t2, min(ts) FILTER (is_message AND ts >= t2) AS t3
    FROM likers JOIN events USING (day, user_id) GROUP BY ALL
)
SELECT day, count(t1) AS viewed, count(t2) AS liked, count(t3) AS messaged,
       avg((epoch_us(t3) - epoch_us(t1)) / 1e6) AS mean_seconds
FROM senders GROUP BY day"""

LIKE_ATTRIBUTION_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT l.user_id, l.target_id AS post_id, l.ts AS liked_at, max(v.ts) AS viewed_at,
       (epoch_us(l.ts) - epoch_us(max(v.ts))) / 1e6 AS seconds_to_like
FROM (FROM events WHERE is_like AND target_id IS NOT NULL) l
LEFT JOIN (FROM events WHERE is_view) v ON v.user_id = l.user_id AND v.target_id = l.target_id AND v.ts <= l.ts
GROUP BY 1, 2, 3"""

TOP_POSTS_DAILY_SQL = f"""
WITH {APP_EVENTS_CTE},
posts AS (
    SELECT day, target_id AS post_id, count(*) FILTER (is_view) AS views, count(*) FILTER (is_like) AS likes,
           count(DISTINCT user_id) FILTER (is_view) AS viewers
    FROM events WHERE target_id IS NOT NULL GROUP BY day, target_id HAVING views > 0
)
SELECT *, likes / views AS ctr,
       row_number() OVER (PARTITION BY day ORDER BY views DESC, likes DESC, post_id)::INT AS place
FROM posts QUALIFY place <= 10"""

POST_LIFECYCLE_SQL = """
WITH posts AS (
    SELECT post_id, count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
           count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
           count(DISTINCT user_id) FILTER (action = 'like') AS likers,
           list(ts ORDER BY ts) FILTER (action = 'view') AS times
    FROM feed_actions
    WHERE post_id IS NOT NULL AND action IN ('view', 'like')
    GROUP BY post_id
), aged AS (
    SELECT *, [(epoch_us(ts) - epoch_us(times[1])) / 1e6 FOR ts IN times] AS ages FROM posts
)
SELECT post_id, views, likes, viewers, likers, likes / nullif(views, 0) AS ctr,
       times[1] AS first_viewed_at, times[-1] AS last_viewed_at,
       coalesce(len([age FOR age IN ages IF age < 86400]), 0) AS first_day_views,
       ages[(views + 1) // 2] AS seconds_to_half, ages[(9 * views + 9) // 10] AS seconds_to_90_pct
FROM aged
"""
