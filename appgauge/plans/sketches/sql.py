"""DuckDB reference queries for the exact values that the sketches estimate."""

from appgauge.sources.sql import APP_EVENTS_CTE

EXACT_SEGMENT_REACH_SQL = f"""
WITH {APP_EVENTS_CTE},
segments AS (
    SELECT day, user_id, unnest(['gender', 'age', 'os', 'country', 'source']) AS dimension,
           unnest([gender::VARCHAR, age::VARCHAR, os, country, source]) AS dimension_value
    FROM events
)
SELECT grain, date_trunc(grain, day)::DATE AS period_start, dimension, dimension_value,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM segments)
WHERE dimension_value IS NOT NULL GROUP BY ALL"""

SORTED_DWELLS_SQL = f"""
WITH {APP_EVENTS_CTE},
views AS (
    SELECT day, min(os) AS os,
           (epoch_us(lead(ts) OVER (PARTITION BY user_id ORDER BY ts)) - epoch_us(ts)) / 1e6 AS dwell
    FROM events WHERE is_view GROUP BY day, user_id, ts
)
SELECT day, os, list(dwell ORDER BY dwell) AS dwells FROM views WHERE dwell <= 1800 GROUP BY day, os"""

ROWS_PER_ID_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT role, id, sum(count(*)) OVER (PARTITION BY role)::BIGINT AS role_rows, count(*) AS id_rows
FROM (
    SELECT unnest(if(is_message, ['sender', 'receiver'], ['feed_user', 'post'])) AS role,
           unnest([user_id, target_id]) AS id
    FROM events
)
WHERE id IS NOT NULL GROUP BY role, id"""
