"""DuckDB SQL equivalents of the segment jobs."""

from appgauge.clock import DEFAULT_RUN_DATE
from appgauge.plans.ingest.sql import USER_PROFILE_HISTORY_SQL
from appgauge.sources.schemas import SEGMENT_COUNT_COLUMNS
from appgauge.sources.sql import APP_EVENTS_CTE

_COUNT_COLUMNS = ", ".join(SEGMENT_COUNT_COLUMNS)
_SUMS = ", ".join(f"sum({name})::BIGINT AS {name}" for name in SEGMENT_COUNT_COLUMNS)
_BOTH_PRODUCTS_FILTER = """bool_or(is_message) AND bool_or(NOT is_message)
        AND gender IS NOT NULL AND age IS NOT NULL AND os IS NOT NULL"""


def _segments_sql(
    rows: str = "true", profiles: str = _BOTH_PRODUCTS_FILTER, join: str = "LEFT"
) -> str:
    return f"""
WITH {APP_EVENTS_CTE},
used AS (SELECT * FROM events WHERE {rows}),
profiles AS (
    SELECT day, user_id, gender, age, os,
           count(*) FILTER (is_view) AS views, count(*) FILTER (is_like) AS likes,
           count(*) FILTER (is_message) AS messages_sent,
           count(DISTINCT target_id) FILTER (is_message) AS users_sent,
           row_number() OVER (PARTITION BY day, user_id ORDER BY gender, age, os) AS place
    FROM used GROUP BY day, user_id, gender, age, os
    HAVING {profiles}
),
received AS (
    SELECT day, target_id AS user_id, 1 AS place,
           count(*) AS messages_received, count(DISTINCT used.user_id) AS users_received
    FROM used WHERE is_message AND target_id IS NOT NULL GROUP BY day, target_id
),
credited AS (
    SELECT day, gender, age, os, {", ".join(f"coalesce({name}, 0) AS {name}" for name in SEGMENT_COUNT_COLUMNS)}
    FROM profiles {join} JOIN received USING (day, user_id, place)
)
SELECT day AS event_date, dimension, coalesce(label, 'unknown') AS dimension_value, {_SUMS}
FROM (
    SELECT *, 'gender' AS dimension, gender::VARCHAR AS label FROM credited
    UNION ALL SELECT *, 'age', age::VARCHAR FROM credited
    UNION ALL SELECT *, 'os', os FROM credited
)
GROUP BY ALL"""


SEGMENT_METRICS_SQL = _segments_sql()

SEGMENT_ETL_DAILY_SQL = _segments_sql(rows=f"day = DATE '{DEFAULT_RUN_DATE}' - 1")

SEGMENT_METRICS_ALL_USERS_SQL = _segments_sql(profiles="true", join="FULL")

SEGMENT_BACKFILL_SQL = f"""
WITH fresh AS ({SEGMENT_METRICS_SQL})
SELECT * FROM fresh
UNION ALL SELECT * FROM segment_history WHERE event_date NOT IN (SELECT event_date FROM fresh)"""

SEGMENT_LATE_RESTATEMENT_SQL = f"""
SELECT event_date, dimension, dimension_value, {_SUMS}
FROM (
    SELECT * FROM ({SEGMENT_METRICS_SQL})
    UNION ALL
    SELECT event_date, dimension, dimension_value, {", ".join(f"-{name}" for name in SEGMENT_COUNT_COLUMNS)}
    FROM ({_segments_sql(rows="arrived_at < day + INTERVAL 36 HOUR")})
)
GROUP BY event_date, dimension, dimension_value
HAVING {" OR ".join(f"sum({name}) <> 0" for name in SEGMENT_COUNT_COLUMNS)}"""

SEGMENT_TABLE_REPAIR_SQL = f"""
SELECT *, count(*) OVER segment AS copies
FROM segment_history
WINDOW segment AS (PARTITION BY event_date, dimension, dimension_value)
QUALIFY row_number() OVER (segment ORDER BY [{_COUNT_COLUMNS}] DESC) = 1"""

SEGMENT_TABLE_RECONCILIATION_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM segment_history
),
sizes AS (
    SELECT event_date, count(*) AS stored, count(DISTINCT (dimension, dimension_value)) AS segments
    FROM segment_history GROUP BY ALL
),
balanced AS (
    SELECT event_date
    FROM (
        SELECT event_date, dimension, {_SUMS}
        FROM segment_history WHERE dimension IN ('gender', 'age', 'os') GROUP BY ALL
    )
    GROUP BY event_date, {_COUNT_COLUMNS} HAVING count(*) = 3
)
SELECT event_date, coalesce(stored, 0) AS stored_rows, coalesce(stored - segments, 0) AS surplus_rows,
       balanced.event_date IS NOT NULL AS totals_agree,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN surplus_rows > 0 THEN 'repeated'
            WHEN NOT totals_agree THEN 'unbalanced' ELSE 'ok' END AS status
FROM calendar LEFT JOIN sizes USING (event_date) LEFT JOIN balanced USING (event_date)"""

SEGMENT_MESSAGE_FLOWS_SQL = f"""
WITH {APP_EVENTS_CTE}, versions AS ({USER_PROFILE_HISTORY_SQL})
SELECT event_date, dimension, sender_value, receiver_value, count(*) AS messages
FROM (
    SELECT day AS event_date, unnest(['gender', 'age', 'os']) AS dimension,
           unnest([m.gender::VARCHAR, m.age::VARCHAR, m.os]) AS sender_value,
           unnest([v.gender::VARCHAR, v.age::VARCHAR, v.os]) AS receiver_value
    FROM events m
    LEFT JOIN versions v ON v.user_id = target_id AND day >= valid_from AND day < coalesce(valid_to, 'infinity')
    WHERE is_message AND target_id IS NOT NULL
)
GROUP BY ALL"""

SEGMENT_CUBE_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT day AS event_date,
       ['gender+age+os', 'gender+age', 'gender+os', 'gender', 'age+os', 'age', 'os', 'all']
           [grouping(gender, age, os) + 1] AS slice,
       gender, age, os, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (is_view) AS views, count(*) FILTER (is_like) AS likes,
       count(*) FILTER (is_message) AS messages
FROM events GROUP BY day, CUBE (gender, age, os)"""
