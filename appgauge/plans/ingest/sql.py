"""DuckDB SQL queries that reproduce the results of the ingest jobs."""

from appgauge.sources.schemas import ATTRIBUTES, FEED_EVENT_FIELDS
from appgauge.sources.sql import (
    APP_EVENTS_CTE,
    export_lines_cte,
    parse_integer_sql,
    parse_timestamp_sql,
)

_ATTRIBUTE_COLUMNS = ", ".join(ATTRIBUTES)
_FEED_FIELDS = ", ".join(FEED_EVENT_FIELDS)
_FEED_SUBQUERY = "(SELECT * REPLACE (ts::TIMESTAMP AS ts, arrived_at::TIMESTAMP AS arrived_at) FROM feed_actions)"

_PARSED_CTE = f"""{export_lines_cte("feed_exports")},
parsed AS (
    SELECT export_id, line_no, raw_line, {parse_timestamp_sql("f[1]")} AS ts,
           {parse_integer_sql("f[2]", "BIGINT")} AS user_id, {parse_integer_sql("f[3]", "BIGINT")} AS post_id, f[4] AS action,
           {parse_integer_sql("f[5]", "INT")} AS gender, {parse_integer_sql("f[6]", "INT")} AS age,
           f[7] AS os, f[8] AS country, f[9] AS source,
           CASE WHEN line_no = 1 THEN 'bad_header' WHEN len(f) <> 9 THEN 'field_count' WHEN ts IS NULL THEN 'bad_time'
                WHEN user_id IS NULL OR list_count([post_id, gender, age]) < list_count([f[3], f[5], f[6]])
                THEN 'bad_number' END AS reason
    FROM lines
    WHERE if(header = ['time', 'user_id', 'post_id', 'action', 'gender', 'age', 'os', 'country', 'source'],
             line_no > 1 AND raw_line <> '', line_no = 1)
)"""

FEED_TSV_INGEST_SQL = f"WITH {_PARSED_CTE} SELECT export_id, line_no, {_FEED_FIELDS} FROM parsed WHERE reason IS NULL"

FEED_TSV_QUARANTINE_SQL = f"""
WITH {_PARSED_CTE} SELECT export_id, line_no, reason, raw_line FROM parsed WHERE reason IS NOT NULL"""

FEED_EXPORT_MERGE_SQL = f"""
WITH {_PARSED_CTE},
inserted AS (SELECT {_FEED_FIELDS} FROM parsed WHERE reason IS NULL EXCEPT SELECT {_FEED_FIELDS} FROM {_FEED_SUBQUERY})
SELECT ts::DATE AS day, count(*) FILTER (NOT is_new) AS existing_rows, count(*) FILTER (is_new) AS inserted_rows,
       count(*) AS total_rows
FROM (SELECT ts, false AS is_new FROM {_FEED_SUBQUERY} UNION ALL SELECT ts, true FROM inserted) GROUP BY day"""

FEED_USER_DAY_EXTRACT_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT day AS event_date, user_id, gender, age, os,
       count(*) FILTER (is_view) AS views, count(*) FILTER (is_like) AS likes
FROM events WHERE NOT is_message GROUP BY ALL"""

EVENT_LOG_VALIDATION_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT product, day, count(*) AS total_rows,
       count(*) FILTER (faults[1]) AS missing_target, count(*) FILTER (faults[2]) AS missing_profile,
       count(*) FILTER (faults[3]) AS unknown_action, count(*) FILTER (faults[4]) AS unknown_source,
       count(*) FILTER (faults[5]) AS ahead_of_arrival, count(*) FILTER (NOT list_bool_or(faults)) AS clean_rows
FROM (
    SELECT *, [target_id IS NULL, gender IS NULL OR age IS NULL OR os IS NULL, NOT (is_view OR is_like OR is_message),
               coalesce(source NOT IN ('ads', 'organic'), true), ts > arrived_at] AS faults
    FROM events
)
GROUP BY product, day"""

ARRIVAL_LAG_REPORT_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT product, day, count(*) AS events, count(*) FILTER (arrived_at >= period + INTERVAL 15 MINUTE) AS missed_poll,
       count(*) FILTER (arrived_at >= day + INTERVAL 35 HOUR) AS missed_report,
       count(*) FILTER (arrived_at >= day + INTERVAL 36 HOUR) AS missed_load,
       quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.99) AS p99_lag, max(lag) AS max_lag
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS lag FROM events) GROUP BY product, day"""

FEED_LOG_COMPACTION_SQL = f"""
SELECT ts::DATE AS event_date, {_FEED_FIELDS}, min(arrived_at) AS arrived_at, count(*) AS copies
FROM {_FEED_SUBQUERY} GROUP BY {_FEED_FIELDS}"""

MESSAGE_LOG_COMPACTION_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT day AS event_date, ts, user_id, target_id AS receiver_id, {_ATTRIBUTE_COLUMNS},
       min(arrived_at) AS arrived_at, count(*) AS copies
FROM events WHERE is_message GROUP BY ALL"""

USER_DAY_INCREMENTAL_MERGE_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT day, user_id, count(*) FILTER (is_view) AS views, count(*) FILTER (is_like) AS likes,
       count(*) FILTER (is_message) AS messages_sent, max(arrived_at) AS last_arrived_at
FROM events GROUP BY day, user_id"""

_LATEST_ATTRIBUTES = ", ".join(
    f"last({name} ORDER BY ts, {name}) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ATTRIBUTES
)

USER_PROFILE_UPSERT_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT user_id, {_LATEST_ATTRIBUTES}, min(ts) AS first_seen, max(ts) AS last_seen FROM events GROUP BY user_id"""

USER_PROFILE_HISTORY_SQL = f"""
WITH {APP_EVENTS_CTE},
daily AS (
    SELECT user_id, day AS valid_from, {_ATTRIBUTE_COLUMNS} FROM events GROUP BY user_id, day, {_ATTRIBUTE_COLUMNS}
    QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY count(*) DESC, {_ATTRIBUTE_COLUMNS}) = 1
),
changes AS (
    FROM daily
    QUALIFY ({_ATTRIBUTE_COLUMNS}) IS DISTINCT FROM lag(({_ATTRIBUTE_COLUMNS})) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to FROM changes"""

DORMANT_USER_ERASURE_SQL = """
WITH logged AS (
    SELECT 'Feednews' AS product, ts, user_id, NULL AS receiver_id FROM feed_actions
    UNION ALL
    SELECT 'Messages', ts, user_id, receiver_id FROM message_actions
), dormant AS (
    SELECT user_id FROM logged GROUP BY user_id HAVING max(ts) < TIMESTAMPTZ '2023-12-29 00:00:00+00'
), marked AS (
    SELECT *, user_id IN (FROM dormant) AS erased, coalesce(receiver_id IN (FROM dormant), false) AS cleared FROM logged
)
SELECT product, (ts AT TIME ZONE 'UTC')::DATE AS event_date,
       count(*) FILTER (erased) AS rows_erased, count(DISTINCT user_id) FILTER (erased) AS users_erased,
       count(*) FILTER (cleared AND NOT erased) AS receivers_cleared,
       count(*) FILTER (NOT erased) AS rows_kept, count(DISTINCT user_id) FILTER (NOT erased) AS users_kept,
       count(*) FILTER (product = 'Messages' AND NOT erased AND (cleared OR receiver_id IS NULL)) AS null_receivers
FROM marked
GROUP BY ALL
"""

LOG_BUCKETING_SQL = """
WITH sides AS (
    SELECT ts, user_id, 'feed' AS side FROM feed_actions
    UNION ALL
    SELECT ts, user_id, 'sent' FROM message_actions
    UNION ALL
    SELECT ts, receiver_id, 'received' FROM message_actions WHERE receiver_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY event_date) AS of_day, count(*) OVER (PARTITION BY event_date, user_id) AS own
    FROM (SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS event_date FROM sides)
), judged AS (
    SELECT *, own * greatest(ceil(max(of_day) OVER () / 5000000), 8) * 8 > of_day AS is_heavy FROM counted
)
SELECT event_date, count(*) FILTER (side = 'feed') AS feed_rows, count(*) FILTER (side = 'sent') AS messages_sent,
       count(*) FILTER (side = 'received') AS messages_received, count(*) FILTER (is_heavy) AS heavy_rows,
       count(DISTINCT user_id) FILTER (is_heavy) AS heavy_users
FROM judged
GROUP BY event_date
"""
