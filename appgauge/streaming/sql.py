"""DuckDB reference queries for the final tables of streaming jobs that have no batch equivalent."""

from appgauge.plans.alerts.sql import alert_charts_sql, alerts_sql, message_buckets_sql
from appgauge.plans.behaviour.sql import sessions_sql
from appgauge.sources.sql import (
    APP_EVENTS_CTE,
    export_lines_cte,
    round_half_even_sql,
    parse_integer_sql,
    parse_timestamp_sql,
)


def _in_closed_bucket_sql(stream_filter: str) -> str:
    closes_at = "period + INTERVAL 25 MINUTE"
    return f"arrived_at < {closes_at} AND {closes_at} <= (SELECT max(arrived_at) FROM events WHERE {stream_filter})"


def _field_sql(name: str) -> str:
    return f"f[list_position(header, '{name}')]"


CLOSED_MESSAGE_BUCKETS_SQL = message_buckets_sql(_in_closed_bucket_sql("is_message"))

CLOSED_BUCKET_ALERTS_SQL = alerts_sql(_in_closed_bucket_sql("true"))

CLOSED_BUCKET_CHARTS_SQL = alert_charts_sql(_in_closed_bucket_sql("true"))

OUTAGES_SQL = f"""
WITH {APP_EVENTS_CTE},
kept AS (SELECT product, period, count(*) AS own FROM events WHERE {_in_closed_bucket_sql("true")} GROUP BY ALL),
grid AS (
    SELECT product, unnest(generate_series(
        min(period), (SELECT max(arrived_at) FROM events) - INTERVAL 25 MINUTE, INTERVAL 15 MINUTE
    )) AS period
    FROM kept GROUP BY product
),
runs AS (
    SELECT *, count(own) OVER (PARTITION BY product ORDER BY period) AS run, max(period) OVER () AS last_closed
    FROM grid LEFT JOIN kept USING (product, period)
    LEFT JOIN (SELECT period, sum(own) AS total FROM kept GROUP BY period) USING (period)
)
SELECT product, min(period) AS first_period, max(period) AS last_period, count(*) AS silent_buckets,
       coalesce(sum(total), 0)::BIGINT AS other_events, max(period) < max(last_closed) AS recovered
FROM runs WHERE own IS NULL GROUP BY product, run"""

FEED_SESSIONS_SQL = (
    f"SELECT * EXCLUDE (messages) FROM ({sessions_sql('NOT is_message')})"
)

DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT ts::TIMESTAMP AS ts, user_id, receiver_id, gender, age, os, country, source FROM message_actions"""

DAILY_KPIS_SQL = f"""
WITH {APP_EVENTS_CTE},
feed AS (
    SELECT day, count(DISTINCT user_id) AS dau, count(*) FILTER (is_view) AS views, count(*) FILTER (is_like) AS likes
    FROM events WHERE NOT is_message GROUP BY day
),
sent AS (
    SELECT day, count(DISTINCT user_id) AS senders, count(*) AS sent
    FROM events SEMI JOIN (FROM events WHERE NOT is_message) USING (day, user_id) WHERE is_message GROUP BY day
)
SELECT feed.*, {round_half_even_sql("likes / nullif(views, 0)", 3)} AS ctr,
       coalesce(senders, 0) AS messaging_users, coalesce(sent, 0) AS messages
FROM feed LEFT JOIN sent USING (day)"""

VIEW_CONVERSION_SQL = f"""
WITH {APP_EVENTS_CTE},
used AS (FROM events WHERE target_id IS NOT NULL AND arrived_at <= ts + INTERVAL 1 HOUR),
seen AS (
    SELECT DISTINCT period, user_id, target_id, ts, EXISTS (
        FROM used l
        WHERE l.is_like AND l.user_id = v.user_id AND l.target_id = v.target_id
          AND l.ts BETWEEN v.ts AND v.ts + INTERVAL 30 MINUTE
    ) AS is_converted
    FROM used v WHERE is_view
)
SELECT period, count(*) AS views, count(*) FILTER (is_converted) AS converted, converted / views * 100 AS conversion_pct
FROM seen GROUP BY period"""

EXPORTED_MESSAGES_SQL = f"""
WITH {export_lines_cte("message_exports")}
SELECT export_id, line_no, {parse_timestamp_sql(_field_sql("time"))} AS ts,
       {parse_integer_sql(_field_sql("user_id"), "BIGINT")} AS user_id,
       {parse_integer_sql(_field_sql("reciever_id"), "BIGINT")} AS receiver_id,
       {parse_integer_sql(_field_sql("gender"), "INT")} AS gender, {parse_integer_sql(_field_sql("age"), "INT")} AS age,
       {_field_sql("os")} AS os, {_field_sql("country")} AS country, {_field_sql("source")} AS source
FROM lines
WHERE list_has_all(header, ['time', 'user_id', 'reciever_id']) AND list_unique(header) = len(header)
  AND line_no > 1 AND len(f) = len(header) AND ts IS NOT NULL AND user_id IS NOT NULL
  AND list_count([receiver_id, gender, age])
      = list_count([{_field_sql("reciever_id")}, {_field_sql("gender")}, {_field_sql("age")}])"""

EXACT_HOURLY_USERS_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT product, window_start, count(*) AS events, count(DISTINCT user_id) AS users
FROM (
    SELECT *, unnest(generate_series(period - INTERVAL 45 MINUTE, period, INTERVAL 15 MINUTE)) AS window_start
    FROM events
)
GROUP BY ALL"""
