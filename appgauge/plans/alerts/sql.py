"""DuckDB SQL equivalents of the monitoring jobs, excluding alert message text."""

from appgauge.clock import DAY, DEFAULT_CLOCK, DEFAULT_RUN_DATE, current_bucket_start
from appgauge.sources.sql import APP_EVENTS_CTE, round_half_even_sql

_POINT_COLUMNS = "product, metric, period, value, lower_border, upper_border"
_IS_OUTLIER = "coalesce(value < lower_border OR value > upper_border, false)"
_COUNTS = """count(*) AS events, count(DISTINCT user_id) AS active_users,
           count(*) FILTER (is_view) AS views, count(*) FILTER (is_like) AS likes"""

_POINTS_CTE = """
points AS (
    SELECT *, unnest(['views', 'likes', 'active_users', 'CTR']) AS metric,
           unnest([views, likes, active_users, likes / nullif(views, 0) * 100]) AS value
    FROM buckets WHERE product = 'Feednews'
    UNION ALL
    SELECT *, unnest(['Active_users', 'Messages']), unnest([active_users, events])
    FROM buckets WHERE product = 'Messages'
)"""


def _buckets_cte(rows: str = "true", name: str = "buckets") -> str:
    return f"{APP_EVENTS_CTE}, {name} AS (SELECT product, period, {_COUNTS} FROM events WHERE {rows} GROUP BY ALL)"


def _scored_cte(
    series_key: str = "product, metric",
    frame: str = "ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING",
) -> str:
    return f"""
scored AS (
    SELECT *, CASE WHEN len(b) = 5 THEN b[2] - 3 * (b[4] - b[2]) END AS lower_border,
           CASE WHEN len(b) = 5 THEN b[4] + 3 * (b[4] - b[2]) END AS upper_border
    FROM (
        SELECT *, list_sort(list(value) FILTER (value IS NOT NULL) OVER baseline) AS b,
               min(period) OVER baseline AS baseline_from,
               row_number() OVER (PARTITION BY {series_key} ORDER BY period DESC) AS from_end
        FROM points WINDOW baseline AS (PARTITION BY {series_key} ORDER BY period {frame})
    )
)"""


def message_buckets_sql(rows: str = "true") -> str:
    """Build a query for messenger counts per bucket, over events matching the `rows` predicate."""
    return f"""
WITH {_buckets_cte(rows)}
SELECT period, strftime(period, '%H:%M') AS hm, active_users, events AS messages
FROM buckets WHERE product = 'Messages'"""


def alerts_sql(rows: str = "true") -> str:
    """Build a query for all outlier points, over events matching the `rows` predicate."""
    return f"WITH {_buckets_cte(rows)}, {_POINTS_CTE}, {_scored_cte()} SELECT {_POINT_COLUMNS} FROM scored WHERE {_IS_OUTLIER}"


def alert_charts_sql(rows: str = "true") -> str:
    """Build a query for the last 28 points ending at each alert, over events matching the `rows` predicate."""
    return f"""
WITH {_buckets_cte(rows)}, {_POINTS_CTE}, {_scored_cte()},
alerts AS (SELECT product, metric, period AS alert_period, from_end AS newest FROM scored WHERE {_IS_OUTLIER})
SELECT {_POINT_COLUMNS}, alert_period FROM scored JOIN alerts USING (product, metric)
WHERE from_end BETWEEN newest AND newest + 27"""


FEED_BUCKETS_SQL = f"""
WITH {_buckets_cte()}
SELECT period, strftime(period, '%H:%M') AS hm, views, likes, active_users, likes / nullif(views, 0) * 100 AS ctr
FROM buckets WHERE product = 'Feednews'"""

MESSAGE_BUCKETS_SQL = message_buckets_sql()

_POLL_FILTER = f"ts >= '{DEFAULT_RUN_DATE - DAY}' AND ts < '{current_bucket_start(DEFAULT_CLOCK):%Y-%m-%d %H:%M:%S}'"

METRIC_ALERTS_SQL = f"""
WITH {_buckets_cte(_POLL_FILTER)}, {_POINTS_CTE}, {_scored_cte()}
SELECT {_POINT_COLUMNS},
       {round_half_even_sql("(value / nullif(if(value > upper_border, upper_border, lower_border), 0) - 1) * 100", 2)}
           AS deviation_pct
FROM scored WHERE from_end = 1 AND {_IS_OUTLIER}"""

ALERT_CHART_DATA_SQL = f"""
WITH {_buckets_cte(_POLL_FILTER)}, {_POINTS_CTE}, {_scored_cte()}
SELECT {_POINT_COLUMNS}, strftime(period, '%H:%M') AS hm
FROM scored SEMI JOIN (FROM scored WHERE from_end = 1 AND {_IS_OUTLIER}) USING (product, metric)
WHERE from_end <= 28"""

METRIC_FENCE_HISTORY_SQL = f"""
WITH {_buckets_cte()}, {_POINTS_CTE}, {_scored_cte()}
SELECT {_POINT_COLUMNS}, {_IS_OUTLIER} AS is_anomaly FROM scored"""

GAP_FILLED_ALERTS_SQL = f"""
WITH {_buckets_cte(name="present")},
periods AS (SELECT unnest(generate_series(min(period), max(period), INTERVAL 15 MINUTE)) AS period FROM present),
buckets AS (
    SELECT product, period, coalesce(COLUMNS(['events', 'active_users', 'views', 'likes']), 0)
    FROM (SELECT unnest(['Feednews', 'Messages']) AS product, period FROM periods)
    LEFT JOIN present USING (product, period)
), {_POINTS_CTE}, {_scored_cte()}
SELECT {_POINT_COLUMNS}, {_IS_OUTLIER} AS is_anomaly, events = 0 AS is_empty FROM scored WHERE is_anomaly OR is_empty"""

SEASONAL_ALERTS_SQL = f"""
WITH {_buckets_cte()}, {_POINTS_CTE},
{_scored_cte("product, metric, period::TIME", "RANGE BETWEEN INTERVAL 5 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING")}
SELECT {_POINT_COLUMNS} FROM scored WHERE {_IS_OUTLIER}"""

ALERT_POLL_REPLAY_SQL = f"""
WITH {APP_EVENTS_CTE},
buckets AS (
    SELECT poll_at, product, period, {_COUNTS}
    FROM (
        SELECT product, period, user_id, is_view, is_like, ts, arrived_at,
               unnest(range(period, day + INTERVAL 2 DAY, INTERVAL 15 MINUTE)) AS poll_at
        FROM events
    )
    WHERE ts < poll_at AND arrived_at < poll_at GROUP BY ALL
), {_POINTS_CTE}, {_scored_cte("poll_at, product, metric")}
SELECT poll_at, {_POINT_COLUMNS} FROM scored WHERE from_end = 1 AND {_IS_OUTLIER}"""

SEGMENT_METRIC_ALERTS_SQL = f"""
WITH {APP_EVENTS_CTE},
buckets AS (
    SELECT product, dimension, dimension_value, period, {_COUNTS}
    FROM (
        SELECT *, unnest(['os', 'country', 'source']) AS dimension, unnest([os, country, source]) AS dimension_value
        FROM events
    )
    WHERE dimension_value IS NOT NULL GROUP BY ALL
),
points AS (
    SELECT *, unnest(['events', 'active_users']) AS metric, unnest([events, active_users])::DOUBLE AS value
    FROM buckets
), {_scored_cte("product, dimension, dimension_value, metric")}
SELECT dimension, dimension_value, {_POINT_COLUMNS} FROM scored WHERE {_IS_OUTLIER}"""

ALERT_EPISODES_SQL = f"""
WITH alerts AS ({alerts_sql()}),
starts AS (
    SELECT DISTINCT product, period AS first_period FROM alerts a
    WHERE NOT EXISTS (
        FROM alerts b WHERE b.product = a.product AND b.period < a.period AND b.period >= a.period - INTERVAL 30 MINUTE
    )
)
SELECT alerts.product, first_period, max(period) AS last_period, count(*) AS alerts,
       count(*) FILTER (value < lower_border) AS alerts_below, count(DISTINCT metric) AS metrics
FROM alerts ASOF JOIN starts ON alerts.product = starts.product AND period >= first_period
GROUP BY 1, 2"""

ALERT_ROOT_CAUSE_SQL = f"""
WITH {_buckets_cte()}, {_POINTS_CTE}, {_scored_cte()},
counted AS (
    SELECT product, period AS bucket,
           CASE WHEN is_view THEN 'views' WHEN is_like THEN 'likes' WHEN is_message THEN 'Messages' END AS metric,
           unnest(['os', 'country', 'source']) AS dimension, unnest([os, country, source]) AS dimension_value
    FROM events
),
segments AS (
    SELECT product, metric, period, dimension, if(value > upper_border, 'up', 'down') AS direction, dimension_value,
           count(*) FILTER (bucket = period) AS own, count(*) FILTER (bucket < period) AS earlier
    FROM scored JOIN counted USING (product, metric)
    WHERE {_IS_OUTLIER} AND bucket BETWEEN baseline_from AND period GROUP BY ALL
)
SELECT * EXCLUDE (own, earlier), own - earlier / 5 AS excess
FROM segments
QUALIFY 1 = row_number() OVER (
    PARTITION BY product, metric, period, dimension
    ORDER BY if(direction = 'up', -1, 1) * (5 * own - earlier), dimension_value
)"""

ALERT_THRESHOLD_BACKTEST_SQL = f"""
WITH {_buckets_cte()}, {_POINTS_CTE},
settings AS (SELECT baseline_length, unnest([2, 3, 5]) AS factor FROM (VALUES (5), (9), (17)) v(baseline_length)),
trials AS (
    SELECT unnest(['Feednews', 'Feednews', 'Feednews', 'Feednews', 'Messages', 'Messages']) AS product,
           unnest(['views', 'likes', 'active_users', 'CTR', 'Active_users', 'Messages']) AS metric, *
    FROM settings
),
histories AS (
    SELECT product, metric, period, value,
           list(value)
               OVER (PARTITION BY product, metric ORDER BY period DESC ROWS BETWEEN 1 FOLLOWING AND 17 FOLLOWING)
               AS earlier
    FROM points
),
verdicts AS (
    SELECT product, metric, period, baseline_length, factor, list_sort(earlier[:baseline_length]) AS b,
           b[(baseline_length - 1) // 4 + 1] AS q1, b[3 * (baseline_length - 1) // 4 + 1] AS q3,
           value < q1 - factor * (q3 - q1) OR value > q3 + factor * (q3 - q1) AS is_alert
    FROM histories JOIN trials USING (product, metric)
    WHERE value IS NOT NULL AND list_count(b) = baseline_length
),
overlaps_with AS (
    SELECT product, period, incident_id FROM buckets JOIN incidents USING (product)
    WHERE greatest(period, started_at::TIMESTAMP)
        < least(period + INTERVAL 15 MINUTE, coalesce(ended_at, started_at + INTERVAL 15 MINUTE)::TIMESTAMP)
)
SELECT product, metric, baseline_length, factor, count(DISTINCT period) AS judged,
       count(DISTINCT period) FILTER (is_alert) AS alerts,
       count(DISTINCT period) FILTER (is_alert AND incident_id IS NOT NULL) AS true_alerts,
       count(DISTINCT incident_id) FILTER (is_alert) AS incidents_caught
FROM trials
LEFT JOIN verdicts USING (product, metric, baseline_length, factor)
LEFT JOIN overlaps_with USING (product, period)
GROUP BY ALL"""

USER_ACTIVITY_OUTLIERS_SQL = f"""
WITH {APP_EVENTS_CTE},
points AS (SELECT product, user_id, day AS period, count(*) AS value FROM events GROUP BY product, user_id, day),
{_scored_cte("product, user_id")}
SELECT product, user_id, period AS day, value AS events, upper_border::DOUBLE AS upper_border
FROM scored WHERE value > upper_border"""

CUSTOM_METRIC_ALERTS_SQL = f"""
WITH {APP_EVENTS_CTE},
points(product, period, metric, value) AS (
    SELECT product, period, unnest(['posts_viewed', 'views_per_user']),
           unnest([count(DISTINCT target_id) FILTER (is_view),
                   count(*) FILTER (is_view) / nullif(count(DISTINCT user_id) FILTER (is_view), 0)])
    FROM events WHERE NOT is_message GROUP BY product, period
    UNION ALL
    SELECT product, period, unnest(['receivers', 'messages_per_user']),
           unnest([count(DISTINCT target_id), count(*) / count(DISTINCT user_id)])
    FROM events WHERE is_message GROUP BY product, period
    UNION ALL
    SELECT 'App', period, 'active_users', count(DISTINCT user_id) FROM events GROUP BY period
), {_scored_cte()}
SELECT {_POINT_COLUMNS} FROM scored WHERE {_IS_OUTLIER}"""

INCIDENT_IMPACT_SQL = f"""
WITH {APP_EVENTS_CTE},
spans AS (
    SELECT incident_id, product, back, started_at::TIMESTAMP - to_days(back) AS since,
           coalesce(ended_at, started_at + INTERVAL 15 MINUTE)::TIMESTAMP - to_days(back) AS until
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS back FROM incidents)
),
counted AS (
    SELECT incident_id, s.product, back, since, count(ts) AS happened, count(DISTINCT user_id) AS users
    FROM spans s LEFT JOIN events e ON e.product = s.product AND ts >= since AND ts < until GROUP BY ALL
)
SELECT incident_id, product, max(happened) FILTER (back = 0) AS events, max(users) FILTER (back = 0) AS active_users,
       if(min(first_ts) <= min(since), median(happened) FILTER (back > 0), NULL)::BIGINT AS usual_events,
       if(min(first_ts) <= min(since), median(users) FILTER (back > 0), NULL)::BIGINT AS usual_users,
       events - usual_events AS excess_events, active_users - usual_users AS excess_users
FROM counted LEFT JOIN (SELECT product, min(ts) AS first_ts FROM events GROUP BY product) USING (product)
GROUP BY incident_id, product"""
