"""DuckDB reference queries for the outbox after a scheduled run, excluding message text and attachment locations."""

from appgauge.clock import DAY, DEFAULT_RUN_DATE
from appgauge.plans.alerts.sql import ALERT_CHART_DATA_SQL, METRIC_ALERTS_SQL

SCHEDULED_RUN_OUTBOX_SQL = f"""
SELECT 'reports' AS channel, kind, TIMESTAMP '{DEFAULT_RUN_DATE - DAY}' AS period, kind AS message_key
FROM (VALUES ('feed_report'), ('app_report'), ('week_comparison')) kinds(kind)
UNION ALL
SELECT 'alerts', 'alert', period, product || '_' || metric FROM ({METRIC_ALERTS_SQL})"""

OUTBOX_ATTACHMENTS_SQL = f"""
SELECT kind, TIMESTAMP '{DEFAULT_RUN_DATE - DAY}' AS period, kind AS message_key, attachment, points
FROM (
    SELECT 'feed_report' AS kind, unnest(['Views', 'Likes', 'DAU', 'CTR']) AS attachment,
           count(DISTINCT ts::DATE) AS points
    FROM feed_actions WHERE ts::DATE BETWEEN '{DEFAULT_RUN_DATE - 7 * DAY}' AND '{DEFAULT_RUN_DATE - DAY}'
    UNION ALL
    VALUES ('week_comparison', 'table', 3), ('week_comparison', 'change', 8)
)
UNION ALL
SELECT 'alert', max(period), product || '_' || metric, 'chart', count(*)
FROM ({ALERT_CHART_DATA_SQL}) GROUP BY product, metric"""
