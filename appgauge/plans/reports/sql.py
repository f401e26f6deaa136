"""DuckDB SQL equivalents of the report metrics, excluding message text."""

from appgauge.clock import DEFAULT_RUN_DATE
from appgauge.plans.reports.kpis import RUSSIAN_LABELS
from appgauge.sources.sql import APP_EVENTS_CTE, round_half_even_sql

_RUN_DATE = f"DATE '{DEFAULT_RUN_DATE}'"

_FEED_METRICS = f"""count(DISTINCT user_id) AS dau, count(*) FILTER (is_view) AS views,
       count(*) FILTER (is_like) AS likes, {round_half_even_sql("likes / nullif(views, 0)", 3)} AS ctr"""

FEED_DAILY_REPORT_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT {_RUN_DATE} - 1 AS day, {_FEED_METRICS}, {_RUN_DATE} - 7 AS trend_from
FROM events WHERE NOT is_message AND events.day = {_RUN_DATE} - 1"""

FEED_WEEKLY_TREND_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT day, {_FEED_METRICS}
FROM events WHERE NOT is_message AND day BETWEEN {_RUN_DATE} - 7 AND {_RUN_DATE} - 1 GROUP BY day"""


def _feed_subset_metrics_sql(rows: str, prefix: str) -> str:
    return f"""
SELECT day, dau, views, likes, ctr, coalesce(d, 0) AS {prefix}_dau, coalesce(v, 0) AS {prefix}_views,
       coalesce(l, 0) AS {prefix}_likes, c AS {prefix}_ctr
FROM (SELECT day, {_FEED_METRICS} FROM feed GROUP BY day)
LEFT JOIN (SELECT day, {_FEED_METRICS} FROM feed WHERE {rows} GROUP BY day) part(day, d, v, l, c) USING (day)"""


FEED_REPORT_REVISIONS_SQL = f"""
WITH {APP_EVENTS_CTE}, feed AS (FROM events WHERE NOT is_message)
{_feed_subset_metrics_sql("arrived_at < day + INTERVAL 35 HOUR", "reported")}"""

AUTOMATED_ACCOUNT_IMPACT_SQL = f"""
WITH {APP_EVENTS_CTE},
feed AS (SELECT *, count(DISTINCT hour(ts)) OVER (PARTITION BY day, user_id) AS hours FROM events WHERE NOT is_message)
{_feed_subset_metrics_sql("hours < 20", "human")}"""

_ACTIVITY_CTE = f"""{APP_EVENTS_CTE},
entries AS (
    SELECT day, user_id, country, source,
           count(target_id) FILTER (is_view) AS views, count(target_id) FILTER (is_like) AS likes,
           {round_half_even_sql("likes / nullif(views, 0)", 2)} AS ctr,
           nullif(count(*) FILTER (is_view), 0)::DOUBLE AS views_per_user,
           nullif(count(*) FILTER (is_like), 0)::DOUBLE AS likes_per_user,
           row_number() OVER (PARTITION BY day, user_id ORDER BY os, gender, country, source) AS place
    FROM events WHERE NOT is_message GROUP BY day, user_id, os, gender, country, source
),
sent AS (SELECT day, user_id, 1 AS place, count(*) AS sent FROM events WHERE is_message GROUP BY day, user_id),
activity AS (
    SELECT day, date_trunc('month', day)::DATE AS month, entries.* EXCLUDE (day, place),
           coalesce(sent, 0) AS messages, coalesce(sent, 0)::DOUBLE AS messages_per_user
    FROM entries LEFT JOIN sent USING (day, user_id, place)
),
recent AS (SELECT * FROM activity WHERE day BETWEEN {_RUN_DATE} - 15 AND {_RUN_DATE} - 1)"""

_KPI_EXPRESSIONS = {
    "active_users": "count(*)",
    "views": "sum(views)::BIGINT",
    "likes": "sum(likes)::BIGINT",
    "ctr": "avg(ctr)",
    "views_per_user": "avg(views_per_user)",
    "likes_per_user": "avg(likes_per_user)",
    "messages": "sum(messages)::BIGINT",
    "messages_per_user": "sum(messages) / count(*)",
}
_KPI_COLUMNS = ", ".join(
    f"{expression} AS {name}" for name, expression in _KPI_EXPRESSIONS.items()
)

USER_DAY_ACTIVITY_SQL = f"WITH {_ACTIVITY_CTE} SELECT * FROM recent"

APP_DAILY_REPORT_SQL = f"""
WITH {_ACTIVITY_CTE}
SELECT day, count(*) AS dau, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       {round_half_even_sql("avg(ctr) * 100", 2)} AS ctr_pct,
       {round_half_even_sql("avg(views_per_user)", 2)} AS views_per_user,
       {round_half_even_sql("avg(likes_per_user)", 2)} AS likes_per_user,
       sum(messages)::BIGINT AS messages, {round_half_even_sql("sum(messages) / count(*)", 2)} AS messages_per_user,
       {round_half_even_sql("count(*) FILTER (country = 'Russia') / dau * 100", 2)} AS home_country_pct,
       {round_half_even_sql("count(*) FILTER (source = 'organic') / dau * 100", 2)} AS organic_pct,
       {round_half_even_sql("count(*) FILTER (source = 'ads') / dau * 100", 2)} AS ads_pct,
       {round_half_even_sql("count(*) FILTER (messages > 0) / dau * 100", 2)} AS messaging_pct,
       {round_half_even_sql("count(*) FILTER (messages = 0) / dau * 100", 2)} AS read_only_pct
FROM recent WHERE day = (SELECT max(day) FROM recent) GROUP BY day"""

APP_KPIS_BY_DAY_SQL = f"""
WITH {_ACTIVITY_CTE}
SELECT day, {_KPI_COLUMNS}, sum(likes) / nullif(sum(views), 0) AS pooled_ctr FROM activity GROUP BY day"""

APP_KPIS_BY_WEEK_SQL = f"""
WITH {_ACTIVITY_CTE}
SELECT date_trunc('week', day)::DATE AS week_start, isoyear(day)::INT AS iso_year, week(day)::INT AS iso_week,
       count(DISTINCT day) AS days_present, {_KPI_COLUMNS}
FROM activity GROUP BY 1, 2, 3"""

_WEEKS_CTE = f"""{_ACTIVITY_CTE},
dated AS (SELECT *, max(day) OVER () AS latest FROM recent),
this_week AS (SELECT {_KPI_COLUMNS} FROM dated WHERE day >= date_trunc('week', latest)),
previous_week AS (SELECT {_KPI_COLUMNS} FROM dated WHERE day + 7 BETWEEN date_trunc('week', latest) AND latest),
t AS (SELECT * REPLACE (nullif(active_users, 0) AS active_users) FROM this_week),
p AS (SELECT * REPLACE (nullif(active_users, 0) AS active_users) FROM previous_week)"""

WEEK_OVER_WEEK_EXPORT_SQL = f"""
WITH {_WEEKS_CTE}
SELECT 'Previous_week' AS period_label, * FROM p
UNION ALL SELECT 'This_week', * FROM t
UNION ALL SELECT 'Difference', {", ".join(f"t.{name} - p.{name}" for name in _KPI_EXPRESSIONS)} FROM t POSITIONAL JOIN p"""

WEEK_OVER_WEEK_PCT_SQL = f"""
WITH {_WEEKS_CTE}
SELECT metric, {round_half_even_sql("change", 4)} * 100 AS change_pct
FROM (
    SELECT unnest(['Active_users', 'views', 'likes', 'CTR', 'views_per_user', 'likes_per_user',
                   'messages', 'messages_per_user']) AS metric,
           unnest([{", ".join(f"(t.{name} - p.{name}) / nullif(p.{name}, 0)" for name in _KPI_EXPRESSIONS)}]) AS change
    FROM t POSITIONAL JOIN p
)"""

MONTHLY_ACTIVITY_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT date_trunc('month', day)::DATE AS month, source,
       count(DISTINCT user_id) AS active_users, count(DISTINCT (user_id, day)) AS user_days,
       count(*) FILTER (is_view) AS views, count(*) FILTER (is_like) AS likes,
       count(*) FILTER (is_message) AS messages,
       user_days / active_users AS days_per_user, likes / nullif(views, 0) AS ctr
FROM events GROUP BY 1, 2"""

AUDIENCE_SHARES_SQL = f"""
WITH {APP_EVENTS_CTE},
audience AS (SELECT DISTINCT day, user_id, os, gender, country, source FROM events WHERE NOT is_message)
SELECT day, dimension, dimension_value, entries, {round_half_even_sql("entries / total", 4)} AS share
FROM (
    SELECT day, 'country' AS dimension, country AS dimension_value, count(*) AS entries FROM audience GROUP BY ALL
    UNION ALL SELECT day, 'source', source, count(*) FROM audience GROUP BY ALL
)
JOIN (SELECT day, count(*) AS total FROM audience GROUP BY day) USING (day)"""

PER_USER_RATIOS_BY_MARKET_SQL = f"""
WITH {APP_EVENTS_CTE}
SELECT day, country, source,
       count(*) FILTER (is_view) AS views, count(*) FILTER (is_like) AS likes,
       count(*) FILTER (is_message) AS messages,
       count(DISTINCT user_id) FILTER (is_view) AS viewers, count(DISTINCT user_id) FILTER (is_like) AS likers,
       count(DISTINCT user_id) FILTER (is_message) AS senders,
       {round_half_even_sql("views / nullif(viewers, 0)", 2)} AS views_per_user,
       {round_half_even_sql("likes / nullif(likers, 0)", 2)} AS likes_per_user,
       {round_half_even_sql("messages / nullif(senders, 0)", 2)} AS messages_per_user
FROM events GROUP BY day, country, source"""

SOURCE_CTR_COMPARISON_SQL = f"""
WITH {APP_EVENTS_CTE},
rates AS (
    SELECT date_trunc('week', day)::DATE AS week_start, source = 'ads' AS is_ads,
           count(*) FILTER (is_like) / count(*) FILTER (is_view) AS rate
    FROM events WHERE source IN ('ads', 'organic') GROUP BY week_start, source, user_id HAVING bool_or(is_view)
)
SELECT week_start, count(*) FILTER (is_ads) AS ads_users, count(*) FILTER (NOT is_ads) AS organic_users,
       avg(rate) FILTER (is_ads) AS ads_ctr, avg(rate) FILTER (NOT is_ads) AS organic_ctr,
       (ads_ctr - organic_ctr) / nullif(sqrt(
           var_samp(rate) FILTER (is_ads) / ads_users + var_samp(rate) FILTER (NOT is_ads) / organic_users
       ), 0) AS t_statistic
FROM rates GROUP BY week_start"""

WEEK_OVER_WEEK_BY_SEGMENT_SQL = f"""
WITH {APP_EVENTS_CTE},
ranges AS (
    SELECT days.day, country, source, events.day > days.day - 7 AS is_this_week,
           [count(DISTINCT user_id), count(*) FILTER (is_view), count(*) FILTER (is_like),
            count(*) FILTER (is_message)] AS figures
    FROM (SELECT DISTINCT day FROM events) days
    JOIN events ON events.day BETWEEN date_trunc('week', days.day)::DATE - 7 AND days.day
    WHERE isodow(events.day) <= isodow(days.day)
    GROUP BY 1, 2, 3, 4
)
SELECT day, country, source, metric,
       coalesce(max(value) FILTER (is_this_week), 0) AS this_week,
       coalesce(max(value) FILTER (NOT is_this_week), 0) AS previous_week,
       100 * (this_week - previous_week) / nullif(previous_week, 0) AS change_pct
FROM (SELECT *, unnest(['active_users', 'views', 'likes', 'messages']) AS metric, unnest(figures) AS value FROM ranges)
GROUP BY day, country, source, metric"""

LOCALIZED_APP_REPORT_SQL = f"""
WITH {_ACTIVITY_CTE}
SELECT day, unnest(range(1, 14))::INT AS line_no, unnest({list(RUSSIAN_LABELS)}) AS label,
       unnest([count(*), sum(views), sum(likes), avg(ctr) * 100, avg(views_per_user), avg(likes_per_user),
               sum(messages), sum(messages) / count(*), count(*) FILTER (country = 'Russia') / count(*) * 100,
               count(*) FILTER (source = 'organic') / count(*) * 100, count(*) FILTER (source = 'ads') / count(*) * 100,
               count(*) FILTER (messages > 0) / count(*) * 100, 100 - count(*) FILTER (messages > 0) / count(*) * 100
       ]) AS value
FROM recent WHERE day = (SELECT max(day) FROM recent) GROUP BY day"""
