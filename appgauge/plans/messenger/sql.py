"""DuckDB SQL equivalents of the messenger jobs."""

_MESSAGES_CTE = """
messages AS (SELECT * REPLACE (ts::TIMESTAMP AS ts), ts::TIMESTAMP::DATE AS event_date FROM message_actions)"""

MESSENGER_USER_DAY_SQL = f"""
WITH {_MESSAGES_CTE},
sent AS (
    SELECT event_date, user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM messages GROUP BY ALL
),
received AS (
    SELECT event_date, receiver_id AS user_id, count(*) AS messages_received,
           count(DISTINCT messages.user_id) AS users_received
    FROM messages WHERE receiver_id IS NOT NULL GROUP BY event_date, receiver_id
)
SELECT event_date, user_id, coalesce(COLUMNS('_sent|_received'), 0)
FROM sent FULL JOIN received USING (event_date, user_id)"""

RECEIVED_BY_SENDER_PROFILE_SQL = f"""
WITH {_MESSAGES_CTE}
SELECT event_date, receiver_id, gender, age, os,
       count(*) AS messages_received, count(DISTINCT user_id) AS users_received
FROM messages WHERE receiver_id IS NOT NULL GROUP BY ALL"""

CONTACT_PAIRS_SQL = f"""
WITH {_MESSAGES_CTE}
SELECT user_a, user_b, count(*) FILTER (user_id = user_a) AS a_to_b, count(*) FILTER (user_id = user_b) AS b_to_a,
       a_to_b > 0 AND b_to_a > 0 AS is_mutual, count(DISTINCT event_date) AS active_days,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, least(user_id, receiver_id) AS user_a, greatest(user_id, receiver_id) AS user_b FROM messages)
WHERE user_id <> receiver_id GROUP BY user_a, user_b"""

MESSAGE_REPLY_TIMES_SQL = f"""
WITH {_MESSAGES_CTE},
waits AS (
    SELECT m.event_date AS day, (epoch_us(min(r.ts)) - epoch_us(m.ts)) / 1e6 AS wait
    FROM messages m LEFT JOIN messages r
      ON r.user_id = m.receiver_id AND r.receiver_id = m.user_id AND r.ts > m.ts AND r.ts <= m.ts + INTERVAL 24 HOUR
    WHERE m.user_id <> m.receiver_id GROUP BY m.event_date, m.user_id, m.receiver_id, m.ts
)
SELECT day, count(*) AS messages, count(wait) AS replied, count(wait) / count(*) AS reply_rate,
       median(wait) AS median_seconds
FROM waits GROUP BY day"""

_GRAPH_CTE = """
wrote AS (SELECT DISTINCT user_id AS a, receiver_id AS b FROM message_actions WHERE user_id <> receiver_id),
contacts AS (SELECT a, b FROM wrote INTERSECT SELECT b, a FROM wrote),
users AS (
    SELECT user_id FROM message_actions UNION SELECT receiver_id FROM message_actions WHERE receiver_id IS NOT NULL
)"""

CONTACT_COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE},
labels(user_id, component_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM users
    UNION ALL
    SELECT b, min(changed.component_id)
    FROM labels changed JOIN contacts ON a = changed.user_id JOIN recurring.labels known ON known.user_id = b
    WHERE changed.component_id < known.component_id GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels"""

HOPS_FROM_ADS_USERS_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE},
ads_users AS (
    SELECT user_id FROM feed_actions WHERE source = 'ads' UNION SELECT user_id FROM message_actions WHERE source = 'ads'
),
reached(user_id, hops, nearest_ads_user) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM ads_users
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_ads_user)
    FROM reached JOIN contacts ON a = user_id WHERE b NOT IN (SELECT user_id FROM recurring.reached) GROUP BY b
)
SELECT * FROM users LEFT JOIN reached USING (user_id)"""

_PAGE_RANK_CTES = ",".join(f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT user_id, 0.15 / n + 0.85 * (coalesce(inflow, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores_{step} WHERE user_id NOT IN (SELECT a FROM shares)
    ) / n) AS score
    FROM users LEFT JOIN (
        SELECT b AS user_id, sum(score * share) AS inflow FROM scores_{step} JOIN shares ON a = user_id GROUP BY b
    ) USING (user_id)
)""" for step in range(20))

MESSENGER_INFLUENCE_RANK_SQL = f"""
WITH shares AS MATERIALIZED (
    SELECT user_id AS a, receiver_id AS b, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
    FROM message_actions WHERE user_id <> receiver_id GROUP BY user_id, receiver_id
),
users AS MATERIALIZED (
    SELECT *, count(*) OVER () AS n FROM (SELECT a AS user_id FROM shares UNION SELECT b FROM shares)
),
scores_0 AS (SELECT user_id, 1 / n AS score FROM users), {_PAGE_RANK_CTES}
SELECT * FROM scores_20"""
