"""DuckDB CTEs and expressions over the input tables, shared by the other `sql` modules."""

APP_EVENTS_CTE = """
events AS (
    SELECT *, ts::DATE AS day, time_bucket(INTERVAL 15 MINUTE, ts) AS period
    FROM (
        SELECT 'Feednews' AS product, ts::TIMESTAMP AS ts, arrived_at::TIMESTAMP AS arrived_at, user_id,
               post_id AS target_id, action, gender, age, os, country, source,
               coalesce(action = 'view', false) AS is_view, coalesce(action = 'like', false) AS is_like,
               false AS is_message
        FROM feed_actions
        UNION ALL
        SELECT 'Messages', ts::TIMESTAMP, arrived_at::TIMESTAMP, user_id,
               receiver_id, NULL, gender, age, os, country, source, false, false, true
        FROM message_actions
    )
)"""


def round_half_even_sql(expr: str, digits: int) -> str:
    """Build SQL that rounds a double to `digits` places by scaling, rounding half to even, and scaling back."""
    return f"(round_even(({expr}) * 1e{digits}, 0) / 1e{digits})"


def export_lines_cte(table: str) -> str:
    """Build a `lines` CTE with one row per export line, including its `header` and its fields `f`."""
    return rf"""
lines AS (
    SELECT export_id, line_no, raw_line, header, [nullif(x, '\N') FOR x IN string_split(raw_line, chr(9))] AS f
    FROM (
        SELECT export_id, string_split(body_lines[1], chr(9)) AS header, unnest(body_lines) AS raw_line,
               generate_subscripts(body_lines, 1)::BIGINT AS line_no
        FROM (SELECT export_id, coalesce(string_split(body, chr(10)), [NULL]) AS body_lines FROM {table})
    )
)"""


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a yyyy-MM-dd HH:mm:ss timestamp, returning null for invalid input."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"if(regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001', try_cast({expr} AS TIMESTAMP), NULL)"


def parse_integer_sql(expr: str, data_type: str) -> str:
    """Build SQL that parses a plain decimal integer as `data_type`, returning null for invalid input."""
    return f"if(regexp_full_match({expr}, '-?[0-9]+'), try_cast({expr} AS {data_type}), NULL)"
