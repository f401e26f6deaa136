"""Schema definitions and validation for the input tables."""

from pyspark.sql.types import StructType

ATTRIBUTES = ("gender", "age", "os", "country", "source")
ATTRIBUTES_SCHEMA = "gender int, age int, os string, country string, source string"

FEED_EVENT_SCHEMA = (
    f"ts timestamp, user_id bigint, post_id bigint, action string, {ATTRIBUTES_SCHEMA}"
)
MESSAGE_EVENT_SCHEMA = (
    f"ts timestamp, user_id bigint, receiver_id bigint, {ATTRIBUTES_SCHEMA}"
)

# The logs have no event ID, so rows that match on these fields are treated as duplicates of one event.
FEED_EVENT_FIELDS = ("ts", "user_id", "post_id", "action", *ATTRIBUTES)
MESSAGE_EVENT_FIELDS = ("ts", "user_id", "receiver_id", *ATTRIBUTES)

# Columns that are named differently in the source database and its exports.
SOURCE_COLUMN_NAMES = {"ts": "time", "receiver_id": "reciever_id"}

SEGMENT_COUNT_COLUMNS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
SEGMENTS_SCHEMA = (
    "event_date date, dimension string, dimension_value string, "
    + ", ".join(f"{name} bigint" for name in SEGMENT_COUNT_COLUMNS)
)

EXPORTS_SCHEMA = "export_id bigint, fetched_at timestamp, body string"

TABLE_SCHEMAS = {
    "feed_actions": f"{FEED_EVENT_SCHEMA}, arrived_at timestamp",
    "message_actions": f"{MESSAGE_EVENT_SCHEMA}, arrived_at timestamp",
    "feed_exports": EXPORTS_SCHEMA,
    "message_exports": EXPORTS_SCHEMA,
    "segment_history": SEGMENTS_SCHEMA,
    "incidents": "incident_id bigint, product string, started_at timestamp, ended_at timestamp, note string",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def require_columns(
    table: str, actual_schema: StructType, file_path: str | None = None
) -> None:
    """Raise `SchemaError` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(TABLE_SCHEMAS[table])
    }
    errors = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError(f"{file_path or table}: {'; '.join(errors)}")
