"""Column names, table schemas and skip reasons shared by all jobs."""

EVENT_KEY = ("user_id", "event_time", "event_type")
MAIN_TYPES = ("click", "login", "purchase", "view")
COUNTERS = (
    "total_events",
    "valid_events",
    "skipped_events",
    "duplicates_removed",
    "unique_users",
)

EVENT = "user_id BIGINT, event_time TIMESTAMP, event_type STRING"
EVIDENCE = (
    "reason STRING, raw STRING, user_id STRING, event_time STRING, event_type STRING"
)
SKIPPED = f"event BIGINT, {EVIDENCE}"
SESSIONS = (
    "user_id BIGINT, session_start STRING, session_end STRING, event_count BIGINT"
)
STATS = ", ".join(f"{counter} BIGINT" for counter in COUNTERS)
TREND = "bucket_start TIMESTAMP, event_type STRING, event_count BIGINT"

EVENT_LOG = f"event_index BIGINT, {EVENT}, received_at TIMESTAMP"
EVENT_LINES = "line_id BIGINT, producer STRING, received_at TIMESTAMP, line_text STRING"
UPLOADS = "upload_id BIGINT, file_name STRING, uploaded_at TIMESTAMP, payload BINARY"
USER_REVIEWS = (
    "review_id BIGINT, user_id BIGINT, reviewed_at TIMESTAMP, suspicious BOOLEAN"
)
ALLOWED_EVENT_TYPES = "event_type STRING, remark STRING"

# Reasons for skipping a record, in validation order.
BAD_JSON = "json_decode_error"
MISSING_KEY = {key: f"missing_key_or_bad_schema: '{key}'" for key in EVENT_KEY}
TIME_NOT_A_STRING = "event_time not a string"
TIME_EMPTY = "event_time empty"
TIME_NOT_ISO = "invalid ISO-8601"
BAD_USER_ID = "invalid user_id"

TIME_REASONS = (TIME_NOT_A_STRING, TIME_EMPTY, TIME_NOT_ISO)


def column_names(ddl: str) -> list[str]:
    """Return the column names from a simple DDL schema string such as those above."""
    return [field.split()[0] for field in ddl.split(",")]
