"""Column-level functions: time parsing, keys, JSON text and formatting."""

from kioskpulse.functions.text import (
    SESSION_CODE_LENGTH,
    drop_error_keys,
    folded,
    format_amount,
    json_string_list,
    session_key,
    with_unit,
)
from kioskpulse.functions.timestamps import (
    TIMESTAMP_PATTERN,
    duration_seconds,
    format_date,
    parse_timestamp,
    utc_date,
    utc_hour,
    week_start,
    weekday_monday0,
)

__all__ = [
    "SESSION_CODE_LENGTH",
    "TIMESTAMP_PATTERN",
    "drop_error_keys",
    "duration_seconds",
    "folded",
    "format_amount",
    "format_date",
    "json_string_list",
    "parse_timestamp",
    "session_key",
    "utc_date",
    "utc_hour",
    "week_start",
    "weekday_monday0",
    "with_unit",
]
