"""Column expressions used by every job.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation and work on batch and streaming frames alike.
"""

from quarry.functions.numbers import parse_int, parse_long, is_integer_text
from quarry.functions.text import (
    field_at,
    format_record,
    matches_text,
    prefix,
    prefix_bucket,
    split_fields,
    split_regex,
    utf16_length,
    utf16_sort_key,
    PHONE_PREFIX_BUCKETS,
)
from quarry.functions.timefmt import (
    LOG_TIME_FORMAT,
    day_from_text,
    is_log_time,
    lenient_log_hour,
    log_day,
    log_day_text,
    log_instant,
    log_hour,
    parse_log_time,
)

__all__ = [
    "LOG_TIME_FORMAT",
    "PHONE_PREFIX_BUCKETS",
    "field_at",
    "format_record",
    "is_integer_text",
    "day_from_text",
    "is_log_time",
    "lenient_log_hour",
    "log_day",
    "log_day_text",
    "log_instant",
    "log_hour",
    "matches_text",
    "parse_int",
    "parse_log_time",
    "parse_long",
    "prefix",
    "prefix_bucket",
    "split_fields",
    "split_regex",
    "utf16_length",
    "utf16_sort_key",
]
