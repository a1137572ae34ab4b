"""Column-level building blocks: lenient decoding, delays, dates and message text."""

from skyroll.functions.parse import event_item, lenient_flag, lenient_int, split_items, utc_time
from skyroll.functions.delays import (
    abs_seconds_between,
    arrival_delay,
    departure_delay,
    in_band,
    time_to_arrive,
)
from skyroll.functions.text import (
    alert_value_json,
    event_date_text,
    java_string_hash,
    report_line,
    utc_date,
    utc_day_start,
)

__all__ = [
    "abs_seconds_between",
    "alert_value_json",
    "arrival_delay",
    "departure_delay",
    "event_date_text",
    "event_item",
    "in_band",
    "java_string_hash",
    "lenient_flag",
    "lenient_int",
    "report_line",
    "split_items",
    "time_to_arrive",
    "utc_date",
    "utc_day_start",
    "utc_time",
]
