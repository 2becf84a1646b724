"""Column expressions shared by the jobs."""

from repopulse.functions.expressions import (
    arrival_columns,
    calendar_columns,
    day_start,
    file_date,
    file_hour,
    file_hour_of_day,
    is_bot,
    is_person,
    owner_of,
    parse_iso_time,
    pct,
    short_name,
    sql_day_start,
    sql_pct,
    top_k,
    week_start,
    weekday_position,
)

__all__ = [
    "arrival_columns",
    "calendar_columns",
    "day_start",
    "file_date",
    "file_hour",
    "file_hour_of_day",
    "is_bot",
    "is_person",
    "owner_of",
    "parse_iso_time",
    "pct",
    "short_name",
    "sql_day_start",
    "sql_pct",
    "top_k",
    "week_start",
    "weekday_position",
]
