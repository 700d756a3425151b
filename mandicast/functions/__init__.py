"""Column expressions: date parsing, calendar parts and error terms."""

from mandicast.functions.dates import (
    date_status,
    is_blank_text,
    is_invalid_date,
    parse_report_date,
)
from mandicast.functions.errors import (
    absolute_error,
    percentage_error,
    squared_error,
)
from mandicast.functions.calendar import calendar_columns

__all__ = [
    "absolute_error",
    "calendar_columns",
    "date_status",
    "is_blank_text",
    "is_invalid_date",
    "parse_report_date",
    "percentage_error",
    "squared_error",
]
