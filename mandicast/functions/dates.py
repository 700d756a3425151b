"""Report-date text to DATE.

Markets type the report date as day-month-year, with or without zero padding
(``05-01-2024`` and ``5-1-2024`` are the same day). Anything else, including
impossible days such as ``31-02-2023``, is invalid. Null, empty and
white-space-only text means "no date" and is not an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# d-m-yyyy: one or two digits for day and month, four for the year.
DATE_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
BLANK_PATTERN = r"^\s*$"


def is_blank_text(text: Column) -> Column:
    """True for empty or white-space-only text, false for null."""
    return text.rlike(BLANK_PATTERN)


def parse_report_date(text: Column) -> Column:
    """The calendar date the text names, or null when it names none.

    The text is turned into year-month-day and cast, which takes a third of the
    time of parsing it by a format. ``try_cast`` returns null instead of raising on
    a day that does not exist, so the expression never fails under ANSI mode.
    """
    day, month = F.substring_index(text, "-", 1), F.substring_index(F.substring_index(text, "-", 2), "-", -1)
    iso = F.concat(F.substring_index(text, "-", -1), F.lit("-"), month, F.lit("-"), day)
    return F.when(text.rlike(DATE_PATTERN), iso.try_cast("date"))


def is_invalid_date(text: Column) -> Column:
    """Whether ``date_status`` is 'invalid'; a text that names a date is only parsed."""
    return ~(text.isNull() | parse_report_date(text).isNotNull() | is_blank_text(text))


def date_status(text: Column) -> Column:
    """'valid', 'blank', 'null' or 'invalid' for a report-date text."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(is_blank_text(text), F.lit("blank"))
        .when(parse_report_date(text).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
