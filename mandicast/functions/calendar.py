"""Calendar parts of a date, as the models see them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date: Column) -> dict[str, Column]:
    """Day of week (Monday 0 .. Sunday 6), month (1-12), day of year (1-366).

    ``weekday`` counts from Monday = 0; ``dayofweek`` would count from Sunday = 1.
    """
    return {
        "day_of_week": F.weekday(date).cast("int"),
        "month": F.month(date).cast("int"),
        "day_of_year": F.dayofyear(date).cast("int"),
    }
