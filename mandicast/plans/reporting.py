"""What jobs tell their user besides their result, through Python's logging.

The logger ``mandicast`` gets these messages at level INFO.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("mandicast")


def log_table(title: str, table: DataFrame) -> None:
    """Log a report table of a few rows."""
    log.info("%s\n%s", title, table.toPandas().to_string(index=False))
