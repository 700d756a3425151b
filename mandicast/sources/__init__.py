"""Readers and writers: price reports, watch lists, published forecasts,
prediction and comparison tables, and the report ingest step."""

from mandicast.sources.reports import (
    IngestResult,
    ingest_reports,
    read_price_reports,
    read_reports_csv,
    write_ingest,
)
from mandicast.sources.tables import (
    read_comparison_csv,
    read_forecasts,
    read_predictions_csv,
    read_watchlists,
    require_columns,
    write_comparison_csv,
    write_predictions_csv,
)

__all__ = [
    "IngestResult",
    "ingest_reports",
    "read_comparison_csv",
    "read_forecasts",
    "read_predictions_csv",
    "read_price_reports",
    "read_reports_csv",
    "read_watchlists",
    "require_columns",
    "write_comparison_csv",
    "write_ingest",
    "write_predictions_csv",
]
