"""Joins against small per-key tables, broadcast only behind a size check.

Per-series tables (medians, series codes, model coefficients, watch lists)
have one row per key, so they stay small while the report table grows. Their
size is still measured before broadcasting: a larger table is joined with an
ordinary shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandicast.session import checkpoint_dir

BROADCAST_MAX_BYTES = 64 << 20


def sized_broadcast(small: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``small`` marked for broadcast when its rows take at most ``max_bytes``.

    The table is written to the checkpoint folder, so that measuring and
    joining share one computation of it. It is not cached: Spark would hand a
    cached table to later queries even after its input files changed.
    """
    checkpoint_dir(small.sparkSession)
    small = small.checkpoint()
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(small) if (size or 0) <= max_bytes else small


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """``big.join(small, on, how)`` with the small side broadcast when it fits."""
    return big.join(sized_broadcast(small, max_bytes), on, how)
