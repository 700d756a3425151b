"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from mandicast.session import checkpoint_dir


def new_folder(df: DataFrame, name: str) -> str:
    """A path for a new table under ``spark.checkpoint.dir``; no other run uses it."""
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    What follows no longer depends on the executors that made the rows, and
    what uses the table twice does not compute it twice.
    """
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
