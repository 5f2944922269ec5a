"""Intermediate tables in the checkpoint folder, which all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from clickguard.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write a DataFrame once and read it back: later steps neither repeat nor depend on the earlier ones."""
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
