"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from clickguard.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write a DataFrame once under the checkpoint folder and read it back.

    The result no longer depends on the steps before it, so a lost executor
    does not repeat them, and unlike a checkpoint they run only once.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
