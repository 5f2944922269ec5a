"""Vectors as whole numbers, which every machine sums alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """Whether a vector exists, has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def in_steps(vector: Column, steps: int) -> Column:
    """Every component in whole steps of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long"))
