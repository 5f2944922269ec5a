"""Model jobs end to end: what they return, what they store, and what reloading gives."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from clickguard.operators import models
from clickguard.plans import jobs


def test_bounded_rows_take_a_fixed_share(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("ad_id"), F.lit("2026-03-01").alias("as_of_date"))
    assert models.bounded_rows(rows, 20_000).count() == 20_000
    assert 1_700 < models.bounded_rows(rows, 2_000).count() < 2_300


def test_importance_moves_only_the_lent_values(spark, monkeypatch):
    """A model that looks at ``ctr`` alone; rows are ranked without the columns that a variant leaves as they are."""

    class Model:
        def transform(self, rows):
            return rows.withColumn("prediction", (F.col("ctr") > 0.5).cast("double"))

    ranked = []
    rank = models.global_rank
    monkeypatch.setattr(models, "global_rank", lambda df, *rest: ranked.append(df) or rank(df, *rest))
    day = dt.date(2026, 3, 1)
    rows = [(f"AD{i}", day, float(i % 2), i, f"c{i % 3}", i % 2) for i in range(400)]
    test = spark.createDataFrame(rows, "ad_id string, as_of_date date, ctr double, clicks_day long, category_norm string, label int")
    found = {r.feature: r for r in models.permutation_importance(Model(), test, ["ctr", "clicks_day", "category_norm"], repeats=4).collect()}
    assert 0.4 < found["ctr"].importance_mean < 0.6 and found["ctr"].importance_std > 0
    assert all(found[c].importance_mean == found[c].importance_std == 0 for c in ("clicks_day", "category_norm"))
    assert ranked[-1].count() == 400 * 3 * 4 and not {"ctr", "clicks_day", "category_norm", "label"} & set(ranked[-1].columns)
