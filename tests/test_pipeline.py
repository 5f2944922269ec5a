"""Stored tables, streams, the daily refresh and the learned jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from clickguard.operators import signals
from clickguard.plans import jobs, refresh
from clickguard.sources.store import TableStore
from clickguard.sources.tables import read_table, schema_of

AS_OF = "2026-04-01 00:00:00"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_versioned_replace_keeps_old_versions(spark, out_dir):
    store = TableStore(spark, out_dir)
    a = store.replace(spark.range(3).toDF("x"), "l", "t")
    store.replace(spark.range(5).toDF("x"), "l", "t")
    assert store.read("l", "t").count() == 5
    assert a.count() == 3
    assert sorted(os.listdir(os.path.join(out_dir, "l", "t"))) == ["v000001", "v000002"]


def test_upsert_inserts_overwrites_and_keeps(spark, out_dir):
    store = TableStore(spark, out_dir)
    schema = schema_of("prior_signals")
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)

    def row(d, ad, clicks):
        return (d, ad, "1.1.1.1", clicks, 1, 1, 1, 1, None, None, None, False, False, False)

    store.upsert(spark.createDataFrame([row(d1, "A", 1), row(d2, "B", 2)], schema), "f", "s", ["as_of_date", "ad_id", "ip_address"], "as_of_date", schema)
    out = rows_of(store.upsert(spark.createDataFrame([row(d2, "B", 9), row(d2, "C", 3)], schema), "f", "s", ["as_of_date", "ad_id", "ip_address"], "as_of_date", schema))
    got = {(r[0], r[1]): r[3] for r in out}
    assert got == {(d1, "A"): 1, (d2, "B"): 9, (d2, "C"): 3}
    again = store.upsert(spark.createDataFrame([row(d2, "B", 9), row(d2, "C", 3)], schema), "f", "s", ["as_of_date", "ad_id", "ip_address"], "as_of_date", schema)
    assert rows_of(again) == out
    with pytest.raises(ValueError):
        store.upsert(spark.createDataFrame([row(d2, "B", 1), row(d2, "B", 2)], schema), "f", "s", ["as_of_date", "ad_id", "ip_address"], "as_of_date", schema)


def test_signal_upsert_twice_changes_nothing(spark, sf_small, out_dir):
    first = rows_of(jobs.upsert_fraud_signals(spark, sf_small, out=out_dir))
    second = rows_of(jobs.upsert_fraud_signals(spark, sf_small, out=out_dir))
    assert first == second


def test_dedup_twice_changes_nothing(spark, sf_small, out_dir):
    from clickguard.operators import cleaning

    once = jobs.dedup_staged_clicks(spark, sf_small, out=out_dir)
    assert rows_of(cleaning.dedup_clicks(once)) == rows_of(once)


def test_refresh_clean_layer_is_repeatable(spark, sf_small, out_dir):
    a = rows_of(jobs.refresh_clean_layer(spark, sf_small, out=out_dir))
    b = rows_of(jobs.refresh_clean_layer(spark, sf_small, out=out_dir))
    assert a == b and len(a) == 4


@pytest.fixture(scope="module")
def split_clicks(spark, sf_small):
    """The small click table cut into several files, so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_table(spark, sf_small, "raw_clicks").repartition(4, "click_id").write.parquet(os.path.join(folder, "raw_clicks"))
    read_table(spark, sf_small, "source_clicks").repartition(3).write.parquet(os.path.join(folder, "source_clicks"))
    return folder


def test_permutation_importance_is_zero_for_an_unused_column(spark):
    import random

    from clickguard.operators import datasets, models

    rng = random.Random(7)
    rows = []
    for i in range(120):
        clicks = rng.uniform(0, 100)
        label = int(clicks > 60)
        # Made-up training rows: the label follows clicks_day; bounce_rate is constant.
        rows.append((f"AD{i}", dt.date(2026, 3, 1), clicks, rng.uniform(0, 5), 1.0, 1.0, 0.1, 0.1, 0.0, "retail", label))
    cols = ", ".join(f"{c} DOUBLE" for c in datasets.NUMERIC_FEATURES)
    df = spark.createDataFrame(rows, f"ad_id STRING, as_of_date DATE, {cols}, category_norm STRING, label INT")
    train, test = models.split_rows(df)
    model = models.fit_pipeline(train, models.forest_estimator(trees=20))
    got = {r.feature: r for r in models.permutation_importance(model, test, repeats=3).collect()}
    assert set(got) == set(models.INPUT_COLUMNS)
    assert got["bounce_rate"].importance_mean == 0.0 and got["bounce_rate"].importance_std == 0.0
    assert got["clicks_day"].importance_mean > 0.1
    assert all(-1.0 <= r.importance_mean <= 1.0 and r.importance_std >= 0 for r in got.values())


def _made_up_rows(spark, n=120, seed=11):
    import random

    from clickguard.operators import datasets

    rng = random.Random(seed)
    rows = []
    for i in range(n):
        clicks = rng.uniform(0, 100)
        # Made-up training rows whose label follows clicks_day with some noise.
        label = int(clicks + rng.gauss(0, 10) > 60)
        rows.append((f"AD{i}", dt.date(2026, 3, 1), clicks, rng.uniform(0, 5), 1.0, 1.0, 0.1, 0.1, 0.2, "retail", label))
    cols = ", ".join(f"{c} DOUBLE" for c in datasets.NUMERIC_FEATURES)
    return spark.createDataFrame(rows, f"ad_id STRING, as_of_date DATE, {cols}, category_norm STRING, label INT")


def test_calibrated_probabilities_cover_the_test_rows(spark):
    from clickguard.operators import models

    train, test = models.split_rows(_made_up_rows(spark))
    cal = models.calibrated_forest(train, test, folds=3, trees=20).collect()
    assert len(cal) == test.count()
    assert all(0.0 <= r.pred_proba_cal <= 1.0 for r in cal)


def test_random_search_ranks_every_drawn_setting(spark):
    from clickguard.operators import models

    train, _ = models.split_rows(_made_up_rows(spark, n=80))
    ranking, best = models.random_search(train, n=2, folds=2)
    rows = sorted(ranking.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == [1, 2]
    assert all(0.0 <= r.mean_average_precision <= 1.0 for r in rows)
    assert rows[0].mean_average_precision >= rows[1].mean_average_precision
    assert best == (rows[0].n_trees, rows[0].max_depth, rows[0].min_leaf)
