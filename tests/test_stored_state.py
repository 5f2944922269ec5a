"""Rounding, community search and streams where tables are large, change, or are folders."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from clickguard.functions.columns import percent
from clickguard.operators import  signals
from clickguard.plans import jobs
from clickguard.plans.context import JobContext
from clickguard.sources.store import TableStore
from clickguard.sources.tables import KEYS


def test_percent_rounds_once(spark):
    rows = spark.createDataFrame([(10000, 200000001), (1, 200), (5, 0)], "a long, b long")
    assert [r[0] for r in rows.select(percent("a", "b")).collect()] == [0.0, 0.5, None]


def test_stopped_upsert_is_finished_by_the_next(spark, out_dir, monkeypatch):
    schema = StructType.fromDDL("day date, k string, n int")
    day = lambda d, k, n: spark.sql(f"select date'2026-01-0{d}' as day, '{k}' as k, {n} as n")
    store = TableStore(spark, out_dir)
    upsert = lambda rows: store.upsert(rows, "a", "t", ["day", "k"], "day", schema)
    upsert(day(1, "x", 1))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(store, "write_partitions", stop)
        upsert(day(1, "y", 2))
    assert sorted(r.k for r in upsert(day(2, "z", 3)).collect()) == ["x", "y", "z"]
    assert upsert(day(2, "z", 4)).where("n = 4").count() == 1


def test_stopped_seed_is_made_up(spark, sf_small, out_dir):
    whole = jobs.upsert_fraud_signals(spark, sf_small, out=f"{out_dir}/whole").count()
    ctx = JobContext(spark, sf_small, f"{out_dir}/stopped")
    prior = ctx.table("prior_signals").dropDuplicates(KEYS["prior_signals"])
    first = prior.agg({"as_of_date": "min"}).first()[0]
    ctx.store.write_partitions(prior.where(prior.as_of_date == first), "features", "fraud_signals", "as_of_date")
    assert jobs.upsert_fraud_signals(spark, sf_small, out=f"{out_dir}/stopped").count() == whole


def test_first_hour_ends_before_the_full_hour(spark):
    times = ["10:20:00", "10:20:00", "11:19:59", "11:20:00"]
    rows = [("1.2.3.4", f"2026-01-01 {t}", False, False) for t in times] + [("1.2.3.4", "1970-01-01 00:00:00", False, True), (None, "2026-01-01 00:00:00", False, False)]
    staged = spark.createDataFrame(rows, "ip_inet string, t string, future_time boolean, ancient_time boolean")
    found = signals.first_hour_clicks(staged.selectExpr("*", "timestamp(t) as click_ts")).collect()
    assert [(r.ip_address, r.first_hour_clicks) for r in found] == [("1.2.3.4", 3)]
