"""Published dashboard views and CSV exports hold the rows of their reports."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from clickguard.operators import reports
from clickguard.plans import jobs
from compare import compare


def test_dashboard_views_equal_their_reports(spark, sf_small, out_dir):
    sizes = {r.view_name: r.row_count for r in jobs.publish_bi_views(spark, sf_small, out=out_dir).collect()}
    assert set(sizes) == set(jobs.BI_VIEWS)
    for name in jobs.BI_VIEWS:
        view, report = spark.table(name), getattr(jobs, name)(spark, sf_small)
        assert view.columns == report.columns and sizes[name] == report.count()
        assert compare(view.collect(), report.collect(), view.columns) is None


def test_rule_report_export_reads_back_in_order(spark, sf_small, out_dir):
    hits = jobs.fraud_rule_hits(spark, sf_small, out=out_dir)
    (folder,) = glob.glob(f"{out_dir}/*/exports/fraud_rule_hits/v000001")
    lines = [line for part in sorted(glob.glob(f"{folder}/part-*")) for line in open(part).read().splitlines()]
    at = hits.columns.index("total_clicks_ip")
    totals = [int(line.split(",")[at]) for line in lines if not line.startswith(hits.columns[0])]
    assert totals == [r.total_clicks_ip for r in hits.collect()]


def test_seeding_happens_only_once(spark, sf_small, out_dir):
    first = jobs.ingest_source_clicks(spark, sf_small, out=out_dir, only_if_empty=True).count()
    again = jobs.ingest_source_clicks(spark, sf_small, out=out_dir, only_if_empty=True).count()
    assert first > 0 and again == 0


def test_mean_bounce_rate_rounds_once(spark):
    """0.004999995 percent is nearer to 0.00 than to 0.01."""
    ads = spark.createDataFrame([("A", "c")], "ad_id string, campaign_name string")
    rate = F.when(F.col("id") < 500_000, 0.0001).otherwise(0.0).cast("decimal(5,4)")
    (row,) = reports.campaign_bounce_rate(ads, spark.range(1_000_001).select(F.lit("A").alias("ad_id"), rate.alias("bounce_rate"))).collect()
    assert row.avg_bounce_rate_pct == 0.0
