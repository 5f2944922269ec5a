"""The daily refresh: every stage in dependency order, resumable after a stop.

A finished stage leaves a marker (with its output row count) under a run key
made of the input folder, the input files' sizes and times, and ``as_of``.
Running again with the same key skips finished stages, so a stopped run
resumes at the first unfinished stage and a rerun on unchanged inputs writes
nothing.  The first failing stage raises and leaves no marker.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators import cleaning, features
from clickguard.plans import jobs, learning
from clickguard.plans.context import JobContext
from clickguard.session import DEFAULT_AS_OF
from clickguard.sources.store import _hadoop, export_csv, path_exists, read_text, write_text
from clickguard.sources.tables import table_path

INPUTS = ["ads", "raw_clicks", "ad_performance", "ad_connections", "prior_signals", "risk_snapshots"]


def run_key(spark: SparkSession, root: str, as_of) -> str:
    parts = [root, str(as_of)]
    for name in INPUTS:
        fs, hpath = _hadoop(spark, table_path(root, name))
        # Works for a single file and for a folder of part files alike.
        summary = fs.getContentSummary(hpath)
        status = fs.getFileStatus(hpath)
        parts.append(f"{name}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _stages(ctx: JobContext, as_of, trees: int, out: str | None):
    def staged():
        return ctx.store.replace(cleaning.stage_clicks(ctx.table("raw_clicks"), as_of), "staging", "clicks_clean")

    def dedup():
        return ctx.store.replace(cleaning.dedup_clicks(ctx.store.read("staging", "clicks_clean")), "staging", "clicks_dedup")

    def signals_upsert():
        from clickguard.operators import signals

        return jobs.store_signals(ctx, signals.fraud_signals(ctx.table("raw_clicks"), ctx.table("ad_performance"), as_of))

    def ad_features():
        clicks = cleaning.clicks_view(ctx.table("raw_clicks"))
        stored = ctx.store.replace(
            features.ad_features(clicks, cleaning.ads_view(ctx.table("ads")), cleaning.connections_view(ctx.table("ad_connections"))),
            "features", "ad_features",
        )
        export_csv(ctx.store, stored, "ad_features", order_by=[F.col("ad_id")])
        return stored

    return [
        ("refresh_clean_layer", lambda: jobs.refresh_clean(ctx)),
        ("stage_clicks", staged),
        ("dedup_staged_clicks", dedup),
        ("upsert_fraud_signals", signals_upsert),
        ("build_ad_features", ad_features),
        ("build_ip_risk_features", lambda: jobs.store_risk(ctx)),
        ("publish_bi_views", lambda: jobs.publish_views(ctx, as_of)),
        ("train_fraud_forest", lambda: learning.train_fraud_forest(ctx.spark, ctx.root, trees=trees, out=out)),
    ]


def run_full_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None, trees: int = 300) -> DataFrame:
    """Run every stage in order and report each stage's output row count (training excluded)."""
    ctx = JobContext(spark, root, out)
    marks = ctx.store.path("runs", run_key(spark, root, as_of))
    counts = []
    for stage, run in _stages(ctx, as_of, trees, out):
        marker = f"{marks}/{stage}.json"
        if path_exists(spark, marker):
            count = json.loads(read_text(spark, marker))["row_count"]
        else:
            count = run().count()
            write_text(spark, marker, json.dumps({"row_count": count}))
        if stage != "train_fraud_forest":
            counts.append((stage, int(count)))
    return spark.createDataFrame(counts, "stage STRING, row_count BIGINT")
