"""Named jobs: each reads a folder of raw tables and returns one result DataFrame.

Every job takes ``(spark, root)`` plus keyword parameters with the defaults a
daily run uses.  Jobs that maintain a stored table write it through the
table store of their :class:`JobContext` and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickguard.functions.fuzzy import category_distribution
from clickguard.functions.columns import is_valid_ipv4
from clickguard.operators import (
    alarms, attribution, cleaning, components, datasets, density, features, graph, identity, ip_graph, linkage, metrics, quality, reach,
    reports, reputation, rings, rules, signals,
)
from clickguard.plans.context import JobContext
from clickguard.session import DEFAULT_AS_OF, as_timestamp, ts_lit
from clickguard.sources import scratch
from clickguard.sources.store import export_csv, list_names, path_exists, write_text
from clickguard.sources.tables import KEYS, SIGNALS_SCHEMA, conform_types, schema_of

RAW_TABLES = ["ads", "raw_clicks", "ad_performance", "ad_connections"]


# ------------------------------------------------------------ rule report
def fraud_rule_hits(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The main rule report, exported as CSV with a header, largest totals first."""
    ctx = JobContext(spark, root, out)
    hits = rules.fraud_rules(ctx.table("raw_clicks"), ctx.table("ad_performance"), as_of)
    stored = ctx.store.replace(hits, "reports", "fraud_rule_hits")
    export_csv(ctx.store, stored, "fraud_rule_hits", order_by=[F.col("total_clicks_ip").desc()])
    return stored.orderBy(F.col("total_clicks_ip").desc())


def fraud_rule_preview(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """The rule report as a quick preview: the broadcast address counts as an edge-IP reason, and only the 20 largest groups are shown."""
    ctx = JobContext(spark, root)
    return rules.fraud_rules_preview(ctx.table("raw_clicks"), ctx.table("ad_performance"), as_of, n)


def _hits(ctx: JobContext, as_of) -> DataFrame:
    return rules.fraud_rules(ctx.table("raw_clicks"), ctx.table("ad_performance"), as_of)


def suspect_click_rows(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every timed click from an IP named in the rule report, for drill-down."""
    ctx = JobContext(spark, root)
    return rules.suspect_clicks(ctx.table("raw_clicks"), _hits(ctx, as_of))


def top_suspect_ips(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, n: int = 15) -> DataFrame:
    """The IPs with the largest summed rule-report totals."""
    ctx = JobContext(spark, root)
    return rules.top_by_sum(_hits(ctx, as_of), "ip_address", n)


def top_suspect_ads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The ads with the largest summed rule-report totals."""
    ctx = JobContext(spark, root)
    return rules.top_by_sum(_hits(ctx, as_of), "ad_id", n)


def suspect_clicks_hourly(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Suspect clicks per UTC hour from the first to the last hour, empty hours as zero."""
    ctx = JobContext(spark, root)
    return rules.suspect_clicks_hourly(rules.suspect_clicks(ctx.table("raw_clicks"), _hits(ctx, as_of)))


def suspect_click_alarms(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, weeks: int = 3, slack: float = 0.5, limit: float = 10.0) -> DataFrame:
    """Hours of the last week in which an ad's suspect clicks had risen too far above their weekly rhythm."""
    return alarms.suspect_click_alarms(suspect_click_rows(spark, root, as_of), as_of, weeks, slack, limit)


def recent_click_bursts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clicks per (ad, IP) in the minute before ``as_of``, the input of the burst rule."""
    return rules.recent_bursts(JobContext(spark, root).table("raw_clicks"), as_of)


def ip_total_clicks(spark: SparkSession, root: str) -> DataFrame:
    """All-time clicks per IP text as stored."""
    return rules.ip_activity(JobContext(spark, root).table("raw_clicks"))


def performance_ctr_flags(spark: SparkSession, root: str, limit: float = 0.5) -> DataFrame:
    """Flag each daily performance row whose click-through rate exceeds ``limit``."""
    return rules.ctr_flags(JobContext(spark, root).table("ad_performance"), limit)


# ---------------------------------------------------------------- signals
def trailing_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """For each click, the clicks of its (ad, IP) in the five minutes up to it."""
    return signals.trailing_click_count(JobContext(spark, root).table("raw_clicks"))


def daily_click_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per (day, ad, IP): clicks, distinct devices and referrers, largest five-minute burst."""
    return signals.daily_click_stats(JobContext(spark, root).table("raw_clicks")).drop("_night")


def ads_per_ip_last_24h(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct ads per (day, IP) among the clicks of the 24 hours before ``as_of``."""
    return signals.ads_per_ip_24h(JobContext(spark, root).table("raw_clicks"), as_of)


def ad_performance_7d(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per ad, the plain mean click-through and conversion rates of its last seven days of reports."""
    return signals.performance_7d(JobContext(spark, root).table("ad_performance"), as_of)


def night_click_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each (day, ad, IP) group's clicks between 00:00 and 06:00 UTC."""
    return signals.night_click_rate(JobContext(spark, root).table("raw_clicks"))


def ip_first_hour_velocity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clicks of each IP in the hour after it first appears: click farms warm up fast."""
    return signals.first_hour_clicks(cleaning.stage_clicks(JobContext(spark, root).table("raw_clicks"), as_of))


def upsert_fraud_signals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Compute today's signals and upsert them into the stored signal table.

    The stored table is seeded from the earlier run's signal table the first
    time; afterwards only the dates holding new keys are rewritten.
    """
    ctx = JobContext(spark, root, out)
    return store_signals(ctx, signals.fraud_signals(ctx.table("raw_clicks"), ctx.table("ad_performance"), as_of))


def store_signals(ctx: JobContext, updates: DataFrame) -> DataFrame:
    """Upsert signal rows into the stored signal table, seeding it from the earlier run's table once."""
    schema, keys = schema_of("prior_signals"), KEYS["prior_signals"]
    seed_table(ctx, ctx.table("prior_signals").dropDuplicates(keys), "features", "fraud_signals", keys, "as_of_date", schema)
    return ctx.store.upsert(updates, "features", "fraud_signals", keys, "as_of_date", schema)


def seed_table(ctx: JobContext, prior: DataFrame, layer: str, name: str, keys: list[str], partition_col: str, schema) -> None:
    """Add an earlier run's rows to a stored table once; rows that the table already has stay as they are.

    The seed counts as done only when a marker says so, so one that was stopped is made up by the next run.
    """
    marker = ctx.store.path("seeded", f"{layer}.{name}")
    if path_exists(ctx.spark, marker):
        return
    stored = ctx.store.read(layer, name, schema)
    if stored is not None:
        known = stored.select(*[F.col(k).alias(f"_{k}") for k in keys])
        prior = prior.join(known, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")
    ctx.store.upsert(prior, layer, name, keys, partition_col, schema)
    write_text(ctx.spark, marker, "")


# ------------------------------------------------- staging and data quality
def stage_clicks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Replace the staging click table: validated IP, normalized device, referrer domain, five quality flags."""
    ctx = JobContext(spark, root, out)
    return ctx.store.replace(cleaning.stage_clicks(ctx.table("raw_clicks"), as_of), "staging", "clicks_clean")


def dedup_staged_clicks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Deduplicated staging table; the row counts before and after are logged with it."""
    ctx = JobContext(spark, root, out)
    staged = cleaning.stage_clicks(ctx.table("raw_clicks"), as_of)
    stored = ctx.store.replace(cleaning.dedup_clicks(staged), "staging", "clicks_dedup")
    counts = staged.agg(F.count("*").alias("before")).crossJoin(stored.agg(F.count("*").alias("after")))
    ctx.store.replace(counts, "reports", "dedup_counts")
    return stored


def data_quality_kpis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row of staging quality counts and the number of repeated clicks that dedup removes."""
    ctx = JobContext(spark, root)
    staged = cleaning.stage_clicks(ctx.table("raw_clicks"), as_of)
    return cleaning.quality_kpis(staged, cleaning.dedup_clicks(staged))


def flag_invalid_emails(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """E-mail validity per sign-up; the invalid and total counts are stored as a report."""
    ctx = JobContext(spark, root, out)
    flagged = cleaning.flag_invalid_emails(ctx.table("ad_connections"))
    ctx.store.replace(cleaning.email_counts(flagged), "reports", "email_counts")
    return flagged


def ad_category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Ads per category after fuzzy-mapping free-text categories to the vocabulary."""
    return category_distribution(JobContext(spark, root).table("ads"))


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and time ranges of the raw tables; an unreadable table is reported as missing."""
    ctx = JobContext(spark, root)
    return quality.profile_tables(spark, {n: (lambda n=n: ctx.table(n)) for n in ["ads", "raw_clicks", "ad_connections", "ad_performance"]})


def check_table_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys, NULL keys and orphan ad ids of the raw tables and the stored signal table."""
    ctx = JobContext(spark, root)
    names = [*RAW_TABLES, "prior_signals"]
    return quality.check_keys({n: ctx.table(n) for n in names}, KEYS)


def conform_raw_tables(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Write conformed raw tables under their declared types and a quarantine of rejected rows."""
    ctx = JobContext(spark, root, out)
    tables = {n: ctx.table(n) for n in RAW_TABLES}
    kept, rejected = quality.split_by_keys(tables, KEYS, as_of)
    for name, df in kept.items():
        ctx.store.replace(df.select(*[F.col(f.name).cast(f.dataType) for f in schema_of(name).fields]), "conformed", name)
    quarantine = None
    for name, df in rejected.items():
        part = df.select(
            F.lit(name).alias("table_name"), "reason", F.to_json(F.struct(*[c for c in df.columns if c != "reason"])).alias("row")
        )
        quarantine = part if quarantine is None else quarantine.unionByName(part)
    ctx.store.replace(quarantine, "conformed", "quarantine")
    stored_kept = {n: ctx.store.read("conformed", n) for n in kept}
    stored_rej = ctx.store.read("conformed", "quarantine")
    return quality.conform_counts(
        tables, {n: stored_rej.filter(F.col("table_name") == n) for n in tables}, stored_kept
    )


def latest_clicks(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest raw clicks by click time."""
    return cleaning.latest_rows(JobContext(spark, root).table("raw_clicks"), "click_time", "click_id", n)


def device_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per device label, lower-cased and trimmed."""
    return cleaning.device_labels(JobContext(spark, root).table("raw_clicks"))


# ------------------------------------------------------------ clean layer
def clean_click_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the clean click table: device labels, impossible IP blanked, untimed clicks dropped."""
    ctx = JobContext(spark, root, out)
    return ctx.store.replace(cleaning.clean_clicks(ctx.table("raw_clicks")), "clean", "clicks")


def clean_connection_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the clean sign-up table: repaired or NULL e-mails, impossible IP blanked."""
    ctx = JobContext(spark, root, out)
    return ctx.store.replace(cleaning.clean_connections(ctx.table("ad_connections")), "clean", "connections")


def clean_ads_view(spark: SparkSession, root: str) -> DataFrame:
    """The clean ad dimension: ads with an id, title-cased names, repeated rows removed."""
    return cleaning.ads_view(JobContext(spark, root).table("ads"))


def clean_clicks_view(spark: SparkSession, root: str) -> DataFrame:
    """The clean click view: timed clicks with an IPv4-shaped address and lower-cased device."""
    return cleaning.clicks_view(JobContext(spark, root).table("raw_clicks"))


def clean_performance_view(spark: SparkSession, root: str) -> DataFrame:
    """The clean performance view: reports with non-negative impressions and clicks."""
    return cleaning.performance_view(JobContext(spark, root).table("ad_performance"))


def clean_connections_view(spark: SparkSession, root: str) -> DataFrame:
    """The clean sign-up view: e-mails lower-cased when already well formed, else NULL."""
    return cleaning.connections_view(JobContext(spark, root).table("ad_connections"))


CLEAN_LAYER = {
    "clean_ads": ("ads", cleaning.ads_view),
    "clean_clicks": ("raw_clicks", cleaning.clicks_view),
    "clean_performance": ("ad_performance", cleaning.performance_view),
    "clean_connections": ("ad_connections", cleaning.connections_view),
}


def refresh_clean_layer(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the four clean tables, each as a new version, and report their sizes."""
    ctx = JobContext(spark, root, out)
    return refresh_clean(ctx)


def refresh_clean(ctx: JobContext) -> DataFrame:
    """Write the four clean tables as new versions and count their rows."""
    parts = []
    for name, (source, view) in CLEAN_LAYER.items():
        stored = ctx.store.replace(view(ctx.table(source)), "clean_layer", name)
        parts.append(stored.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ ad features
def _clean_inputs(ctx: JobContext):
    return (
        cleaning.clicks_view(ctx.table("raw_clicks")),
        cleaning.ads_view(ctx.table("ads")),
        cleaning.connections_view(ctx.table("ad_connections")),
    )


def ad_click_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per ad: clicks, distinct IPs, clicks per IP, advertiser and category."""
    clicks, ads, _ = _clean_inputs(JobContext(spark, root))
    return features.ad_click_volume(clicks, ads)


def ad_click_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per ad, the mean and exact median seconds between consecutive clicks."""
    clicks, _, _ = _clean_inputs(JobContext(spark, root))
    return features.ad_click_gaps(clicks)


def ad_suspicious_ip_ratio(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Per ad, the share of its IPs with more than ``threshold`` clicks on it."""
    clicks, _, _ = _clean_inputs(JobContext(spark, root))
    return features.ad_suspicious_ip_ratio(clicks, threshold)


def ad_ip_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per ad, the top-IP share and Herfindahl index of IP shares over clean clicks."""
    clicks, _, _ = _clean_inputs(JobContext(spark, root))
    return features.ad_ip_concentration(clicks)


def ad_temp_email_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per ad, the share of sign-ups from disposable e-mail domains."""
    _, _, conns = _clean_inputs(JobContext(spark, root))
    return features.ad_temp_email_ratio(conns)


def ad_click_farm_score(spark: SparkSession, root: str) -> DataFrame:
    """Per ad, the most distinct ads signed up on by any one of its IPs."""
    _, _, conns = _clean_inputs(JobContext(spark, root))
    return features.ad_click_farm_score(conns)


def ad_invalid_device_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per ad, the share of clicks without a usable device label."""
    clicks, _, _ = _clean_inputs(JobContext(spark, root))
    return features.ad_invalid_device_ratio(clicks)


def ad_broadcast_ip_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per ad, the share of clicks from the broadcast address."""
    clicks, _, _ = _clean_inputs(JobContext(spark, root))
    return features.ad_broadcast_ip_ratio(clicks)


def build_ad_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the per-ad feature table and export it as CSV."""
    ctx = JobContext(spark, root, out)
    clicks, ads, conns = _clean_inputs(ctx)
    stored = ctx.store.replace(features.ad_features(clicks, ads, conns), "features", "ad_features")
    export_csv(ctx.store, stored, "ad_features", order_by=[F.col("ad_id")])
    return stored


# ------------------------------------------------------------ IP features
def _risk_inputs(ctx: JobContext):
    return (
        cleaning.clean_clicks(ctx.table("raw_clicks")),
        ctx.table("ad_performance"),
        cleaning.clean_connections(ctx.table("ad_connections")),
    )


def ip_click_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per IP, performance clicks and conversions of the ads it clicked, and their ratio."""
    m = features.ip_risk_measures(*_risk_inputs(JobContext(spark, root)))
    return m.select("ip_address", "total_clicks", "total_conversions", "click_to_conv_ratio")


def ip_click_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per IP, the mean seconds between consecutive rows of its ad-joined click context."""
    m = features.ip_risk_measures(*_risk_inputs(JobContext(spark, root)))
    return m.select("ip_address", "avg_time_between_clicks_sec")


def ip_device_count(spark: SparkSession, root: str) -> DataFrame:
    """Per IP, the distinct device labels among its ad-joined clicks."""
    m = features.ip_risk_measures(*_risk_inputs(JobContext(spark, root)))
    return m.select("ip_address", "unique_devices_per_ip")


def ip_email_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per IP, the mean disposable-e-mail risk of its ad-joined click context."""
    m = features.ip_risk_measures(*_risk_inputs(JobContext(spark, root)))
    return m.select("ip_address", "avg_email_risk_score")


def build_ip_risk_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the per-IP risk table: six measures, four flags, a score and a verdict."""
    ctx = JobContext(spark, root, out)
    return store_risk(ctx)


def store_risk(ctx: JobContext) -> DataFrame:
    """Compute and store the per-IP risk table."""
    return ctx.store.replace(features.ip_risk_features(*_risk_inputs(ctx)), "bi", "fraud_features")


def ad_day_ip_reputation(spark: SparkSession, root: str) -> DataFrame:
    """Per ad and day, how many clicks came from IPs already known as risky before that day."""
    ctx = JobContext(spark, root)
    return reputation.ad_day_reputation(ctx.table("raw_clicks"), ctx.table("risk_snapshots"))


def publish_ip_blocklist(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Store today's IP risk verdicts as a snapshot and publish the IPs to block, with what changed since the last one."""
    ctx = JobContext(spark, root, out)
    risk = store_risk(ctx)
    snapshots = store_snapshot(ctx, risk, as_of)
    today = F.lit(as_timestamp(as_of).date())
    listed = ctx.store.replace(reputation.blocklist(risk, snapshots, today, is_valid_ipv4("ip_address")), "bi", "ip_blocklist")
    export_csv(ctx.store, listed.where("status <> 'removed'"), "ip_blocklist", order_by=[F.col("ip_address")])
    return listed


def _risk(ctx: JobContext) -> DataFrame:
    return features.ip_risk_features(*_risk_inputs(ctx))


# ------------------------------------------------------------- BI reports
def campaign_daily_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign and day: summed impressions, clicks and their ratio."""
    ctx = JobContext(spark, root)
    return reports.campaign_daily_ctr(ctx.table("ads"), ctx.table("ad_performance"))


def campaign_fraud_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, the percentage of daily reports marked fraud."""
    ctx = JobContext(spark, root)
    return reports.campaign_fraud_rate(ctx.table("ads"), ctx.table("ad_performance"))


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: summed clicks and conversions and the conversion percentage."""
    ctx = JobContext(spark, root)
    return reports.conversion_funnel(ctx.table("ads"), ctx.table("ad_performance"))


def campaign_bounce_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, the mean bounce rate of its daily reports as a percentage."""
    ctx = JobContext(spark, root)
    return reports.campaign_bounce_rate(ctx.table("ads"), ctx.table("ad_performance"))


def campaign_reach(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, since=None, out: str | None = None) -> DataFrame:
    """Distinct IPs that each campaign reached per day and over the last 7 and 28 days, estimated from stored summaries.

    ``since`` adds new days alone: clicks before that date are not read, their
    stored summaries stay.  ``reach.reach_between`` answers any other range from
    the same table.
    """
    ctx = JobContext(spark, root, out)
    clicks = ctx.table("raw_clicks")
    if since is not None:
        clicks = clicks.where(F.col("click_time") >= ts_lit(since))
    daily = reach.daily_reach(cleaning.stage_clicks(clicks, as_of), cleaning.ads_view(ctx.table("ads")))
    ctx.store.write_partitions(daily, "features", "campaign_reach", "date")
    stored = ctx.store.read("features", "campaign_reach", REACH_SCHEMA)
    return reach.rolling_reach(stored if stored is not None else daily, as_timestamp(as_of).date())


REACH_SCHEMA = "campaign_name STRING, date DATE, clicks BIGINT, ips BINARY"


def top_click_ips(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The busiest IP texts with the number of distinct ads each clicked."""
    return reports.top_click_ips(JobContext(spark, root).table("raw_clicks"), n)


def rapid_multi_ad_ips(spark: SparkSession, root: str, min_ads: int = 3, minutes: float = 10) -> DataFrame:
    """IPs that signed up on many ads with their whole sign-up history inside a few minutes."""
    return reports.rapid_multi_ad_ips(JobContext(spark, root).table("ad_connections"), min_ads, minutes)


def daily_fraud_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-row summary of the per-IP risk table for the ``as_of`` day."""
    return reports.daily_fraud_summary(_risk(JobContext(spark, root)), as_of)


def high_risk_ips(spark: SparkSession, root: str) -> DataFrame:
    """Suspected IPs with their measures, highest risk first."""
    return reports.high_risk_ips(_risk(JobContext(spark, root)))


def high_risk_device_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Raw clicks per suspected IP and device label."""
    ctx = JobContext(spark, root)
    return reports.high_risk_device_distribution(_risk(ctx), ctx.table("raw_clicks"))


def fraud_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean risk score and suspected IPs per stored daily risk snapshot."""
    return reports.fraud_trend(JobContext(spark, root).table("risk_snapshots"))


def campaign_fraud_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: IPs that clicked its ads, suspected click rows and their shares."""
    ctx = JobContext(spark, root)
    return reports.campaign_fraud_impact(ctx.table("ads"), ctx.table("raw_clicks"), _risk(ctx))


BI_VIEWS = ["daily_fraud_summary", "high_risk_ips", "high_risk_device_distribution", "fraud_trend", "campaign_fraud_impact"]


def publish_bi_views(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Rebuild the risk table, publish the five dashboard views, add today's snapshot."""
    ctx = JobContext(spark, root, out)
    return publish_views(ctx, as_of)


def publish_views(ctx: JobContext, as_of) -> DataFrame:
    """Rebuild the risk table, register the dashboard views by name, and store today's snapshot."""
    risk = store_risk(ctx)
    clicks = ctx.table("raw_clicks")
    views = {
        "daily_fraud_summary": reports.daily_fraud_summary(risk, as_of),
        "high_risk_ips": reports.high_risk_ips(risk),
        "high_risk_device_distribution": reports.high_risk_device_distribution(risk, clicks),
        "fraud_trend": reports.fraud_trend(ctx.table("risk_snapshots")),
        "campaign_fraud_impact": reports.campaign_fraud_impact(ctx.table("ads"), clicks, risk),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    store_snapshot(ctx, risk, as_of)
    counts = [ctx.spark.table(n).agg(F.lit(n).alias("view_name"), F.count("*").alias("row_count")) for n in views]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def store_snapshot(ctx: JobContext, risk: DataFrame, as_of) -> DataFrame:
    """Store today's verdicts in the snapshot table, in place of any of the same date; returns the table."""
    snap_schema = schema_of("risk_snapshots")
    snapshots = ctx.store.read("bi", "risk_snapshots", snap_schema)
    # One date a day; a date is stored whole or not at all.
    dates = [] if snapshots is None else [row[0] for row in snapshots.select("snapshot_date").distinct().collect()]
    earlier = ctx.table("risk_snapshots").where(~F.coalesce(F.col("snapshot_date").isin(dates), F.lit(False)))
    ctx.store.write_partitions(earlier, "bi", "risk_snapshots", "snapshot_date")
    today = risk.select(
        F.lit(as_timestamp(as_of).date()).alias("snapshot_date"),
        *[c.name for c in snap_schema.fields if c.name != "snapshot_date"],
    )
    ctx.store.write_partitions(today, "bi", "risk_snapshots", "snapshot_date")
    return ctx.store.read("bi", "risk_snapshots", snap_schema)


# ------------------------------------------------------------------ graph
def ip_ad_graph_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the vertex and edge tables of the IP-ad graph and report their sizes."""
    ctx = JobContext(spark, root, out)
    vertices, edges = graph.click_graph(ctx.table("raw_clicks"))
    v = ctx.store.replace(vertices, "graph", "vertices")
    e = ctx.store.replace(edges, "graph", "edges")
    return graph.graph_counts(v, e)


def top_degree_ips(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The IPs linked to the most distinct ads in the click graph."""
    _, edges = graph.click_graph(JobContext(spark, root).table("raw_clicks"))
    return graph.top_degree_ips(edges, n)


def ip_graph_features(spark: SparkSession, root: str) -> DataFrame:
    """Per IP, its place in the IP-ad click graph, to feed fraud models and reveal groups that click the same ads."""
    ctx = JobContext(spark, root)
    clicks = ctx.table("raw_clicks")
    _, edges = graph.click_graph(clicks)
    return ip_graph.ip_graph_features(edges, clicks, ctx.table("ad_performance"))


def induced_ip_ad_subgraph(spark: SparkSession, root: str, n_ips: int = 20, n_ads: int = 10) -> DataFrame:
    """Click-graph edges among the earliest-seen IPs and ads, for drawing."""
    return graph.induced_subgraph(JobContext(spark, root).table("raw_clicks"), n_ips, n_ads)


def _search_folder(ctx: JobContext, name: str, *parts) -> str:
    import hashlib

    key = hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:12]
    return f"{ctx.store.path('graph_state', name)}/{key}"


def _edges_mark(edges: DataFrame) -> str:
    """Changes whenever the edges do, so that a stored search is never reused for other edges."""
    rows, total = edges.agg(F.count("*"), F.sum(F.xxhash64(*edges.columns).cast("decimal(38,0)"))).first()
    return f"{rows}:{total}"


def ip_ad_communities(spark: SparkSession, root: str, out: str | None = None, run: str = "default") -> DataFrame:
    """Louvain communities of the IP-ad graph; stored, and resumable per ``run`` name."""
    ctx = JobContext(spark, root, out)
    _, edges = graph.click_graph(ctx.table("raw_clicks"))
    result, _ = graph.louvain(spark, edges, state_folder=_search_folder(ctx, "ip_ad", run, _edges_mark(edges)))
    return ctx.store.replace(result, "graph", "communities")


def entity_link_edges(spark: SparkSession, root: str) -> DataFrame:
    """IP, e-mail, device, campaign and app link edges of the enriched click log, with row counts."""
    return identity.entity_edges(JobContext(spark, root).table("enriched_clicks"))


def entity_communities(spark: SparkSession, root: str, out: str | None = None, run: str = "default") -> DataFrame:
    """Louvain communities of the entity link graph: fraud-ring candidates; stored and resumable."""
    ctx = JobContext(spark, root, out)
    edges = identity.entity_edges(ctx.table("enriched_clicks"))
    result, _ = graph.louvain(spark, edges, state_folder=_search_folder(ctx, "entity", run, _edges_mark(edges)))
    return ctx.store.replace(result, "graph", "entity_communities")


def entity_ring_scores(spark: SparkSession, root: str, out: str | None = None, run: str = "default") -> DataFrame:
    """Score the entity communities against the labelled rings: purity and recall of each community's dominant ring.

    The community search is the stored, resumable one of ``entity_communities``
    for the same ``run``, so it is computed at most once.
    """
    ctx = JobContext(spark, root, out)
    enriched = ctx.table("enriched_clicks")
    edges = identity.entity_edges(enriched)
    result, _ = graph.louvain(spark, edges, state_folder=_search_folder(ctx, "entity", run, _edges_mark(edges)))
    return identity.ring_scores(result, enriched)


def lockstep_ips(spark: SparkSession, root: str, min_shared: int = 3, min_similarity: float = 0.3) -> DataFrame:
    """Pairs of IPs that keep clicking the same ads on the same days: machines under one control."""
    return rings.lockstep_ips(JobContext(spark, root).table("enriched_clicks"), min_shared, min_similarity)


def spread_ring_risk(
    spark: SparkSession, root: str, known_until="2026-03-15 00:00:00", restart: float = 0.15, out: str | None = None, run: str = "default"
) -> DataFrame:
    """Spread risk from known fraud rings over the entity graph, to rank what lies around them; stored and resumable."""
    ctx = JobContext(spark, root, out)
    enriched = ctx.table("enriched_clicks")
    edges, known = scratch.stored(identity.entity_edges(enriched)), rings.known_ring_nodes(enriched, ts_lit(known_until))
    folder = _search_folder(ctx, "ring_risk", run, restart, _edges_mark(edges), _edges_mark(known))
    # E-mails and devices on one side, all they are linked to on the other.
    ends = F.when(F.col("kind").isin("email_campaign", "device_app"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))).otherwise(F.struct("src", "dst"))
    edges = edges.select(ends.alias("ends"), "weight").select("ends.*", "weight")
    return ctx.store.replace(rings.spread_risk(edges, known, folder, restart), "graph", "ring_risk")


def link_user_identities(spark: SparkSession, root: str, threshold: float = 0.9, out: str | None = None) -> DataFrame:
    """Pairs of accounts behind which one person or script stands, although no single identifier proves it.

    The learned weight of every field and level is stored, and a table of persons:
    users joined through the pairs.
    """
    ctx = JobContext(spark, root, out)
    enriched = ctx.table("enriched_clicks")
    compared = ctx.store.replace(linkage.compared_users(enriched), "graph", "compared_users")
    weights = linkage.learned_weights(compared, enriched.agg(F.count_distinct("user_id")).first()[0])
    ctx.store.replace(spark.createDataFrame(weights, linkage.WEIGHTS_SCHEMA), "graph", "identity_weights")
    matches = compared.select("user_a", "user_b", linkage.match_probability(weights).alias("match_probability"))
    found = ctx.store.replace(matches.where(F.col("match_probability") >= threshold), "graph", "identity_links")
    persons = components.connected_components(found.select(F.col("user_a").alias("a"), F.col("user_b").alias("b")))
    ctx.store.replace(persons.toDF("user_id", "person"), "graph", "persons")
    return found


def shared_identifier_hubs(
    spark: SparkSession, root: str, min_users_per_ip: int = 20, min_users_per_fingerprint: int = 10, min_devices_per_email: int = 3
) -> DataFrame:
    """IPs and fingerprints shared by many users, and e-mails used on many devices."""
    return identity.shared_identifiers(
        JobContext(spark, root).table("enriched_clicks"), min_users_per_ip, min_users_per_fingerprint, min_devices_per_email
    )


def email_country_hops(spark: SparkSession, root: str, within_seconds: int = 3600) -> DataFrame:
    """E-mails whose consecutive clicks change country within ``within_seconds``."""
    return identity.email_country_hops(JobContext(spark, root).table("enriched_clicks"), within_seconds)


def fraud_ring_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct rings labelled as fraud rings in the enriched click log."""
    return identity.ring_summary(JobContext(spark, root).table("enriched_clicks"))


def email_alias_groups(spark: SparkSession, root: str) -> DataFrame:
    """E-mail aliases that differ only by +tags, dots or underscores, grouped by canonical address."""
    ctx = JobContext(spark, root)
    emails = ctx.table("enriched_clicks").select("email").unionByName(ctx.table("ad_connections").select("email"))
    return identity.email_alias_groups(emails)


def detector_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """How well the identity detectors, one by one and together, find the labelled fraud clicks."""
    hubs, hops = shared_identifier_hubs(spark, root), email_country_hops(spark, root)
    enriched = JobContext(spark, root).table("enriched_clicks")
    return identity.detector_scorecard(enriched, hubs, hops, email_alias_groups(spark, root))


# ------------------------------------------------------------- attribution
def attribute_signups(spark: SparkSession, root: str) -> DataFrame:
    """Each sign-up with the last click that could have led to it; sign-ups without one are suspicious."""
    ctx = JobContext(spark, root)
    return attribution.attribute_signups(ctx.table("ad_connections"), ctx.table("raw_clicks"))


def channel_install_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher channel, how many clicks led to an install and how fast."""
    return attribution.channel_install_quality(JobContext(spark, root).table("source_clicks"))


def reconcile_billable_clicks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Valid and invalid clicks per ad and day beside the reported clicks, to dispute bills."""
    ctx = JobContext(spark, root)
    staged = cleaning.stage_clicks(ctx.table("raw_clicks"), as_of)
    return attribution.reconcile_billable_clicks(staged, cleaning.performance_view(ctx.table("ad_performance")), _risk(ctx))


# ------------------------------------------------------------------ ingest
def derive_click_identities(spark: SparkSession, root: str) -> DataFrame:
    """Stable user id and device fingerprint for every delivered click."""
    return identity.derive_identities(JobContext(spark, root).table("source_clicks"))


def ingest_source_clicks(
    spark: SparkSession, root: str, out: str | None = None, source_path: str | None = None,
    source_format: str = "parquet", only_if_empty: bool = False,
) -> DataFrame:
    """Read the delivered click log under its declared schema and append it as a new load.

    ``source_path`` may point at text (CSV) files instead of the table folder.
    With ``only_if_empty`` the raw table is seeded only when it has no rows.
    """
    ctx = JobContext(spark, root, out)
    schema = schema_of("source_clicks")
    if source_path is None:
        source = spark.read.schema(schema).parquet(f"{root}/source_clicks.parquet")
    elif source_format == "csv":
        source = spark.read.schema(schema).option("header", True).csv(source_path)
    else:
        source = spark.read.schema(schema).format(source_format).load(source_path)
    load_number = next_load_number(ctx)
    rows = identity.ingest_clicks(source, load_number).withColumn("load_number", F.lit(load_number))
    if not ctx.store.append(rows, "raw", "clicks_loaded", partition_by=["load_number"], only_if_empty=only_if_empty):
        return ctx.store.read("raw", "clicks_loaded").filter(F.lit(False)).select(*identity.RAW_LOAD_COLUMNS)
    return (
        ctx.store.read("raw", "clicks_loaded")
        .filter(F.col("load_number") == load_number)
        .select(*identity.RAW_LOAD_COLUMNS)
    )


def ingest_enriched_clicks(
    spark: SparkSession, root: str, out: str | None = None, source_path: str | None = None, source_format: str = "parquet"
) -> DataFrame:
    """Append the enriched click log to the raw click table, with the ad ids and identity fields that it supplies.

    ``source_path`` may point at text (CSV) files with a header, whose columns are
    found by name; referrer and user agent are kept where the log has them.
    """
    ctx = JobContext(spark, root, out)
    found = spark.read.format(source_format).option("header", True).load(source_path or f"{root}/enriched_clicks.parquet")
    known = conform_types(found, schema_of("enriched_clicks"))
    supplied = [c for c in ("referrer_url", "user_agent") if c in found.columns]
    source = conform_types(found, StructType([*known.schema.fields, *[StructField(c, StringType()) for c in supplied]]))
    load_number = next_load_number(ctx)
    rows = identity.ingest_clicks(source, load_number)
    ctx.store.append(rows.withColumn("load_number", F.lit(load_number)), "raw", "clicks_loaded", partition_by=["load_number"])
    return spark.read.schema(rows.schema).parquet(f"{ctx.store.path('raw', 'clicks_loaded')}/load_number={load_number}")


# Stream loads are numbered from here, apart from batch loads of the same table.
STREAM_LOAD_BASE = 1 << 22


def next_load_number(ctx: JobContext) -> int:
    """The next free number of a batch load of the raw click table."""
    names = list_names(ctx.spark, ctx.store.path("raw", "clicks_loaded"))
    loads = [int(n.split("=", 1)[1]) for n in names if n.startswith("load_number=")]
    return max((n for n in loads if n < STREAM_LOAD_BASE), default=0) + 1


# ----------------------------------------------------------- training data
def ad_daily_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per ad and UTC day, the base of the training rows."""
    return datasets.ad_daily_clicks(JobContext(spark, root).table("raw_clicks"))


def join_same_day_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each ad-day click count with the same day's performance reports of the ad."""
    ctx = JobContext(spark, root)
    return datasets.join_same_day(datasets.ad_daily_clicks(ctx.table("raw_clicks")), ctx.table("ad_performance"))


def join_nearest_day_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each ad-day click count with the ad's report nearest in date, before or after."""
    ctx = JobContext(spark, root)
    return datasets.join_nearest_day(datasets.ad_daily_clicks(ctx.table("raw_clicks")), ctx.table("ad_performance"))


def training_rows(ctx: JobContext) -> DataFrame:
    """The (ad, day) training rows of the fraud models."""
    nearest = datasets.join_nearest_day(datasets.ad_daily_clicks(ctx.table("raw_clicks")), ctx.table("ad_performance"))
    return datasets.training_set(nearest, ctx.table("ads"))


def fraud_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Training rows: seven numeric features, a normalized category and the fraud label."""
    return training_rows(JobContext(spark, root))


def performance_density_clusters(spark: SparkSession, root: str, eps: float = 0.5, min_points: int = 5) -> DataFrame:
    """Group ad-days of similar performance by density; those in no group are fraud candidates without labels."""
    rows = training_rows(JobContext(spark, root))
    return density.density_clusters(rows, ["ad_id", "as_of_date"], datasets.NUMERIC_FEATURES, eps, min_points)


def heuristic_fraud_label(spark: SparkSession, root: str) -> DataFrame:
    """Fallback label without a fraud column: busy ad-days without conversions."""
    return datasets.heuristic_label(training_rows(JobContext(spark, root)))


def quantile_fraud_label(spark: SparkSession, root: str, q: float = 0.98, out: str | None = None) -> DataFrame:
    """Quantile labels; the count of each class is stored as a report."""
    ctx = JobContext(spark, root, out)
    labelled = ctx.store.replace(datasets.quantile_label(training_rows(ctx), q), "datasets", "quantile_labels")
    ctx.store.replace(datasets.class_counts(labelled), "reports", "quantile_label_classes")
    return labelled


def stratified_split(spark: SparkSession, root: str, test: float = 0.25, seed: int = 42, group: str | None = None) -> DataFrame:
    """Reproducible train/test split that keeps each class's share."""
    return datasets.stratified_split(training_rows(JobContext(spark, root)), test, seed, group)


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    """Training rows as numeric feature vectors: one-hot category, then the seven numbers."""
    return datasets.encode_features(training_rows(JobContext(spark, root)))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    return datasets.class_weights(training_rows(JobContext(spark, root)))


# ---------------------------------------------------------------- metrics
def _ctr_scores(ctx: JobContext) -> DataFrame:
    return metrics.scored_performance(ctx.table("ad_performance"))


def precision_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the reported click-through rate at every threshold, against the fraud label."""
    return metrics.pr_curve(_ctr_scores(JobContext(spark, root))).drop("pos", "neg")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC-AUC of the reported click-through rate against the fraud label."""
    return metrics.roc_auc(_ctr_scores(JobContext(spark, root)))


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision of the reported click-through rate against the fraud label."""
    return metrics.average_precision(_ctr_scores(JobContext(spark, root)))


def tune_threshold(spark: SparkSession, root: str, target_recall: float = 0.8) -> DataFrame:
    """Score threshold with the best precision at the target recall, else the best F1."""
    return metrics.tune_threshold(metrics.pr_curve(_ctr_scores(JobContext(spark, root))), target_recall)


def confusion_matrix(spark: SparkSession, root: str, target_recall: float = 0.8) -> DataFrame:
    """Confusion counts at 0.5 and at the tuned threshold."""
    scored = _ctr_scores(JobContext(spark, root))
    return metrics.confusion_matrix(scored, metrics.tune_threshold(metrics.pr_curve(scored), target_recall))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support at 0.5, with accuracy and averages."""
    scored = _ctr_scores(JobContext(spark, root))
    cm = metrics.confusion(scored, F.lit(0.5))
    return metrics.classification_report(cm)


# ------------------------------------------------------- approximate stats
def approx_unique_ips_per_ad_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct IPs per (ad, day): fixed memory per group, mergeable map-side."""
    clicks = JobContext(spark, root).table("raw_clicks")
    return (
        clicks.filter(F.col("ad_id").isNotNull() & F.col("ip_address").isNotNull() & F.col("click_time").isNotNull())
        .groupBy("ad_id", F.to_date("click_time").alias("as_of_date"))
        .agg(F.approx_count_distinct("ip_address", rsd).alias("approx_unique_ips"), F.count("*").alias("clicks"))
    )


def approx_click_gap_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of click gaps per ad from a bounded-size quantile sketch."""
    gaps = features.click_gaps(JobContext(spark, root).table("raw_clicks"))
    return gaps.groupBy("ad_id").agg(
        F.count("*").alias("gaps"),
        F.percentile_approx("gap", [0.5, 0.9], accuracy).alias("_q"),
    ).select("ad_id", "gaps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
